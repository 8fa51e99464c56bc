"""Building small raw tables by hand."""

from __future__ import annotations

from starmart import schemas


def raw_frame(spark, table: str, rows: list[dict]):
    """A raw table with the declared schema; fields a row leaves out are NULL."""
    schema = schemas.raw_schema(table)
    names = schema.fieldNames()
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], schema)
