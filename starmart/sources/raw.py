"""Reads of the raw zone through declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart import schemas


def read_records(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """A raw table stored as Parquet under ``folder/<table>.parquet``, read with its declared schema.

    Columns are taken by name; a missing column is NULL and a column of a
    different type is converted, so the result always has the declared type.
    """
    schema = schemas.raw_schema(table)
    df = spark.read.parquet(f"{folder.rstrip('/')}/{table}.parquet")
    return conform_to_schema(df, schema)


def read_raw_json(spark: SparkSession, path, schema) -> DataFrame:
    """JSON batch files of one entity: one array per file or one record per line.

    The schema is declared, never inferred, so a batch of bad values can not
    change a column's type and no extra pass over the files is needed.
    ``path`` may be a folder, a glob or a list of new files.
    """
    reader = spark.read.schema(schema).option("mode", "PERMISSIVE")
    return reader.json(path)


def conform_to_schema(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Read columns by name, ignoring case, into a declared schema.

    Absent columns become typed NULLs, undeclared columns are dropped, and a
    value that does not convert to its declared type is NULL.
    """
    by_lower = {c.lower(): c for c in df.columns}
    cols = []
    for field in schema.fields:
        src = by_lower.get(field.name.lower())
        if src is None:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
            continue
        current = df.schema[src].dataType
        if current == field.dataType:
            cols.append(F.col(src).alias(field.name))
        else:
            cols.append(_convert(F.col(src), current, field.dataType).alias(field.name))
    return df.select(*cols)


def _convert(c, current, target):
    from starmart.functions.parsing import parse_date, parse_timestamp

    if isinstance(current, T.StringType) and isinstance(target, T.DateType):
        return parse_date(c)
    if isinstance(current, T.StringType) and isinstance(target, (T.TimestampNTZType, T.TimestampType)):
        return parse_timestamp(c).cast(target)
    return c.try_cast(target)
