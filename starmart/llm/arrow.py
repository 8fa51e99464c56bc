"""Running a Python function over the rows of a DataFrame in Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

BATCH_ROWS = 256
#: Rows that Spark hands to a Python worker at once; a session's own lower limit is kept.
HANDED_ROWS = 1000


def hand_over_few(spark: SparkSession) -> None:
    """Keep the batches between Spark and its Python workers small, as texts may be long.

    Both sides hold on to the memory of their largest batch, which would add up over the steps of a job.
    """
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(setting)) <= HANDED_ROWS:
        spark.conf.set(setting, HANDED_ROWS)


def map_rows(df: DataFrame, schema: str | T.StructType, rows: Callable[..., Iterator[tuple]]) -> DataFrame:
    """Apply ``rows(*columns)`` to slices of at most BATCH_ROWS rows.

    ``rows`` gets one Python list per column of ``df`` and yields output tuples in the order of
    ``schema``. Small slices bound the memory that long texts and their results take at once.
    """
    hand_over_few(df.sparkSession)
    out = T.StructType.fromDDL(schema) if isinstance(schema, str) else schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        types = to_arrow_schema(out)
        for batch in batches:
            for start in range(0, batch.num_rows, BATCH_ROWS):
                columns = [c.to_pylist() for c in batch.slice(start, BATCH_ROWS).columns]
                made = list(zip(*rows(*columns), strict=True)) or [[] for _ in types]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(values, field.type) for values, field in zip(made, types, strict=True)], schema=types)

    return df.mapInArrow(run, out)
