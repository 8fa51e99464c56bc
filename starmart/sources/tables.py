"""Partitioned Parquet tables: first load, insert-only load and partition upsert.

There is no transaction log: a load appends new files, and an upsert rewrites
only the partitions it touches.  One writer per table is assumed.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from operator import and_, or_

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.functions.parsing import ntz_literal
from starmart.operators.merge import merge_insert_only, merge_upsert
from starmart.session import checkpoint_root, new_work_dir, path_exists


def observed_rows(obs) -> int:
    """Row count gathered by an observation; Spark drops the metric when it proves a plan empty."""
    try:
        return int(obs.get.get("rows", 0))
    except Exception:
        return 0


def check_paths(source: str, target: str) -> None:
    """Refuse a load whose source or target path is missing, or that would write over its source."""
    if not source or not target:
        raise ValueError("a load needs a source path and a target path")
    if source.rstrip("/") == target.rstrip("/"):
        raise ValueError(f"source and target are both {source}")


@dataclass
class LoadReport:
    """Row counts of one table load."""

    created: bool
    rows_inserted: int


def read_table(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """The current contents of a table folder, in declared column order when a schema is given."""
    if schema is None:
        return spark.read.parquet(path)
    df = spark.read.schema(schema).parquet(path)
    return df.select(*schema.fieldNames())


def write_partitioned(
    df: DataFrame, path: str, partition_cols: list[str], mode: str = "errorifexists", **options: str
) -> None:
    """Write clustered by the partition columns, so each task writes few files per partition.

    The rebalance hint lets adaptive execution split a large partition (a busy
    month) over several tasks of the advisory size instead of one.
    """
    (
        df.hint("rebalance", *partition_cols)
        .write.mode(mode)
        .options(**options)
        .partitionBy(*partition_cols)
        .parquet(path)
    )


def within_range_of(target: DataFrame, rows: DataFrame, time: str) -> DataFrame:
    """The rows of ``target`` whose time can match one of ``rows``, as a filter that reaches the scan."""
    low, high, unknown = rows.agg(F.min(time), F.max(time), F.bool_or(F.col(time).isNull())).first()
    near = F.lit(False) if low is None else F.col(time).between(ntz_literal(low), ntz_literal(high))
    return target.where(near | F.col(time).isNull() if unknown else near)


def load_table(
    spark: SparkSession,
    df: DataFrame,
    path: str,
    keys: list[str],
    partition_cols: list[str],
    time: str = "created_at",
    clustered: bool = False,
) -> LoadReport:
    """Create the table on first load, otherwise append only rows whose key is absent.

    Later loads are stored first, so that only the stretch of ``time`` they
    cover is read from the target, if this column is part of the key.  The
    target's file listing is fixed when the anti join is planned, so the
    append never reads the files it writes.  The inserted count is an
    observed metric of the writing job, not an extra pass.  ``clustered`` says
    that the rows of a first load already lie together by partition.
    """
    from pyspark.sql import Observation

    obs = Observation("inserted")
    if not path_exists(spark, path):
        rows = df.observe(obs, F.count(F.lit(1)).alias("rows"))
        if clustered:
            rows.write.partitionBy(*partition_cols).parquet(path)
        else:
            write_partitioned(rows, path, partition_cols)
        return LoadReport(True, observed_rows(obs))
    target = read_table(spark, path, df.schema)
    if time in keys and isinstance(df.schema[time].dataType, T.TimestampNTZType):
        checkpoint_root(spark)
        df = df.checkpoint()
        target = within_range_of(target, df, time)
    new_rows = merge_insert_only(target, df, keys).observe(obs, F.count(F.lit(1)).alias("rows"))
    write_partitioned(new_rows, path, partition_cols, mode="append")
    return LoadReport(False, observed_rows(obs))


def _null_safe(left: DataFrame, right: DataFrame, cols: list[str]):
    cond = left[cols[0]].eqNullSafe(right[cols[0]])
    for c in cols[1:]:
        cond = cond & left[c].eqNullSafe(right[c])
    return cond


def in_partitions(table: DataFrame, partitions: list[Row]) -> DataFrame:
    """The rows of the named partitions, as a filter that keeps other partitions from being read."""
    named = [reduce(and_, [F.col(c).eqNullSafe(F.lit(v)) for c, v in p.asDict().items()]) for p in partitions]
    return table.where(reduce(or_, named, F.lit(False)))


def upsert_partitions(
    spark: SparkSession,
    changes: DataFrame,
    path: str,
    keys: list[str],
    partition_cols: list[str],
    schema: T.StructType,
    deletes: DataFrame | None = None,
) -> None:
    """Replace matched rows and insert the rest, rewriting only touched partitions.

    ``deletes`` optionally lists keys whose stored rows are removed without a
    replacement.

    The keys and partitions of the stored rows that go are written down first,
    so that Spark knows how few they are and moves no other stored row to find
    them.  Only touched partitions are read.  A dynamic partition overwrite
    swaps the merged partitions in once all their rows are written, so a
    partition may be read while its successor is written.
    """
    changes = changes.select(*schema.fieldNames())
    target = read_table(spark, path, schema)
    touched_keys = changes.select(*keys)
    if deletes is not None:
        deletes = deletes.select(*keys)
        touched_keys = touched_keys.unionByName(deletes)
        changes = changes.join(deletes, _null_safe(changes, deletes, keys), "left_anti")
    gone = target.join(touched_keys, _null_safe(target, touched_keys, keys), "left_semi")
    gone = gone.select(*dict.fromkeys([*keys, *partition_cols])).distinct()
    folder = new_work_dir(spark, "replaced-rows")
    gone.write.parquet(folder)
    replaced = spark.read.schema(gone.schema).parquet(folder)
    # Partitions of the new rows and of the rows they replace (a key may move partition).
    touched = changes.select(*partition_cols).unionByName(replaced.select(*partition_cols)).distinct().collect()
    merged = merge_upsert(in_partitions(target, touched), changes, keys, replaced).select(*schema.fieldNames())
    write_partitioned(merged, path, partition_cols, mode="overwrite", partitionOverwriteMode="dynamic")
