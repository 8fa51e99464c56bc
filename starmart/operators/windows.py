"""Per-key windows: latest record, current marker and validity intervals.

All windows are partitioned by the business key, so each shuffles once on
that key and no window ever runs over a whole table in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.session import new_work_dir


def _order(ts: str, tie_break, descending: bool) -> list[Column]:
    names = [ts] + ([tie_break] if isinstance(tie_break, str) else list(tie_break or []))
    return [F.col(c).desc_nulls_last() if descending else F.col(c).asc_nulls_last() for c in names]


def latest_per_key(df: DataFrame, key: str, ts: str, tie_break=None) -> DataFrame:
    """The newest row of each key; a NULL time loses to any real one.

    ``tie_break`` (a column or a list) orders rows that share the newest
    time, greatest first, so the choice among them is repeatable.

    Catalyst turns ``row_number() == 1`` into a per-partition group limit
    before the shuffle, so at most one row per key and map task is moved.
    """
    w = Window.partitionBy(key).orderBy(*_order(ts, tie_break, True))
    return df.withColumn("__rn", F.row_number().over(w)).where("__rn = 1").drop("__rn")


def latest_stored(df: DataFrame, key: str, ts: str, tie_break=None, most: int = 2_000_000) -> DataFrame:
    """``latest_per_key`` of a stored table in which few keys have several rows.

    Only the rows of those keys are moved.  Their list is written down first;
    with more than ``most`` keys in it, all rows are moved instead.
    """
    spark, folder = df.sparkSession, new_work_dir(df.sparkSession, "repeated-keys")
    repeated = df.groupBy(F.col(key).alias("__key")).count().where("count > 1").select("__key")
    repeated.write.parquet(folder)
    repeated = spark.read.schema(repeated.schema).parquet(folder)
    if repeated.count() > most:
        return latest_per_key(df, key, ts, tie_break)
    listed, same = F.broadcast(repeated), F.col(key).eqNullSafe(F.col("__key"))
    return df.join(listed, same, "left_anti").unionByName(latest_per_key(df.join(listed, same, "left_semi"), key, ts, tie_break))


def mark_current(df: DataFrame, key: str, ts: str, name: str = "is_current") -> DataFrame:
    """Keep every row; flag those whose time equals their key's latest time."""
    w = Window.partitionBy(key)
    return df.withColumn(name, F.coalesce(F.col(ts) == F.max(ts).over(w), F.lit(False)))


def validity_intervals(
    df: DataFrame,
    key: str,
    ts: str,
    from_col: str = "effective_from",
    to_col: str = "effective_to",
    flag_col: str = "is_current",
) -> DataFrame:
    """Each version is valid from its own time up to the next version's time."""
    w = Window.partitionBy(key).orderBy(F.col(ts).asc())
    return (
        df.withColumn(from_col, F.col(ts))
        .withColumn(to_col, F.lead(ts).over(w))
        .withColumn(flag_col, F.col(to_col).isNull())
    )
