"""Dense surrogate keys in a global order, without a single-partition window.

Rows are range-partitioned on the ordering columns and sorted inside each
partition; that layout is checkpointed to the shared checkpoint folder so it
is identical for every later read.  Each partition's row count (one row per
partition, so a proven-small table) gives a running offset, and a row's key is
``start + offset of its partition + its position in the partition``.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.session import checkpoint_root


def range_layout(
    df: DataFrame,
    order_cols: list[str],
    cluster_col: str | None = None,
    partitions: int | None = None,
    distinct_on: list[str] | None = None,
    tie_break: list[str] | None = None,
) -> DataFrame:
    """Range-partition on ``cluster_col`` (or the ordering), sort each partition, checkpoint.

    ``distinct_on`` keeps one row per value of those columns (the greatest by
    ``tie_break`` when given); when they include ``cluster_col`` the
    duplicates meet inside one partition, so this needs no extra shuffle.  The checkpoint fixes the layout for every later
    read, and it keeps its partitioning, so a later window or aggregate on
    ``cluster_col`` needs no shuffle either.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    range_cols = [cluster_col] if cluster_col else order_cols
    laid = df.repartitionByRange(n, *[F.col(c).asc_nulls_last() for c in range_cols])
    if distinct_on and tie_break:
        w = Window.partitionBy(*distinct_on).orderBy(*[F.col(c).desc_nulls_last() for c in tie_break])
        laid = laid.withColumn("__rank", F.row_number().over(w)).where("__rank = 1").drop("__rank")
    elif distinct_on:
        laid = laid.dropDuplicates(distinct_on)
    laid = laid.sortWithinPartitions(*[F.col(c).asc_nulls_last() for c in order_cols])
    # The input is kept while the range bounds are sampled and the layout is
    # written, so it is computed once rather than once per job.
    source = df.persist(StorageLevel.MEMORY_AND_DISK)
    out = laid.checkpoint(eager=True)
    source.unpersist()
    return out


def number_laid_out(laid_out: DataFrame, key_col: str, start: int = 0) -> DataFrame:
    """Keys ``start + 1 ..`` in the order of a checkpointed range layout."""
    positioned = laid_out.withColumn("__pid", F.spark_partition_id()).withColumn(
        "__pos", F.monotonically_increasing_id() - (F.col("__pid").cast("long") * F.lit(1 << 33))
    )
    sizes = positioned.groupBy("__pid").agg(F.count(F.lit(1)).alias("__n"))
    offsets = sizes.select(
        "__pid",
        (F.sum("__n").over(Window.orderBy("__pid")) - F.col("__n")).alias("__offset"),
    )
    return (
        positioned.join(F.broadcast(offsets), "__pid")
        .withColumn(key_col, (F.lit(int(start)) + F.col("__offset") + F.col("__pos") + 1).cast("bigint"))
        .drop("__pid", "__pos", "__offset")
    )


def surrogate_keys(
    df: DataFrame,
    order_cols: list[str],
    key_col: str,
    start: int = 0,
    partitions: int | None = None,
    cluster_col: str | None = None,
) -> DataFrame:
    """Number rows ``start + 1 .. start + N`` in ``order_cols`` order, densely.

    ``cluster_col`` keeps all rows of one value in one partition (range
    partitioning on it alone), which lets a later window over that column
    reuse the layout without another shuffle.
    """
    laid_out = range_layout(df, order_cols, cluster_col, partitions)
    return number_laid_out(laid_out, key_col, start)


def sum_before(df: DataFrame, order_col: str, amount: str, name: str) -> DataFrame:
    """Add the sum of ``amount`` over all rows with a smaller ``order_col``, whose values are distinct.

    Sums run inside range partitions; one row for each partition carries them over.
    """
    placed = range_layout(df, [order_col]).withColumn("__pid", F.spark_partition_id())
    sizes = placed.groupBy("__pid").agg(F.sum(amount).alias("__sum"))
    earlier = Window.orderBy("__pid")
    offsets = sizes.select("__pid", (F.sum("__sum").over(earlier) - F.col("__sum")).alias("__offset"))
    inside = Window.partitionBy("__pid").orderBy(F.col(order_col).asc_nulls_last())
    return (
        placed.join(F.broadcast(offsets), "__pid")
        .withColumn(name, F.col("__offset") + F.sum(amount).over(inside) - F.col(amount))
        .drop("__pid", "__offset")
    )
