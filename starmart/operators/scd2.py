"""Type-2 slowly changing dimensions.

A dimension holds one row per version of a business key, valid on
``[effective_from, effective_to)``; a NULL end marks the current version.
The first load versions every clean row; an incremental load takes rows past
the dimension's watermark, closes the current versions they replace and
numbers the new versions after the largest surrogate key, so old keys never
move.  A merge takes rows of any age instead and splits the intervals that
late versions fall into.  All steps are per-key windows or joins on the key.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.parsing import ntz_literal
from starmart.operators.joins import affected_current_rows
from starmart.operators.keys import number_laid_out, range_layout, surrogate_keys
from starmart.operators.windows import validity_intervals
from starmart.session import checkpoint_root


# New versions that one task sorts and numbers in an incremental load.
ROWS_PER_TASK = 500_000


@dataclass(frozen=True)
class Scd2Spec:
    """Names of one dimension's columns."""

    key: str
    ts: str = "created_at"
    surrogate_key: str | None = None
    from_col: str = "effective_from"
    to_col: str = "effective_to"
    flag_col: str = "is_current"
    # Among rows sharing (key, time), the greatest by these columns is the version.
    tie_break: tuple = ()


def versions_of(clean: DataFrame, spec: Scd2Spec) -> DataFrame:
    """Clean rows that can be versions: key and time known, one row per (key, time)."""
    rows = clean.where(F.col(spec.key).isNotNull() & F.col(spec.ts).isNotNull())
    ties = [c for c in spec.tie_break if c in rows.columns]
    if not ties:
        return rows.dropDuplicates([spec.key, spec.ts])
    w = Window.partitionBy(spec.key, spec.ts).orderBy(*[F.col(c).desc_nulls_last() for c in ties])
    return rows.withColumn("__rank", F.row_number().over(w)).where("__rank = 1").drop("__rank")


def _number(df: DataFrame, spec: Scd2Spec, start: int, tasks: int) -> DataFrame:
    order = [spec.key, spec.from_col]
    if tasks == 1:
        return df.withColumn(spec.surrogate_key, (F.row_number().over(Window.orderBy(*order)) + start).cast("bigint"))
    return surrogate_keys(df, order, spec.surrogate_key, start=start, partitions=tasks, cluster_col=spec.key)


def scd2_initial(clean: DataFrame, spec: Scd2Spec) -> DataFrame:
    """Every version of the clean history with its interval, flag and a dense key 1..N.

    One range partitioning on the business key serves the (key, time)
    deduplication, the key numbering and the validity window.
    """
    base = clean.where(F.col(spec.key).isNotNull() & F.col(spec.ts).isNotNull())
    base = base.drop(*[c for c in (spec.flag_col, spec.to_col) if c in clean.columns])
    if spec.from_col in base.columns and spec.from_col != spec.ts:
        base = base.drop(spec.from_col)
    ties = [c for c in spec.tie_break if c in base.columns]
    laid = range_layout(
        base, [spec.key, spec.ts], cluster_col=spec.key, distinct_on=[spec.key, spec.ts], tie_break=ties or None
    )
    if spec.surrogate_key:
        laid = number_laid_out(laid, spec.surrogate_key, 0)
    return validity_intervals(laid, spec.key, spec.ts, spec.from_col, spec.to_col, spec.flag_col)


@dataclass
class Scd2Increment:
    """Result of one incremental load: rows to upsert and what was dropped."""

    changes: DataFrame
    late_rows: int
    new_rows: int


def scd2_increment(dim: DataFrame, clean: DataFrame, spec: Scd2Spec) -> Scd2Increment:
    """Rows to upsert into ``dim`` for the clean rows in ``clean``, which are read once.

    Only rows strictly after the dimension's greatest ``from_col`` load; the
    others are counted as late and dropped.  The changes are the re-closed
    current versions of the affected keys plus the new versions, each with its
    final interval, flag and surrogate key.
    """
    checkpoint_root(clean.sparkSession)
    stats = dim.agg(
        F.max(spec.from_col).alias("mark"),
        F.max(spec.surrogate_key).alias("top") if spec.surrogate_key else F.lit(None).alias("top"),
    ).first()
    watermark, top = stats["mark"], stats["top"] or 0
    candidates = versions_of(clean, spec)
    if watermark is not None:
        is_fresh = F.col(spec.ts) > ntz_literal(watermark)
        candidates = candidates.checkpoint()
        counts = candidates.agg(F.count_if(is_fresh).alias("fresh"), F.count_if(~is_fresh).alias("late")).first()
        fresh, late, new_rows = candidates.where(is_fresh), counts["late"], counts["fresh"]
    else:
        candidates = candidates.checkpoint()
        fresh, late = candidates, 0
        new_rows = candidates.count()
    fresh = fresh.drop(*[c for c in (spec.flag_col, spec.to_col) if c in fresh.columns])
    if spec.from_col in fresh.columns and spec.from_col != spec.ts:
        fresh = fresh.drop(spec.from_col)
    if new_rows == 0:
        return Scd2Increment(fresh.limit(0), late, 0)
    current = affected_current_rows(dim, fresh, spec.key, spec.flag_col)
    current = current.drop(spec.to_col, spec.flag_col)
    if spec.from_col != spec.ts:
        current = current.drop(spec.from_col)
    chained = validity_intervals(
        current.unionByName(fresh, allowMissingColumns=True), spec.key, spec.ts, spec.from_col, spec.to_col, spec.flag_col
    )
    if spec.surrogate_key:
        old = chained.where(F.col(spec.surrogate_key).isNotNull())
        tasks = 1 + new_rows // ROWS_PER_TASK
        new = _number(chained.where(F.col(spec.surrogate_key).isNull()).drop(spec.surrogate_key), spec, int(top), tasks)
        chained = old.unionByName(new)
    return Scd2Increment(chained, late, new_rows)


def _as_versions(rows: DataFrame, spec: Scd2Spec) -> DataFrame:
    """Clean rows without the interval columns, which every load computes anew."""
    derived = [spec.flag_col, spec.to_col] + ([spec.from_col] if spec.from_col != spec.ts else [])
    return rows.drop(*[c for c in derived if c in rows.columns])


def scd2_merge(dim: DataFrame, clean: DataFrame, spec: Scd2Spec) -> Scd2Increment:
    """Rows to upsert so that ``dim`` also holds the versions of ``clean``, however late they come.

    A late version takes over the part of a stored interval that begins with
    it.  Where a version is stored already, the greater row by
    ``spec.tie_break`` stays, so the result does not depend on the order in
    which rows arrive, and a repeated merge changes nothing.  Stored versions
    keep their surrogate keys; new ones are numbered after the largest.
    """
    checkpoint_root(clean.sparkSession)
    arrived = _as_versions(versions_of(clean, spec), spec)
    stored = dim.join(arrived.select(spec.key).distinct(), spec.key, "left_semi").withColumns(
        {"__stored": F.lit(True), "__end": F.col(spec.to_col)})
    pool = _as_versions(stored, spec).unionByName(arrived, allowMissingColumns=True)
    same = Window.partitionBy(spec.key, spec.ts)
    ties = [F.col(c).desc_nulls_last() for c in spec.tie_break if c in pool.columns]
    ranked = pool.withColumns({
        "__rank": F.row_number().over(same.orderBy(*ties, F.col("__stored").desc_nulls_last())),
        "__known": F.max("__stored").over(same),
        "__old_end": F.max("__end").over(same),
        **({spec.surrogate_key: F.max(spec.surrogate_key).over(same)} if spec.surrogate_key else {}),
    }).where("__rank = 1")
    chained = validity_intervals(ranked, spec.key, spec.ts, spec.from_col, spec.to_col, spec.flag_col)
    untouched = F.col("__stored") & F.col(spec.to_col).eqNullSafe(F.col("__old_end"))
    changes = chained.where(~F.coalesce(untouched, F.lit(False))).checkpoint()
    helpers = ["__stored", "__end", "__rank", "__known", "__old_end"]
    new = changes.where("__known is null").drop(*helpers)
    new_rows = new.count()
    if not spec.surrogate_key:
        return Scd2Increment(changes.drop(*helpers), 0, new_rows)
    old = changes.where("__known").drop(*helpers)
    if new_rows:
        top = dim.agg(F.max(spec.surrogate_key)).first()[0] or 0
        old = old.unionByName(_number(new.drop(spec.surrogate_key), spec, int(top), 1 + new_rows // ROWS_PER_TASK))
    return Scd2Increment(old, 0, new_rows)


def scd2_by_runs(clean: DataFrame, run: str, spec: Scd2Spec) -> DataFrame:
    """The dimension that one watermark load after another leaves, built in one pass.

    Column ``run`` numbers the load of each clean row.  A load adds only
    versions past all those of earlier loads and numbers them after the
    largest key, in (key, time) order; rows without a run never load.
    """
    rows = _as_versions(clean.where(F.col(spec.key).isNotNull() & F.col(spec.ts).isNotNull() & F.col(run).isNotNull()), spec)
    # One row for each run: earlier runs' greatest time is what a run's versions must pass.
    earlier = Window.orderBy(run).rowsBetween(Window.unboundedPreceding, -1)
    marks = rows.groupBy(run).agg(F.max(spec.ts).alias("__top")).select(run, F.max("__top").over(earlier).alias("__mark"))
    added = rows.join(F.broadcast(marks), run).where(F.col("__mark").isNull() | (F.col(spec.ts) > F.col("__mark"))).drop("__mark")
    order = [run, spec.key, spec.ts]
    laid = range_layout(added, order, distinct_on=order, tie_break=[c for c in spec.tie_break if c in added.columns] or None)
    if spec.surrogate_key:
        laid = number_laid_out(laid, spec.surrogate_key, 0)
    return validity_intervals(laid.drop(run), spec.key, spec.ts, spec.from_col, spec.to_col, spec.flag_col)
