"""Point-in-time binding of facts to dimension versions, and key lookups.

A fact binds to the version of its business key whose validity interval
``[effective_from, effective_to)`` holds the fact's time.  Spark plans this as
an equi-join on the key with a range residual, so the cost is facts times
versions of the same key, never facts times dimension rows.

One business key can hold a large share of all facts (a marketplace account,
a best-selling product).  Keys whose fact count passes ``hot_key_rows`` are
salted: their facts are spread over ``salt_buckets`` join keys and their few
versions are copied to each bucket, so no single task receives them all.  The
hot-key list has at most ``facts / hot_key_rows`` entries, which bounds what
is broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_HOT_KEY_ROWS = 2_000_000
DEFAULT_SALT_BUCKETS = 32


def hot_keys_of(keys: DataFrame, key: str, min_rows: int = DEFAULT_HOT_KEY_ROWS) -> DataFrame:
    """Keys holding at least ``min_rows`` rows of a one-column key projection.

    The count is a map-side combined aggregate over a single column, and the
    result has at most ``rows / min_rows`` entries, so it may be broadcast.
    """
    return keys.where(F.col(key).isNotNull()).groupBy(key).count().where(F.col("count") >= min_rows).select(key)


def point_in_time_join(
    fact: DataFrame,
    dim: DataFrame,
    key: str,
    ts: str,
    sk: str,
    how: str = "inner",
    from_col: str = "effective_from",
    to_col: str = "effective_to",
    hot_keys: DataFrame | None = None,
    salt_buckets: int = DEFAULT_SALT_BUCKETS,
    carry: tuple[str, ...] = (),
) -> DataFrame:
    """Add the surrogate key ``sk`` of the version valid at ``fact[ts]``.

    ``how="inner"`` leaves out facts with no valid version; ``"left"`` keeps
    them with a NULL key.  Only the surrogate key and the columns named in
    ``carry`` are added to the fact.
    ``hot_keys`` (see ``hot_keys_of``) lists keys whose facts are spread over
    ``salt_buckets`` tasks.
    """
    versions = dim.select(
        F.col(key).alias("__dkey"),
        F.col(from_col).alias("__dfrom"),
        F.col(to_col).alias("__dto"),
        F.col(sk).alias(sk),
        *carry,
    )
    fact_key = F.col(key)
    fact_ts = F.col(ts)
    in_interval = (fact_ts >= F.col("__dfrom")) & (F.col("__dto").isNull() | (fact_ts < F.col("__dto")))
    if hot_keys is None:
        return fact.join(versions, (fact_key == F.col("__dkey")) & in_interval, how).drop("__dkey", "__dfrom", "__dto")
    hot = F.broadcast(hot_keys.select(F.col(key).alias("__hkey"), F.lit(True).alias("__hot")))
    salted_fact = (
        fact.join(hot, fact_key == F.col("__hkey"), "left")
        .withColumn(
            "__salt",
            F.when(F.col("__hot"), F.pmod(F.xxhash64(*[F.col(c) for c in fact.columns]), F.lit(salt_buckets))).otherwise(
                F.lit(0)
            ),
        )
        .drop("__hkey", "__hot")
    )
    salted_versions = (
        versions.join(hot, F.col("__dkey") == F.col("__hkey"), "left")
        .withColumn(
            "__dsalt",
            F.explode(F.when(F.col("__hot"), F.sequence(F.lit(0), F.lit(salt_buckets - 1))).otherwise(F.array(F.lit(0)))),
        )
        .drop("__hkey", "__hot")
    )
    cond = (fact_key == F.col("__dkey")) & (F.col("__salt") == F.col("__dsalt")) & in_interval
    joined = salted_fact.join(salted_versions, cond, how)
    return joined.drop("__dkey", "__dfrom", "__dto", "__salt", "__dsalt")


def affected_current_rows(dim: DataFrame, changes: DataFrame, key: str, flag_col: str = "is_current") -> DataFrame:
    """Current versions of the keys that have new versions (a semi join)."""
    return dim.where(F.col(flag_col)).join(changes.select(key).distinct(), key, "left_semi")
