"""Merges expressed as DataFrame operations: insert-only and upsert.

Keys compare NULL-safe, so a record with a NULL key matches its own copy and
a rerun over the same input inserts nothing.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame


def _key_match(source: DataFrame, target: DataFrame, keys: list[str]):
    return reduce(lambda a, b: a & b, [source[k].eqNullSafe(target[k]) for k in keys])


def merge_insert_only(target: DataFrame, source: DataFrame, keys: list[str]) -> DataFrame:
    """Source rows whose key is absent from the target; never updates.

    Duplicate source rows sharing a new key all insert.
    """
    t = target.select(*keys).distinct()
    return source.join(t, _key_match(source, t, keys), "left_anti")


def merge_upsert(target: DataFrame, source: DataFrame, keys: list[str], replaced: DataFrame | None = None) -> DataFrame:
    """The target with matched rows replaced by the source and the rest inserted.

    ``replaced`` gives the keys of the target rows that go, if they are known already.
    """
    s = (source if replaced is None else replaced).select(*keys).distinct()
    kept = target.join(s, _key_match(target, s, keys), "left_anti")
    return kept.unionByName(source, allowMissingColumns=True)
