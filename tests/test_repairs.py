"""Backfills of late versions, warehouses from accepted records and from JSON files."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from starmart.operators.scd2 import Scd2Spec, scd2_by_runs, scd2_increment, scd2_initial, scd2_merge
from starmart.sources.raw import read_raw_json

SPEC = Scd2Spec(key="id", surrogate_key="sk", tie_break=("v",))


def day(n: int) -> dt.datetime:
    return dt.datetime(2024, 1, 1) + dt.timedelta(days=n)


def versions(spark, rows):
    return spark.createDataFrame([(i, day(t), v) for i, t, v in rows], "id int, created_at timestamp_ntz, v string")


def state(dim) -> dict:
    return {(r.id, (r.effective_from - day(0)).days): (r.effective_to and (r.effective_to - day(0)).days, r.is_current, r.sk, r.v) for r in dim.collect()}


def merged(dim, changes):
    return changes.unionByName(dim.join(changes, ["id", "effective_from"], "left_anti").select(changes.columns)).checkpoint()


def test_late_version_splits_the_interval_it_falls_into(spark):
    dim = scd2_initial(versions(spark, [(1, 0, "a"), (1, 9, "c"), (2, 5, "x")]), SPEC).checkpoint()
    late = versions(spark, [(1, 4, "b"), (2, 5, "x"), (3, 1, "n"), (2, 7, "y")])
    inc = scd2_merge(dim, late, SPEC)
    assert inc.new_rows == 3
    dim = merged(dim, inc.changes)
    assert state(dim) == {
        (1, 0): (4, False, 1, "a"), (1, 4): (9, False, 4, "b"), (1, 9): (None, True, 2, "c"),
        (2, 5): (7, False, 3, "x"), (2, 7): (None, True, 5, "y"), (3, 1): (None, True, 6, "n"),
    }
    again = scd2_merge(dim, late, SPEC)
    assert again.new_rows == 0 and again.changes.isEmpty()


def test_greater_row_of_a_stored_version_replaces_it_under_its_key(spark):
    dim = scd2_initial(versions(spark, [(1, 0, "b"), (1, 3, "c")]), SPEC).checkpoint()
    assert scd2_merge(dim, versions(spark, [(1, 0, "a")]), SPEC).changes.isEmpty()
    inc = scd2_merge(dim, versions(spark, [(1, 0, "z"), (None, 0, "n")]), SPEC)
    assert inc.new_rows == 0 and state(inc.changes) == {(1, 0): (3, False, 1, "z")}


def test_runs_in_one_pass_equal_one_load_after_another(spark):
    rows = [(1, 1, 0, "a"), (1, 2, 4, "b"), (2, 1, 3, "late"), (2, 1, 6, "c"), (2, 3, 5, "d"), (3, 2, 6, "late"), (3, 9, 7, "e"), (None, 4, 9, "none")]
    clean = spark.createDataFrame([(r, i, day(t), v) for r, i, t, v in rows], "run int, id int, created_at timestamp_ntz, v string")
    dim = scd2_initial(clean.where("run = 1").drop("run"), SPEC).checkpoint()
    for run in (2, 3):
        dim = merged(dim, scd2_increment(dim, clean.where(F.col("run") == run).drop("run"), SPEC).changes)
    assert state(scd2_by_runs(clean, "run", SPEC)) == state(dim)


# --------------------------------------------------------- accepted records


# --------------------------------------------------------------- JSON files


def test_one_bad_field_costs_only_that_field(spark, tmp_path):
    # Made up for the test: the second record has text where a number belongs, the third lacks fields.
    records = [
        {"customer_id": 1, "email": " A@b ", "total_spent": 1.5, "is_active": True, "source_file": "f"},
        {"customer_id": 2, "email": "é", "total_spent": "much", "is_active": "maybe", "source_file": "f"},
        {"customer_id": 3, "source_file": None},
        {"customer_id": "4", "email": 5, "total_spent": 2, "is_active": False, "source_file": "f"},
    ]
    (tmp_path / "batch.json").write_text(json.dumps(records, ensure_ascii=False))
    from starmart.schemas import raw_schema

    rows = read_raw_json(spark, str(tmp_path), raw_schema("customer_records")).collect()
    assert [(r.customer_id, r.email, r.total_spent, r.is_active, r.source_file) for r in rows] == [
        (1, " A@b ", 1.5, True, "f"), (2, "é", None, None, "f"), (3, None, None, None, None), (None, "5", 2.0, False, "f")]
