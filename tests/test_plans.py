"""Plan shape: no Python evaluation, no nested-loop joins, no whole-table single-partition windows."""

from __future__ import annotations

import re

import pytest

from starmart.plans import cleaning_jobs, report_jobs
from starmart.plans.warehouse import Warehouse
from tests.compare import rows_of_spark

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "BroadcastNestedLoopJoin", "CartesianProduct")
GLOBAL_WINDOW = re.compile(r"Window \[.*?\], \[\], \[")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ["clean_orders", "clean_customers", "latest_orders", "fact_orders", "fact_order_items", "fact_payments"])
def test_warehouse_tables_stay_in_the_jvm(spark, sf0001, name):
    w = Warehouse(spark, sf0001)
    plan = _plan(getattr(w, name))
    assert not any(f in plan for f in FORBIDDEN)
    if name.startswith(("clean", "latest")):
        assert not GLOBAL_WINDOW.search(plan)


def test_interval_join_is_keyed(spark, sf0001):
    plan = _plan(Warehouse(spark, sf0001).fact_orders)
    assert "HashJoin" in plan or "SortMergeJoin" in plan
    assert "BroadcastNestedLoopJoin" not in plan


@pytest.mark.parametrize("job", [report_jobs.category_sales, report_jobs.payment_reconciliation,
                                 cleaning_jobs.product_dimensions])
def test_reports_have_no_python_or_cross_joins(spark, sf0001, job):
    plan = _plan(job(spark, sf0001))
    assert not any(f in plan for f in FORBIDDEN)


def test_clean_tables_need_one_shuffle(spark, sf0001):
    plan = _plan(Warehouse(spark, sf0001).latest_orders)
    assert plan.count("Exchange hashpartitioning") == 1


def test_results_ignore_ansi_mode(spark, sf0001):
    previous = spark.conf.get("spark.sql.ansi.enabled")
    try:
        spark.conf.set("spark.sql.ansi.enabled", "false")
        lenient = rows_of_spark(Warehouse(spark, sf0001).clean_payments.drop("ingestion_timestamp"))
        spark.conf.set("spark.sql.ansi.enabled", "true")
        strict = rows_of_spark(Warehouse(spark, sf0001).clean_payments.drop("ingestion_timestamp"))
    finally:
        spark.conf.set("spark.sql.ansi.enabled", previous)
    assert lenient == strict
