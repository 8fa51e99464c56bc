"""Jobs for customer, product and month reports over a folder of raw tables or a stored warehouse."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession

from starmart.operators import sales as S
from starmart.plans.quality_jobs import raw_tables
from starmart.plans.warehouse import Warehouse, curated_schema
from starmart.session import checkpoint_root
from starmart.sources.raw import read_records
from starmart.sources.tables import read_table

RFM_AS_OF = _dt.date(2025, 1, 1)


def stored_table(spark: SparkSession, warehouse_dir: str, table: str) -> DataFrame:
    """A dimension or fact as an earlier load stored it: customers, products, orders, order_items or payments."""
    return read_table(spark, f"{warehouse_dir.rstrip('/')}/curated/{table}", curated_schema(table))


def landing_freshness_report(spark: SparkSession, raw_dir: str) -> DataFrame:
    return S.landing_freshness(read_records(spark, raw_dir, "landing_log"))


def referential_integrity_check(spark: SparkSession, raw_dir: str) -> DataFrame:
    return S.referential_integrity(raw_tables(spark, raw_dir))


def cohort_retention(spark: SparkSession, raw_dir: str) -> DataFrame:
    return S.cohort_retention(Warehouse(spark, raw_dir).fact_orders)


def customer_rfm_scores(spark: SparkSession, raw_dir: str, as_of: _dt.date = RFM_AS_OF) -> DataFrame:
    checkpoint_root(spark)
    return S.customer_rfm_scores(Warehouse(spark, raw_dir).fact_orders, as_of)


def products_bought_together(spark: SparkSession, raw_dir: str) -> DataFrame:
    return S.products_bought_together(Warehouse(spark, raw_dir).clean_orders)


def monthly_scorecard(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """The scorecard of a stored warehouse; nothing is rebuilt."""
    return S.monthly_scorecard(stored_table(spark, warehouse_dir, "orders"), stored_table(spark, warehouse_dir, "payments"))


def customer_lifetime_value_check(spark: SparkSession, raw_dir: str) -> DataFrame:
    w = Warehouse(spark, raw_dir)
    return S.lifetime_value_check(w.raw("customer_records"), w.customer_versions, w.fact_orders)
