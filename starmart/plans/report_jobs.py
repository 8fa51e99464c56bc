"""Report jobs: each builds the warehouse tables it needs from the raw folder and reports on them."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession

from starmart.config import DEFAULT_AS_OF
from starmart.operators import reports as R
from starmart.plans.warehouse import Warehouse
from starmart.sources.raw import read_records

DEFAULT_SINCE = _dt.date(2024, 1, 1)


def _w(spark, raw_dir, as_of=DEFAULT_AS_OF) -> Warehouse:
    return Warehouse(spark, raw_dir, as_of)


def category_sales(spark: SparkSession, raw_dir: str) -> DataFrame:
    w = _w(spark, raw_dir)
    hot = w.hot_keys("order_records", "product_id", nested="order_items")
    return R.category_sales(w.fact_orders_with_lines, w.dim_products, hot)


def revenue_by_category(spark: SparkSession, raw_dir: str) -> DataFrame:
    return R.revenue_by_category(_w(spark, raw_dir).fact_order_items)


def dimension_summary(spark: SparkSession, raw_dir: str) -> DataFrame:
    w = _w(spark, raw_dir)
    return R.dimension_summary({"customers": w.dim_customers, "products": w.dim_products})


def surrogate_key_coverage(spark: SparkSession, raw_dir: str) -> DataFrame:
    w = _w(spark, raw_dir)
    return R.surrogate_key_coverage(
        {
            "orders": (w.fact_orders, "sk_customer"),
            "order_items": (w.fact_order_items, "sk_product"),
            "payments": (w.fact_payments, "sk_customer"),
        }
    )


def partition_distribution(spark: SparkSession, raw_dir: str) -> DataFrame:
    w = _w(spark, raw_dir)
    return R.partition_distribution(
        {
            "order_items": (w.fact_order_items, "order_year", "order_month"),
            "payments": (w.fact_payments, "payment_year", "payment_month"),
        }
    )


def payment_status_distribution(spark: SparkSession, raw_dir: str) -> DataFrame:
    return R.payment_status_distribution(_w(spark, raw_dir).fact_payments)


def payment_outcome_matrix(spark: SparkSession, raw_dir: str) -> DataFrame:
    return R.payment_outcome_matrix(_w(spark, raw_dir).fact_payments)


def top_customer_by_payments(spark: SparkSession, raw_dir: str, k: int = 1) -> DataFrame:
    return R.top_customers_by_payments(_w(spark, raw_dir).fact_payments, k)


def customer_payment_timeline(spark: SparkSession, raw_dir: str, customer_id: int | None = None) -> DataFrame:
    return R.customer_payment_timeline(_w(spark, raw_dir).fact_payments, customer_id)


def customer_version_history(spark: SparkSession, raw_dir: str, customer_id: int = 1) -> DataFrame:
    return R.customer_version_history(_w(spark, raw_dir).dim_customers, customer_id)


def customer_order_history(spark: SparkSession, raw_dir: str, since=DEFAULT_SINCE) -> DataFrame:
    w = _w(spark, raw_dir)
    return R.customer_order_history(w.fact_orders, w.dim_customers, since)


def current_customers(spark: SparkSession, raw_dir: str) -> DataFrame:
    return R.current_customers(_w(spark, raw_dir).dim_customers)


def dimension_sample(spark: SparkSession, raw_dir: str) -> DataFrame:
    dim = _w(spark, raw_dir).dim_customers
    return R.ordered_sample(dim, ["customer_id", "effective_from"], 10).select(
        "customer_id", "sk_customer", "effective_from", "effective_to", "is_current"
    )


def table_preview(spark: SparkSession, raw_dir: str) -> DataFrame:
    fact = _w(spark, raw_dir).fact_orders
    return R.ordered_sample(fact, ["order_id"], 5).select(
        "order_id", "customer_id", "sk_customer", "order_date", "order_status", "total_amount"
    )


def grain_check(spark: SparkSession, raw_dir: str) -> DataFrame:
    tables = ["customer_records", "product_records", "order_records", "payment_records"]
    return R.grain_check({t: read_records(spark, raw_dir, t) for t in tables})


def customer_segment_migration(spark: SparkSession, raw_dir: str) -> DataFrame:
    return R.customer_segment_migration(_w(spark, raw_dir).dim_customers)


def product_price_history(spark: SparkSession, raw_dir: str) -> DataFrame:
    return R.product_price_history(_w(spark, raw_dir).dim_products)


def fulfillment_sla_report(spark: SparkSession, raw_dir: str) -> DataFrame:
    return R.fulfillment_sla_report(_w(spark, raw_dir).fact_orders)


def inventory_valuation_by_category(spark: SparkSession, raw_dir: str) -> DataFrame:
    return R.inventory_valuation_by_category(_w(spark, raw_dir).dim_products)


def monthly_payment_revenue(spark: SparkSession, raw_dir: str) -> DataFrame:
    return R.monthly_payment_revenue(_w(spark, raw_dir).fact_payments)


def chargeback_report(spark: SparkSession, raw_dir: str) -> DataFrame:
    return R.chargeback_report(_w(spark, raw_dir).fact_payments)


def fraud_risk_distribution(spark: SparkSession, raw_dir: str) -> DataFrame:
    return R.fraud_risk_distribution(_w(spark, raw_dir).fact_payments)


def gateway_fee_summary(spark: SparkSession, raw_dir: str) -> DataFrame:
    return R.gateway_fee_summary(_w(spark, raw_dir).fact_payments)


def payment_reconciliation(spark: SparkSession, raw_dir: str) -> DataFrame:
    w = _w(spark, raw_dir)
    return R.payment_reconciliation(w.fact_orders, w.fact_payments)


def customer_spend_rollup(spark: SparkSession, raw_dir: str) -> DataFrame:
    w = _w(spark, raw_dir)
    return R.customer_spend_rollup(w.fact_orders, w.dim_customers)


def orphan_facts(spark: SparkSession, raw_dir: str) -> DataFrame:
    w = _w(spark, raw_dir)
    return R.orphan_facts(
        {"orders": (w.latest_orders, "order_id"), "payments": (w.latest_payments, "payment_id")}, w.customer_versions
    )


def scd2_integrity_check(spark: SparkSession, raw_dir: str) -> DataFrame:
    w = _w(spark, raw_dir)
    return R.scd2_integrity_check(
        {
            "customers": (w.dim_customers, "customer_id", "sk_customer"),
            "products": (w.dim_products, "product_id", "sk_product"),
        }
    )


def list_partitions(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Year and month partitions of the stored order fact with their row counts."""
    from starmart.plans.curated_jobs import fact_orders

    return R.list_partitions(fact_orders(spark, raw_dir))


def load_watermarks(spark: SparkSession, raw_dir: str) -> DataFrame:
    w = _w(spark, raw_dir)
    clean = {
        "customers": w.clean_customers,
        "products": w.clean_products,
        "orders": w.clean_orders,
        "payments": w.clean_payments,
    }
    dims = {"customers": (w.dim_customers, "sk_customer"), "products": (w.dim_products, "sk_product")}
    return R.load_watermarks(clean, dims)


def stage_row_counts(spark: SparkSession, raw_dir: str) -> DataFrame:
    from starmart.operators.facts import explode_order_items

    w = _w(spark, raw_dir)
    orphans = R.orphan_facts({"orders": (w.latest_orders, "order_id")}, w.customer_versions)
    return R.stage_counts(
        {
            "clean": w.clean_orders,
            "latest": w.latest_orders,
            "joined_orders": w.fact_orders,
            "exploded": explode_order_items(w.latest_orders),
            "joined_lines": w.fact_order_items,
            "orphan_orders": orphans,
        }
    )


def late_rows_report(spark: SparkSession, raw_dir: str) -> DataFrame:
    records = {
        "customers": read_records(spark, raw_dir, "customer_records"),
        "products": read_records(spark, raw_dir, "product_records"),
        "orders": read_records(spark, raw_dir, "order_records"),
        "payments": read_records(spark, raw_dir, "payment_records"),
    }
    return R.late_rows_report(records, read_records(spark, raw_dir, "landing_log"))


DEFAULT_SNAPSHOT = _dt.datetime(2024, 7, 1)


def customers_as_of(spark: SparkSession, raw_dir: str, at=DEFAULT_SNAPSHOT) -> DataFrame:
    """Every customer's version valid at ``at``, as a report would have seen it then."""
    dim = _w(spark, raw_dir).dim_customers
    return R.dimension_as_of(dim, at).select(
        "customer_id", "sk_customer", "effective_from", "effective_to", "customer_segment", "email"
    )


def order_revision_history(spark: SparkSession, raw_dir: str) -> DataFrame:
    return R.order_revision_history(_w(spark, raw_dir).clean_orders)
