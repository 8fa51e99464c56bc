"""Quality jobs over the raw tables: rule violations, batch gate and summary."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.config import DEFAULT_AS_OF
from starmart.operators import quality as Q
from starmart.plans import cleaning_jobs as CJ
from starmart.plans.warehouse import load_clean_table
from starmart.session import new_work_dir
from starmart.sources.raw import read_records

RAW_TABLES = {
    "customers": "customer_records",
    "products": "product_records",
    "orders": "order_records",
    "payments": "payment_records",
}


def raw_tables(spark: SparkSession, raw_dir: str) -> dict[str, DataFrame]:
    return {e: read_records(spark, raw_dir, t) for e, t in RAW_TABLES.items()}


def check_required_fields(spark: SparkSession, raw_dir: str) -> DataFrame:
    return Q.check_required_fields(raw_tables(spark, raw_dir))


def check_value_rules(spark: SparkSession, raw_dir: str) -> DataFrame:
    return Q.check_value_rules(raw_tables(spark, raw_dir))


def check_id_bounds(spark: SparkSession, raw_dir: str) -> DataFrame:
    return Q.check_id_bounds(raw_tables(spark, raw_dir))


def check_record_types(spark: SparkSession, raw_dir: str) -> DataFrame:
    return Q.check_record_types(read_records(spark, raw_dir, "order_records"))


def check_single_success(spark: SparkSession, raw_dir: str) -> DataFrame:
    return Q.check_single_success(read_records(spark, raw_dir, "payment_records"))


def check_excess_failures(spark: SparkSession, raw_dir: str) -> DataFrame:
    return Q.check_excess_failures(read_records(spark, raw_dir, "payment_records"))


def quality_gate(spark: SparkSession, raw_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Judge every batch file, load the accepted ones into the clean tables, and keep the violations.

    The verdicts are stored under ``quality/gate`` and the violations under
    ``quality/violations`` of the warehouse folder, a fresh one unless given.
    Records of rejected files reach no clean table.
    """
    out = warehouse_dir or new_work_dir(spark, "gated")
    raws = raw_tables(spark, raw_dir)
    Q.quality_gate(raws).write.mode("overwrite").parquet(f"{out}/quality/gate")
    Q.gate_violations(raws).write.mode("overwrite").parquet(f"{out}/quality/violations")
    gate = spark.read.parquet(f"{out}/quality/gate")
    for entity, raw in raws.items():
        load_clean_table(spark, entity, Q.accepted_records(raw, gate.where(F.col("entity") == entity)), f"{out}/clean/{entity}")
    return gate


def flag_tables(spark: SparkSession, raw_dir: str, as_of=DEFAULT_AS_OF) -> dict[str, DataFrame]:
    """Boolean flag columns of every distinct raw record, per entity."""
    customers = CJ.customer_age_recency(spark, raw_dir, as_of).select("inactive_customer")
    products = CJ.product_flags(spark, raw_dir, as_of)
    orders = CJ.order_flags(spark, raw_dir, as_of)
    payments = CJ.payment_repairs_flags(spark, raw_dir)
    return {"customers": customers, "products": products, "orders": orders, "payments": payments}


def flag_tables_from(deduped: dict[str, DataFrame], as_of=DEFAULT_AS_OF) -> dict[str, DataFrame]:
    """Flag columns computed from already deduplicated raw records, per entity."""
    from starmart.operators import cleaning as C

    customers = C.type_customers(deduped["customers"])
    customers = customers.withColumns(C.customer_age_columns(customers, as_of)).select("inactive_customer")
    products = C.type_products(deduped["products"])
    products = products.withColumns(C.product_repair_columns(products))
    products = products.withColumns(C.product_flag_columns(products, as_of)).select(
        "low_stock_flag", "old_product_flag", "low_rating_flag", "status_inconsistency_flag", "invalid_dimensions_flag"
    )
    orders = C.type_orders(deduped["orders"])
    orders = orders.withColumns(C.order_lead_time_columns(orders, as_of))
    orders = orders.withColumns(C.order_repair_columns(orders))
    orders = orders.withColumns(C.order_flag_columns(orders)).select(*C.order_flag_columns(orders).keys())
    payments = C.derive_payments(C.type_payments(deduped["payments"])).select(
        "missing_payment_date_flag", "missing_chargeback_date_flag", "long_chargeback_time_flag",
        "negative_net_amount_flag", "status_inconsistency_flag",
    )
    return {"customers": customers, "products": products, "orders": orders, "payments": payments}


def quality_summary_of(raws: dict[str, DataFrame], as_of=DEFAULT_AS_OF) -> DataFrame:
    """Every flag and rule count over distinct records."""
    from starmart.operators.cleaning import dedup_exact

    deduped = {e: dedup_exact(r) for e, r in raws.items()}
    return Q.quality_summary(raws, flag_tables_from(deduped, as_of))


def quality_summary(spark: SparkSession, raw_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return quality_summary_of(raw_tables(spark, raw_dir), as_of)
