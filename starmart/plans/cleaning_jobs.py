"""Cleaning jobs and the per-record rule sets they are made of.

The clean jobs write each entity's history table and return it as stored.
The rule jobs compute one rule set for every distinct raw record, keyed by
the raw id, uuid and load time text, with the same expressions the cleaners
use.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.config import DEFAULT_AS_OF
from starmart.operators import cleaning as C
from starmart.plans.warehouse import clean_table_job
from starmart.sources.raw import read_records


def clean_customers(spark: SparkSession, raw_dir: str, as_of=DEFAULT_AS_OF, run_time=None) -> DataFrame:
    return clean_table_job(spark, raw_dir, "customers", as_of, run_time)


def clean_products(spark: SparkSession, raw_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return clean_table_job(spark, raw_dir, "products", as_of)


def clean_orders(spark: SparkSession, raw_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return clean_table_job(spark, raw_dir, "orders", as_of)


def clean_payments(spark: SparkSession, raw_dir: str) -> DataFrame:
    return clean_table_job(spark, raw_dir, "payments")


def _typed_with_raw_keys(raw: DataFrame, typer, id_col: str, uuid_col: str | None) -> DataFrame:
    """Distinct raw records, typed, still carrying their raw id and load time text."""
    keep = {"__raw_id": F.col(id_col), "__raw_created_at": F.col("created_at")}
    return typer(C.dedup_exact(raw).withColumns(keep))


def _keys(id_col: str, uuid_col: str | None) -> list:
    cols = [F.col("__raw_id").alias(id_col)]
    if uuid_col:
        cols.append(F.col(uuid_col))
    cols.append(F.col("__raw_created_at").alias("created_at"))
    return cols


def _select(df: DataFrame, id_col: str, uuid_col: str | None, columns: list[tuple[str, str]]) -> DataFrame:
    current = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    cols = [F.col(n) if current.get(n) == t else F.col(n).cast(t).alias(n) for n, t in columns]
    return df.select(*_keys(id_col, uuid_col), *cols)


# ---------------------------------------------------------------- customers


def _customers(spark, raw_dir):
    return _typed_with_raw_keys(read_records(spark, raw_dir, "customer_records"), C.type_customers, "customer_id", "customer_uuid")


def customer_contact_fields(spark: SparkSession, raw_dir: str) -> DataFrame:
    t = _customers(spark, raw_dir)
    t = t.withColumns(C.customer_contact_columns(t))
    cols = [("name", "string"), ("full_address", "string"), ("email_domain", "string"), ("phone_clean", "string")]
    return _select(t, "customer_id", "customer_uuid", cols)


def customer_age_recency(spark: SparkSession, raw_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    t = _customers(spark, raw_dir)
    t = t.withColumns(C.customer_age_columns(t, as_of))
    cols = [
        ("customer_age", "bigint"), ("customer_tenure_days", "int"), ("days_since_update", "int"),
        ("days_since_last_login", "int"), ("inactive_customer", "boolean"),
    ]
    return _select(t, "customer_id", "customer_uuid", cols)


def customer_spend(spark: SparkSession, raw_dir: str) -> DataFrame:
    t = _customers(spark, raw_dir)
    t = t.withColumns(C.customer_spend_columns(t))
    cols = [("total_orders", "int"), ("avg_spent_per_order", "decimal(12,2)"), ("total_spent_clean", "decimal(12,2)")]
    return _select(t, "customer_id", "customer_uuid", cols)


# ---------------------------------------------------------------- products


def _products(spark, raw_dir):
    return _typed_with_raw_keys(read_records(spark, raw_dir, "product_records"), C.type_products, "product_id", "product_uuid")


def product_profit_age(spark: SparkSession, raw_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    t = _products(spark, raw_dir)
    t = t.withColumns(C.product_profit_columns(t, as_of))
    cols = [
        ("profit_per_unit", "decimal(10,2)"), ("total_profit_potential", "decimal(14,2)"),
        ("product_age_days", "int"), ("days_since_update", "int"),
    ]
    return _select(t, "product_id", "product_uuid", cols)


def product_bands(spark: SparkSession, raw_dir: str) -> DataFrame:
    t = _products(spark, raw_dir)
    t = t.withColumns(C.product_band_columns(t))
    return _select(t, "product_id", "product_uuid", [("price_category", "string"), ("weight_category", "string")])


def product_dimensions(spark: SparkSession, raw_dir: str) -> DataFrame:
    t = _products(spark, raw_dir)
    t = t.withColumns(C.product_dimension_columns(t))
    cols = [
        ("dimensions_parsed", "array<string>"), ("length_cm", "decimal(8,2)"), ("width_cm", "decimal(8,2)"),
        ("height_cm", "decimal(8,2)"), ("volume_cm3", "decimal(12,3)"), ("dimensions_ratio", "decimal(8,2)"),
    ]
    return _select(t, "product_id", "product_uuid", cols)


def product_repairs(spark: SparkSession, raw_dir: str) -> DataFrame:
    t = _products(spark, raw_dir)
    t = t.withColumns(C.product_repair_columns(t))
    cols = [
        ("margin", "decimal(8,4)"), ("product_rating", "decimal(3,2)"), ("review_count", "int"),
        ("weight", "decimal(8,3)"),
    ]
    return _select(t, "product_id", "product_uuid", cols)


def product_flags(spark: SparkSession, raw_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    t = _products(spark, raw_dir)
    t = t.withColumns(C.product_repair_columns(t))
    t = t.withColumns(C.product_flag_columns(t, as_of))
    cols = [
        ("low_stock_flag", "boolean"), ("old_product_flag", "boolean"), ("low_rating_flag", "boolean"),
        ("status_inconsistency_flag", "boolean"), ("invalid_dimensions_flag", "boolean"),
    ]
    return _select(t, "product_id", "product_uuid", cols)


# ---------------------------------------------------------------- orders


def _orders(spark, raw_dir):
    return _typed_with_raw_keys(read_records(spark, raw_dir, "order_records"), C.type_orders, "order_id", "order_uuid")


def order_lead_times(spark: SparkSession, raw_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    t = _orders(spark, raw_dir)
    t = t.withColumns(C.order_lead_time_columns(t, as_of))
    cols = [("order_age_days", "int"), ("fulfillment_time_days", "int"), ("delivery_time_days", "int")]
    return _select(t, "order_id", "order_uuid", cols)


def order_repairs(spark: SparkSession, raw_dir: str) -> DataFrame:
    t = _orders(spark, raw_dir)
    t = t.withColumns(C.order_repair_columns(t))
    cols = [
        (c, "decimal(10,2)")
        for c in ("total_amount", "subtotal", "shipping_cost", "discount_amount", "tax_amount", "discount_percentage", "tax_rate")
    ]
    return _select(t, "order_id", "order_uuid", cols)


def order_flags(spark: SparkSession, raw_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    t = _orders(spark, raw_dir)
    t = t.withColumns(C.order_lead_time_columns(t, as_of))
    t = t.withColumns(C.order_repair_columns(t))
    t = t.withColumns(C.order_flag_columns(t))
    cols = [
        (c, "boolean")
        for c in (
            "high_discount_flag", "missing_fulfillment_flag", "missing_delivery_flag", "long_fulfillment_flag",
            "long_delivery_flag", "cancelled_with_shipping_flag", "status_inconsistency_flag",
        )
    ]
    return _select(t, "order_id", "order_uuid", cols)


# ---------------------------------------------------------------- payments


def _payments(spark, raw_dir):
    return _typed_with_raw_keys(read_records(spark, raw_dir, "payment_records"), C.type_payments, "payment_id", None)


def payment_timing(spark: SparkSession, raw_dir: str) -> DataFrame:
    t = _payments(spark, raw_dir)
    t = t.withColumns(C.payment_timing_columns(t))
    return _select(t, "payment_id", None, [("payment_timestamp", "timestamp_ntz"), ("chargeback_time_days", "int")])


def payment_status_flags(spark: SparkSession, raw_dir: str) -> DataFrame:
    t = _payments(spark, raw_dir)
    t = t.withColumns(C.payment_status_columns(t))
    cols = [(c, "boolean") for c in ("is_successful_payment", "is_failed_payment", "is_pending_payment", "has_chargeback")]
    return _select(t, "payment_id", None, cols)


def fraud_risk_level(spark: SparkSession, raw_dir: str) -> DataFrame:
    t = _payments(spark, raw_dir)
    t = t.withColumns({"fraud_score_rounded": F.col("fraud_score"), "fraud_risk_level": C.fraud_risk_column(F.col("fraud_score"))})
    return _select(t, "payment_id", None, [("fraud_score_rounded", "decimal(10,2)"), ("fraud_risk_level", "string")])


def payment_repairs_flags(spark: SparkSession, raw_dir: str) -> DataFrame:
    t = C.derive_payments(_payments(spark, raw_dir))
    cols = [
        ("order_amount", "decimal(10,2)"), ("net_amount", "decimal(10,2)"), ("transaction_fee", "decimal(10,2)"),
        ("chargeback_amount", "decimal(10,2)"), ("fraud_score", "decimal(10,2)"), ("transaction_fee_rate", "decimal(6,4)"),
        ("missing_payment_date_flag", "boolean"), ("missing_chargeback_date_flag", "boolean"),
        ("long_chargeback_time_flag", "boolean"), ("negative_net_amount_flag", "boolean"),
        ("status_inconsistency_flag", "boolean"),
    ]
    return _select(t, "payment_id", None, cols)
