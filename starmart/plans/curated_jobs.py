"""Dimension and fact loads, single and in two batches, and the whole warehouse.

Each job writes partitioned Parquet tables into a folder (a fresh one under
the shared checkpoint folder unless given) and returns what it stored.  Row
counts of each stage are gathered as observed metrics of the writing job.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.config import DEFAULT_AS_OF, DEFAULT_CUTOFF
from starmart.operators import facts as FA
from starmart.operators.scd2 import Scd2Spec, scd2_initial
from starmart.operators.windows import latest_stored
from starmart.plans.warehouse import (
    CUSTOMER_SCD2,
    DIM_CUSTOMER_COLUMNS,
    DIM_PRODUCT_COLUMNS,
    FACT_ORDER_COLUMNS,
    FACT_PAYMENT_COLUMNS,
    PRODUCT_SCD2,
    RAW_TABLE,
    Warehouse,
    clean_schema,
    curated_schema,
    cutoff_ts,
    dimension_report,
    load_clean_table,
    load_dimension,
)
from starmart.operators.incremental import filter_after_watermark
from starmart.session import new_work_dir
from starmart.sources.tables import check_paths, load_table, observed_rows, read_table

log = logging.getLogger("starmart")

FACT_KEYS = {
    "orders": ["order_id", "created_at"],
    "order_items": ["order_id", "created_at", "product_id"],
    "payments": ["payment_id", "created_at"],
}
FACT_PARTITIONS = {
    "orders": ["order_year", "order_month"],
    "order_items": ["order_year", "order_month"],
    "payments": ["payment_year", "payment_month"],
}


def _stored(spark: SparkSession, path: str, table: str) -> DataFrame:
    """A written dimension or fact in its declared columns."""
    return read_table(spark, path, curated_schema(table))


def _observed(df: DataFrame, name: str) -> tuple[DataFrame, Observation]:
    obs = Observation(name)
    return df.observe(obs, F.count(F.lit(1)).alias("rows")), obs


# ---------------------------------------------------------------- dimensions


def dim_customers(spark: SparkSession, raw_dir: str, as_of=DEFAULT_AS_OF, path: str | None = None) -> DataFrame:
    """Build and store the customer dimension; report total, current and current share."""
    w = Warehouse(spark, raw_dir, as_of)
    path = path or f"{new_work_dir(spark, 'dim')}/customers"
    load_dimension(spark, w.clean_customers, path, CUSTOMER_SCD2, DIM_CUSTOMER_COLUMNS)
    stored = _stored(spark, path, "customers")
    log.info("customers dimension %s", dimension_report(stored).first().asDict())
    return stored


def dim_products(spark: SparkSession, raw_dir: str, as_of=DEFAULT_AS_OF, path: str | None = None) -> DataFrame:
    w = Warehouse(spark, raw_dir, as_of)
    path = path or f"{new_work_dir(spark, 'dim')}/products"
    load_dimension(spark, w.clean_products, path, PRODUCT_SCD2, DIM_PRODUCT_COLUMNS)
    stored = _stored(spark, path, "products")
    log.info("products dimension %s", dimension_report(stored).first().asDict())
    return stored


def scd2_incremental(spark: SparkSession, raw_dir: str, cutoff=DEFAULT_CUTOFF, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Customer dimension loaded in two batches split at ``cutoff``; the second is incremental."""
    w = Warehouse(spark, raw_dir, as_of)
    clean = w.clean_customers
    cut = cutoff_ts(cutoff)
    first = clean.where(F.col("created_at") < cut)
    second = clean.where(~(F.col("created_at") < cut) | F.col("created_at").isNull())
    path = f"{new_work_dir(spark, 'dim')}/customers"
    load_dimension(spark, first, path, CUSTOMER_SCD2, DIM_CUSTOMER_COLUMNS)
    report = load_dimension(spark, second, path, CUSTOMER_SCD2, DIM_CUSTOMER_COLUMNS)
    log.info("second customer load: %s", report)
    return _stored(spark, path, "customers").select(
        "customer_id", "sk_customer", "effective_from", "effective_to", "is_current"
    )


CUSTOM_SCD2 = Scd2Spec(
    key="product_id", from_col="valid_from", to_col="valid_to", flag_col="is_current", tie_break=PRODUCT_SCD2.tie_break
)
CUSTOM_COLUMNS = ["product_id", "product_uuid", "price", "category", "valid_from", "valid_to", "is_current"]


def scd2_custom_columns(spark: SparkSession, raw_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Product history with caller-named validity columns and no surrogate key."""
    return scd2_initial(Warehouse(spark, raw_dir, as_of).clean_products, CUSTOM_SCD2).select(*CUSTOM_COLUMNS)


def scd2_custom_columns_incremental(
    spark: SparkSession, raw_dir: str, cutoff=DEFAULT_CUTOFF, as_of=DEFAULT_AS_OF, path: str | None = None
) -> DataFrame:
    """The same history loaded in two batches split at ``cutoff``, the second past the watermark."""
    path = path or f"{new_work_dir(spark, 'dim')}/product_history"
    check_paths(raw_dir, path)
    clean = Warehouse(spark, raw_dir, as_of).clean_products
    columns = [*CUSTOM_COLUMNS, "created_at", "creation_year", "creation_month"]
    types = {f.name: f.dataType.simpleString() for f in curated_schema("products").fields}
    schema = T.StructType.fromDDL(", ".join(f"{c} {types.get(c, 'timestamp_ntz')}" for c in columns))
    load_dimension(spark, clean.where(F.col("created_at") < cutoff_ts(cutoff)), path, CUSTOM_SCD2, columns, schema)
    load_dimension(spark, clean, path, CUSTOM_SCD2, columns, schema)
    return read_table(spark, path, schema).select(*CUSTOM_COLUMNS)


# ---------------------------------------------------------------- facts


def _write_fact(spark: SparkSession, df: DataFrame, fact: str, path: str) -> int:
    report = load_table(spark, df, path, FACT_KEYS[fact], FACT_PARTITIONS[fact])
    return report.rows_inserted


def fact_orders(spark: SparkSession, raw_dir: str, as_of=DEFAULT_AS_OF, path: str | None = None) -> DataFrame:
    """Load the order fact; report input, latest, joined rows and orphans."""
    w = Warehouse(spark, raw_dir, as_of)
    clean, clean_obs = _observed(w.clean_orders, "clean_orders")
    latest, latest_obs = _observed(FA.latest_orders(clean), "latest_orders")
    hot = w.hot_keys("order_records", "customer_id")
    fact = FA.order_fact(latest, w.customer_versions, hot_keys=hot).select(*FACT_ORDER_COLUMNS)
    path = path or f"{new_work_dir(spark, 'fact')}/orders"
    written = _write_fact(spark, fact, "orders", path)
    counts = {
        "input": observed_rows(clean_obs),
        "latest": observed_rows(latest_obs),
        "joined": written,
    }
    counts["orphans"] = counts["latest"] - written
    log.info("order fact load %s", counts)
    return _stored(spark, path, "orders")


def fact_order_items(spark: SparkSession, raw_dir: str, as_of=DEFAULT_AS_OF, path: str | None = None) -> DataFrame:
    w = Warehouse(spark, raw_dir, as_of)
    lines, lines_obs = _observed(FA.explode_order_items(w.latest_orders), "exploded_lines")
    hot = w.hot_keys("order_records", "product_id", nested="order_items")
    from starmart.operators.joins import point_in_time_join

    fact = point_in_time_join(lines, w.product_versions, "product_id", "created_at", "sk_product", hot_keys=hot).select(
        *FA.ORDER_ITEM_FACT_COLUMNS
    )
    path = path or f"{new_work_dir(spark, 'fact')}/order_items"
    written = _write_fact(spark, fact, "order_items", path)
    log.info("order line fact load %s", {"exploded": observed_rows(lines_obs), "joined": written})
    return _stored(spark, path, "order_items")


def fact_payments(spark: SparkSession, raw_dir: str, as_of=DEFAULT_AS_OF, path: str | None = None) -> DataFrame:
    w = Warehouse(spark, raw_dir, as_of)
    fact = w.fact_payments
    path = path or f"{new_work_dir(spark, 'fact')}/payments"
    written = _write_fact(spark, fact, "payments", path)
    stored = _stored(spark, path, "payments")
    coverage = stored.agg(F.count(F.lit(1)).alias("total"), F.count("sk_customer").alias("with_key")).first()
    log.info("payment fact load %s", {"written": written, **coverage.asDict()})
    return stored


def _two_batch_fact(spark: SparkSession, w: Warehouse, fact: str, cutoff) -> DataFrame:
    cut = cutoff_ts(cutoff)
    if fact == "payments":
        clean = w.clean_payments
    else:
        clean = w.clean_orders

    def bind(rows: DataFrame) -> DataFrame:
        if fact == "orders":
            hot = w.hot_keys("order_records", "customer_id")
            return FA.order_fact(FA.latest_orders(rows), w.customer_versions, hot_keys=hot).select(*FACT_ORDER_COLUMNS)
        if fact == "order_items":
            hot = w.hot_keys("order_records", "product_id", nested="order_items")
            return FA.order_item_fact(FA.latest_orders(rows), w.product_versions, hot_keys=hot)
        hot = w.hot_keys("payment_records", "customer_id")
        return FA.payment_fact(FA.latest_payments(rows), w.customer_versions, hot_keys=hot).select(*FACT_PAYMENT_COLUMNS)

    path = f"{new_work_dir(spark, 'fact')}/{fact}"
    first = clean.where(F.col("created_at") < cut)
    _write_fact(spark, bind(first), fact, path)
    rest = clean.where(~(F.col("created_at") < cut) | F.col("created_at").isNull())
    past, _ = filter_after_watermark(rest, _stored(spark, path, fact), "created_at")
    past, past_obs = _observed(past, f"past_watermark_{fact}")
    inserted = _write_fact(spark, bind(past), fact, path)
    log.info("second %s load %s", fact, {"past_watermark": observed_rows(past_obs), "inserted": inserted})
    return _stored(spark, path, fact)


def fact_incremental(spark: SparkSession, raw_dir: str, cutoff=DEFAULT_CUTOFF, as_of=DEFAULT_AS_OF) -> DataFrame:
    w = Warehouse(spark, raw_dir, as_of)
    return _two_batch_fact(spark, w, "orders", cutoff)


def fact_order_items_incremental(spark: SparkSession, raw_dir: str, cutoff=DEFAULT_CUTOFF, as_of=DEFAULT_AS_OF) -> DataFrame:
    w = Warehouse(spark, raw_dir, as_of)
    return _two_batch_fact(spark, w, "order_items", cutoff).select(
        "order_id", "created_at", "line_number", "product_id", "sk_product", "quantity", "line_total"
    )


def fact_payments_incremental(spark: SparkSession, raw_dir: str, cutoff=DEFAULT_CUTOFF, as_of=DEFAULT_AS_OF) -> DataFrame:
    w = Warehouse(spark, raw_dir, as_of)
    return _two_batch_fact(spark, w, "payments", cutoff).select(
        "payment_id", "created_at", "customer_id", "sk_customer", "payment_status", "order_amount"
    )


# ---------------------------------------------------------------- the warehouse

CURATED_TABLES = ["customers", "products", "orders", "order_items", "payments"]
CLEAN_TABLES = ["customers", "products", "orders", "payments"]


def build_warehouse_tables(
    spark: SparkSession, raw_dir: str, warehouse_dir: str, as_of=DEFAULT_AS_OF, run_time=None
) -> dict[str, str]:
    """Build the warehouse from a folder of raw tables; returns the path of every table by name."""
    check_paths(raw_dir, warehouse_dir)
    return load_warehouse(Warehouse(spark, raw_dir, as_of, run_time), warehouse_dir)


def load_warehouse(w: Warehouse, warehouse_dir: str) -> dict[str, str]:
    """Clean four entities, check quality, build both dimensions, then the three facts.

    Every step loads into its table: a first run creates it, a rerun over the
    same input inserts nothing, so the warehouse is idempotent.  Returns the
    path of every table by name.
    """
    from starmart.plans.quality_jobs import quality_summary_of

    spark, paths = w.spark, {}
    for entity in CLEAN_TABLES:
        path = f"{warehouse_dir}/clean/{entity}"
        load_clean_table(spark, entity, w.raw(RAW_TABLE[entity]), path, w.as_of, w.run_time)
        paths[f"{entity}_clean"] = path
    summary = quality_summary_of({e: w.raw(RAW_TABLE[e]) for e in CLEAN_TABLES}, w.as_of)
    log.info("quality summary: %s", [r.asDict() for r in summary.where("kind = 'error'").collect()])
    stored_clean = {e: read_table(spark, paths[f"{e}_clean"], clean_schema(e)) for e in CLEAN_TABLES}
    dims = {
        "customers": (stored_clean["customers"], CUSTOMER_SCD2, DIM_CUSTOMER_COLUMNS),
        "products": (stored_clean["products"], PRODUCT_SCD2, DIM_PRODUCT_COLUMNS),
    }
    for name, (clean, spec, columns) in dims.items():
        path = f"{warehouse_dir}/curated/{name}"
        load_dimension(spark, clean, path, spec, columns)
        paths[name] = path
    dim_c = _stored(spark, paths["customers"], "customers")
    dim_p = _stored(spark, paths["products"], "products")
    latest_o = latest_stored(stored_clean["orders"], "order_id", "created_at", FA.ORDER_TIE_BREAK)
    latest_p = latest_stored(stored_clean["payments"], "payment_id", "created_at", FA.PAYMENT_TIE_BREAK)
    facts = {
        "orders": FA.order_fact(latest_o, dim_c, hot_keys=w.hot_keys("order_records", "customer_id")).select(
            *FACT_ORDER_COLUMNS
        ),
        "order_items": FA.order_item_fact(
            latest_o, dim_p, hot_keys=w.hot_keys("order_records", "product_id", nested="order_items")
        ),
        "payments": FA.payment_fact(latest_p, dim_c, hot_keys=w.hot_keys("payment_records", "customer_id")).select(
            *FACT_PAYMENT_COLUMNS
        ),
    }
    for name, df in facts.items():
        path = f"{warehouse_dir}/curated/{name}"
        _write_fact(spark, df, name, path)
        paths[name] = path
    return paths


WAREHOUSE_TABLE_ORDER = [
    "customers_clean", "products_clean", "orders_clean", "payments_clean",
    "customers", "products", "orders", "order_items", "payments",
]


def _any_stored(spark: SparkSession, name: str, path: str) -> DataFrame:
    clean = name.removesuffix("_clean")
    return read_table(spark, path, clean_schema(clean) if clean != name else curated_schema(name))


def warehouse_row_counts(spark: SparkSession, paths: dict[str, str]) -> DataFrame:
    """Row count of every stored table, one row per table."""
    rows = [(name, _any_stored(spark, name, path).count()) for name, path in ((n, paths[n]) for n in WAREHOUSE_TABLE_ORDER)]
    return spark.createDataFrame(rows, "table_name string, row_count bigint")


def build_warehouse(
    spark: SparkSession, raw_dir: str, warehouse_dir: str | None = None, as_of=DEFAULT_AS_OF, run_time=None
) -> DataFrame:
    warehouse_dir = warehouse_dir or new_work_dir(spark, "warehouse")
    paths = build_warehouse_tables(spark, raw_dir, warehouse_dir, as_of, run_time)
    return warehouse_row_counts(spark, paths)


__all__ = [
    "build_warehouse", "dim_customers", "dim_products", "fact_incremental", "fact_order_items",
    "fact_order_items_incremental", "fact_orders", "fact_payments", "fact_payments_incremental",
    "scd2_custom_columns", "scd2_incremental",
]
