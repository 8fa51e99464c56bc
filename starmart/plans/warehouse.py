"""The warehouse as a set of lazily built DataFrames, plus the load jobs.

``Warehouse`` derives clean tables, dimensions and facts from a folder of raw
record tables inside one session.  Every table is defined once and reused by
every report, so Spark shares scans and exchanges inside one plan.  The load
jobs write the same tables to storage: partitioned Parquet, an insert-only
merge for history tables and a partition upsert for dimensions.
"""

from __future__ import annotations

import logging
from functools import cached_property

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.config import DEFAULT_AS_OF
from starmart.functions.parsing import as_int, parse_timestamp
from starmart.operators import cleaning as C
from starmart.operators import facts as FA
from starmart.operators.commerce import NESTED_LINE_FIELDS
from starmart.operators.joins import DEFAULT_HOT_KEY_ROWS, hot_keys_of
from starmart.operators.scd2 import Scd2Spec, scd2_increment, scd2_initial, scd2_merge
from starmart.session import new_work_dir, path_exists
from starmart.sources.raw import read_records
from starmart.sources.tables import load_table, observed_rows, read_table, upsert_partitions, write_partitioned

log = logging.getLogger("starmart")

# Among clean rows sharing (id, created_at), the greatest by these columns becomes the version.
CUSTOMER_TIE_BREAK = (
    "updated_at", "source_file", "total_orders", "total_spent", "customer_segment", "email",
    "last_name", "first_name", "address", "city", "country", "phone",
)
PRODUCT_TIE_BREAK = (
    "last_updated", "source_file", "price", "cost_price", "inventory_level", "category",
    "subcategory", "product_name", "brand", "is_active",
)
CUSTOMER_SCD2 = Scd2Spec(key="customer_id", surrogate_key="sk_customer", tie_break=CUSTOMER_TIE_BREAK)
PRODUCT_SCD2 = Scd2Spec(key="product_id", surrogate_key="sk_product", tie_break=PRODUCT_TIE_BREAK)

CLEAN_COLUMNS = {
    "customers": C.CLEAN_CUSTOMER_COLUMNS,
    "products": C.CLEAN_PRODUCT_COLUMNS,
    "orders": C.CLEAN_ORDER_COLUMNS,
    "payments": C.CLEAN_PAYMENT_COLUMNS,
}
CLEAN_KEYS = {
    "customers": ["customer_id", "created_at"],
    "products": ["product_id", "created_at"],
    "orders": ["order_id", "created_at"],
    "payments": ["payment_id", "created_at"],
}
CLEAN_PARTITIONS = {
    "customers": ["creation_year", "creation_month"],
    "products": ["creation_year", "creation_month"],
    "orders": ["order_year", "order_month"],
    "payments": ["payment_year", "payment_month"],
}
RAW_TABLE = {
    "customers": "customer_records",
    "products": "product_records",
    "orders": "order_records",
    "payments": "payment_records",
}


def _names(columns):
    return [c for c, _ in columns]


DIM_CUSTOMER_COLUMNS = [c for c in _names(C.CLEAN_CUSTOMER_COLUMNS) if c != "is_current"] + [
    "sk_customer", "effective_to", "is_current",
]
DIM_PRODUCT_COLUMNS = _names(C.CLEAN_PRODUCT_COLUMNS) + ["sk_product", "effective_from", "effective_to", "is_current"]
FACT_ORDER_COLUMNS = [c for c in _names(C.CLEAN_ORDER_COLUMNS) if c != "order_items"] + ["sk_customer"]
FACT_PAYMENT_COLUMNS = [
    c for c in _names(C.CLEAN_PAYMENT_COLUMNS) if c not in ("payment_metadata", "chargeback_time_days")
] + ["ip_address", "user_agent", "device_type", "browser", "payment_hour", "payment_day_of_week", "sk_customer"]


def _types(*groups) -> dict[str, str]:
    return {name: kind for group in groups for name, kind in group}


_VERSION_TYPES = [("effective_from", "timestamp_ntz"), ("effective_to", "timestamp_ntz"), ("is_current", "boolean")]
_BOUND_TYPES = [("sk_customer", "bigint"), ("sk_product", "bigint")]
_CURATED = {
    "customers": (DIM_CUSTOMER_COLUMNS, _types(C.CLEAN_CUSTOMER_COLUMNS, _VERSION_TYPES, _BOUND_TYPES)),
    "products": (DIM_PRODUCT_COLUMNS, _types(C.CLEAN_PRODUCT_COLUMNS, _VERSION_TYPES, _BOUND_TYPES)),
    "orders": (FACT_ORDER_COLUMNS, _types(C.CLEAN_ORDER_COLUMNS, _BOUND_TYPES)),
    "order_items": (
        FA.ORDER_ITEM_FACT_COLUMNS,
        _types(C.CLEAN_ORDER_COLUMNS, NESTED_LINE_FIELDS, _BOUND_TYPES, [("line_number", "int")]),
    ),
    "payments": (
        FACT_PAYMENT_COLUMNS,
        _types(
            C.CLEAN_PAYMENT_COLUMNS, _BOUND_TYPES,
            [(c, "string") for c in ("ip_address", "user_agent", "device_type", "browser")],
            [("payment_hour", "int"), ("payment_day_of_week", "int")],
        ),
    ),
}


def curated_schema(table: str) -> T.StructType:
    """The declared columns of a dimension or fact table."""
    columns, types = _CURATED[table]
    return T.StructType.fromDDL(", ".join(f"{c} {types[c]}" for c in columns))


def clean_records(entity: str, raw: DataFrame, as_of=DEFAULT_AS_OF, run_time=None, by_month: bool = False) -> DataFrame:
    """The cleaner of one entity applied to its raw records; ``by_month`` clusters orders and payments by partition."""
    if entity == "customers":
        return C.clean_customer_records(raw, as_of, run_time)
    if entity == "products":
        return C.clean_product_records(raw, as_of)
    if entity == "orders":
        return C.clean_order_records(raw, as_of, by_month)
    if entity == "payments":
        return C.clean_payment_records(raw, by_month)
    raise ValueError(f"unknown entity {entity!r}")


def clean_schema(entity: str) -> T.StructType:
    return T.StructType.fromDDL(", ".join(f"{n} {t}" for n, t in CLEAN_COLUMNS[entity]))


def dim_customers_from(clean: DataFrame) -> DataFrame:
    return scd2_initial(clean, CUSTOMER_SCD2).select(*DIM_CUSTOMER_COLUMNS)


def dim_products_from(clean: DataFrame) -> DataFrame:
    return scd2_initial(clean, PRODUCT_SCD2).select(*DIM_PRODUCT_COLUMNS)


class Warehouse:
    """Clean tables, dimensions and facts derived from one folder of raw tables.

    ``records`` gives raw tables by name that come from elsewhere.
    """

    def __init__(
        self,
        spark: SparkSession,
        raw_dir: str,
        as_of=DEFAULT_AS_OF,
        run_time=None,
        hot_key_rows: int = DEFAULT_HOT_KEY_ROWS,
        records: dict[str, DataFrame] | None = None,
    ):
        self.spark = spark
        self.raw_dir = raw_dir
        self.as_of = as_of
        self.run_time = run_time
        self.hot_key_rows = hot_key_rows
        self.records = records or {}

    def hot_keys(self, table: str, key: str, nested: str | None = None) -> DataFrame:
        """Join keys with many raw rows, counted over a one-column scan of the raw table."""
        raw = self.raw(table)
        if nested:
            keys = raw.select(F.explode(F.col(f"{nested}.{key}")).alias(key))
        else:
            keys = raw.select(key)
        keys = keys.select(F.col(key).try_cast("int").alias(key))
        return hot_keys_of(keys, key, self.hot_key_rows)

    def raw(self, table: str) -> DataFrame:
        return self.records[table] if table in self.records else read_records(self.spark, self.raw_dir, table)

    def clean(self, entity: str) -> DataFrame:
        return clean_records(entity, self.raw(RAW_TABLE[entity]), self.as_of, self.run_time)

    @cached_property
    def clean_customers(self) -> DataFrame:
        return self.clean("customers")

    @cached_property
    def clean_products(self) -> DataFrame:
        return self.clean("products")

    @cached_property
    def clean_orders(self) -> DataFrame:
        return self.clean("orders")

    @cached_property
    def clean_payments(self) -> DataFrame:
        return self.clean("payments")

    @cached_property
    def dim_customers(self) -> DataFrame:
        return dim_customers_from(self.clean_customers)

    @cached_property
    def dim_products(self) -> DataFrame:
        return dim_products_from(self.clean_products)

    def _versions(self, entity: str, spec: Scd2Spec) -> DataFrame:
        """Key, interval and surrogate key of every version, from two columns of the raw table."""
        raw = self.raw(RAW_TABLE[entity])
        times = raw.select(as_int(spec.key).alias(spec.key), parse_timestamp(spec.ts).alias(spec.ts)).distinct()
        return scd2_initial(times, Scd2Spec(key=spec.key, surrogate_key=spec.surrogate_key))

    @cached_property
    def customer_versions(self) -> DataFrame:
        """What binding a fact to its customer version takes; numbered as ``dim_customers``."""
        return self._versions("customers", CUSTOMER_SCD2)

    @cached_property
    def product_versions(self) -> DataFrame:
        """What binding a fact to its product version takes; numbered as ``dim_products``."""
        return self._versions("products", PRODUCT_SCD2)

    @cached_property
    def latest_orders(self) -> DataFrame:
        return FA.latest_orders(self.clean_orders)

    @cached_property
    def latest_payments(self) -> DataFrame:
        return FA.latest_payments(self.clean_payments)

    @cached_property
    def fact_orders(self) -> DataFrame:
        hot = self.hot_keys("order_records", "customer_id")
        return FA.order_fact(self.latest_orders, self.customer_versions, hot_keys=hot).select(*FACT_ORDER_COLUMNS)

    @cached_property
    def fact_order_items(self) -> DataFrame:
        hot = self.hot_keys("order_records", "product_id", nested="order_items")
        return FA.order_item_fact(self.latest_orders, self.product_versions, hot_keys=hot)

    @cached_property
    def fact_orders_with_lines(self) -> DataFrame:
        """The fact orders with their nested lines."""
        hot = self.hot_keys("order_records", "customer_id")
        return FA.order_fact(self.latest_orders, self.customer_versions, keep_items=True, hot_keys=hot)

    @cached_property
    def fact_payments(self) -> DataFrame:
        hot = self.hot_keys("payment_records", "customer_id")
        return FA.payment_fact(self.latest_payments, self.customer_versions, hot_keys=hot).select(*FACT_PAYMENT_COLUMNS)


# ------------------------------------------------------------------ load jobs


def load_clean_table(
    spark: SparkSession, entity: str, raw: DataFrame, path: str, as_of=DEFAULT_AS_OF, run_time=None
) -> dict:
    """Clean one entity's raw records into its history table at ``path``.

    The first load creates the partitioned table; later loads insert only rows
    whose (id, created_at) is absent, compared NULL-safe.  Counts of rows read,
    rows after deduplication and rows inserted are gathered as observed
    metrics of the same jobs, not as extra passes.
    """
    read_obs, clean_obs = Observation(f"read_{entity}"), Observation(f"clean_{entity}")
    observed_raw = raw.observe(read_obs, F.count(F.lit(1)).alias("rows"))
    by_month = entity in ("orders", "payments") and not path_exists(spark, path)
    cleaned = clean_records(entity, observed_raw, as_of, run_time, by_month)
    cleaned = cleaned.observe(clean_obs, F.count(F.lit(1)).alias("rows"))
    report = load_table(spark, cleaned, path, CLEAN_KEYS[entity], CLEAN_PARTITIONS[entity], clustered=by_month)
    metrics = {
        "entity": entity,
        "rows_read": observed_rows(read_obs),
        "rows_deduplicated": observed_rows(clean_obs),
        "rows_inserted": report.rows_inserted,
        "created": report.created,
    }
    log.info("clean load %s", metrics)
    return metrics


def clean_table_job(spark: SparkSession, raw_dir: str, entity: str, as_of=DEFAULT_AS_OF, run_time=None) -> DataFrame:
    """Load one clean table into a fresh folder and return it as stored."""
    path = f"{new_work_dir(spark, 'clean')}/{entity}"
    load_clean_table(spark, entity, read_records(spark, raw_dir, RAW_TABLE[entity]), path, as_of, run_time)
    return read_table(spark, path, clean_schema(entity))


def load_dimension(
    spark: SparkSession, clean: DataFrame, path: str, spec: Scd2Spec, columns: list[str], schema: T.StructType | None = None
) -> dict:
    """Create the dimension, or upsert the versions past its watermark."""
    partitions = ["creation_year", "creation_month"]
    if not path_exists(spark, path):
        dim = scd2_initial(clean, spec).select(*columns)
        obs = Observation("dimension_rows")
        write_partitioned(dim.observe(obs, F.count(F.lit(1)).alias("rows")), path, partitions)
        total = observed_rows(obs)
        return {"created": True, "rows": total, "late_rows": 0, "new_rows": total}
    schema = schema or curated_schema("customers" if spec.key == "customer_id" else "products")
    current = read_table(spark, path, schema)
    inc = scd2_increment(current, clean, spec)
    if inc.new_rows:
        upsert_partitions(spark, inc.changes.select(*columns).checkpoint(), path, [spec.key, spec.from_col], partitions, schema)
    return {"created": False, "late_rows": inc.late_rows, "new_rows": inc.new_rows}


def backfill_dimension(spark: SparkSession, clean: DataFrame, path: str, spec: Scd2Spec, columns: list[str]) -> int:
    """Add the versions of ``clean`` that a stored dimension lacks, late ones included; return their number.

    Intervals that a recovered version splits are closed and reopened, and no
    stored surrogate key changes.  If nothing is missing, nothing is written.
    """
    schema = curated_schema("customers" if spec.key == "customer_id" else "products")
    merged = scd2_merge(read_table(spark, path, schema), clean, spec)
    changes = merged.changes.select(*columns).checkpoint()
    if not changes.isEmpty():
        upsert_partitions(spark, changes, path, [spec.key, spec.from_col], ["creation_year", "creation_month"], schema)
    return merged.new_rows


def dimension_report(dim: DataFrame) -> DataFrame:
    """Total versions, current versions and the current share in percent."""
    return dim.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if(F.col("is_current")).alias("current_rows"),
    ).withColumn(
        "current_pct",
        F.round(F.try_divide(F.col("current_rows") * F.lit(100).cast("decimal(20,0)"), F.col("total_rows")), 2).cast(
            "decimal(5,2)"
        ),
    )


def cutoff_ts(cutoff) -> F.Column:
    from starmart.functions.parsing import ntz_literal

    return ntz_literal(cutoff)
