"""Landing, export, schema conformance and catalog jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from starmart import schemas
from starmart.session import new_work_dir
from starmart.sources import catalog as CT
from starmart.sources import exports as EX
from starmart.sources.raw import conform_to_schema as conform
from starmart.sources.raw import read_records

# Declared order table schema of the catalog, read by column name from raw records.
DECLARED_ORDER_SCHEMA = (
    "order_id bigint, customer_id bigint, order_date date, order_status string, total_amount decimal(12,2), "
    "grand_total decimal(12,2), shipping_amount decimal(12,2), shipping_city string, created_at timestamp_ntz"
)


def land_raw_json(spark: SparkSession, raw_dir: str, folder: str | None = None, batch_size: int = 50_000) -> DataFrame:
    """Land customer records as bounded JSON batches and read them back."""
    records = read_records(spark, raw_dir, "customer_records")
    folder = folder or f"{new_work_dir(spark, 'landing')}/customers"
    EX.write_raw_json(records, folder, batch_size)
    return EX.read_landed_json(spark, folder, records.schema)


def export_csv(spark: SparkSession, raw_dir: str, folder: str | None = None) -> DataFrame:
    records = read_records(spark, raw_dir, "payment_records")
    folder = folder or f"{new_work_dir(spark, 'export')}/payments_csv"
    EX.export_csv(records, folder)
    schema = T.StructType(
        [T.StructField(f.name, T.StringType() if f.name == "payment_metadata" else f.dataType) for f in records.schema]
    )
    return EX.read_csv_export(spark, folder, schema)


def export_parquet(spark: SparkSession, raw_dir: str, folder: str | None = None) -> DataFrame:
    records = read_records(spark, raw_dir, "order_records")
    folder = folder or f"{new_work_dir(spark, 'export')}/orders_parquet"
    EX.export_parquet(records, folder)
    back = spark.read.parquet(folder)
    return back.select(
        "order_id", "order_uuid", "customer_id", "order_date", "order_status", "total_amount", "order_items",
        "created_at", "source_file",
    )


def conform_to_schema(spark: SparkSession, raw_dir: str) -> DataFrame:
    raw = spark.read.parquet(f"{raw_dir.rstrip('/')}/order_records.parquet")
    return conform(raw, schemas.struct(DECLARED_ORDER_SCHEMA))


CURATED_PARTITIONS = {
    "customers": ["creation_year", "creation_month"],
    "products": ["creation_year", "creation_month"],
    "orders": ["order_year", "order_month"],
    "order_items": ["order_year", "order_month"],
    "payments": ["payment_year", "payment_month"],
}


def register_tables(spark: SparkSession, raw_dir: str, database: str = "curated", warehouse_dir: str | None = None) -> DataFrame:
    """Build the warehouse, register the five curated tables and report them through the catalog."""
    from starmart.plans.curated_jobs import build_warehouse_tables
    from starmart.plans.warehouse import curated_schema

    warehouse_dir = warehouse_dir or new_work_dir(spark, "warehouse")
    paths = build_warehouse_tables(spark, raw_dir, warehouse_dir)
    CT.create_schema(spark, database, f"{warehouse_dir}/{database}.db")
    rows = []
    for name, parts in CURATED_PARTITIONS.items():
        CT.register_table(spark, database, name, paths[name], curated_schema(name), parts)
        table = spark.table(f"`{database}`.`{name}`")
        partition_count = table.select(*parts).distinct().count()
        rows.append((name, partition_count, table.count()))
    return spark.createDataFrame(rows, "table_name string, partition_count bigint, row_count bigint")
