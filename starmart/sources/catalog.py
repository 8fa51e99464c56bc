"""Catalog registration of stored tables as external partitioned tables."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql import types as T


def _ddl(schema: T.StructType, skip: set[str]) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields if f.name not in skip)


def register_table(
    spark: SparkSession, database: str, name: str, path: str, schema: T.StructType, partition_cols: list[str]
) -> None:
    """Drop and recreate an external Parquet table over ``path`` with a declared schema."""
    qualified = f"`{database}`.`{name}`"
    spark.sql(f"DROP TABLE IF EXISTS {qualified}")
    parts = [schema[c] for c in partition_cols]
    columns = _ddl(schema, set(partition_cols)) + ", " + ", ".join(
        f"`{p.name}` {p.dataType.simpleString()}" for p in parts
    )
    spark.sql(
        f"CREATE TABLE {qualified} ({columns}) USING parquet "
        f"PARTITIONED BY ({', '.join(f'`{c}`' for c in partition_cols)}) LOCATION '{path}'"
    )
    sync_partitions(spark, qualified)


def sync_partitions(spark: SparkSession, qualified: str) -> None:
    """Add partitions found in storage and drop those that vanished."""
    spark.sql(f"MSCK REPAIR TABLE {qualified} SYNC PARTITIONS")


def create_schema(spark: SparkSession, database: str, location: str | None = None) -> None:
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`{where}")
