"""Fact loads: the latest record of each id bound to the dimension version valid at its load time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.operators.joins import point_in_time_join
from starmart.operators.windows import latest_per_key

ORDER_ITEM_FACT_COLUMNS = [
    "order_id", "line_number", "customer_id", "product_id", "sk_product", "product_name",
    "category", "subcategory", "brand", "unit_price", "quantity", "discount_percentage",
    "line_total", "created_at", "order_date", "order_year", "order_month",
]


# Among records of one order sharing the newest load time, the greatest of
# these wins, so the choice is repeatable.
ORDER_TIE_BREAK = [
    "order_uuid", "order_status", "total_amount", "customer_id", "order_date",
    "updated_at", "source_file", "payment_status", "shipping_method", "fulfillment_date", "delivery_date",
]
PAYMENT_TIE_BREAK = [
    "updated_at", "source_file", "payment_status", "payment_date", "order_amount", "customer_id", "order_id",
    "payment_uuid",
]


def latest_orders(clean_orders: DataFrame) -> DataFrame:
    return latest_per_key(clean_orders, "order_id", "created_at", ORDER_TIE_BREAK)


def order_fact(
    latest: DataFrame, dim_customers: DataFrame, how: str = "inner", keep_items: bool = False, **join_opts
) -> DataFrame:
    """Order header (every clean column but the lines) with the customer version key.

    ``keep_items`` keeps the nested lines, so the lines of fact orders can be
    exploded from the same pass over the orders.
    """
    header = latest if keep_items else latest.drop("order_items")
    return point_in_time_join(header, dim_customers, "customer_id", "created_at", "sk_customer", how, **join_opts)


def explode_order_items(latest: DataFrame) -> DataFrame:
    """One row per line of each order, numbered from 1 in array order; NULL or empty arrays give none."""
    exploded = latest.select(
        "order_id", "customer_id", "created_at", "order_date", "order_year", "order_month",
        F.posexplode("order_items").alias("__pos", "__item"),
    )
    return exploded.select(
        "order_id",
        (F.col("__pos") + 1).cast("int").alias("line_number"),
        "customer_id",
        "__item.*",
        "created_at", "order_date", "order_year", "order_month",
    )


def order_item_fact(latest: DataFrame, dim_products: DataFrame, how: str = "inner", **join_opts) -> DataFrame:
    """Order lines bound to the product version valid at the order's load time.

    Product text and prices stay as written on the line.
    """
    lines = explode_order_items(latest)
    bound = point_in_time_join(lines, dim_products, "product_id", "created_at", "sk_product", how, **join_opts)
    return bound.select(*ORDER_ITEM_FACT_COLUMNS)


def latest_payments(clean_payments: DataFrame) -> DataFrame:
    return latest_per_key(clean_payments, "payment_id", "created_at", PAYMENT_TIE_BREAK)


def flatten_payment_metadata(payments: DataFrame) -> DataFrame:
    """Lift the metadata fields to columns and add hour and weekday (Sunday 1) of the payment time."""
    return payments.withColumns(
        {
            "ip_address": F.col("payment_metadata.ip_address"),
            "user_agent": F.col("payment_metadata.user_agent"),
            "device_type": F.col("payment_metadata.device_type"),
            "browser": F.col("payment_metadata.browser"),
            "payment_hour": F.hour("payment_timestamp"),
            "payment_day_of_week": F.dayofweek("payment_timestamp"),
        }
    ).drop("payment_metadata", "chargeback_time_days")


def payment_fact(latest: DataFrame, dim_customers: DataFrame, how: str = "inner", **join_opts) -> DataFrame:
    flat = flatten_payment_metadata(latest)
    return point_in_time_join(flat, dim_customers, "customer_id", "created_at", "sk_customer", how, **join_opts)
