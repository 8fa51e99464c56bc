"""Entity cleaning: typing, normalisation, derived fields, repairs and flags.

Each cleaner runs in a fixed order: drop exact duplicate records, type and
normalise, derive, repair, flag.  Derived fields see values before repair and
quality flags see them after.  The rule groups are exposed on their own so
that a single rule set can be computed for raw records; the cleaners compose
them, so both give the same values for the same record.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.config import DEFAULT_AS_OF
from starmart.functions import (
    as_decimal,
    as_int,
    band,
    clean_initcap,
    clean_lower,
    clean_upper,
    flag,
    floor_at_zero,
    null_if_negative,
    null_out_of_range,
    parse_date,
    parse_time_of_day,
    parse_timestamp,
)
from starmart.functions.parsing import ntz_literal
from starmart.operators.windows import mark_current


def _date(as_of) -> Column:
    return F.lit(as_of if isinstance(as_of, _dt.date) else _dt.date.fromisoformat(str(as_of)))


def _timestamp(value) -> Column:
    return ntz_literal(value)


def dedup_exact(df: DataFrame, cluster_by=None) -> DataFrame:
    """Remove records identical in every column, nested ones included.

    With ``cluster_by`` (a column or expression) the rows are hash-partitioned
    on it first: duplicates still meet (they share it), and later windows or
    aggregates on the same expression reuse the partitioning instead of
    shuffling again.
    """
    if cluster_by is not None:
        return df.withColumn("__cluster", cluster_by).repartition("__cluster").dropDuplicates().drop("__cluster")
    return df.dropDuplicates()


def _dedup_by_id(raw: DataFrame, id_col: str) -> DataFrame:
    """Exact-duplicate removal clustered by the typed id, which replaces the raw id.

    The typed id is a function of the raw one, so grouping on it as well does
    not change which records are duplicates; the windows and aggregates that
    follow on the id then reuse this partitioning.
    """
    keyed = raw.withColumn("__cluster", as_int(id_col)).repartition("__cluster").dropDuplicates()
    return keyed.withColumn(id_col, F.col("__cluster")).drop("__cluster")


def _dedup_by_month(raw: DataFrame, id_col: str, date: Column) -> DataFrame:
    """Exact-duplicate removal clustered by the month of ``date``, as a table partitioned by it is written.

    Copies share their month, so one shuffle serves both.  Each month is spread
    over several tasks by id, the more the more shuffle partitions there are.
    """
    parts = max(1, int(raw.sparkSession.conf.get("spark.sql.shuffle.partitions")) // 12)
    keyed = raw.withColumns({"__month": F.trunc(date, "month"), "__part": F.pmod(F.xxhash64(id_col, "created_at"), F.lit(parts))})
    distinct = keyed.repartition("__month", "__part").dropDuplicates().drop("__month", "__part")
    return distinct.withColumn(id_col, as_int(id_col))


def _cast_all(df: DataFrame, columns: list[tuple[str, str]]) -> DataFrame:
    """Select ``columns`` in order, casting only those whose type differs from the declared one."""
    current = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    return df.select(
        *[F.col(name) if current.get(name) == dtype else F.col(name).cast(dtype).alias(name) for name, dtype in columns]
    )


# ---------------------------------------------------------------- customers

CLEAN_CUSTOMER_COLUMNS = [
    ("customer_id", "int"), ("customer_uuid", "string"), ("first_name", "string"),
    ("last_name", "string"), ("email", "string"), ("phone", "string"),
    ("date_of_birth", "date"), ("registration_date", "date"), ("country", "string"),
    ("country_code", "string"), ("city", "string"), ("address", "string"),
    ("postal_code", "string"), ("customer_segment", "string"),
    ("customer_lifetime_value", "double"), ("preferred_payment_method", "string"),
    ("is_active", "boolean"), ("last_login_date", "date"), ("total_orders", "int"),
    ("total_spent", "decimal(12,2)"), ("created_at", "timestamp_ntz"),
    ("updated_at", "timestamp_ntz"), ("source_file", "string"), ("name", "string"),
    ("full_address", "string"), ("email_domain", "string"), ("phone_clean", "string"),
    ("customer_age", "bigint"), ("customer_tenure_days", "int"), ("days_since_update", "int"),
    ("days_since_last_login", "int"), ("inactive_customer", "boolean"),
    ("avg_spent_per_order", "decimal(12,2)"), ("row_hash", "string"), ("is_current", "boolean"),
    ("effective_from", "timestamp_ntz"), ("ingestion_timestamp", "timestamp_ntz"),
    ("creation_year", "int"), ("creation_month", "int"),
]


def type_customers(raw: DataFrame) -> DataFrame:
    """Casts and text normalisation of customer records; other columns pass unchanged."""
    return raw.withColumns(
        {
            "customer_id": as_int("customer_id"),
            "total_orders": as_int("total_orders"),
            "total_spent": as_decimal("total_spent", 12, 2),
            "date_of_birth": parse_date("date_of_birth"),
            "registration_date": parse_date("registration_date"),
            "last_login_date": parse_date("last_login_date"),
            "created_at": parse_timestamp("created_at"),
            "updated_at": parse_timestamp("updated_at"),
            "email": clean_lower("email"),
            "first_name": clean_initcap("first_name"),
            "last_name": clean_initcap("last_name"),
            "city": clean_initcap("city"),
            "country": clean_initcap("country"),
            "country_code": clean_upper("country_code"),
        }
    )


def customer_contact_columns(df: DataFrame) -> dict[str, Column]:
    """Display name, full address, email domain and digits-only phone of typed customers."""
    return {
        "name": F.concat_ws(" ", "first_name", "last_name"),
        "full_address": F.concat_ws(", ", "address", "city", "country"),
        "email_domain": F.get(F.split(F.col("email"), "@"), 1),
        "phone_clean": F.regexp_replace("phone", r"[^0-9]", ""),
    }


def customer_age_columns(df: DataFrame, as_of=DEFAULT_AS_OF) -> dict[str, Column]:
    """Age, tenure and recency in days at ``as_of``, and the inactive flag."""
    d = _date(as_of)
    last_login = F.datediff(d, F.col("last_login_date"))
    return {
        "customer_age": F.floor(F.datediff(d, F.col("date_of_birth")) / F.lit(365)).cast("bigint"),
        "customer_tenure_days": F.datediff(d, F.col("registration_date")),
        "days_since_update": F.datediff(d, F.to_date(F.col("updated_at"))),
        "days_since_last_login": last_login,
        "inactive_customer": flag(last_login > 365),
    }


def customer_spend_columns(df: DataFrame) -> dict[str, Column]:
    """Average spend per order (from the typed total) and the repaired total."""
    spent, orders = F.col("total_spent"), F.col("total_orders")
    avg = F.when(
        (orders > 0) & (spent >= 0),
        F.round(spent / orders.cast("decimal(10,0)"), 2),
    ).cast("decimal(12,2)")
    return {"avg_spent_per_order": avg, "total_spent_clean": null_if_negative(spent)}


def clean_customer_records(raw: DataFrame, as_of=DEFAULT_AS_OF, run_time=None) -> DataFrame:
    """Raw customer records to the clean customer history table."""
    run_time = run_time if run_time is not None else as_of
    typed = type_customers(_dedup_by_id(raw, "customer_id"))
    derived = typed.withColumns(customer_contact_columns(typed))
    derived = derived.withColumns(customer_age_columns(derived, as_of))
    derived = derived.withColumns(customer_spend_columns(derived))
    derived = derived.withColumns(
        {
            "total_spent": F.col("total_spent_clean"),
            "row_hash": F.sha2(F.col("full_address"), 256),
            "effective_from": F.col("created_at"),
            "ingestion_timestamp": _timestamp(run_time),
            "creation_year": F.year("created_at"),
            "creation_month": F.month("created_at"),
        }
    )
    derived = mark_current(derived, "customer_id", "created_at")
    return _cast_all(derived, CLEAN_CUSTOMER_COLUMNS)


# ---------------------------------------------------------------- products

CLEAN_PRODUCT_COLUMNS = [
    ("product_id", "int"), ("product_uuid", "string"), ("product_name", "string"),
    ("sku", "string"), ("upc", "string"), ("category", "string"), ("subcategory", "string"),
    ("brand", "string"), ("description", "string"), ("price", "decimal(10,2)"),
    ("cost_price", "decimal(10,2)"), ("margin", "decimal(8,4)"), ("inventory_level", "int"),
    ("total_value", "double"), ("supplier_name", "string"), ("supplier_country", "string"),
    ("weight", "decimal(8,3)"), ("dimensions", "string"), ("color", "string"),
    ("material", "string"), ("product_rating", "decimal(3,2)"), ("review_count", "int"),
    ("is_active", "boolean"), ("is_discontinued", "boolean"), ("created_at", "timestamp_ntz"),
    ("last_updated", "timestamp_ntz"), ("warranty_months", "bigint"),
    ("return_policy_days", "bigint"), ("source_file", "string"), ("full_category", "string"),
    ("profit_per_unit", "decimal(10,2)"), ("total_profit_potential", "decimal(14,2)"),
    ("product_age_days", "int"), ("days_since_update", "int"), ("price_category", "string"),
    ("weight_category", "string"), ("dimensions_parsed", "array<string>"),
    ("length_cm", "decimal(8,2)"), ("width_cm", "decimal(8,2)"), ("height_cm", "decimal(8,2)"),
    ("volume_cm3", "decimal(12,3)"), ("dimensions_ratio", "decimal(8,2)"),
    ("low_stock_flag", "boolean"), ("old_product_flag", "boolean"), ("low_rating_flag", "boolean"),
    ("status_inconsistency_flag", "boolean"), ("invalid_dimensions_flag", "boolean"),
    ("creation_year", "int"), ("creation_month", "int"),
]

# Price bands (upper bounds, exclusive) and weight bands in kilograms.
PRICE_BANDS = (["25", "100", "500"], ["budget", "mid-range", "premium"], "luxury")
WEIGHT_BANDS = (["1", "5", "15"], ["light", "medium", "heavy"], "very_heavy")


def type_products(raw: DataFrame) -> DataFrame:
    """Casts and text normalisation of product records."""
    return raw.withColumns(
        {
            "product_id": as_int("product_id"),
            "inventory_level": as_int("inventory_level"),
            "review_count": as_int("review_count"),
            "price": as_decimal("price", 10, 2),
            "cost_price": as_decimal("cost_price", 10, 2),
            "margin": as_decimal("margin", 8, 4),
            "weight": as_decimal("weight", 8, 3),
            "product_rating": as_decimal("product_rating", 3, 2),
            "created_at": parse_timestamp("created_at"),
            "last_updated": parse_timestamp("last_updated"),
            "product_name": clean_initcap("product_name"),
            "brand": clean_initcap("brand"),
            "supplier_name": clean_initcap("supplier_name"),
            "category": clean_lower("category"),
            "subcategory": clean_lower("subcategory"),
            "color": clean_lower("color"),
            "material": clean_lower("material"),
            "supplier_country": clean_upper("supplier_country"),
            "description": F.trim("description"),
        }
    )


def product_profit_columns(df: DataFrame, as_of=DEFAULT_AS_OF) -> dict[str, Column]:
    d = _date(as_of)
    profit = (F.col("price") - F.col("cost_price")).try_cast("decimal(10,2)")
    return {
        "profit_per_unit": profit,
        "total_profit_potential": (profit * F.col("inventory_level")).try_cast("decimal(14,2)"),
        "product_age_days": F.datediff(d, F.to_date("created_at")),
        "days_since_update": F.datediff(d, F.to_date("last_updated")),
    }


def product_band_columns(df: DataFrame) -> dict[str, Column]:
    return {
        "price_category": band("price", *PRICE_BANDS),
        "weight_category": band("weight", *WEIGHT_BANDS),
    }


def _piece(parsed: Column, i: int) -> Column:
    return F.trim(F.get(parsed, i))


def product_dimension_columns(df: DataFrame) -> dict[str, Column]:
    """Split ``LxWxH`` on lower-case x into lengths, volume and length-to-height ratio."""
    parsed = F.split(F.col("dimensions"), "x")
    length, width, height = (_piece(parsed, i).try_cast("decimal(8,2)") for i in range(3))
    return {
        "dimensions_parsed": parsed,
        "length_cm": length,
        "width_cm": width,
        "height_cm": height,
        "volume_cm3": F.round(length * width * height, 2).try_cast("decimal(12,3)"),
        "dimensions_ratio": F.round(F.try_divide(length, height), 2).try_cast("decimal(8,2)"),
    }


def product_repair_columns(df: DataFrame) -> dict[str, Column]:
    """Margin recomputed when out of (0, 1]; rating, review count and weight bounded."""
    margin, price, cost = F.col("margin"), F.col("price"), F.col("cost_price")
    recomputed = F.try_divide(price - cost, price)
    rating, weight = F.col("product_rating"), F.col("weight")
    return {
        "margin": F.round(F.when((margin <= 0) | (margin > 1), recomputed).otherwise(margin), 2).try_cast(
            "decimal(8,4)"
        ),
        "product_rating": F.round(null_out_of_range(rating, 0, 5), 1).cast("decimal(3,2)"),
        "review_count": floor_at_zero("review_count").cast("int"),
        "weight": F.round(null_if_negative(weight), 2).cast("decimal(8,3)"),
    }


def product_flag_columns(df: DataFrame, as_of=DEFAULT_AS_OF) -> dict[str, Column]:
    """Flags over repaired values; the repaired rating must already be in ``product_rating``."""
    d = _date(as_of)
    parsed = F.split(F.col("dimensions"), "x")
    pieces = [_piece(parsed, i).try_cast("double") for i in range(3)]
    bad_piece = flag(pieces[0] <= 0) | flag(pieces[1] <= 0) | flag(pieces[2] <= 0)
    return {
        "low_stock_flag": flag(F.col("inventory_level") < 10),
        "old_product_flag": flag(F.datediff(d, F.to_date("last_updated")) > 180),
        "low_rating_flag": flag(F.col("product_rating") < 2.5),
        "status_inconsistency_flag": flag(F.col("is_discontinued") & F.col("is_active")),
        "invalid_dimensions_flag": F.col("dimensions").isNull() | (F.size(parsed) != 3) | bad_piece,
    }


def clean_product_records(raw: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Raw product records to the clean product history table."""
    typed = type_products(_dedup_by_id(raw, "product_id"))
    out = typed.withColumn("full_category", F.concat_ws(" > ", "category", "subcategory"))
    out = out.withColumns(product_profit_columns(out, as_of))
    out = out.withColumns(product_band_columns(out))
    out = out.withColumns(product_dimension_columns(out))
    out = out.withColumns(product_repair_columns(out))
    out = out.withColumns(product_flag_columns(out, as_of))
    out = out.withColumns({"creation_year": F.year("created_at"), "creation_month": F.month("created_at")})
    return _cast_all(out, CLEAN_PRODUCT_COLUMNS)


# ---------------------------------------------------------------- orders

CLEAN_ORDER_ITEM = (
    "array<struct<product_id:int,product_name:string,category:string,subcategory:string,"
    "brand:string,unit_price:decimal(10,2),quantity:int,discount_percentage:decimal(10,2),"
    "line_total:decimal(10,2)>>"
)

CLEAN_ORDER_COLUMNS = [
    ("order_id", "int"), ("order_uuid", "string"), ("customer_id", "int"),
    ("customer_segment", "string"), ("order_date", "date"), ("order_status", "string"),
    ("payment_status", "string"), ("payment_method", "string"), ("shipping_method", "string"),
    ("shipping_cost", "decimal(10,2)"), ("discount_percentage", "decimal(10,2)"),
    ("discount_amount", "decimal(10,2)"), ("tax_rate", "decimal(10,2)"),
    ("tax_amount", "decimal(10,2)"), ("subtotal", "decimal(10,2)"),
    ("total_amount", "decimal(10,2)"), ("fulfillment_date", "date"), ("delivery_date", "date"),
    ("tracking_number", "string"), ("delivery_address", "string"), ("delivery_city", "string"),
    ("delivery_country", "string"), ("delivery_postal_code", "string"),
    ("order_items", CLEAN_ORDER_ITEM), ("created_at", "timestamp_ntz"),
    ("updated_at", "timestamp_ntz"), ("source_file", "string"), ("order_age_days", "int"),
    ("fulfillment_time_days", "int"), ("delivery_time_days", "int"),
    ("high_discount_flag", "boolean"), ("missing_fulfillment_flag", "boolean"),
    ("missing_delivery_flag", "boolean"), ("long_fulfillment_flag", "boolean"),
    ("long_delivery_flag", "boolean"), ("cancelled_with_shipping_flag", "boolean"),
    ("status_inconsistency_flag", "boolean"), ("order_year", "int"), ("order_month", "int"),
]

ORDER_MONEY = [
    "shipping_cost", "discount_percentage", "discount_amount", "tax_rate",
    "tax_amount", "subtotal", "total_amount",
]


def type_order_items(items: Column) -> Column:
    """Cast inside each line, keeping element order; NULL and empty arrays stay so."""
    return F.transform(
        items,
        lambda x: F.struct(
            as_int(x["product_id"]).alias("product_id"),
            x["product_name"].alias("product_name"),
            x["category"].alias("category"),
            x["subcategory"].alias("subcategory"),
            x["brand"].alias("brand"),
            as_decimal(x["unit_price"], 10, 2).alias("unit_price"),
            as_int(x["quantity"]).alias("quantity"),
            as_decimal(x["discount_percentage"], 10, 2).alias("discount_percentage"),
            as_decimal(x["line_total"], 10, 2).alias("line_total"),
        ),
    )


def type_orders(raw: DataFrame) -> DataFrame:
    cols = {
        "order_id": as_int("order_id"),
        "customer_id": as_int("customer_id"),
        "order_date": parse_date("order_date"),
        "fulfillment_date": parse_date("fulfillment_date"),
        "delivery_date": parse_date("delivery_date"),
        "created_at": parse_timestamp("created_at"),
        "updated_at": parse_timestamp("updated_at"),
        "order_items": type_order_items(F.col("order_items")),
        "delivery_city": clean_initcap("delivery_city"),
        "delivery_country": clean_initcap("delivery_country"),
    }
    for c in ("customer_segment", "order_status", "payment_status", "payment_method", "shipping_method"):
        cols[c] = clean_lower(c)
    for c in ORDER_MONEY:
        cols[c] = as_decimal(c, 10, 2)
    return raw.withColumns(cols)


def order_lead_time_columns(df: DataFrame, as_of=DEFAULT_AS_OF) -> dict[str, Column]:
    d = _date(as_of)
    return {
        "order_age_days": F.datediff(d, F.col("order_date")),
        "fulfillment_time_days": F.datediff(F.col("fulfillment_date"), F.col("order_date")),
        "delivery_time_days": F.datediff(F.col("delivery_date"), F.col("fulfillment_date")),
    }


def order_repair_columns(df: DataFrame) -> dict[str, Column]:
    return {
        "total_amount": null_if_negative("total_amount"),
        "subtotal": null_if_negative("subtotal"),
        "shipping_cost": floor_at_zero("shipping_cost").cast("decimal(10,2)"),
        "discount_amount": floor_at_zero("discount_amount").cast("decimal(10,2)"),
        "tax_amount": floor_at_zero("tax_amount").cast("decimal(10,2)"),
        "discount_percentage": null_out_of_range("discount_percentage", 0, 1),
        "tax_rate": null_out_of_range("tax_rate", 0, 1),
    }


def order_flag_columns(df: DataFrame) -> dict[str, Column]:
    """Flags over normalised statuses, repaired values and lead times."""
    status, paid = F.col("order_status"), F.col("payment_status")
    return {
        "high_discount_flag": flag(F.col("discount_percentage") > 0.5),
        "missing_fulfillment_flag": F.col("fulfillment_date").isNull(),
        "missing_delivery_flag": F.col("delivery_date").isNull(),
        "long_fulfillment_flag": flag(F.col("fulfillment_time_days") > 14),
        "long_delivery_flag": flag(F.col("delivery_time_days") > 30),
        "cancelled_with_shipping_flag": flag((status == "cancelled") & (F.col("shipping_cost") > 0)),
        "status_inconsistency_flag": flag(
            ((status == "completed") & (paid != "paid")) | ((status == "cancelled") & (paid == "paid"))
        ),
    }


def clean_order_records(raw: DataFrame, as_of=DEFAULT_AS_OF, by_month: bool = False) -> DataFrame:
    """Raw order records to the clean order history table, lines kept nested.

    ``by_month`` clusters the rows by their partition rather than by order.
    """
    distinct = _dedup_by_month(raw, "order_id", parse_date("order_date")) if by_month else _dedup_by_id(raw, "order_id")
    typed = type_orders(distinct)
    out = typed.withColumns(order_lead_time_columns(typed, as_of))
    out = out.withColumns(order_repair_columns(out))
    out = out.withColumns(order_flag_columns(out))
    out = out.withColumns({"order_year": F.year("order_date"), "order_month": F.month("order_date")})
    return _cast_all(out, CLEAN_ORDER_COLUMNS)


# ---------------------------------------------------------------- payments

CLEAN_PAYMENT_COLUMNS = [
    ("payment_id", "int"), ("payment_uuid", "string"), ("order_id", "int"), ("customer_id", "int"),
    ("customer_segment", "string"), ("payment_method", "string"), ("payment_status", "string"),
    ("payment_gateway", "string"), ("payment_date", "date"), ("payment_time", "string"),
    ("currency_code", "string"), ("order_amount", "decimal(10,2)"),
    ("transaction_fee_rate", "decimal(6,4)"), ("transaction_fee", "decimal(10,2)"),
    ("net_amount", "decimal(10,2)"), ("fraud_score", "decimal(10,2)"),
    ("chargeback_amount", "decimal(10,2)"), ("chargeback_date", "date"),
    ("chargeback_reason", "string"), ("payment_reference", "string"),
    ("payment_metadata", "struct<ip_address:string,user_agent:string,device_type:string,browser:string>"),
    ("created_at", "timestamp_ntz"), ("updated_at", "timestamp_ntz"), ("source_file", "string"),
    ("payment_timestamp", "timestamp_ntz"), ("chargeback_time_days", "int"),
    ("is_successful_payment", "boolean"), ("is_failed_payment", "boolean"),
    ("is_pending_payment", "boolean"), ("has_chargeback", "boolean"), ("fraud_risk_level", "string"),
    ("missing_payment_date_flag", "boolean"), ("missing_chargeback_date_flag", "boolean"),
    ("long_chargeback_time_flag", "boolean"), ("negative_net_amount_flag", "boolean"),
    ("status_inconsistency_flag", "boolean"), ("payment_year", "int"), ("payment_month", "int"),
]

# Fraud risk bands: lower bounds, inclusive, first match wins.
FRAUD_RISK_BANDS = [("0.8", "high"), ("0.5", "medium"), ("0.2", "low")]
FRAUD_RISK_DEFAULT = "minimal"


def type_payments(raw: DataFrame) -> DataFrame:
    cols = {
        "payment_id": as_int("payment_id"),
        "order_id": as_int("order_id"),
        "customer_id": as_int("customer_id"),
        "transaction_fee_rate": as_decimal("transaction_fee_rate", 6, 4),
        "payment_date": parse_date("payment_date"),
        "chargeback_date": parse_date("chargeback_date"),
        "created_at": parse_timestamp("created_at"),
        "updated_at": parse_timestamp("updated_at"),
        "payment_timestamp": parse_time_of_day("payment_date", "payment_time"),
        "currency_code": clean_upper("currency_code"),
        "payment_reference": clean_upper("payment_reference"),
        "__raw_net": F.col("net_amount").try_cast("double"),
    }
    for c in ("payment_method", "payment_status", "payment_gateway", "customer_segment", "chargeback_reason"):
        cols[c] = clean_lower(c)
    for c in ("order_amount", "transaction_fee", "net_amount", "fraud_score", "chargeback_amount"):
        cols[c] = as_decimal(c, 10, 2)
    return raw.withColumns(cols)


def payment_timing_columns(df: DataFrame) -> dict[str, Column]:
    return {"chargeback_time_days": F.datediff(F.col("chargeback_date"), F.col("payment_date"))}


def payment_status_columns(df: DataFrame) -> dict[str, Column]:
    status = F.col("payment_status")
    return {
        "is_successful_payment": flag(status == "success"),
        "is_failed_payment": flag(status == "failed"),
        "is_pending_payment": flag(status == "pending"),
        "has_chargeback": flag(F.col("chargeback_amount") > 0),
    }


def fraud_risk_column(score: Column) -> Column:
    """Band a fraud score rounded to cents: high, medium, low, else minimal (NULL too)."""
    expr = None
    for lower, label in FRAUD_RISK_BANDS:
        cond = score >= F.lit(lower).cast("decimal(10,2)")
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr.otherwise(FRAUD_RISK_DEFAULT)


def payment_repair_columns(df: DataFrame) -> dict[str, Column]:
    return {
        "order_amount": null_if_negative("order_amount"),
        "net_amount": null_if_negative("net_amount"),
        "transaction_fee": floor_at_zero("transaction_fee").cast("decimal(10,2)"),
        "chargeback_amount": floor_at_zero("chargeback_amount").cast("decimal(10,2)"),
        "fraud_score": null_out_of_range("fraud_score", 0, 1),
        "transaction_fee_rate": null_out_of_range("transaction_fee_rate", 0, 1),
    }


def payment_flag_columns(df: DataFrame) -> dict[str, Column]:
    """Quality flags; ``__raw_net`` must hold the net amount as it arrived, before rounding and repair."""
    charged = F.col("chargeback_amount") > 0
    return {
        "missing_payment_date_flag": F.col("payment_date").isNull(),
        "missing_chargeback_date_flag": flag(charged & F.col("chargeback_date").isNull()),
        "long_chargeback_time_flag": flag(F.datediff(F.col("chargeback_date"), F.col("payment_date")) > 180),
        "negative_net_amount_flag": flag(F.col("__raw_net") < 0),
        "status_inconsistency_flag": flag(charged & F.col("payment_status").isin("success", "failed")),
    }


def derive_payments(typed: DataFrame) -> DataFrame:
    """Timing, status flags, risk level, repairs and quality flags of typed payments."""
    out = typed.withColumns(payment_timing_columns(typed))
    out = out.withColumns(payment_status_columns(out))
    out = out.withColumn("fraud_risk_level", fraud_risk_column(F.col("fraud_score")))
    out = out.withColumns(payment_repair_columns(out))
    return out.withColumns(payment_flag_columns(out)).drop("__raw_net")


def clean_payment_records(raw: DataFrame, by_month: bool = False) -> DataFrame:
    """Raw payment attempts to the clean payment history table; ``by_month`` as for orders."""
    distinct = _dedup_by_month(raw, "payment_id", parse_date("payment_date")) if by_month else _dedup_by_id(raw, "payment_id")
    out = derive_payments(type_payments(distinct))
    out = out.withColumns({"payment_year": F.year("payment_date"), "payment_month": F.month("payment_date")})
    return _cast_all(out, CLEAN_PAYMENT_COLUMNS)
