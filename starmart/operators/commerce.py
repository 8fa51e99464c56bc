"""Commerce rules applied to existing tables: totals, shipping, schedules, fees, fraud, ids.

These are the deterministic pricing and scheduling rules of the order and
payment process.  Random draws of a simulator become input columns, and
money is exact decimal with half-up rounding.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.config import (
    CARD_METHODS,
    FEE_RATES,
    FRAUD_AMOUNT_TERMS,
    FRAUD_METHOD_TERMS,
    FRAUD_RETRY_TERM,
    FRAUD_SEGMENT_TERMS,
    FREE_SHIPPING_FROM,
    FREE_SHIPPING_METHOD,
    SHIPPING_FACTOR_RANGE,
    SHIPPING_RANGES,
    TAX_RATE,
    TRANSIT_DAYS,
)
from starmart.functions import clean_lower, flag
from starmart.operators.keys import surrogate_keys

# Narrow enough that sums and products of an order's amounts keep every decimal place within 38 digits.
MONEY = "decimal(12,2)"
SUBTOTAL = "decimal(15,2)"
RATE = "decimal(14,10)"
QUANTITY = "decimal(9,0)"


def _lookup(c: Column, table: dict, cast: str | None = None) -> Column:
    """Value of ``c`` in a small literal table, NULL when absent."""
    pairs = []
    for k, v in table.items():
        pairs += [F.lit(k), F.lit(v).cast(cast) if cast else F.lit(v)]
    return F.try_element_at(F.create_map(*pairs), c)


def order_totals(orders: DataFrame) -> DataFrame:
    """Recompute lines, subtotal, discount, tax and grand total from each record's own lines.

    All arithmetic runs inside the record on its line array, so there is no
    shuffle; any NULL input or an order without lines makes every value NULL.
    """
    items = F.col("order_items")

    def line(x):
        return F.round(
            x["unit_price"].try_cast(MONEY) * x["quantity"].try_cast(QUANTITY) * (F.lit(1) - x["discount_percentage"].try_cast(RATE)), 2
        )

    any_null = F.exists(
        items, lambda x: x.isNull() | x["unit_price"].isNull() | x["quantity"].isNull() | x["discount_percentage"].isNull()
    )
    subtotal = F.aggregate(
        items, F.lit(0).cast(SUBTOTAL), lambda acc, x: (acc + line(x)).try_cast(SUBTOTAL)
    )
    rate = F.col("discount_percentage").try_cast(RATE)
    shipping = F.col("shipping_cost").try_cast(MONEY)
    discount = subtotal * rate
    tax = F.lit(TAX_RATE).cast("decimal(4,2)") * (subtotal - discount)
    total = subtotal - discount + shipping + tax
    valid = (
        items.isNotNull() & (F.size(items) > 0) & ~flag(any_null) & rate.isNotNull() & shipping.isNotNull()
    )
    computed_total = F.when(valid, F.round(total, 2).try_cast("decimal(20,2)"))
    stored = F.round(F.col("total_amount").try_cast("decimal(20,4)"), 2).try_cast("decimal(20,2)")
    return orders.select(
        "order_id", "order_uuid", "created_at",
        F.when(valid, subtotal).cast("decimal(20,2)").alias("computed_subtotal"),
        F.when(valid, F.round(discount, 2).try_cast("decimal(20,2)")).alias("computed_discount"),
        F.when(valid, F.round(tax, 2).try_cast("decimal(20,2)")).alias("computed_tax"),
        computed_total.alias("computed_total"),
        flag(computed_total == stored).alias("total_matches"),
    )


NESTED_LINE_FIELDS = [
    ("product_id", "int"), ("product_name", "string"), ("category", "string"), ("subcategory", "string"),
    ("brand", "string"), ("unit_price", "decimal(10,2)"), ("quantity", "int"),
    ("discount_percentage", "decimal(10,2)"), ("line_total", "decimal(10,2)"),
]


def nest_order_items(lines: DataFrame, current_products: DataFrame) -> DataFrame:
    """Rebuild each order's nested lines, copying product text and current price from the catalog.

    ``lines`` holds ``order_id, product_id, quantity, discount_percentage``.
    Lines without a current product are dropped; each order's lines are
    sorted by the whole struct.  One order's lines are few, so collecting
    them per order is bounded.
    """
    catalog = current_products.select(
        "product_id", "product_name", "category", "subcategory", "brand", F.col("price").alias("unit_price")
    )
    joined = lines.where(F.col("product_id").isNotNull()).join(catalog, "product_id")
    total = F.round(
        F.col("unit_price") * F.col("quantity") * (F.lit(1) - F.col("discount_percentage").cast(RATE)), 2
    )
    item = F.struct(
        *[
            (total if name == "line_total" else F.col(name)).try_cast(dtype).alias(name)
            for name, dtype in NESTED_LINE_FIELDS
        ]
    )
    return joined.groupBy("order_id").agg(F.sort_array(F.collect_list(item)).alias("order_items"))


def enrich_orders(latest_orders: DataFrame, latest_customers: DataFrame) -> DataFrame:
    """Copy segment, preferred payment method and address of each order's customer onto it."""
    c = latest_customers.select(
        "customer_id",
        "customer_segment",
        F.col("preferred_payment_method").alias("payment_method"),
        F.col("address").alias("delivery_address"),
        F.col("city").alias("delivery_city"),
        F.col("country").alias("delivery_country"),
        F.col("postal_code").alias("delivery_postal_code"),
    )
    return latest_orders.select("order_id", "customer_id").join(c, "customer_id").select(
        "order_id", "customer_id", "customer_segment", "payment_method", "delivery_address", "delivery_city",
        "delivery_country", "delivery_postal_code",
    )


def shipping_cost_check(orders: DataFrame) -> DataFrame:
    """Each order's shipping cost against the allowed range of its method and subtotal."""
    method = F.col("shipping_method")
    lo = _lookup(method, {m: r[0] for m, r in SHIPPING_RANGES.items()}, MONEY)
    hi = _lookup(method, {m: r[1] for m, r in SHIPPING_RANGES.items()}, MONEY)
    f_lo, f_hi = (F.lit(x).cast("decimal(4,2)") for x in SHIPPING_FACTOR_RANGE)
    free = flag((method == FREE_SHIPPING_METHOD) & (F.col("subtotal") >= F.lit(FREE_SHIPPING_FROM).cast(MONEY)))
    zero = F.lit(0).cast("decimal(10,2)")
    min_cost = F.when(lo.isNull(), None).when(free, zero).otherwise(F.round(lo + f_lo * (hi - lo), 2))
    max_cost = F.when(lo.isNull(), None).when(free, zero).otherwise(F.round(lo + f_hi * (hi - lo), 2))
    out = orders.select(
        "order_id", "shipping_method", "subtotal", "shipping_cost",
        free.alias("free_shipping"),
        min_cost.cast("decimal(10,2)").alias("min_cost"),
        max_cost.cast("decimal(10,2)").alias("max_cost"),
    )
    within = flag(
        F.col("subtotal").isNotNull() & F.col("shipping_cost").between(F.col("min_cost"), F.col("max_cost"))
    )
    return out.withColumn("within_rule", within)


def next_business_day(d: Column) -> Column:
    """Saturday and Sunday move forward to Monday; weekdays stay."""
    dow = F.dayofweek(d)
    return F.when(dow == 7, F.date_add(d, 2)).when(dow == 1, F.date_add(d, 1)).otherwise(d)


def fulfillment_schedule(orders: DataFrame) -> DataFrame:
    """Expected fulfillment and delivery dates from ``processing_days`` and ``transit_days``.

    Pickup is fulfilled on the order date and has no delivery date.
    """
    method = F.col("shipping_method")
    known = method.isin("pickup", *TRANSIT_DAYS.keys())
    rows = orders.where(known & F.col("order_date").isNotNull())
    pickup = method == "pickup"
    fulfil = F.when(pickup, F.col("order_date")).otherwise(
        next_business_day(F.date_add(F.col("order_date"), F.col("processing_days")))
    )
    deliver = F.when(~pickup, next_business_day(F.date_add(fulfil, F.col("transit_days"))))
    return rows.select(
        "order_id", "shipping_method", "order_date",
        fulfil.alias("expected_fulfillment"), deliver.alias("expected_delivery"),
    )


def settlement_date(payments: DataFrame) -> DataFrame:
    """Order date plus ``delay``; card payments move off weekends."""
    expected = F.date_add(F.col("order_date"), F.col("delay"))
    expected = F.when(F.col("payment_method").isin(*CARD_METHODS), next_business_day(expected)).otherwise(expected)
    return payments.select("payment_id", "order_id", "payment_method", expected.alias("expected_date"))


def transaction_fees(payments: DataFrame) -> DataFrame:
    """Fee rate, fee and net recomputed from method and amount, compared with the stored ones."""
    method = clean_lower("payment_method")
    rate = _lookup(method, FEE_RATES, "decimal(6,4)")
    amount = F.col("order_amount").try_cast(MONEY)
    fee = amount * rate
    computed_fee = F.round(fee, 2).cast("decimal(12,2)")
    computed_net = F.round(amount - fee, 2).cast("decimal(12,2)")
    stored_fee = F.col("transaction_fee").try_cast(MONEY)
    stored_net = F.col("net_amount").try_cast(MONEY)
    return payments.select(
        "payment_id", method.alias("payment_method"), rate.alias("fee_rate"),
        computed_fee.alias("computed_fee"), computed_net.alias("computed_net"),
        flag((computed_fee == stored_fee) & (computed_net == stored_net)).alias("fee_matches"),
    )


def number_attempts(payments: DataFrame) -> DataFrame:
    """Payments with ``prior_attempts`` of the same order, by payment id, and ``is_retry``."""
    w = Window.partitionBy("order_id").orderBy("payment_id")
    known = payments.where(F.col("order_id").isNotNull()).withColumn("prior_attempts", (F.rank().over(w) - 1).cast("int"))
    # Payments without an order skip the window, so they never gather in one task.
    unknown = payments.where(F.col("order_id").isNull()).withColumn("prior_attempts", F.lit(None).cast("int"))
    return known.unionByName(unknown).withColumn("is_retry", F.col("prior_attempts") > 0)


def payment_attempts(payments: DataFrame) -> DataFrame:
    """Attempts of the same order with a smaller payment id, and whether this one is a retry."""
    return number_attempts(payments).select("payment_id", "order_id", "prior_attempts", "is_retry")


def fraud_rule_score(payments: DataFrame) -> DataFrame:
    """Rule-based fraud score with zero noise: method, segment and amount terms, clamped, plus a retry term.

    ``payments`` must carry ``is_retry`` (see ``number_attempts``).
    """
    dec = "decimal(6,3)"
    method = clean_lower("payment_method")
    segment = clean_lower("customer_segment")
    amount = F.col("order_amount")
    amount_term = None
    for above, term in FRAUD_AMOUNT_TERMS:
        cond = amount > F.lit(above).cast("double")
        amount_term = F.when(cond, F.lit(term).cast(dec)) if amount_term is None else amount_term.when(cond, F.lit(term).cast(dec))
    amount_term = amount_term.otherwise(F.lit(0).cast(dec))
    score = (
        F.coalesce(_lookup(method, FRAUD_METHOD_TERMS, dec), F.lit(0).cast(dec))
        + F.coalesce(_lookup(segment, FRAUD_SEGMENT_TERMS, dec), F.lit(0).cast(dec))
        + amount_term
    )
    clamped = F.round(F.least(F.greatest(score, F.lit(0).cast(dec)), F.lit(1).cast(dec)), 3)
    retried = F.when(
        flag(F.col("is_retry")), F.least(clamped + F.lit(FRAUD_RETRY_TERM).cast(dec), F.lit(1).cast(dec))
    ).otherwise(clamped)
    return payments.select("payment_id", "is_retry", retried.cast("decimal(4,3)").alias("rule_score"))


def unpaid_orders(latest_orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Orders with no payment of status success; NULL order ids match nothing."""
    paid = payments.where((clean_lower("payment_status") == "success") & F.col("order_id").isNotNull()).select(
        "order_id"
    ).distinct()
    return latest_orders.join(paid, "order_id", "left_anti").select(
        "order_id", clean_lower("order_status").alias("order_status"),
        F.col("total_amount").try_cast("decimal(10,2)").alias("total_amount"),
    )


def sellable_products(current_products: DataFrame, categories: list[str]) -> DataFrame:
    """Active, in-stock products of the requested categories, or of all categories when none match."""
    wanted = [c.strip().lower() for c in categories]
    sellable = current_products.where(flag(F.col("is_active") & (F.col("inventory_level") > 0)))
    requested = sellable.where(F.lower(F.trim("category")).isin(*wanted))
    chosen = sellable if requested.isEmpty() else requested
    return chosen.select("product_id", "category", "price", "inventory_level")


def product_valuation(products: DataFrame) -> DataFrame:
    """Expected SKU, stock value and cost price of each product record, with a SKU match flag."""
    price = F.col("price").try_cast(MONEY)
    sku = F.concat(
        F.upper(F.substring(clean_lower("category"), 1, 3)), F.format_string("%08d", F.col("product_id"))
    )
    return products.select(
        "product_id", "product_uuid", "created_at",
        sku.alias("expected_sku"),
        flag(sku == F.col("sku")).alias("sku_matches"),
        F.round(price * F.col("inventory_level"), 2).try_cast("decimal(20,2)").alias("expected_total_value"),
        F.round(price * (F.lit(1) - F.col("margin").try_cast(RATE)), 2).try_cast("decimal(12,2)").alias(
            "expected_cost_price"
        ),
    )


def continue_ids(stored: DataFrame, new_orders: DataFrame, id_col: str = "order_id") -> DataFrame:
    """Number new orders after the stored maximum id, in (earliest load time, uuid) order.

    ``new_orders`` holds ``order_uuid`` and ``created_at``; the numbering is a
    distributed dense key, never a single-partition window.
    """
    start = stored.agg(F.coalesce(F.max(id_col), F.lit(0)).alias("m")).first()["m"]
    firsts = new_orders.groupBy("order_uuid").agg(F.min("created_at").alias("__first"))
    numbered = surrogate_keys(firsts, ["__first", "order_uuid"], "new_order_id", start=int(start))
    return numbered.select("order_uuid", F.col("new_order_id").cast("bigint"))
