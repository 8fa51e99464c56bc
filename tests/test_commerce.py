"""Commerce rules against hand-computed and brute-force results."""

from __future__ import annotations

import datetime as dt
import random
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import Row

from starmart.operators import commerce as CM
from starmart.operators.cleaning import dedup_exact
from starmart.sources.raw import read_records


def _d(x, q="0.01"):
    return Decimal(repr(x)).quantize(Decimal(q), ROUND_HALF_UP) if x is not None else None


def _expected_total(r):
    items = r.order_items
    if not items or r.discount_percentage is None or r.shipping_cost is None:
        return None
    subtotal = Decimal(0)
    for it in items:
        if it is None or it.unit_price is None or it.quantity is None or it.discount_percentage is None:
            return None
        line = Decimal(repr(it.unit_price)) * it.quantity * (1 - Decimal(repr(it.discount_percentage)))
        subtotal += line.quantize(Decimal("0.01"), ROUND_HALF_UP)
    discount = subtotal * Decimal(repr(r.discount_percentage))
    tax = Decimal("0.08") * (subtotal - discount)
    return (subtotal - discount + _d(r.shipping_cost) + tax).quantize(Decimal("0.01"), ROUND_HALF_UP)


def test_order_totals_brute_force(spark, sf0001):
    orders = dedup_exact(read_records(spark, sf0001, "order_records"))
    got = {(r.order_id, r.order_uuid, r.created_at): r.computed_total for r in CM.order_totals(orders).collect()}
    for r in orders.collect():
        assert got[(r.order_id, r.order_uuid, r.created_at)] == _expected_total(r)


def test_shipping_rule(spark):
    rows = [
        (1, "standard", Decimal("150.00"), Decimal("0.00")),
        (2, "standard", Decimal("50.00"), Decimal("12.00")),
        (3, "express", Decimal("50.00"), Decimal("20.00")),
        (4, "pickup", Decimal("50.00"), Decimal("0.00")),
        (5, "drone", Decimal("50.00"), Decimal("1.00")),
        (6, "overnight", None, Decimal("40.00")),
    ]
    df = spark.createDataFrame(rows, "order_id int, shipping_method string, subtotal decimal(10,2), shipping_cost decimal(10,2)")
    out = {r.order_id: r for r in CM.shipping_cost_check(df).collect()}
    assert out[1].free_shipping and out[1].within_rule
    assert (out[2].min_cost, out[2].max_cost, out[2].within_rule) == (Decimal("10.00"), Decimal("25.00"), True)
    assert (out[3].min_cost, out[3].max_cost, out[3].within_rule) == (Decimal("25.00"), Decimal("55.00"), False)
    assert out[4].within_rule and out[4].max_cost == Decimal("0.00")
    assert out[5].min_cost is None and out[5].within_rule is False
    assert out[6].within_rule is False


def test_schedules_skip_weekends(spark):
    fri, sat = dt.date(2024, 3, 1), dt.date(2024, 3, 2)
    rows = [(1, "standard", fri, 1, 3), (2, "pickup", sat, 2, 0), (3, "express", fri, 2, 1)]
    df = spark.createDataFrame(rows, "order_id int, shipping_method string, order_date date, processing_days int, transit_days int")
    out = {r.order_id: r for r in CM.fulfillment_schedule(df).collect()}
    assert out[1].expected_fulfillment == dt.date(2024, 3, 4) and out[1].expected_delivery == dt.date(2024, 3, 7)
    assert out[2].expected_fulfillment == sat and out[2].expected_delivery is None
    assert out[3].expected_fulfillment == dt.date(2024, 3, 4) and out[3].expected_delivery == dt.date(2024, 3, 5)
    pays = spark.createDataFrame(
        [(1, 1, "credit_card", fri, 1), (2, 1, "paypal", fri, 1)],
        "payment_id int, order_id int, payment_method string, order_date date, delay int",
    )
    got = {r.payment_id: r.expected_date for r in CM.settlement_date(pays).collect()}
    assert got == {1: dt.date(2024, 3, 4), 2: sat}


def test_fraud_score_terms(spark):
    rows = [
        (1, "credit_card", "occasional", 1500.0, False),
        (2, "paypal", "premium", 10.0, False),
        (3, "debit_card", "regular", 600.0, True),
        (4, "credit_card", "occasional", 1500.0, True),
        (5, "cash", None, None, None),
    ]
    df = spark.createDataFrame(rows, "payment_id int, payment_method string, customer_segment string, order_amount double, is_retry boolean")
    got = {r.payment_id: r.rule_score for r in CM.fraud_rule_score(df).collect()}
    assert got == {1: Decimal("0.400"), 2: Decimal("0.000"), 3: Decimal("0.250"), 4: Decimal("0.450"), 5: Decimal("0.000")}


def test_continue_ids(spark):
    stored = spark.createDataFrame([(7,), (42,)], "order_id int")
    new = spark.createDataFrame(
        [("b", dt.datetime(2024, 8, 1)), ("a", dt.datetime(2024, 8, 1)), ("c", None), ("d", dt.datetime(2024, 7, 2)),
         ("b", dt.datetime(2024, 7, 9))],
        "order_uuid string, created_at timestamp_ntz",
    )
    got = {r.order_uuid: r.new_order_id for r in CM.continue_ids(stored, new).collect()}
    assert got == {"d": 43, "b": 44, "a": 45, "c": 46}


def test_nest_order_items_sorted_and_priced(spark):
    lines = spark.createDataFrame(
        [(1, 5, 2, Decimal("0.10")), (1, 3, 1, Decimal("0.00")), (1, 5, 2, Decimal("0.10")), (2, 9, 1, Decimal("0")), (3, None, 1, Decimal("0"))],
        "order_id int, product_id int, quantity int, discount_percentage decimal(10,2)",
    )
    products = spark.createDataFrame(
        [(3, "Pen", "office", "pens", "Acme", Decimal("2.50")), (5, "Cup", "home", "cups", "Mugs", Decimal("9.99"))],
        "product_id int, product_name string, category string, subcategory string, brand string, price decimal(10,2)",
    )
    out = {r.order_id: r.order_items for r in CM.nest_order_items(lines, products).collect()}
    assert set(out) == {1}
    assert [i.product_id for i in out[1]] == [3, 5, 5]
    assert out[1][1].line_total == Decimal("17.98")


def test_sellable_products_fallback(spark):
    rows = [(1, "books_media", Decimal("5.00"), 3, True), (2, "electronics", Decimal("9.00"), 0, True)]
    df = spark.createDataFrame(rows, "product_id int, category string, price decimal(10,2), inventory_level int, is_active boolean")
    assert [r.product_id for r in CM.sellable_products(df, ["electronics"]).collect()] == [1]
    assert [r.product_id for r in CM.sellable_products(df, [" Books_Media "]).collect()] == [1]


def test_order_totals_are_exact_just_below_half_a_cent(spark):
    """Discount rates of three decimals and more, with totals that wrong rounding would lift by a cent."""
    choose, rows = random.Random(2), []
    while len(rows) < 150:
        price, quantity, off = round(choose.uniform(1, 900), 2), choose.randint(1, 40), choose.choice([0.0, 0.05, 0.125])
        record = Row(order_items=[Row(unit_price=price, quantity=quantity, discount_percentage=off)],
                     discount_percentage=round(choose.uniform(0, 0.5), choose.choice([3, 5, 8])), shipping_cost=round(choose.uniform(0, 30), 2))
        line = (Decimal(repr(price)) * quantity * (1 - Decimal(repr(off)))).quantize(Decimal("0.01"), ROUND_HALF_UP)
        total = line * (1 - Decimal(repr(record.discount_percentage))) * Decimal("1.08") + _d(record.shipping_cost)
        if Decimal("0.0049") < total % Decimal("0.01") < Decimal("0.005"):
            rows.append(record)
    items = "array<struct<unit_price double, quantity bigint, discount_percentage double>>"
    orders = spark.createDataFrame(
        [(i, "u", "t", [tuple(line) for line in r.order_items], r.discount_percentage, r.shipping_cost, 0.0) for i, r in enumerate(rows)],
        f"order_id bigint, order_uuid string, created_at string, order_items {items}, discount_percentage double, shipping_cost double, total_amount double")
    found = {r.order_id: r.computed_total for r in CM.order_totals(orders).collect()}
    assert found == {i: _expected_total(r) for i, r in enumerate(rows)}
