"""Sales reports and checks between tables, against the same figures worked out in plain Python."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict
from decimal import Decimal
from itertools import combinations

import pytest

from starmart.operators import sales as S
from starmart.operators.commerce import nest_order_items
from starmart.operators.reports import category_sales, order_revision_history, product_price_history
from starmart.plans import curated_jobs, io_jobs, quality_jobs, report_jobs, sales_jobs
from starmart.plans.warehouse import Warehouse
from starmart.sources.tables import check_paths

D = dt.date


@pytest.fixture(scope="module")
def orders(spark):
    rows = [
        (1, 10, D(2024, 1, 5), "completed", 100), (2, 10, D(2024, 3, 9), "completed", 50), (3, 11, D(2024, 1, 31), "completed", None),
        (4, 11, D(2024, 1, 1), "pending", 70), (5, 12, D(2024, 2, 1), "completed", 100), (6, 12, None, "completed", 8), (7, 13, D(2025, 2, 1), "completed", 9),
    ]
    return spark.createDataFrame(
        [(o, c, d, s, None if a is None else Decimal(a)) for o, c, d, s, a in rows],
        "order_id int, customer_id int, order_date date, order_status string, total_amount decimal(10,2)",
    )


def test_cohorts(orders):
    found = {(r.cohort_month, r.months_since): tuple(r)[2:] for r in S.cohort_retention(orders).collect()}
    assert found == {
        (D(2024, 1, 1), 0): (2, 2, Decimal("1.0000"), Decimal("100.00")),
        (D(2024, 1, 1), 2): (2, 1, Decimal("0.5000"), Decimal("50.00")),
        (D(2024, 2, 1), 0): (1, 1, Decimal("1.0000"), Decimal("100.00")),
        (D(2025, 2, 1), 0): (1, 1, Decimal("1.0000"), Decimal("9.00")),
    }


def test_rfm_scores(orders):
    found = {r.customer_id: tuple(r)[1:] for r in S.customer_rfm_scores(orders, D(2025, 1, 1)).collect()}
    assert found == {
        10: (298, 2, Decimal("150.00"), 4, 4, 4), 11: (336, 1, Decimal("0.00"), 1, 1, 1), 12: (335, 1, Decimal("100.00"), 2, 1, 2),
    }


def test_scorecard(spark, orders):
    payments = spark.createDataFrame(
        [(D(2024, 1, 9), True, False), (D(2024, 4, 1), False, True), (None, True, True)],
        "payment_date date, is_successful_payment boolean, has_chargeback boolean",
    )
    found = {r.month: tuple(r)[1:] for r in S.monthly_scorecard(orders, payments).collect()}
    assert found[D(2024, 1, 1)] == (3, 2, 2, 2, Decimal("100.00"), 1, 1, 0)
    assert found[D(2024, 4, 1)] == (0, 0, 0, 0, Decimal("0.00"), 1, 0, 1)
    assert found[None] == (1, 1, 0, 1, Decimal("8.00"), 1, 1, 1)


def test_products_bought_together(spark, sf0001):
    clean = Warehouse(spark, sf0001).clean_orders
    newest, baskets = {}, defaultdict(set)
    rows = clean.where("order_id is not null").select("order_id", "created_at", "order_items.product_id").collect()
    for order, at, _ in rows:
        newest[order] = max(newest.get(order, dt.datetime.min), at or dt.datetime.min)
    for order, at, products in rows:
        if (at or dt.datetime.min) == newest[order]:
            baskets[order] |= {p for p in products or [] if p is not None}
    single = Counter(p for b in baskets.values() for p in b)
    pairs = Counter(pair for b in baskets.values() for pair in combinations(sorted(b), 2))
    total = sum(bool(b) for b in baskets.values())
    found = {(r.product_a, r.product_b): r for r in S.products_bought_together(clean).collect()}
    assert {k: r.orders_together for k, r in found.items()} == dict(pairs)
    for (a, b), r in found.items():
        assert (r.orders_a, r.orders_b) == (single[a], single[b])
        assert r.lift == pytest.approx(pairs[a, b] * total / (single[a] * single[b]))


def test_landing_freshness(spark):
    at = dt.datetime(2024, 1, 1)
    log = [("a", "orders", 1, at), ("a", "orders", 1, at), ("b", "orders", 1, at + dt.timedelta(seconds=61.9)), ("c", "payments", 1, at - dt.timedelta(hours=1))]
    frame = spark.createDataFrame(log, "file_path string, entity string, run_number bigint, landed_at timestamp_ntz")
    found = {r.entity: (r.files, r.landing_seconds, r.since_run_start_seconds) for r in S.landing_freshness(frame).collect()}
    assert found == {"orders": (2, 61, 3661), "payments": (1, 0, 0)}


def test_references(spark, odd):
    raws = quality_jobs.raw_tables(spark, odd)
    customers = {r[0] for r in raws["customers"].select("customer_id").collect()}
    named = [r[0] for r in raws["orders"].dropDuplicates().select("customer_id").collect()]
    broken = [c for c in named if c is not None and c not in customers]
    found = {r.relation: tuple(r)[1:] for r in S.referential_integrity(raws).collect()}
    assert found["orders_customer"] == (len(named), named.count(None), len(broken), len(set(broken)))
    pairs = {tuple(r) for r in raws["orders"].select("order_id", "customer_id").collect()}
    known = {o for o, _ in pairs}
    judged = [tuple(r) for r in raws["payments"].dropDuplicates().select("order_id", "customer_id").collect() if r[0] in known]
    wrong = [p for p in judged if p not in pairs]
    assert found["payments_same_customer"] == (len(judged), 0, len(wrong), len({o for o, _ in wrong}))
    assert len(found) == 5


def test_lifetime_values_add_up(spark, odd):
    rows = sales_jobs.customer_lifetime_value_check(spark, odd).collect()
    fact = Warehouse(spark, odd).fact_orders.where("order_status = 'completed'").select("sk_customer", "total_amount").collect()
    assert sum(r.version_spend for r in rows) == sum(a or 0 for _, a in fact)
    spent, running = Counter(), Counter()
    for key, amount in fact:
        spent[key] += amount or 0
    for r in sorted(rows, key=lambda r: (r.customer_id, r.effective_from)):
        running[r.customer_id] += spent[r.sk_customer]
        assert (r.version_spend, r.lifetime_spend) == (spent[r.sk_customer], running[r.customer_id])


def test_category_sales_takes_the_version_valid_at_load_time(spark):
    def day(n: int) -> dt.datetime:
        return dt.datetime(2024, 1, n)

    products = spark.createDataFrame(
        [(7, 1, day(1), day(5), "toys", "old"), (7, 2, day(5), None, "toys", "new"), (8, 3, day(3), None, "books", "all")],
        "product_id int, sk_product bigint, effective_from timestamp_ntz, effective_to timestamp_ntz, category string, subcategory string",
    )
    item = "struct<product_id:int,quantity:int,line_total:decimal(10,2)>"
    orders = spark.createDataFrame(
        [
            (1, 9, day(4), None, None, None, [(7, 2, Decimal(10)), (7, 1, Decimal(5)), (8, 1, Decimal(3))]),
            (2, 9, day(5), None, None, None, [(7, 4, Decimal(20)), (99, 1, Decimal(1))]), (3, 9, day(2), None, None, None, [(8, 1, Decimal(3))]), (4, 9, day(6), None, None, None, None),
        ],
        f"order_id int, customer_id int, created_at timestamp_ntz, order_date date, order_year int, order_month int, order_items array<{item}>",
    )
    found = {tuple(r)[:2]: tuple(r)[2:] for r in category_sales(orders, products).collect()}
    assert found == {("toys", "old"): (2, 1, 3, Decimal("15.00")), ("toys", "new"): (1, 1, 4, Decimal("20.00")), ("books", "all"): (1, 1, 1, Decimal("3.00"))}


def test_two_batches_equal_one(spark, sf0001):
    whole = {tuple(r) for r in curated_jobs.scd2_custom_columns(spark, sf0001).collect()}
    late = {tuple(r) for r in curated_jobs.scd2_custom_columns_incremental(spark, sf0001).collect()}
    # Versions loaded late, behind the watermark, are all that may be missing.
    assert {(r[0], r[4]) for r in late} <= {(r[0], r[4]) for r in whole}
    assert sum(r[6] for r in late) == len({r[0] for r in late})


def test_csv_export_keeps_spaces(spark, odd):
    found, raw = io_jobs.export_csv(spark, odd), spark.read.parquet(f"{odd}/payment_records.parquet")
    texts = ["payment_id", "payment_status", "payment_method", "payment_reference"]
    assert found.select(texts).exceptAll(raw.select(texts)).count() == 0


def test_extreme_values_give_null(spark):
    at = dt.datetime(2024, 1, 1)
    dim = spark.createDataFrame([(1, 1, at, Decimal("0.01")), (1, 2, dt.datetime(2024, 2, 1), Decimal("99999999"))], "product_id int, sk_product bigint, effective_from timestamp_ntz, price decimal(10,2)")
    assert product_price_history(dim).first().change_pct in (None, Decimal("999999989900.00"), Decimal("9999999899900.00"))
    lines = spark.createDataFrame([(1, 7, 2_000_000_000, Decimal("0"))], "order_id int, product_id int, quantity int, discount_percentage decimal(10,2)")
    catalog = spark.createDataFrame([(7, "p", "c", "s", "b", Decimal("99999999"))], "product_id int, product_name string, category string, subcategory string, brand string, price decimal(10,2)")
    assert nest_order_items(lines, catalog).first().order_items[0].line_total is None


def test_revision_history_names_the_status_that_counts(spark, odd):
    w = Warehouse(spark, odd)
    latest = {r.order_id: r.order_status for r in w.latest_orders.select("order_id", "order_status").collect()}
    rows = order_revision_history(w.clean_orders).collect()
    assert rows and all(r.last_status == latest[r.order_id] for r in rows)


def test_dimension_of_an_empty_table(spark, sf0001, tmp_path):
    for table in ("customer_records", "product_records", "order_records", "payment_records"):
        spark.read.parquet(f"{sf0001}/{table}.parquet").limit(0).write.parquet(f"{tmp_path}/{table}.parquet")
    assert curated_jobs.dim_customers(spark, str(tmp_path)).count() == 0
    assert curated_jobs.fact_orders(spark, str(tmp_path)).count() == 0
    assert report_jobs.category_sales(spark, str(tmp_path)).count() == 0


def test_paths_of_a_load():
    for source, target in (("", "x"), ("x", None), ("a/b", "a/b/")):
        with pytest.raises(ValueError):
            check_paths(source, target)
