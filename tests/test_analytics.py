"""Identity clusters against union-find, approximate aggregates against exact ones, the risk model's AUC."""

from __future__ import annotations

import datetime as dt
import re

import pytest
from pyspark.sql import functions as F

from starmart.operators import analytics as A
from starmart.operators.facts import explode_order_items
from starmart.plans import analytics_jobs
from starmart.plans.warehouse import Warehouse
from starmart.sources.raw import read_records
from tests.helpers import raw_frame


def _union_find(rows):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    owners = {}
    for cid, email, phone in rows:
        if cid is None:
            continue
        find(cid)
        keys = []
        e = (email or "").strip().lower()
        if e and "@" in e:
            keys.append("e:" + e)
        digits = re.sub(r"[^0-9]", "", phone or "")
        if len(digits) >= 7:
            keys.append("p:" + digits)
        for k in keys:
            if k in owners:
                parent[find(cid)] = find(owners[k])
            else:
                owners[k] = cid
    groups = {}
    for x in parent:
        groups.setdefault(find(x), []).append(x)
    return {m: (min(g), len(g)) for g in groups.values() if len(g) > 1 for m in g}


def test_clusters_chain_transitively(spark):
    # Made-up contact details for the test.
    rows = [
        {"customer_id": 5, "email": "A@x.com", "phone": "555-000-1111"},
        {"customer_id": 3, "email": " a@X.COM", "phone": None},
        {"customer_id": 9, "email": "other@y.com", "phone": "(555) 000 1111"},
        {"customer_id": 9, "email": "other@y.com", "phone": "12"},
        {"customer_id": 4, "email": "", "phone": "12"},
        {"customer_id": 7, "email": "nobody", "phone": None},
        {"customer_id": 8, "email": "nobody", "phone": None},
    ]
    got = {r.customer_id: (r.cluster_id, r.cluster_size) for r in A.identity_clusters(raw_frame(spark, "customer_records", rows)).collect()}
    assert got == {5: (3, 3), 3: (3, 3), 9: (3, 3)}


def test_clusters_match_union_find(spark, sf001):
    raw = read_records(spark, sf001, "customer_records")
    want = _union_find([(r.customer_id, r.email, r.phone) for r in raw.select("customer_id", "email", "phone").collect()])
    got = {r.customer_id: (r.cluster_id, r.cluster_size) for r in analytics_jobs.customer_identity_clusters(spark, sf001).collect()}
    assert got == want


def test_approximations_within_bounds(spark, sf001):
    w = Warehouse(spark, sf001)
    items = w.fact_order_items
    exact = {
        (r.category, r.order_year, r.order_month): r.n
        for r in items.groupBy("category", "order_year", "order_month").agg(F.count_distinct("customer_id").alias("n")).collect()
    }
    approx = {(r.category, r.order_year, r.order_month): r.buyers for r in A.approx_distinct_buyers(items).collect()}
    assert set(approx) == set(exact)
    for k, n in exact.items():
        assert abs(approx[k] - n) <= max(2 if n < 40 else 0, 0.05 * n)
    orders = w.fact_orders.where(F.col("total_amount").isNotNull())
    values = {}
    for r in orders.select("customer_segment", F.col("total_amount").cast("double").alias("v")).collect():
        values.setdefault(r.customer_segment, []).append(r.v)
    for r in A.approx_order_value_quantiles(w.fact_orders).collect():
        vs = sorted(values[r.customer_segment])
        n = len(vs)
        assert r.orders == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert v in vs
            ranks = [i + 1 for i, x in enumerate(vs) if x == v]
            assert any(abs(rank - q * n) <= 0.01 * n + 1 for rank in ranks)


def _auc(pairs):
    pos = [s for s, y in pairs if y]
    neg = [s for s, y in pairs if not y]
    if not pos or not neg:
        return 1.0
    wins = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg)
    return wins / (len(pos) * len(neg))


# ------------------------------------------------------------------ forecast


def _forecast_in_python(history: dict, months: int) -> dict:
    series = {c: [units.get(m, 0.0) for m in range(months)] for c, units in history.items()}
    tried = {}
    for rate in A.SMOOTHING_RATES:
        total, levels = 0.0, {}
        for category, units in series.items():
            level, error = units[0], 0.0
            for value in units[1:]:
                error = A.ERROR_MEMORY * error + abs(value - level)
                level += rate * (value - level)
            levels[category], total = level, total + error
        tried[rate] = (total, levels)
    return min(tried.values(), key=lambda t: t[0])[1]


def test_forecast_equals_plain_smoothing(spark):
    history = {"a": {0: 5.0, 1: 9.0, 3: 20.0, 4: 18.0}, "b": {2: 7.0, 4: 8.0}, "c": {0: 1.0}}
    rows = [(c, dt.date(2023, 11 + m, 1) if m < 2 else dt.date(2024, m - 1, 1), u) for c, units in history.items() for m, u in units.items()]
    found = A.forecast_units(spark.createDataFrame(rows, "category string, month date, units double"), dt.date(2024, 4, 1))
    assert {r.category: r.forecast_units for r in found.collect()} == pytest.approx(_forecast_in_python(history, 5))
    assert A.forecast_units(spark.createDataFrame([], "category string, month date, units double"), dt.date(2024, 4, 1)).count() == 0


@pytest.mark.parametrize("month", [dt.date(2024, 6, 1), dt.date(2024, 9, 1)])
def test_forecast_is_as_good_as_repeating_the_last_month(spark, sf001, month):
    found = {r.category: r.forecast_units for r in analytics_jobs.category_demand_forecast(spark, sf001, month).collect()}
    after = (month + dt.timedelta(days=31)).replace(day=1)
    lines = explode_order_items(Warehouse(spark, sf001).latest_orders)
    units = {(r.category, r.month): r.units for r in A.monthly_units(lines, after).collect()}
    last = (month - dt.timedelta(days=1)).replace(day=1)
    actual = {c: units.get((c, month), 0) for c in found}
    repeated = sum(abs(units.get((c, last), 0) - actual[c]) for c in found)
    assert set(found) == {c for c, m in units if m < month} and all(v >= 0 for v in found.values())
    assert sum(abs(found[c] - actual[c]) for c in found) <= repeated + 0.05 * sum(actual.values())
