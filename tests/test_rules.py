"""Edge cases of the cleaning rules on hand-built records."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from starmart.operators import cleaning as C
from tests.helpers import raw_frame

TS = "2024-01-01 00:00:00"


def _by_id(df, key):
    return {r[key]: r for r in df.collect()}


def test_customer_contact_fields(spark):
    raw = raw_frame(
        spark,
        "customer_records",
        [
            {"customer_id": 1, "email": "  A@X.COM ", "phone": "(555) 010-2000x12", "first_name": " ann",
             "last_name": "LEE ", "address": "1 Main St", "city": "new york", "country": None, "created_at": TS},
            {"customer_id": 2, "email": "nobody", "phone": None, "created_at": TS},
            {"customer_id": 3, "email": "a@b@c", "first_name": None, "last_name": None, "created_at": TS},
        ],
    )
    out = _by_id(C.clean_customer_records(raw), "customer_id")
    assert out[1]["email"] == "a@x.com" and out[1]["email_domain"] == "x.com"
    assert out[1]["phone_clean"] == "555010200012"
    assert out[1]["name"] == "Ann Lee"
    assert out[1]["full_address"] == "1 Main St, New York"
    assert out[2]["email_domain"] is None and out[2]["phone_clean"] is None
    assert out[3]["email_domain"] == "b"
    assert out[3]["name"] == ""


def test_customer_spend_and_recency(spark):
    as_of = dt.date(2025, 1, 1)
    raw = raw_frame(
        spark,
        "customer_records",
        [
            {"customer_id": 1, "total_spent": 100.0, "total_orders": 3, "last_login_date": "2024-01-02", "created_at": TS},
            {"customer_id": 2, "total_spent": 50.0, "total_orders": 0, "last_login_date": "2024-01-01", "created_at": TS},
            {"customer_id": 3, "total_spent": -1.0, "total_orders": 2, "last_login_date": None, "created_at": TS},
            {"customer_id": 4, "total_orders": 3_000_000_000, "date_of_birth": "1985-02-30", "created_at": TS},
            {"customer_id": 5, "date_of_birth": "1990-01-01", "created_at": TS},
        ],
    )
    out = _by_id(C.clean_customer_records(raw, as_of), "customer_id")
    assert out[1]["avg_spent_per_order"] == Decimal("33.33")
    assert out[1]["inactive_customer"] is False  # 365 days back
    assert out[2]["avg_spent_per_order"] is None
    assert out[2]["inactive_customer"] is True  # 366 days back
    assert out[3]["avg_spent_per_order"] is None and out[3]["total_spent"] is None
    assert out[3]["inactive_customer"] is False
    assert out[4]["total_orders"] is None and out[4]["date_of_birth"] is None and out[4]["customer_age"] is None
    assert out[5]["customer_age"] == 35


def test_product_rules(spark):
    rows = [
        {"product_id": 1, "price": 24.99, "dimensions": "10x20x5", "weight": -1.25, "created_at": TS},
        {"product_id": 2, "price": 25.0, "dimensions": "10x20x0", "created_at": TS},
        {"product_id": 3, "price": 100.0, "dimensions": "10x20", "created_at": TS},
        {"product_id": 4, "price": 500.0, "dimensions": "axbxc", "created_at": TS},
        {"product_id": 5, "price": None, "dimensions": None, "created_at": TS},
        {"product_id": 6, "price": 100.0, "cost_price": 60.0, "margin": 1.5, "product_rating": 2.45,
         "dimensions": "34 x 81 x 13", "created_at": TS},
        {"product_id": 7, "product_rating": 5.5, "review_count": -3, "dimensions": "20X90X4", "created_at": TS},
    ]
    out = _by_id(C.clean_product_records(raw_frame(spark, "product_records", rows)), "product_id")
    assert [out[i]["price_category"] for i in range(1, 6)] == ["budget", "mid-range", "premium", "luxury", "luxury"]
    assert out[1]["weight_category"] == "light" and out[1]["weight"] is None
    assert out[1]["volume_cm3"] == Decimal("1000.000") and out[1]["dimensions_ratio"] == Decimal("2.00")
    assert [out[i]["invalid_dimensions_flag"] for i in range(1, 6)] == [False, True, True, False, True]
    assert all(out[i]["dimensions_ratio"] is None for i in range(2, 6))
    assert out[6]["margin"] == Decimal("0.4000")
    assert out[6]["product_rating"] == Decimal("2.50") and out[6]["low_rating_flag"] is False
    assert out[6]["length_cm"] == Decimal("34.00") and out[6]["invalid_dimensions_flag"] is False
    assert out[7]["product_rating"] is None and out[7]["low_rating_flag"] is False
    assert out[7]["review_count"] == 0 and out[7]["invalid_dimensions_flag"] is True


def test_exact_duplicates_collapse_but_case_variants_stay(spark):
    row = {"customer_id": 1, "last_name": "Lee", "created_at": TS}
    raw = raw_frame(spark, "customer_records", [row, row, {**row, "last_name": " LEE"}])
    out = C.clean_customer_records(raw)
    assert out.count() == 2
    assert out.where(F.col("is_current")).count() == 2
