"""Analytic jobs: approximate reports, identity clusters and the chargeback model."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators import analytics as A
from starmart.operators.facts import explode_order_items
from starmart.plans.warehouse import Warehouse
from starmart.session import checkpoint_root
from starmart.sources.raw import read_records


def approx_distinct_buyers(spark: SparkSession, raw_dir: str) -> DataFrame:
    return A.approx_distinct_buyers(Warehouse(spark, raw_dir).fact_order_items)


def approx_order_value_quantiles(spark: SparkSession, raw_dir: str) -> DataFrame:
    return A.approx_order_value_quantiles(Warehouse(spark, raw_dir).fact_orders)


def customer_identity_clusters(spark: SparkSession, raw_dir: str) -> DataFrame:
    return A.identity_clusters(read_records(spark, raw_dir, "customer_records"))


def chargeback_risk_model(spark: SparkSession, raw_dir: str, holdout: DataFrame | None = None) -> DataFrame:
    """Train on successful payments and score ``holdout`` (by default every successful payment).

    What the model takes of the payment fact is stored once, for training and scoring.
    """
    checkpoint_root(spark)
    columns = ["payment_id", *A.RISK_CATEGORICAL, *A.RISK_NUMERIC, "has_chargeback"]
    ok = Warehouse(spark, raw_dir).fact_payments.where(F.col("is_successful_payment")).select(*columns).checkpoint()
    if holdout is None:
        model = A.train_chargeback_model(ok)
        return A.score_chargeback_risk(model, ok)
    train = ok.join(holdout.select("payment_id"), "payment_id", "left_anti")
    model = A.train_chargeback_model(train)
    return A.score_chargeback_risk(model, ok.join(holdout.select("payment_id"), "payment_id", "left_semi"))


def category_demand_forecast(spark: SparkSession, raw_dir: str, forecast_month: dt.date = dt.date(2024, 9, 1)) -> DataFrame:
    """Units that each category will probably sell in a month, learned from the order lines of all months before it."""
    checkpoint_root(spark)
    lines = explode_order_items(Warehouse(spark, raw_dir).latest_orders)
    history = A.monthly_units(lines, forecast_month).checkpoint()
    return A.forecast_units(history, forecast_month)
