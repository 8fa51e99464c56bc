"""Approximate aggregates, identity resolution, a chargeback risk model and a demand forecast.

Approximate distinct counts and quantiles use Spark's mergeable sketches
(HyperLogLog++ and Greenwald-Khanna), built map-side and merged per group.
Identity clusters are the connected components of customers and contacts.
The risk model is a Spark ML pipeline trained on the executors.  The forecast
smooths monthly sums, with a rate that all earlier months choose.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.operators.components import group_components


def approx_distinct_buyers(items: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact line counts and estimated distinct buyers per category and month."""
    return items.groupBy("category", "order_year", "order_month").agg(
        F.count(F.lit(1)).alias("lines"),
        F.approx_count_distinct("customer_id", rsd).alias("buyers"),
    )


def approx_order_value_quantiles(orders: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median, 90th and 99th percentile order value per segment, each an actual order total."""
    valued = orders.where(F.col("total_amount").isNotNull())
    q = F.percentile_approx(F.col("total_amount").cast("double"), [0.5, 0.9, 0.99], accuracy)
    out = valued.groupBy("customer_segment").agg(F.count(F.lit(1)).alias("orders"), q.alias("__q"))
    return out.select(
        "customer_segment", "orders",
        F.col("__q")[0].alias("p50"), F.col("__q")[1].alias("p90"), F.col("__q")[2].alias("p99"),
    )


def contact_links(customers: DataFrame, min_phone_digits: int = 7) -> DataFrame:
    """(customer_id, contact) pairs: a normalised email with an at-sign, or a phone of enough digits."""
    email = F.lower(F.trim("email"))
    phone = F.regexp_replace("phone", r"[^0-9]", "")
    emails = customers.select("customer_id", F.concat(F.lit("e:"), email).alias("contact")).where(
        email.contains("@") & (email != "")
    )
    phones = customers.select("customer_id", F.concat(F.lit("p:"), phone).alias("contact")).where(
        F.length(phone) >= min_phone_digits
    )
    return emails.unionByName(phones).where(F.col("customer_id").isNotNull()).distinct()


def identity_clusters(customers: DataFrame) -> DataFrame:
    """Customer ids linked by shared email or phone, transitively; clusters of two or more ids."""
    links = contact_links(customers)
    labels = group_components(links, "customer_id", "contact")
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("cluster_size"))
    return (
        labels.join(sizes.where(F.col("cluster_size") >= 2), "label")
        .select("customer_id", F.col("label").alias("cluster_id"), F.col("cluster_size").cast("bigint"))
    )


RISK_CATEGORICAL = ["payment_method", "payment_gateway", "customer_segment", "currency_code", "device_type"]
RISK_NUMERIC = ["order_amount", "fraud_score", "payment_hour"]


def risk_features(payments: DataFrame) -> DataFrame:
    """Model inputs: attributes of the payment, never its chargeback columns or flags."""
    cols = [F.coalesce(F.col(c), F.lit("unknown")).alias(c) for c in RISK_CATEGORICAL]
    cols += [F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in RISK_NUMERIC]
    return payments.select("payment_id", *cols)


def train_chargeback_model(train: DataFrame, label: str = "has_chargeback"):
    """Fit a logistic regression on one-hot attributes and scaled amounts.

    The fitted pipeline is saved to the shared work folder and loaded back, so
    the model that scores is the stored one (and carries no training summary
    into the scoring tasks).  The training rows are stored first, as each step
    of the fit reads them again.
    """
    from pyspark.ml import Pipeline, PipelineModel

    from starmart.session import checkpoint_root, new_work_dir
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler

    checkpoint_root(train.sparkSession)
    data = risk_features(train).join(
        train.select("payment_id", F.col(label).cast("double").alias("label")), "payment_id"
    ).checkpoint()
    indexer = StringIndexer(
        inputCols=RISK_CATEGORICAL, outputCols=[f"{c}_ix" for c in RISK_CATEGORICAL], handleInvalid="keep"
    )
    encoder = OneHotEncoder(
        inputCols=[f"{c}_ix" for c in RISK_CATEGORICAL], outputCols=[f"{c}_oh" for c in RISK_CATEGORICAL],
        handleInvalid="keep",
    )
    assembler = VectorAssembler(inputCols=[f"{c}_oh" for c in RISK_CATEGORICAL] + RISK_NUMERIC, outputCol="features")
    model = LogisticRegression(maxIter=50, regParam=0.01, standardization=True)
    fitted = Pipeline(stages=[indexer, encoder, assembler, model]).fit(data)
    path = new_work_dir(train.sparkSession, "chargeback-model")
    fitted.save(path)
    return PipelineModel.load(path)


def score_chargeback_risk(model, payments: DataFrame) -> DataFrame:
    """Probability of a chargeback for each payment."""
    from pyspark.ml.functions import vector_to_array

    scored = model.transform(risk_features(payments))
    return scored.select("payment_id", vector_to_array("probability")[1].alias("probability"))


# How far the expected level moves towards each new month, and how much an error counts against one a month later.
SMOOTHING_RATES = tuple(i / 10 for i in range(1, 11))
ERROR_MEMORY = 0.6


def monthly_units(lines: DataFrame, before: dt.date) -> DataFrame:
    """Units per category and month of order date, from lines dated before ``before``."""
    known = lines.where((F.col("order_date") < F.lit(before)) & F.col("category").isNotNull() & F.col("quantity").isNotNull())
    return known.groupBy(F.lower(F.trim("category")).alias("category"), F.trunc("order_date", "month").alias("month")).agg(
        F.sum("quantity").cast("double").alias("units"))


def forecast_units(history: DataFrame, month: dt.date) -> DataFrame:
    """Expected units of each category in ``month``, by exponential smoothing of all months before it.

    ``history`` has the columns of ``monthly_units``; months without a row sold
    nothing.  Every smoothing rate forecasts each earlier month from those
    before it, and the rate with the smallest error over all categories is
    used, recent errors weighing most.
    """
    first = history.agg(F.min("month")).first()[0]
    if first is None:
        return history.select("category", F.col("units").alias("forecast_units"))
    age = (F.lit(month.year * 12 + month.month) - F.year("month") * 12 - F.month("month")).alias("age")
    sold = history.select("category", age, "units").groupBy("category").agg(F.map_from_entries(F.collect_list(F.struct("age", "units"))).alias("by_age"))
    oldest = (month.year - first.year) * 12 + month.month - first.month
    series = F.transform(F.sequence(F.lit(oldest), F.lit(1)), lambda a: F.coalesce(F.element_at("by_age", a), F.lit(0.0)))

    def follow(state: Column, units: Column) -> Column:
        level = F.coalesce(state["level"] + F.col("rate") * (units - state["level"]), units)
        missed = F.coalesce(F.abs(units - state["level"]), F.lit(0.0))
        return F.struct(level.alias("level"), (ERROR_MEMORY * state["error"] + missed).alias("error"))

    start = F.struct(F.lit(None).cast("double").alias("level"), F.lit(0.0).alias("error"))
    tried = sold.select("category", series.alias("series"), F.explode(F.array(*map(F.lit, SMOOTHING_RATES))).alias("rate")).select(
        "category", "rate", F.aggregate("series", start, follow).alias("end"))
    errors = tried.groupBy("rate").agg(F.sum("end.error").alias("error"))
    best = errors.agg(F.min_by("rate", F.struct("error", "rate")).alias("rate"))
    return tried.join(F.broadcast(best), "rate").select("category", F.greatest("end.level", F.lit(0.0)).alias("forecast_units"))
