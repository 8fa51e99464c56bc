"""Reports on customers, products and months, and checks between tables.

Each aggregates by customer, order or month before anything is joined, so
that joins see one row for each of them.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.parsing import as_int, ntz_literal, parse_timestamp
from starmart.operators.keys import sum_before


def _amount(column: Column | str) -> Column:
    """A sum of money that is 0 where nothing was added."""
    return F.coalesce(F.sum(column), F.lit(0)).cast("decimal(20,2)")


def _month(column: str) -> Column:
    return F.trunc(column, "month")


def landing_freshness(landing_log: DataFrame) -> DataFrame:
    """Per entity and run, how long the batch files took to land; a file listed twice counts once."""
    files = landing_log.dropDuplicates(["file_path"])
    start = files.groupBy("run_number").agg(F.min("landed_at").alias("run_start"))
    per_entity = files.groupBy("entity", "run_number").agg(
        F.count(F.lit(1)).alias("files"), F.min("landed_at").alias("first_landed_at"), F.max("landed_at").alias("last_landed_at")
    )

    def seconds(since: str) -> Column:
        return F.timestamp_diff("SECOND", F.col(since), F.col("last_landed_at"))

    return per_entity.join(start, "run_number").select(
        "entity", "run_number", "files", "first_landed_at", "last_landed_at",
        seconds("first_landed_at").alias("landing_seconds"), seconds("run_start").alias("since_run_start_seconds"),
    )


def _references(name: str, refs: DataFrame, known: DataFrame, on: list[str], report: str) -> DataFrame:
    """Count references ``ref`` that are NULL, or missing from ``known`` by the columns ``on``."""
    marked = refs.join(known.select(*on).distinct().withColumn("found", F.lit(True)), on, "left")
    broken = F.col("ref").isNotNull() & F.col("found").isNull()
    return marked.agg(
        F.count(F.lit(1)).alias("checked"),
        F.count_if(F.col("ref").isNull()).alias("null_refs"),
        F.count_if(broken).alias("broken_refs"),
        F.count_distinct(F.when(broken, F.col(report))).alias("broken_keys"),
    ).select(F.lit(name).alias("relation"), "*")


def referential_integrity(raws: dict[str, DataFrame]) -> DataFrame:
    """References between the raw tables that are NULL or point to nothing, one row per relation.

    ``payments_same_customer`` asks whether some record of the payment's order
    names the same customer, and judges only payments whose order exists.
    """
    orders, payments = raws["orders"].dropDuplicates(), raws["payments"].dropDuplicates()
    customers = raws["customers"].select(F.col("customer_id").alias("ref"))
    order_ids = raws["orders"].select(F.col("order_id").alias("ref"))
    of_order = payments.join(raws["orders"].select("order_id").distinct(), "order_id", "left_semi")
    items = orders.select(F.explode("order_items").alias("item")).select(F.col("item.product_id").alias("ref"))
    checks = [
        ("orders_customer", orders.select(F.col("customer_id").alias("ref")), customers, ["ref"], "ref"),
        ("items_product", items, raws["products"].select(F.col("product_id").alias("ref")), ["ref"], "ref"),
        ("payments_customer", payments.select(F.col("customer_id").alias("ref")), customers, ["ref"], "ref"),
        ("payments_order", payments.select(F.col("order_id").alias("ref")), order_ids, ["ref"], "ref"),
        (
            "payments_same_customer", of_order.select("order_id", F.col("customer_id").alias("ref")),
            raws["orders"].select("order_id", F.col("customer_id").alias("ref")), ["order_id", "ref"], "order_id",
        ),
    ]
    return reduce(DataFrame.unionByName, [_references(*check) for check in checks])


def _completed(orders: DataFrame) -> DataFrame:
    return orders.where((F.col("order_status") == "completed") & F.col("order_date").isNotNull())


def cohort_retention(orders: DataFrame) -> DataFrame:
    """How many customers of each first-order month complete orders in later months."""
    months = _completed(orders).groupBy("customer_id", _month("order_date").alias("month")).agg(_amount("total_amount").alias("revenue"))
    first = Window.partitionBy("customer_id")
    placed = months.withColumn("cohort_month", F.min("month").over(first))
    active = placed.groupBy("cohort_month", F.months_between("month", "cohort_month").cast("int").alias("months_since")).agg(
        F.count(F.lit(1)).alias("active_customers"), F.sum("revenue").cast("decimal(20,2)").alias("revenue")
    )
    sizes = active.where("months_since = 0").select("cohort_month", F.col("active_customers").alias("cohort_size"))
    rate = F.round(F.col("active_customers").cast("decimal(20,0)") / F.col("cohort_size"), 4).cast("decimal(5,4)")
    return active.join(sizes, "cohort_month").select(
        "cohort_month", "months_since", "cohort_size", "active_customers", rate.alias("retention_rate"), "revenue"
    )


def _score(customers: DataFrame, value: Column, total: int, name: str) -> tuple[DataFrame, Column]:
    """Score of each distinct value by the share of customers with a strictly smaller one.

    Customers are counted per value first, so a value that most of them share
    is one row.
    """
    counted = customers.groupBy(value.alias(name)).agg(F.count(F.lit(1)).alias("customers"))
    score = 1 + F.floor(5 * F.col("worse") / F.lit(total))
    return sum_before(counted, name, "customers", "worse").select(name, score.cast("int").alias(f"{name}_score")), value


def customer_rfm_scores(orders: DataFrame, as_of) -> DataFrame:
    """Recency, frequency and spend of every buying customer, each scored from 1 to 5.

    A score tells how large a share of the customers does strictly worse, so
    equal values score alike.  Places are found in range partitions, never in
    one sorted task.
    """
    day = F.lit(as_of).cast("date")
    customers = _completed(orders).where(F.col("order_date") <= day).groupBy("customer_id").agg(
        F.datediff(day, F.max("order_date")).alias("recency_days"),
        F.count(F.lit(1)).alias("order_count"),
        _amount("total_amount").alias("spend_total"),
    ).checkpoint()
    total = customers.count()
    out = customers
    for name, value in (("recency", -F.col("recency_days")), ("frequency", F.col("order_count")), ("spend", F.col("spend_total"))):
        scores, value = _score(customers, value, total, name)
        out = out.withColumn(name, value).join(scores, name)
    return out.select(
        "customer_id", "recency_days", "order_count", F.col("spend_total").alias("spend"),
        "recency_score", "frequency_score", "spend_score",
    )


def products_bought_together(clean_orders: DataFrame) -> DataFrame:
    """Pairs of products in the same order, and how much more often than by chance they meet.

    The newest record of an order counts, and all of them if several share its
    load time.  Pairs are formed within an order, whose lines are few.
    """
    products = F.array_compact(F.col("order_items.product_id"))
    never = ntz_literal("0001-01-01 00:00:00")
    loads = (
        clean_orders.where("order_id is not null")
        .select("order_id", F.coalesce("created_at", never).alias("at"), F.explode_outer(products).alias("product"))
        .groupBy("order_id", "at").agg(F.array_sort(F.collect_set("product")).alias("products"))
    )
    baskets = loads.groupBy("order_id").agg(F.max_by("products", "at").alias("products")).where(F.size("products") > 0)
    single = baskets.select(F.explode("products").alias("product")).groupBy("product").count()
    total = baskets.agg(F.count(F.lit(1)).alias("n"))
    a = baskets.select("products", F.posexplode("products").alias("at", "product_a"))
    pairs = a.select("product_a", F.explode(F.expr("slice(products, at + 2, size(products))")).alias("product_b"))
    counted = pairs.groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("orders_together"))
    for side in ("a", "b"):
        counted = counted.join(single.select(F.col("product").alias(f"product_{side}"), F.col("count").alias(f"orders_{side}")), f"product_{side}")
    n = F.lit(total.first()["n"])
    lift = F.col("orders_together").cast("double") * n / (F.col("orders_a").cast("double") * F.col("orders_b"))
    return counted.select("product_a", "product_b", "orders_together", "orders_a", "orders_b", lift.alias("lift"))


def monthly_scorecard(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Orders, buyers, revenue and payment outcomes per month; undated rows share a NULL month."""
    completed = F.col("order_status") == "completed"
    by_order = orders.groupBy(_month("order_date").alias("month")).agg(
        F.count(F.lit(1)).alias("orders"), F.count_distinct("customer_id").alias("buyers"),
        F.count_if(completed).alias("completed_orders"), _amount(F.when(completed, F.col("total_amount"))).alias("revenue"),
    )
    first = (
        orders.groupBy("customer_id").agg(F.min("order_date").alias("first")).where("first is not null")
        .groupBy(_month("first").alias("month")).agg(F.count(F.lit(1)).alias("new_buyers"))
    )
    by_payment = payments.groupBy(_month("payment_date").alias("month")).agg(
        F.count(F.lit(1)).alias("payments"), F.count_if("is_successful_payment").alias("successful_payments"),
        F.count_if("has_chargeback").alias("chargebacks"),
    )
    parts = [by_order, first, by_payment]
    names = ["orders", "buyers", "new_buyers", "completed_orders", "revenue", "payments", "successful_payments", "chargebacks"]
    stacked = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    out = stacked.groupBy("month").agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in names])
    return out.select("month", *[F.col(c).cast("decimal(20,2)" if c == "revenue" else "bigint").alias(c) for c in names])


def lifetime_value_check(customer_records: DataFrame, versions: DataFrame, orders: DataFrame) -> DataFrame:
    """Recorded lifetime value of each customer version beside the spend recomputed from the order fact."""
    recorded = customer_records.select(
        as_int("customer_id").alias("customer_id"), parse_timestamp("created_at").alias("effective_from"),
        F.col("customer_lifetime_value").try_cast("decimal(20,2)").alias("value"),
    ).groupBy("customer_id", "effective_from").agg(F.max("value").alias("recorded_value"))
    spent = orders.where("order_status = 'completed'").groupBy("sk_customer").agg(_amount("total_amount").alias("spend"))
    earlier = Window.partitionBy("customer_id").orderBy("effective_from")
    spend = F.coalesce("spend", F.lit(0)).cast("decimal(20,2)")
    out = (
        versions.select("sk_customer", "customer_id", "effective_from")
        .join(recorded, ["customer_id", "effective_from"], "left").join(spent, "sk_customer", "left")
        .withColumn("version_spend", spend)
        .withColumn("lifetime_spend", F.sum("version_spend").over(earlier).cast("decimal(20,2)"))
    )
    return out.select(
        "sk_customer", "customer_id", "effective_from", "recorded_value", "version_spend", "lifetime_spend",
        (F.col("recorded_value") - F.col("lifetime_spend")).cast("decimal(20,2)").alias("value_gap"),
    )
