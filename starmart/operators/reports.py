"""Reports over the dimensions and facts.

Aggregations group on low-cardinality report keys, so Spark combines rows
map-side before the shuffle; per-customer and per-order figures aggregate
each side first and join the aggregates, never the raw rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.config import EMPTY_WATERMARK
from starmart.functions.parsing import ntz_literal
from starmart.operators.facts import ORDER_TIE_BREAK, explode_order_items
from starmart.operators.incremental import current_rows
from starmart.operators.joins import point_in_time_join
from starmart.operators.keys import surrogate_keys


def _money(c: Column, precision: int = 20) -> Column:
    return c.cast(f"decimal({precision},2)")


def _pct(part: Column, whole: Column) -> Column:
    return F.round(F.try_divide(part.cast("decimal(20,0)") * F.lit(100), whole), 2).cast("decimal(5,2)")


def category_sales(orders: DataFrame, dim_products: DataFrame, hot_keys: DataFrame | None = None) -> DataFrame:
    """Lines, distinct orders, quantity and revenue per product category and subcategory.

    ``orders`` holds the fact orders with their nested lines.  A line takes the
    category of the product version valid at the order's load time, so it is
    counted once however many versions its product has.
    """
    lines = explode_order_items(orders).select("order_id", "product_id", "created_at", "quantity", "line_total")
    bound = point_in_time_join(
        lines, dim_products, "product_id", "created_at", "sk_product", hot_keys=hot_keys, carry=("category", "subcategory")
    )
    return (
        bound.groupBy("category", "subcategory")
        .agg(
            F.count(F.lit(1)).alias("order_count"),
            F.count_distinct("order_id").alias("distinct_orders"),
            F.sum("quantity").cast("bigint").alias("total_quantity"),
            _money(F.sum("line_total")).alias("total_revenue"),
        )
    )


def revenue_by_category(items: DataFrame) -> DataFrame:
    """Line revenue per category text exactly as written on the line."""
    return items.groupBy("category").agg(
        _money(F.sum("line_total")).alias("revenue"), F.count(F.lit(1)).alias("lines")
    )


def dimension_summary(dims: dict[str, DataFrame]) -> DataFrame:
    parts = [
        d.agg(F.count(F.lit(1)).alias("total_rows"), F.count_if(F.col("is_current")).alias("current_rows")).select(
            F.lit(name).alias("dimension"), "total_rows", "current_rows"
        )
        for name, d in dims.items()
    ]
    out = reduce(DataFrame.unionByName, parts)
    return out.withColumn("current_pct", _pct(F.col("current_rows"), F.col("total_rows")))


def surrogate_key_coverage(facts: dict[str, tuple[DataFrame, str]]) -> DataFrame:
    parts = [
        df.agg(F.count(F.lit(1)).alias("total_rows"), F.count(sk).alias("rows_with_key")).select(
            F.lit(name).alias("fact"), "total_rows", "rows_with_key"
        )
        for name, (df, sk) in facts.items()
    ]
    out = reduce(DataFrame.unionByName, parts)
    return out.withColumn("coverage_pct", _pct(F.col("rows_with_key"), F.col("total_rows")))


def partition_distribution(facts: dict[str, tuple[DataFrame, str, str]]) -> DataFrame:
    parts = [
        df.groupBy(F.col(y).alias("year"), F.col(m).alias("month"))
        .agg(F.count(F.lit(1)).alias("row_count"))
        .select(F.lit(name).alias("fact"), "year", "month", "row_count")
        for name, (df, y, m) in facts.items()
    ]
    return reduce(DataFrame.unionByName, parts)


def payment_status_distribution(payments: DataFrame) -> DataFrame:
    return (
        payments.groupBy("payment_status")
        .agg(F.count(F.lit(1)).alias("row_count"))
        .orderBy(F.col("row_count").desc(), F.col("payment_status").asc_nulls_first())
    )


def payment_outcome_matrix(payments: DataFrame) -> DataFrame:
    return payments.groupBy("is_successful_payment", "is_failed_payment").agg(F.count(F.lit(1)).alias("row_count"))


def top_customers_by_payments(payments: DataFrame, k: int = 1) -> DataFrame:
    """The ``k`` customers with most payments, ties to the smaller id, ranked 1..k.

    A top-k sort keeps ``k`` rows per partition before the final merge.
    """
    counts = payments.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("payment_count")
    )
    top = counts.orderBy(F.col("payment_count").desc(), F.col("customer_id").asc()).limit(k)
    rank = F.row_number().over(Window.orderBy(F.col("payment_count").desc(), F.col("customer_id").asc()))
    return top.select("customer_id", "payment_count", rank.cast("int").alias("rank"))


def customer_payment_timeline(payments: DataFrame, customer_id: int | None = None) -> DataFrame:
    """One customer's payments numbered oldest first (the top payer by default).

    The numbering is a distributed dense key, so a customer holding a large
    share of all payments is still numbered by many tasks.
    """
    if customer_id is None:
        who = top_customers_by_payments(payments, 1).select("customer_id")
        mine = payments.join(who, "customer_id", "left_semi")
    else:
        mine = payments.where(F.col("customer_id") == F.lit(customer_id))
    cols = mine.select(
        "payment_id", "sk_customer", "payment_date", "payment_timestamp", "payment_status", "order_amount"
    )
    numbered = surrogate_keys(cols, ["payment_date", "payment_timestamp", "payment_id"], "seq")
    return numbered.select(
        "payment_id", "sk_customer", "payment_date", "payment_timestamp", "payment_status", "order_amount",
        F.col("seq").cast("int").alias("seq"),
    )


def customer_version_history(dim: DataFrame, customer_id: int = 1) -> DataFrame:
    mine = dim.where(F.col("customer_id") == F.lit(customer_id))
    w = Window.partitionBy("customer_id").orderBy("effective_from")
    return mine.select(
        "sk_customer", "effective_from", "effective_to", "is_current", "customer_segment", "email", "full_address",
        F.row_number().over(w).cast("int").alias("version_number"),
    )


def customer_order_history(orders: DataFrame, dim: DataFrame, since) -> DataFrame:
    """Orders from ``since`` on with the customer's current name (joined on the business key)."""
    current = dim.where(F.col("is_current")).select("customer_id", "name")
    recent = orders.where(F.col("order_date") >= F.lit(since).cast("date"))
    return recent.join(current, "customer_id").select(
        "customer_id", "name", "order_id", "order_date", "total_amount", "order_status"
    )


def current_customers(dim: DataFrame) -> DataFrame:
    return current_rows(dim).select(
        "customer_id", "sk_customer", "effective_from", "name", "email", "customer_segment", "country"
    )


def ordered_sample(df: DataFrame, cols: list[str], n: int) -> DataFrame:
    """The first ``n`` rows in ``cols`` order (a top-k, not a full sort)."""
    return df.orderBy(*cols).limit(n)


def grain_check(raws: dict[str, DataFrame]) -> DataFrame:
    """Rows, distinct ids, distinct whole rows and distinct (id, load time) per raw table.

    Each count comes from the groups of the one before it, so whole rows move
    once and hot ids are counted where they lie.
    """
    parts = []
    for name, df in raws.items():
        key = df.columns[0]
        rows = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("__n"))
        times = rows.groupBy(F.col(key).alias("id"), "created_at").agg(F.sum("__n").alias("n"), F.count(F.lit(1)).alias("rows"))
        ids = times.groupBy("id").agg(F.sum("n").alias("n"), F.sum("rows").alias("rows"), F.count(F.lit(1)).alias("times"))
        total = ids.agg(F.sum("n").alias("row_count"), F.count(F.lit(1)).alias("distinct_ids"),
                        F.sum("rows").alias("distinct_rows"), F.sum("times").alias("distinct_id_times"))
        parts.append(total.na.fill(0).select(F.lit(name).alias("table_name"), "*"))
    return reduce(DataFrame.unionByName, parts)


def customer_segment_migration(dim: DataFrame) -> DataFrame:
    seg = F.lower(F.trim("customer_segment"))
    w = Window.partitionBy("customer_id").orderBy("effective_from")
    steps = dim.select("customer_id", "effective_from", seg.alias("to_segment")).withColumn(
        "from_segment", F.lag("to_segment").over(w)
    )
    moves = steps.where(
        F.col("from_segment").isNotNull() & F.col("to_segment").isNotNull() & (F.col("from_segment") != F.col("to_segment"))
    )
    return moves.groupBy("from_segment", "to_segment").agg(
        F.count(F.lit(1)).alias("moves"),
        F.count_distinct("customer_id").alias("customers"),
        F.min("effective_from").alias("first_move"),
    )


def product_price_history(dim: DataFrame) -> DataFrame:
    w = Window.partitionBy("product_id").orderBy("effective_from")
    steps = dim.select("product_id", "sk_product", "effective_from", F.col("price").alias("new_price")).withColumn(
        "old_price", F.lag("new_price").over(w)
    )
    changes = steps.where(
        F.col("old_price").isNotNull() & F.col("new_price").isNotNull() & (F.col("old_price") != F.col("new_price"))
    )
    pct = F.round(F.try_divide((F.col("new_price") - F.col("old_price")) * F.lit(100), F.col("old_price")), 2)  # NULL beyond the type
    return changes.select(
        "product_id", "sk_product", "effective_from", "old_price", "new_price", pct.try_cast("decimal(12,2)").alias("change_pct")
    )


def fulfillment_sla_report(orders: DataFrame) -> DataFrame:
    return orders.groupBy("shipping_method", "order_year", "order_month").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count("fulfillment_time_days").alias("fulfilled"),
        F.avg("fulfillment_time_days").cast("double").alias("avg_fulfillment_days"),
        F.avg("delivery_time_days").cast("double").alias("avg_delivery_days"),
        F.count_if(F.col("long_fulfillment_flag")).alias("long_fulfillment"),
        F.count_if(F.col("long_delivery_flag")).alias("long_delivery"),
        F.count_if(F.col("missing_delivery_flag")).alias("missing_delivery"),
    )


def inventory_valuation_by_category(dim: DataFrame) -> DataFrame:
    current = dim.where(F.col("is_current"))
    return current.groupBy("category").agg(
        F.count(F.lit(1)).alias("products"),
        F.sum("inventory_level").cast("bigint").alias("units"),
        F.sum(F.col("price") * F.col("inventory_level")).cast("decimal(24,2)").alias("stock_value"),
        F.sum("total_profit_potential").cast("decimal(24,2)").alias("profit_potential"),
        F.count_if(F.col("low_stock_flag")).alias("low_stock"),
    )


def monthly_payment_revenue(payments: DataFrame) -> DataFrame:
    ok = payments.where(F.col("is_successful_payment"))
    return ok.groupBy("payment_year", "payment_month", "currency_code").agg(
        F.count(F.lit(1)).alias("payments"),
        _money(F.sum("order_amount")).alias("gross"),
        _money(F.sum("transaction_fee")).alias("fees"),
        _money(F.sum("net_amount")).alias("net"),
        _money(F.sum("chargeback_amount")).alias("chargebacks"),
    )


def chargeback_report(payments: DataFrame) -> DataFrame:
    cb = payments.where(F.col("has_chargeback"))
    return cb.groupBy("chargeback_reason", "payment_gateway").agg(
        F.count(F.lit(1)).alias("chargebacks"),
        _money(F.sum("chargeback_amount")).alias("amount"),
        F.count_if(F.col("missing_chargeback_date_flag")).alias("undated"),
        F.count_if(F.col("long_chargeback_time_flag")).alias("late"),
        F.count_if(F.col("status_inconsistency_flag")).alias("inconsistent"),
    )


def fraud_risk_distribution(payments: DataFrame) -> DataFrame:
    out = payments.groupBy("payment_gateway", "fraud_risk_level").agg(
        F.count(F.lit(1)).alias("payments"), F.count_if(F.col("has_chargeback")).alias("chargebacks")
    )
    return out.withColumn("chargeback_rate", (F.col("chargebacks") / F.col("payments")).cast("double"))


def gateway_fee_summary(payments: DataFrame) -> DataFrame:
    ok = payments.where(F.col("is_successful_payment"))
    out = ok.groupBy("payment_gateway", "payment_method").agg(
        F.count(F.lit(1)).alias("payments"),
        _money(F.sum("order_amount")).alias("amount"),
        _money(F.sum("transaction_fee")).alias("fees"),
    )
    rate = F.when(F.col("amount") != 0, F.col("fees").cast("double") / F.col("amount").cast("double"))
    return out.withColumn("effective_rate", rate)


def payment_reconciliation(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Each order's total against what its successful payments collected."""
    paid = (
        payments.where(F.col("is_successful_payment"))
        .groupBy("order_id")
        .agg(
            F.sum("order_amount").alias("__paid"),
            F.sum("chargeback_amount").alias("__cb"),
            F.count(F.lit(1)).alias("__n"),
        )
    )
    out = orders.select("order_id", "total_amount").join(paid, "order_id", "left")
    paid_amount = _money(F.coalesce(F.col("__paid"), F.lit(0)))
    success = F.coalesce(F.col("__n"), F.lit(0)).cast("bigint")
    total = F.col("total_amount")
    status = (
        F.when(total.isNull(), "unknown")
        .when(success == 0, "unpaid")
        .when(paid_amount > total, "overpaid")
        .when(paid_amount < total, "underpaid")
        .otherwise("matched")
    )
    return out.select(
        "order_id", "total_amount", paid_amount.alias("paid_amount"),
        _money(F.coalesce(F.col("__cb"), F.lit(0))).alias("charged_back"), success.alias("success_count"),
        status.alias("status"),
    )


def customer_spend_rollup(orders: DataFrame, dim: DataFrame) -> DataFrame:
    """Reported orders and spend of each current customer against the completed fact orders."""
    done = (
        orders.where(F.col("order_status") == "completed")
        .groupBy("customer_id")
        .agg(F.count(F.lit(1)).alias("__n"), F.sum("total_amount").alias("__spent"))
    )
    current = dim.where(F.col("is_current")).select(
        "customer_id", F.col("total_orders").alias("reported_orders"), F.col("total_spent").alias("reported_spent")
    )
    out = current.join(done, "customer_id", "left")
    fact_spent = _money(F.coalesce(F.col("__spent"), F.lit(0)))
    return out.select(
        "customer_id", "reported_orders", "reported_spent",
        F.coalesce(F.col("__n"), F.lit(0)).cast("bigint").alias("fact_orders_count"),
        fact_spent.alias("fact_spent"),
        _money(F.col("reported_spent") - fact_spent).alias("spent_gap"),
    )


def orphan_facts(latest: dict[str, tuple[DataFrame, str]], dim: DataFrame) -> DataFrame:
    """Latest fact rows that bind to no customer version, with the reason."""
    first = dim.groupBy("customer_id").agg(F.min("effective_from").alias("__first"))
    parts = []
    for name, (df, id_col) in latest.items():
        j = df.select(F.col(id_col).alias("fact_id"), "customer_id", "created_at").join(first, "customer_id", "left")
        reason = (
            F.when(F.col("customer_id").isNull() | F.col("created_at").isNull(), "null_key")
            .when(F.col("__first").isNull(), "unknown_customer")
            .when(F.col("created_at") < F.col("__first"), "before_first_version")
        )
        parts.append(
            j.select(F.lit(name).alias("fact"), "fact_id", "customer_id", "created_at", reason.alias("reason")).where(
                F.col("reason").isNotNull()
            )
        )
    return reduce(DataFrame.unionByName, parts)


def scd2_integrity_check(dims: dict[str, tuple[DataFrame, str, str]]) -> DataFrame:
    """Violations of one current row per id, contiguous intervals, sane intervals and unique keys."""
    parts = []
    for name, (dim, key, sk) in dims.items():
        w = Window.partitionBy(key).orderBy("effective_from")
        per_row = dim.select(
            key, sk, "effective_from", "effective_to", "is_current",
            F.lead("effective_from").over(w).alias("__next"),
        )
        per_id = per_row.groupBy(key).agg(
            (F.count_if(F.col("is_current")) != 1).alias("__bad_current"),
            F.max(flag_gap(F.col("effective_to"), F.col("__next"))).alias("__gap"),
        )
        ids = per_id.agg(
            F.count_if(F.col("__bad_current")).alias("current_count"),
            F.count_if(F.col("__gap")).alias("gap_or_overlap"),
        )
        rows = per_row.agg(
            F.count_if(F.coalesce(F.col("effective_to") <= F.col("effective_from"), F.lit(False))).alias("bad_interval")
        )
        keys = dim.groupBy(sk).count().agg(F.count_if(F.col("count") > 1).alias("duplicate_key"))
        for check, frame in (("current_count", ids), ("gap_or_overlap", ids), ("bad_interval", rows), ("duplicate_key", keys)):
            parts.append(frame.select(F.lit(name).alias("dimension"), F.lit(check).alias("check_name"),
                                      F.col(check).cast("bigint").alias("violations")))
    return reduce(DataFrame.unionByName, parts)


def flag_gap(effective_to: Column, next_from: Column) -> Column:
    """A version whose end is not the next version's start (an open last version is fine)."""
    return ~effective_to.eqNullSafe(next_from)


def list_partitions(orders: DataFrame) -> DataFrame:
    return orders.groupBy("order_year", "order_month").agg(F.count(F.lit(1)).alias("row_count"))


def load_watermarks(clean: dict[str, DataFrame], dims: dict[str, tuple[DataFrame, str]]) -> DataFrame:
    """Greatest load time of each clean table (1900-01-01 when empty) and greatest dimension key."""
    empty = ntz_literal(EMPTY_WATERMARK)
    parts = []
    for name, df in clean.items():
        wm = df.agg(F.coalesce(F.max("created_at"), empty).alias("watermark"))
        if name in dims:
            dim, sk = dims[name]
            mk = dim.agg(F.coalesce(F.max(sk), F.lit(0)).cast("bigint").alias("max_surrogate_key"))
            # Two one-row aggregates side by side: a join on a constant key.
            row = wm.withColumn("__k", F.lit(1)).join(mk.withColumn("__k", F.lit(1)), "__k").drop("__k")
        else:
            row = wm.withColumn("max_surrogate_key", F.lit(None).cast("bigint"))
        parts.append(row.select(F.lit(name).alias("table_name"), "watermark", "max_surrogate_key"))
    return reduce(DataFrame.unionByName, parts)


def stage_counts(stages: dict[str, DataFrame]) -> DataFrame:
    parts = [df.agg(F.count(F.lit(1)).alias("count")).select(F.lit(n).alias("stage"), "count") for n, df in stages.items()]
    return reduce(DataFrame.unionByName, parts)


def late_rows_report(records: dict[str, DataFrame], landing_log: DataFrame) -> DataFrame:
    """Per entity and load run, records a strict watermark load would drop.

    The watermark of a run is the greatest load time among the entity's
    records of earlier runs; the per-run maxima are a small table (one row per
    entity and run), so the running maximum over runs is cheap.
    """
    from starmart.functions.parsing import parse_timestamp

    files = landing_log.select("file_path", "run_number").dropDuplicates(["file_path"])
    parts = []
    for entity, df in records.items():
        parts.append(
            df.dropDuplicates().select(F.lit(entity).alias("entity"), "source_file", parse_timestamp("created_at").alias("ts"))
        )
    rows = reduce(DataFrame.unionByName, parts).join(files, F.col("source_file") == F.col("file_path")).drop("file_path")
    per_run = rows.groupBy("entity", "run_number").agg(F.max("ts").alias("__max"))
    earlier = Window.partitionBy("entity").orderBy("run_number").rowsBetween(Window.unboundedPreceding, -1)
    marks = per_run.select("entity", "run_number", F.max("__max").over(earlier).alias("watermark"))
    return (
        rows.join(marks, ["entity", "run_number"])
        .groupBy("entity", "run_number", "watermark")
        .agg(
            F.count_if(F.coalesce(F.col("ts") <= F.col("watermark"), F.lit(False))).alias("late_rows"),
            F.count_if(F.col("ts").isNull()).alias("null_time_rows"),
        )
        .select("entity", "run_number", "watermark", "late_rows", "null_time_rows")
    )


def dimension_as_of(dim: DataFrame, at) -> DataFrame:
    """The version of every key valid at ``at``: ``effective_from <= at < effective_to`` (open end allowed)."""
    ts = ntz_literal(at)
    valid = (F.col("effective_from") <= ts) & (F.col("effective_to").isNull() | (ts < F.col("effective_to")))
    return dim.where(valid)


def order_revision_history(clean_orders: DataFrame) -> DataFrame:
    """Orders loaded more than once: load-time versions, first and last load time and status.

    One aggregation per order id with ``min_by``/``max_by``; no window and no
    self-join, so an order's versions never need to meet in one sorted group.
    Of records sharing the last load time the one that the order fact takes
    counts, of those sharing the first load time the one it would take last.
    """
    order = F.struct("created_at", *ORDER_TIE_BREAK)
    rows = clean_orders.where(F.col("order_id").isNotNull() & F.col("created_at").isNotNull())
    per_order = rows.groupBy("order_id").agg(
        F.count_distinct("created_at").alias("versions"),
        F.min("created_at").alias("first_created_at"),
        F.max("created_at").alias("last_created_at"),
        F.min_by("order_status", order).alias("first_status"),
        F.max_by("order_status", order).alias("last_status"),
    )
    return per_order.where(F.col("versions") > 1)
