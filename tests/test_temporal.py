"""Type-2 dimensions, dense keys, point-in-time binding and merges."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from starmart.operators.joins import hot_keys_of, point_in_time_join
from starmart.operators.keys import sum_before, surrogate_keys
from starmart.operators.merge import merge_insert_only
from starmart.operators.scd2 import Scd2Spec, scd2_increment, scd2_initial
from starmart.operators.windows import latest_stored
from starmart.plans.warehouse import Warehouse, clean_records, clean_schema, load_clean_table
from starmart.session import new_work_dir
from starmart.sources.tables import load_table, read_table, upsert_partitions, within_range_of
from tests.compare import rows_of_spark
from tests.helpers import raw_frame

SPEC = Scd2Spec(key="id", surrogate_key="sk")
JAN1, FEB1 = dt.datetime(2024, 1, 1), dt.datetime(2024, 2, 1)


def _versions(spark, rows):
    return spark.createDataFrame(
        [(i, ts, v, ts.year, ts.month) for i, ts, v in rows],
        "id int, created_at timestamp_ntz, v string, creation_year int, creation_month int",
    )


def test_scd2_two_loads_keep_keys_and_drop_late_rows(spark):
    first = _versions(spark, [(1, JAN1, "a"), (2, JAN1, "b")])
    dim = scd2_initial(first, SPEC)
    path = f"{new_work_dir(spark, 'dim')}/d"
    dim.write.partitionBy("creation_year", "creation_month").parquet(path)
    second = _versions(spark, [(1, FEB1, "a2"), (2, FEB1, "b2"), (3, JAN1, "late")])
    stored = spark.read.parquet(path)
    inc = scd2_increment(stored, second, SPEC)
    assert inc.late_rows == 1 and inc.new_rows == 2
    upsert_partitions(spark, inc.changes.select(*stored.columns), path, ["id", "effective_from"],
                      ["creation_year", "creation_month"], stored.schema)
    got = sorted(
        (r.id, r.effective_from, r.effective_to, r.is_current, r.sk) for r in spark.read.parquet(path).collect()
    )
    assert got == [
        (1, JAN1, FEB1, False, 1),
        (1, FEB1, None, True, 3),
        (2, JAN1, FEB1, False, 2),
        (2, FEB1, None, True, 4),
    ]
    again = scd2_increment(spark.read.parquet(path), second, SPEC)
    assert again.new_rows == 0


def test_dimension_properties(spark, sf001):
    dim = Warehouse(spark, sf001).dim_customers
    assert dim.groupBy("customer_id").agg(F.count_if("is_current").alias("c")).where("c != 1").count() == 0
    keys = dim.agg(F.min("sk_customer"), F.max("sk_customer"), F.count_distinct("sk_customer"), F.count("*")).first()
    assert keys[0] == 1 and keys[1] == keys[2] == keys[3]
    from pyspark.sql import Window

    w = Window.partitionBy("customer_id").orderBy("effective_from")
    gaps = dim.withColumn("nxt", F.lead("effective_from").over(w)).where(~F.col("effective_to").eqNullSafe(F.col("nxt")))
    assert gaps.count() == 0
    ordered = dim.withColumn("rn", F.row_number().over(Window.orderBy("customer_id", "effective_from")))
    assert ordered.where(F.col("rn") != F.col("sk_customer")).count() == 0


def test_surrogate_keys_dense_across_partitions(spark):
    df = spark.range(0, 5000).select((F.col("id") % 97).alias("g"), F.col("id").alias("t"))
    numbered = surrogate_keys(df, ["g", "t"], "k", start=10, partitions=7)
    rows = numbered.orderBy("g", "t").select("k").collect()
    assert [r.k for r in rows] == list(range(11, 5011))


def test_sums_carry_over_partitions(spark):
    rows = [(value * 7 % 1000, value % 13 + 1) for value in range(1000)]
    found = sum_before(spark.createDataFrame(rows, "v int, n int"), "v", "n", "before").collect()
    assert {r.v: r.before for r in found} == {v: sum(n for other, n in rows if other < v) for v, _ in rows}


def test_later_load_reads_only_its_stretch_of_the_target(spark):
    path = f"{new_work_dir(spark, 'history')}/t"
    rows = [(i, dt.datetime(2024, 1, 1) + dt.timedelta(days=i), 2024, 1) for i in range(60)] + [(99, None, 2024, 1)]
    df = spark.createDataFrame(rows, "id int, created_at timestamp_ntz, y int, m int")
    load_table(spark, df, path, ["id", "created_at"], ["y", "m"])
    again = df.where("id >= 50").unionAll(spark.createDataFrame([(7, dt.datetime(2024, 2, 25), 2024, 2)], df.schema))
    assert load_table(spark, again, path, ["id", "created_at"], ["y", "m"]).rows_inserted == 1
    pruned = within_range_of(read_table(spark, path, df.schema), again, "created_at")
    plan = pruned._jdf.queryExecution().toString()
    assert "GreaterThanOrEqual(created_at,2024-02-20" in plan and pruned.count() == 12


def _brute_force_bind(facts, versions):
    out = {}
    for fid, key, ts in facts:
        for vkey, start, end, sk in versions:
            if key == vkey and ts is not None and start <= ts and (end is None or ts < end):
                out[fid] = sk
    return out


def test_point_in_time_join_with_and_without_salting(spark):
    versions = [(1, JAN1, FEB1, 10), (1, FEB1, None, 11), (2, JAN1, None, 20)]
    facts = [
        (i, 1 if i % 3 else 2, JAN1 + dt.timedelta(days=i % 60)) for i in range(600)
    ] + [(900, 1, dt.datetime(2023, 12, 31)), (901, 5, FEB1), (902, None, FEB1), (903, 1, None)]
    fdf = spark.createDataFrame(facts, "fid int, key int, ts timestamp_ntz")
    ddf = spark.createDataFrame(versions, "key int, effective_from timestamp_ntz, effective_to timestamp_ntz, sk long")
    want = _brute_force_bind(facts, versions)
    plain = {r.fid: r.sk for r in point_in_time_join(fdf, ddf, "key", "ts", "sk").collect()}
    hot = hot_keys_of(fdf.select("key"), "key", min_rows=100)
    assert {r.key for r in hot.collect()} == {1, 2}
    salted = {r.fid: r.sk for r in point_in_time_join(fdf, ddf, "key", "ts", "sk", hot_keys=hot, salt_buckets=8).collect()}
    assert plain == want == salted
    left = point_in_time_join(fdf, ddf, "key", "ts", "sk", how="left", hot_keys=hot, salt_buckets=8)
    assert left.count() == len(facts)


def test_insert_only_merge_is_null_safe(spark):
    target = spark.createDataFrame([(1, "a"), (None, "b")], "k int, v string")
    source = spark.createDataFrame([(1, "x"), (None, "y"), (2, "z"), (2, "z2")], "k int, v string")
    got = sorted((r.k, r.v) for r in merge_insert_only(target, source, ["k"]).collect())
    assert got == [(2, "z"), (2, "z2")]


def test_load_table_rerun_adds_nothing(spark, sf0001):
    clean = Warehouse(spark, sf0001).clean_orders
    path = f"{new_work_dir(spark, 'clean')}/orders"
    first = load_table(spark, clean, path, ["order_id", "created_at"], ["order_year", "order_month"])
    again = load_table(spark, clean, path, ["order_id", "created_at"], ["order_year", "order_month"])
    assert first.created and first.rows_inserted == clean.count()
    assert again.rows_inserted == 0
    assert read_table(spark, path, clean.schema).count() == clean.count()


def test_snapshot_and_revisions_brute_force(spark, sf001):
    from starmart.operators import reports as R

    w = Warehouse(spark, sf001)
    at = dt.datetime(2024, 7, 1)
    snap = {r.customer_id: r.sk_customer for r in R.dimension_as_of(w.dim_customers, at).collect()}
    want = {}
    for r in w.dim_customers.select("customer_id", "sk_customer", "effective_from", "effective_to").collect():
        if r.effective_from <= at and (r.effective_to is None or at < r.effective_to):
            assert r.customer_id not in want
            want[r.customer_id] = r.sk_customer
    assert snap == want
    versions = {}
    for r in w.clean_orders.select("order_id", "created_at", "order_status").collect():
        if r.order_id is not None and r.created_at is not None:
            versions.setdefault(r.order_id, {})[r.created_at] = r.order_status
    got = {r.order_id: (r.versions, r.first_created_at, r.last_created_at) for r in R.order_revision_history(w.clean_orders).collect()}
    expected = {k: (len(v), min(v), max(v)) for k, v in versions.items() if len(v) > 1}
    assert got == expected


def test_latest_stored_moves_only_rows_of_repeated_keys(spark, tmp_path):
    made = [(1, 5, "a"), (1, 7, "b"), (2, 1, "c"), (None, 1, "d"), (None, 2, "e"), (3, None, "f")]
    spark.createDataFrame(made, "id int, at int, v string").write.parquet(str(tmp_path / "t"))
    table = spark.read.parquet(str(tmp_path / "t"))
    for most in (2_000_000, 0):
        assert sorted(r.v for r in latest_stored(table, "id", "at", ["v"], most).collect()) == ["b", "c", "e", "f"]
    once = latest_stored(table, "id", "at", ["v"])._jdf.queryExecution().optimizedPlan().toString()
    assert once.index("Union") < once.index("Window")


def test_first_load_of_orders_takes_one_shuffle_and_drops_copies(spark, tmp_path):
    made = [{"order_id": i, "order_uuid": f"u{i}", "order_date": day, "created_at": "2024-03-01 00:00:00"}
            for i, day in ((1, "2024-01-10"), (1, "2024-01-10"), (2, "2024-02-10"), (None, "unknown"), (None, "unknown"))]
    raw = raw_frame(spark, "order_records", made)
    by_month = clean_records("orders", raw, by_month=True)
    assert by_month._jdf.queryExecution().executedPlan().toString().count("Exchange ") == 1
    assert load_clean_table(spark, "orders", raw, str(tmp_path / "orders"))["rows_inserted"] == 3
    assert rows_of_spark(read_table(spark, str(tmp_path / "orders"), clean_schema("orders"))) == rows_of_spark(clean_records("orders", raw))
