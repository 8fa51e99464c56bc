"""Sinks and sources: round trips, schema conformance, the catalog and the warehouse build."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from starmart import schemas
from starmart.plans import curated_jobs, io_jobs
from starmart.session import list_files, new_work_dir
from starmart.sources import exports as EX
from starmart.sources.raw import read_raw_json, read_records
from tests.compare import canonical
from tests.helpers import raw_frame


def _bag(df):
    return Counter(tuple(canonical(v) for v in r) for r in df.collect())


def test_land_raw_json_bounded_files_one_batch_each(spark, sf0001):
    records = read_records(spark, sf0001, "customer_records")
    folder = f"{new_work_dir(spark, 'landing')}/customers"
    EX.write_raw_json(records, folder, batch_size=7)
    back = EX.read_landed_json(spark, folder, records.schema)
    assert _bag(back) == _bag(records)
    per_file = spark.read.schema(records.schema).json(folder).select(
        F.input_file_name().alias("f"), "source_file"
    ).groupBy("f").agg(F.count("*").alias("n"), F.count_distinct("source_file").alias("batches"))
    assert per_file.where("n > 7 or batches > 1").count() == 0
    assert len(list_files(spark, folder, ".json")) == per_file.count()


def test_csv_round_trip_keeps_text_and_nulls(spark):
    # Made-up payment rows with awkward text for the test.
    rows = [
        {"payment_id": 1, "payment_uuid": 'a,"b"\nc', "payment_reference": "", "currency_code": None,
         "payment_metadata": {"ip_address": "1.2.3.4", "user_agent": "x, y", "device_type": None, "browser": "é"}},
        {"payment_id": 2, "order_amount": 0.1 + 0.2, "payment_metadata": None},
    ]
    df = raw_frame(spark, "payment_records", rows)
    folder = f"{new_work_dir(spark, 'export')}/csv"
    EX.export_csv(df, folder)
    schema = schemas.struct(schemas.PAYMENT_RECORDS.replace(
        "payment_metadata struct<ip_address:string,user_agent:string,device_type:string,browser:string>",
        "payment_metadata string",
    ))
    back = EX.read_csv_export(spark, folder, schema)
    expected = df.withColumn("payment_metadata", F.to_json("payment_metadata"))
    assert _bag(back) == _bag(expected)
    meta = back.where("payment_id = 1").select(F.from_json("payment_metadata", schemas.PAYMENT_METADATA).alias("m"))
    assert meta.first().m.user_agent == "x, y"


def test_parquet_export_round_trip(spark, sf0001):
    back = io_jobs.export_parquet(spark, sf0001)
    raw = read_records(spark, sf0001, "order_records").select(*back.columns)
    assert _bag(back) == _bag(raw)


def test_conform_to_schema_by_name(spark):
    df = spark.createDataFrame(
        [(1, "2024-06-31", "12.345", "x")], "ORDER_ID long, order_date string, total_amount string, extra string"
    )
    out = io_jobs.conform(df, schemas.struct(io_jobs.DECLARED_ORDER_SCHEMA))
    r = out.first()
    assert out.columns[:3] == ["order_id", "customer_id", "order_date"]
    assert r.order_id == 1 and r.order_date is None and r.grand_total is None and str(r.total_amount) == "12.35"
    assert "extra" not in out.columns


def test_warehouse_build_is_idempotent_and_registers(spark, sf0001):
    folder = new_work_dir(spark, "warehouse")
    first = {r.table_name: r.row_count for r in curated_jobs.build_warehouse(spark, sf0001, folder).collect()}
    second = {r.table_name: r.row_count for r in curated_jobs.build_warehouse(spark, sf0001, folder).collect()}
    assert first == second and len(first) == 9 and all(v > 0 for v in first.values())
    registered = {r.table_name: r for r in io_jobs.register_tables(spark, sf0001, "curated_test").collect()}
    for name in ("customers", "products", "orders", "order_items", "payments"):
        assert registered[name].row_count == first[name]
        assert registered[name].partition_count > 0


def test_raw_json_batch_arrays_and_lines(spark, tmp_path):
    # Made-up raw batch files: one JSON array on one line, and JSON lines.
    (tmp_path / "a.json").write_text(
        '[{"customer_id": 1, "email": "a@x.com", "created_at": "2024-01-01 00:00:00"},'
        ' {"customer_id": 2, "total_orders": 5000000000, "created_at": "2024-01-01 00:00:00"}]\n'
    )
    (tmp_path / "b.json").write_text('{"customer_id": 3, "total_spent": 12.5}\n{"customer_id": "oops"}\n')
    df = read_raw_json(spark, str(tmp_path), schemas.raw_schema("customer_records"))
    rows = Counter((r.customer_id, r.total_orders) for r in df.select("customer_id", "total_orders").collect())
    assert rows == Counter([(1, None), (2, 5000000000), (3, None), (None, None)])
