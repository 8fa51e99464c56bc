"""Web archives: round trips, repeated payloads, filters, and foreign records."""

from __future__ import annotations

import pytest

from starmart.llm.warc import page_records, register_warc, warc_reader

LONG = "<p>été</p>" * 30


@pytest.fixture
def archive(spark, tmp_path):
    pages = [(3, "http://a/3", LONG), (1, "http://a/1", LONG), (2, None, LONG + "\r\n\r\nWARC/1.1"), (4, "http://b/4", None), (5, "http://b/5", ""), (6, "http://b/6", "x"), (7, "u", "x")]
    register_warc(spark)
    frame = spark.createDataFrame(pages, "page_id bigint, url string, html string").repartition(3)
    page_records(frame).write.format("warc").mode("append").save(str(tmp_path))
    return str(tmp_path), {k: (u, (h or "").encode()) for k, u, h in pages}


def test_round_trip(spark, archive):
    folder, pages = archive
    found = {int(r.record_id[10:-1]): r for r in warc_reader(spark).load(folder).collect()}
    assert sorted(found) == sorted(pages)
    for key, (uri, html) in pages.items():
        assert (found[key].target_uri, found[key].payload_bytes) == (uri, len(html))
        assert found[key].record_type == ("revisit" if key == 3 else "response")
        assert found[key].payload == (None if key == 3 else html)
    assert found[3].refers_to == "<urn:page:1>" and found[3].payload_digest == found[1].payload_digest


def test_filters_reach_the_reader(spark, archive):
    folder, _ = archive
    read = warc_reader(spark).load(folder).where("record_type = 'response' and target_uri like 'http://b%'")
    assert sorted(r.record_id for r in read.collect()) == [f"<urn:page:{n}>" for n in (4, 5, 6)]
    assert "Filter (" not in read._jdf.queryExecution().executedPlan().toString()
    bare = warc_reader(spark).option("payload", "false").load(folder)
    assert {r.payload for r in bare.collect()} == {None} and bare.where("refers_to is not null").count() == 1


def test_records_of_other_kinds(spark, tmp_path):
    # Made up for the test: a folded header line, and a block that is no web response.
    block = b"software: x\r\n"
    head = f"WARC/1.0\r\nWARC-Type: warcinfo\r\nWARC-Record-ID:\r\n <urn:x:1>\r\nContent-Length: {len(block)}\r\n\r\n".encode()
    (tmp_path / "other.warc").write_bytes((head + block + b"\r\n\r\n") * 2)
    rows = warc_reader(spark).load(str(tmp_path)).collect()
    assert [(r.record_type, r.record_id, r.payload, r.payload_bytes) for r in rows] == [("warcinfo", "<urn:x:1>", block, len(block))] * 2


def test_empty_archive(spark, tmp_path):
    register_warc(spark)
    pages = spark.createDataFrame([], "page_id bigint, url string, html string")
    page_records(pages).write.format("warc").mode("append").save(f"{tmp_path}/none")
    (tmp_path / "none").mkdir(exist_ok=True)
    assert warc_reader(spark).load(f"{tmp_path}/none").count() == 0
