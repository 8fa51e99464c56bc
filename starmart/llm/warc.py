"""WARC archives of web pages as a Spark data source, and records that store equal payloads once.

    read = warc_reader(spark).load(folder)        # columns of RECORDS
    records.write.format("warc").mode("append").save(folder)

A filter on a column taken from the record header (HEADER_COLUMNS) reaches the reader, which parses
each header first and steps over the rest of a record that does not pass. With the option
``payload`` set to ``false`` it steps over every payload.
"""

from __future__ import annotations

import datetime
import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import (
    DataSource, DataSourceArrowWriter, DataSourceReader, EqualTo, Filter, In, InputPartition, IsNotNull, IsNull,
    StringStartsWith, WriterCommitMessage,
)

from starmart.llm.files import file_system
from starmart.session import new_work_dir

HEADER_COLUMNS = {
    "record_id": "WARC-Record-ID", "record_type": "WARC-Type", "target_uri": "WARC-Target-URI",
    "refers_to": "WARC-Refers-To", "payload_digest": "WARC-Payload-Digest", "date": "WARC-Date",
}
RECORDS = ", ".join(f"{c} string" for c in HEADER_COLUMNS) + ", payload_bytes bigint, payload binary"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
FILE_BYTES = 1 << 28
PARTITION_BYTES = 1 << 27
BATCH_BYTES = 1 << 24
SHORTEST_SHARED = 100


def _fields(lines: bytes) -> dict[str, str]:
    """Header fields by lower-case name; a line that begins with a space continues the last value."""
    unfolded = lines.decode("utf-8", "replace").replace("\r\n ", " ").replace("\r\n\t", " ")
    pairs = (line.partition(":") for line in unfolded.split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, colon, value in pairs if colon}


class ReadBuffer:
    """A file read in stretches that can step over bytes without fetching them."""

    STRETCH = 1 << 20

    def __init__(self, file: pa.NativeFile):
        self.file, self.size, self.start, self.data, self.at = file, file.size(), 0, b"", 0

    def _have(self, count: int) -> bool:
        if self.at + count > len(self.data):
            self.start, self.at = self.start + self.at, 0
            self.data = self.file.read_at(min(max(count, self.STRETCH), max(0, self.size - self.start)), self.start) if self.start < self.size else b""
        return self.at + count <= len(self.data)

    def skip(self, count: int) -> None:
        self.at += count

    def take(self, count: int) -> bytes:
        if not self._have(count):
            raise ValueError("the archive ends within a record")
        self.at += count
        return self.data[self.at - count:self.at]

    def header(self) -> bytes | None:
        """The bytes up to the next blank line, which is passed over; none at the end of the file."""
        wanted = 1
        while self._have(wanted):
            end = self.data.find(b"\r\n\r\n", self.at)
            if end >= 0:
                found, self.at = self.data[self.at:end], end + 4
                return found
            wanted = len(self.data) - self.at + 1
        if self.data[self.at:].strip():
            raise ValueError("the archive ends within a header")
        return None


def _passes(test: Filter, value: str | None) -> bool:
    if isinstance(test, EqualTo):
        return value is not None and value == test.value
    if isinstance(test, In):
        return value is not None and value in test.value
    if isinstance(test, StringStartsWith):
        return value is not None and value.startswith(test.value)
    return (value is None) == isinstance(test, IsNull)


@dataclass
class ArchiveFiles(InputPartition):
    """Files that one task reads."""

    paths: list[str]


class WarcReader(DataSourceReader):
    def __init__(self, path: str, payload: bool):
        self.path, self.payload, self.tests = path, payload, []

    def pushFilters(self, filters: list[Filter]) -> Iterable[Filter]:
        for test in filters:
            known = isinstance(test, (EqualTo, In, StringStartsWith, IsNull, IsNotNull))
            if known and len(test.attribute) == 1 and test.attribute[0] in HEADER_COLUMNS:
                self.tests.append((test.attribute[0], test))
            else:
                yield test

    def partitions(self) -> list[ArchiveFiles]:
        """Files share a task up to PARTITION_BYTES; the writer bounds the size of each."""
        system, inner = file_system(self.path)
        info = system.get_file_info(inner)
        found = [info] if info.is_file else system.get_file_info(fs.FileSelector(inner, recursive=True))
        tasks, size = [], PARTITION_BYTES
        for file in sorted((f for f in found if f.is_file and f.path.endswith(".warc")), key=lambda f: f.path):
            if size + file.size > PARTITION_BYTES:
                tasks.append(ArchiveFiles([]))
                size = 0
            tasks[-1].paths.append(file.path)
            size += file.size
        return tasks or [ArchiveFiles([])]

    def records(self, file: ReadBuffer) -> Iterator[tuple]:
        while (head := file.header()) is not None:
            fields = _fields(head)
            length = int(fields["content-length"])
            row = {c: fields.get(name.lower()) for c, name in HEADER_COLUMNS.items()}
            if not all(_passes(test, row[column]) for column, test in self.tests):
                file.skip(length + 4)
                continue
            size, payload = length, None
            if fields.get("content-type", "").startswith("application/http"):
                before = file.start + file.at
                http = _fields(file.header() or b"")
                length -= file.start + file.at - before
                size = int(http.get("content-length", length))
            if self.payload and row["record_type"] != "revisit":
                payload = file.take(length)
            else:
                file.skip(length)
            file.skip(4)
            yield *row.values(), size, payload

    def read(self, partition: ArchiveFiles) -> Iterator[pa.RecordBatch]:
        system, _ = file_system(self.path)
        kinds = [*[pa.string()] * len(HEADER_COLUMNS), pa.int64(), pa.binary()]
        names = [*HEADER_COLUMNS, "payload_bytes", "payload"]

        def batch(rows: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)], names)

        for path in partition.paths:
            rows, size = [], 0
            with system.open_input_file(path) as file:
                for row in self.records(ReadBuffer(file)):
                    rows.append(row)
                    size += 500 + len(row[-1] or b"")
                    if size > BATCH_BYTES:
                        yield batch(rows)
                        rows, size = [], 0
            if rows:
                yield batch(rows)


@dataclass
class WrittenFiles(WriterCommitMessage):
    """Files of a task that ended well, under their temporary names."""

    names: list[str]


def _record(row: dict) -> bytes:
    payload = row.get("payload") or b""
    size = row["payload_bytes"] if row.get("payload_bytes") is not None else len(payload)
    revisit = row["record_type"] == "revisit"
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
    block = http if revisit else http + payload
    head = [f"{name}: {' '.join(row[column].split())}" for column, name in HEADER_COLUMNS.items() if row.get(column) is not None]
    if revisit:
        head.append(f"WARC-Profile: {SAME_PAYLOAD}")
    head += "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"
    return "\r\n".join(["WARC/1.1", *head, "\r\n"]).encode() + block + b"\r\n\r\n"


class WarcWriter(DataSourceArrowWriter):
    """Each task writes files of its own; they appear in the archive once all tasks have ended well."""

    def __init__(self, path: str):
        self.path = path

    def write(self, iterator: Iterator[pa.RecordBatch]) -> WrittenFiles:
        system, inner = file_system(self.path)
        system.create_dir(inner, recursive=True)
        now = datetime.datetime.now(datetime.UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
        names, out, size = [], None, 0
        for batch in iterator:
            for i in range(batch.num_rows):
                row = {"date": now} | {k: v for k, v in zip(batch.schema.names, (c[i].as_py() for c in batch.columns), strict=True) if v is not None}
                if out is None:
                    names.append(f"{uuid.uuid4().hex}.unfinished")
                    out, size = system.open_output_stream(f"{inner}/{names[-1]}"), 0
                size += out.write(_record(row))
                if size >= FILE_BYTES:
                    out.close()
                    out = None
        if out is not None:
            out.close()
        return WrittenFiles(names)

    def commit(self, messages: list[WrittenFiles | None]) -> None:
        system, inner = file_system(self.path)
        for name in (n for m in messages if m for n in m.names):
            system.move(f"{inner}/{name}", f"{inner}/{name.removesuffix('.unfinished')}.warc")


class WarcSource(DataSource):
    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return RECORDS

    def reader(self, schema) -> WarcReader:
        return WarcReader(self.options["path"], self.options.get("payload", "true").lower() != "false")

    def writer(self, schema, overwrite: bool) -> WarcWriter:
        if overwrite:
            raise ValueError("archives are only appended to")
        return WarcWriter(self.options["path"])


def register_warc(spark: SparkSession) -> None:
    """Make the format ``warc`` known, and let filters reach data sources written in Python."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcSource)


def warc_reader(spark: SparkSession) -> DataFrameReader:
    register_warc(spark)
    return spark.read.format("warc")


def page_records(pages: DataFrame, key: str = "page_id", uri: str = "url", html: str = "html") -> DataFrame:
    """The archive records of web pages, each payload of some length stored once.

    Of pages with equal payloads of at least SHORTEST_SHARED bytes, the one with the smallest key is a
    ``response`` and the others are a ``revisit`` that refers to it. Others are all a ``response``. A
    null payload counts as empty. Keys are unique integers; record ids are ``<urn:page:KEY>``.
    """
    spark = pages.sparkSession
    full = pages.select(F.col(key).alias("k"), F.col(uri).alias("target_uri"), F.coalesce(F.col(html), F.lit("")).cast("binary").alias("payload"))
    full = full.withColumns({"digest": F.sha2("payload", 256), "payload_bytes": F.octet_length("payload").cast("bigint")})
    brief = full.where(F.col("payload_bytes") >= SHORTEST_SHARED).select("k", "digest")
    firsts = brief.groupBy("digest").agg(F.min("k").alias("first"), F.max("k").alias("last")).where("first < last")
    # Written down, so that Spark knows the size and need not move the payloads if it is small.
    folder = new_work_dir(spark, "revisits")
    brief.join(firsts, "digest").where("k != first").select("k", "first").write.parquet(folder)

    def named(column: str) -> Column:
        return F.concat(F.lit("<urn:page:"), F.col(column), F.lit(">"))

    stored = F.col("first").isNull()
    return full.join(spark.read.parquet(folder), "k", "left").select(
        named("k").alias("record_id"),
        F.when(stored, "response").otherwise("revisit").alias("record_type"),
        "target_uri",
        named("first").alias("refers_to"),
        F.concat(F.lit("sha256:"), "digest").alias("payload_digest"),
        "payload_bytes",
        F.when(stored, F.col("payload")).alias("payload"),
    )
