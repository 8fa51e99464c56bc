"""Token ids in bit-packed files that tasks can open at any document.

A file holds blocks of BLOCK_IDS ids, each id in as many bits as the largest one needs. After the
blocks come the byte offsets of the blocks, the documents' keys and the position of each document's
first id, so a reader unpacks just the blocks it wants. A manifest lists the files in key order.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.files import file_system
from starmart.llm.tokens import text_tokenizer

BLOCK_IDS = 1 << 16
MAGIC = b"TOKBITS1"
NO_KEY = np.iinfo(np.int64).min
READ_IDS = 1 << 20


def pack_ids(ids: np.ndarray, width: int) -> bytes:
    """The lowest ``width`` bits of each id, one after another, most significant first."""
    octets = ids.astype(">u4").view(np.uint8).reshape(-1, 4)
    if width % 8 == 0:
        return octets[:, 4 - width // 8:].tobytes()
    bits = np.unpackbits(octets, axis=1)
    return np.packbits(bits[:, 32 - width:]).tobytes()


def unpack_ids(data: bytes, width: int, count: int) -> np.ndarray:
    """The first ``count`` ids of packed bytes."""
    if width % 8 == 0:
        octets = np.zeros((count, 4), np.uint8)
        octets[:, 4 - width // 8:] = np.frombuffer(data, np.uint8, count * width // 8).reshape(count, -1)
        return octets.view(">u4").ravel().astype("<u4")
    bits = np.zeros((count, 32), np.uint8)
    bits[:, 32 - width:] = np.unpackbits(np.frombuffer(data, np.uint8), count=count * width).reshape(count, width)
    return np.packbits(bits, axis=1).view(">u4").ravel().astype("<u4")


class TokenFileWriter:
    """Writes one file from documents given in order; holds at most a block of ids."""

    def __init__(self, path: str, width: int):
        system, inner = file_system(path)
        self.out, self.width = system.open_output_stream(inner), width
        self.out.write(MAGIC)
        self.waiting, self.count, self.at = bytearray(), 0, len(MAGIC)
        self.blocks: list[int] = []
        self.keys: list[int] = []
        self.starts = [0]

    def add(self, key: int | None, ids: bytes) -> None:
        self.keys.append(NO_KEY if key is None else key)
        self.waiting += ids
        self.count += len(ids) // 4
        self.starts.append(self.count)
        while len(self.waiting) >= 4 * BLOCK_IDS:
            self._block(self.waiting[:4 * BLOCK_IDS])
            del self.waiting[:4 * BLOCK_IDS]

    def _block(self, ids: bytes) -> None:
        self.blocks.append(self.at)
        self.at += self.out.write(pack_ids(np.frombuffer(bytes(ids), "<u4"), self.width))

    def close(self) -> None:
        if self.waiting:
            self._block(self.waiting)
        for table, kind in ((self.blocks, "<u8"), (self.keys, "<i8"), (self.starts, "<u8")):
            self.out.write(np.array(table, kind).tobytes())
        self.out.write(np.array([self.width, len(self.blocks), len(self.keys), self.count, self.at], "<u8").tobytes())
        self.out.write(MAGIC)
        self.out.close()


class TokenFileReader:
    """Random access to the documents of one file."""

    def __init__(self, path: str):
        system, inner = file_system(path)
        self.file = system.open_input_file(inner)
        tail = self.file.read_at(48, self.file.size() - 48)
        if tail[40:] != MAGIC:
            raise ValueError(f"{path} is not a complete token file")
        self.width, blocks, keys, self.count, self.end = (int(x) for x in np.frombuffer(tail, "<u8", 5))
        tables = self.file.read_at(8 * (blocks + 2 * keys + 1), self.end)
        self.blocks = np.append(np.frombuffer(tables, "<u8", blocks), np.uint64(self.end)).astype(np.int64)
        self.keys = np.frombuffer(tables, "<i8", keys, 8 * blocks)
        self.starts = np.frombuffer(tables, "<u8", keys + 1, 8 * (blocks + keys)).astype(np.int64)

    def ids(self, start: int, end: int) -> np.ndarray:
        """Ids at positions ``start`` to ``end`` of the file, from the blocks that hold them."""
        if start >= end:
            return np.zeros(0, "<u4")
        first, last = start // BLOCK_IDS, (end - 1) // BLOCK_IDS
        made = []
        for block in range(first, last + 1):
            at = self.blocks[block]
            data = self.file.read_at(int(self.blocks[block + 1] - at), int(at))
            made.append(unpack_ids(data, self.width, min(BLOCK_IDS, self.count - block * BLOCK_IDS)))
        return np.concatenate(made)[start - first * BLOCK_IDS:end - first * BLOCK_IDS]

    def documents(self) -> Iterator[tuple[int | None, int, np.ndarray]]:
        """Key, first position and ids of each document, a bounded stretch of the file at a time."""
        at = 0
        while at < len(self.keys):
            to = max(at + 1, int(np.searchsorted(self.starts, self.starts[at] + READ_IDS, "right")) - 1)
            base, ids = self.starts[at], self.ids(self.starts[at], self.starts[to])
            for i in range(at, to):
                key = int(self.keys[i])
                yield None if key == NO_KEY else key, int(self.starts[i]), ids[self.starts[i] - base:self.starts[i + 1] - base]
            at = to


def write_token_files(docs: DataFrame, definition: bytes, folder: str, end_id: int, key: str = "doc_id",
                      text: str = "text") -> None:
    """Encode every whole text and write the ids, in ascending order of an integer key, to files.

    ``definition`` is the JSON of a tokenizer; ``end_id`` follows each document. A null text counts
    as empty, a null key comes first, and rows with equal keys follow each other by text. Each task
    writes a file of its own name, and the manifest names only those of tasks that ended well, so a
    repeated task leaves no mark. ``folder`` is new and shared by all executors.
    """
    shared = docs.sparkSession.sparkContext.broadcast(definition)
    width = max(text_tokenizer(definition).size - 1, end_id, 1).bit_length()
    system, inner = file_system(folder)
    system.create_dir(inner, recursive=True)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, end = text_tokenizer(shared.value), np.array([end_id], "<u4").tobytes()
        name, writer = f"tokens-{uuid.uuid4().hex}.bin", None
        for batch in batches:
            for k, value in zip(batch.column(0), batch.column(1), strict=True):
                writer = writer or TokenFileWriter(f"{folder}/{name}", width)
                writer.add(k.as_py(), tokenizer.encode(value.as_py() or "") + end)
        if writer:
            writer.close()
            yield pa.RecordBatch.from_pydict({"part": [TaskContext.get().partitionId()], "name": [name], "ids": [writer.count]})

    rows = docs.select(F.col(key).cast("bigint").alias("k"), F.col(text).alias("t"))
    # The files are few: one for each partition.
    parts = rows.repartitionByRange("k").sortWithinPartitions("k", "t").mapInArrow(write, "part long, name string, ids long").collect()
    manifest, start = [], 0
    for part in sorted(parts):
        manifest.append({"name": part.name, "start": start})
        start += part.ids
    with system.open_output_stream(f"{inner}/manifest.json") as out:
        out.write(json.dumps({"ids": start, "files": manifest}).encode())


def read_token_files(spark: SparkSession, folder: str, key: str = "doc_id") -> DataFrame:
    """The documents of a folder of token files.

    Returns ``key``, ``start`` (number of ids in all documents before it) and ``token_ids``
    (little-endian unsigned 32-bit integers).
    """
    system, inner = file_system(folder)
    with system.open_input_stream(f"{inner}/manifest.json") as file:
        files = json.loads(file.read())["files"]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in batch.column(0).to_pylist():
                rows, size = [], 0
                for k, start, ids in TokenFileReader(f"{folder}/{files[i]['name']}").documents():
                    rows.append((k, files[i]["start"] + start, ids.tobytes()))
                    size += len(ids)
                    if size >= READ_IDS:
                        yield _batch(rows)
                        rows, size = [], 0
                if rows:
                    yield _batch(rows)

    def _batch(rows: list[tuple]) -> pa.RecordBatch:
        kinds = (pa.int64(), pa.int64(), pa.binary())
        columns = [pa.array(c, kind) for c, kind in zip(zip(*rows, strict=True), kinds, strict=True)]
        return pa.RecordBatch.from_arrays(columns, [key, "start", "token_ids"])

    return spark.range(0, len(files), 1, max(1, len(files))).mapInArrow(read, f"`{key}` bigint, start bigint, token_ids binary")
