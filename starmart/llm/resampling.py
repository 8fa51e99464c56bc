"""Drawing the documents that look most like a target, by importance resampling of hashed words.

A text's features are its runs of consecutive words, each in the bucket that its CRC-32 gives. A bucket
that is more frequent in the target than in the documents speaks for a document. The sum over its
features, with Gumbel noise added, ranks the documents; the highest are a draw without replacement whose
features are spread as in the target.

An Aho-Corasick automaton holds words between delimiters, each with its checksum and length. One scan of
a text gives those of all its words in order, and neighbours compose to the checksum of a run, so that no
run is ever put together or hashed. The automaton learns the words of the texts it sees; words it doesn't
hold are hashed by themselves, so what it holds changes the time and never the result.

Texts are scanned once. Their buckets are stored in the shared folder, counted there and scored there.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import chain
from zlib import crc32

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.arrow import map_rows
from starmart.operators.keys import number_laid_out, range_layout
from starmart.session import new_work_dir

#: Words that an automaton holds at most, and their greatest length in bytes.
MOST_WORDS = 200_000
LONGEST_WORD = 64

# Digits, a-z and everything beyond ASCII are parts of words; A-Z count as a-z.
_FOLDED = bytes(ord(chr(b).lower()) if b < 128 and chr(b).isalnum() else b if b >= 128 else 32 for b in range(256))


def _byte_tables(shift_one: np.ndarray) -> Iterator[np.ndarray]:
    """For 1, 2, 4 ... zero bytes, what appending them makes of each byte of a checksum."""
    tables = np.stack([_shifted(np.arange(256, dtype=np.uint32) << np.uint32(8 * i), shift_one) for i in range(4)])
    while True:
        yield tables
        tables = np.stack([_applied(row, tables) for row in tables])


def _shifted(sums: np.ndarray, shift_one: np.ndarray) -> np.ndarray:
    return shift_one[sums & np.uint32(255)] ^ (sums >> np.uint32(8))


def _applied(sums: np.ndarray, tables: np.ndarray) -> np.ndarray:
    out = tables[0][sums & np.uint32(255)]
    for i in (1, 2, 3):
        out = out ^ tables[i][(sums >> np.uint32(8 * i)) & np.uint32(255)]
    return out


# What one zero byte makes of the lowest byte of a checksum.
_ONE = np.array([crc32(bytes([b])) ^ crc32(b"\0") for b in range(256)], np.uint32)
_APPEND = [tables for tables, _ in zip(_byte_tables(_ONE), range(31), strict=False)]


def joined_checksums(first: np.ndarray, second: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """CRC-32 of concatenated byte strings, from those of the parts and the lengths of the second ones."""
    for power, tables in enumerate(_APPEND):
        chosen = (lengths >> power) & 1 == 1
        if chosen.any():
            first = np.where(chosen, _applied(first, tables), first)
        elif not (lengths >> power).any():
            break
    return first ^ second


class WordScanner:
    """Checksums and lengths of the words of texts, through an automaton that grows with them."""

    def __init__(self) -> None:
        self._automaton = ahocorasick.Automaton()
        self._new: dict[bytes, int] = {}

    def _learn(self) -> None:
        """Take up the new words once they are many, so that all rebuilding costs little more than the last."""
        if len(self._new) > len(self._automaton):
            for word, payload in self._new.items():
                self._automaton.add_word(f" {word.decode('latin-1')} ", payload)
            self._automaton.make_automaton()
            self._new = {}

    def words(self, text: str | None) -> tuple[np.ndarray, np.ndarray]:
        """CRC-32 and length in bytes of each word of ``text``, in order."""
        data = b" " + (text or "").encode().translate(_FOLDED) + b" "
        inside = np.frombuffer(data, np.uint8) != 32
        edges = np.flatnonzero(inside[1:] != inside[:-1]) + 1
        starts, ends = edges[::2], edges[1::2]
        payloads = np.full(len(ends), -1)
        if len(self._automaton):
            # Each byte is one character to the automaton; a match ends at the delimiter after its word.
            found = np.fromiter(chain.from_iterable(self._automaton.iter(data.decode("latin-1"))), np.int64).reshape(-1, 2)
            payloads[np.searchsorted(ends, found[:, 0])] = found[:, 1]
        for i in np.flatnonzero(payloads < 0).tolist():
            word = data[starts[i]:ends[i]]
            payload = self._new.get(word)
            if payload is None:
                payload = crc32(word) | len(word) << 32
                if len(word) <= LONGEST_WORD and len(self._new) + len(self._automaton) < MOST_WORDS:
                    self._new[word] = payload
            payloads[i] = payload
        self._learn()
        return (payloads & 0xFFFFFFFF).astype(np.uint32), payloads >> 32


def run_checksums(sums: np.ndarray, lengths: np.ndarray, longest: int) -> np.ndarray:
    """CRC-32 of all runs of 1 to ``longest`` consecutive words, joined by one space."""
    runs, every = sums, [sums]
    for size in range(2, longest + 1):
        if len(sums) < size:
            break
        spaced = joined_checksums(runs[:-1], np.full(len(runs) - 1, crc32(b" "), np.uint32), np.ones(len(runs) - 1, np.int64))
        runs = joined_checksums(spaced, sums[size - 1:], lengths[size - 1:])
        every.append(runs)
    return np.concatenate(every)


def _hashed(spark_rows: DataFrame, longest: int, buckets: int) -> DataFrame:
    """Each text's number of words and the buckets of its features, written to the shared folder."""
    kind = np.uint16 if buckets <= 1 << 16 else np.uint32

    def rows(keys: list[int | None], texts: list[str | None]) -> Iterator[tuple]:
        for key, value in zip(keys, texts, strict=True):
            sums, lengths = _scanner().words(value)
            yield key, len(sums), (run_checksums(sums, lengths, longest) % np.uint32(buckets)).astype(kind).tobytes()

    folder = new_work_dir(spark_rows.sparkSession, "word-buckets")
    map_rows(spark_rows, "key bigint, n_words bigint, buckets binary", rows).write.parquet(folder)
    return spark_rows.sparkSession.read.parquet(folder)


_scanners: list[WordScanner] = []


def _scanner() -> WordScanner:
    """The one scanner of a Python worker: what it learned from one task serves the next."""
    if not _scanners:
        _scanners.append(WordScanner())
    return _scanners[0]


def _counts(hashed: DataFrame, buckets: int) -> np.ndarray:
    """How often each bucket occurs; one row for each bucket reaches the driver."""
    kind = np.uint16 if buckets <= 1 << 16 else np.uint32

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for value in batch.column(0):
                total += np.bincount(np.frombuffer(value.as_buffer(), kind), minlength=buckets)
        held = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(total[held])], ["bucket", "n"])

    summed = hashed.select("buckets").mapInArrow(count, "bucket bigint, n bigint").groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    out = np.zeros(buckets, np.int64)
    out[summed.column("bucket").to_numpy()] = summed.column("n").to_numpy()
    return out


def draw_like_target(docs: DataFrame, target: DataFrame, percent: int = 10, longest: int = 2, buckets: int = 10_000,
                     least_words: int = 20, seed: int = 2024, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Rank the ``percent`` % of documents that importance resampling towards ``target`` draws.

    Features are the runs of up to ``longest`` words. Returns, for each row of ``docs``, its ``key``;
    ``n_features``; ``weight``, the sum of its features' gains in thousandths; ``score``, the weight with
    noise that ``seed`` and the key determine; and ``rank``, from 1, null for documents not drawn. Only
    documents of at least ``least_words`` words can be drawn; ties go to the smaller key.

    Null and empty texts have no features and weigh nothing. Keys are integers; rows without a key get no
    score and are not drawn, yet their features count among the documents'. Repeated rows are ranked one
    by one. Other columns of both tables are left behind.
    """
    hashed = _hashed(docs.select(F.col(key).cast("bigint"), F.col(text)), longest, buckets)
    wanted = _counts(_hashed(target.select(F.lit(0).cast("bigint"), F.col(text)), longest, buckets), buckets)
    present = _counts(hashed, buckets)
    all_wanted, all_present = int(wanted.sum()) + buckets, int(present.sum()) + buckets
    gains = np.array([math.floor(1000 * math.log((t + 1) * all_present / ((s + 1) * all_wanted)))
                      for t, s in zip(wanted.tolist(), present.tolist(), strict=True)])
    kind = np.uint16 if buckets <= 1 << 16 else np.uint32

    def weigh(keys: list[int | None], words: list[int], features: list[bytes]) -> Iterator[tuple]:
        for one, n, value in zip(keys, words, features, strict=True):
            held = np.frombuffer(value, kind)
            yield one, n, len(held), int(gains[held].sum())

    weighed = map_rows(hashed, "key bigint, n_words bigint, n_features bigint, weight bigint", weigh)
    drawn = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.col("key").cast("string")), 256), 1, 8), 16, 10).cast("double")
    noise = F.floor(-1000 * F.log(-F.log((drawn + 0.5) / 4294967296.0)))
    scored = weighed.withColumn("score", F.col("weight") + noise)
    allowed = F.col("key").isNotNull() & (F.col("n_words") >= least_words)
    # Documents that can be drawn come first, the highest score first.
    ordered = scored.withColumns({"last": (~allowed).cast("int"), "falling": -F.col("score")})
    laid = range_layout(ordered, ["last", "falling", "key"])
    draws = percent * laid.where("last = 0").count() // 100
    return number_laid_out(laid, "place").select(
        F.col("key").alias(key), "n_features", "weight", "score", F.when(F.col("place") <= draws, F.col("place")).alias("rank"))
