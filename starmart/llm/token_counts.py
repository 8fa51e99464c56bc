"""Token counts kept by content: a text that was counted before is never encoded again."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.arrow import map_rows
from starmart.llm.pieces import piece_encoder
from starmart.llm.tokens import text_tokenizer
from starmart.session import path_exists

CACHE = "content binary, tokenizer string, n_tokens bigint"


def _count(contents: DataFrame, definition: bytes) -> DataFrame:
    """Token counts of distinct texts."""
    shared = contents.sparkSession.sparkContext.broadcast(definition)
    version = hashlib.sha256(definition).hexdigest()

    def rows(digests: list[bytes], texts: list[str]) -> Iterator[tuple]:
        if shared.value[:1] == b"{":
            encode = text_tokenizer(shared.value).encode
            counts = (len(encode(text)) // 4 for text in texts)
        else:
            encoder = piece_encoder(shared.value)
            counts = (len(encoder.encode(text)[0]) for text in texts)
        for digest, n in zip(digests, counts, strict=True):
            yield digest, version, n

    return map_rows(contents, CACHE, rows)


def count_tokens(docs: DataFrame, definition: bytes, cache: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Count the tokens of every whole text, without begin, end or other added tokens.

    ``definition`` is the content of a tokenizer file: JSON for the ``tokenizers`` library, else a
    SentencePiece model. ``cache`` is a table folder of counts by SHA-256 of the content and of the
    tokenizer; it is created when missing. Texts whose pair of digests is not in it are encoded
    once each, however many rows repeat them, and appended.

    Returns ``key``, ``n_bytes`` (UTF-8) and ``n_tokens``, one row per row of ``docs``. A null text
    counts as empty. Other columns of ``docs`` are left behind.
    """
    spark = docs.sparkSession
    version = hashlib.sha256(definition).hexdigest()
    whole = docs.select(F.col(key).alias("k"), F.coalesce(F.col(text), F.lit("")).alias("t"))
    keyed = whole.select("k", F.unhex(F.sha2("t", 256)).alias("content"), F.octet_length("t").cast("bigint").alias("n_bytes"))

    def stored() -> DataFrame:
        return spark.read.schema(CACHE).parquet(cache).where(F.col("tokenizer") == version)

    # One row stands for each new content; only its text is fetched and encoded.
    new = keyed.groupBy("content").agg(F.min("k").alias("k"))
    if path_exists(spark, cache):
        new = new.join(stored(), "content", "left_anti")
    digested = whole.withColumn("content", F.unhex(F.sha2("t", 256)))
    texts = digested.alias("d").join(
        new.alias("n"), F.col("d.k").eqNullSafe(F.col("n.k")) & (F.col("d.content") == F.col("n.content")), "left_semi")
    _count(texts.select("content", "t"), definition).write.mode("append").parquet(cache)
    counts = stored().groupBy("content").agg(F.max("n_tokens").alias("n_tokens"))
    return keyed.join(counts, "content").select(F.col("k").alias(key), "n_bytes", "n_tokens")
