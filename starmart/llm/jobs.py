"""Jobs over a folder of corpus tables: each applies one operator to a whole table."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm import (
    decontamination, filter_audit, language, near_duplicates, neighbours, personal_data, pieces, quality, resampling, token_counts, token_files,
    vector_copies, warc,
)
from starmart.session import new_work_dir

TOKEN_LIMIT = 512


def tokenizer_file(name: str, folder: str | None = None) -> bytes:
    """A tokenizer's definition, from ``folder`` or the folder that TOKENIZER_DIR names."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name).read_bytes()


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _remainder(divisor: int) -> Column:
    """What assigns a document to a fold: the checksum of its id, modulo ``divisor``."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % divisor


def piece_round_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Encode and decode every document; digests of the ids and of the decoded text show any change."""
    encoded = pieces.encode_pieces(_table(spark, folder, "documents"), tokenizer_file("piece_bpe_32k.model"))
    return encoded.select(
        "doc_id",
        (F.octet_length("token_ids") / 4).cast("bigint").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def packed_token_index(spark: SparkSession, folder: str) -> DataFrame:
    """Write the corpus as bit-packed token files and list where each document lies in them."""
    out = new_work_dir(spark, "token-files")
    token_files.write_token_files(_table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.json"), out, end_id=0)
    return token_files.read_token_files(spark, out).select(
        "doc_id", "start",
        (F.octet_length("token_ids") / 4).cast("bigint").alias("n_tokens"),
        F.crc32("token_ids").alias("ids_crc32"),
    )


def document_token_counts(spark: SparkSession, folder: str, cache: str | None = None) -> DataFrame:
    """Count the tokens of every document and mark those longer than TOKEN_LIMIT.

    ``cache`` keeps the counts for later runs; without it the run starts a new one.
    """
    counts = token_counts.count_tokens(
        _table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.json"), cache or new_work_dir(spark, "token-counts"))
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def personal_data_report(spark: SparkSession, folder: str) -> DataFrame:
    """Count and list the personal data found in every document."""
    found = personal_data.find_personal_data(_table(spark, folder, "documents"))
    base = F.filter("spans", lambda s: s["kind"] != "iban")

    def listed(spans: str | Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")

    return found.select("doc_id", *map(count, ("email", "ip", "card", "phone")),
                        F.sha2(listed(base), 256).alias("base_sha256"), listed("spans").alias("spans"))


def near_duplicate_components(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents that share at least 85 % of their four-word shingles, directly or through others."""
    return near_duplicates.near_duplicate_groups(_table(spark, folder, "documents"), words=4, percent=85)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict every document's language with a model learned from three quarters of the documents."""
    docs = _table(spark, folder, "documents").withColumn("held_out", _remainder(4) == 2)
    model = language.fit_languages(docs.where(~F.col("held_out")), tokenizer_file("piece_bpe_32k.model"))
    found = language.identify_languages(docs.select("doc_id", "held_out", "text"), model)
    return found.select("doc_id", "held_out", "lang_pred", "score")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document's quality with a model learned from two thirds of the labelled documents."""
    docs = _table(spark, folder, "documents").select("doc_id", "text").withColumn("held_out", _remainder(3) == 1)
    labels = _table(spark, folder, "labels").select("doc_id", "quality")
    model = quality.fit_quality(docs.where(~F.col("held_out")).join(labels, "doc_id"))
    return quality.score_quality(docs, model).select(
        "doc_id", "held_out", "score", F.when(F.col("score") >= 0.5, 1).otherwise(0).alias("predicted"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """List the benchmark items that occur in documents, as they are or reworded."""
    return decontamination.find_leaks(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all web pages, storing repeated payloads once, and list the records read back."""
    out = new_work_dir(spark, "archive")
    warc.register_warc(spark)
    warc.page_records(_table(spark, folder, "pages")).write.format("warc").mode("append").save(out)
    read = warc.warc_reader(spark).load(out)

    def page(column: str) -> Column:
        return F.regexp_extract(column, "([0-9-]+)>$", 1).cast("bigint")

    stored = F.sha2("payload", 256)
    return read.select(
        page("record_id").alias("page_id"), "payload_bytes",
        F.coalesce(stored, F.substring_index("payload_digest", ":", -1)).alias("payload_digest"),
        "record_type", page("refers_to").alias("refers_to"))


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Find the ten nearest other vectors of every hundredth embedding."""
    return neighbours.nearest_neighbours(_table(spark, folder, "embeddings"), F.col("vec_id") % 100 == 0)


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """Show, for every language and every order of the text filters, what each step removes and what was gone before."""
    return filter_audit.audit_filters(_table(spark, folder, "documents"), _table(spark, folder, "labels"))


def target_like_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Rank the tenth of the documents that resampling towards the words of the benchmark draws."""
    return resampling.draw_like_target(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"), longest=1)


def embedding_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Group embeddings of one label that nearly coincide, and mark one of each group to keep."""
    return vector_copies.near_copies(_table(spark, folder, "embeddings"))
