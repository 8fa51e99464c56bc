"""From raw documents to a training corpus: one language each, no copies, no benchmark items, no personal data.

STAGES lists the stages in order. Each takes the documents that the one before kept and returns
documents with the same columns; the last returns encoded documents. ``run`` applies them to a folder
of tables and writes what each returns to the shared work folder, so a lost executor costs one stage at
most. Rows that share a ``doc_id`` count as one document and stay or go together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.decontamination import find_leaks
from starmart.llm.jobs import tokenizer_file
from starmart.llm.language import UNKNOWN, fit_languages, identify_languages
from starmart.llm.near_duplicates import near_duplicate_groups
from starmart.llm.personal_data import masked_text
from starmart.llm.pieces import encode_pieces
from starmart.session import new_work_dir

PIECES = "piece_bpe_32k.model"
#: A text less likely than this to be in its likeliest language is rejected.
LEAST_CERTAIN = 0.5
#: So is a text whose letters are this many times as unlikely, in logarithms, as those of usual texts:
#: other languages and random letters lie above 2, odd but sound texts below 1.7.
MOST_STRANGE = 2.0


def _without(spark: SparkSession, docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """``docs`` without the ids in ``rejected``, which is written down so that Spark knows its size."""
    folder = new_work_dir(spark, "rejected")
    rejected.select("doc_id").distinct().write.parquet(folder)
    return docs.join(spark.read.parquet(folder), "doc_id", "left_anti").select(docs.columns)


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents without a letter, and those whose language stays open.

    The languages are learned from the documents that name theirs; without any, all documents stay.
    """
    model = fit_languages(docs, tokenizer_file(PIECES))
    if not model.languages:
        return docs
    found = identify_languages(docs, model, names=("__language", "__certain", "__strange"))
    clear = (F.col("__language") != UNKNOWN) & (F.col("__certain") >= LEAST_CERTAIN) & (F.col("__strange") <= MOST_STRANGE)
    return found.where(clear).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates."""
    return _without(spark, docs, near_duplicate_groups(docs).where("component_id != doc_id"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold an item of the table ``benchmark``."""
    return _without(spark, docs, find_leaks(docs, spark.read.parquet(f"{folder}/benchmark.parquet")))


def mask_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Put the kind of personal data in its place, and bring the number of characters up to date."""
    masked = docs.withColumn("text", masked_text("text"))
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else masked


def encode_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Encode the documents; ``spans`` leads from each id back to the bytes of the text."""
    return encode_pieces(docs, tokenizer_file(PIECES)).drop("decoded")


STAGES = [
    ("language", keep_known_languages),
    ("near duplicates", drop_near_duplicates),
    ("benchmark leaks", drop_benchmark_leaks),
    ("personal data", mask_personal_data),
    ("pieces", encode_documents),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the table ``documents`` and return the encoded corpus."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        out = new_work_dir(spark, name.replace(" ", "-"))
        stage(spark, docs, folder).write.parquet(out)
        docs = spark.read.parquet(out)
    return docs
