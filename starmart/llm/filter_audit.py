"""What each filter of a corpus removes in any order: removals, redundancy and losses of labelled documents.

Filters overlap, so what one removes depends on those before it. Each filter's failing documents are
stored once, as a table of ids. Left-anti joins with the tables of earlier filters give what survives
them; a left-semi join with a filter's own table gives what it then removes. This depends on which filters
came before and not on their order, so five filters take 80 such steps for all 120 orders. Texts are
read once, and the joins carry ids, parts and labels only.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations, permutations
from math import factorial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.session import new_work_dir

#: When a text fails, in terms of ``text_measures``: too short, repetitive, shouting, or full of symbols.
FILTERS = {
    "A": "n_words < 100",
    "B": "100 * n_distinct < 80 * n_words",
    "C": "100 * n_capitals > 10 * n_chars",
    "D": "has_symbols",
}
#: The filter for documents whose text a document with a smaller id has too.
REPEATED = "E"


def text_measures(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add what filters judge: words, distinct words, characters, capitals A-Z and symbols of a text.

    Words end at ASCII white space and differ by case. A null text is an empty one.
    """
    value = F.coalesce(F.col(text), F.lit(""))
    split = docs.withColumns({
        "__words": F.array_remove(F.split(value, r"[\x20\x09-\x0D]+"), ""),
        "n_chars": F.length(value).cast("bigint"),
        "n_capitals": (F.length(value) - F.length(F.regexp_replace(value, "[A-Z]+", ""))).cast("bigint"),
        "has_symbols": value.rlike(r"[#$%&*|]"),
        "content": F.sha2(value, 256),
    })
    # Counted in a second step, so that each text is split once.
    return split.withColumns({
        "n_words": F.size("__words").cast("bigint"), "n_distinct": F.size(F.array_distinct("__words")).cast("bigint"),
    }).drop("__words")


def store_failing_ids(docs: DataFrame, filters: dict[str, str], repeated: str | None, folder: str) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Judge every row of ``id``, ``part`` and ``text``; store the ids that fail each filter under ``folder``.

    Returns the ids with their parts, and a table of ids for each filter. Rows that share an id are one
    document, which lies in the first of its parts and fails a filter if any of its rows does.
    """
    spark = docs.sparkSession
    failed = F.array_compact(F.array(*[F.when(F.expr(fails), F.lit(name)) for name, fails in filters.items()]))
    text_measures(docs).select("id", "part", "content", failed.cast("array<string>").alias("failed")).write.parquet(f"{folder}/judged")
    judged = spark.read.parquet(f"{folder}/judged")
    failing = {name: judged.where(F.array_contains("failed", name)).select("id") for name in filters}
    if repeated:
        first = judged.groupBy("content").agg(F.min("id").alias("id"))
        failing[repeated] = judged.join(first, ["id", "content"], "left_anti").select("id")
    for name, ids in failing.items():
        ids.distinct().write.parquet(f"{folder}/failing/{name}")
    return judged.groupBy("id").agg(F.min("part").alias("part")), {name: spark.read.parquet(f"{folder}/failing/{name}") for name in failing}


def count_removals(documents: DataFrame, failing: dict[str, DataFrame]) -> DataFrame:
    """What each filter removes after each set of others, by part, with the labelled documents among it.

    ``documents`` has the columns ``id``, ``part``, ``good`` and ``toxic``. Sets are strings of filter
    names in order; those that leave nothing to remove are missing.
    """
    steps = []
    for name, ids in failing.items():
        caught = documents.join(ids, "id", "left_semi")
        others = sorted(set(failing) - {name})
        for before in (chosen for size in range(len(failing)) for chosen in combinations(others, size)):
            removed = reduce(lambda left, earlier: left.join(failing[earlier], "id", "left_anti"), before, caught)
            steps.append(removed.select(F.lit("".join(before)).alias("before"), F.lit(name).alias("filter"), "part", "good", "toxic"))
    return reduce(DataFrame.unionAll, steps).groupBy("part", "before", "filter").agg(
        F.count(F.lit(1)).alias("removed"), F.count_if("good").alias("good_lost"), F.count_if("toxic").alias("toxic_lost"))


def _orders(spark: SparkSession, names: list[str]) -> DataFrame:
    """Every step of every order of the filters, with the set of filters before it."""
    rows = [("".join(order), step + 1, name, "".join(sorted(order[:step])))
            for order in permutations(names) for step, name in enumerate(order)]
    return spark.createDataFrame(rows, "filter_order string, step int, filter string, before string")


def audit_filters(docs: DataFrame, labels: DataFrame, filters: dict[str, str] | None = None, repeated: str | None = REPEATED,
                  key: str = "doc_id", text: str = "text", part: str = "lang") -> DataFrame:
    """Follow the documents of each part through all orders of the filters.

    ``filters`` maps names of one letter to conditions over ``text_measures``; ``repeated`` names the
    filter for repeated texts, if it is wanted. The number of orders grows with the factorial of theirs.

    Returns a row for each ``part``, ``filter_order`` and ``step``, with the documents ``kept`` after the
    step; ``removed`` by it; ``redundant``, that fail its filter but had gone; ``unique_fails``, that fail
    no other filter; ``good_lost`` and ``toxic_lost``, removed ones that ``labels`` marks by ``quality``
    or ``toxic`` = 1; and ``shapley``, what its filter removes summed over all orders.

    Null texts are empty and null parts the empty string. Rows without a key are left out; those that
    share one are a single document. Labels of a repeated key count if any row has them. Other columns
    are left behind. Without documents there is no row.
    """
    spark, filters = docs.sparkSession, FILTERS if filters is None else filters
    folder = new_work_dir(spark, "filter-audit")
    rows = docs.where(F.col(key).isNotNull()).select(
        F.col(key).cast("bigint").alias("id"), F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"), F.col(text).alias("text"))
    parts, failing = store_failing_ids(rows, filters, repeated, folder)
    marked = labels.groupBy(F.col(key).cast("bigint").alias("id")).agg(
        F.bool_or(F.col("quality") == 1).alias("good"), F.bool_or(F.col("toxic") == 1).alias("toxic"))
    parts.join(marked, "id", "left").write.parquet(f"{folder}/documents")
    documents = spark.read.parquet(f"{folder}/documents")
    count_removals(documents, failing).write.parquet(f"{folder}/removals")
    removals = spark.read.parquet(f"{folder}/removals")

    names = list(failing)
    grid = F.broadcast(_orders(spark, names))  # as large as the filters are many
    totals = documents.groupBy("part").agg(F.count(F.lit(1)).alias("documents"))
    every = removals.where("before = ''").select("part", "filter", F.col("removed").alias("fails"))
    alone = removals.where(F.length("before") == len(names) - 1).select("part", "filter", F.col("removed").alias("unique_fails"))
    # Each set of earlier filters stands for all orders of its members and of those that follow.
    weight = reduce(lambda when, size: when.when(F.length("before") == size, factorial(size) * factorial(len(names) - 1 - size)), range(1, len(names)),
                    F.when(F.length("before") == 0, factorial(len(names) - 1)))
    shares = removals.groupBy("part", "filter").agg(F.sum(F.col("removed") * weight).alias("shapley"))
    steps = totals.withColumn("name", F.explode(F.array(*map(F.lit, names)))).withColumnRenamed("name", "filter").join(grid, "filter")
    for counts, on in ((removals, ["part", "filter", "before"]), (every, ["part", "filter"]), (alone, ["part", "filter"]), (shares, ["part", "filter"])):
        steps = steps.join(counts, on, "left")
    filled = steps.na.fill(0, ["removed", "good_lost", "toxic_lost", "fails", "unique_fails", "shapley"])
    gone = F.sum("removed").over(Window.partitionBy("part", "filter_order").orderBy("step"))
    return filled.select(
        "part", "filter_order", "step", (F.col("documents") - gone).alias("kept"), "removed", (F.col("fails") - F.col("removed")).alias("redundant"),
        "unique_fails", "good_lost", "toxic_lost", "shapley")
