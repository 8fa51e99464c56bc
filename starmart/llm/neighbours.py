"""Approximate nearest neighbours by multiprobe p-stable hashing.

A hash function projects a vector on a random direction and cuts the line into steps, so near vectors
tend to share a step. FUNCTIONS of them form the bucket of a vector in each of TABLES tables. A query
visits its own bucket and those next to it, in the order of the estimated chance that a neighbour lies
there: the nearer the query is to the boundary crossed, the higher. What the tables bring together is
merged and ranked by exact distance. Queries for which the buckets hold too few vectors, as happens far
from the bulk, are compared with all vectors.

Queries are written once, with their buckets, to the shared folder. Tasks hold a bounded number of
vectors, hash them, and go through the queries in bounded blocks.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.llm.files import file_system
from starmart.session import new_work_dir

TABLES = 24
FUNCTIONS = 8
PROBES = 128
#: Length of a step, in root-mean-square distances between two vectors.
STEP = 1.25
HELD_VECTORS = 50_000
BLOCK_QUERIES = 1024


class StableHashes:
    """The hash functions of all tables for vectors of one dimension and spread."""

    def __init__(self, dimension: int, step: float, seed: int = 1):
        random = np.random.default_rng(seed)
        self.directions = random.normal(size=(TABLES * FUNCTIONS, dimension)) / step
        self.offsets = random.uniform(size=TABLES * FUNCTIONS)
        self.mix = random.integers(1, 1 << 31, FUNCTIONS) | 1
        self.moves = np.array(list(itertools.product((0, -1, 1), repeat=FUNCTIONS)))

    def _places(self, vectors: np.ndarray) -> np.ndarray:
        return (vectors @ self.directions.T + self.offsets).reshape(len(vectors), TABLES, FUNCTIONS)

    def _codes(self, steps: np.ndarray) -> np.ndarray:
        return (steps.astype(np.int64) @ self.mix).astype(np.int32)

    def buckets(self, vectors: np.ndarray) -> np.ndarray:
        """Bucket of each vector in each table."""
        return self._codes(np.floor(self._places(vectors)))

    def probes(self, vector: np.ndarray) -> np.ndarray:
        """The PROBES likeliest buckets in each table, the vector's own first."""
        places = self._places(vector[None])[0]
        steps = np.floor(places)
        below = places - steps  # distance to the boundary below; the rest of the step is above
        costs = (self.moves < 0) @ (below**2).T + (self.moves > 0) @ ((1 - below) ** 2).T
        order = np.argsort(costs, axis=0, kind="stable")[:PROBES]
        return np.stack([self._codes(steps[t] + self.moves[order[:, t]]) for t in range(TABLES)])


def _members(known: np.ndarray, index: np.ndarray, visited: np.ndarray) -> np.ndarray:
    """Which vectors lie in the visited buckets of a table, from its buckets in order and that of each vector."""
    at = np.minimum(np.searchsorted(known, visited), len(known) - 1)
    open_ = np.zeros(len(known), bool)
    open_[at[known[at] == visited]] = True
    return open_[index]


def _nearest(queries: dict[str, np.ndarray], ids: np.ndarray, vectors: np.ndarray, buckets: list[tuple] | None, count: int) -> Iterator[tuple]:
    """The nearest candidates of each query among the held vectors, each key once; without buckets, all are candidates."""
    repeated = len(np.unique(ids)) < len(ids)
    for query, vector, probes in zip(queries["id"], queries["vector"], queries["probes"], strict=True):
        met = np.full(len(ids), buckets is None)
        if buckets is not None:
            for (known, index), visited in zip(buckets, probes, strict=True):
                met |= _members(known, index, visited)
        found = np.flatnonzero(met & (ids != query))
        if not len(found):
            continue
        distances = np.sqrt(((vectors[found] - vector) ** 2).sum(1))
        if len(found) > count and not repeated:
            within = distances <= np.partition(distances, count - 1)[count - 1]
            found, distances = found[within], distances[within]
        order = np.lexsort((ids[found], distances))
        if repeated:
            order = order[np.sort(np.unique(ids[found][order], return_index=True)[1])]
        best = order[:count]
        yield from zip(itertools.repeat(int(query)), ids[found[best]].tolist(), distances[best].tolist())


def nearest_neighbours(vectors: DataFrame, is_query: Column, count: int = 10, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """The ``count`` nearest rows found for each row that ``is_query`` selects, by Euclidean distance.

    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``, the distance in double precision;
    ties go to the smaller key. Keys are integers, and a row with the query's key is never its
    neighbour; of rows that share a key, the nearest counts. Vectors that are null, empty or zero, that hold null, infinite or undefined components,
    or whose dimension is not the most frequent one take no part.
    """
    spark = vectors.sparkSession
    values = F.col(vector).cast("array<double>")
    sound = F.forall(values, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False))) & F.exists(values, lambda x: x != 0)
    usable = vectors.where(sound).select(F.col(key).cast("bigint").alias("id"), values.alias("v"), is_query.alias("asks"))
    sizes = usable.groupBy(F.size("v").alias("n")).count().orderBy(F.desc("count"), "n").first()
    result = "query_id bigint, vec_id bigint, score double"
    if sizes is None:
        return spark.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score double")
    dimension = sizes["n"]
    usable = usable.where(F.size("v") == dimension)

    def matrix(column: pa.Array) -> np.ndarray:
        return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, dimension)

    def moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, squares, rows = np.zeros(dimension), 0.0, 0
        for batch in batches:
            held = matrix(batch.column(0))
            total, squares, rows = total + held.sum(0), squares + float((held**2).sum()), rows + len(held)
        yield pa.RecordBatch.from_pydict({"t": [total.tolist()], "s": [squares], "n": [rows]})

    parts = usable.select("v").mapInArrow(moments, "t array<double>, s double, n long")
    sums = parts.select(*[F.sum(F.col("t")[i]) for i in range(dimension)], F.sum("s"), F.sum("n")).first()
    rows = sums[-1]
    spread = 2 * (sums[-2] / rows - sum((t / rows) ** 2 for t in sums[:-2]))
    hashes = StableHashes(dimension, STEP * max(spread, 1e-12) ** 0.5)
    folder = new_work_dir(spark, "queries")

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            probes = [hashes.probes(v).ravel() for v in matrix(batch.column(1))]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(probes, pa.list_(pa.int32()))], ["id", "v", "probes"])

    asked = usable.where("asks").select("id", "v")
    asked.mapInArrow(probe, "id bigint, v array<double>, probes array<int>").write.parquet(folder)

    def blocks(folder: str) -> Iterator[dict[str, np.ndarray]]:
        system, inner = file_system(folder)
        for file in system.get_file_info(fs.FileSelector(inner)):
            if file.path.endswith(".parquet"):
                for batch in pq.ParquetFile(system.open_input_file(file.path)).iter_batches(BLOCK_QUERIES):
                    yield {"id": batch.column(0).to_numpy(), "vector": matrix(batch.column(1)),
                           "probes": batch.column(2).flatten().to_numpy().reshape(-1, TABLES, PROBES)}

    def search(folder: str, exact: bool) -> DataFrame:
        """The nearest vectors of the queries in ``folder``, from the buckets visited or from all."""
        def ranked(held: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            ids = np.concatenate([b.column(0).to_numpy() for b in held])
            points = np.concatenate([matrix(b.column(1)) for b in held])
            buckets = None if exact else [np.unique(codes, return_inverse=True) for codes in hashes.buckets(points).T]
            for block in blocks(folder):
                if found := list(_nearest(block, ids, points, buckets, count)):
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*found, strict=True)], ["query_id", "vec_id", "score"])

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            held: list[pa.RecordBatch] = []
            for batch in batches:
                held.append(batch)
                if sum(b.num_rows for b in held) >= HELD_VECTORS:
                    yield from ranked(held)
                    held = []
            if held:
                yield from ranked(held)

        return usable.select("id", "v").mapInArrow(run, result).groupBy("query_id", "vec_id").agg(F.min("score").alias("score"))

    near, far = new_work_dir(spark, "neighbours"), new_work_dir(spark, "far-queries")
    search(folder, False).write.parquet(near)
    found = spark.read.parquet(near)
    served = found.groupBy("query_id").count().where(F.col("count") >= count).select("query_id")
    spark.read.parquet(folder).join(served, F.col("id") == F.col("query_id"), "left_anti").write.parquet(far)
    if not spark.read.parquet(far).isEmpty():
        found = found.join(served, "query_id", "left_semi").unionAll(search(far, True))
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count).select("query_id", "rank", "vec_id", "score")
