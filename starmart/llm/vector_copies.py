"""Near copies among vectors, found through binary codes that iterative quantisation learns.

1. Equal vectors under one label collapse into one node.
2. A rotation of the centred vectors is learned so that the signs of their coordinates lose as little
   as possible, and each coordinate is cut at its median, so that every bit splits the vectors evenly.
   Several rotations, learned from different starts, give as many bits as are wanted.
3. The code is cut into substrings, each the key of one Hamming table. Vectors that share a bucket in
   any table are compared, in tiles of bounded size, by the cosine of the original vectors.
4. A pair counts in the first table that holds it. Tiles return a count for each vector and links that
   connect what belongs together, never all pairs.

Substrings are as long as the number of vectors calls for, and tables are added until pairs made up to
lie exactly at the threshold share a bucket, but for MISSED of them. Where no code achieves that, shorter
substrings are tried; without any bit, all vectors of a label share one bucket.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.operators.components import component_labels
from starmart.session import new_work_dir

#: Vectors that the rotations are learned from, about.
SAMPLE_VECTORS = 10_000
MADE_PAIRS = 50_000
MISSED = 1e-5
MOST_TABLES = 64
ROUNDS = 30
#: Vectors of one bucket that are compared at once; larger buckets are cut into slices that all meet.
SLICE = 512


def unit_vectors(vectors: np.ndarray) -> np.ndarray:
    """Vectors of length one, in double precision; none of ``vectors`` is zero."""
    scaled = vectors / np.abs(vectors).max(1, keepdims=True, initial=0)
    return scaled / np.sqrt((scaled**2).sum(1, keepdims=True))


def _apart(units: np.ndarray, cosine: float) -> np.ndarray:
    """The vectors that nearly coincide with none before them."""
    blocks = range(0, len(units), 1000)
    return np.concatenate([part[~np.tril(part @ units.T >= cosine, start - 1).any(1)] for start in blocks if len(part := units[start:start + 1000])])


class HammingTables:
    """Learned codes of unit vectors, cut into one substring for each table."""

    def __init__(self, sample: np.ndarray, rows: int, cosine: float, seed: int = 1):
        # A large group of near copies counts once, or else the medians would cut through it.
        sample = _apart(sample, cosine)
        # Rotations keep the cuts away from what they are learned from, so the pairs lie around other vectors.
        sample, unseen = sample[::2], sample[1::2] if len(sample) > 1 else sample
        self._random = np.random.default_rng(seed)
        self._centre = sample.mean(0)
        self._rotations: list[np.ndarray] = []
        self._medians: list[np.ndarray] = []
        one, other = self._pairs(unseen[self._random.integers(0, len(unseen), MADE_PAIRS)], cosine)
        agree = np.zeros((MADE_PAIRS, 0), bool)
        for self.width in range(min(40, int(rows).bit_length() + 2), -1, -1):
            missed, self.tables = np.ones(MADE_PAIRS, bool), 0
            while missed.mean() > MISSED and self.tables < MOST_TABLES:
                start, end = self.tables * self.width, (self.tables + 1) * self.width
                while agree.shape[1] < end:
                    self._learn(sample)
                    agree = np.hstack([agree, self._bits(one, -1) == self._bits(other, -1)])
                missed &= ~agree[:, start:end].all(1)
                self.tables += 1
            if missed.mean() <= MISSED:
                break
        used = -(-self.tables * self.width // sample.shape[1])
        self._rotations, self._medians = self._rotations[:used], self._medians[:used]

    def _pairs(self, middles: np.ndarray, cosine: float) -> tuple[np.ndarray, np.ndarray]:
        """Pairs at exactly this cosine, on both sides of each of ``middles`` in a random direction."""
        away = self._random.normal(size=middles.shape)
        away -= (away * middles).sum(1, keepdims=True) * middles
        away *= np.sqrt((1 - cosine) / 2) / np.maximum(np.sqrt((away**2).sum(1, keepdims=True)), 1e-300)
        middles = np.sqrt((1 + cosine) / 2) * middles
        return middles + away, middles - away

    def _learn(self, sample: np.ndarray) -> None:
        """Add a rotation: alternate between the best signs for it and the best rotation for them."""
        centred = sample - self._centre
        rotation = np.linalg.qr(self._random.normal(size=(sample.shape[1],) * 2))[0]
        for _ in range(ROUNDS):
            signs = np.where(centred @ rotation >= 0, 1.0, -1.0)
            left, _, right = np.linalg.svd(centred.T @ signs)
            rotation = left @ right
        self._rotations.append(rotation)
        self._medians.append(np.median(centred @ rotation, axis=0))

    def _bits(self, vectors: np.ndarray, which: int) -> np.ndarray:
        return (vectors - self._centre) @ self._rotations[which] >= self._medians[which]

    def codes(self, vectors: np.ndarray) -> np.ndarray:
        """The bucket of each vector in each table."""
        if not self.width:
            return np.zeros((len(vectors), self.tables), np.int64)
        bits = np.hstack([self._bits(vectors, i) for i in range(len(self._rotations))])
        cut = bits[:, :self.tables * self.width].reshape(len(vectors), self.tables, self.width)
        return cut @ (1 << np.arange(self.width, dtype=np.int64))


def _first_of_component(adjacent: np.ndarray) -> np.ndarray:
    """For each row of a symmetric matrix of links, the first row that links lead to."""
    first = np.full(len(adjacent), -1)
    for row in range(len(adjacent)):
        reached = np.array([row]) if first[row] < 0 else np.zeros(0, int)
        while len(reached):
            first[reached] = row
            reached = np.flatnonzero(adjacent[reached].any(0) & (first < 0))
    return first


def linked_vectors(nodes: np.ndarray, copies: np.ndarray, slices: np.ndarray | None, table: int, codes: np.ndarray,
                   units: np.ndarray, cosine: float) -> Iterator[tuple[int, int, int]]:
    """Vectors of a tile with links: node, a node of its component, and the number of vectors it links to.

    Vectors that share a bucket of an earlier table have been counted there. With ``slices``, only pairs
    from different slices count: the others meet in tiles of their own.
    """
    near = units @ units.T >= cosine
    np.fill_diagonal(near, False)
    if slices is not None:
        near &= slices[:, None] != slices[None, :]
    linked = np.flatnonzero(near.any(1))
    if not len(linked):
        return
    first = linked[_first_of_component(near[np.ix_(linked, linked)])]
    for row, root in zip(linked.tolist(), first.tolist(), strict=True):
        partners = np.flatnonzero(near[row])
        counted = (codes[partners, :table] == codes[row, :table]).any(1)
        yield int(nodes[row]), int(nodes[root]), int(copies[partners[~counted]].sum())


def _matrix(lists: pa.Array, width: int) -> np.ndarray:
    return lists.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def _units(lists: pa.Array, dimension: int) -> np.ndarray:
    return unit_vectors(_matrix(lists, dimension).astype(float))


def _whole_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each tile's rows as one batch, from rows that come sorted by tile."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        tiles = batch.column("tile").to_numpy()
        edges = [0, *(np.flatnonzero(tiles[1:] != tiles[:-1]) + 1).tolist(), len(tiles)]
        for start, end in zip(edges, edges[1:], strict=False):
            part = batch.slice(start, end - start)
            if held and part.num_rows and held[-1].column("tile")[0] != part.column("tile")[0]:
                yield pa.concat_batches(held)
                held = []
            if part.num_rows:
                held.append(part)
    if held:
        yield pa.concat_batches(held)


def near_copies(vectors: DataFrame, cosine: float = 0.98, key: str = "vec_id", vector: str = "embedding",
                label: str = "label") -> DataFrame:
    """Group the vectors of each label that are linked by a cosine of at least ``cosine``.

    Returns, for each row of ``vectors``, its ``key``; ``n_links``, the other vectors that it is linked
    with directly; ``component_id``, the smallest key reachable by links, its own included; and ``kept``,
    true for the row that bears this key. Links are found with a chance of at least 1 - MISSED, and
    nearly always for cosines above the threshold.

    Linked with nothing are vectors without a label, null, empty and zero ones, those that hold null,
    infinite or undefined components, and those whose dimension is not the most frequent one. Keys are
    integers; rows without a key stay alone. Repeated rows are linked with each other. Other columns
    are left behind.
    """
    spark = vectors.sparkSession
    sound = F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False))) & F.exists(vector, lambda x: x != 0)
    rows = vectors.select(F.col(key).cast("bigint").alias("id"), F.when(sound & F.col(key).isNotNull(), F.col(label)).alias("label"),
                          F.col(vector).alias("v"), F.size(vector).alias("dimension"))
    usable = rows.where("label is not null")
    common = usable.groupBy("dimension").count().orderBy(F.desc("count"), "dimension").first()
    if common is None:
        return rows.select(F.col("id").alias(key), F.lit(0).cast("bigint").alias("n_links"),
                           F.col("id").alias("component_id"), F.lit(True).alias("kept"))
    dimension, count = common
    # Two hashes of its components name a vector, so that whole vectors need not be joined.
    name = ["label", "h1", "h2"]
    rows = rows.select("id", F.when(F.col("dimension") == dimension, F.col("label")).alias("label"), "v",
                       F.xxhash64(F.lit(1), "v").alias("h1"), F.xxhash64(F.lit(2), "v").alias("h2"))
    usable = rows.where("label is not null")
    drawn = usable.where(F.pmod("h1", F.lit(max(1, count // SAMPLE_VECTORS))) == 0).select("v").toArrow()
    sample = _units(drawn.column("v").combine_chunks(), dimension) if len(drawn) else np.eye(dimension)
    tables = HammingTables(sample, count, cosine)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = tables.codes(_units(batch.column("v"), dimension))
            ends = np.arange(len(codes) + 1, dtype=np.int32) * tables.tables
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.ListArray.from_arrays(ends, codes.ravel())], [*batch.schema.names, "codes"])

    folder = new_work_dir(spark, "vector-codes")
    nodes = usable.groupBy(*name).agg(F.min("id").alias("node"), F.count(F.lit(1)).alias("copies"), F.first("v").alias("v"))
    nodes.mapInArrow(sign, T.StructType(nodes.schema.fields + [T.StructField("codes", T.ArrayType(T.LongType()))])).write.parquet(folder)
    signed = spark.read.parquet(folder)

    bucket = ["label", "table", "code"]
    keyed = signed.select("node", "label", F.posexplode("codes").alias("table", "code"))
    shared = keyed.groupBy(*bucket).agg(F.ceil(F.count(F.lit(1)) / SLICE).cast("int").alias("slices"), F.count(F.lit(1)).alias("n"))
    sliced = keyed.join(shared.where("n > 1"), bucket).withColumn("slice", F.pmod(F.xxhash64("node"), "slices"))
    met = sliced.withColumn("other", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("slices") - 1)))
    placed = met.select("node", "table", "slice", (F.col("slice") != F.col("other")).alias("across"),
                        F.xxhash64(*bucket, F.least("slice", "other"), F.greatest("slice", "other")).alias("tile"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tile in _whole_tiles(batches):
            if tile.num_rows > 1:
                slices = tile.column("slice").to_numpy() if tile.column("across")[0].as_py() else None
                found = list(linked_vectors(
                    tile.column("node").to_numpy(), tile.column("copies").to_numpy(), slices, tile.column("table")[0].as_py(),
                    _matrix(tile.column("codes"), tables.tables), _units(tile.column("v"), dimension), cosine))
                if found:
                    yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*found, strict=True)], ["node", "near", "links"])

    links_folder = new_work_dir(spark, "vector-links")
    compared = placed.join(signed.select("node", "copies", "v", "codes"), "node").repartition("tile").sortWithinPartitions("tile")
    compared.mapInArrow(compare, "node bigint, near bigint, links bigint").write.parquet(links_folder)
    links = spark.read.parquet(links_folder)

    counts = links.groupBy("node").agg(F.sum("links").alias("links"))
    groups = signed.join(counts, "node", "left").join(component_labels(links, "node", "near").withColumnRenamed("label", "smallest"), "node", "left").select(
        *name, (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"), F.coalesce("smallest", "node").alias("component_id"))
    component = F.coalesce("component_id", "id")
    return rows.drop("v").join(groups, name, "left").select(
        F.col("id").alias(key), F.coalesce("n_links", F.lit(0).cast("bigint")).alias("n_links"),
        component.alias("component_id"), F.coalesce(component == F.col("id"), F.lit(True)).alias("kept"))
