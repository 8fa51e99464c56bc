"""Near duplicates: documents whose sets of word shingles have a high Jaccard similarity.

1. Each text becomes a set of hashed shingles. Equal sets collapse into one node, named by a digest.
2. Sets are banded by size. In each band the hash range is cut into segments, and the content of a
   segment is a key; similar sets agree in many segments, others in none. Nodes that share a key are
   candidates, and candidates connected through any keys form a family. Common passages would join
   ever more of a growing corpus, so large families are parted: only nodes that share a key and may
   be similar by their sizes and sketches (bits of hashed shingles) stay connected.
3. A family is cut into tiles of bounded size, by size band and slice; sets in bands too far apart
   cannot be similar and never meet. Within a tile, bit counts of hashed signatures bound each
   overlap from above, and pairs that pass are compared exactly, as sorted arrays. Pairs already
   connected are skipped.
4. The links found, and equal sets, give the groups.

Sets of a few shingles reach the threshold only if they are equal. In others, every pair over the
threshold shares each key with a chance above 0.3, and KEYS keys leave a chance below 1e-8 of missing
it, whatever the sizes: that is of the order of a clash between 64-bit hashes in a large corpus.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.llm.arrow import map_rows
from starmart.llm.shingles import mixed, shingle_set
from starmart.operators.components import component_labels
from starmart.session import new_work_dir

WORDS = 5
PERCENT = 80
KEYS = 56
BAND = 1.5
TILE_SHINGLES = 400_000
SET_COST = 100  # comparing a set costs as much as holding so many shingles more
SIGNATURE_WORDS = 64
SKETCH_BITS = 1024
SKETCHES_PER_GROUP = 200_000


def _band(size: int) -> int:
    return int(np.log(size) / np.log(BAND) + 1e-9)


def _segment_keys(shingles: np.ndarray, band: int, percent: int) -> np.ndarray:
    """KEYS digests of segment contents under a band's cut; empty segments give none."""
    middle = BAND ** (band + 0.5)
    apart = int((100 - percent) / percent * BAND ** (band + 1))  # most elements in which a pair can differ
    segments = max(2, round(middle * (100 - percent) / 90), min(apart + 1, KEYS) if middle < 60 else 0)
    rounds = -(-KEYS // segments)
    salts = mixed(np.arange(1, rounds + 1, dtype=np.uint64) + np.uint64(band << 16))
    hashes = mixed(shingles[None, :] ^ salts[:, None])
    segment = ((hashes >> np.uint64(32)) * np.uint64(segments) >> np.uint64(32)) + np.arange(0, rounds * segments, segments, dtype=np.uint64)[:, None]
    wanted = segment < KEYS
    hashes, segment = hashes[wanted], segment[wanted]
    order = np.argsort(segment, kind="stable")
    hashes, segment = hashes[order], segment[order]
    first = np.flatnonzero(np.diff(segment, prepend=np.uint64(KEYS)))
    return mixed(np.add.reduceat(mixed(hashes), first) ^ mixed(segment[first] + np.uint64(band << 32))) if len(first) else first.astype(np.uint64)


def candidate_keys(shingles: np.ndarray, percent: int) -> np.ndarray:
    """Keys of a set in its own band, and in the one below if similar sets may lie there."""
    size = len(shingles)
    if size * (100 - percent) < percent:  # one element more or less is already too many
        return np.zeros(0, np.uint64)
    band = _band(size)
    bands = [band, band - 1] if size * percent / 100 < BAND ** band else [band]
    return np.concatenate([_segment_keys(shingles, b, percent) for b in bands])


def _node(shingles: np.ndarray) -> int | None:
    """A 64-bit digest that names a set; none for the empty set."""
    if not len(shingles):
        return None
    return int(mixed(np.add.reduce(mixed(shingles ^ np.uint64(0x5851F42D4C957F2D)), keepdims=True))[0].astype(np.int64))


def _sketch(shingles: np.ndarray) -> bytes:
    bits = np.zeros(SKETCH_BITS, bool)
    bits[(shingles % np.uint64(SKETCH_BITS)).astype(np.int64)] = True
    return np.packbits(bits).tobytes()


def _may_be_similar(row: int, others: np.ndarray, sizes: np.ndarray, signatures: np.ndarray, percent: int) -> np.ndarray:
    """Those of ``others`` whose overlap with ``row``, bounded from above by bit counts, can reach the threshold."""
    # Each bit that only one of the two has stands for an element that the other lacks.
    lacking = np.bitwise_count(signatures[row] & ~signatures[others]).sum(1, dtype=np.int64)
    most = np.minimum(sizes[row] - lacking, sizes[others] - np.bitwise_count(signatures[others] & ~signatures[row]).sum(1, dtype=np.int64))
    return others[100 * most >= percent * (sizes[row] + sizes[others] - most)]


def possible_links(keys: np.ndarray, nodes: np.ndarray, sizes: np.ndarray, sketches: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Links that connect, key by key, all nodes connected by pairs that may be similar."""
    order = np.lexsort((sizes, keys))
    keys, nodes, sizes, sketches = keys[order], nodes[order], sizes[order], sketches[order]
    starts = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1])))
    links = []
    for start, end in zip(starts, [*starts[1:], len(keys)], strict=True):
        root = np.arange(start, end)
        for row in range(start, end - 1):
            last = start + int(np.searchsorted(sizes[start:end], sizes[row] * 100 // percent, "right"))
            others = row + 1 + np.flatnonzero(root[row + 1 - start:last - start] != root[row - start])
            if not len(others):
                continue
            close = _may_be_similar(row, others, sizes, sketches, percent)
            roots, at = np.unique(root[close - start], return_index=True)
            links += [(int(nodes[row]), int(nodes[other])) for other in close[at]]
            root[np.isin(root, roots)] = root[row - start]
    return links


def similar_links(nodes: np.ndarray, sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links that connect all sets of a tile that similar pairs connect; at most one less than sets."""
    order = np.argsort([len(s) for s in sets], kind="stable")
    sizes = np.array([len(sets[i]) for i in order])
    words = min(SIGNATURE_WORDS, max(4, 1 << int(sizes.mean() / 8).bit_length()))
    signatures = np.zeros((len(sets), words * 64), bool)
    for row, i in enumerate(order):
        signatures[row, (sets[i] % np.uint64(words * 64)).astype(np.int64)] = True
    signatures = np.packbits(signatures, axis=1).view(np.uint64)
    root, links = np.arange(len(sets)), []
    for row in range(len(sets)):
        last = int(np.searchsorted(sizes, sizes[row] * 100 // percent, "right"))
        others = row + 1 + np.flatnonzero(root[row + 1:last] != root[row])
        if not len(others):
            continue
        own = sets[order[row]]
        for other in _may_be_similar(row, others, sizes, signatures, percent):
            if root[other] == root[row]:
                continue
            theirs = sets[order[other]]
            at = np.searchsorted(theirs, own)
            shared = int(np.count_nonzero(theirs[np.minimum(at, len(theirs) - 1)] == own))
            if 100 * shared >= percent * (len(own) + len(theirs) - shared):
                links.append((int(nodes[order[row]]), int(nodes[order[other]])))
                root[root == root[other]] = root[row]
    return links


def _written(rows: DataFrame) -> DataFrame:
    """The same rows from a folder of their own: if they are few, Spark then takes them to what they are joined with."""
    folder = new_work_dir(rows.sparkSession, "few-rows")
    rows.write.parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def key_links(signed: DataFrame) -> DataFrame:
    """Nodes that share a key, each with the smallest of them: ``node`` and ``first``."""
    keyed = signed.select("node", F.explode("keys").alias("key"))
    first = keyed.groupBy("key").agg(F.min("node").alias("first"), F.max("node").alias("last")).where("first < last")
    return keyed.join(first, "key").where("node != first").select("node", "first").distinct()


def _families(signed: DataFrame) -> DataFrame:
    """Nodes that share keys, directly or through others: ``node`` and ``family``."""
    return component_labels(key_links(signed), "node", "first").withColumnRenamed("label", "family")


def shared_sketches(own: DataFrame) -> DataFrame:
    """One row with size and sketch for each key that a node shares; a node's sketch meets its keys as one list."""
    keyed = own.select("node", F.explode("keys").alias("key"))
    shared = keyed.withColumn("holders", F.count("node").over(Window.partitionBy("key"))).where("holders > 1")
    lists = shared.groupBy("node").agg(F.collect_list("key").alias("keys"))
    return lists.join(own.drop("keys"), "node").select("node", "size", "sketch", F.explode("keys").alias("key"))


def _parted(members: DataFrame, signed: DataFrame, percent: int) -> DataFrame:
    """Part the families that are too large for one tile; nodes similar to no other leave them."""
    total = members.groupBy("family").agg(F.sum(F.col("size") + SET_COST).alias("all"))
    excess = total.where(F.col("all") > TILE_SHINGLES)
    large = _written(members.join(excess, "family", "left_semi").drop("family"))
    count = large.count()
    if not count:
        return members
    own = signed.where(F.size("keys") > 0).join(large.select("node"), "node", "left_semi")
    own = own.dropDuplicates(["node"]).select("node", "size", "keys", "sketch")
    groups = 1 + count * KEYS // SKETCHES_PER_GROUP

    def link(rows: pd.DataFrame) -> pd.DataFrame:
        sketches = np.frombuffer(b"".join(rows["sketch"]), np.uint64).reshape(len(rows), -1)
        links = possible_links(rows["key"].to_numpy(), rows["node"].to_numpy(), rows["size"].to_numpy(), sketches, percent)
        return pd.DataFrame(links, columns=["a", "b"], dtype="int64")

    links = shared_sketches(own).groupBy(F.pmod("key", F.lit(groups)).alias("group")).applyInPandas(link, "a bigint, b bigint")
    parts = component_labels(links, "a", "b").withColumnRenamed("label", "family")
    return members.join(excess, "family", "left_anti").unionByName(large.join(parts, "node")).checkpoint()


def _tiled(members: DataFrame) -> DataFrame:
    """Assign the members of each family to tiles; those of large families meet in several."""
    band = F.floor(F.log("size") / F.log(F.lit(BAND)) + 1e-9).cast("int")
    banded = members.withColumn("band", band)
    cells = banded.groupBy("family", "band").agg(F.sum(F.col("size") + SET_COST).alias("total"))
    family = cells.groupBy("family").agg(F.sum("total").alias("all"))
    whole = family.where(F.col("all") <= TILE_SHINGLES)
    small = banded.join(whole, "family", "left_semi").withColumn("tile", F.struct(*[F.lit(0).alias(c) for c in ("b1", "s1", "b2", "s2")]))
    slices = cells.join(whole, "family", "left_anti").select(
        "family", F.col("band").alias("near"), F.ceil(2 * F.col("total") / TILE_SHINGLES).cast("int").alias("slices"))
    own = slices.withColumnsRenamed({"near": "band", "slices": "own_slices"})
    sliced = banded.join(own, ["family", "band"]).withColumn("slice", F.pmod(F.xxhash64("node"), "own_slices").cast("int"))
    met = (
        sliced.join(slices, "family").where(F.abs(F.col("near") - F.col("band")) <= 1)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("slices") - 1)))
    )
    here, there = F.struct(F.col("band").alias("b"), F.col("slice").alias("s")), F.struct(F.col("near").alias("b"), F.col("other").alias("s"))
    low, high = F.least(here, there), F.greatest(here, there)
    tile = F.struct(low["b"].alias("b1"), low["s"].alias("s1"), high["b"].alias("b2"), high["s"].alias("s2"))
    columns = ["doc", "node", "family", "tile"]
    return small.select(columns).unionAll(met.withColumn("tile", tile).select(columns))


def near_duplicate_groups(docs: DataFrame, words: int = WORDS, percent: int = PERCENT, key: str = "doc_id",
                          text: str = "text") -> DataFrame:
    """Group documents linked by shingle sets of Jaccard similarity of at least ``percent`` / 100.

    Words end at ASCII white space, and A-Z count as a-z. A text of fewer than ``words`` words is one
    shingle. Returns, for each row of ``docs``, its ``key``, ``n_shingles`` and ``component_id``: the
    smallest key reachable by links, its own included. Null and empty texts are linked with nothing.
    Keys are integers without nulls. Other columns of ``docs`` are left behind.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(key).cast("bigint").alias("doc"), F.col(text).alias("t"))

    def sign(ids: list[int], texts: list[str | None]) -> Iterator[tuple]:
        signed_here = set()
        for i, value in zip(ids, texts, strict=True):
            shingles = shingle_set(value, words)
            node = _node(shingles)
            # Copies that lie together need their keys once.
            keys = np.zeros(0, np.uint64) if node in signed_here else candidate_keys(shingles, percent)
            signed_here.add(node)
            yield i, len(shingles), node, keys.view(np.int64), _sketch(shingles)

    folder = new_work_dir(spark, "shingle-keys")
    map_rows(rows, "doc bigint, size bigint, node bigint, keys array<bigint>, sketch binary", sign).write.parquet(folder)
    signed = spark.read.parquet(folder)
    nodes = signed.where("node is not null").groupBy("node").agg(F.min("doc").alias("doc"), F.min("size").alias("size"))
    members = _parted(nodes.join(_families(signed), "node").checkpoint(), signed, percent)

    def shingled(tiles: list[list[int]], sources: list[int], texts: list[str]) -> Iterator[tuple]:
        for node, tile, value in zip(sources, tiles, texts, strict=True):
            shingles = shingle_set(value, words)
            if _node(shingles) == node:  # another row with this key may hold another text
                yield node, tile, shingles.tobytes()

    def compare(tile: pd.DataFrame) -> pd.DataFrame:
        tile = tile.drop_duplicates("node")
        sets = [np.frombuffer(s, np.uint64) for s in tile["shingles"]]
        return pd.DataFrame(similar_links(tile["node"].to_numpy(), sets, percent), columns=["a", "b"], dtype="int64")

    # The texts of a family are fetched once; each set is then sent to its tiles.
    tiles = _written(_tiled(members).groupBy("doc", "node").agg(F.collect_set(F.xxhash64("family", "tile")).alias("tiles")))
    sets = map_rows(tiles.join(rows, "doc").select("tiles", "node", "t"), "node bigint, tiles array<bigint>, shingles binary", shingled)
    links = sets.withColumn("tile", F.explode("tiles")).drop("tiles").groupBy("tile").applyInPandas(compare, "a bigint, b bigint")
    labels = component_labels(links, "a", "b")
    linked = nodes.join(labels, "node", "left").select("node", "doc", F.coalesce("label", "node").alias("label"))
    smallest = linked.groupBy("label").agg(F.min("doc").alias("component_id"))
    named = linked.join(smallest, "label").select("node", "component_id")
    return signed.join(named, "node", "left").select(
        F.col("doc").alias(key), F.col("size").alias("n_shingles"), F.coalesce("component_id", "doc").alias("component_id"))
