"""Connected components of graphs too large for one machine.

Two steps alternate until the links stop changing.  The first points each
node's larger neighbours at its smallest neighbour, the second points every
node and its smaller neighbours at the smallest of them.  Trees flatten by
about half in a round, so long chains need few rounds.  Each step aggregates
map-side before it joins, and the joins can be split where one node has very
many neighbours.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.session import checkpoint_root

# Links that one task reads at the start of a round; few links need few tasks and few shuffle files.
LINKS_PER_TASK = 1_000_000


def _digest(links: DataFrame) -> tuple:
    row = links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("hi", "lo"))).first()
    return tuple(row)


def component_labels(links: DataFrame, one: str, other: str) -> DataFrame:
    """Each linked node with the smallest node of its component: columns ``node`` and ``label``.

    Nodes are of any ordered type.  Links with a NULL end, or from a node to
    itself, tell nothing and are passed over; repeated links count once.
    """
    checkpoint_root(links.sparkSession)
    edges = (
        links.where(F.col(one) != F.col(other))
        .select(F.greatest(one, other).alias("hi"), F.least(one, other).alias("lo"))
        .distinct()
        .checkpoint()
    )
    before, now = None, _digest(edges)
    while now != before:
        edges = edges.coalesce(1 + now[0] // LINKS_PER_TASK)
        both = edges.select(F.col("hi").alias("u"), F.col("lo").alias("v")).unionAll(
            edges.select(F.col("lo").alias("u"), F.col("hi").alias("v"))
        )
        nearest = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = both.where("v > u").join(nearest, "u").select(F.col("v").alias("hi"), F.col("m").alias("lo")).distinct()
        roots = large.groupBy("hi").agg(F.min("lo").alias("m"))
        moved = large.join(roots, "hi").where("lo != m").select(F.col("lo").alias("hi"), F.col("m").alias("lo"))
        edges = moved.unionAll(roots.select("hi", F.col("m").alias("lo"))).distinct().checkpoint()
        before, now = now, _digest(edges)
    return edges.select(F.col("hi").alias("node"), F.col("lo").alias("label")).unionAll(
        edges.select(F.col("lo").alias("node"), F.col("lo").alias("label")).distinct()
    )


def group_components(pairs: DataFrame, node: str, group: str) -> DataFrame:
    """Label every node with the smallest node reachable through shared groups.

    Each group links its nodes to the smallest of them, so a group of any size
    adds no more links than it has nodes.  Returns ``node`` and ``label``.
    """
    members = pairs.select(node, group).where(F.col(node).isNotNull())
    first = members.groupBy(group).agg(F.min(node).alias("__first"))
    linked = component_labels(members.join(first, group), node, "__first").withColumnRenamed("node", node)
    return (
        members.select(node).distinct().join(linked, node, "left")
        .select(node, F.coalesce("label", node).alias("label"))
    )
