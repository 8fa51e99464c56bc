"""Connected components: chains, hubs and odd links."""

from __future__ import annotations

import random

from starmart.operators.components import component_labels, group_components


def labels(df, node="node") -> dict:
    rows = df.collect()
    assert len(rows) == len({r[node] for r in rows})
    return {r[node]: r["label"] for r in rows}


def test_long_chain_is_one_component(spark):
    ids = list(range(1000))
    random.Random(3).shuffle(ids)
    links = spark.createDataFrame(list(zip(ids, ids[1:])), "a int, b int")
    assert set(labels(component_labels(links, "a", "b")).values()) == {0}


def test_hub_cycle_and_links_that_tell_nothing(spark):
    links = [(5, n) for n in range(10, 200)] + [(300, 301), (301, 302), (302, 300), (300, 301), (7, 7), (None, 8)]
    found = labels(component_labels(spark.createDataFrame(links, "a int, b int"), "a", "b"))
    assert found == {n: 5 for n in [5, *range(10, 200)]} | {n: 300 for n in (300, 301, 302)}
    assert labels(component_labels(spark.createDataFrame([], "a int, b int"), "a", "b")) == {}


def test_groups_keep_nodes_without_partners(spark):
    pairs = [(1, "a"), (2, "a"), (2, "b"), (3, "b"), (9, "c"), (None, "a")]
    found = labels(group_components(spark.createDataFrame(pairs, "id int, g string"), "id", "g"), "id")
    assert found == {1: 1, 2: 1, 3: 1, 9: 9}
