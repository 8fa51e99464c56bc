"""Operators that judge, group or search documents, against direct versions of what they find."""

from __future__ import annotations

import math
import random
from collections import defaultdict
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F
from starmart.llm.language import UNKNOWN, fit_languages, identify_languages
from starmart.llm.near_duplicates import key_links, near_duplicate_groups, shared_sketches
from starmart.llm.neighbours import nearest_neighbours
from starmart.llm.personal_data import find_personal_data, masked_text
from starmart.llm.quality import fit_quality, score_quality

SYLLABLES = {"aa": "the ing ion er th an re on".split(), "bb": "sch ung ein ich keit ver ge".split()}


def words(choose: random.Random, kind: str, count: int) -> str:
    return " ".join("".join(choose.choices(SYLLABLES[kind], k=choose.randint(1, 3))) for _ in range(count))


def groups_by_comparing_all(docs: list[tuple], size: int, percent: int) -> dict:
    sets, root = {}, {}
    for key, text in docs:
        split = (text or "").encode().lower().split()
        run = min(size, len(split))
        sets[key], root[key] = {tuple(split[i:i + run]) for i in range(len(split) - run + 1)} if split else set(), key
    keys = sorted(k for k in sets if sets[k])
    changed = True
    links = [(a, b) for i, a in enumerate(keys) for b in keys[i + 1:] if 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    while changed:
        changed = False
        for a, b in links:
            low = min(root[a], root[b])
            changed |= root[a] != low or root[b] != low
            root[a] = root[b] = low
    return {k: (len(sets[k]), root[k]) for k in sets}


@pytest.mark.parametrize(("size", "percent"), [(4, 85), (5, 80)])
def test_near_duplicates_equal_comparing_all_pairs(spark, size, percent):
    choose, docs = random.Random(size), []
    for length in (5, 8, 10, 12, 16, 20, 30, 50, 80, 150, 400):
        base = [choose.choice("abcdefghijklmnopqrstuvwxyz") for _ in range(length)]
        for _ in range(25):
            copy = base.copy()
            for _ in range(choose.choice([0, 0, 1, 1, 2, 3])):
                at = choose.randrange(len(copy))
                copy[at:at + choose.randint(0, 1)] = [f"z{choose.randrange(50)}"] * choose.randint(0, 1)
            docs.append((len(docs), " ".join(copy)))
    docs += [(9000, None), (9001, ""), (9002, " \n"), (9003, "A b"), (9004, "a  B"), (9005, "c d"), (9006, "c d")]
    found = near_duplicate_groups(spark.createDataFrame(docs, "doc_id bigint, text string"), size, percent).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == groups_by_comparing_all(docs, size, percent)


def test_near_duplicates_odd_rows(odd_docs, no_docs):
    found = near_duplicate_groups(odd_docs)
    assert found.count() == odd_docs.count() and found.columns == ["doc_id", "n_shingles", "component_id"]
    assert near_duplicate_groups(no_docs).count() == 0


def test_texts_that_share_a_key_are_compared_as_they_are(spark):
    # Made-up texts; keys 0 to 19 each stand for two texts, which have a near copy under keys of their own.
    choose = random.Random(12)
    texts = [words(choose, "aa", 60) for _ in range(40)]
    docs = [(i % 20, t) for i, t in enumerate(texts)] + [(100 + i, f"{t} end") for i, t in enumerate(texts)]
    found = {r.doc_id: r.component_id for r in near_duplicate_groups(spark.createDataFrame(docs, "doc_id bigint, text string")).collect()}
    assert all(found[100 + i] == i % 20 for i in range(40))


def test_large_families_are_compared_in_tiles(spark, monkeypatch):
    from starmart.llm import near_duplicates

    monkeypatch.setattr(near_duplicates, "TILE_SHINGLES", 2000)
    choose, docs = random.Random(1), []
    base = [str(n) for n in range(120)]
    for i in range(120):
        copy = base.copy()
        for _ in range(choose.randint(0, 6)):
            copy[choose.randrange(120)] = f"z{choose.randrange(500)}"
        docs.append((i, " ".join(copy)))
    found = near_duplicate_groups(spark.createDataFrame(docs, "doc_id bigint, text string")).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == groups_by_comparing_all(docs, 5, 80)


def test_a_common_passage_does_not_join_families(spark, monkeypatch):
    from starmart.llm import near_duplicates

    # Made-up short texts around one passage; each has one near copy.
    families, tiled = [], near_duplicates._tiled
    monkeypatch.setattr(near_duplicates, "TILE_SHINGLES", 2000)
    monkeypatch.setattr(near_duplicates, "_tiled", lambda members: families.append(members) or tiled(members))
    choose, docs = random.Random(21), []
    for i in range(100):
        text = f"{words(choose, 'aa', 15)} all rights are reserved by the owner {words(choose, 'bb', 15)}"
        docs += [(2 * i, text), (2 * i + 1, f"{text} end")]
    found = near_duplicate_groups(spark.createDataFrame(docs, "doc_id bigint, text string")).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == groups_by_comparing_all(docs, 5, 80)
    assert {r["count"] for r in families[0].groupBy("family").count().collect()} == {2}


def test_sketches_are_moved_once_for_each_node(spark):
    rows = [(1, 9, [10, 20, 30], b"a"), (2, 9, [10, 20], b"b"), (3, 9, [20, 40], b"c"), (3, 9, [], b"c"), (4, 9, [50], b"d")]
    signed = spark.createDataFrame(rows, "node bigint, size bigint, keys array<bigint>, sketch binary")
    assert sorted(map(tuple, key_links(signed).collect())) == [(2, 1), (3, 1)]

    sketches = shared_sketches(signed.where(F.size("keys") > 0))
    assert sorted((r.node, r.key, bytes(r.sketch)) for r in sketches.collect()) == [
        (1, 10, b"a"), (1, 20, b"a"), (2, 10, b"b"), (2, 20, b"b"), (3, 20, b"c")]
    # Keys become rows only after a node's list of keys has met its sketch.
    plan = sketches._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Generate explode") < plan.index("Join Inner")


def test_languages_are_told_apart(spark, odd_docs, no_docs, pieces_model):
    choose = random.Random(2)
    rows = [(i, words(choose, kind, choose.randint(2, 60)), kind) for i, kind in enumerate(["aa", "bb"] * 150)]
    docs = spark.createDataFrame(rows + [(900, None, "aa"), (901, "text", None)], "doc_id bigint, text string, lang string")
    model = fit_languages(docs.where("doc_id < 200 or doc_id >= 900"), pieces_model)
    assert model.languages == ["aa", "bb"]
    held = identify_languages(docs.where("doc_id >= 200 and doc_id < 900"), model).collect()
    assert sum(r.lang_pred == r.lang for r in held) >= 0.97 * len(held)
    assert all(0.5 <= r.score <= 1 for r in held)
    odd = identify_languages(odd_docs, model)
    assert {(r.lang_pred == UNKNOWN) == (not any(c.isalpha() for c in r.text or "")) for r in odd.collect()} == {True}
    nothing = fit_languages(docs.limit(0), pieces_model)
    assert {tuple(r) for r in identify_languages(odd_docs, nothing).select("lang_pred", "score").collect()} == {(UNKNOWN, 0.0)}
    assert identify_languages(no_docs, model).count() == 0


def test_rare_languages_are_learned(spark, pieces_model):
    choose = random.Random(10)
    rows = [(i, words(choose, "bb" if i % 500 == 7 else "aa", 20), "bb" if i % 500 == 7 else "aa") for i in range(2000)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    model = fit_languages(docs, pieces_model, sample_rows=40)
    assert model.languages == ["aa", "bb"]
    assert {r.lang_pred for r in identify_languages(docs.where("lang = 'bb'"), model).collect()} == {"bb"}


def test_probability_sums_over_all_segmentations(pieces_model, spark):
    docs = spark.createDataFrame([(1, "the then other", "aa"), (2, "ein kein", "bb")], "doc_id bigint, text string, lang string")
    model = fit_languages(docs, pieces_model)
    for word in ("then", "donaudampfschifffahrtsgesellschaft" * 30):
        (_, found), = model.lattices([word])
        ways = [Fraction(1)]  # exact, whatever the length
        for end in range(found.shape[1]):
            ways.append(sum(Fraction(float(model.chances[found[0, end, n], 0])) * ways[end - n] for n in range(min(end + 1, found.shape[2]))))
        exact = math.log(ways[-1].numerator) - math.log(ways[-1].denominator)
        assert model.forward(model.chances, found)[0, -1, 0] == pytest.approx(exact)


def test_only_letters_make_a_language(pieces_model, spark):
    docs = spark.createDataFrame([(1, "the then other", "aa"), (2, "ein kein", "bb"), (3, "½ ② Ⅷ 12 _", None), (4, "½the", None)],
                                 "doc_id bigint, text string, lang string")
    found = identify_languages(docs, fit_languages(docs, pieces_model)).where("lang is null").collect()
    assert {r.doc_id: r.lang_pred for r in found} == {3: UNKNOWN, 4: "aa"}


def test_quality_on_held_out_documents(spark, odd_docs, no_docs):
    choose = random.Random(3)
    rows = [(i, words(choose, "aa", 40) if i % 2 else words(choose, "aa", 40).upper().replace(" ", "!! "), i % 2) for i in range(300)]
    docs = spark.createDataFrame(rows + [(900, None, 1), (901, "x", None)], "doc_id bigint, text string, quality int")
    model = fit_quality(docs.where("doc_id < 200 or doc_id >= 900"))
    held = score_quality(docs.where("doc_id >= 200 and doc_id < 900"), model).collect()
    assert sum((r.score >= 0.5) == r.quality for r in held) >= 0.97 * len(held)
    assert all(0 <= r.score <= 1 for r in score_quality(odd_docs, model).collect())
    assert score_quality(no_docs, fit_quality(docs.limit(0))).count() == 0


def test_personal_data_spans(spark, odd_docs, no_docs):
    # Made-up addresses and numbers, some of them broken on purpose.
    text = "mail a.b@c-d.org_e@f.gh, ip 10.0.0.255.1 or 1.2.3.256; card 4111 1111 1111 1111 not 4111 1111 1111 1112; +1 (234) 567-8901, GB82 WEST 1234 5698 7654 32"
    docs = spark.createDataFrame([(1, text), (2, None), (3, "@ + 1.1.1")], "doc_id bigint, text string")
    found = {r.doc_id: [(s.kind, text[s.start:s.end], round(s.score, 1)) for s in r.spans] for r in find_personal_data(docs).collect()}
    assert found[1] == [
        ("email", "a.b@c-d.org", 0.8), ("email", "_e@f.gh", 0.8), ("ip", "10.0.0.255", 0.7), ("card", "4111 1111 1111 1111", 0.9),
        ("phone", "+1 (234) 567-8901", 0.8 if "call" in text else 0.6), ("iban", "GB82 WEST 1234 5698 7654 32", 0.8)]
    assert found[2] == found[3] == []
    masked = {r.doc_id: r.text for r in docs.withColumn("text", masked_text("text")).collect()}
    assert masked[1].startswith("mail [email][email], ip [ip].1 or 1.2.3.256; card [card] not 4111") and masked[2] is None
    assert find_personal_data(odd_docs).count() == odd_docs.count() and find_personal_data(no_docs).count() == 0


def test_neighbours_recall_and_odd_vectors(spark):
    points = np.random.default_rng(6).normal(size=(1500, 16)).astype("f4")
    rows = [(i, p.tolist()) for i, p in enumerate(points)]
    odd = [(5000, None), (5100, [0.0] * 16), (5200, [float("nan")] * 16), (5300, [None] + [1.0] * 15), (5400, [1.0] * 3), (5500, [])]
    vectors = spark.createDataFrame(rows + odd, "vec_id bigint, embedding array<float>").repartition(4)
    found = defaultdict(list)
    for r in nearest_neighbours(vectors, F.col("vec_id") % 100 == 0).orderBy("query_id", "rank").collect():
        found[r.query_id].append((r.score, r.vec_id))
    assert sorted(found) == list(range(0, 1500, 100))
    met = 0
    for query, near in found.items():
        distances = np.sqrt(((points.astype("f8") - points[query].astype("f8")) ** 2).sum(1))
        assert near == sorted(near) and len(near) == 10
        assert all(score == pytest.approx(distances[i], abs=1e-12) for score, i in near)
        met += len({i for _, i in near} & {i for i in np.argsort(distances) if i != query and i in set(np.argsort(distances)[:11])})
    assert met >= 0.9 * 150
    assert nearest_neighbours(vectors.where("vec_id >= 5000 and vec_id < 5400"), F.lit(True)).count() == 0


def test_vectors_far_from_the_bulk_get_all_their_neighbours(spark):
    points = np.random.default_rng(9).normal(size=(1000, 16))
    points[:3] *= 1000
    vectors = spark.createDataFrame([(i, p.tolist()) for i, p in enumerate(points)], "vec_id bigint, embedding array<double>").repartition(4)
    found = defaultdict(list)
    for r in nearest_neighbours(vectors, F.col("vec_id") < 5).orderBy("query_id", "rank").collect():
        found[r.query_id].append(r.vec_id)
    assert {query: len(near) for query, near in found.items()} == dict.fromkeys(range(5), 10)
    for query in range(3):
        assert found[query] == np.argsort(np.linalg.norm(points - points[query], axis=1))[1:11].tolist()


def test_repeated_vectors_take_one_place(spark):
    points = np.random.default_rng(10).normal(size=(60, 8))
    rows = [(i, p.tolist()) for i, p in enumerate(points)] + [(1, points[1].tolist())] * 12 + [(0, points[0].tolist())]
    found = nearest_neighbours(spark.createDataFrame(rows, "vec_id bigint, embedding array<double>"), F.col("vec_id") == 0).orderBy("rank").collect()
    distances = np.linalg.norm(points - points[0], axis=1)
    assert len({r.vec_id for r in found}) == len(found) == 10
    assert [r.score for r in found] == pytest.approx([distances[r.vec_id] for r in found])
