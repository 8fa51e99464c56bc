"""Filter audits, resampling and near copies of vectors, against direct versions of what they return."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter
from itertools import permutations
from zlib import crc32

import numpy as np
import pytest

from starmart.llm.filter_audit import audit_filters
from starmart.llm.resampling import WordScanner, draw_like_target, run_checksums
from starmart.llm.vector_copies import SLICE, near_copies
from tests.llm.conftest import ODD_TEXTS


# ------------------------------------------------------------- filter audit


def fails(text: str, first: bool) -> set[str]:
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    found = {"A": len(words) < 100, "B": 100 * len(set(words)) < 80 * len(words), "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text),
             "D": bool(re.search(r"[#$%&*|]", text)), "E": not first}
    return {name for name, failed in found.items() if failed}


def audited(docs: list[tuple], labels: dict[int, tuple]) -> dict:
    first = {}
    for key, text, _ in sorted(docs):
        first.setdefault(text or "", key)
    judged = [(part or "", fails(text or "", first[text or ""] == key), *labels.get(key, (0, 0))) for key, text, part in docs]
    out, total = {}, Counter()
    for part in {row[0] for row in judged}:
        rows = [row for row in judged if row[0] == part]
        for order in permutations("ABCDE"):
            left = rows
            for step, name in enumerate(order, 1):
                removed, left = [r for r in left if name in r[1]], [r for r in left if name not in r[1]]
                total[part, name] += len(removed)
                out[part, "".join(order), step] = [
                    len(left), len(removed), sum(name in r[1] for r in rows) - len(removed), sum(r[1] == {name} for r in rows),
                    sum(r[2] == 1 for r in removed), sum(r[3] == 1 for r in removed)]
    return {key: (*values, total[key[0], key[1][key[2] - 1]]) for key, values in out.items()}


def test_filter_audit_equals_following_every_order(spark):
    choose = random.Random(3)
    texts = [*ODD_TEXTS, *(" ".join(choose.choices(["Ab", "c", "DEF", "g#", "h", *map(str, range(300))], k=choose.randint(60, 200))) for _ in range(40))]
    docs = [(i, text, choose.choice(["x", "y", None])) for i, text in enumerate(texts + texts[::3])]
    labels = {i: (choose.choice([0, 1, None]), choose.choice([0, 1, None])) for i in range(0, len(docs), 2)}
    found = audit_filters(spark.createDataFrame([(*d, 1) for d in docs], "doc_id bigint, text string, lang string, removed int").repartition(3),
                          spark.createDataFrame([(i, *marks) for i, marks in labels.items()], "doc_id bigint, quality int, toxic int"))
    assert {tuple(r)[:3]: tuple(r)[3:] for r in found.collect()} == audited(docs, labels)


def test_filter_audit_odd_tables(spark, odd_docs, no_docs):
    labels = spark.createDataFrame([(1, 1, 0), (1, 0, 0), (None, 1, 1)], "doc_id bigint, quality int, toxic int")
    assert audit_filters(no_docs.selectExpr("doc_id", "text", "'x' lang"), labels).count() == 0
    docs = spark.createDataFrame([(1, "a", "x"), (1, "a", "x"), (None, "a", "x"), (2, "a", None)], "doc_id bigint, text string, lang string")
    rows = audit_filters(docs, labels, {"A": "n_words < 2"}, repeated="E").where("filter_order = 'EA'").collect()
    assert {(r.part, r.step): (r.kept, r.removed, r.redundant, r.good_lost) for r in rows} == {
        ("x", 1): (1, 0, 0, 0), ("x", 2): (0, 1, 0, 1), ("", 1): (0, 1, 0, 0), ("", 2): (0, 0, 1, 0)}


# --------------------------------------------------------------- resampling


def words_of(text: str | None) -> list[bytes]:
    folded = re.sub("[A-Z]+", lambda found: found[0].lower(), text or "")
    return [word.encode() for word in re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", folded)]


def runs_of(text: str | None, longest: int) -> list[int]:
    words = words_of(text)
    return [crc32(b" ".join(words[i:i + size])) for size in range(1, longest + 1) for i in range(max(0, len(words) - size + 1))]


def test_scanned_checksums_equal_hashing_every_run():
    scanner = WordScanner()
    for text in [*ODD_TEXTS, "w" * 100_000 + " b", *ODD_TEXTS]:
        assert run_checksums(*scanner.words(text), 3).tolist() == runs_of(text, 3)


@pytest.mark.parametrize("longest", [1, 2])
def test_draw_equals_direct_computation(spark, longest):
    choose, buckets = random.Random(5), 500
    texts = [*ODD_TEXTS, *(" ".join(choose.choices([f"W{i}" for i in range(60)], k=choose.randint(5, 60))) for _ in range(150))]
    target = ["w1 w2 w3", None, "w4, w5"]
    present, wanted = (Counter(c % buckets for t in side for c in runs_of(t, longest)) for side in (texts, target))
    all_present, all_wanted = (sum(c.values()) + buckets for c in (present, wanted))
    expected = {}
    for key, text in enumerate(texts):
        weight = sum(math.floor(1000 * math.log((wanted[c % buckets] + 1) * all_present / ((present[c % buckets] + 1) * all_wanted))) for c in runs_of(text, longest))
        drawn = int(hashlib.sha256(f"7:{key}".encode()).hexdigest()[:8], 16)
        expected[key] = [len(runs_of(text, longest)), weight, weight + math.floor(-1000 * math.log(-math.log((drawn + 0.5) / 4294967296))), None]
    allowed = sorted((k for k in expected if len(words_of(texts[k])) >= 20), key=lambda k: (-expected[k][2], k))
    for rank, key in enumerate(allowed[:30 * len(allowed) // 100], 1):
        expected[key][3] = rank
    docs = spark.createDataFrame([(i, t, "n", 0) for i, t in enumerate(texts)], "doc_id bigint, text string, score string, rank int").repartition(4)
    found = draw_like_target(docs, spark.createDataFrame([(t,) for t in target], "text string"), 30, longest, buckets, seed=7)
    assert {r[0]: list(r)[1:] for r in found.collect()} == expected


def test_draw_from_odd_tables(spark, no_docs):
    assert draw_like_target(no_docs, no_docs).count() == 0
    text = "one two " * 15
    docs = spark.createDataFrame([(1, text), (1, text), (None, text), (2, None)], "doc_id bigint, text string")
    rows = draw_like_target(docs, no_docs, percent=100).collect()
    assert sorted((r.doc_id or 0, r.n_features, r["rank"]) for r in rows if r["rank"]) == [(1, 59, 1), (1, 59, 2)]
    assert [r.score for r in rows if r.doc_id is None] == [None]


# -------------------------------------------------------------- near copies


def compared(rows: list[tuple], cosine: float) -> dict:
    links, root = Counter({r[0]: 0 for r in rows}), {r[0]: r[0] for r in rows}

    def top(key):
        while root[key] != key:
            key = root[key]
        return key

    for label in {r[2] for r in rows} - {None}:
        same = [(k, v) for k, v, other in rows if other == label and v and len(v) == 16 and all(x is not None and math.isfinite(x) for x in v) and any(v)]
        units = np.array([v for _, v in same], float)
        units /= np.linalg.norm(units, axis=1, keepdims=True)
        near = units @ units.T >= cosine
        for a, b in zip(*np.nonzero(near), strict=True):
            if a != b:
                links[same[a][0]] += 1
                one, other = top(same[a][0]), top(same[b][0])
                root[max(one, other)] = min(one, other)
    return {k: (links[k], top(k), k == top(k)) for k in links}


def test_near_copies_equal_comparing_all_pairs(spark):
    random = np.random.default_rng(4)
    rows = []
    for size in (1, 1, 1, 2, 3, 40, SLICE + 300):  # the last group needs several tiles
        centre = random.normal(size=16)
        rows += [(centre + random.normal(size=16) * 0.09).tolist() for _ in range(size)]
    chain = [[math.cos(i * 0.15), math.sin(i * 0.15)] + [0.0] * 14 for i in range(12)]
    rows += [*chain, rows[3], rows[3], [2 * x for x in rows[3]], [1e100 * x for x in rows[3]], *random.normal(size=(300, 16)).tolist()]
    rows = [(i, v, int(i % 50 == 0)) for i, v in enumerate(rows)]
    rows += [(9000 + i, v, 0) for i, v in enumerate(
        [None, [], [0.0] * 16, [None] + [1.0] * 15, [math.inf] + [1.0] * 15, [math.nan] * 16, [1.0] * 3, [1.0] * 3])]
    rows += [(9100, rows[3][1], None), (9101, rows[3][1], None)]
    found = near_copies(spark.createDataFrame([(*r, 0) for r in rows], "vec_id bigint, embedding array<double>, label int, n_links int").repartition(4))
    found, wanted = {r[0]: tuple(r)[1:] for r in found.collect()}, compared(rows, 0.98)
    assert {k: v[1:] for k, v in found.items()} == {k: v[1:] for k, v in wanted.items()}
    assert all(found[k][0] <= wanted[k][0] for k in wanted)  # a link may be missed, never made up
    assert sum(v[0] for v in found.values()) >= 0.9999 * sum(v[0] for v in wanted.values())


def test_near_copies_of_odd_tables(spark):
    schema = "vec_id bigint, embedding array<float>, label string"
    assert near_copies(spark.createDataFrame([], schema)).count() == 0
    assert [tuple(r) for r in near_copies(spark.createDataFrame([(5, None, "a")], schema)).collect()] == [(5, 0, 5, True)]
    same = spark.createDataFrame([(i, [1.0, 2.0], "a") for i in (4, 2, 2, None)], schema)
    assert sorted(tuple(r)[1:] for r in near_copies(same).where("vec_id is not null").collect()) == [(2, 2, False), (2, 2, True), (2, 2, True)]
