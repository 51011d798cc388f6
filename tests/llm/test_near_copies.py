"""Near copies against exact similarities of small made-up texts."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from parity.llm import near_copies as near
from parity.llm import text as t
from parity.llm.components import components


def weights(text):
    w = text.split()
    return Counter(tuple(w[i:i + 5]) for i in range(len(w) - 4)) if len(w) >= 5 else Counter({tuple(w): 1})


def similarity(a, b):
    a, b = weights(a), weights(b)
    return sum((a & b).values()) / sum((a | b).values())


def test_signatures_estimate_weighted_similarity():
    rng = np.random.default_rng(1)
    pool = rng.integers(1, 2**63, 900).astype(np.uint64)
    sets = [pool[:600], pool[300:], pool[:3], pool[1:4]]
    columns, text = np.concatenate(sets), np.repeat(np.arange(4), [len(s) for s in sets])
    got = near.signatures(columns, text, 4)
    assert np.isfinite(got).all()
    assert abs((got[0] == got[1]).mean() - 1 / 3) < 0.12
    assert abs((got[2] == got[3]).mean() - 1 / 2) < 0.15


def test_classes(spark):
    rng = random.Random(2)
    words = [a + b for a in "abcdefghij" for b in "klmnopqrst"]
    docs, base = [], [" ".join(rng.choices(words, k=rng.choice([60, 200, 2000]))) for _ in range(12)]
    for text in base:
        for _ in range(rng.randint(1, 9)):
            w = text.split()
            for _ in range(rng.choice([0, 0, len(w) // 80])):
                w[rng.randrange(len(w))] = "changed"
            docs.append(" ".join(w))
    rng.shuffle(docs)
    rows = [(i, x, "clash") for i, x in enumerate(docs)] + [(900, None, ""), (901, "", None), (902, "two words", ""), (903, "two words", ""),
                                                           (904, "words two", ""), (None, docs[0], ""), (None, "alone " * 7, ""), (905, "twice here", ""), (905, "twice here", "")]
    frame = spark.createDataFrame(rows, "doc_id long, text string, class_id string").repartition(4)
    got = near.near_copy_classes(frame).collect()
    by_class = defaultdict(set)
    for r in got:
        by_class[r.class_id].add((r.doc.doc_id, r.doc.text or ""))
    parent = {(i, x or ""): (i, x or "") for i, x, _ in rows}

    def top(a):
        return a if parent[a] == a else top(parent[a])

    keys = list(parent)
    for i, a in enumerate(keys):
        for b in keys[:i]:
            if similarity(a[1], b[1]) >= 0.8:
                parent[top(a)] = top(b)
    want = defaultdict(set)
    for a in keys:
        want[top(a)].add(a)
    assert sorted(map(sorted_key, by_class.values())) == sorted(map(sorted_key, want.values()))
    assert all(k == min((i for i, _ in v if i is not None), default=None) for k, v in by_class.items())
    kept = near.drop_near_copies(frame)
    assert kept.columns == frame.columns and kept.count() == len(want)
    assert near.near_copy_classes(frame.where("false")).count() == 0


def sorted_key(rows):
    return sorted((str(i), x) for i, x in rows)


def test_components(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, 200), (300, 200), (400, 400)]
    got = {r.node: r.component for r in components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(1, 41)} | {200: 100, 300: 100}


def test_similarity_at_the_limit_is_exact(spark):
    def edited(i, changed):  # 104 made-up words are 100 runs; a changed first part takes as many runs as it has words
        return " ".join(f"new{i}x{k}" if k < changed else f"w{i}x{k}" for k in range(104))

    rows = []
    for i in range(150):  # 89 of 111 runs in common: 0.802; 88 of 112: 0.786
        rows += [(4 * i, edited(i, 0)), (4 * i + 1, edited(i, 11)), (4 * i + 2, edited(i + 1000, 0)), (4 * i + 3, edited(i + 1000, 12))]
    got = {r.doc.doc_id: r.class_id for r in near.near_copy_classes(spark.createDataFrame(rows, "doc_id long, text string").repartition(3)).collect()}
    assert got == {i: i - (i % 4 == 1) for i in range(600)}


def test_only_equal_texts_stand_for_each_other():
    places = np.zeros(4, near.PLACE)  # one band; the third text is like the first two, not equal
    places["rank"], places["row"], places["text"] = range(4), range(10, 14), [7, 7, 8, 9]
    places["seen"][3] = 1
    edges, rest = near._join_equal(places)
    assert edges.tolist() == [(1, 11, 0, 10)] and sorted(rest["text"]) == [7, 8, 9]


@pytest.mark.parametrize("block", [1024, 70])
def test_a_large_group_near_the_limit(spark, monkeypatch, block):
    """Made-up texts that all share a passage; most pairs lie near the limit, so a text may be linked through others only."""
    rng = random.Random(8)
    shared = [f"s{i}" for i in range(120)]
    rows = []
    for i in range(300):
        w = list(shared)
        for _ in range(rng.choice([1, 2, 3, 4])):
            w[rng.randrange(len(w))] = f"n{i}"
        rows.append((i, " ".join(w)))
    monkeypatch.setattr(near, "BLOCK_TEXTS", block)
    got = {r.doc.doc_id: r.class_id for r in near.near_copy_classes(spark.createDataFrame(rows, "doc_id long, text string").repartition(3)).collect()}
    parent = list(range(300))

    def top(i):
        return i if parent[i] == i else top(parent[i])

    for i in range(300):
        for j in range(i):
            if similarity(rows[i][1], rows[j][1]) >= 0.8:
                low, high = sorted((top(i), top(j)))
                parent[high] = low
    assert got == {i: top(i) for i in range(300)}
