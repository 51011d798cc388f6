"""Benchmark items planted in made-up documents with known edits."""

import random

import numpy as np

from parity.llm import decontaminate as d


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_closest_part():
    rng = np.random.default_rng(1)
    for _ in range(60):
        item, words = rng.integers(0, 4, rng.integers(1, 6)), rng.integers(0, 4, rng.integers(0, 9))
        edits, start, end = d.closest(item, words)
        parts = [distance(item, words[a:b]) for a in range(len(words) + 1) for b in range(a, len(words) + 1)]
        assert edits == min(parts) == distance(item, words[start:end])


def test_finds_edited_items(spark):
    rng = random.Random(5)
    words = ["".join(rng.choices("abcdefg", k=rng.randint(1, 4))) for _ in range(400)]
    items = [" ".join(rng.choices(words, k=k)) for k in (4, 9, 12, 20, 31, 40, 47, 60, 90)]
    rows, planted = [], set()
    for i in range(270):
        item = i % 9
        part, before, after = items[item].split(), rng.choices(words, k=rng.randint(0, 300)), rng.choices(words, k=rng.randint(0, 50))
        edits = rng.randint(0, int(0.15 * len(part)))
        for _ in range(edits):
            at = rng.randrange(len(part))
            part[at:at + 1] = rng.choice([[], ["new"], [part[at], "new"]])
        rows.append((i, " ".join([*before, *(w.upper() + "," for w in part), *after]), 1))
        planted.add((i, item))
    rows += [(1000 + i, " ".join(rng.choices(words, k=200)), 1) for i in range(200)] + [(2000, None, 1), (2001, "", 1), (None, items[5], 1), (None, None, 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, item_id long")
    bench = spark.createDataFrame([*enumerate(items), (50, None), (51, " .. "), (None, None)], "item_id long, text string")
    got = d.benchmark_matches(docs, bench).collect()
    found = {(r.doc_id, r.item_id) for r in got}
    assert len(found & planted) >= 0.97 * len(planted)
    assert (None, 5) in found and not any(i is not None and i >= 1000 for i, _ in found)
    for r in got:
        assert r.edits <= 0.2 * len(items[r.item_id].split())
    clean = d.drop_contaminated(docs, bench)
    assert clean.columns == docs.columns and clean.count() == len(rows) - len({(r.doc_id, r.row) for r in got})
    assert d.benchmark_matches(docs, bench.where("false")).count() == 0 == d.benchmark_matches(docs.where("false"), bench).count()
