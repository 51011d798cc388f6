"""The context tree against a plain recursive one, and word scores against direct counts."""

import math
import random
from collections import Counter

import numpy as np
import pytest

from parity.llm import context_tree as ct


def kt(a, b):
    return math.lgamma(a + .5) + math.lgamma(b + .5) - math.lgamma(a + b + 1) - math.log(math.pi)


class Plain:
    """One decision's tree by the textbook recursion, all contexts kept."""

    def __init__(self, seen, depth=0):
        self.a, self.b = sum(not bit for _, bit in seen), sum(bit for _, bit in seen)
        self.parts, self.weighted, self.own = {}, kt(self.a, self.b), 1.0
        if depth < ct.DEPTH:
            for c in {context[-1 - depth] for context, _ in seen}:
                self.parts[c] = Plain([s for s in seen if s[0][-1 - depth] == c], depth + 1)
            self.weighted = np.logaddexp(kt(self.a, self.b), sum(p.weighted for p in self.parts.values())) - math.log(2)
            self.own = math.exp(kt(self.a, self.b) - math.log(2) - self.weighted)

    def one(self, context, depth=0):
        estimate = (self.b + .5) / (self.a + self.b + 1)
        if depth == ct.DEPTH:
            return estimate
        part = self.parts.get(context[-1 - depth])
        return self.own * estimate + (1 - self.own) * (part.one(context, depth + 1) if part else .5)


@pytest.fixture(scope="module")
def docs():
    rng = random.Random(6)
    words = ["Abra", "cad", "é", "abra|", "x", "THE", "the"]
    rows = [(i, rng.choice([" ", "\n"]).join(rng.choices(words, k=rng.randint(0, 25))), i % 4 == 1) for i in range(40)]
    return rows + [(50, None, False), (51, "", True), (None, "unseen the", True), (52, "the the", True), (52, "the the", True)]


@pytest.mark.parametrize("resolution", [ct.RESOLUTION, 6])
def test_scores(spark, docs, monkeypatch, resolution):
    monkeypatch.setattr(ct, "RESOLUTION", resolution)  # at 6 most words are rare and looked up by a shuffle
    frame = spark.createDataFrame(docs, "doc_id long, text string, held_out boolean").selectExpr("*", "'clash' AS score").repartition(3)
    got = ct.score_texts(frame).collect()
    tokens = [(i, (x or "").encode().lower().split() + [None], h) for i, x, h in docs]
    counts = Counter(w for _, words, h in tokens if not h for w in words)
    total = counts.total()
    want = sorted((str(i), h, len(w), sum(counts[x] > 0 for x in w), total, round(sum(math.log10((counts[x] + 1) / (total + len(counts) + 1)) for x in w), 6))
                  for i, w, h in tokens)
    assert sorted((str(r.doc_id), r.held_out, r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 6)) for r in got) == want
    assert all(r.score < 0 for r in got) and ct.score_texts(frame.where("false")).count() == 0
    alone = ct.score_texts(frame.where("held_out")).where("doc_id = 52").first()
    assert alone.score == pytest.approx(-8 * 8 * math.log10(2)) and alone.bits_per_byte == pytest.approx(8)


def test_tree_equals_recursion():
    rng = random.Random(8)
    edge = bytes([ct.EDGE_BYTE]) * ct.DEPTH
    text = edge + bytes(rng.choices(b"abc", k=300))
    runs = [text[i:i + ct.DEPTH + 1] for i in range(len(text) - ct.DEPTH)]
    nodes = Counter()
    for run in runs:
        for depth in range(ct.DEPTH + 1):
            for bit in range(8):
                context = int.from_bytes(b"\x01" + run[ct.DEPTH - depth:ct.DEPTH], "big")
                nodes[context << 8 | 1 << bit | run[-1] >> (8 - bit), run[-1] >> (7 - bit) & 1] += 1
    keys = sorted({k for k, _ in nodes})
    tree = ct.ContextTree(np.array([(k, nodes[k, 0], nodes[k, 1]) for k in keys], ct.NODE))
    asked = [*runs[:20], b"abcabz", b"zzzzza"]
    got = tree.log2(np.array([int.from_bytes(r, "big") for r in asked], np.uint64))
    for run, value in zip(asked, got):
        want = 0
        for bit in range(8):
            seen = [(r[:-1], r[-1] >> (7 - bit) & 1) for r in runs if r[-1] >> (8 - bit) == run[-1] >> (8 - bit)]
            one = Plain(seen).one(run[:-1]) if seen else .5
            want += math.log2(one if run[-1] >> (7 - bit) & 1 else 1 - one)
        assert value == pytest.approx(want, abs=1e-4)


@pytest.mark.parametrize("resolution", [ct.RUN_RESOLUTION, 50])
def test_contexts_seen_once_count(spark, monkeypatch, resolution):
    monkeypatch.setattr(ct, "RUN_RESOLUTION", resolution)  # at 50 most runs are looked up by a shuffle
    rng = random.Random(9)
    corpus = ["".join(rng.choices("abcd ", k=rng.randint(0, 30))) for _ in range(20)]
    texts = [*corpus, "abcabz", "zzz", "", "\0" * 9]
    frame = spark.createDataFrame([(i, x, i >= len(corpus)) for i, x in enumerate(texts)], "doc_id long, text string, held_out boolean").repartition(3)

    def runs(x):
        padded = bytes([ct.EDGE_BYTE]) * ct.DEPTH + x.encode() + bytes([ct.EDGE_BYTE])
        return [padded[i:i + ct.DEPTH + 1] for i in range(len(x) + 1)]

    learnt, trees = [r for x in corpus for r in runs(x)], {}
    for r in ct.score_texts(frame).collect():
        want = 0
        for run in runs(texts[r.doc_id]):
            for bit in range(8):
                decided = 1 << bit | run[-1] >> (8 - bit)
                if decided not in trees:
                    trees[decided] = Plain(seen) if (seen := [(s[:-1], s[-1] >> (7 - bit) & 1) for s in learnt if 1 << bit | s[-1] >> (8 - bit) == decided]) else None
                one = trees[decided].one(run[:-1]) if trees[decided] else .5
                want += math.log10(one if run[-1] >> (7 - bit) & 1 else 1 - one)
        assert r.score == pytest.approx(want, rel=1e-5)
