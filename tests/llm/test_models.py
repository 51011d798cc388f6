"""Trained classifiers: held-out accuracy, odd rows, and gradients."""

import numpy as np
import pytest

from parity.llm import labelled, quality_model, toxicity
from parity.llm import text as t


def agreement(rows, labels, label):
    """Balanced accuracy on held-out rows."""
    truth = {r.doc_id: r[label] for r in labels.collect() if r.doc_id is not None}
    hits = {0: [], 1: []}
    for r in rows:
        if r.held_out and truth.get(r.doc_id) in hits:
            hits[truth[r.doc_id]].append(r.predicted == truth[r.doc_id])
    return sum(sum(h) / len(h) for h in hits.values()) / 2


@pytest.fixture(scope="module")
def odd(spark):
    rows = [(1, None, 5.0), (None, "", None), (2, " \n", 1.0), (2, "word " * 30000, 1.0), (3, "x", None), (3, "x", None)]
    return spark.createDataFrame(rows, "doc_id long, text string, score double")


def test_quality(spark, sf01, odd):
    got = quality_model.document_quality(spark, sf01).collect()
    assert len(got) == t.load(spark, sf01, "documents").count()
    assert agreement(got, t.load(spark, sf01, "labels"), "quality") > 0.93
    none = t.load(spark, sf01, "labels").where("false")
    weights = quality_model.train(labelled.sample(odd, none, "quality", 10))
    assert [r.score for r in quality_model.score(odd, weights).collect()] == [0.5] * 6
    assert quality_model.score(odd.where("false"), weights).count() == 0


def test_toxicity(spark, sf01, odd):
    got = toxicity.document_toxicity(spark, sf01).collect()
    assert len(got) == t.load(spark, sf01, "documents").count()
    assert agreement(got, t.load(spark, sf01, "labels"), "toxic") > 0.92
    for network in (None, toxicity.Network()):
        scores = [r.score for r in toxicity.score(odd, network).collect()]
        assert len(scores) == 6 and all(0 <= s <= 1 for s in scores)
        assert toxicity.score(odd.where("false"), network).count() == 0
    assert toxicity.train(labelled.sample(odd, t.load(spark, sf01, "labels").where("false"), "toxic", 10)) is None


def test_network_gradients():
    rng = np.random.default_rng(3)
    network = toxicity.Network(4)
    network.w = {k: v.astype(float) for k, v in network.w.items()}
    numbers, there = rng.integers(0, 40, (6, 5, 3)), (np.arange(6)[:, None] < rng.integers(1, 7, 5)).astype(float)
    labels = np.array([0, 1, 1, 0, 1.0])
    _, grown = network.gradients(numbers, there, labels)
    for name, weights in network.w.items():
        for i in rng.choice(min(weights.size, 300), 4):
            before, losses = weights.flat[i], []
            for step in (1e-5, -1e-5):
                weights.flat[i] = before + step
                losses.append(network.gradients(numbers, there, labels)[0])
            weights.flat[i] = before
            assert grown[name].flat[i] == pytest.approx((losses[0] - losses[1]) / 2e-5, abs=1e-6), name


def test_windows_cover_all_words():
    import pyarrow as pa

    texts = ["", "a", *(" ".join(f"w{i}" for i in range(n)) for n in (31, 32, 33, 56, 57, 200))]
    (piece,) = t.pieces(iter([pa.RecordBatch.from_pydict({"text": texts})]))
    _, windows, text = toxicity.inputs(piece)
    assert set(windows[windows >= 0]) == set(range(piece.first[-1])) and set(text) == set(range(len(texts)))
