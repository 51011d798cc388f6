"""Scores text quality by a logistic regression on hashed word n-grams.

Words are runs of letters and digits, or of other signs; a text's features are its words and pairs
of neighbours, hashed to a fixed number of weights, with their share in the text. Weights
are learnt by follow-the-regularised-leader steps, which leave most at zero. A score is the sparse dot
product, taken inside the scan.

Defined results: a null or empty text scores as the bias alone; without labels every score is 0.5;
repeated rows get equal results; other columns are ignored.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from parity.llm import labelled, text as t

SLOTS_BITS = 20
LABELLED_ROWS = 6000
EPOCHS, RATE, SMOOTH, L1, L2 = 4, 0.5, 1.0, 0.02, 0.1
SCALE = 20.0
_REPEAT = np.uint64(0x5851F42D4C957F2D)


def features(piece: t.Piece) -> tuple[np.ndarray, np.ndarray]:
    """Weight slots of every word and pair of words, text by text, and where each text begins."""
    piece.find_words(t.WORD_CLASSES)
    words = piece.word_hashes()
    at, _ = piece.windows(2)
    pair = np.where(words[at] == words[at + 1], _REPEAT, t.run_hashes(words, 2)[at]) if len(at) else words[:0]
    out = np.zeros(2 * len(words), np.uint64)  # a text's last word has no pair and counts twice
    out[0::2] = out[1::2] = words
    out[1::2][at] = pair
    return (t.mix(out) >> np.uint64(64 - SLOTS_BITS)).astype(np.int64), piece.first * 2


def _sigmoid(x):
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def train(batch: pa.RecordBatch) -> np.ndarray:
    """Weights, the last being the bias, by FTRL-proximal steps over ``text, label``."""
    rows = []
    for piece in t.pieces(iter([batch])):
        slots, first = features(piece)
        for low, high, label in zip(first, first[1:], piece.column("label")):
            slot, count = np.unique(slots[low:high], return_counts=True)
            rows.append((np.append(slot, 1 << SLOTS_BITS), np.append(SCALE * count / max(1, high - low), 1.0), label))
    z, squares = np.zeros((1 << SLOTS_BITS) + 1), np.zeros((1 << SLOTS_BITS) + 1)

    def weights(slot):
        own = z[slot]
        return np.where(np.abs(own) <= L1, 0, (np.sign(own) * L1 - own) / ((SMOOTH + np.sqrt(squares[slot])) / RATE + L2))

    rng = np.random.default_rng(1)
    for _ in range(EPOCHS):
        for i in rng.permutation(len(rows)):
            slot, value, label = rows[i]
            w = weights(slot)
            gradient = (_sigmoid(w @ value) - label) * value
            more = squares[slot] + gradient**2
            z[slot] += gradient - (np.sqrt(more) - np.sqrt(squares[slot])) / RATE * w
            squares[slot] = more
    return weights(slice(None)).astype(np.float32)


def score(docs: DataFrame, weights: np.ndarray) -> DataFrame:
    """``doc_id, score`` of every row: how likely label 1 is."""
    shared = docs.sparkSession.sparkContext.broadcast(weights)

    def scored(batches):
        weights = shared.value
        for piece in t.pieces(batches):
            slots, first = features(piece)
            sums = np.concatenate([[0.0], np.cumsum(weights[slots], dtype=float)])
            total = (sums[first[1:]] - sums[first[:-1]]) * SCALE / np.maximum(1, np.diff(first))
            yield pa.RecordBatch.from_arrays([piece.batch.column("doc_id").cast(pa.int64()), pa.array(_sigmoid(total + weights[-1]))], ["doc_id", "score"])

    return t.texts(docs).mapInArrow(scored, "doc_id long, score double")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The quality score of every document; one in five is held out from learning."""
    docs = t.load(spark, folder, "documents")
    labels = t.load(spark, folder, "labels").where(t.remainder("doc_id", 5) != 0)
    scores = score(docs, train(labelled.sample(docs, labels, "quality", LABELLED_ROWS)))
    return scores.select("doc_id", (t.remainder("doc_id", 5) == 0).alias("held_out"), "score", (scores.score >= 0.3).cast("int").alias("predicted"))
