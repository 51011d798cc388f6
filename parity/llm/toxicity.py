"""Scores toxicity with a small bidirectional gated recurrent network, trained in numpy.

A word enters as the sum of a hashed vector of its letters in lower case and of vectors of its first
and last three bytes. Windows of ``WINDOW`` words that overlap cover the whole text; in each, two
recurrent layers read in both directions, attention pools their states, and a text scores as its
most toxic window. Labels are for whole texts, so after a first look at random windows training
goes on with those that the network itself finds worst.

Defined results: a text without letters or digits scores as one empty window; without labels of both
kinds every text scores 0; repeated rows get equal results; other columns are ignored.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from parity.llm import labelled, text as t

WINDOW, STEP = 32, 24
WORD_BITS, PART_BITS, INPUT, STATE = 15, 12, 8, 8
LABELLED_ROWS = 4000
EPOCHS, BATCH, RATE = 12, 256, 0.01
_LETTERS = np.where(t.WORD_CLASSES == 1, 1, 0).astype(np.uint8)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def _sigmoid(x):
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def inputs(piece: t.Piece) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Three vector numbers for each word; the words of each window, -1 past its end; each window's text."""
    piece.data = _LOWER[piece.data]
    piece.find_words(_LETTERS)
    start, end = piece.starts, piece.ends
    word = piece.word_hashes() >> np.uint64(64 - WORD_BITS)
    head = t.span_hashes(piece.data, start, np.minimum(end, start + 3)) >> np.uint64(64 - PART_BITS)
    tail = t.mix(t.span_hashes(piece.data, np.maximum(start, end - 3), end)) >> np.uint64(64 - PART_BITS)
    numbers = np.stack([word, head + np.uint64(1 << WORD_BITS), tail + np.uint64(1 << WORD_BITS)], 1).astype(np.int64)
    counts = piece.word_counts
    per_text = np.maximum(1, 1 + -(-(counts - WINDOW) // STEP))
    text = np.repeat(np.arange(len(counts)), per_text)
    within = np.arange(len(text)) - np.repeat(np.cumsum(per_text) - per_text, per_text)
    words = (piece.first[text] + within * STEP)[:, None] + np.arange(WINDOW)
    return numbers, np.where(words < piece.first[text + 1][:, None], words, -1), text


class Network:
    """Weights by name; ``forward`` and ``gradients`` for windows given by their words' vector numbers."""

    def __init__(self, seed: int = 1):
        rng = np.random.default_rng(seed)
        self.w = {"vectors": rng.normal(0, 0.1, ((1 << WORD_BITS) + (1 << PART_BITS), INPUT)), "out": rng.normal(0, 0.3, 2 * STATE),
                  "attend": rng.normal(0, 0.3, 2 * STATE), "bias": np.array([-1.0])}
        for way in "fb":
            self.w |= {f"in_{way}": rng.normal(0, 0.4, (INPUT, 3 * STATE)), f"gates_{way}": rng.normal(0, 0.3, (STATE, 2 * STATE)),
                       f"state_{way}": rng.normal(0, 0.3, (STATE, STATE)), f"bias_{way}": np.zeros(3 * STATE)}
        self.w = {k: v.astype(np.float32) for k, v in self.w.items()}

    def _read(self, x: np.ndarray, there: np.ndarray, way: str, keep: list | None) -> np.ndarray:
        """States after each word, for ``x`` of (words, windows, 3 * STATE)."""
        gates, state = self.w[f"gates_{way}"], self.w[f"state_{way}"]
        h = np.zeros((x.shape[1], STATE), x.dtype)
        out = np.empty((*x.shape[:2], STATE), x.dtype)
        for i in range(len(x)) if way == "f" else reversed(range(len(x))):
            zr = 1 / (1 + np.exp(-(x[i, :, :2 * STATE] + h @ gates)))
            z, r = zr[:, :STATE], zr[:, STATE:]
            new = np.tanh(x[i, :, 2 * STATE:] + (r * h) @ state)
            if keep is not None:
                keep.append((i, h, z, r, new))
            h = h + there[i, :, None] * z * (new - h)
            out[i] = h
        return out

    def _pool(self, states: np.ndarray, there: np.ndarray):
        weight = np.exp(np.clip(states @ self.w["attend"], -30, 30)) * there
        weight /= np.maximum(weight.sum(0), 1e-9)
        pooled = np.einsum("tb,tbh->bh", weight, states)
        return weight, pooled, pooled @ self.w["out"] + self.w["bias"][0]

    def score(self, numbers: np.ndarray, windows: np.ndarray) -> np.ndarray:
        """The logit of each window."""
        there = (windows.T >= 0).astype(np.float32)
        if not len(numbers):
            return np.full(len(windows), self.w["bias"][0])
        out = []
        for way in "fb":
            table = self.w["vectors"] @ self.w[f"in_{way}"] if not hasattr(self, way) else getattr(self, way)
            setattr(self, way, table)
            x = table[numbers[:, 0]] + table[numbers[:, 1]] + table[numbers[:, 2]] + self.w[f"bias_{way}"]
            out.append(self._read(x[windows.T], there, way, None))
        return self._pool(np.concatenate(out, 2), there)[2]

    def gradients(self, numbers: np.ndarray, there: np.ndarray, labels: np.ndarray) -> tuple[float, dict[str, np.ndarray]]:
        """Mean cross-entropy and its gradients; ``numbers``: (words, windows, 3), ``there``: (words, windows)."""
        w, kept, states = self.w, {"f": [], "b": []}, []
        vector = w["vectors"][numbers].sum(2)
        for way in "fb":
            states.append(self._read(vector @ w[f"in_{way}"] + w[f"bias_{way}"], there, way, kept[way]))
        states = np.concatenate(states, 2)
        weight, pooled, logit = self._pool(states, there)
        error = (_sigmoid(logit) - labels) / len(labels)
        grown = {"out": pooled.T @ error, "bias": np.array([error.sum()])}
        to_pooled = error[:, None] * w["out"]
        to_weight = np.einsum("bh,tbh->tb", to_pooled, states)
        to_attention = weight * (to_weight - (weight * to_weight).sum(0))
        grown["attend"] = np.einsum("tb,tbh->h", to_attention, states)
        to_states = weight[:, :, None] * to_pooled + to_attention[:, :, None] * w["attend"]
        to_vector = np.zeros_like(vector)
        for way, part in (("f", slice(0, STATE)), ("b", slice(STATE, None))):
            to_x = np.zeros((*vector.shape[:2], 3 * STATE), vector.dtype)
            gates, state = w[f"gates_{way}"], w[f"state_{way}"]
            to_gates, to_state, later = np.zeros_like(gates), np.zeros_like(state), np.zeros((len(labels), STATE), vector.dtype)
            for i, h, z, r, new in reversed(kept[way]):
                to_h = later + to_states[i, :, part]
                change = to_h * there[i, :, None]
                to_new = change * z * (1 - new**2)
                to_rh = to_new @ state.T
                to_zr = np.concatenate([change * (new - h) * z * (1 - z), to_rh * h * r * (1 - r)], 1)
                to_x[i] = np.concatenate([to_zr, to_new], 1)
                to_gates += h.T @ to_zr
                to_state += (r * h).T @ to_new
                later = to_h - change * z + to_rh * r + to_zr @ gates.T
            grown |= {f"gates_{way}": to_gates, f"state_{way}": to_state, f"bias_{way}": to_x.sum((0, 1)), f"in_{way}": np.einsum("tbi,tbo->io", vector, to_x)}
            to_vector += to_x @ w[f"in_{way}"].T
        grown["vectors"] = np.zeros_like(w["vectors"])
        shown = there.astype(bool)
        for k in range(3):
            np.add.at(grown["vectors"], numbers[:, :, k][shown], to_vector[shown])
        loss = np.mean(np.logaddexp(0, logit) - labels * logit)
        return float(loss), grown


def train(batch: pa.RecordBatch) -> Network | None:
    """A network learnt from ``text, label``; None if only one label is there."""
    labels = batch.column("label").to_numpy()
    if len(np.unique(labels)) < 2:
        return None
    texts = list(_texts(batch))
    network, rng = Network(), np.random.default_rng(2)
    first, second, steps = {}, {}, 0
    for epoch in range(EPOCHS):
        chosen = []
        for numbers, windows, text, low in texts:
            rank = rng.random(len(windows)) if epoch < 2 else -network.score(numbers, windows) + 0.01 * rng.random(len(windows))
            order = np.lexsort((rank, text))
            place = np.arange(len(order)) - np.searchsorted(text[order], text[order])
            picked = order[place < (6 if epoch < 2 else 2)]
            if epoch >= 2:  # of a toxic text only the worst window is known to be toxic
                picked = picked[(place[place < 2] == 0) | (labels[low + text[picked]] == 0)]
            chosen.append((np.where(windows[picked][:, :, None] >= 0, numbers[windows[picked]], 0) if len(numbers) else np.zeros((len(picked), WINDOW, 3), int),
                           windows[picked] >= 0, labels[low + text[picked]]))
        numbers, there, truth = map(np.concatenate, zip(*chosen))
        order = rng.permutation(len(truth))
        for low in range(0, len(order), BATCH):
            part = order[low:low + BATCH]
            _, grown = network.gradients(numbers[part].transpose(1, 0, 2), there[part].T.astype(np.float32), truth[part].astype(np.float32))
            steps += 1
            for name, g in grown.items():  # Adam
                first[name] = 0.9 * first.get(name, 0) + 0.1 * g
                second[name] = 0.99 * second.get(name, 0) + 0.01 * g * g
                network.w[name] -= (RATE * (first[name] / (1 - 0.9**steps)) / (np.sqrt(second[name] / (1 - 0.99**steps)) + 1e-6)).astype(np.float32)
        for way in "fb":
            network.__dict__.pop(way, None)
    return network


def _texts(batch: pa.RecordBatch):
    low = 0
    for piece in t.pieces(iter([batch])):
        yield *inputs(piece), low
        low += len(piece.batch)


def score(docs: DataFrame, network: Network | None) -> DataFrame:
    """``doc_id, score`` of every row: how toxic its worst window is, 0 to 1."""
    shared = docs.sparkSession.sparkContext.broadcast(network)

    def scored(batches):
        network = shared.value
        for piece in t.pieces(batches):
            out = np.zeros(len(piece.batch))
            if network:
                numbers, windows, text = inputs(piece)
                logits = np.concatenate([network.score(numbers, windows[i:i + 1024]) for i in range(0, len(windows), 1024)])
                out = _sigmoid(np.maximum.reduceat(logits.astype(float), np.searchsorted(text, np.arange(len(out)))))
            yield pa.RecordBatch.from_arrays([piece.batch.column("doc_id").cast(pa.int64()), pa.array(out)], ["doc_id", "score"])

    return t.texts(docs).mapInArrow(scored, "doc_id long, score double")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity of every document; one in four is held out from learning."""
    docs = t.load(spark, folder, "documents")
    labels = t.load(spark, folder, "labels").where(t.remainder("doc_id", 4) != 2)
    scores = score(docs, train(labelled.sample(docs, labels, "toxic", LABELLED_ROWS)))
    return scores.select("doc_id", (t.remainder("doc_id", 4) == 2).alias("held_out"), "score", (scores.score >= 0.3).cast("int").alias("predicted"))
