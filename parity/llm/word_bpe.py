"""Encodes texts with a word-end byte-pair vocabulary, and decodes the ids.

A task splits its texts into word pieces and encodes the distinct ones together: an index maps each
pair of neighbouring symbols that the vocabulary merges to all its positions, the merges present
apply in ascending order of rank, and each updates the lists of the pairs beside it.

The results equal those of the ``tokenizers`` library for the same file, without special tokens
added; marks such as ``<|endoftext|>`` in a text become their own ids, as there.

Defined results: a null text is empty and has no ids; ids out of the vocabulary decode to nothing;
repeated rows get equal results; other columns are ignored.
"""

from __future__ import annotations

import hashlib
import heapq
import json
import os
import unicodedata

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession

from parity.llm import text as t

FILE = "word_bpe_49k.json"
REMEMBERED = 300_000
_IDS = pa.schema([("doc_id", pa.int64()), ("ids", pa.list_(pa.int32()))])
_DIGESTS = pa.schema([("doc_id", pa.int64()), ("n_tokens", pa.int64()), ("ids_sha256", pa.string()), ("decoded_sha256", pa.string())])


class Vocabulary:
    """Tokens, merges and the split pattern of a ``tokenizers`` file of this kind."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            parts = json.load(file)
        model = parts["model"]
        ids = dict(model["vocab"])
        self.marks = {mark["content"]: mark["id"] for mark in parts["added_tokens"]}
        self.tokens = {i: token for token, i in (ids | self.marks).items()}
        self.word_end = model["end_of_word_suffix"]
        pattern = parts["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        # White space there is Unicode's, which leaves out the separators 0x1C to 0x1F.
        self.pattern = regex.compile(pattern.replace(r"^\s", r"^\t-\r \x85\p{Z}"))
        self.between = regex.compile("(" + "|".join(map(regex.escape, self.marks)) + ")")
        self.pairs = [(ids[left], ids[right], ids[left + right]) for left, right in model["merges"]]
        keys = np.array([a << 32 | b for a, b, _ in self.pairs])
        self.pair_ranks = np.argsort(keys)
        self.pair_keys = keys[self.pair_ranks]
        shown = [*range(33, 127), *range(161, 173), *range(174, 256)]  # these bytes stand for themselves, the others for 256 and up
        letters = {b: chr(b) for b in shown} | {b: chr(256 + i) for i, b in enumerate(sorted({*range(256)} - {*shown}))}
        self.inner = np.array([ids[letters[b]] for b in range(256)])
        self.last = np.array([ids[letters[b] + self.word_end] for b in range(256)])

    def pieces(self, text: str) -> list[str]:
        """The word pieces and marks of a text, in order."""
        if "<|" not in text:
            return self.pattern.findall(_plain(text))
        out = []
        for i, part in enumerate(self.between.split(text)):
            out += [part] if i % 2 else self.pattern.findall(_plain(part))
        return out

    def encode(self, pieces: list[str]) -> list[np.ndarray]:
        """Ids of distinct pieces, by an index of pair positions over all of them."""
        data = np.frombuffer("\n".join([*pieces, ""]).encode(), np.uint8)
        ends = np.flatnonzero(data == 10)  # no piece has white space
        symbols = self.inner[data]
        symbols[ends - 1] = self.last[data[ends - 1]]
        symbols[ends] = -1
        following = np.arange(1, len(data) + 1)
        before = np.arange(-1, len(data) - 1)
        places: dict[int, list[np.ndarray]] = {}
        active: list[int] = []

        def index(at, left, right):
            """Adds the pairs (left, right) at positions ``at`` to the lists of their ranks."""
            keys = left << 32 | right
            found = np.minimum(np.searchsorted(self.pair_keys, keys), len(self.pair_keys) - 1)
            known = np.flatnonzero((self.pair_keys[found] == keys) & (left >= 0) & (right >= 0))
            ranks = self.pair_ranks[found[known]]
            order = np.argsort(ranks, kind="stable")
            ranks, at = ranks[order], at[known[order]]
            cuts = np.flatnonzero(ranks[1:] != ranks[:-1]) + 1
            low = 0
            for high in [*cuts.tolist(), len(ranks)] if len(ranks) else ():
                rank = int(ranks[low])
                if rank not in places:
                    places[rank] = []
                    heapq.heappush(active, rank)
                places[rank].append(at[low:high])
                low = high

        index(np.arange(len(data) - 1), symbols[:-1], symbols[1:])
        while active:
            rank = heapq.heappop(active)
            a, b, token = self.pairs[rank]
            at = places.pop(rank)
            at = np.unique(np.concatenate(at)) if len(at) > 1 else at[0]
            at = at[(symbols[at] == a) & (symbols[following[at]] == b)]
            if a == b and len(at) > 1:  # of three or more in a row, the first two merge
                taken, free = [], -1
                for i in at.tolist():
                    if i != free:
                        taken.append(i)
                        free = int(following[i])
                    else:
                        free = -1
                at = np.array(taken)
            gone = following[at]
            after = following[gone]
            symbols[at], symbols[gone], following[at], before[after] = token, -2, after, at
            first = before[at]
            new = np.full(len(at), token)
            index(np.concatenate([at, first]), np.concatenate([new, np.where(first >= 0, symbols[first], -1)]), np.concatenate([symbols[after], new]))
        ids = symbols[symbols != -2]
        return np.split(ids[ids >= 0].astype(np.int32), np.flatnonzero(ids < 0)[:-1] - np.arange(len(ends) - 1)) if pieces else []


def _plain(text: str) -> str:
    if not text.isascii():
        text = unicodedata.normalize("NFC", text).replace("Σ", "σ")  # capital sigma: never the final form
    return text.lower()


def _vocabulary(spark: SparkSession, path: str | None):
    return spark.sparkContext.broadcast(Vocabulary(path or os.path.join(os.environ["TOKENIZER_DIR"], FILE)))


def encode(docs: DataFrame, path: str | None = None) -> DataFrame:
    """``doc_id, ids`` of every row; ``path``: the vocabulary file, by default that in TOKENIZER_DIR."""
    shared = _vocabulary(docs.sparkSession, path)

    def encoded(batches):
        vocabulary = shared.value
        known = {mark: np.int32(i).tobytes() for mark, i in vocabulary.marks.items()}
        for piece in t.pieces(batches, size=4 << 20):
            split = [vocabulary.pieces(text) for text in piece.batch.column("text").to_pylist()]
            if len(known) > REMEMBERED:
                known = {mark: known[mark] for mark in vocabulary.marks}
            new = list(set().union(*split).difference(known))
            known.update((p, ids.tobytes()) for p, ids in zip(new, vocabulary.encode(new)))
            data = [b"".join([known[p] for p in parts]) for parts in split]
            ends = np.cumsum([0, *map(len, data)]) // 4
            ids = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(data), np.int32)))
            yield pa.RecordBatch.from_arrays([piece.batch.column("doc_id").cast(pa.int64()), ids], schema=_IDS)

    return t.texts(docs).mapInArrow(encoded, "doc_id long, ids array<int>")


def _decoder(tokens: dict[int, str]):
    return lambda ids: " ".join([tokens[i] for i in ids if i in tokens])


def decode(encoded: DataFrame, path: str | None = None) -> DataFrame:
    """``doc_id, text``: tokens as the vocabulary writes them, joined by a space, since it names no decoder."""
    shared = _vocabulary(encoded.sparkSession, path)
    schema = pa.schema([("doc_id", pa.int64()), ("text", pa.string())])

    def decoded(batches):
        of = _decoder(shared.value.tokens)
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array([of(ids or []) for ids in batch.column("ids").to_pylist()], pa.string())], schema=schema)

    return encoded.select("doc_id", "ids").mapInArrow(decoded, "doc_id long, text string")


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """How many tokens each document has, with digests of its ids and of the text they decode to."""
    shared = _vocabulary(spark, None)

    def digests(batches):
        of = _decoder(shared.value.tokens)
        for batch in batches:
            for low in range(0, len(batch), 256):
                part = batch.slice(low, 256)
                ids = part.column("ids").to_pylist()
                yield t.rows(_DIGESTS, part.column("doc_id"), [len(x) for x in ids],
                             [hashlib.sha256(" ".join(map(str, x)).encode()).hexdigest() for x in ids],
                             [hashlib.sha256(of(x).encode()).hexdigest() for x in ids])

    return encode(t.load(spark, folder, "documents")).mapInArrow(
        digests, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")
