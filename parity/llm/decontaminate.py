"""Finds near copies of benchmark items within documents, by edit distance over words.

A random walk over a text's words writes some of them several times (the CGK embedding): two texts a
few edits apart soon fall into step again, so their walks agree in most places. Documents are read in
windows of the items' sizes; a window and an item that agree in a few sampled places of one of many
walks become a pair, which an exact edit distance then confirms.

Each edit spoils at most ``SEED_WORDS`` of an item's runs of so many words. Windows that hold fewer runs
than any copy within the distance must keep are passed over, which loses nothing; so are pairs that
share too few words.

Items are sent to the documents in blocks of bounded size, so documents are never shuffled and a
passage that very many of them share costs each only its own check.

Defined results: words are compared in lower case, without signs around them; null texts have none; items
without words match nothing; rows of equal id are told apart by ``row``; other columns are ignored.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parity.llm import text as t
from parity.llm.toxicity import _LETTERS, _LOWER

WALKS, TABLES, SAMPLED = 8, 5, 3
SEED_WORDS = 3
BLOCK_BYTES = 8 << 20
_SCHEMA = "doc_id long, row long, item_id long, start int, end int, edits int"


def _words(piece: t.Piece) -> np.ndarray:
    piece.data = _LOWER[piece.data]
    return piece.find_words(_LETTERS).word_hashes()


def size_class(n: int) -> int:
    """The window size for items of ``n`` words: 1 to 8, 12, 16, 24, 32, 48 and so on, not over ``n``."""
    if n <= 8:
        return n
    power = 1 << (n.bit_length() - 1)
    return power * 3 // 2 if n >= power * 3 // 2 else power


def embed(words: np.ndarray, starts: np.ndarray, size: int) -> np.ndarray:
    """Keys of all tables for windows of ``size`` words: the words that each walk reads at sampled steps."""
    rng = np.random.default_rng(size)
    keys = np.empty((len(starts), WALKS * TABLES), np.uint64)
    for walk in range(WALKS):
        steps = rng.integers(0, 2 * size, (TABLES, SAMPLED))
        at = np.zeros(len(starts), np.int64)
        table = np.zeros((len(starts), TABLES), np.uint64)
        for step in range(steps.max() + 1):
            word = np.where(at < size, words[np.minimum(starts + np.minimum(at, size - 1), len(words) - 1)], np.uint64(0))
            for i in np.flatnonzero((steps == step).any(1)):
                table[:, i] = t.mix(table[:, i] + word + np.uint64(1))
            turn = t.mix(word + np.uint64((walk + 1) << 20 | step >> 5))  # 32 steps share a mixed word, a bit each
            at += (turn >> np.uint64(step & 31) & np.uint64(1)).astype(np.int64)
        keys[:, walk * TABLES:(walk + 1) * TABLES] = table
    return t.mix(keys + np.arange(WALKS * TABLES, dtype=np.uint64))


def closest(item: np.ndarray, words: np.ndarray) -> tuple[int, int, int]:
    """The fewest edits that make ``item`` a part of ``words``, and where that part starts and ends."""

    def last_row(item, words, free):
        place = np.arange(len(words) + 1)
        row = np.zeros_like(place) if free else place
        for i, word in enumerate(item):
            new = np.append(i + 1, np.minimum(row[:-1] + (words != word), row[1:] + 1))
            row = np.minimum.accumulate(new - place) + place
        return row

    row = last_row(item, words, True)
    end = int(row.argmin())
    length = int(last_row(item[::-1], words[:end][::-1], False).argmin())
    return int(row[end]), end - length, end


class Items:
    """A block of items: their words, the runs that give windows a look, and their keys by window size."""

    def __init__(self, table: pa.Table, similarity: float):
        self.ids, self.words, self.edits = [], [], []
        by_size: dict[int, list[int]] = {}
        seeds: dict[tuple[int, int], list[np.ndarray]] = {}
        self.longest: dict[int, int] = {}
        self.least: dict[int, int] = {}  # runs that any copy keeps
        for piece in t.pieces(iter(table.combine_chunks().to_batches())):
            hashes = _words(piece)
            for item_id, low, high in zip(piece.batch.column("item_id").to_pylist(), piece.first, piece.first[1:]):
                n = int(high - low)
                if n:
                    edits, size = int((1 - similarity) * n + 1e-9), size_class(n)
                    run = min(SEED_WORDS, -(-(n - edits) // (edits + 1)))
                    by_size.setdefault(size, []).append(len(self.ids))
                    seeds.setdefault((size, run), []).append(t.run_hashes(hashes[low:high], run))
                    self.longest[size] = max(self.longest.get(size, 0), n + edits)
                    self.least[size] = min(self.least.get(size, n), max(1, n - run + 1 - run * edits))
                    self.ids.append(item_id)
                    self.words.append(hashes[low:high])
                    self.edits.append(edits)
        self.seeds = {k: np.unique(np.concatenate(v)) for k, v in seeds.items()}
        self.keys = {}
        for size, numbers in by_size.items():
            keys = np.concatenate([embed(self.words[i], np.zeros(1, int), size) for i in numbers])
            owner = np.repeat(numbers, keys.shape[1])
            order = np.argsort(keys.ravel())
            self.keys[size] = keys.ravel()[order], owner[order]

    def pairs(self, piece: t.Piece, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Window starts and item numbers that share a key."""
        runs, starts, items = {}, [np.zeros(0, int)], [np.zeros(0, int)]
        for size, (keys, owner) in self.keys.items():
            wanted = np.zeros(len(hashes) + 1, np.int32)
            for (of, run), seeds in self.seeds.items():
                if of == size:
                    if run not in runs:
                        runs[run] = t.run_hashes(hashes, run)
                    hit = np.flatnonzero(_among(runs[run], seeds))
                    np.add.at(wanted, np.maximum(hit - self.longest[size], 0), 1)
                    np.subtract.at(wanted, hit + 1, 1)
            start = np.flatnonzero(np.cumsum(wanted[:-1]) >= self.least[size])
            start = start[start + size * 4 // 5 <= piece.first[np.searchsorted(piece.first, start, "right")]]  # a text may end within its copy
            for low in range(0, len(start), 1 << 14):
                part = start[low:low + (1 << 14)]
                own = embed(hashes, part, size).ravel()
                first, last = np.searchsorted(keys, own, "left"), np.searchsorted(keys, own, "right")
                found = last - first
                number = np.arange(found.sum()) - np.repeat(np.cumsum(found) - found, found)
                starts.append(np.repeat(np.repeat(part, WALKS * TABLES), found))
                items.append(owner[np.repeat(first, found) + number])
        return np.concatenate(starts), np.concatenate(items)

    def matches(self, piece: t.Piece):
        """Text, item number, first word, end and edits of each confirmed pair."""
        hashes = _words(piece)
        if not len(hashes):
            return
        start, item = self.pairs(piece, hashes)
        text = np.searchsorted(piece.first, start, "right") - 1
        order = np.lexsort((start, item, text))
        start, item, text = start[order], item[order], text[order]
        low = 0
        sizes = np.array([len(w) for w in self.words] or [0])
        new = np.flatnonzero((np.diff(item) != 0) | (np.diff(text) != 0) | (np.diff(start) > sizes[item[1:]] // 2)) + 1
        for high in [*new.tolist(), len(start)] if len(start) else ():
            i, row, edits = int(item[low]), int(text[low]), self.edits[item[low]]
            begin = max(int(start[low]) - edits, piece.first[row])
            end = min(int(start[high - 1]) + sizes[i] + edits, piece.first[row + 1])
            low = high
            if np.isin(self.words[i], hashes[begin:end]).sum() >= sizes[i] - edits:
                distance, a, b = closest(self.words[i], hashes[begin:end])
                if distance <= edits:
                    yield row, i, int(begin + a - piece.first[row]), int(begin + b - piece.first[row]), distance


def _among(values: np.ndarray, chosen: np.ndarray) -> np.ndarray:
    """Which of ``values`` are in the sorted ``chosen``; most are told by their leading bits."""
    leading = np.zeros(1 << 16, bool)
    leading[chosen >> np.uint64(48)] = True
    maybe = np.flatnonzero(leading[values >> np.uint64(48)])
    found = np.minimum(np.searchsorted(chosen, values[maybe]), len(chosen) - 1)
    out = np.zeros(len(values), bool)
    out[maybe[chosen[found] == values[maybe]]] = True
    return out


def benchmark_matches(docs: DataFrame, items: DataFrame, similarity: float = 0.8) -> DataFrame:
    """``doc_id, row, item_id, start, end, edits``: where documents hold an item with few edits.

    At most ``1 - similarity`` of an item's words may be edited; places are word numbers, end
    exclusive. ``items`` has ``item_id`` and ``text``.
    """
    spark = docs.sparkSession
    items = items.select(items["item_id"].cast("long").alias("item_id"), F.coalesce(items["text"], F.lit("")).alias("text"))
    size = items.agg(F.sum(F.octet_length("text") + 16)).first()[0] or 0
    blocks = 1 + size // BLOCK_BYTES
    rows = t.ranked(docs).select("doc_id", "row", "text")

    def against(block: int) -> DataFrame:
        chosen = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).distinct()
        shared = spark.sparkContext.broadcast(Items(chosen.toArrow(), similarity))

        def matched(batches):
            schema = pa.schema([("doc_id", pa.int64()), ("row", pa.int64()), ("item_id", pa.int64()), ("start", pa.int32()), ("end", pa.int32()), ("edits", pa.int32())])
            for piece in t.pieces(batches):
                found = list(shared.value.matches(piece))
                if found:
                    text, item, start, end, edits = zip(*found)
                    yield t.rows(schema, piece.batch.column("doc_id").cast(pa.int64()).take(pa.array(text)), piece.batch.column("row").take(pa.array(text)),
                                 [shared.value.ids[i] for i in item], start, end, edits)

        return rows.mapInArrow(matched, _SCHEMA)

    return reduce(DataFrame.unionByName, map(against, range(blocks)))


def drop_contaminated(docs: DataFrame, items: DataFrame, similarity: float = 0.8) -> DataFrame:
    """The rows of ``docs`` that hold no item."""
    held = benchmark_matches(docs, items, similarity).select("row").distinct().checkpoint()
    keyed = docs.select(F.struct(*(docs[c] for c in docs.columns)).alias("doc"), t.row_key(docs).alias("row"))
    marked = t.with_spans(keyed, held.withColumn("spans", F.lit(True)))
    return marked.where("spans is null").select("doc.*")


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Each document that holds a benchmark item with at most a fifth of its words edited, and where."""
    return benchmark_matches(t.load(spark, folder, "documents"), t.load(spark, folder, "benchmark")).drop("row")
