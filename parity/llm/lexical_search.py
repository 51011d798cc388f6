"""Ranks all documents for each of some short texts by the words they share.

Terms are runs of letters, digits and characters outside ASCII, with A-Z in lower case. What a document scores
for an item depends on its bag alone: how often each term of the items stands in it, and its length
class ``m``. Documents are cut down to their bags, equal bags (found by hash, then compared) are scored once for all items, and the
ranks of a bag's documents follow from their ids.

A term weighs ``w = floor(1000 * ln((2N + 2) / (2df + 1)))``, with ``N`` documents that have a term and ``df`` that have
this one. A document of ``n`` terms where the mean is ``L / N`` has ``m = 25 + 75 * n * N div L``, and scores
``w * (10^9 * tf div (1000 * tf + 8 * m))`` for each term of the item, repeats included, all in 64-bit integers.

Defined results: a null or empty text has no terms, so it is never found, and as an item finds nothing; documents without a
positive score are left out; a null ``doc_id`` counts as the largest; repeated documents take a rank each; each row of the
items gets ranks of its own; other columns are ignored.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from parity.llm import text as t

#: Bytes of items that are scored together. Larger sets of items take one more pass over the documents for each such block.
BLOCK_BYTES = 1 << 19
#: Cells of the table of term scores that a task holds at once.
CELLS = 1 << 22
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32
IS_TERM = (t.WORD_CLASSES == 1).astype(np.uint8)
_ENTRY = np.dtype([("term", np.uint32), ("tf", np.uint32)])
_BAGS = pa.schema([("rank", pa.int64()), ("n", pa.int64()), ("bag", pa.binary())])
_COUNTS = pa.schema([("term", pa.int64()), ("docs", pa.int64())])
_SCORES = pa.schema([("item", pa.int32()), ("score", pa.int64()), ("rank", pa.int64())])


def term_hashes(piece: t.Piece) -> np.ndarray:
    piece.find_words(IS_TERM)
    return t.span_hashes(LOWER[piece.data], piece.starts, piece.ends)


class Items:
    """Items with their terms as places in ``vocabulary``, the sorted hashes of all their terms."""

    def __init__(self, rows: pa.Table):
        self.ids = rows.column("item_id").to_pylist()
        found = [(term_hashes(piece), piece.word_counts) for piece in t.pieces(rows.to_batches())]
        hashes = np.concatenate([np.zeros(0, np.uint64), *(h for h, _ in found)])
        self.vocabulary, places = np.unique(hashes, return_inverse=True)
        self.terms = np.split(places, np.cumsum([n for _, counts in found for n in counts])[:-1])


def item_blocks(items: DataFrame) -> Iterator[Items]:
    """All items, in blocks that fit a task."""
    rows = items.select(items["item_id"].cast("long").alias("item_id"), F.coalesce(items["text"], F.lit("")).alias("text"))
    size = rows.agg(F.sum(F.octet_length("text") + 16)).first()[0] or 0
    blocks = 1 + size // BLOCK_BYTES
    for block in range(blocks):
        found = rows.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).toArrow()
        if len(found):
            yield Items(found)


def bags(docs: DataFrame, vocabulary: np.ndarray) -> DataFrame:
    """``rank, n, bag``: each document's number of terms, and how often it holds each term of ``vocabulary``, in order."""
    vocabulary = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def counted(batches):
        known = vocabulary.value
        for piece in t.pieces(batches):
            hashes = term_hashes(piece)
            place = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
            held = known[place] == hashes
            owner = np.repeat(np.arange(len(piece.word_counts)), piece.word_counts)[held]
            pairs, tf = np.unique(owner * len(known) + place[held], return_counts=True)
            entries = np.empty(len(pairs), _ENTRY)
            entries["term"], entries["tf"] = pairs % len(known), tf
            bounds = np.searchsorted(pairs, np.arange(len(piece.word_counts) + 1) * len(known)) * _ENTRY.itemsize
            bag = pa.Array.from_buffers(pa.binary(), len(bounds) - 1, [None, pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(entries)])
            yield t.rows(_BAGS, piece.batch.column("rank"), piece.word_counts, bag)

    return docs.mapInArrow(counted, "rank long, n long, bag binary")


def document_counts(found: DataFrame, terms: int) -> tuple[int, int, np.ndarray]:
    """How many documents have a term, how many terms they have together, and the documents of each term."""

    def counted(batches):
        total = np.zeros(terms + 2, np.int64)
        for batch in batches:
            n = batch.column("n").to_numpy()
            held = np.frombuffer(b"".join(batch.column("bag").to_pylist()), _ENTRY)["term"]
            total[:terms] += np.bincount(held, minlength=terms)
            total[terms:] += np.count_nonzero(n), n.sum()
        yield t.rows(_COUNTS, np.flatnonzero(total), total[total > 0])

    docs = np.zeros(terms + 2, np.int64)
    sums = found.mapInArrow(counted, "term long, docs long").groupBy("term").agg(F.sum("docs").alias("docs")).toArrow()
    docs[sums.column("term").to_numpy()] = sums.column("docs").to_numpy()
    return int(docs[terms]), int(docs[terms + 1]), docs[:terms]


def classes(found: DataFrame, top: int) -> DataFrame:
    """``bag, m, members``: different bags of one length class, with the ``top`` smallest ids of the documents that have them.

    The window drops larger ids before the shuffle as well, so a bag of very many documents stays small.
    """
    same = ["hash", "m", "bag"]
    first = F.row_number().over(Window.partitionBy(*same).orderBy("rank"))
    kept = found.withColumn("hash", F.xxhash64("m", "bag")).withColumn("place", first).where(F.col("place") <= top)
    return kept.groupBy(*same).agg(F.collect_list("rank").alias("members")).select("bag", "m", "members")


def best(score: np.ndarray, rank: np.ndarray, top: int) -> tuple[np.ndarray, np.ndarray]:
    order = np.lexsort((rank, -score))[:top]
    return score[order], rank[order]


def class_scores(batch: pa.RecordBatch, items: Items, weights: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Scores of some classes: the first one's number, and a row of scores for each item."""
    step = max(1, CELLS // len(weights))
    for low in range(0, len(batch), step):
        part = batch.slice(low, step)
        held = [np.frombuffer(bag, _ENTRY) for bag in part.column("bag").to_pylist()]
        owner = np.repeat(np.arange(len(held)), [len(h) for h in held])
        entries = np.concatenate(held)
        tf, m = entries["tf"].astype(np.int64), part.column("m").to_numpy()[owner]
        cells = np.zeros((len(weights), len(held)), np.int64)
        cells[entries["term"], owner] = weights[entries["term"]] * (1_000_000_000 * tf // (1000 * tf + 8 * m))
        yield low, np.stack([cells[terms].sum(0) for terms in items.terms])


def block_ranks(docs: DataFrame, items: Items, top: int) -> DataFrame:
    """``item, score, rank``: each item's ``top`` documents, and some others."""
    spark, terms = docs.sparkSession, len(items.vocabulary)
    found = bags(docs, items.vocabulary).checkpoint()
    n_docs, n_terms, with_term = document_counts(found, terms)
    weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1))) for df in with_term.tolist()], np.int64)
    shared = spark.sparkContext.broadcast((items, weights))
    m = F.expr(f"25 + (75 * n * {n_docs}L) div {max(1, n_terms)}L")

    def scored(batches):
        items, weights = shared.value
        kept = [(np.zeros(0, np.int64), np.zeros(0, np.int64)) for _ in items.terms]
        for batch in batches:
            members, bounds = batch.column("members").flatten().to_numpy(), np.append(0, np.cumsum(batch.column("members").value_lengths()))
            for low, scores in class_scores(batch, items, weights):
                for item, own in enumerate(scores):
                    least = max(1, kept[item][0][-1] if len(kept[item][0]) == top else 1)
                    if len(own) > top:
                        least = max(least, np.partition(own, -top)[-top])
                    for c in np.flatnonzero(own >= least):
                        ids = members[bounds[low + c]:bounds[low + c + 1]]
                        kept[item] = best(np.append(kept[item][0], np.full(len(ids), own[c])), np.append(kept[item][1], ids), top)
        for item, (score, rank) in enumerate(kept):
            if len(score):
                yield t.rows(_SCORES, np.full(len(score), item), score, rank)

    held = found.where(F.length("bag") > 0).withColumn("m", m)
    return classes(held, top).mapInArrow(scored, "item int, score long, rank long")


def rank_documents(docs: DataFrame, items: DataFrame, top: int = 10) -> DataFrame:
    """``item_id, rank, doc_id, score``: the ``top`` documents of each item, the highest score and then the smallest id first."""
    spark, rows, parts = docs.sparkSession, t.ranked(docs).select("rank", "text"), []
    for block in item_blocks(items):
        if len(block.vocabulary):
            ids = spark.createDataFrame(list(enumerate(block.ids)), "item int, item_id long")
            place = F.row_number().over(Window.partitionBy("item").orderBy(F.desc("score"), "rank"))
            ranked = block_ranks(rows, block, top).withColumn("place", place).where(F.col("place") <= top)
            parts.append(ranked.join(F.broadcast(ids), "item").select(
                "item_id", F.col("place").alias("rank"), F.nullif("rank", F.lit(t.NO_ID)).alias("doc_id"), "score"))
    return reduce(DataFrame.unionByName, parts) if parts else spark.createDataFrame([], "item_id long, rank int, doc_id long, score long")


def benchmark_search(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents nearest to each benchmark item by their words."""
    return rank_documents(t.load(spark, folder, "documents"), t.load(spark, folder, "benchmark"))
