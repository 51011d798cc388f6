"""Removes passages of many words that an earlier document already holds.

Every window of ``length`` consecutive words gets a Rabin-Karp hash. Spark counts in how many
documents each hash stands; windows of several documents are compared with the smallest
``doc_id`` that holds them, and overlapping windows to remove merge into longest intervals.

Defined results: a null text has no words; a null ``doc_id`` counts as the largest id, and
documents of the same id never remove from each other; texts of fewer than ``length`` words
lose nothing; repeated rows get equal results; other columns are ignored.
"""

from __future__ import annotations

from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parity.llm import packed, text as t

_KEPT = pa.schema([("doc_id", pa.int64()), ("n_words", pa.int64()), ("n_removed", pa.int64()),
                   ("removed", pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))), ("text", pa.string())])


def repeated_windows(docs: DataFrame, length: int) -> DataFrame:
    """``row, spans``: intervals of word numbers that windows of a smaller ``rank`` cover, of rows that have any."""
    bits = packed.range_bits(docs)

    def hashed(batches):
        for piece in t.pieces(batches):
            at, row = piece.find_words().windows(length)
            yield piece, t.run_hashes(piece.word_hashes(), length)[at], row, at

    shared = packed.shared_keys(docs.select("text"), lambda batches: ((keys, row) for _, keys, row, _ in hashed(batches)), bits)

    def places(batches):
        for piece, keys, row, at in hashed(batches):
            maybe = np.flatnonzero(shared.may_hold(keys))
            out = np.empty(len(maybe), packed.PLACE)
            row, at = row[maybe], at[maybe]
            out["key"], out["at"] = keys[maybe], at - piece.first[row]
            out["rank"], out["row"] = piece.column("rank")[row], piece.column("row")[row]
            yield out

    return packed.mark_later(docs, places, packed.PLACE, bits, lambda found: packed.settle_equal_keys(found, length))


def remove_repeated_windows(docs: DataFrame, length: int = 13) -> DataFrame:
    """One row for each row of ``docs``: ``doc_id, n_words, n_removed, removed, text``.

    ``removed`` lists intervals of word numbers from 0, end exclusive; ``text`` holds the words
    that stay, joined by one space.
    """
    rows = t.ranked(docs)

    def kept(batches):
        for batch in batches:
            out = {name: [] for name in _KEPT.names}
            for doc_id, text, spans in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "text", "spans"))):
                words = text.encode().split()
                stay = words
                if spans:
                    keep = np.ones(len(words), bool)
                    for span in spans:
                        keep[span["start"]:span["end"]] = False
                    stay = list(compress(words, keep))
                for name, value in zip(_KEPT.names, (doc_id, len(words), len(words) - len(stay), spans or [], b" ".join(stay).decode())):
                    out[name].append(value)
            yield pa.RecordBatch.from_pydict(out, schema=_KEPT)

    return t.with_spans(rows.select("doc_id", "row", "text"), repeated_windows(rows.select("rank", "row", "text"), length)).mapInArrow(
        kept, "doc_id long, n_words long, n_removed long, removed array<struct<start:int,end:int>>, text string")


def deduplicated_words(spark: SparkSession, folder: str) -> DataFrame:
    """What stays of each document once passages of 13 words that an earlier one holds are gone, as a digest."""
    kept = remove_repeated_windows(t.load(spark, folder, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"), "removed")
