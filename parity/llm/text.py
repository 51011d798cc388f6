"""Words, hashes and windows of many texts at once, as numpy arrays over Arrow batches.

A word is a longest run of bytes outside ASCII white space (0x20, 0x09 to 0x0D). Every
helper works on pieces that fit a cache, so that memory does not follow the batch size;
one text is never cut.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

PIECE_BYTES = 1 << 18
LONG_BYTES = 256
NO_ID = 2**63 - 1

IS_WORD = np.ones(256, np.uint8)
IS_WORD[[0x20, *range(0x09, 0x0E)]] = 0
#: Letters, digits and whatever is not ASCII: 1; white space: 0; other signs: 2.
WORD_CLASSES = np.array([0 if not IS_WORD[b] else 1 if b >= 128 or chr(b).isalnum() else 2 for b in range(256)], np.uint8)

_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(int(_BASE), -1, 2**64))
_BYTE_CODES = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64)
_powers = {_BASE: np.ones(1, np.uint64), _BASE_INVERSE: np.ones(1, np.uint64)}


def powers(base: np.uint64, n: int) -> np.ndarray:
    """``base**0 .. base**(n-1)`` modulo 2**64, kept between calls."""
    if len(_powers[base]) < n:
        steps = np.full(max(n, PIECE_BYTES + 1), base, np.uint64)
        steps[0] = 1
        _powers[base] = np.cumprod(steps)
    return _powers[base][:n]


def mix(h: np.ndarray) -> np.ndarray:
    """Spreads the bits of 64-bit values, one to one."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each ``data[start:end]``, the same wherever the bytes stand.

    It is a polynomial modulo 2**64, which some pairs of long regular strings defeat whatever the base; long ones are hashed otherwise.
    """
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_CODES[data] * powers(_BASE, len(data)), out=sums[1:])
    inverse = powers(_BASE_INVERSE, len(data) + 1)
    hashes = mix((sums[ends] - sums[starts]) * inverse[starts] + (ends - starts).astype(np.uint64))
    for i in np.flatnonzero(ends - starts > LONG_BYTES):
        hashes[i] = int.from_bytes(blake2b(data[starts[i]:ends[i]].tobytes(), digest_size=8).digest(), "little")
    return hashes


def fixed_hashes(data: np.ndarray, n: int) -> np.ndarray:
    """Hashes of every ``n`` consecutive bytes."""
    return run_hashes(_BYTE_CODES[data], n)


def run_hashes(values: np.ndarray, n: int) -> np.ndarray:
    """Rabin-Karp hashes of every ``n`` consecutive 64-bit values."""
    count = max(0, len(values) - n + 1)
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * powers(_BASE, len(values)), out=sums[1:])
    return mix((sums[len(values) - count + 1:] - sums[:count]) * powers(_BASE_INVERSE, count)) if count else sums[:0]


class Piece:
    """Some rows of a batch: their texts' bytes back to back, and where each word lies."""

    def __init__(self, batch: pa.RecordBatch, data: np.ndarray, bounds: np.ndarray):
        self.batch, self.data, self.bounds = batch, data, bounds

    def find_words(self, classes: np.ndarray = IS_WORD) -> Piece:
        """Sets ``starts`` and ``ends`` of words, and ``first``: each text's first word, and the end.

        A word is a longest run of bytes of one class; ``classes`` has each byte's, 0 for none.
        """
        kind = classes[self.data]
        begins, stops = kind > 0, kind > 0
        if len(kind):
            differs = kind[1:] != kind[:-1]
            begins[1:] &= differs
            stops[:-1] &= differs
            edges = self.bounds[(self.bounds > 0) & (self.bounds < len(kind))]
            begins[edges] = kind[edges] > 0
            stops[edges - 1] = kind[edges - 1] > 0
        self.starts, self.ends = np.flatnonzero(begins), np.flatnonzero(stops) + 1
        self.first = np.searchsorted(self.starts, self.bounds)
        return self

    @property
    def word_counts(self) -> np.ndarray:
        return np.diff(self.first)

    def word_hashes(self) -> np.ndarray:
        return span_hashes(self.data, self.starts, self.ends)

    def windows(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Of every ``n`` consecutive words of one text: the index of the first, and the text's row."""
        rows = np.repeat(np.arange(len(self.first) - 1), self.word_counts)
        at = np.arange(len(rows))
        fits = at + n <= self.first[1:][rows]
        return at[fits], rows[fits]

    def column(self, name: str) -> np.ndarray:
        return self.batch.column(name).to_numpy(zero_copy_only=False)


def pieces(batches: Iterator[pa.RecordBatch], text: str = "text", size: int = PIECE_BYTES) -> Iterator[Piece]:
    """Cuts batches between rows into pieces of about ``size`` bytes of text; nulls are not allowed."""
    for batch in batches:
        column = batch.column(text)
        wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64 if wide else np.int32)[column.offset:][:len(column) + 1]
        data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
        low = 0
        while low < len(column):
            high = max(low + 1, int(np.searchsorted(offsets, offsets[low] + size, "right")) - 1)
            bounds = offsets[low:high + 1].astype(np.int64)
            yield Piece(batch.slice(low, high - low), data[bounds[0]:bounds[-1]], bounds - bounds[0])
            low = high


def rows(schema: pa.Schema, *columns) -> pa.RecordBatch:
    """A record batch of numpy arrays or lists."""
    return pa.RecordBatch.from_arrays(
        [c if isinstance(c, pa.Array) else pa.array(c, kind.type) for c, kind in zip(columns, schema)], schema=schema)


def load(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def texts(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Only ``doc_id`` and ``text`` of ``docs``, with an empty text for null."""
    return docs.select(docs[doc_id].alias("doc_id"), F.coalesce(docs[text], F.lit("")).alias("text"))


def remainder(doc_id: str | Column, modulus: int) -> Column:
    """CRC-32 of the id as text, modulo ``modulus``; a null id counts as the empty text."""
    column = F.col(doc_id) if isinstance(doc_id, str) else doc_id
    return F.crc32(F.coalesce(column.cast("string"), F.lit("")).cast("binary")) % modulus


def row_key(docs: DataFrame) -> Column:
    """A hash of id and text: only equal rows share it."""
    return F.xxhash64(docs["doc_id"], F.coalesce(docs["text"], F.lit("")))


def ranked(docs: DataFrame) -> DataFrame:
    """Texts with ``rank``, the id or the largest number for null, and ``row``, which only equal rows share."""
    return docs.select(docs["doc_id"], F.coalesce(docs["doc_id"], F.lit(NO_ID)).cast("long").alias("rank"),
                       row_key(docs).alias("row"), F.coalesce(docs["text"], F.lit("")).alias("text"))


def with_spans(docs: DataFrame, marks: DataFrame) -> DataFrame:
    """All rows and columns of ``docs`` but ``row``, and ``spans`` from ``marks`` of the same ``row``, or null.

    Only texts that may have marks are shuffled: a filter of fixed size, a bit for each of
    ``2**24`` row ranges, tells which.
    """
    marks = marks.checkpoint()
    slot = F.shiftrightunsigned("row", 40)
    words = marks.select(slot.alias("slot")).groupBy(F.shiftright("slot", 6).cast("int").alias("word")).agg(
        F.expr("bit_or(shiftleft(1L, cast(slot & 63 as int)))").alias("bits")).toArrow()
    filled = np.zeros(1 << 18, np.int64)
    filled[words["word"].to_numpy()] = words["bits"].to_numpy()
    filled = docs.sparkSession.sparkContext.broadcast(filled.view(np.uint64))

    def chosen(marked):
        def pick(batches):
            for batch in batches:
                slots = batch.column("row").to_numpy().view(np.uint64) >> np.uint64(40)
                found = (filled.value[slots >> np.uint64(6)] >> (slots & np.uint64(63))) & np.uint64(1) > 0
                yield batch.filter(pa.array(found == marked))
        return docs.mapInArrow(pick, docs.schema)

    plain = chosen(False).withColumn("spans", F.lit(None).cast(marks.schema["spans"].dataType))
    return chosen(True).join(marks, "row", "left").select(*plain.columns).unionByName(plain).drop("row")
