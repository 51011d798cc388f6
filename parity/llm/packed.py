"""Moves very many small numeric records between tasks as a few packed blocks.

A corpus has about as many windows as words. One Spark row for each costs far more than its
eight bytes, so tasks sort their records by key range and hand Spark one row for each range:
``bucket`` and the records' bytes. Spark shuffles and groups by ``bucket``; each group is
one key range. The number of ranges follows the bytes of text, so that a range has about the
same size in every corpus, however its rows are dealt to tasks. Keys are mixed 64-bit hashes, so ranges hold about equally many; callers send each
key once or twice from a block, so no frequent key fills its range.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK_RECORDS = 2 << 20
RANGE_BYTES = 2 << 20
FILTER_BITS = 28
SCHEMA = "bucket int, records binary"
_ARROW = pa.schema([("bucket", pa.int32()), ("records", pa.binary())])


def range_bits(docs: DataFrame) -> int:
    """How many leading bits of a key tell its range: one range for about ``RANGE_BYTES`` of ``docs.text``, 16 or more."""
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    return min(FILTER_BITS - 3, max(4, (size // RANGE_BYTES).bit_length()))


def pack(data: bytes) -> bytes:
    """Compressed, since blocks wait on disk between tasks; the size comes first."""
    return len(data).to_bytes(8, "little") + pa.compress(data, "zstd", asbytes=True)


def unpack(data: bytes) -> bytes:
    return pa.decompress(data[8:], int.from_bytes(data[:8], "little"), "zstd", asbytes=True)


def scatter(records: np.ndarray, keys: np.ndarray, bits: int) -> pa.RecordBatch:
    """``records`` by the leading ``bits`` of their keys."""
    bucket = (keys >> np.uint64(64 - bits)).astype(np.uint16 if bits <= 16 else np.int64)
    order = np.argsort(bucket, kind="stable")
    bucket, records = bucket[order], records[order]
    first = np.flatnonzero(np.append(True, bucket[1:] != bucket[:-1])[:len(bucket)])
    parts = [pack(records[low:high].tobytes()) for low, high in zip(first, np.append(first[1:], len(bucket)))]
    return pa.RecordBatch.from_arrays([pa.array(bucket[first].astype(np.int32)), pa.array(parts, pa.binary())], schema=_ARROW)


def tagged(batch: pa.RecordBatch, kind: int) -> pa.RecordBatch:
    """Tells two kinds of records apart that one pass makes."""
    return batch.append_column("kind", pa.array(np.full(len(batch), kind), pa.int32()))


def gather(group: pa.Table, kind) -> np.ndarray:
    return np.frombuffer(b"".join(map(unpack, group.column("records").to_pylist())), kind)


def blocks(parts: Iterator[tuple[np.ndarray, ...]], size: int = BLOCK_RECORDS) -> Iterator[tuple[np.ndarray, ...]]:
    """Joins tuples of equally long arrays until they hold ``size`` values."""
    held, n = [], 0
    for part in parts:
        held.append(part)
        n += len(part[0])
        if n >= size:
            yield tuple(map(np.concatenate, zip(*held)))
            held, n = [], 0
    if n:
        yield tuple(map(np.concatenate, zip(*held)))


class KeyFilter:
    """Whether a 64-bit key may stand in several texts: one bit for each of ``2**FILTER_BITS`` key ranges.

    Its size is fixed, whatever the data. A full filter lets more keys pass, never fewer, and
    what follows is exact: it only saves work.
    """

    def __init__(self, bits):
        self.bits = bits

    def may_hold(self, keys: np.ndarray) -> np.ndarray:
        slots = keys >> np.uint64(64 - FILTER_BITS)
        return (self.bits.value[slots >> np.uint64(3)] >> (slots & np.uint64(7)).astype(np.uint8)) & 1 > 0


def shared_keys(docs: DataFrame, keys_of: Callable[[Iterator], Iterator[tuple[np.ndarray, np.ndarray]]], bits: int) -> KeyFilter:
    """Counts keys over all of ``docs`` and remembers those of several texts.

    ``keys_of`` turns Arrow batches into pairs of arrays: keys, and the number of each key's
    text. Of a key, its range (``bits``) and 32 more bits are counted.
    """

    def counted(batches):
        numbered, texts = [], 0
        def apart():
            nonlocal texts
            for keys, text in keys_of(batches):
                yield keys, text + texts
                texts += int(text.max()) + 1 if len(text) else 0
        for keys, text in blocks(apart()):
            keys, text = _per_text(keys, text)
            twice = np.ones(len(keys), bool)  # twice is enough to know that a key is shared
            twice[2:] = keys[2:] != keys[:-2]
            keys = keys[twice]
            yield scatter((keys >> np.uint64(32 - bits)).astype(np.uint32), keys, bits)

    def repeated(group: pa.Table) -> pa.Table:
        bucket = group.column("bucket")[0].as_py()
        rest = np.sort(gather(group, np.uint32))
        rest = rest[1:][rest[1:] == rest[:-1]]
        filled = np.zeros(1 << (FILTER_BITS - bits), np.uint8)
        filled[rest >> np.uint32(32 + bits - FILTER_BITS)] = 1
        return pa.table([pa.array([bucket], pa.int32()), pa.array([np.packbits(filled, bitorder="little").tobytes()])], schema=_ARROW)

    found = docs.mapInArrow(counted, SCHEMA).groupBy("bucket").applyInArrow(repeated, SCHEMA).toArrow()
    width = 1 << (FILTER_BITS - bits - 3)
    filled = np.zeros((1 << bits, width), np.uint8)
    for bucket, data in zip(found.column("bucket").to_pylist(), found.column("records").to_pylist()):
        filled[bucket] = np.frombuffer(data, np.uint8)
    return KeyFilter(docs.sparkSession.sparkContext.broadcast(filled.ravel()))


def _per_text(keys: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted by key, each key once for each text that has it."""
    order = np.argsort(keys, kind="stable")  # texts come in order
    keys, text = keys[order], text[order]
    new = np.ones(len(keys), bool)
    new[1:] = (keys[1:] != keys[:-1]) | (text[1:] != text[:-1])
    return keys[new], text[new]


PLACE = np.dtype([("key", np.uint64), ("rank", np.int64), ("row", np.int64), ("at", np.int32)])
MARK = np.dtype([("row", np.int64), ("start", np.int32), ("end", np.int32)])


def runs(row: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Merges intervals of one row that overlap or touch."""
    order = np.lexsort((start, row))
    row, start, end = row[order], start[order].astype(np.int64), end[order].astype(np.int64)
    if not len(row):
        return np.zeros(0, MARK)
    own = np.concatenate([[0], np.cumsum(row[1:] != row[:-1])])
    reach = np.maximum.accumulate(end + (own << 32)) - (own << 32)
    new = np.ones(len(row), bool)
    new[1:] = (row[1:] != row[:-1]) | (start[1:] > reach[:-1])
    first = np.flatnonzero(new)
    out = np.empty(len(first), MARK)
    out["row"], out["start"], out["end"] = row[first], start[first], reach[np.append(first[1:], len(row)) - 1]
    return out


def later(places: np.ndarray) -> np.ndarray:
    """Which places have a key that also stands at a smaller rank."""
    order = np.lexsort((places["rank"], places["key"]))
    keys, rank = places["key"][order], places["rank"][order]
    new = np.ones(len(keys), bool)
    new[1:] = keys[1:] != keys[:-1]
    first = rank[new][np.cumsum(new) - 1]
    out = np.empty(len(places), bool)
    out[order] = rank > first
    return out


def settle_equal_keys(places: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Marks of ``length`` from places whose key a smaller rank has, and the places left."""
    late = later(places)
    gone = places[late]
    return runs(gone["row"], gone["at"], gone["at"] + length), places[~late]


def mark_later(docs: DataFrame, places_of: Callable[[Iterator], Iterator[np.ndarray]], kind: np.dtype, bits: int, settle: Callable,
               settle_last: Callable | None = None, size: int = BLOCK_RECORDS) -> DataFrame:
    """``row, spans``: merged intervals of what smaller ranks have too.

    ``places_of`` finds records with a ``key``; ``settle`` turns some of them into marks and the
    records left. Tasks settle what they can within a block, so that a key of a third of all
    texts still leaves each block as one place; what is left of each key range then meets.
    """
    def by_row(marks):
        return scatter(marks, np.ascontiguousarray(marks["row"]).view(np.uint64), bits)

    def local(marks_only):
        def settled(batches):
            for (places,) in blocks(((p,) for p in places_of(batches)), size):
                marks, rest = settle(places)
                yield by_row(marks) if marks_only else scatter(rest, rest["key"], bits)
        return docs.mapInArrow(settled, SCHEMA)

    def meet(group: pa.Table) -> pa.Table:
        marks = (settle_last or settle)(gather(group, kind))[0]
        return pa.table([pa.array([0], pa.int32()), pa.array([pack(marks.tobytes())], pa.binary())], schema=_ARROW)

    def sent_by_row(batches):
        """Joins the marks of all key ranges of a task first: one block for each pair of ranges would be far too many."""
        found = ((np.frombuffer(unpack(data), MARK),) for batch in batches for data in batch.column("records").to_pylist())
        for (marks,) in blocks(found):
            yield by_row(marks)

    def joined(group: pa.Table) -> pa.Table:
        marks = gather(group, MARK)
        marks = runs(marks["row"], marks["start"], marks["end"])
        first = np.flatnonzero(np.append(True, marks["row"][1:] != marks["row"][:-1])) if len(marks) else np.zeros(0, int)
        spans = pa.StructArray.from_arrays([pa.array(marks["start"]), pa.array(marks["end"])], ["start", "end"])
        return pa.table({"row": pa.array(marks["row"][first]),
                         "spans": pa.ListArray.from_arrays(pa.array(np.append(first, len(marks)), pa.int32()), spans)})

    # Texts are read once for each of the two: that costs less than to keep the records on disk.
    # The checkpoint keeps a task from running two Python workers at once.
    far = local(marks_only=False).groupBy("bucket").applyInArrow(meet, SCHEMA).checkpoint().mapInArrow(sent_by_row, SCHEMA)
    return local(marks_only=True).unionByName(far).groupBy("bucket").applyInArrow(joined, "row long, spans array<struct<start:int,end:int>>")
