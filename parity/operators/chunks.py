"""Cutting a table into key ranges ("chunks") and checksumming them.

A chunk is a run of at most ``size`` source rows in chunk-key order. With a
composite chunk key the rank restarts whenever the leading columns (the
"prefix") change, so each chunk lies under one prefix. Rows that share a chunk
key share a rank and therefore a chunk.

Spark sorts the keyed rows into ranges once. Each range is then read in order, twice: for how it
ends, which tells the next range where it begins, and for the chunk of every row. Only three numbers of
a row matter for that (hashes of prefix and chunk key, and its source rows), so both passes are running sums over
Arrow batches, which Spark's own functions offer only behind another shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from parity.functions.fingerprint import xxhash_row
from parity.operators.ordering import RANGE, in_ranges, with_offsets
from parity.session import materialize


class End(NamedTuple):
    """What comes before a row: the last prefix and chunk key, the prefix's source rows, and the last chunk."""

    prefix: int | None = None
    key: int | None = None
    rows: int = 0
    chunk: tuple[int, int] | None = None


def _changes(values: np.ndarray, before: int | None) -> np.ndarray:
    new = np.ones(len(values), bool)
    new[1:] = values[1:] != values[:-1]
    new[0] = before is None or values[0] != before
    return new


def _rows_before(n: np.ndarray, new: np.ndarray, carried: int) -> np.ndarray:
    """Source rows of the same prefix before each row; ``carried`` of them lie before the first one."""
    before = np.cumsum(n) - n
    start = np.maximum.accumulate(np.where(new, np.arange(len(n)), -1))
    return before - np.where(start < 0, -carried, before[start])


def _columns(batch: pa.RecordBatch) -> list[np.ndarray]:
    return [batch.column(c).to_numpy() for c in ("_prefix", "_key", "n_src")]


def _range_end(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for a range: how it begins and ends, as if nothing came before it.

    ``_head`` is the last row that may open a chunk: the first of its chunk key, with source rows.
    """
    first, end, prefixes, keys, head = None, End(), 0, 0, (None, 0, False, False)
    for batch in batches:
        if not len(batch):
            continue
        prefix, key, n = _columns(batch)
        new_prefix, new_key = _changes(prefix, end.prefix), _changes(key, end.key)
        before = _rows_before(n, new_prefix, end.rows)
        first = first or (batch.column(RANGE)[0].as_py(), int(prefix[0]), int(key[0]))
        heads = np.flatnonzero(new_key & (n > 0))
        if len(heads):
            last = heads[-1]
            head = (int(prefix[last]), int(before[last]), prefixes + int(new_prefix[:last + 1].sum()) == 1, keys + int(new_key[:last + 1].sum()) == 1)
        prefixes, keys = prefixes + int(new_prefix.sum()), keys + int(new_key.sum())
        end = End(int(prefix[-1]), int(key[-1]), int(before[-1] + n[-1]))
    if first:
        yield pa.RecordBatch.from_pylist([dict(zip(_END.names, (*first, end.prefix, end.key, end.rows, prefixes == 1, *head)))], schema=_END)


_END = pa.schema([(RANGE, pa.int32()), ("first_prefix", pa.int64()), ("first_key", pa.int64()), ("last_prefix", pa.int64()), ("last_key", pa.int64()),
                  ("rows", pa.int64()), ("one_prefix", pa.bool_()), ("head_prefix", pa.int64()), ("head_rows", pa.int64()),
                  ("head_in_first_prefix", pa.bool_()), ("head_in_first_key", pa.bool_())])
_END_SQL = (f"{RANGE} int, first_prefix long, first_key long, last_prefix long, last_key long, rows long, one_prefix boolean, "
            "head_prefix long, head_rows long, head_in_first_prefix boolean, head_in_first_key boolean")


def _range_starts(ranged: DataFrame, size: int) -> dict[int, End]:
    """What comes before each range. The driver sees one row of numbers for each."""
    starts, end = {}, End()
    for r in sorted(ranged.select(RANGE, "_prefix", "_key", "n_src").mapInArrow(_range_end, _END_SQL).collect()):
        starts[r[RANGE]] = end
        carried = end.rows if end.prefix == r.first_prefix else 0
        chunk = end.chunk
        if r.head_prefix is not None and not (r.head_in_first_key and end.key == r.first_key):
            chunk = (r.head_prefix, (r.head_rows + carried * r.head_in_first_prefix) // size)
        end = End(r.last_prefix, r.last_key, r.rows + carried * r.one_prefix, chunk)
    return starts


def place(keyed: DataFrame, chunk_by: Sequence[str], size: int, n_ranges: int | None = None) -> DataFrame:
    """``keyed`` with ``chunk_idx``, the chunk that each row falls in.

    ``keyed`` is stored or cheap; it has the chunk key and ``n_src``, the number of source rows that each
    row stands for (0 for keys that only the target holds). ``chunk_idx`` numbers the non-empty
    ``(prefix, floor((rank - 1) / size))`` pairs from 1 in key order. A row belongs to the chunk
    with the largest lower bound at or below its chunk key, or to chunk 1 when there is
    none, so target keys outside the source's extent still land in a chunk.
    """
    if size < 1:
        raise ValueError("chunk size must be at least 1")
    chunk_by = list(chunk_by)
    hashes = {"_prefix": xxhash_row(keyed, chunk_by[:-1]) if chunk_by[:-1] else F.lit(0).cast("long"), "_key": xxhash_row(keyed, chunk_by)}
    # Of a chunk key's rows one with source rows comes first, so it tells whether the key opens a chunk.
    ranged = in_ranges(keyed.withColumns(hashes), [*chunk_by, F.col("n_src") == 0], n_ranges).drop("_at")
    starts = _range_starts(ranged, size)

    def placed(batches):
        end, chunks = None, 0
        for batch in batches:
            if not len(batch):
                continue
            end = end or starts[batch.column(RANGE)[0].as_py()]
            prefix, key, n = _columns(batch)
            before = _rows_before(n, _changes(prefix, end.prefix), end.rows)
            heads = np.flatnonzero(_changes(key, end.key) & (n > 0))
            opens, chunk = np.zeros(len(n), np.int64), end.chunk
            if len(heads):
                owner, bucket = prefix[heads], before[heads] // size
                opens[heads] = _changes(owner, chunk and chunk[0]) | _changes(bucket, chunk and chunk[1])
                chunk = (int(owner[-1]), int(bucket[-1]))
            yield batch.append_column("_chunk", pa.array(chunks + np.cumsum(opens)))
            chunks += int(opens.sum())
            end = End(int(prefix[-1]), int(key[-1]), int(before[-1] + n[-1]), chunk)

    chunked = materialize(ranged.mapInArrow(placed, T.StructType([*ranged.schema.fields, T.StructField("_chunk", T.LongType())])))
    numbered = with_offsets(chunked, F.max("_chunk"), "_earlier")
    return numbered.select(*keyed.columns, F.greatest(F.col("_earlier") + F.col("_chunk"), F.lit(1)).alias("chunk_idx"))


def per_chunk(placed: DataFrame, chunk_by: Sequence[str], *sums: Column) -> DataFrame:
    """One row for each chunk: ``chunk_idx``, the prefix columns, ``lo_<c>`` and ``hi_<c>``, and ``sums``.

    ``c`` is the last chunk column; bounds are those of the source rows.
    """
    chunk_by = list(chunk_by)
    own = F.when(F.col("n_src") > 0, F.struct(*chunk_by))
    *prefix, last = chunk_by
    found = placed.groupBy("chunk_idx").agg(F.min(own).alias("_lo"), F.max(own).alias("_hi"), *sums)
    return found.select("chunk_idx", *[F.col("_lo")[p].alias(p) for p in prefix], F.col("_lo")[last].alias(f"lo_{last}"),
                        F.col("_hi")[last].alias(f"hi_{last}"), *found.columns[3:])


def plan_chunks(df: DataFrame, chunk_by: Sequence[str], size: int = 1000, n_ranges: int | None = None) -> DataFrame:
    """The chunk plan of one table: ``chunk_idx``, prefix columns, ``lo_<c>``, ``hi_<c>``, ``n_rows``.

    Counts add up to the table and ranges do not overlap.
    """
    keyed = materialize(df.groupBy(*chunk_by).agg(F.count("*").alias("n_src")))
    return per_chunk(place(keyed, chunk_by, size, n_ranges), chunk_by, F.sum("n_src").alias("n_rows"))


def checksum_sum(hi: str, lo: str):
    """The exact sum of 64-bit hashes from the sums of their high and low 32-bit halves."""
    return (F.col(hi).cast("decimal(38,0)") * F.lit(4294967296).cast("decimal(38,0)")
            + F.col(lo).cast("decimal(38,0)")).cast("decimal(38,0)")


def hash_halves(h: str):
    """High (signed) and low (unsigned) 32-bit halves of a 64-bit hash; their sums cannot overflow."""
    return F.shiftright(F.col(h), 32), F.col(h).bitwiseAND(F.lit(0xFFFFFFFF))
