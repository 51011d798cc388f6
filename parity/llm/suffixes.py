"""Removes byte strings that an earlier document already holds, by a suffix order of many texts.

Texts are cut where a 50-byte window changes its smallest hashed 20-byte string: equal windows
then lie in segments of the same key, and only segments whose key stands in several texts are
compared. Of a key range, the segments' Burrows-Wheeler transform and longest common prefixes are
built column-wise: each round puts one more symbol of every segment, from its last to its first,
in front of its suffix. Neighbours with a common prefix of ``length`` bytes or more hold the same
string. The rounds keep their state in arrays, since a key range is small; what lies between
tasks is in Spark's shuffle files.

Defined results: a null text is empty; a null ``doc_id`` counts as the largest id, and documents
of the same id never remove from each other; texts shorter than ``length`` bytes lose nothing;
repeated rows get equal results; other columns are ignored.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parity.llm import packed, text as t

SEED_BYTES = 20
BLOCK_SEGMENTS = 1 << 17
BATCH_SEGMENTS = 1 << 12
_PLACES = 256
_SUFFIX = np.dtype({"names": ["symbol", "common", "place"], "formats": [np.uint8, np.uint8, np.int32], "offsets": [0, 1, 4], "itemsize": 8})
_KEPT = pa.schema([("doc_id", pa.int64()), ("n_bytes", pa.int64()),
                   ("removed", pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))), ("kept", pa.binary())])


def suffix_order(symbols: np.ndarray, sizes: np.ndarray, cap: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All suffixes of many short strings in order: string, offset, common prefix with the one before.

    ``symbols``: one row of values 1 to 255 for each string, of which the first ``sizes`` (255 at most) count;
    common prefixes are told up to ``cap``, 254 at most.
    """
    n = len(symbols)
    # For each suffix in order: the symbol in front of it (the transform; 0: none yet), the common prefix, its place.
    state = np.zeros(n, _SUFFIX)
    state["place"] = np.arange(n) * _PLACES + sizes
    at = np.arange(n)  # of each string's longest suffix so far
    for column in range(1, int(sizes.max(initial=0)) + 1):
        active = np.flatnonzero(sizes >= column)
        state["symbol"][at[active]] = symbols[active, sizes[active] - column]
        preceding, common = np.ascontiguousarray(state["symbol"]), np.ascontiguousarray(state["common"])
        order = np.argsort(preceding, kind="stable")
        order = order[len(order) - np.count_nonzero(preceding):]  # suffixes with a symbol in front, by the new order
        order = order.astype(np.int32)
        place = np.empty(len(preceding), np.int32)
        place[order] = np.arange(len(order), dtype=np.int32)
        new = place[at[active]]
        old = np.ones(n + len(order), bool)
        old[n + new] = False
        grown = np.zeros(n + len(order), _SUFFIX)
        grown.view(np.uint64)[old] = state.view(np.uint64)
        grown["place"][n + new] = active * _PLACES + sizes[active] - column
        changed = np.concatenate([new, new + 1])  # the new suffixes and those behind them
        changed = changed[changed < len(order)]
        before = np.maximum(changed - 1, 0)
        same = (changed > 0) & (preceding[order[changed]] == preceding[order[before]])
        value = np.zeros(len(changed), np.uint8)
        value[same] = np.minimum(_smallest(common, order[before[same]] + 1, order[changed[same]]), cap - 1) + 1
        grown["common"][n + changed] = value
        state = grown
        at[active] = n + new
    return state["place"] // _PLACES, state["place"] % _PLACES, state["common"]


def _smallest(values: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """The smallest of ``values[low..high]``, ends included, for many ranges."""
    level = np.frexp((high - low + 1).astype(np.float64))[1] - 1
    out = np.empty(len(low), values.dtype)
    for k in range(int(level.max(initial=-1)) + 1):
        if k:
            half = 1 << (k - 1)
            values = np.minimum(values[:-half], values[half:])
        own = np.flatnonzero(level == k)
        out[own] = np.minimum(values[low[own]], values[high[own] - (1 << k) + 1])
    return out


class _Matcher:
    """Finds segments and settles which of their windows an earlier text holds."""

    def __init__(self, length: int):
        self.length, self.reach = length, length - SEED_BYTES + 1
        self.width = length + self.reach - 1
        self.kind = np.dtype([("key", np.uint64), ("content", np.uint64), ("rank", np.int64), ("row", np.int64), ("at", np.int32),
                              ("size", np.uint8), ("data", np.uint8, self.width)])

    def segments(self, piece: t.Piece) -> tuple[np.ndarray, ...]:
        """Key, text row, start and end of each segment; no two texts share one."""
        data, bounds = piece.data, piece.bounds
        if len(data) < self.length:
            none = np.zeros(0, np.int64)
            return none.view(np.uint64), none, none, none
        smallest = t.fixed_hashes(data, SEED_BYTES)
        step, left = 1, self.reach
        while left > 1:  # minima over 2, 4, 8 ... values, then over the rest
            take = min(step, left - 1)
            smallest = np.minimum(smallest[:-take], smallest[take:])
            left, step = left - take, step * 2
        inside = np.zeros(len(smallest) + 1, np.int8)
        whole = np.diff(bounds) >= self.length
        inside[bounds[:-1][whole]] = 1
        ends = bounds[1:][whole] - self.length + 1
        np.add.at(inside, ends, -1)
        inside = np.cumsum(inside[:-1], dtype=np.int8) > 0
        new = inside.copy()
        new[1:] &= (smallest[1:] != smallest[:-1]) | ~inside[:-1]
        new[bounds[:-1][whole]] = True
        start = np.flatnonzero(new)
        row = np.searchsorted(bounds, start, "right") - 1
        stop = np.minimum(np.append(start[1:], len(smallest)), bounds[row + 1] - self.length + 1)
        parts = -(-(stop - start) // self.reach)  # periodic texts keep a smallest hash for long
        which = np.repeat(np.arange(len(start)), parts)
        first = start[which] + (np.arange(len(which)) - np.repeat(np.cumsum(parts) - parts, parts)) * self.reach
        last = np.minimum(first + self.reach, stop[which]) + self.length - 1
        return t.mix(smallest[first]), row[which], first, last  # smallest hashes lie close to 0; key ranges want them spread

    def settle_equal_segments(self, found: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Marks segments that a smaller rank has whole; leaves one of each content."""
        order = np.lexsort((found["rank"], found["content"]))
        found = found[order]
        new = np.append(True, found["content"][1:] != found["content"][:-1])[:len(found)]
        late = found["rank"] > found["rank"][new][np.cumsum(new) - 1]
        gone = found[late]
        return packed.runs(gone["row"], gone["at"], gone["at"] + gone["size"]), found[~late]

    def settle_windows(self, found: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Marks every string of ``length`` bytes that a smaller rank has too."""
        marks, found = self.settle_equal_segments(found)
        found = found[np.argsort(found["key"], kind="stable")]
        key = found["key"]
        differs = key[1:] != key[:-1]
        paired = np.zeros(len(found), bool)
        paired[1:] |= ~differs
        paired[:-1] |= ~differs
        found = found[paired]
        key = found["key"]
        edges = np.append(np.flatnonzero(np.append(True, key[1:] != key[:-1])), len(found)) if len(found) else np.zeros(1, int)
        marks, low = [marks], 0
        while low < len(found):
            high = max(edges[np.searchsorted(edges, low + BATCH_SEGMENTS, "right") - 1], edges[np.searchsorted(edges, low, "right")])
            part = found[low:high]
            owner, offset, common = suffix_order(part["data"] + np.uint8(1), part["size"].astype(np.int64), self.length)
            long = part["size"][owner] - offset >= self.length
            places = np.empty(np.count_nonzero(long), packed.PLACE)
            places["key"] = np.cumsum(common < self.length)[long]
            owner = owner[long]
            places["rank"], places["row"], places["at"] = part["rank"][owner], part["row"][owner], part["at"][owner] + offset[long]
            marks.append(packed.settle_equal_keys(places, self.length)[0])
            low = high
        marks = np.concatenate(marks)
        return packed.runs(marks["row"], marks["start"], marks["end"]), found[:0]


def repeated_strings(docs: DataFrame, length: int) -> DataFrame:
    """``row, spans``: byte intervals of strings that a smaller ``rank`` has too, of rows that have any."""
    matcher, bits = _Matcher(length), packed.range_bits(docs)

    def keys(batches):
        for piece in t.pieces(batches):
            yield matcher.segments(piece)[:2]

    shared = packed.shared_keys(docs.select("text"), keys, bits)

    def places(batches):
        for piece in t.pieces(batches):
            key, row, start, end = matcher.segments(piece)
            maybe = np.flatnonzero(shared.may_hold(key))
            row, start, end = row[maybe], start[maybe], end[maybe]
            out = np.zeros(len(maybe), matcher.kind)
            out["key"], out["at"], out["size"] = key[maybe], start - piece.bounds[row], end - start
            out["content"] = t.span_hashes(piece.data, start, end)
            out["rank"], out["row"] = piece.column("rank")[row], piece.column("row")[row]
            column = np.arange(matcher.width)
            for low in range(0, len(maybe), 1 << 14):
                part = slice(low, low + (1 << 14))
                at = start[part, None] + column
                out["data"][part] = np.where(at < end[part, None], piece.data[np.minimum(at, len(piece.data) - 1)], 0)
            yield out

    return packed.mark_later(docs, places, matcher.kind, bits, matcher.settle_equal_segments, matcher.settle_windows, BLOCK_SEGMENTS)


def remove_repeated_strings(docs: DataFrame, length: int = 50) -> DataFrame:
    """One row for each row of ``docs``: ``doc_id, n_bytes, removed, kept``.

    ``removed`` lists byte intervals of the UTF-8 text, end exclusive, longest and apart; ``kept``
    holds the other bytes, which need not be whole characters.
    """
    rows = t.ranked(docs)

    def kept(batches):
        for batch in batches:
            out = {name: [] for name in _KEPT.names}
            for doc_id, text, spans in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "text", "spans"))):
                data, parts, low = text.encode(), [], 0
                for span in spans or []:
                    parts.append(data[low:span["start"]])
                    low = span["end"]
                for name, value in zip(_KEPT.names, (doc_id, len(data), spans or [], b"".join([*parts, data[low:]]))):
                    out[name].append(value)
            yield pa.RecordBatch.from_pydict(out, schema=_KEPT)

    return t.with_spans(rows.select("doc_id", "row", "text"), repeated_strings(rows.select("rank", "row", "text"), length)).mapInArrow(
        kept, "doc_id long, n_bytes long, removed array<struct<start:int,end:int>>, kept binary")


def deduplicated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """What stays of each document's bytes once 50-byte strings of an earlier one are gone, as a digest."""
    kept = remove_repeated_strings(t.load(spark, folder, "documents"))
    return kept.select("doc_id", "n_bytes", (F.col("n_bytes") - F.length("kept")).cast("long").alias("n_removed"),
                       F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
