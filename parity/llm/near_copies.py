"""Groups near copies by DartMinHash signatures.

A text is a weighted set: its runs of ``words`` words, each with its number of occurrences. Every
unit of weight is a column of a plane that hashed darts hit at random heights, the same in each text
that has it. Each dart belongs to one coordinate of the signature, where the lowest dart wins, so two
texts agree in a coordinate as often as their weighted Jaccard similarity says. Only columns that
lie low need a look, so long texts cost little more than one pass.

Different texts that agree in a whole band of coordinates form a group. Groups may be of any size, so no
task makes all pairs of one. First every text is compared only with the first of its group that it may be like; in a
group of copies that joins them all. Groups that still hold several classes are then compared in full inside tasks, large
ones in blocks, and only links come out, fewer than there are texts.

One byte of each coordinate tells most pairs' similarity clearly enough; all others are compared by their runs of words.

Defined results: texts of fewer than ``words`` words are one run, those without words all equal; a
null ``doc_id`` counts as the largest id; equal rows get equal classes; other columns are ignored.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parity.llm import packed, text as t
from parity.llm.components import components

BANDS, BAND_ROWS = 32, 5
COORDINATES = BANDS * BAND_ROWS
#: The estimate's standard error is about 0.03 at 0.8; only pairs this far from the wanted similarity are settled by it.
DOUBT = 0.13
BLOCK_PLACES = 1 << 18
#: Texts of a group that meet in one task in the full comparison; of a larger group, every two blocks of this size do.
BLOCK_TEXTS = 1024

PLACE = np.dtype([("key", np.uint64), ("rank", np.int64), ("row", np.int64), ("text", np.int64), ("seen", np.uint8, COORDINATES)])
EDGE = np.dtype([("rank", np.int64), ("row", np.int64), ("rank2", np.int64), ("row2", np.int64)])
EDGE_SCHEMA = "rank long, row long, rank2 long, row2 long"
#: What the first comparison of a group says: two texts are near copies, may be, or the group needs a full comparison.
LINKED, IN_DOUBT, OPEN = range(3)


def _uniform(h: np.ndarray) -> np.ndarray:
    return (h >> np.uint64(11)) * 2.0**-53


def signatures(columns: np.ndarray, text: np.ndarray, n: int) -> np.ndarray:
    """The lowest dart of each coordinate for ``n`` texts; ``columns``: distinct hashes of weight 1."""
    lowest = np.full((n, COORDINATES), np.inf)
    low, high, layer = 0.0, 1 / 64, 1
    while len(columns):
        area = high - low
        h = t.mix(columns + np.uint64(layer * 0xD6E8FEB86659FD93 % 2**64))
        u = _uniform(h)
        hit = np.flatnonzero(u > np.exp(-area))  # how many darts a column gets in a layer: Poisson
        counts = np.arange(1, int(area + 12 * area**0.5) + 12)
        chance = np.exp(np.cumsum(np.log(area / counts)) - area)
        darts = 1 + np.searchsorted(np.exp(-area) + np.cumsum(chance), u[hit])
        column = np.repeat(hit, darts)
        number = np.arange(len(column)) - np.repeat(np.cumsum(darts) - darts, darts)
        h = t.mix(h[column] + number.astype(np.uint64) * np.uint64(0xA0761D6478BD642F) + np.uint64(1))
        coordinate = (h & np.uint64(0xFFFFF)).astype(np.int64) * COORDINATES >> 20
        np.minimum.at(lowest.ravel(), text[column] * COORDINATES + coordinate, low + area * _uniform(t.mix(h)))
        unfinished = np.isinf(lowest).any(axis=1)[text]
        columns, text = columns[unfinished], text[unfinished]
        low, high, layer = high, high * 4, layer + 1
    return lowest


def _units(piece: t.Piece, words: int) -> tuple[np.ndarray, np.ndarray]:
    """A hash of each unit of weight, and its text: a run of words and how often it stood before."""
    hashes = piece.find_words().word_hashes()
    at, text = piece.windows(words)
    runs = t.run_hashes(hashes, words)[at]
    short = np.flatnonzero(piece.word_counts < words)
    whole = np.array([t.run_hashes(hashes[a:b], b - a)[0] if b > a else 1 for a, b in zip(piece.first[short], piece.first[short + 1])], np.uint64)
    runs, text = np.concatenate([runs, whole]), np.concatenate([text, short])
    order = np.lexsort((runs, text))
    runs, text = runs[order], text[order]
    new = np.append(True, (runs[1:] != runs[:-1]) | (text[1:] != text[:-1]))[:len(runs)]
    start = np.flatnonzero(new)
    occurrence = np.arange(len(runs)) - start[np.cumsum(new) - 1]
    return t.mix(runs + occurrence.astype(np.uint64)), text


def _signed(batches, words: int):
    """Pieces with their texts' signatures, as bits."""
    for piece in t.pieces(batches):
        yield piece, signatures(*_units(piece, words), len(piece.batch)).view(np.uint64)


def _bands(signature: np.ndarray) -> np.ndarray:
    keys = np.zeros((len(signature), BANDS), np.uint64)
    for i in range(BAND_ROWS):
        keys = t.mix(keys + signature[:, i::BAND_ROWS])
    return t.mix(keys + np.arange(BANDS, dtype=np.uint64))


def _estimate(seen: np.ndarray, one: np.ndarray) -> np.ndarray:
    share = np.count_nonzero(seen == one, axis=-1) / COORDINATES
    return (share - 1 / 256) / (1 - 1 / 256)


def _edges(places: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    edges = np.empty(len(a), EDGE)
    edges["rank"], edges["row"], edges["rank2"], edges["row2"] = places["rank"][a], places["row"][a], places["rank"][b], places["row"][b]
    return np.unique(edges)


def _join_equal(places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Edges between equal texts of one band, and the first of each, sorted by band."""
    places = places[np.lexsort((places["row"], places["rank"], places["text"], places["key"]))]
    new = np.append(True, (places["key"][1:] != places["key"][:-1]) | (places["text"][1:] != places["text"][:-1]))[:len(places)]
    first = np.flatnonzero(new)[np.cumsum(new) - 1]
    return _edges(places, np.flatnonzero(~new), first[~new]), places[new]


def _first_links(places: np.ndarray, similarity: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Links, pairs in doubt, and the places of groups that these may not settle; each text is in one pair of its group at most."""
    equal, places = _join_equal(places)
    cuts = np.flatnonzero(np.append(True, places["key"][1:] != places["key"][:-1])[:len(places)])
    linked, doubtful, unsettled = [np.zeros((2, 0), int)], [np.zeros((2, 0), int)], [np.zeros(0, int)]
    seen, ends = places["seen"], np.append(cuts[1:], len(places))
    for first, last in zip(cuts[ends - cuts > 1], ends[ends - cuts > 1]):
        unseen, heads, doubts = np.arange(first, last), 0, 0
        while len(unseen):
            head, unseen, heads = unseen[0], unseen[1:], heads + 1
            estimate = _estimate(seen[unseen], seen[head])
            sure, near = estimate >= similarity + DOUBT, estimate > similarity - DOUBT
            if near.any():
                linked.append(np.stack([unseen[sure], np.full(np.count_nonzero(sure), head)]))
                maybe = unseen[near & ~sure]
                doubtful.append(np.stack([maybe, np.full(len(maybe), head)]))
                doubts += len(maybe)
                unseen = unseen[~near]
        if doubts or 1 < heads < last - first:
            unsettled.append(np.arange(first, last))
    return (np.concatenate([equal, _edges(places, *np.concatenate(linked, axis=1))]), _edges(places, *np.concatenate(doubtful, axis=1)),
            places[np.concatenate(unsettled)])


def similarities(batch: pa.RecordBatch, words: int) -> np.ndarray:
    """The exact weighted Jaccard similarity of ``text`` and ``text2`` in each row."""
    sides, sizes = [], []
    for name in ("text", "text2"):
        units, row, low = [], [], 0
        for piece in t.pieces([batch], name):
            unit, text = _units(piece, words)
            units.append(unit)
            row.append(text + low)
            low += len(piece.batch)
        row = np.concatenate(row)
        sides.append((np.concatenate(units), row))
        sizes.append(np.bincount(row, minlength=len(batch)))
    units, row = map(np.concatenate, zip(*sides))
    order = np.lexsort((units, row))
    units, row = units[order], row[order]
    both = np.bincount(row[1:][(units[1:] == units[:-1]) & (row[1:] == row[:-1])], minlength=len(batch))
    return both / (sizes[0] + sizes[1] - both)


def _common(one: np.ndarray, others: list[np.ndarray]) -> np.ndarray:
    """How many values each of ``others`` shares with ``one``, all sorted and without repeats."""
    values = np.concatenate(others)
    place = np.minimum(np.searchsorted(one, values), len(one) - 1)
    return np.add.reduceat(one[place] == values, np.cumsum([0, *map(len, others[:-1])]))


def group_links(group: pa.Table, similarity: float) -> list[tuple[int, int]]:
    """Places of texts whose links join the classes of one group, or of two of its blocks.

    Texts that share several bands meet in several groups; runs of words are compared in the first of them alone.
    """
    own, part = group.column("class").to_numpy().copy(), group.column("part").to_numpy()
    seen = np.frombuffer(b"".join(group.column("seen").to_pylist()), np.uint8).reshape(-1, COORDINATES)
    keys = np.frombuffer(b"".join(group.column("keys").to_pylist()), np.int64).reshape(-1, BANDS)
    units = [np.frombuffer(u, np.uint64) for u in group.column("units").to_pylist()]
    sizes, key, links = np.array([len(u) for u in units]), group.column("key")[0].as_py(), []
    across = part.min() != part.max()
    for i in range(len(own) - 1):
        apart = i + 1 + np.flatnonzero((own[i + 1:] != own[i]) & (part[i + 1:] != part[i] if across else True))
        if not len(apart):
            continue
        estimate = _estimate(seen[apart], seen[i])
        near, doubt = apart[estimate >= similarity + DOUBT], apart[abs(estimate - similarity) < DOUBT]
        same = keys[doubt] == keys[i]
        doubt = doubt[keys[i][same.argmax(axis=1)] == key]
        if len(doubt):
            both = _common(units[i], [units[j] for j in doubt])
            near = np.append(near, doubt[both >= similarity * (sizes[i] + sizes[doubt] - both)])
        for j in near:
            if own[j] != own[i]:
                links.append((i, j))
                own[own == own[j]] = own[i]
    return links


def _wanted_texts(docs: DataFrame, rows: DataFrame) -> DataFrame:
    """``row, text`` of the given rows, each once."""
    marks = rows.distinct().withColumn("spans", F.lit(True))
    return t.with_spans(docs.select("row", "text", F.col("row").alias("own")), marks).where("spans").select(F.col("own").alias("row"), "text").dropDuplicates(["row"])


def _compared(pairs: DataFrame, docs: DataFrame, words: int, similarity: float) -> DataFrame:
    """Those of ``pairs`` that have the wanted similarity, by their runs of words."""
    def compared(batches):
        for batch in batches:
            if len(batch):
                yield batch.filter(pa.array(similarities(batch, words) >= similarity)).select(EDGE.names)

    texts = _wanted_texts(docs, pairs.select(F.explode(F.array("row", "row2")).alias("row")))
    both = pairs.join(texts, "row").join(texts.toDF("row2", "text2"), "row2")
    return both.select(*EDGE.names, "text", "text2").mapInArrow(compared, EDGE_SCHEMA)


def _links_within(places: DataFrame, docs: DataFrame, words: int, similarity: float) -> DataFrame:
    """Links between the classes of each group of ``places(key, n, rank, row, class)``."""
    def signed(batches):
        for piece in t.pieces(batches):
            units, row = _units(piece, words)
            signature = signatures(units, row, len(piece.batch)).view(np.uint64)
            order = np.lexsort((units, row))
            bounds, units = np.searchsorted(row[order], np.arange(len(piece.batch) + 1)), units[order]
            values = (t.mix(signature) & np.uint64(255)).astype(np.uint8), _bands(signature), [units[a:b] for a, b in zip(bounds, bounds[1:])]
            yield pa.RecordBatch.from_arrays([piece.batch.column("row"), *(pa.array([v.tobytes() for v in column], pa.binary()) for column in values)],
                                             names=["row", "seen", "keys", "units"])

    texts = _wanted_texts(docs, places.select("row")).mapInArrow(signed, "row long, seen binary, keys binary, units binary")
    blocks = F.ceil(F.col("n") / BLOCK_TEXTS)
    others = F.transform(F.sequence(F.lit(0), blocks - 1), lambda other: F.struct(F.least(other, "part").alias("low"), F.greatest(other, "part").alias("high")))
    rows = places.withColumn("part", F.pmod(F.xxhash64("row"), blocks)).withColumn("met", F.explode(others)).join(texts, "row")

    def linked(group: pa.Table) -> pa.Table:
        one, other = np.array(group_links(group, similarity), int).reshape(-1, 2).T
        ends = [group.column(name).to_numpy()[end] for end in (one, other) for name in ("rank", "row")]
        return pa.table(dict(zip(EDGE.names, ends)))

    return rows.groupBy("key", "met").applyInArrow(linked, EDGE_SCHEMA)


def near_copy_links(docs: DataFrame, words: int, similarity: float) -> DataFrame:
    """``rank, row, rank2, row2``: enough links between near copies to connect each class."""
    bits = packed.range_bits(docs)

    def keys(batches):
        for _, signature in _signed(batches, words):
            yield _bands(signature).ravel(), np.repeat(np.arange(len(signature)), BANDS)

    shared = packed.shared_keys(docs.select("text"), keys, bits)

    def places(batches):
        for piece, signature in _signed(batches, words):
            band = _bands(signature)
            text, number = np.nonzero(shared.may_hold(band))
            out = np.empty(len(text), PLACE)
            out["key"], out["seen"] = band[text, number], (t.mix(signature) & np.uint64(255)).astype(np.uint8)[text]
            out["rank"], out["row"], out["text"] = (piece.column(name)[text] for name in ("rank", "row", "content"))
            yield (out,)

    def local(batches):
        for (found,) in packed.blocks(places(batches), BLOCK_PLACES):
            edges, rest = _join_equal(found)
            yield packed.tagged(packed.scatter(rest, rest["key"], bits), 0)
            yield packed.tagged(packed.scatter(edges, edges["row"].astype(np.uint64), 4), 1)

    def meet(group: pa.Table) -> pa.Table:
        linked, doubtful, unsettled = _first_links(packed.gather(group, PLACE), similarity)
        members = np.zeros(len(unsettled), EDGE)
        members["rank"], members["row"], members["row2"] = unsettled["rank"], unsettled["row"], unsettled["key"].view(np.int64)
        parts = (linked, LINKED), (doubtful, IN_DOUBT), (members, OPEN)
        return pa.concat_tables([_table(part).append_column("kind", pa.array(np.full(len(part), kind), pa.int32())) for part, kind in parts])

    def unpacked(batches):
        for batch in batches:
            yield from _table(packed.gather(pa.Table.from_batches([batch]), EDGE)).to_batches()

    sent = docs.withColumn("content", F.xxhash64("text")).mapInArrow(local, packed.SCHEMA + ", kind int").checkpoint()
    shared.bits.destroy()  # what it chose is written down
    found = sent.where("kind = 0").select("bucket", "records").groupBy("bucket").applyInArrow(meet, EDGE_SCHEMA + ", kind int").checkpoint()
    pairs = found.where(F.col("kind") == IN_DOUBT).groupBy(*EDGE.names).agg(F.count("*").alias("bands"))
    pairs = pairs.groupBy("rank", "row").agg(F.max_by(F.struct("rank2", "row2"), F.struct("bands", "row2")).alias("other")).select("rank", "row", "other.*")
    equal = sent.where("kind = 1").select("records").mapInArrow(unpacked, EDGE_SCHEMA)
    links = found.where(F.col("kind") == LINKED).drop("kind").unionByName(equal).unionByName(_compared(pairs.checkpoint(), docs, words, similarity))
    classes = link_components(links).checkpoint()

    members = found.where(F.col("kind") == OPEN).select("rank", "row", F.col("row2").alias("key"))
    members = members.join(classes.select("row", F.col("row2").alias("class")), "row", "left").withColumn("class", F.coalesce("class", "row"))
    several = members.groupBy("key").agg(F.min("class").alias("low"), F.max("class").alias("high"), F.count("*").alias("n")).where("low < high")
    rest = members.join(several.select("key", "n"), "key").checkpoint()
    return classes.unionByName(_links_within(rest, docs, words, similarity))


def link_components(links: DataFrame) -> DataFrame:
    """Links from each text to the first of its class."""
    ends = (F.struct(F.col(rank).alias("rank"), F.col(row).alias("row")) for rank, row in (("rank", "row"), ("rank2", "row2")))
    found = components(links.select(*(end.alias(name) for end, name in zip(ends, "ab"))))
    return found.select("node.*", F.col("component.rank").alias("rank2"), F.col("component.row").alias("row2"))


def _table(edges: np.ndarray) -> pa.Table:
    return pa.table({name: np.ascontiguousarray(edges[name]) for name in EDGE.names})


def near_copy_classes(docs: DataFrame, words: int = 5, similarity: float = 0.8, keep: list[str] | None = None) -> DataFrame:
    """``doc, row, class_id, first`` for each row of ``docs``.

    ``doc`` holds the columns of ``docs``, or those in ``keep``; ``class_id`` is the smallest
    ``doc_id`` of its class of near copies, and ``first`` tells the text that has it. Only equal
    rows share ``row``.
    """
    rows = t.ranked(docs).select("rank", "row", "text")
    found = link_components(near_copy_links(rows, words, similarity)).select("row", F.col("rank2").alias("class_id")).distinct()
    keyed = docs.select(F.struct(*(docs[c] for c in keep or docs.columns)).alias("doc"), docs["doc_id"].alias("id"), t.row_key(docs).alias("row"))
    class_id = F.when(F.col("class_id").isNull(), F.col("id")).when(F.col("class_id") < t.NO_ID, F.col("class_id"))
    return keyed.join(found, "row", "left").select("doc", "row", class_id.alias("class_id"), F.isnull("class_id").alias("first"))


def drop_near_copies(docs: DataFrame, words: int = 5, similarity: float = 0.8) -> DataFrame:
    """One row of ``docs`` for each class of near copies: the one with the smallest ``doc_id``."""
    return near_copy_classes(docs, words, similarity).where("first").dropDuplicates(["row"]).select("doc.*")


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """The class of near copies that each document belongs to: five-word runs, similarity 0.8 or more."""
    return near_copy_classes(t.load(spark, folder, "documents"), keep=["doc_id"]).select("doc.doc_id", "class_id", "first")
