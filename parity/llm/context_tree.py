"""Scores texts with a context tree: how many bits per byte a corpus leads to expect.

Each byte is eight binary decisions. For a decision, the tree has a node for each context of none
to ``DEPTH`` preceding bytes, which counts zeros and ones. A node's Krichevsky-Trofimov estimate is
mixed with what its longer contexts say, in the proportion in which both explained the corpus
(context-tree weighting), so that all depths have a say.

Spark counts runs of bytes over the whole corpus and brings those together whose last context bytes are
equal. There the tree of all longer contexts, even those seen once, is whole; only contexts of up to
``TOP`` bytes are summed on the driver. The tree gives each run its probability. That table and the word
counts grow with the corpus and stay distributed: tasks hold the runs and words above a fixed share
of it, and look up the others by a shuffle.

Defined results: a null text is empty and has one token, the end; a null ``doc_id`` counts as the
empty text where ids are dealt out; without a corpus every bit is even; repeated rows get equal
results; other columns are ignored.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parity.llm import packed, text as t

DEPTH = 5
TOP = 1
#: Words and runs of bytes more frequent than one in so many are sent to every task.
RESOLUTION, RUN_RESOLUTION = 1 << 17, 1 << 22
HELD_GRAMS = 3 << 20
HELD_RECORDS = 1 << 19
MEMO_BITS = 21
EDGE_BYTE = 0xFF  # before and after each text; never in UTF-8
END_WORD = np.uint64(1)

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
COUNT = np.dtype([("key", np.uint64), ("n", np.int64)])
NODE = np.dtype([("key", np.uint64), ("zeros", np.int64), ("ones", np.int64)])
PARENT = np.dtype([*NODE.descr, ("below", np.float64)])
RUN = np.dtype([("key", np.uint64), ("n", np.int64), ("longer", np.float32, 8)])
VALUE = np.dtype([("key", np.uint64), ("log2", np.float32)])
ASKED_RUN = np.dtype([("key", np.uint64), ("text", np.uint64)])
ASKED = np.dtype([("key", np.uint64), ("text", np.uint64), ("n", np.int64)])
SCORED = np.dtype([("text", np.uint64), ("doc_id", np.int64), ("known_id", np.bool_), ("held_out", np.bool_), ("tokens", np.int64),
                   ("known", np.int64), ("base", np.float64), ("score", np.float64), ("bytes", np.int64)])
_OUT = "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double, bits_per_byte double"


def add_up(keys: np.ndarray, *counts: np.ndarray) -> tuple[np.ndarray, ...]:
    """Distinct sorted keys with the sums of their counts."""
    order = np.argsort(keys)
    keys = keys[order]
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[:len(keys)])
    return keys[first], *(np.add.reduceat(c[order], first) if len(first) else c for c in counts)


def grams(piece: t.Piece) -> tuple[np.ndarray, np.ndarray]:
    """For each byte and each text's end: it and the ``DEPTH`` bytes before it; and where each text begins."""
    sizes = np.diff(piece.bounds)
    place = np.arange(len(piece.data)) + np.repeat(np.arange(len(sizes)) * (DEPTH + 1) + DEPTH, sizes)
    data = np.full(len(piece.data) + len(sizes) * (DEPTH + 1), EDGE_BYTE, np.uint8)
    data[place] = _LOWER[piece.data]
    out = np.zeros(max(0, len(data) - DEPTH), np.uint64)
    for i in range(DEPTH + 1):
        out = out << np.uint64(8) | data[i:i + len(out)]
    inside = np.ones(len(out), bool)
    begins = piece.bounds[:-1] + np.arange(len(sizes)) * (DEPTH + 1)
    inside[(begins[1:, None] - 1 - np.arange(DEPTH)).ravel()] = False
    return out[inside], piece.bounds[:-1] + np.arange(len(sizes))


def _counted(parts, size: int = HELD_GRAMS):
    """Sums (keys, counts) over a task, given out when many distinct keys have gathered."""
    held, n, merged = [], 0, 0
    for part in parts:
        held.append(part)
        n += len(part[0])
        if n > merged + size:
            held = [add_up(*map(np.concatenate, zip(*held)))]
            n = merged = len(held[0][0])
            if merged > size:
                yield held[0]
                held, n, merged = [], 0, 0
    if held:
        yield add_up(*map(np.concatenate, zip(*held)))


def _packed(kind, *columns) -> np.ndarray:
    out = np.empty(len(columns[0]), kind)
    for name, column in zip(kind.names, columns):
        out[name] = column
    return out


def _log_gamma(x: np.ndarray) -> np.ndarray:
    y = x + 8
    return (y - 0.5) * np.log(y) - y + 0.9189385332046727 + 1 / (12 * y) - 1 / (360 * y**3) - sum(np.log(x + i) for i in range(8))


def _log_estimate(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Log of the Krichevsky-Trofimov probability of any one order of so many zeros and ones."""
    return _log_gamma(zeros + 0.5) + _log_gamma(ones + 0.5) - _log_gamma(zeros + ones + 1.0) - np.log(np.pi)


def _shorter(keys: np.ndarray, depth: int) -> np.ndarray:
    """The nodes above those of ``depth``."""
    return keys & np.uint64((1 << 8 * depth) - 1) | np.uint64(1 << 8 * depth)


def _node_keys(runs: np.ndarray, depth: int, bit: int) -> np.ndarray:
    """A node's key: a leading 1, its context's bytes, then a 1 and the bits decided before."""
    context = runs >> np.uint64(8) & np.uint64((1 << 8 * depth) - 1) | np.uint64(1 << 8 * depth)
    return context << np.uint64(8) | np.uint64(1 << bit) | (runs & np.uint64(0xFF)) >> np.uint64(8 - bit)


def _is_set(runs: np.ndarray, bit: int) -> np.ndarray:
    return runs >> np.uint64(7 - bit) & np.uint64(1) > 0


class ContextTree:
    """Weighted nodes of the depths from ``top`` on, sorted by key.

    ``below`` has for each node what longer contexts outside ``nodes`` make of its decisions, as a log.
    """

    def __init__(self, nodes: np.ndarray, top: int = 0, below: np.ndarray | None = None):
        self.key, self.top = nodes["key"], top
        zeros, ones = nodes["zeros"].astype(float), nodes["ones"].astype(float)
        self.depth = (np.frexp(np.maximum(self.key, 1).astype(float))[1] - 1) // 8 - 1
        below = np.zeros(len(nodes)) if below is None else below.copy()
        self.own = np.ones(len(nodes))
        estimate = _log_estimate(zeros, ones)
        self.weighted = estimate.copy()
        for d in range(DEPTH, top - 1, -1):
            at = np.flatnonzero(self.depth == d)
            if d < DEPTH:
                self.weighted[at] = np.logaddexp(estimate[at], below[at]) - np.log(2)
                self.own[at] = np.exp(estimate[at] - np.log(2) - self.weighted[at])
            if d > top:
                np.add.at(below, np.searchsorted(self.key, _shorter(self.key[at], d)), self.weighted[at])
        self.one = (ones + 0.5) / (zeros + ones + 1)

    def chance(self, runs: np.ndarray, bit: int, longer: np.ndarray | float = 0.5) -> np.ndarray:
        """Probability of one bit of each run's last byte; ``longer``: what contexts longer than the tree's say."""
        path, active = [], np.arange(len(runs) if len(self.key) else 0)
        for depth in range(self.top, DEPTH + 1):  # a context is there only if the shorter one is
            keys = _node_keys(runs[active], depth, bit)
            found = np.minimum(np.searchsorted(self.key, keys), len(self.key) - 1)
            there = self.key[found] == keys
            active = active[there]
            path.append((active, found[there]))
        chance, is_set = np.full(len(runs), longer, float), _is_set(runs, bit)
        for at, node in reversed(path):
            chance[at] = self.own[node] * np.where(is_set[at], self.one[node], 1 - self.one[node]) + (1 - self.own[node]) * chance[at]
        return chance

    def log2(self, runs: np.ndarray, longer: np.ndarray | None = None) -> np.ndarray:
        """Log2 probability of each run's last byte after the others."""
        return sum(np.log2(self.chance(runs, bit, 0.5 if longer is None else longer[:, bit])) for bit in range(8))


def run_values(docs: DataFrame, often: int, bits: int) -> tuple[DataFrame, np.ndarray]:
    """The log2 probability of each run in ``docs(text, learnt)``, as the texts with ``learnt`` lead to expect.

    Gives packed ``VALUE`` records by key range (``bits``), and those of runs seen more than ``often`` times.
    """
    spark = docs.sparkSession

    def count(batches):
        def parts():
            for piece in t.pieces(batches):
                runs, learnt = grams(piece)[0], np.repeat(piece.column("learnt"), np.diff(piece.bounds) + 1)
                yield np.unique(runs[learnt], return_counts=True)
                others = np.unique(runs[~learnt])  # they teach nothing, but their values will be asked for
                yield others, np.zeros(len(others), np.int64)
        for keys, n in _counted(parts()):
            yield packed.scatter(_packed(COUNT, keys, n), t.mix(keys >> np.uint64(8) & np.uint64((1 << 8 * (TOP + 1)) - 1)), bits)

    def by_context(group: pa.Table) -> pa.Table:
        """A group has all runs whose last ``TOP + 1`` context bytes are equal: longer contexts are whole here."""
        found = packed.gather(group, COUNT)
        keys, n = add_up(found["key"], found["n"])
        runs, parents = _packed(RUN, keys, n, np.zeros((len(keys), 8))), []
        learnt, n = keys[n > 0], n[n > 0]
        for bit in range(8):  # each has a tree of its own
            one = n * _is_set(learnt, bit)
            nodes = np.concatenate([_packed(NODE, *add_up(_node_keys(learnt, depth, bit), n - one, one)) for depth in range(TOP + 1, DEPTH + 1)])
            tree = ContextTree(nodes, TOP + 1)
            runs["longer"][:, bit] = tree.chance(keys, bit)
            top = tree.depth == TOP + 1
            parents.append(_packed(PARENT, *add_up(_shorter(nodes["key"][top], TOP + 1), nodes["zeros"][top], nodes["ones"][top], tree.weighted[top])))
        return pa.table({"bucket": pa.array([0, 0], pa.int32()), "records": [packed.pack(runs.tobytes()), packed.pack(np.concatenate(parents).tobytes())],
                         "kind": pa.array([0, 1], pa.int32())})

    counted = docs.mapInArrow(count, packed.SCHEMA).groupBy("bucket").applyInArrow(by_context, packed.SCHEMA + ", kind int").checkpoint()
    found = packed.gather(counted.where("kind = 1").select("records").toArrow(), PARENT)
    levels = [_packed(PARENT, *add_up(*(found[name] for name in PARENT.names)))]
    for depth in range(TOP, 0, -1):
        last = levels[0]
        levels.insert(0, _packed(PARENT, *add_up(_shorter(last["key"], depth), last["zeros"], last["ones"], np.zeros(len(last)))))
    nodes = np.concatenate(levels)
    top = spark.sparkContext.broadcast(ContextTree(nodes, 0, nodes["below"]))

    def valued(batches):
        parts = ((packed.gather(pa.Table.from_batches([batch.slice(i, 1)]), RUN),) for batch in batches for i in range(len(batch)))
        for (runs,) in packed.blocks(parts, 1 << 18):
            values = _packed(VALUE, runs["key"], top.value.log2(runs["key"], runs["longer"]))
            yield packed.tagged(packed.scatter(values, t.mix(values["key"]), bits), 0)
            frequent = values[runs["n"] > often]
            yield packed.tagged(packed.scatter(frequent, np.zeros(len(frequent), np.uint64), bits), 1)

    values = counted.where("kind = 0").select("records").mapInArrow(valued, packed.SCHEMA + ", kind int").checkpoint()
    frequent = packed.gather(values.where("kind = 1").select("records").toArrow(), VALUE)
    return values.where("kind = 0").select("bucket", "records"), frequent[np.argsort(frequent["key"])]


class _Memo:
    """Finds the values of frequent runs, and remembers the answers for the runs seen last."""

    def __init__(self, frequent: np.ndarray):
        self.key, self.value = np.ascontiguousarray(frequent["key"]), np.ascontiguousarray(frequent["log2"])
        self.runs, self.values = np.full(1 << MEMO_BITS, 2**64 - 1, np.uint64), np.zeros(1 << MEMO_BITS, np.float32)

    def log2(self, runs: np.ndarray) -> np.ndarray:
        """NaN for runs that are not frequent."""
        slot = t.mix(runs) >> np.uint64(64 - MEMO_BITS)
        out = self.values[slot]
        missing = np.flatnonzero(self.runs[slot] != runs)
        new, back = np.unique(runs[missing], return_inverse=True)
        values = np.full(len(new), np.nan, np.float32)
        if len(self.key):
            found = np.minimum(np.searchsorted(self.key, new), len(self.key) - 1)
            values = np.where(self.key[found] == new, self.value[found], values)
        out[missing] = values[back]
        slot = t.mix(new) >> np.uint64(64 - MEMO_BITS)
        self.runs[slot] = new  # of runs that share a slot the last stays, in both arrays
        self.values[slot] = values
        return out


def score_texts(docs: DataFrame, held_out: str = "held_out") -> DataFrame:
    """Scores every row of ``docs``, learning from those where the column ``held_out`` is false.

    Gives the columns of ``_OUT``: ``score`` is the tree's log10 probability of the lower-cased
    text and its end, ``base_score`` that of its words one by one, by their counts in the corpus.
    """
    spark = docs.sparkSession
    rows = docs.select(docs["doc_id"], docs[held_out].alias("held_out"), F.coalesce(docs["text"], F.lit("")).alias("text"))
    bits = packed.range_bits(rows)
    corpus = rows.where("not held_out").select("text")

    def words_of(piece):
        piece.data = _LOWER[piece.data]
        return piece.find_words().word_hashes() | np.uint64(2)  # the end is 1

    def count_words(batches):
        def parts():
            for piece in t.pieces(batches):
                yield np.unique(np.append(words_of(piece), np.full(len(piece.batch), END_WORD)), return_counts=True)
        for keys, n in _counted(parts()):
            yield packed.scatter(_packed(COUNT, keys, n), t.mix(keys), bits)

    def sum_words(group: pa.Table) -> pa.Table:
        found = packed.gather(group, COUNT)
        keys, n = add_up(found["key"], found["n"])
        return pa.table({"bucket": group.column("bucket")[:1], "records": pa.array([packed.pack(_packed(COUNT, keys, n).tobytes())]),
                         "n": pa.array([int(n.sum())]), "distinct": pa.array([len(n)])})

    counts = corpus.mapInArrow(count_words, packed.SCHEMA).groupBy("bucket").applyInArrow(sum_words, packed.SCHEMA + ", n long, distinct long").checkpoint()
    total, distinct = (v or 0 for v in counts.agg(F.sum("n"), F.sum("distinct")).first())
    size = corpus.agg(F.sum(F.octet_length("text") + 1)).first()[0] or 0
    often = total // RESOLUTION

    def frequent(batches):
        for batch in batches:
            found = packed.gather(pa.Table.from_batches([batch]), COUNT)
            found = found[found["n"] > often]
            yield pa.RecordBatch.from_arrays([pa.array(found["key"].view(np.int64)), pa.array(found["n"])], ["key", "n"])

    table = counts.select("records").mapInArrow(frequent, "key long, n long").toArrow()
    common = np.sort(_packed(COUNT, table["key"].to_numpy().view(np.uint64), table["n"].to_numpy()), order="key")
    values, runs_held = run_values(rows.select("text", F.coalesce(~F.col("held_out"), F.lit(False)).alias("learnt")), size // RUN_RESOLUTION, bits)
    shared = spark.sparkContext.broadcast((common, runs_held))

    def score(batches):
        common, runs_held = shared.value
        memo, number = _Memo(runs_held), np.uint64(TaskContext.get().partitionId() << 40)
        for piece in t.pieces(batches):
            runs, begins = grams(piece)
            values = memo.log2(runs)
            rare = np.isnan(values)
            bits_of = np.add.reduceat(np.where(rare, 0, values), begins, dtype=float)
            words = np.append(words_of(piece), np.full(len(piece.batch), END_WORD))
            text = np.append(np.repeat(np.arange(len(piece.batch)), piece.word_counts), np.arange(len(piece.batch)))
            found = np.minimum(np.searchsorted(common["key"], words), max(0, len(common) - 1))
            there = common["key"][found] == words if len(common) else np.zeros(len(words), bool)
            here, n = text[there], len(piece.batch)
            texts = number + np.arange(n, dtype=np.uint64)
            number += np.uint64(n)
            ids = piece.batch.column("doc_id")
            scored = _packed(SCORED, texts, ids.fill_null(0).to_numpy(), ids.is_valid().to_numpy(zero_copy_only=False), piece.column("held_out"),
                             piece.word_counts + 1, np.bincount(here, minlength=n),
                             np.bincount(here, np.log10(common["n"][found[there]] + 1.0), n), bits_of, np.diff(piece.bounds) + 1)
            yield 1, scored, t.mix(texts)
            keys = words[~there]
            yield 0, _packed(ASKED, keys, texts[text[~there]], np.ones(len(keys))), t.mix(keys)
            yield 3, _packed(ASKED_RUN, runs[rare], np.repeat(texts, np.diff(piece.bounds) + 1)[rare]), t.mix(runs[rare])

    def sent_together(batches):
        """Joins the records of many texts first: a block for each key range and piece of text would be far too many."""
        held = {}
        for kind, records, keys in score(batches):
            held.setdefault(kind, []).append((records, keys))
            if sum(len(r) for r, _ in held[kind]) >= HELD_RECORDS:
                yield packed.tagged(packed.scatter(*map(np.concatenate, zip(*held.pop(kind))), bits), kind)
        for kind, parts in held.items():
            yield packed.tagged(packed.scatter(*map(np.concatenate, zip(*parts)), bits), kind)

    def look_up(group: pa.Table) -> pa.Table:
        kind = group.column("kind").to_numpy()
        known = packed.gather(group.filter(pa.array(kind == 2)), COUNT)
        asked = packed.gather(group.filter(pa.array(kind == 0)), ASKED)
        found = np.minimum(np.searchsorted(known["key"], asked["key"]), max(0, len(known) - 1))
        there = known["key"][found] == asked["key"] if len(known) else np.zeros(len(asked), bool)
        text, n, logs = add_up(asked["text"][there], asked["n"][there], np.log10(known["n"][found[there]] + 1.0))
        answer = np.zeros(len(text), SCORED)
        answer["text"], answer["known"], answer["base"] = text, n, logs
        return pa.table({"bucket": pa.array([0], pa.int32()), "records": [packed.pack(answer.tobytes())]})

    def look_up_runs(group: pa.Table) -> pa.Table:
        kind = group.column("kind").to_numpy()
        asked = packed.gather(group.filter(pa.array(kind == 3)), ASKED_RUN)
        known = packed.gather(group.filter(pa.array(kind == 4)), VALUE)
        known = known[np.argsort(known["key"])]
        text, score = add_up(asked["text"], known["log2"][np.searchsorted(known["key"], asked["key"])].astype(float))
        answer = np.zeros(len(text), SCORED)
        answer["text"], answer["score"] = text, score
        return pa.table({"bucket": pa.array([0], pa.int32()), "records": [packed.pack(answer.tobytes())]})

    def by_text(batches):
        parts = ((packed.gather(pa.Table.from_batches([batch.slice(i, 1)]), SCORED),) for batch in batches for i in range(len(batch)))
        for (answers,) in packed.blocks(parts, HELD_RECORDS):
            yield packed.scatter(answers, t.mix(answers["text"]), bits)

    def finish(group: pa.Table) -> pa.Table:
        found = packed.gather(group, SCORED)
        found = found[np.lexsort((-found["tokens"], found["text"]))]  # a text's own record has tokens, answers have none
        first = np.flatnonzero(found["tokens"])
        known, base, score = (np.add.reduceat(found[name], first) for name in ("known", "base", "score"))
        own = found[first]
        return pa.table([pa.array(own["doc_id"], mask=~own["known_id"]), pa.array(own["held_out"]), pa.array(own["tokens"]), pa.array(known),
                         pa.array(np.full(len(own), total)), pa.array(base - own["tokens"] * np.log10(total + distinct + 1)), pa.array(score * np.log10(2)),
                         pa.array(-score / own["bytes"])], names=[c.split()[0] for c in _OUT.split(", ")])

    sent = rows.mapInArrow(sent_together, packed.SCHEMA + ", kind int").checkpoint()
    asked = sent.where("kind = 0").unionByName(counts.select("bucket", "records", F.lit(2).alias("kind")))
    asked_values = sent.where("kind = 3").unionByName(values.withColumn("kind", F.lit(4)))
    answers = asked.groupBy("bucket").applyInArrow(look_up, packed.SCHEMA).unionByName(asked_values.groupBy("bucket").applyInArrow(look_up_runs, packed.SCHEMA))
    return sent.where("kind = 1").select("bucket", "records").unionByName(answers.mapInArrow(by_text, packed.SCHEMA)).groupBy("bucket").applyInArrow(finish, _OUT)


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The log probability of every document, learnt from six in seven of them."""
    docs = t.load(spark, folder, "documents").select("doc_id", "text")
    return score_texts(docs.withColumn("held_out", t.remainder("doc_id", 7) == 2))
