"""Removes lines that several documents share, such as menus and licence lines, all but once.

A line's key is the line without white space (0x20, 0x09 to 0x0D) at both ends and with A-Z in lower
case. A key of at least ``length`` characters that ``documents`` or more documents hold keeps its
lines in the document of the largest ``doc_id`` only.

Documents come in batches of descending ids. What is known of earlier batches lies in sorted runs, one row
for each key: in how many documents it stood, and the largest id. A batch takes out the keys that
a run has settled already, and adds the rest as a run of its own; ``FANOUT`` runs of one level merge into one of
the next, so that keys are rewritten once for each level and few runs are ever read.

Defined results: a null or empty text is one empty line; a null ``doc_id`` counts as the largest id;
documents of the same id keep or lose a line together, and each counts as a document;
repeated rows get equal results; other columns are ignored.
"""

from __future__ import annotations

from functools import reduce
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parity.llm import text as t
from parity.session import run_folder

BATCHES = 4
FANOUT = 2
#: A key that stands in more than this part of all lines is joined by broadcast; there are at most as many such keys.
HOT_KEYS = 10_000
KEY = ["high", "low"]
_LINES = pa.schema([("high", pa.int64()), ("low", pa.int64()), ("rank", pa.int64()), ("row", pa.int64()), ("at", pa.int32())])
_KEPT = pa.schema([("doc_id", pa.int64()), ("n_lines", pa.int64()), ("n_dropped", pa.int64()), ("text", pa.string())])


def line_keys(text: str) -> list[bytes]:
    """The key of each line of ``text``, as UTF-8."""
    return [line.strip() for line in text.encode().lower().split(b"\n")]  # bytes know ASCII letters and white space only


def _long(key: bytes, length: int) -> bool:
    return len(key) >= length and (len(key) >= 4 * length or len(key.decode()) >= length)


def keyed_lines(docs: DataFrame, length: int) -> DataFrame:
    """``high, low, rank, row, at``: each text's different keys of at least ``length`` characters, hashed, and their first line."""

    def found(batches):
        for batch in batches:
            digests, counts, at = [], [], []
            for text in batch.column("text").to_pylist():
                first = {}
                for i, key in enumerate(line_keys(text)):
                    if key not in first and _long(key, length):
                        first[key] = i
                digests += (blake2b(key, digest_size=16).digest() for key in first)
                at += first.values()
                counts.append(len(first))
            high, low = np.frombuffer(b"".join(digests), np.int64).reshape(-1, 2).T
            owner = np.repeat(np.arange(len(counts)), counts)
            yield t.rows(_LINES, high, low, batch.column("rank").take(pa.array(owner)), batch.column("row").take(pa.array(owner)), at)

    return docs.mapInArrow(found, "high long, low long, rank long, row long, at int")


def merged(runs: list[DataFrame]) -> DataFrame:
    """One row for each key of ``runs``."""
    return reduce(DataFrame.unionByName, runs).groupBy(*KEY).agg(F.sum("docs").alias("docs"), F.max("last").alias("last"))


class LineRuns:
    """Keys of the batches so far, as stored runs sorted by key. Batches come in descending order of ids."""

    def __init__(self, spark: SparkSession, folder: str, documents: int, fanout: int = FANOUT):
        self.spark, self.folder, self.documents, self.fanout = spark, folder, documents, fanout
        self.levels: list[list[DataFrame]] = [[]]
        self.written = 0

    def _stored(self, run: DataFrame) -> DataFrame:
        self.written += 1
        path = f"{self.folder}/run-{self.written}"
        run.sortWithinPartitions(*KEY).write.parquet(path)
        return self.spark.read.parquet(path)

    def settled(self, run: DataFrame) -> DataFrame:
        return run.where(F.col("docs") >= self.documents)

    def add(self, lines: DataFrame) -> None:
        """Adds the keys of a batch that no run has settled, and compacts full levels."""
        own = lines.groupBy(*KEY).agg(F.count("*").alias("docs"), F.max("rank").alias("last"))
        for run in self.runs():
            own = own.join(self.settled(run).select(*KEY).hint("merge"), KEY, "left_anti")
        self.levels[0].append(self._stored(own))
        for level, runs in enumerate(self.levels):
            if len(runs) < self.fanout:
                break
            if level + 1 == len(self.levels):
                self.levels.append([])
            self.levels[level + 1].append(self._stored(merged(runs)))
            runs.clear()

    def runs(self) -> list[DataFrame]:
        return [run for level in self.levels for run in level]

    def shared(self) -> DataFrame:
        """``high, low, docs, last`` of the keys that enough documents hold."""
        runs = self.runs()
        return self.settled(merged(runs) if len(runs) > 1 else runs[0])


def dropped_lines(lines: DataFrame, shared: DataFrame) -> DataFrame:
    """``row, spans``: each text's lines (the first of each key) whose key goes from it."""
    hot = shared.where(F.col("docs") * HOT_KEYS > lines.count())
    rest = lines.join(F.broadcast(hot.select(*KEY)), KEY, "left_anti").join(shared.join(hot.select(*KEY), KEY, "left_anti"), KEY)
    gone = lines.join(F.broadcast(hot), KEY).unionByName(rest).where("rank < last")
    return gone.groupBy("row").agg(F.collect_set("at").alias("spans"))


def remove_repeated_lines(docs: DataFrame, length: int = 20, documents: int = 3, batches: int = BATCHES) -> DataFrame:
    """One row for each row of ``docs``: ``doc_id, n_lines, n_dropped, text``, the lines that stay joined by a line feed."""
    spark, folder = docs.sparkSession, run_folder(docs.sparkSession, "lines")
    rows = t.ranked(docs)
    cuts = sorted(set(rows.approxQuantile("rank", [i / batches for i in range(batches)], 0.01)[1:]))
    batch = sum((F.when(F.col("rank") <= cut, 1).otherwise(0) for cut in cuts), F.lit(0))
    keyed_lines(rows.select("rank", "row", "text"), length).withColumn("batch", batch).write.partitionBy("batch").parquet(f"{folder}/lines")
    lines = spark.read.schema("high long, low long, rank long, row long, at int, batch int").parquet(f"{folder}/lines")
    runs = LineRuns(spark, folder, documents)
    for number in range(len(cuts) + 1):
        runs.add(lines.where(F.col("batch") == number))

    def kept(found):
        for part in found:
            out = {name: [] for name in _KEPT.names}
            for doc_id, text, spans in zip(*(part.column(c).to_pylist() for c in ("doc_id", "text", "spans"))):
                stay = every = text.split("\n")
                if spans:
                    keys = line_keys(text)
                    gone = {keys[at] for at in spans}
                    stay = [line for line, key in zip(every, keys) if key not in gone]
                for name, value in zip(_KEPT.names, (doc_id, len(every), len(every) - len(stay), "\n".join(stay))):
                    out[name].append(value)
            yield pa.RecordBatch.from_pydict(out, schema=_KEPT)

    marked = t.with_spans(rows.select("doc_id", "row", "text"), dropped_lines(lines, runs.shared()))
    return marked.mapInArrow(kept, "doc_id long, n_lines long, n_dropped long, text string")


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """What stays of each document once lines of 20 characters that three documents share are gone, as a digest."""
    kept = remove_repeated_lines(t.load(spark, folder, "documents"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
