"""Row fingerprints kept for each input file, so that a repeated comparison hashes only what changed.

A file is known by its path, size and time of change. Files without stored fingerprints are hashed
in steps of some terabytes, each written as a whole; a job that is stopped loses one step. Fingerprints
hold keys and hashes, so they are small next to the tables.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parity.functions.fingerprint import row_hash, with_key_hash
from parity.operators.diff import Comparison
from parity.operators.scope import key_range, row_filter
from parity.sources.publish import child_folders, file_system, publish, versions

#: Input hashed by one job before its fingerprints are safe.
STEP_BYTES = 1 << 42
FILE = "_file"


def file_states(table: DataFrame) -> dict[str, tuple[str, int]]:
    """Each input file's path, with a name for its present state, and its size."""
    found, uri = {}, table.sparkSession.sparkContext._jvm.java.net.URI
    for name in table.inputFiles():
        _, path, kind = file_system(table.sparkSession, uri(name))
        fs, path, _ = file_system(table.sparkSession, kind(path.toString()).toString())
        status, name = fs.getFileStatus(path), path.toUri().toString()  # as a scan's metadata has it
        state = hashlib.sha256(f"{name} {status.getLen()} {status.getModificationTime()}".encode()).hexdigest()[:20]
        found[name] = (state, status.getLen())
    return found


def _steps(files: dict[str, tuple[str, int]], step_bytes: int) -> Iterator[dict[str, str]]:
    step, size = {}, 0
    for path, (state, length) in files.items():
        step[path] = state
        size += length
        if size >= step_bytes:
            yield step
            step, size = {}, 0
    if step:
        yield step


def stored_files(spark: SparkSession, base: str) -> dict[str, str]:
    """Where the rows of each file state lie."""
    return {folder.rsplit("=", 1)[1]: folder for version in versions(spark, base) for folder in child_folders(spark, version, f"{FILE}=")}


def stored_rows(table: DataFrame, base: str, made: Callable[[DataFrame], DataFrame], step_bytes: int = STEP_BYTES) -> DataFrame:
    """What ``made`` makes of ``table``, row by row, taken from ``base`` for files that have not changed.

    ``table`` is read from files as it is. Only missing files are read.
    """
    spark, files, known = table.sparkSession, file_states(table), stored_files(table.sparkSession, base)
    for step in _steps({path: file for path, file in files.items() if file[0] not in known}, step_bytes):
        states = spark.createDataFrame(list(step.items()), f"_path string, {FILE} string")
        # The condition on the path leaves all other files unread.
        part = table.where(F.col("_metadata.file_path").isin(list(step))).withColumn("_path", F.col("_metadata.file_path"))
        publish(made(part.join(F.broadcast(states), "_path").drop("_path")).write.partitionBy(FILE), base, "parquet")
    known = stored_files(spark, base)
    folders = [known[state] for state, _ in files.values() if state in known]  # a file without rows leaves nothing
    return spark.read.parquet(*folders) if folders else made(table.withColumn(FILE, F.lit(""))).drop(FILE).where("false")


def repeated_comparison(source: DataFrame, target: DataFrame, keys: Sequence[str], base: str, step_bytes: int = STEP_BYTES, **settings) -> Comparison:
    """A comparison of two tables read from files, with their fingerprints kept under ``base`` for the next one.

    Filter and ignored columns are part of what is kept: others are hashed anew. Bounds on the key are not.
    """
    cmp = Comparison(source, target, keys, **settings)
    values = [c for c in source.columns if c not in cmp.ignore and (cmp.algo == "crc32" or c not in cmp.keys)]
    kept = hashlib.sha256(repr((cmp.keys, values, str(cmp.where), cmp.algo, source.schema.simpleString())).encode()).hexdigest()[:16]

    def made(part: DataFrame) -> DataFrame:
        rows = row_filter(part, cmp.where)
        return with_key_hash(rows.select(*cmp.keys, row_hash(rows, values, cmp.algo).alias("row_hash"), FILE), cmp.keys)

    hashed = [key_range(stored_rows(table, f"{base}/{kept}/{side}", made, step_bytes), cmp.chunk_by, cmp.lower, cmp.upper)
              for side, table in (("source", source), ("target", target))]
    return Comparison(source, target, keys, hashed=tuple(hashed), **settings)
