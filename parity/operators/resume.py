"""A chunked comparison that records finished work and resumes after a stop.

Progress is kept in three places, each written as a whole. First, fingerprints for each input file
(:mod:`parity.sources.fingerprint_store`), some terabytes at a time. Then, the keys of chunks that can differ, in
groups of consecutive chunks whose number follows the keys. Last, each group's
differences. A restart skips what is there, so no key is lost or written twice, and files that
changed meanwhile start a comparison of their own.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parity.operators.diff import classify
from parity.sources.fingerprint_store import STEP_BYTES, file_states, repeated_comparison
from parity.sources.publish import child_folders, latest_version, publish

#: Keys whose differences one job finds and records.
GROUP_KEYS = 50_000_000


def resumable_diff(source: DataFrame, target: DataFrame, keys: Sequence[str], state: str, stop_after: int | None = None,
                   group_keys: int = GROUP_KEYS, step_bytes: int = STEP_BYTES, **settings) -> DataFrame | None:
    """``(keys…, op, chunk_idx)`` of both tables, read from files, computed group by group with durable progress.

    ``state`` is a folder kept across restarts. ``stop_after`` stops after that many new groups (as an interruption
    would); calling again with the same state continues. Returns the differences of all finished
    groups, read back from the state folder, or None where there is none.
    """
    spark = source.sparkSession
    cmp = repeated_comparison(source, target, keys, f"{state}/fingerprints", step_bytes, **settings)
    compared = (cmp.keys, cmp.chunk_by, cmp.chunk_size, sorted(cmp.ignore), str(cmp.where), cmp.lower, cmp.upper, cmp.algo,
                sorted(file_states(source).values()), sorted(file_states(target).values()))
    state = f"{state}/{hashlib.sha256(repr(compared).encode()).hexdigest()[:16]}"
    if latest_version(spark, f"{state}/keys") is None:
        found = cmp.keys_in_chunks.join(cmp.chunks_to_compare(), "chunk_idx", "left_semi")
        groups = 1 + cmp.per_key.count() // group_keys
        last = F.lit(cmp.chunks.agg(F.max("chunk_idx")).first()[0] or 1)
        group = F.floor((F.col("chunk_idx") - 1) * groups / last).alias("_group")
        publish(found.select("*", group).write.partitionBy("_group"), f"{state}/keys", "parquet")
    done, results = 0, []
    for folder in child_folders(spark, latest_version(spark, f"{state}/keys"), "_group="):
        out = f"{state}/groups/{folder.rsplit('/', 1)[1]}"
        finished = latest_version(spark, out)
        if finished is None and done != stop_after:
            finished = publish(classify(spark.read.parquet(folder), [*cmp.keys, "chunk_idx"]).write, out, "parquet")
            done += 1
        results += [finished] if finished else []
    return spark.read.parquet(*results) if results else None
