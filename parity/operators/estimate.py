"""Estimating the size of a diff from a sample of keys.

Keys are sampled by a hash of the key, so a sampled key is kept whole on both
sides and classified exactly as the full comparison would. Each count is a
thinned binomial: the estimate ``c / p`` has variance ``N (1 - p) / p``. A
small pilot sample gives rough counts; the fraction is then chosen so that
``z`` standard deviations stay within the tolerance (a relative share, or an
absolute count for small diffs), whatever the size of the tables.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parity.operators.diff import OPS, Comparison, side_aggregates, classify

_BUCKETS = 1 << 20


def _sampled_counts(cmp: Comparison, fraction: float) -> dict:
    keep = F.pmod(F.xxhash64(*[F.col(k) for k in cmp.keys]), F.lit(_BUCKETS)) < F.lit(int(fraction * _BUCKETS))
    sides = []
    for side, is_src in ((cmp.source, True), (cmp.target, False)):
        sides.append(cmp.fingerprints(side.where(keep) if fraction < 1 else side).withColumn("_is_src", F.lit(is_src)))
    per_key = sides[0].unionByName(sides[1]).groupBy(*cmp.keys).agg(*side_aggregates(F.col("_is_src"), False))
    row = classify(per_key, cmp.keys).agg(*[F.count_if(F.col("op") == op).alias(op) for op in OPS]).collect()[0]
    return {op: row[op] for op in OPS}


def required_fraction(count_upper: float, rel: float, absolute: float, z: float) -> float:
    if count_upper <= 0:
        return 0.0
    tol = max(rel * count_upper, absolute)
    return 1.0 / (1.0 + (tol / z) ** 2 / count_upper)


def estimate_changes(cmp: Comparison, pilot: float = 0.01, rel: float = 0.05, absolute: float = 20.0,
                     z: float = 2.5) -> DataFrame:
    """One row: ``est_insert``, ``est_update``, ``est_delete`` and ``est_changed`` (doubles, never negative)."""
    counts = _sampled_counts(cmp, pilot)
    needed = 0.0
    for op in OPS:
        est = counts[op] / pilot
        upper = est + z * math.sqrt(max(est, 1.0) / pilot) + 1.0
        needed = max(needed, required_fraction(upper, rel, absolute, z))
    fraction = max(needed, pilot)
    final = counts if fraction == pilot else _sampled_counts(cmp, fraction)
    est = {op: float(final[op]) / fraction for op in OPS}
    spark = cmp.source.sparkSession
    return spark.createDataFrame(
        [(est["insert"], est["update"], est["delete"], est["insert"] + est["update"] + est["delete"])],
        "est_insert double, est_update double, est_delete double, est_changed double")
