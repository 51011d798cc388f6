"""Key checks: does a declared key identify rows, and where does the key space start and end."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parity.functions.fingerprint import xxhash_row


def key_profile(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """One row: ``n_rows``, ``n_groups``, ``n_dup_groups``, ``max_group``, ``n_null_keys``.

    Groups are distinct values of ``cols``; NULL key parts group together.
    ``max_group`` is 1 for a unique key and 0 for an empty table. Partial
    aggregation keeps a key value held by many rows to one row per task.
    """
    cols = list(cols)
    any_null = F.lit(False)
    for c in cols:
        any_null = any_null | F.col(c).isNull()
    groups = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("n"), F.max(any_null).alias("has_null"))
    return groups.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("n_rows"),
        F.count(F.lit(1)).cast("long").alias("n_groups"),
        F.count_if(F.col("n") > 1).cast("long").alias("n_dup_groups"),
        F.coalesce(F.max("n"), F.lit(0)).cast("long").alias("max_group"),
        F.coalesce(F.sum(F.when(F.col("has_null"), F.col("n"))), F.lit(0)).cast("long").alias("n_null_keys"),
    )


def repeated_keys(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """``(cols…, n_rows)`` for key values held by more than one row."""
    return df.groupBy(*cols).agg(F.count(F.lit(1)).alias("n_rows")).where(F.col("n_rows") > 1)


def key_extent(df: DataFrame, chunk_by: Sequence[str]) -> DataFrame:
    """One row ``lo_<c>…, hi_<c>…``: the smallest and largest chunk-key tuple.

    Rows with a NULL in any chunk column are not considered; on an empty input
    all values are NULL.
    """
    chunk_by = list(chunk_by)
    keep = F.lit(True)
    for c in chunk_by:
        keep = keep & F.col(c).isNotNull()
    key = F.struct(*[F.col(c) for c in chunk_by])
    ends = df.where(keep).agg(F.min(key).alias("lo"), F.max(key).alias("hi"))
    return ends.select(*[F.col(f"lo.{c}").alias(f"lo_{c}") for c in chunk_by],
                       *[F.col(f"hi.{c}").alias(f"hi_{c}") for c in chunk_by])


def key_duplicates(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``(keys…, n_rows, n_distinct, conflict)`` for keys held by two or more rows.

    ``n_distinct`` counts distinct rows under the key, comparing every column
    null-safely through a 64-bit fingerprint of the whole row. ``conflict`` is
    true when the copies disagree; exact repeats alone are harmless.
    """
    keys = list(keys)
    per_row = df.select(*keys, xxhash_row(df, df.columns).alias("_h"))
    per_copy = per_row.groupBy(*keys, "_h").agg(F.count(F.lit(1)).alias("_n"))
    return (per_copy.groupBy(*keys)
            .agg(F.sum("_n").cast("long").alias("n_rows"), F.count(F.lit(1)).cast("long").alias("n_distinct"))
            .where(F.col("n_rows") > 1)
            .withColumn("conflict", F.col("n_distinct") > 1))
