"""Rows in key order, spread over Spark's range partitions.

``Window.orderBy`` without a partition sends every row to one task. Here Spark deals sorted rows
to ranges, whose number follows the row count, and stores them with the number of their range. A
row's place is its place within the range plus the rows of earlier ranges: one number for each range.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parity.session import materialize

RANGE = "_range"
#: About this many rows to a range. A range is sorted and streamed, never held in memory.
ROWS_PER_RANGE = 2_000_000
_ROW_BITS = (1 << 33) - 1  # monotonically_increasing_id counts a partition's rows in its low 33 bits


def in_ranges(df: DataFrame, order: Sequence[str | Column], n_ranges: int | None = None) -> DataFrame:
    """The rows of ``df``, sorted within ranges of ``order`` and stored, with ``_range`` and their place ``_at`` in it.

    ``df`` is read three times, so callers pass stored or cheap rows.
    """
    n_ranges = n_ranges or 1 + df.count() // ROWS_PER_RANGE
    dealt = df.repartitionByRange(n_ranges, *order).sortWithinPartitions(*order)
    return materialize(dealt.withColumns({RANGE: F.spark_partition_id(), "_at": F.monotonically_increasing_id().bitwiseAND(F.lit(_ROW_BITS))}))


def with_offsets(ranged: DataFrame, total: Column, name: str) -> DataFrame:
    """Adds ``name``: the ``total`` of all earlier ranges together. One row for each range is broadcast."""
    earlier = Window.orderBy(RANGE).rowsBetween(Window.unboundedPreceding, -1)
    offsets = ranged.groupBy(RANGE).agg(total.alias("_total")).select(
        RANGE, F.coalesce(F.sum("_total").over(earlier), F.lit(0)).cast("long").alias(name))
    return ranged.join(F.broadcast(offsets), RANGE)


def numbered(df: DataFrame, order: Sequence[str], name: str, n_ranges: int | None = None) -> DataFrame:
    """``df`` with ``name``: how many rows come before each one in ascending ``order``, nulls first."""
    ranged = with_offsets(in_ranges(df, order, n_ranges), F.count("*"), "_earlier")
    return ranged.withColumn(name, F.col("_earlier") + F.col("_at")).drop(RANGE, "_at", "_earlier")
