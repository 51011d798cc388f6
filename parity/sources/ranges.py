"""Reading a table one key range at a time.

Ranges come from ascending cut points on one column: range 1 is everything
below the first cut, range ``i`` is ``[cut[i-2], cut[i-1])`` and the last range
has no upper end, so every row falls in exactly one range whatever the cuts.
From a database each range becomes one ``WHERE`` clause and one Spark task;
from files the range number is a column of a single scan.
"""

from __future__ import annotations

from collections.abc import Sequence

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from parity.functions.literals import literal_text, sql_literal, typed_lit


def range_predicates(column: str, cuts: Sequence, quote=literal_text) -> list[str]:
    """SQL ``WHERE`` clauses, one per range, for ``spark.read.jdbc(predicates=...)``."""
    cuts = list(cuts)
    if not cuts:
        return ["1 = 1"]
    preds = [f"{column} < {quote(cuts[0])} OR {column} IS NULL"]
    for lo, hi in zip(cuts, cuts[1:]):
        preds.append(f"{column} >= {quote(lo)} AND {column} < {quote(hi)}")
    preds.append(f"{column} >= {quote(cuts[-1])}")
    return preds


def _beyond(columns: Sequence[str], values: Sequence[Column], sign: str, last: str) -> Column:
    """SQL text: ``columns`` lie beyond ``values`` lexicographically; ``last`` compares the last column."""
    if len(columns) == 1:
        return F.concat(F.lit(f"{columns[0]} {last} "), values[0])
    return F.concat(F.lit(f"({columns[0]} {sign} "), values[0], F.lit(f" OR ({columns[0]} = "), values[0], F.lit(" AND "),
                    _beyond(columns[1:], values[1:], sign, last), F.lit("))"))


def plan_predicates(plan: DataFrame, chunk_by: Sequence[str], dialect: str = "ansi") -> DataFrame:
    """A chunk plan with ``predicate``, the SQL condition that reads each chunk's range from a database.

    A range reaches from its chunk's first key to the next one's, the first and the last without an end, so each row
    without NULLs in ``chunk_by`` meets exactly one. The database must compare text by its bytes.
    """
    *prefix, last = chunk_by
    types = {f.name.removeprefix("lo_"): f.dataType for f in plan.schema.fields if f.name in (*prefix, f"lo_{last}")}
    start = F.struct(*[sql_literal(F.col(name), types[c], dialect).alias(c) for c, name in zip(chunk_by, [*prefix, f"lo_{last}"])])
    starts = plan.select((F.col("chunk_idx") - 1).alias("chunk_idx"), start.alias("_next"))
    both = plan.withColumn("_start", F.when(F.col("chunk_idx") > 1, start)).join(starts, "chunk_idx", "left")
    ends = [_beyond(chunk_by, [F.col(side)[c] for c in chunk_by], sign, end) for side, sign, end in (("_start", ">", ">="), ("_next", "<", "<"))]
    text = F.concat_ws(" AND ", *ends)
    return both.withColumn("predicate", F.when(text == "", F.lit("1 = 1")).otherwise(text)).drop("_start", "_next")


def range_index(column: str, cuts: Sequence, dtype: T.DataType | None = None) -> Column:
    """1-based number of the range holding each row (NULLs in range 1)."""
    idx = F.lit(1)
    for cut in cuts:
        lit = typed_lit(cut, dtype) if dtype is not None else F.lit(cut)
        idx = idx + F.when(F.col(column) >= lit, 1).otherwise(0)
    return idx.cast("long")


def read_ranges(spark: SparkSession, source, column: str, cuts: Sequence,
                jdbc: dict | None = None) -> DataFrame:
    """All rows of ``source`` with ``range_idx``.

    ``source`` is a DataFrame (files, catalog table) or, with ``jdbc`` options
    (``url``, ``user``, …), a table name read through one connection with one
    range query per task. The union over ranges equals one full read.
    """
    if jdbc is not None:
        options = dict(jdbc)
        url = options.pop("url")
        df = spark.read.jdbc(url, source, predicates=range_predicates(column, cuts), properties=options)
    else:
        df = source
    return df.withColumn("range_idx", range_index(column, cuts, df.schema[column].dataType))


def equal_width_cuts(df: DataFrame, column: str, n_ranges: int) -> list:
    """``n_ranges - 1`` cut points evenly spaced between the column's min and max.

    Works for integer and time columns; the cuts are exact values of the column's type.
    """
    lo, hi = df.agg(F.min(column), F.max(column)).collect()[0]
    if lo is None or hi == lo:
        return []
    if isinstance(lo, _dt.datetime):
        step = (hi - lo) / n_ranges
        return sorted({lo + i * step for i in range(1, n_ranges)}) if step else []
    if isinstance(lo, _dt.date):
        days = (hi - lo).days // n_ranges
        return sorted({lo + _dt.timedelta(days=i * days) for i in range(1, n_ranges)}) if days else []
    step = (hi - lo) // n_ranges
    return sorted({lo + i * step for i in range(1, n_ranges)}) if step else []


def ranges_from_plan(plan: DataFrame, column: str, max_ranges: int) -> list:
    """Cut points from a chunk plan: the lower bounds of every k-th chunk, at most ``max_ranges`` ranges.

    Adjacent chunks are merged so the number of range queries (and tasks) stays
    capped; the first and last ranges are open, so rows outside the plan's
    extent are still read. Only the chosen bounds reach the driver.
    """
    n_chunks = plan.count()
    if n_chunks <= 1 or max_ranges <= 1:
        return []
    every = -(-n_chunks // max_ranges)
    chosen = plan.where(((F.col("chunk_idx") - 1) % every == 0) & (F.col("chunk_idx") > 1))
    return sorted(r[0] for r in chosen.select(f"lo_{column}").collect())
