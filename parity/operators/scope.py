"""Narrowing a comparison: ignored columns, a row filter and inclusive key bounds."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parity.functions.literals import typed_lit, typed_tuple


def check_ignore(columns: Sequence[str], keys: Sequence[str], ignore: Sequence[str] | None) -> list[str]:
    """Validates an ignore list: every name must be a column and none may be a key column."""
    ignore = list(ignore or ())
    for name in ignore:
        if name not in columns:
            raise ValueError(f"ignored column {name!r} does not exist")
        if name in keys:
            raise ValueError(f"key column {name!r} cannot be ignored")
    return ignore


def check_keys(columns: Sequence[str], keys: Sequence[str]) -> list[str]:
    keys = list(keys)
    if not keys:
        raise ValueError("a comparison needs at least one key column")
    for k in keys:
        if k not in columns:
            raise ValueError(f"key column {k!r} does not exist")
    return keys


def null_safe_on(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> Column:
    """Equal keys of both sides, NULL parts equal to each other."""
    return reduce(Column.__and__, (F.equal_null(left[k], right[k]) for k in keys))


def row_filter(df: DataFrame, where: str | Column | None) -> DataFrame:
    """Keeps rows for which the SQL predicate is true; NULL counts as false.

    Applied to each side on its own values, so a row passing on one side only is
    reported as an insert or a delete.
    """
    if where is None:
        return df
    return df.where(F.expr(where) if isinstance(where, str) else where)


def _types(df: DataFrame, cols: Sequence[str]):
    by_name = {f.name: f.dataType for f in df.schema.fields}
    return [by_name[c] for c in cols]


def bound_values(df: DataFrame, cols: Sequence[str], bound: Sequence[Any] | None) -> list[Any] | None:
    """A bound as typed Python values; text values are converted to the column types."""
    if bound is None:
        return None
    bound = list(bound)
    if len(bound) != len(cols):
        raise ValueError(f"bound {bound!r} has {len(bound)} values but the chunk key "
                         f"{list(cols)!r} has {len(cols)}")
    types = _types(df, cols)
    if all(isinstance(v, str) or v is None for v in bound):
        return typed_tuple(bound, types)
    return bound


def _lex(cols: Sequence[Column], values: Sequence[Column], strict, inclusive) -> Column:
    head, tail = cols[0], cols[1:]
    if not tail:
        return inclusive(head, values[0])
    return inclusive(head, values[0]) & (strict(head, values[0]) | _lex(tail, values[1:], strict, inclusive))


def at_or_after(cols: Sequence[Column], values: Sequence[Column]) -> Column:
    """Lexicographic ``cols >= values`` as plain comparisons, which Parquet filters can use."""
    return _lex(cols, values, lambda c, v: c > v, lambda c, v: c >= v)


def at_or_before(cols: Sequence[Column], values: Sequence[Column]) -> Column:
    return _lex(cols, values, lambda c, v: c < v, lambda c, v: c <= v)


def key_range(df: DataFrame, chunk_by: Sequence[str], lower: Sequence[Any] | None = None,
              upper: Sequence[Any] | None = None) -> DataFrame:
    """Rows whose chunk key lies between inclusive bounds, compared lexicographically.

    Either bound may be absent. Bounds are tuples in chunk-key order, as typed
    values or as text converted to the column types; another length is an error.
    The predicate is expanded into column comparisons, so its leading term
    reaches the Parquet scan as a pushed filter.
    """
    chunk_by = list(chunk_by)
    types = _types(df, chunk_by)
    cols = [F.col(c) for c in chunk_by]
    cond = None
    lo = bound_values(df, chunk_by, lower)
    hi = bound_values(df, chunk_by, upper)
    if lo is not None:
        cond = at_or_after(cols, [typed_lit(v, t) for v, t in zip(lo, types)])
    if hi is not None:
        c = at_or_before(cols, [typed_lit(v, t) for v, t in zip(hi, types)])
        cond = c if cond is None else cond & c
    return df if cond is None else df.where(cond)


def scope(df: DataFrame, chunk_by: Sequence[str], where=None, lower=None, upper=None) -> DataFrame:
    """Filter and bounds together, each applied as its own predicate."""
    return key_range(row_filter(df, where), chunk_by, lower, upper)
