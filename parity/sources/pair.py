"""Reading a source and a target table and aligning them by column name."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


class SchemaMismatch(ValueError):
    """The target cannot be compared with the source as it is."""


def type_name(dtype: T.DataType | None) -> str | None:
    """Spark's name for a type, nested types in full, without nullability flags."""
    return None if dtype is None else dtype.simpleString()


def align_to_source(source: DataFrame, target: DataFrame) -> DataFrame:
    """The target's columns taken by name into the source's column order.

    Columns are never paired by position. Raises :class:`SchemaMismatch`, naming
    the column, when a source column is missing in the target or has another
    type there. Extra target columns are left out.
    """
    tgt_types = {f.name: f.dataType for f in target.schema.fields}
    for field in source.schema.fields:
        if field.name not in tgt_types:
            raise SchemaMismatch(f"column {field.name!r} is missing in the target")
        if type_name(tgt_types[field.name]) != type_name(field.dataType):
            raise SchemaMismatch(
                f"column {field.name!r} is {type_name(field.dataType)} in the source "
                f"but {type_name(tgt_types[field.name])} in the target")
    return target.select(*[F.col(f"`{c}`") for c in source.columns])


def _load(spark: SparkSession, table, fmt: str, options: dict | None) -> DataFrame:
    if isinstance(table, DataFrame):
        return table
    if fmt == "table":
        return spark.read.table(table)
    return spark.read.format(fmt).options(**(options or {})).load(table)


def read_pair(spark: SparkSession, source, target, fmt: str = "parquet",
              source_options: dict | None = None, target_options: dict | None = None):
    """Reads a source and a target from separate locations; returns ``(source, aligned target)``.

    ``source`` and ``target`` are paths, table names (``fmt='table'``) or
    DataFrames already read, for example through JDBC.
    """
    src = _load(spark, source, fmt, source_options)
    tgt = _load(spark, target, fmt, target_options)
    return src, align_to_source(src, tgt)


def paired_rows(source: DataFrame, target: DataFrame) -> DataFrame:
    """Every row of both tables tagged ``side`` ('source' / 'target'), target aligned by name."""
    aligned = align_to_source(source, target)
    return (source.select(F.lit("source").alias("side"), *source.columns)
            .unionByName(aligned.select(F.lit("target").alias("side"), *source.columns)))


def schema_report(source: DataFrame, target: DataFrame, keys: Sequence[str] = (),
                  ignore: Sequence[str] | None = ()) -> list[tuple]:
    """Rows ``(column, status, src_type, tgt_type)`` over the union of both sides' columns.

    Status is ``ok``, ``type_mismatch``, ``missing_in_target`` or
    ``extra_in_target``; ignored names that match no column are
    ``unknown_ignored`` and ignored key columns ``ignored_key``. Only schemas
    are read, no data.
    """
    src = {f.name: f.dataType for f in source.schema.fields}
    tgt = {f.name: f.dataType for f in target.schema.fields}
    rows = []
    for name in list(source.columns) + [c for c in target.columns if c not in src]:
        s, t = src.get(name), tgt.get(name)
        if s is None:
            status = "extra_in_target"
        elif t is None:
            status = "missing_in_target"
        elif type_name(s) != type_name(t):
            status = "type_mismatch"
        else:
            status = "ok"
        rows.append((name, status, type_name(s), type_name(t)))
    for name in ignore or ():
        if name not in src and name not in tgt:
            rows.append((name, "unknown_ignored", None, None))
        elif name in keys:
            rows.append((name, "ignored_key", type_name(src.get(name)), type_name(tgt.get(name))))
    return rows
