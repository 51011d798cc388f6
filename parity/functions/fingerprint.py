"""Row fingerprints as Spark column expressions.

Three encodings are offered:

``xxhash64`` (default)
    64-bit xxHash of a null bitmap followed by every value in its native type.
    Spark's ``xxhash64`` skips NULL arguments, so without the bitmap
    ``('a', NULL)`` and ``(NULL, 'a')`` would collide. Values are hashed one by
    one (never concatenated), so ``('a#b', 'c')`` and ``('a', 'b#c')`` differ.
    Arrays, structs and maps are hashed value by value too, with their sizes and
    with a flag for each NULL inside; maps in the order of their keys.

``md5``
    The first 15 hex digits of MD5 over ``length:text`` per value (``N`` for
    NULL), as a non-negative bigint. Reproducible in any SQL engine with ``md5``.

``crc32``
    CRC-32 (IEEE, unsigned) of the values' text joined by ``#`` with NULLs
    skipped. This is what a database computes with
    ``CRC32(CONCAT_WS('#', ...))``; it keeps that encoding's collisions on
    purpose, for comparison with checksums computed by the source database.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

ALGORITHMS = ("xxhash64", "md5", "crc32")

_JSON_KEEP_NULLS = {"ignoreNullFields": "false", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
                    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}


def _field_types(df: DataFrame, cols: Sequence[str]) -> list[T.DataType]:
    by_name = {f.name: f.dataType for f in df.schema.fields}
    return [by_name[c] for c in cols]


def _nested_json(c: Column, dtype: T.DataType) -> Column:
    if isinstance(dtype, T.MapType):
        return F.to_json(F.array_sort(F.map_entries(c)), _JSON_KEEP_NULLS)
    return F.to_json(c, _JSON_KEEP_NULLS)


def _flagged(c: Column, dtype: T.DataType) -> Column:
    return F.struct(c.isNull().alias("null"), _hashable(c, dtype).alias("value"))


def _hashable(c: Column, dtype: T.DataType) -> Column:
    if isinstance(dtype, T.StructType):
        return F.struct(*[_flagged(c.getField(f.name), f.dataType).alias(f"f{i}") for i, f in enumerate(dtype.fields)])
    if isinstance(dtype, T.ArrayType):
        return F.struct(F.size(c).alias("size"), F.transform(c, lambda x: _flagged(x, dtype.elementType)).alias("items"))
    if isinstance(dtype, T.MapType):
        return F.struct(F.size(c).alias("size"), F.transform(F.array_sort(F.map_keys(c)), lambda k: F.struct(
            _hashable(k, dtype.keyType).alias("key"), _flagged(c[k], dtype.valueType).alias("item"))).alias("items"))
    if isinstance(dtype, (T.FloatType, T.DoubleType)):
        # -0.0 and 0.0 are the same value; NaN is hashed by its canonical bits.
        return F.when(c == 0, F.lit(0.0).cast(dtype)).otherwise(c)
    return c


def null_bitmap(cols: Sequence[Column]) -> list[Column]:
    """One bigint per 62 columns with bit i set when column i is NULL."""
    masks = []
    for start in range(0, len(cols), 62):
        mask = F.lit(0).cast("long")
        for bit, c in enumerate(cols[start:start + 62]):
            mask = mask.bitwiseOR(F.when(c.isNull(), F.lit(1 << bit)).otherwise(F.lit(0)).cast("long"))
        masks.append(mask)
    return masks


def xxhash_row(df: DataFrame, cols: Sequence[str]) -> Column:
    """64-bit fingerprint of ``cols`` that tells NULL from any value and keeps column positions."""
    types = _field_types(df, cols)
    values = [_hashable(F.col(c), t) for c, t in zip(cols, types)]
    return F.xxhash64(*null_bitmap([F.col(c) for c in cols]), *values)


def value_text(c: Column, dtype: T.DataType) -> Column:
    """Unambiguous text of one value, used by the ``md5`` encoding."""
    if isinstance(dtype, (T.ArrayType, T.StructType, T.MapType)):
        return _nested_json(c, dtype)
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        return F.date_format(c, "yyyy-MM-dd HH:mm:ss.SSSSSS")
    if isinstance(dtype, T.BinaryType):
        return F.hex(c)
    return c.cast("string")


def md5_row(df: DataFrame, cols: Sequence[str]) -> Column:
    types = _field_types(df, cols)
    parts = []
    for c, t in zip(cols, types):
        text = value_text(F.col(c), t)
        parts.append(F.when(F.col(c).isNull(), F.lit("N")).otherwise(
            F.concat(F.length(text).cast("string"), F.lit(":"), text)))
    return F.conv(F.substring(F.md5(F.concat_ws(",", *parts)), 1, 15), 16, 10).cast("long")


def crc_text(c: Column, dtype: T.DataType) -> Column:
    """Text of a value as a database renders it inside ``CONCAT_WS``.

    Integers in decimal, decimals with their scale, dates ``YYYY-MM-DD``,
    timestamps ``YYYY-MM-DD HH:MM:SS`` with ``.ffffff`` only when the fraction
    is not zero, booleans ``1`` / ``0``, arrays and structs as compact JSON with
    fields in order, strings as stored.
    """
    if isinstance(dtype, (T.ArrayType, T.StructType, T.MapType)):
        return _nested_json(c, dtype)
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        return F.regexp_replace(F.date_format(c, "yyyy-MM-dd HH:mm:ss.SSSSSS"), r"\.000000$", "")
    if isinstance(dtype, T.BooleanType):
        return F.when(c, F.lit("1")).when(~c, F.lit("0"))
    if isinstance(dtype, T.DateType):
        return F.date_format(c, "yyyy-MM-dd")
    if isinstance(dtype, T.BinaryType):
        return F.hex(c)
    return c.cast("string")


def crc_row(df: DataFrame, cols: Sequence[str]) -> Column:
    """CRC-32 of the columns' text joined by ``#``, NULLs skipped (unsigned, as bigint)."""
    types = _field_types(df, cols)
    return F.crc32(F.concat_ws("#", *[crc_text(F.col(c), t) for c, t in zip(cols, types)]))


def row_hash(df: DataFrame, cols: Sequence[str], algo: str = "xxhash64") -> Column:
    """Fingerprint of ``cols`` in the given encoding, as a bigint column."""
    if algo == "xxhash64":
        return xxhash_row(df, cols)
    if algo == "md5":
        return md5_row(df, cols)
    if algo == "crc32":
        return crc_row(df, cols)
    raise ValueError(f"unknown fingerprint algorithm {algo!r}; choose one of {ALGORITHMS}")


def fingerprint(df: DataFrame, keys: Sequence[str], ignore: Sequence[str] = (),
                algo: str = "xxhash64") -> DataFrame:
    """Key columns plus ``row_hash``, the fingerprint of every other column.

    Ignored columns take no part; with ``algo='crc32'`` the key is part of the
    text, as in a database's own row checksum. Equal rows give equal hashes whatever the row
    order or partitioning; the projection keeps only keys and hash, so the scan
    reads the compared columns only.
    """
    keys = list(keys)
    if algo == "crc32":
        # A database checksum covers the whole row text, key included, in table order.
        values = [c for c in df.columns if c not in set(ignore)]
    else:
        values = [c for c in df.columns if c not in keys and c not in set(ignore)]
    return df.select(*keys, row_hash(df, values, algo).alias("row_hash"))


def with_key_hash(fp: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Adds ``full_hash``, which also covers the key.

    Checksums add these per chunk; hashing the key too means two rows that swap
    their values do not leave the sum unchanged.
    """
    return fp.withColumn("full_hash", F.xxhash64(F.col("row_hash"), *null_bitmap([F.col(k) for k in keys]),
                                                 *[F.col(k) for k in keys]))
