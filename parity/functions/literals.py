"""Typed literals and SQL literal text."""

from __future__ import annotations

import datetime as _dt
import decimal
from collections.abc import Sequence
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def literal_text(value: Any) -> str:
    """A Python value as a standard SQL literal."""
    if value is None:
        return "NULL"
    if isinstance(value, bool):
        return str(value).upper()
    if isinstance(value, _dt.datetime):
        return f"TIMESTAMP '{value.isoformat(sep=' ')}'"
    if isinstance(value, _dt.date):
        return f"DATE '{value.isoformat()}'"
    if isinstance(value, str):
        return "'" + value.replace("'", "''") + "'"
    return str(value)


def typed_lit(value: Any, dtype: T.DataType) -> Column:
    """A literal of exactly ``dtype``; times go through ISO text so no time zone applies."""
    if value is None:
        return F.lit(None).cast(dtype)
    if isinstance(value, _dt.datetime):
        return F.lit(value.isoformat(sep=" ")).cast(dtype)
    if isinstance(value, _dt.date):
        return F.lit(value.isoformat()).cast(dtype)
    if isinstance(value, decimal.Decimal):
        return F.lit(str(value)).cast(dtype)
    return F.lit(value).cast(dtype)


def parse_text_value(text: str, dtype: T.DataType) -> Any:
    """Converts one bound given as text to a Python value of ``dtype``; raises on bad text."""
    if text is None:
        return None
    if isinstance(dtype, (T.ByteType, T.ShortType, T.IntegerType, T.LongType)):
        stripped = text.strip()
        if not stripped or not (stripped.lstrip("+-").isdigit()):
            raise ValueError(f"{text!r} is not an integer")
        return int(stripped)
    if isinstance(dtype, T.DecimalType):
        try:
            return decimal.Decimal(text.strip())
        except decimal.InvalidOperation as err:
            raise ValueError(f"{text!r} is not a decimal") from err
    if isinstance(dtype, (T.FloatType, T.DoubleType)):
        return float(text)
    if isinstance(dtype, T.DateType):
        return _dt.date.fromisoformat(text.strip())
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        value = _dt.datetime.fromisoformat(text.strip())
        if value.tzinfo is not None:
            value = value.astimezone(_dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(dtype, T.BooleanType):
        lowered = text.strip().lower()
        if lowered in ("true", "1"):
            return True
        if lowered in ("false", "0"):
            return False
        raise ValueError(f"{text!r} is not a boolean")
    if isinstance(dtype, T.StringType):
        return text
    raise ValueError(f"bounds of type {dtype.simpleString()} are not supported")


def typed_tuple(texts: Sequence[str], dtypes: Sequence[T.DataType]) -> list[Any]:
    if len(texts) != len(dtypes):
        raise ValueError(f"bound has {len(texts)} values but the chunk key has {len(dtypes)} columns")
    return [parse_text_value(t, d) for t, d in zip(texts, dtypes)]


# Characters MySQL reads as escapes inside a quoted string, and how each is written.
MYSQL_STRING_ESCAPES = [("\\", "\\\\"), ("'", "\\'"), ("\u0000", "\\0"), ("\n", "\\n"),
                        ("\r", "\\r"), ("\u001a", "\\Z")]


def _mysql_string(c: Column) -> Column:
    text = c
    for raw, escaped in MYSQL_STRING_ESCAPES:
        text = F.replace(text, F.lit(raw), F.lit(escaped))
    return F.concat(F.lit("'"), text, F.lit("'"))


def sql_literal(c: Column, dtype: T.DataType, dialect: str = "ansi") -> Column:
    """SQL literal text of a value, NULL as ``NULL``.

    ``ansi``: strings use standard SQL quoting (a quote is doubled; backslashes,
    newlines, tabs and any Unicode are kept as they are inside the quotes);
    arrays render as ``ARRAY[...]`` and structs as ``{'field': value, ...}``.
    ``mysql``: strings escape backslash, quote, NUL, newline, carriage return
    and Ctrl-Z with backslashes; arrays, structs and maps are written as JSON
    text. Dates, microsecond timestamps and decimals keep their exact value.
    """
    if dialect not in ("ansi", "mysql"):
        raise ValueError(f"unknown SQL dialect {dialect!r}")
    if dialect == "mysql":
        if isinstance(dtype, T.StringType):
            return F.when(c.isNull(), F.lit("NULL")).otherwise(_mysql_string(c))
        if isinstance(dtype, (T.ArrayType, T.StructType, T.MapType)):
            return F.when(c.isNull(), F.lit("NULL")).otherwise(
                _mysql_string(F.to_json(c, {"ignoreNullFields": "false"})))
        if isinstance(dtype, (T.FloatType, T.DoubleType)):
            return F.when(c.isNull() | F.isnan(c), F.lit("NULL")).otherwise(c.cast("string"))
        if isinstance(dtype, T.BinaryType):
            return F.when(c.isNull(), F.lit("NULL")).otherwise(F.concat(F.lit("X'"), F.hex(c), F.lit("'")))
    if isinstance(dtype, T.StringType):
        text = F.concat(F.lit("'"), F.replace(c, F.lit("'"), F.lit("''")), F.lit("'"))
    elif isinstance(dtype, T.DateType):
        text = F.concat(F.lit("DATE '"), F.date_format(c, "yyyy-MM-dd"), F.lit("'"))
    elif isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        text = F.concat(F.lit("TIMESTAMP '"), F.date_format(c, "yyyy-MM-dd HH:mm:ss.SSSSSS"), F.lit("'"))
    elif isinstance(dtype, T.BooleanType):
        text = F.when(c, F.lit("TRUE")).otherwise(F.lit("FALSE"))
    elif isinstance(dtype, (T.FloatType, T.DoubleType)):
        text = F.when(F.isnan(c), F.lit("'NaN'")).otherwise(c.cast("string"))
        text = F.concat(F.lit("CAST("), text, F.lit(" AS DOUBLE)"))
    elif isinstance(dtype, T.BinaryType):
        text = F.concat(F.lit("'\\x"), F.hex(c), F.lit("'::BLOB"))
    elif isinstance(dtype, T.ArrayType):
        inner = F.transform(c, lambda x: sql_literal(x, dtype.elementType))
        text = F.concat(F.lit("ARRAY["), F.array_join(inner, ", "), F.lit("]"))
    elif isinstance(dtype, T.StructType):
        parts = []
        for i, field in enumerate(dtype.fields):
            if i:
                parts.append(F.lit(", "))
            name = field.name.replace("'", "''")
            parts.append(F.lit(f"'{name}': "))
            parts.append(sql_literal(c.getField(field.name), field.dataType))
        text = F.concat(F.lit("{"), *parts, F.lit("}"))
    elif isinstance(dtype, T.NumericType):
        text = c.cast("string")
    else:
        raise ValueError(f"no SQL literal for type {dtype.simpleString()}")
    return F.when(c.isNull(), F.lit("NULL")).otherwise(text)
