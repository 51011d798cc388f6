import datetime as dt
import decimal

import pytest

from parity.sources.staging import transfer

SCHEMA = "k long, op string, s string, d date, t timestamp_ntz, m decimal(12,2)"
# \N marks NULL, as database bulk loaders read it, so an empty string stays empty.
CSV = {"header": "true", "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS", "dateFormat": "yyyy-MM-dd",
       "multiLine": "true", "escape": '"', "nullValue": "\\N"}


def staged(spark):
    # Made-up staged rows for the test: empty text against NULL, quotes and newlines, early dates.
    return spark.createDataFrame([
        (1, "insert", "", dt.date(1955, 1, 2), dt.datetime(2026, 1, 1, 0, 0, 0, 123456), decimal.Decimal("1.50")),
        (2, "update", None, None, None, None),
        (3, "insert", 'say "hi"\nnext line, comma', dt.date(1969, 12, 31), dt.datetime(1969, 12, 31, 23, 59, 59, 1),
         decimal.Decimal("-0.01")),
        (4, "delete", None, None, None, None),
    ], SCHEMA)


def test_parquet_copy_counts_per_operation(spark, tmp_path):
    counts = {r["op"]: r["n_rows"] for r in transfer(staged(spark), str(tmp_path / "stage")).collect()}
    assert counts == {"insert": 2, "update": 1, "delete": 1}


def test_csv_copy_keeps_values(spark, tmp_path):
    counts = {r["op"]: r["n_rows"] for r in transfer(staged(spark), str(tmp_path / "csv"), "csv", CSV).collect()}
    assert counts == {"insert": 2, "update": 1, "delete": 1}


def test_a_lossy_copy_is_refused(spark, tmp_path):
    lossy = dict(CSV, timestampNTZFormat="yyyy-MM-dd HH:mm:ss")
    with pytest.raises(RuntimeError):
        transfer(staged(spark), str(tmp_path / "lossy"), "csv", lossy).collect()
