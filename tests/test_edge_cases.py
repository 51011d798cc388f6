import datetime as dt

from pyspark.sql import types as T

from parity.operators.diff import Comparison
from parity.operators.profile import key_profile
from tests.helpers import frame, ops


def test_early_dates_under_a_later_prefix_are_compared(spark):
    schema = "title string, d date, v string"
    src = spark.createDataFrame([("A", dt.date(2000, 1, 1), "x"), ("B", dt.date(1960, 5, 5), "x"),
                                 ("B", dt.date(2001, 1, 1), "x")], schema)
    tgt = spark.createDataFrame([("A", dt.date(2000, 1, 1), "x"), ("B", dt.date(1960, 5, 5), "y"),
                                 ("B", dt.date(2001, 1, 1), "x")], schema)
    cmp = Comparison(src, tgt, ["title", "d"], chunk_size=1)
    assert ops(cmp.chunked_diff(), "title", "d") == {("B", dt.date(1960, 5, 5), "update")}


def test_unique_partial_key_has_groups_of_one(spark):
    row = key_profile(frame(spark, [(k, str(k), "b") for k in range(10)]), ["k"]).collect()[0]
    assert (row["n_rows"], row["n_groups"], row["n_dup_groups"], row["max_group"], row["n_null_keys"]) == (10, 10, 0, 1, 0)
    empty = key_profile(frame(spark, []), ["k"]).collect()[0]
    assert (empty["n_rows"], empty["max_group"]) == (0, 0)


def test_null_key_rows_are_counted_and_grouped(spark):
    df = spark.createDataFrame([(None, "a"), (None, "a"), (1, None), (1, "x")], "a long, b string")
    row = key_profile(df, ["a"]).collect()[0]
    assert (row["n_groups"], row["n_dup_groups"], row["max_group"], row["n_null_keys"]) == (2, 2, 2, 2)


def test_size_one_chunks_with_equal_bounds(spark):
    src = frame(spark, [(5, "a", "b")])
    tgt = frame(spark, [(5, "a", "c")])
    cmp = Comparison(src, tgt, ["k"], chunk_size=1, lower=[5], upper=[5])
    assert ops(cmp.chunked_diff()) == {(5, "update")}
    assert cmp.plan.count() == 1
