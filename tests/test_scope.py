import datetime as dt

import pytest

from parity.operators.scope import check_ignore, key_range
from tests.helpers import frame


def test_composite_bounds_are_lexicographic(spark):
    df = spark.createDataFrame([("b", 1), ("c", 1), ("b", 10), ("a", 50)], "s string, n int")
    kept = {tuple(r) for r in key_range(df, ["s", "n"], upper=("b", 9)).collect()}
    assert kept == {("b", 1), ("a", 50)}
    kept = {tuple(r) for r in key_range(df, ["s", "n"], lower=("b", 5), upper=("c", 1)).collect()}
    assert kept == {("b", 10), ("c", 1)}


def test_bounds_as_text_are_converted(spark):
    df = spark.createDataFrame([("Clerk", dt.date(1960, 1, 1)), ("Coordinator", dt.date(1960, 1, 1)),
                                ("Technician", dt.date(1990, 1, 1))], "title string, d date")
    kept = {r[0] for r in key_range(df, ["title", "d"], ["Clerk", "1997-06-28"], ["Technician", "1986-07-12"]).collect()}
    assert kept == {"Coordinator"}


def test_bad_bounds_raise(spark):
    df = frame(spark, [(1, "a", "b")])
    with pytest.raises(ValueError):
        key_range(df, ["k"], lower=["x"])
    with pytest.raises(ValueError):
        key_range(df, ["k"], lower=["1", "2"])


def test_string_bound_may_hold_a_comma(spark):
    df = frame(spark, [(1, "a,b", "x"), (2, "a", "y")])
    assert key_range(df, ["a"], lower=["a,b"]).count() == 1


def test_filter_with_or_stays_inside_bounds(spark):
    from parity.operators.diff import Comparison

    src = frame(spark, [(i, "x", "y") for i in range(10)])
    tgt = frame(spark, [(i, "x", "z") for i in range(10)])
    cmp = Comparison(src, tgt, ["k"], where="a = 'x' OR b = 'y'", lower=[3], upper=[5])
    assert {r["k"] for r in cmp.diff.collect()} == {3, 4, 5}


def test_ignore_list_is_checked():
    with pytest.raises(ValueError):
        check_ignore(["k", "a"], ["k"], ["nope"])
    with pytest.raises(ValueError):
        check_ignore(["k", "a"], ["k"], ["k"])
    assert check_ignore(["k", "a"], ["k"], ["a"]) == ["a"]


def test_bounds_reach_the_parquet_scan(spark, tmp_path):
    path = str(tmp_path / "t")
    frame(spark, [(i, "a", "b") for i in range(100)]).write.parquet(path)
    df = key_range(spark.read.parquet(path), ["k"], lower=[10], upper=[20])
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(k), GreaterThanOrEqual(k,10), LessThanOrEqual(k,20)]" in plan
