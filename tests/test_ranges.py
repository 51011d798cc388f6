import datetime as dt

from parity.operators.chunks import plan_chunks
from parity.sources.ranges import equal_width_cuts, range_predicates, ranges_from_plan, read_ranges
from tests.helpers import frame


def test_every_row_in_exactly_one_range(spark):
    df = frame(spark, [(k, "a", "b") for k in range(-5, 50)] + [(None, "n", "n")])
    for cuts in ([], [0], [10, 20, 30], [100]):
        ranged = read_ranges(spark, df, "k", cuts)
        assert ranged.count() == df.count()
        idx = {r["k"]: r["range_idx"] for r in ranged.collect()}
        assert idx[None] == 1 and all(1 <= v <= len(cuts) + 1 for v in idx.values())
        assert [idx[k] for k in sorted(k for k in idx if k is not None)] == \
            sorted(idx[k] for k in idx if k is not None)


def test_predicates_cover_the_key_space():
    preds = range_predicates("k", [10, 20])
    assert preds == ["k < 10 OR k IS NULL", "k >= 10 AND k < 20", "k >= 20"]


def test_ranges_from_a_plan_are_capped(spark):
    df = frame(spark, [(k, "a", "b") for k in range(100)])
    plan = plan_chunks(df, ["k"], 10, n_ranges=3)
    cuts = ranges_from_plan(plan, "k", 4)
    assert len(cuts) + 1 <= 4 and cuts == sorted(cuts)
    assert read_ranges(spark, df, "k", cuts).groupBy("range_idx").count().count() == len(cuts) + 1


def test_time_cuts(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 1, 1) + dt.timedelta(hours=h),) for h in range(100)], "t timestamp_ntz")
    cuts = equal_width_cuts(df, "t", 4)
    assert len(cuts) == 3
    assert read_ranges(spark, df, "t", cuts).groupBy("range_idx").count().count() == 4


def test_predicates_on_times_and_quoted_text():
    assert range_predicates("t", [dt.datetime(2024, 1, 1)])[1] == "t >= TIMESTAMP '2024-01-01 00:00:00'"
    assert range_predicates("t", [dt.date(2024, 1, 1)])[1] == "t >= DATE '2024-01-01'"
    assert range_predicates("s", ["O'Hara"])[1] == "s >= 'O''Hara'"
