import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from parity.operators.diff import Comparison, row_diff
from parity.sources.pair import SchemaMismatch
from tests.helpers import counts, frame, ops


def test_insert_update_delete(spark):
    src = frame(spark, [(1, "a", "x"), (2, "b", "y"), (3, "c", "z")])
    tgt = frame(spark, [(2, "b", "Y"), (3, "c", "z"), (4, "d", "w")])
    assert ops(row_diff(src, tgt, ["k"])) == {(1, "insert"), (2, "update"), (4, "delete")}


def test_comparing_a_table_with_itself_gives_nothing(spark):
    src = frame(spark, [(i, str(i), None) for i in range(50)])
    assert row_diff(src, src, ["k"]).count() == 0


def test_swapping_sides_swaps_insert_and_delete(spark):
    src = frame(spark, [(1, "a", "x"), (2, "b", "y")])
    tgt = frame(spark, [(2, "b", "q"), (3, "c", "z")])
    swap = {"insert": "delete", "delete": "insert", "update": "update"}
    forward = ops(row_diff(src, tgt, ["k"]))
    assert ops(row_diff(tgt, src, ["k"])) == {(k, swap[o]) for k, o in forward}


def test_target_rows_outside_the_source_extent_are_deletes(spark):
    src = frame(spark, [(k, "a", "b") for k in range(5, 10)])
    tgt = frame(spark, [(k, "a", "b") for k in [1, *range(5, 10), 20]])
    cmp = Comparison(src, tgt, ["k"], chunk_size=2)
    assert ops(cmp.diff) == {(1, "delete"), (20, "delete")}
    assert ops(cmp.chunked_diff()) == {(1, "delete"), (20, "delete")}


def test_one_row_tables_are_compared(spark):
    assert ops(row_diff(frame(spark, [(1, "a", "b")]), frame(spark, [(1, "z", "b")]), ["k"])) == {(1, "update")}


def test_null_moves_and_separator_moves_are_updates_but_not_in_crc_mode(spark):
    src = frame(spark, [(1, "a", None), (2, "a#b", "c")])
    tgt = frame(spark, [(1, None, "a"), (2, "a", "b#c")])
    assert ops(row_diff(src, tgt, ["k"])) == {(1, "update"), (2, "update")}
    assert row_diff(src, tgt, ["k"], algo="crc32").count() == 0


def test_exact_repeats_count_once_and_stale_copies_are_updates(spark):
    src = frame(spark, [(1, "a", "b"), (2, "c", "d")])
    tgt = frame(spark, [(1, "a", "b"), (1, "a", "b"), (2, "c", "d"), (2, "c", "old")])
    assert ops(row_diff(src, tgt, ["k"])) == {(2, "update")}


def test_filter_passing_on_one_side_is_insert(spark):
    src = frame(spark, [(1, "x", "b")])
    tgt = frame(spark, [(1, "y", "b")])
    assert ops(row_diff(src, tgt, ["k"], where="a = 'x'")) == {(1, "insert")}


def test_columns_align_by_name_and_mismatches_raise(spark):
    src = frame(spark, [(1, "a", "b")])
    tgt = spark.createDataFrame([("b", "a", 1)], "b string, a string, k long")
    assert row_diff(src, tgt, ["k"]).count() == 0
    with pytest.raises(SchemaMismatch, match="'b'"):
        row_diff(src, tgt.drop("b"), ["k"])
    with pytest.raises(SchemaMismatch, match="'k'"):
        row_diff(src, spark.createDataFrame([(1, "a", "b")], "k int, a string, b string"), ["k"])
    with pytest.raises(ValueError):
        row_diff(src, tgt, ["k"], ignore=["nope"])
    with pytest.raises(ValueError):
        row_diff(src, tgt, ["k"], ignore=["k"])


def test_empty_sides(spark):
    rows = [(1, "a", "b"), (2, "c", "d")]
    empty = frame(spark, [])
    assert counts(row_diff(empty, frame(spark, rows), ["k"])) == {"delete": 2}
    assert counts(row_diff(frame(spark, rows), empty, ["k"])) == {"insert": 2}
    cmp = Comparison(empty, frame(spark, rows), ["k"], chunk_size=3)
    assert ops(cmp.chunked_diff()) == {(1, "delete"), (2, "delete")}


def test_keys_compare_byte_for_byte(spark):
    src = spark.createDataFrame([("a", 1)], "s string, v int")
    tgt = spark.createDataFrame([("A", 1)], "s string, v int")
    assert ops(row_diff(src, tgt, ["s"]), "s") == {("a", "insert"), ("A", "delete")}


def test_null_key_parts_match_only_nulls(spark):
    src = spark.createDataFrame([(None, "x", 1), (1, None, 2)], "a long, b string, v int")
    tgt = spark.createDataFrame([(None, "x", 1), (1, None, 3)], "a long, b string, v int")
    assert ops(row_diff(src, tgt, ["a", "b"]), "a", "b") == {(1, None, "update")}


def test_ignored_columns_hide_changes(spark):
    src = frame(spark, [(1, "a", "x"), (2, "b", "y")])
    tgt = frame(spark, [(1, "A", "x"), (2, "b", "Y")])
    assert ops(row_diff(src, tgt, ["k"], ignore=["a"])) == {(2, "update")}


@settings(max_examples=6, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 40), st.sampled_from(["a", "b", None])), max_size=40),
       st.lists(st.tuples(st.integers(0, 40), st.sampled_from(["a", "b", None])), max_size=40),
       st.integers(1, 7))
def test_chunked_diff_equals_row_diff(spark, src_rows, tgt_rows, size):
    src = frame(spark, [(k, a, "s") for k, a in src_rows])
    tgt = frame(spark, [(k, a, "s") for k, a in tgt_rows])
    cmp = Comparison(src, tgt, ["k"], chunk_size=size, n_ranges=3)
    assert ops(cmp.chunked_diff()) == ops(cmp.diff)
    assert ops(cmp.diff_in_chunks()) == ops(cmp.diff)


def test_chunked_diff_with_composite_chunk_key(spark):
    schema = "g string, t long, k long, v string"
    src = spark.createDataFrame([(g, t, k, "x") for g in "ab" for t in range(6) for k in range(2)], schema)
    tgt = spark.createDataFrame([(g, t, k, "x" if (t + k) % 4 else "y") for g in "abc" for t in range(6)
                                 for k in range(2)], schema)
    cmp = Comparison(src, tgt, ["g", "t", "k"], chunk_by=["g", "t"], chunk_size=3, n_ranges=4)
    got = {tuple(r) for r in cmp.chunked_diff().select("g", "t", "k", "op").collect()}
    assert got == {tuple(r) for r in cmp.diff.select("g", "t", "k", "op").collect()}
    summary = cmp.summary().collect()[0]
    assert summary["n_src"] == 24 and summary["n_tgt"] == 36 and not summary["is_match"]


def test_exact_mode_agrees_with_fingerprints(spark):
    schema = "k long, a string, tags array<string>, m map<string,int>, x double"
    src = spark.createDataFrame([(1, "a", ["x", None], {"p": 1, "q": 2}, float("nan")), (2, None, [], None, 0.0),
                                 (3, "c", None, {"p": 1}, 1.0), (4, "d", ["y"], None, 2.0)], schema)
    tgt = spark.createDataFrame([(1, "a", ["x", None], {"q": 2, "p": 1}, float("nan")), (2, None, [], None, -0.0),
                                 (3, "c", None, {"p": 2}, 1.0), (4, "d", ["y"], None, 2.0), (4, "d", ["y"], None, 2.0),
                                 (5, "e", None, None, None)], schema)
    exact = ops(row_diff(src, tgt, ["k"], exact=True))
    assert exact == {(3, "update"), (5, "delete")}
    assert exact == ops(row_diff(src.drop("m"), tgt.drop("m"), ["k"])) | {(3, "update")}
