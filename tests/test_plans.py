from parity.operators.diff import Comparison
from tests.helpers import frame


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_row_diff_plan_is_one_aggregate_without_python_or_cartesian(spark, tmp_path):
    for side in ("s", "t"):
        frame(spark, [(k, "a", "b") for k in range(50)]).write.parquet(str(tmp_path / side))
    src, tgt = spark.read.parquet(str(tmp_path / "s")), spark.read.parquet(str(tmp_path / "t"))
    cmp = Comparison(src, tgt, ["k"], ignore=["b"])
    text = plan_text(cmp.diff)
    for banned in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin", "SortMergeJoin"):
        assert banned not in text
    assert "ReadSchema: struct<k:bigint,a:string>" in text


def test_placing_keys_shuffles_once(spark):
    src = frame(spark, [(k, "a", "b") for k in range(100)])
    cmp = Comparison(src, src, ["k"], chunk_size=10, n_ranges=4)
    for df in (cmp.diff_in_chunks(), cmp.chunked_diff()):
        text = plan_text(df)  # the stored rows; only sums of ranges and chunks move
        assert "hashpartitioning(k" not in text and "rangepartitioning" not in text and "SortMergeJoin" not in text


BANNED = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


def test_a_repair_reads_each_table_once_for_its_keys(spark, tmp_path):
    for side, rows in (("s", range(50)), ("t", [*range(3, 60), 7])):
        frame(spark, [(k, "a", "b") for k in rows]).write.parquet(str(tmp_path / side))
    cmp = Comparison(spark.read.parquet(str(tmp_path / "s")), spark.read.parquet(str(tmp_path / "t")), ["k"])
    cmp.store_open_keys()
    for df in (cmp.diff, cmp.repeated_equal_keys()):
        assert "FileScan" not in plan_text(df)
    assert [r.k for r in cmp.repeated_equal_keys().collect()] == [7]
    assert {(r.k, r.op) for r in cmp.diff.collect()} == {(k, "insert") for k in range(3)} | {(k, "delete") for k in range(50, 60)}
