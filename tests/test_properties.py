"""Laws that hold for any input: checked on generated tables with repeats, NULLs and odd text."""

from hypothesis import given, settings
from hypothesis import strategies as st

from parity.operators import repair
from parity.operators.diff import Comparison, row_diff
from tests.helpers import frame, null_safe_equal, ops

TEXT = st.sampled_from(["a", "b", "", None, "a#b", "'q'", "é"])
ROWS = st.lists(st.tuples(st.integers(0, 25), TEXT, TEXT), max_size=30)


@settings(max_examples=5, deadline=None)
@given(ROWS, ROWS)
def test_repair_leaves_no_diff_and_is_idempotent(spark, src_rows, tgt_rows):
    src = frame(spark, sorted(set(src_rows), key=repr)).dropDuplicates(["k"])
    tgt = frame(spark, tgt_rows)
    cmp = Comparison(src, tgt, ["k"])
    changes = repair.with_repeats_collapsed(cmp, repair.stage(src, cmp.diff, ["k"]))
    once = repair.apply_changes(tgt, changes, ["k"])
    assert row_diff(src, once, ["k"]).count() == 0
    assert once.count() == once.select("k").distinct().count()
    assert null_safe_equal(repair.apply_changes(once, changes, ["k"]), once)


@settings(max_examples=5, deadline=None)
@given(ROWS, ROWS, st.integers(1, 6))
def test_results_do_not_depend_on_partitioning(spark, src_rows, tgt_rows, parts):
    plain = ops(row_diff(frame(spark, src_rows), frame(spark, tgt_rows), ["k"]))
    spread = ops(row_diff(frame(spark, src_rows, parts=parts), frame(spark, list(reversed(tgt_rows)), parts=parts), ["k"]))
    assert plain == spread
    exact = ops(row_diff(frame(spark, src_rows), frame(spark, tgt_rows), ["k"], exact=True))
    assert exact == plain
