import pytest

from parity.operators.diff import Comparison
from parity.operators.resume import resumable_diff
from parity.plans import ledger
from parity.sources.fingerprint_store import repeated_comparison, stored_files
from parity.sources.publish import child_folders, versions
from tests.helpers import frame, ops
from tests.oracle import assert_same, duck


@pytest.fixture
def pair(spark, tmp_path):
    """Reads a source and a target from several files each."""
    frame(spark, [(k, "a", str(k)) for k in range(300)], parts=3).write.parquet(str(tmp_path / "src"))
    frame(spark, [(k, "a", str(k) if k % 7 else "x") for k in range(5, 320)], parts=4).write.parquet(str(tmp_path / "tgt"))
    return lambda: (spark.read.parquet(str(tmp_path / "src")), spark.read.parquet(str(tmp_path / "tgt")))


def test_stopped_and_restarted_run_equals_one_run(spark, tmp_path, pair):
    state, settings = str(tmp_path / "state"), {"chunk_size": 20, "group_keys": 50, "step_bytes": 1}
    partial = resumable_diff(*pair(), ["k"], state, stop_after=2, **settings)
    assert len(versions(spark, child_folders(spark, child_folders(spark, f"{state}/fingerprints", "")[0], "target")[0])) == 4  # a step for each file
    whole = Comparison(*pair(), ["k"]).diff
    assert 0 < partial.count() < whole.count()
    final = resumable_diff(*pair(), ["k"], state, **settings)
    assert final.count() == final.select("k").distinct().count()
    assert ops(final) == ops(whole)


def test_other_bounds_and_changed_tables_start_afresh(spark, tmp_path, pair):
    state = str(tmp_path / "state")
    src, tgt = pair()
    late = {(k, op) for k, op in ops(Comparison(src, tgt, ["k"]).diff) if k >= 250}
    assert resumable_diff(src, tgt, ["k"], state).count() > len(late)
    assert ops(resumable_diff(src, tgt, ["k"], state, lower=[250])) == late
    assert resumable_diff(src, src, ["k"], state) is None


def test_only_changed_files_are_hashed_again(spark, tmp_path, pair):
    src, tgt = pair()
    base = str(tmp_path / "kept")
    assert ops(repeated_comparison(src, tgt, ["k"], base).diff) == ops(Comparison(src, tgt, ["k"]).diff)
    kept = f"{child_folders(spark, base, '')[0]}/target"
    first = stored_files(spark, kept)
    frame(spark, [(k, "b", "new") for k in (1, 400)], parts=1).write.mode("append").parquet(str(tmp_path / "tgt"))
    cmp = repeated_comparison(*pair(), ["k"], base)
    assert ops(cmp.diff) == ops(Comparison(*pair(), ["k"]).diff)
    assert len(stored_files(spark, kept)) == len(first) + 1
    assert not any(str(tmp_path / side) + "/" in name for side in ("src", "tgt") for name in cmp.diff.inputFiles())


def test_ledger(spark, sf0001, tmp_path):
    state = str(tmp_path / "state")
    ledger.resume_ledger_diff(spark, sf0001, stop_after=0, state=state)
    assert_same(ledger.resume_ledger_diff(spark, sf0001, state=state), duck(sf0001), ledger.LEDGER_DIFF_SQL)
