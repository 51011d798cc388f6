"""Jobs around a repair: parts of a table, what a repair overwrites, and old reports; with expected rows written by hand."""

import os

import duckdb
import pytest
from pyspark.sql import functions as F

from parity.operators import repair
from parity.operators.diff import Comparison, same_rows
from parity.operators.sync import repair_part
from parity.plans import catalog, staff
from parity.plans.common import outputs
from parity.sources.publish import latest_version
from tests.helpers import frame
from tests.oracle import duck, rows_of_spark, rows_of_sql


def test_repairing_a_part_keeps_the_rest(spark, tmp_path):
    src = frame(spark, [(1, "in", "new"), (2, "in", "x"), (3, "out", "new"), (4, "in", "x"), (6, "in", "x")])
    tgt = frame(spark, [(1, "in", "old"), (1, "out", "old"), (2, "in", "x"), (2, "in", "x"), (3, "out", "old"), (3, "in", "old"), (5, "out", "old"), (5, "out", "old")])
    stored, counts = repair_part(src, tgt, Comparison(src, tgt, ["k"], where="a = 'in'"), str(tmp_path))
    assert counts == {"n_insert": 2, "n_update": 1, "n_delete": 1, "n_residual": 0}
    assert rows_of_spark(stored) == [(1, "in", "new"), (2, "in", "x"), (2, "in", "x"), (4, "in", "x"), (5, "out", "old"), (5, "out", "old"), (6, "in", "x")]


def test_a_repair_can_be_undone(spark):
    src = frame(spark, [(1, "a", "b"), (2, "a", "b"), (None, "a", "b")])
    tgt = frame(spark, [(2, "a", "c"), (2, "a", "c"), (2, "a", "d"), (None, "a", None), (4, "a", "b"), (5, "a", "b"), (5, "a", "b")])
    src = src.unionByName(frame(spark, [(5, "a", "b")]))
    changes = repair.stage(src, Comparison(src, tgt, ["k"]).diff, ["k"])
    log = repair.undo_log(tgt, changes, ["k"])
    assert rows_of_spark(log) == sorted([("remove", 1, None, None), ("restore", 2, "a", "c"), ("restore", 2, "a", "c"), ("restore", 2, "a", "d"),
                                         ("restore", None, "a", None), ("restore", 4, "a", "b")], key=repr)
    assert same_rows(repair.undo(repair.apply_changes(tgt, changes, ["k"]), log, ["k"]), tgt)
    assert not same_rows(tgt, tgt.dropDuplicates())


def test_updates_are_explained_by_column(spark):
    src = frame(spark, [(1, "a", None), (2, "a", "b"), (3, "a", "b"), (None, "é", "b")])
    tgt = frame(spark, [(1, "a ", ""), (2, "a", "b"), (2, "a", "c"), (2, "a", "c"), (3, "a", "b"), (None, "é", "b"), (9, "a", "b")])
    assert rows_of_spark(Comparison(src, tgt, ["k"]).explain_updates()) == sorted([
        (1, "a", "a", "a "), (1, "b", None, ""), (2, "b", "b", "c"), (None, "a", "é", "é")], key=repr)


def test_explained_staff_updates(spark, sf0001):
    con = duck(sf0001)
    found = staff.explain_staff_updates(spark, sf0001)
    assert rows_of_spark(found.select("staff_no", "column_name")) == rows_of_sql(con, staff.STAFF_UPDATES_EXPLAINED_SQL)
    assert found.where(F.equal_null("source_value", "target_value")).count() == 0


def test_checksums_stand_for_the_source(spark, sf0001):
    """A source whose checksums are all fresh gives the differences of its own rows."""
    src = spark.read.parquet(f"{sf0001}/staff_src.parquet")
    current = staff.crc_row(src, staff.CHECKSUM_COLUMNS)
    exported = duck(sf0001).sql("SELECT lo_staff_no, crc FROM staff_checksums WHERE hi_staff_no IS NULL").fetchall()
    mine = {r.staff_no: r.crc for r in src.select("staff_no", current.alias("crc")).collect()}
    assert sum(mine.get(k) == crc for k, crc in exported) > 0.8 * len(exported)
    tgt = {}
    for r in spark.read.parquet(f"{sf0001}/staff_tgt.parquet").select("staff_no", current.alias("crc")).collect():
        tgt.setdefault(r.staff_no, set()).add(r.crc)
    sums = {}
    for k, crc in exported:
        sums.setdefault(k, set()).add(crc)
    want = {(k, "insert") for k in sums.keys() - tgt} | {(k, "delete") for k in tgt.keys() - sums} | {
        (k, "update") for k in sums.keys() & tgt if len(sums[k] | tgt[k]) > 1}
    assert {tuple(r) for r in staff.staff_diff_from_checksums(spark, sf0001).collect()} == want


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_catalog_sync(spark, folder):
    path = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    compared = {r.pair_name: r for r in catalog.reconcile_catalog(spark, path).collect()}
    for r in catalog.sync_catalog(spark, path).collect():
        assert (r.n_insert, r.n_update, r.n_delete, r.n_residual) == (*compared[r.pair_name][3:], 0)
        assert r.n_after <= r.n_before + r.n_insert


def test_failures_are_those_of_the_last_run(spark, sf0001, monkeypatch):
    def failures():
        return spark.read.schema("pair_name string").json(latest_version(spark, f"{outputs(spark, 'reconcile_catalog', sf0001)}/failures")).count()

    monkeypatch.setattr(catalog, "_run_pair", lambda *args: 1 / 0)
    assert catalog.reconcile_catalog(spark, sf0001).where("n_src is null").count() == failures() == 6
    monkeypatch.setattr(catalog, "_run_pair", lambda spark, folder, entry, out: (entry["pair_name"], 1, 1, 0, 0, 0))
    assert catalog.reconcile_catalog(spark, sf0001).where("n_src is null").count() == failures() == 0
