"""The jobs on the shared small tables, checked against SQL that states their results."""

import os

import pytest

from parity.plans import catalog, ledger, staff
from tests.oracle import duck


@pytest.fixture(scope="module")
def con(sf0001):
    return duck(sf0001)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_catalog_counts_match_the_single_jobs(spark, folder):
    path = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    got = {r["pair_name"]: r for r in catalog.reconcile_catalog(spark, path).collect()}
    con = duck(path)
    staff_counts = con.sql(f"SELECT op, count(*) FROM ({staff.STAFF_DIFF_SQL}) GROUP BY op").fetchall()
    assert {("n_" + op): n for op, n in staff_counts} == {
        k: got["staff"][k] for k in ("n_insert", "n_update", "n_delete") if got["staff"][k]}
    assert got["ledger"]["n_insert"] is not None


def test_schema_check_flags_the_text_time_column(spark, sf0001):
    rows = {(r["pair_name"], r["column"]): r["status"] for r in catalog.schema_alignment_check(spark, sf0001).collect()}
    assert rows[("scans", "scanned_at")] == "type_mismatch"
    assert rows[("staff", "staff_no")] == "ok"
