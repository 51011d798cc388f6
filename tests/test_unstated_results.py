"""Checks for jobs whose exact output SQL cannot state: brute force, round trips and laws."""

import datetime as dt
import decimal
import json
import os
import zlib

from parity.operators import repair
from parity.plans import catalog, ledger, staff
from tests.oracle import duck, rows_of_sql


def _text(v):
    if isinstance(v, bool):
        return "1" if v else "0"
    if isinstance(v, dt.datetime):
        base = v.strftime("%Y-%m-%d %H:%M:%S")
        return base + (f".{v.microsecond:06d}" if v.microsecond else "")
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, decimal.Decimal):
        return str(v)
    if isinstance(v, (list, dict)) or hasattr(v, "asDict"):
        def plain(x):
            if hasattr(x, "asDict"):
                return {k: plain(y) for k, y in x.asDict().items()}
            if isinstance(x, list):
                return [plain(y) for y in x]
            return x
        return json.dumps(plain(v), separators=(",", ":"), ensure_ascii=False)
    return str(v)


def _crc(row, columns):
    return zlib.crc32("#".join(_text(row[c]) for c in columns if row[c] is not None).encode("utf-8"))


def test_crc_compat_diff_equals_brute_force(spark, sf0001):
    src = spark.read.parquet(os.path.join(sf0001, "staff_src.parquet"))
    tgt = spark.read.parquet(os.path.join(sf0001, "staff_tgt.parquet")).select(*src.columns)
    by_side = []
    for df in (src, tgt):
        keys = {}
        for r in df.collect():
            keys.setdefault(r["staff_no"], set()).add(_crc(r, src.columns))
        by_side.append(keys)
    s, t = by_side
    want = {(k, "insert") for k in s if k not in t} | {(k, "delete") for k in t if k not in s}
    want |= {(k, "update") for k in s if k in t and (len(s[k]) > 1 or len(t[k]) > 1 or s[k] != t[k])}
    got = {tuple(r) for r in staff.crc_compat_diff(spark, sf0001).collect()}
    assert got == want


def test_row_fingerprint_laws(spark, sf0001):
    fp = staff.row_fingerprint(spark, sf0001)
    again = staff.row_fingerprint(spark, sf0001).repartition(5)
    assert fp.exceptAll(again).count() == 0
    assert fp.count() == fp.select("staff_no").distinct().count()


def test_repair_script_run_in_duckdb_gives_apply_changes(spark, sf0001):
    statements = staff.repair_script(spark, sf0001).collect()
    order = {"delete": 0, "insert": 1, "update": 2}
    con = duck(sf0001)
    con.execute("CREATE TABLE staff_tgt_copy AS SELECT * FROM staff_tgt")
    for r in sorted(statements, key=lambda r: (order[r["op"]], r["batch"])):
        con.execute(r["sql"].replace('"staff_tgt"', "staff_tgt_copy"))
    cols = ", ".join(staff.COLUMNS)
    got = rows_of_sql(con, f"SELECT {cols} FROM staff_tgt_copy")
    _, changes = staff.staged(spark, sf0001)
    from tests.oracle import rows_of_spark
    want = rows_of_spark(repair.apply_changes(staff.pair(spark, sf0001)[1], changes, staff.KEYS).select(*staff.COLUMNS))
    assert got == want


def test_chunk_results_agree(spark, sf0001):
    checks = {(r["side"], r["chunk_idx"]): r for r in staff.chunk_checksum(spark, sf0001).collect()}
    compared = staff.compare_chunks(spark, sf0001).collect()
    for c in compared:
        s, t = checks[("source", c["chunk_idx"])], checks[("target", c["chunk_idx"])]
        assert (s["n"], t["n"]) == (c["n_src"], c["n_tgt"])
        assert c["is_match"] == (s["n"] == t["n"] and s["checksum"] == t["checksum"])
    report = {r["chunkidx"]: r for r in staff.chunk_report(spark, sf0001).collect()}
    assert set(report) == {c["chunk_idx"] for c in compared}
    for c in compared:
        assert report[c["chunk_idx"]]["match"] == c["is_match"]
        assert report[c["chunk_idx"]]["pkcolumnnames"] == ["staff_no"]


def test_drift_estimate_within_tolerance(spark, sf001):
    est = ledger.drift_estimate(spark, sf001).collect()[0]
    exact = {r["op"]: r["count"] for r in ledger.diff_ledger(spark, sf001).groupBy("op").count().collect()}
    for op in ("insert", "update", "delete"):
        n = exact.get(op, 0)
        assert abs(est[f"est_{op}"] - n) <= (20 if n < 400 else 0.05 * n)


def test_catalog_pairs_equal_single_jobs(spark, sf0001):
    got = {r["pair_name"]: r for r in catalog.reconcile_catalog(spark, sf0001).collect()}
    con = duck(sf0001)
    for name, sql in [("staff", staff.STAFF_DIFF_SQL), ("staff_active", staff.STAFF_ACTIVE_WOMEN_DIFF_SQL),
                      ("staff_no_names", staff.STAFF_FROM_100500_NAMES_IGNORED_DIFF_SQL),
                      ("ledger", ledger.LEDGER_NOT_YEN_DIFF_SQL)]:
        counts = dict(con.sql(f"SELECT op, count(*) FROM ({sql}) GROUP BY op").fetchall())
        assert (got[name]["n_insert"], got[name]["n_update"], got[name]["n_delete"]) == \
            (counts.get("insert", 0), counts.get("update", 0), counts.get("delete", 0))
    assert got["staff"]["n_src"] == con.sql("SELECT count(*) FROM staff_src").fetchall()[0][0]


def test_chunk_timing_report_agrees_with_the_checksums(spark, sf0001):
    timed = {r["chunkidx"]: r for r in staff.chunk_timing_report(spark, sf0001).collect()}
    compared = {r["chunk_idx"]: r for r in staff.compare_chunks(spark, sf0001).collect()}
    assert set(timed) == set(compared)
    for idx, row in timed.items():
        assert (row["rowcntsrc"], row["rowcnttgt"], row["match"]) == \
            (compared[idx]["n_src"], compared[idx]["n_tgt"], compared[idx]["is_match"])
        assert row["elapsedmssrc"] >= 0 and row["timestampsrc"] is not None
