import datetime as dt
import decimal

import duckdb

from parity.operators import repair
from parity.operators.diff import Comparison, row_diff
from tests.helpers import frame, null_safe_equal

SCHEMA = "name string, d date, t timestamp_ntz, m decimal(12,2), tags array<string>, k long"


def wide_pair(spark):
    # Made-up values for the test: quotes, backslashes, newlines, tabs, '#', non-ASCII and NULLs.
    src = spark.createDataFrame([
        ("O'Brien \\ back\nslash\t#", dt.date(1955, 3, 1), dt.datetime(2026, 1, 2, 3, 4, 5, 123456), decimal.Decimal("1.50"), ["a", None], 1),
        ("Zoë 漢字 🙂", None, None, None, None, 2),
        ("plain", dt.date(2000, 1, 1), dt.datetime(2000, 1, 1), decimal.Decimal("-3.00"), [], 3),
        ("new row", dt.date(1969, 12, 31), dt.datetime(1969, 12, 31, 23, 59, 59, 1), decimal.Decimal("0.01"), ["x"], 5),
    ], SCHEMA)
    tgt = spark.createDataFrame([
        ("O'Brien", dt.date(1955, 3, 1), dt.datetime(2026, 1, 2, 3, 4, 5), decimal.Decimal("1.50"), ["a"], 1),
        ("Zoë 漢字 🙂", None, None, None, None, 2),
        ("Zoë 漢字 🙂", None, None, None, None, 2),
        ("plain", dt.date(2000, 1, 1), dt.datetime(2000, 1, 1), decimal.Decimal("-3.00"), [], 3),
        ("gone", None, None, None, None, 4),
        ("gone", None, None, None, None, 4),
    ], SCHEMA)
    return src, tgt


def test_apply_changes_equals_the_three_steps_and_leaves_no_diff(spark):
    src, tgt = wide_pair(spark)
    cmp = Comparison(src, tgt, ["k"])
    changes = repair.stage(src, cmp.diff, ["k"])
    once = repair.apply_changes(tgt, changes, ["k"])
    stepwise = repair.apply_updates(repair.apply_inserts(repair.apply_deletes(tgt, changes, ["k"]), changes, ["k"]),
                                    changes, ["k"])
    assert null_safe_equal(once, stepwise)
    assert row_diff(src, once, ["k"]).count() == 0
    assert null_safe_equal(repair.apply_changes(once, changes, ["k"]), once)


def test_updates_overwrite_ignored_columns(spark):
    src = frame(spark, [(1, "new", "new")])
    tgt = frame(spark, [(1, "old", "old")])
    cmp = Comparison(src, tgt, ["k"], ignore=["b"])
    repaired = repair.apply_changes(tgt, repair.stage(src, cmp.diff, ["k"]), ["k"])
    assert [tuple(r) for r in repaired.collect()] == [(1, "new", "new")]


def test_insert_replaces_a_hidden_target_row(spark):
    src = frame(spark, [(1, "x", "b")])
    tgt = frame(spark, [(1, "y", "b")])
    cmp = Comparison(src, tgt, ["k"], where="a = 'x'")
    repaired = repair.apply_inserts(tgt, repair.stage(src, cmp.diff, ["k"]), ["k"])
    assert [tuple(r) for r in repaired.collect()] == [(1, "x", "b")]


def test_script_run_in_duckdb_equals_apply_changes(spark):
    src, tgt = wide_pair(spark)
    cmp = Comparison(src, tgt, ["k"])
    changes = repair.stage(src, cmp.diff, ["k"])
    statements = repair.ordered_script(repair.repair_statements(changes, "tgt", ["k"], batch=2)).collect()
    assert [r["op"] for r in statements][0] == "delete"
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    con.execute('CREATE TABLE tgt (name VARCHAR, d DATE, t TIMESTAMP, m DECIMAL(12,2), tags VARCHAR[], k BIGINT)')
    con.executemany("INSERT INTO tgt VALUES (?, ?, ?, ?, ?, ?)", [tuple(r) for r in tgt.collect()])
    for r in statements:
        con.execute(r["sql"])
    got = sorted(con.sql("SELECT * FROM tgt").fetchall(), key=repr)
    want = sorted((tuple(x) for x in repair.apply_changes(tgt, changes, ["k"]).collect()), key=repr)
    assert [tuple(list(g[:4]) + [list(g[4]) if g[4] is not None else None, g[5]]) for g in got] == \
        [tuple(list(w[:4]) + [list(w[4]) if w[4] is not None else None, w[5]]) for w in want]


def test_no_changes_give_no_statements(spark):
    src = frame(spark, [(1, "a", "b")])
    changes = repair.stage(src, row_diff(src, src, ["k"]).withColumn("row_hash", src.k), ["k"])
    assert repair.repair_statements(changes, "t", ["k"]).count() == 0


def test_batches_hold_at_most_the_batch_size(spark):
    src = frame(spark, [(k, "a", "b") for k in range(25)])
    tgt = frame(spark, [])
    changes = repair.stage(src, row_diff(src, tgt, ["k"]).withColumn("row_hash", src.k), ["k"])
    rows = repair.repair_statements(changes, "t", ["k"], batch=10, n_ranges=3).orderBy("batch").collect()
    assert [(r["batch"], r["n_keys"]) for r in rows] == [(1, 10), (2, 10), (3, 5)]


def _mysql_unquote(text: str) -> str:
    """Reads one MySQL single-quoted string literal back (the escapes MySQL defines)."""
    assert text[0] == "'" and text[-1] == "'"
    out, i, body = [], 0, text[1:-1]
    table = {"0": "\0", "n": "\n", "r": "\r", "Z": "\x1a", "\\": "\\", "'": "'", "t": "\t"}
    while i < len(body):
        ch = body[i]
        if ch == "\\":
            out.append(table[body[i + 1]])
            i += 2
        else:
            assert ch != "'", "unescaped quote"
            out.append(ch)
            i += 1
    return "".join(out)


def test_mysql_literals_round_trip(spark):
    from pyspark.sql import functions as F

    from parity.functions.literals import sql_literal

    # Made-up strings for the test, holding every character MySQL escapes.
    values = ["O'Brien", "back\\slash", "line\nbreak\r", "nul\0byte", "ctrl\x1az", "tab\t#", "Zoë 漢字 🙂", ""]
    df = spark.createDataFrame([(v,) for v in values], "s string")
    rendered = [r[0] for r in df.select(sql_literal(F.col("s"), df.schema["s"].dataType, "mysql")).collect()]
    assert [_mysql_unquote(t) for t in rendered] == values
    nested = spark.createDataFrame([(["a'", None],)], "tags array<string>")
    text = nested.select(sql_literal(F.col("tags"), nested.schema["tags"].dataType, "mysql")).collect()[0][0]
    assert _mysql_unquote(text) == '["a\'",null]'


def test_mysql_statements_use_backticks(spark):
    src = frame(spark, [(1, "x'y", "b")])
    changes = repair.stage(src, row_diff(src, frame(spark, []), ["k"]).withColumn("row_hash", src.k), ["k"])
    sql = repair.repair_statements(changes, "t", ["k"], dialect="mysql").collect()[0]["sql"]
    assert sql.startswith("DELETE FROM `t` WHERE (`k` = 1);") and "'x\\'y'" in sql
