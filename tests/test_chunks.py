import random

import duckdb
import pytest
from pyspark.sql import functions as F

from parity.operators.chunks import place, plan_chunks
from parity.operators.diff import Comparison
from parity.operators.ordering import numbered
from parity.plans.chunk_sql import chunk_plan_sql
from tests.helpers import frame


def test_ten_rows_in_chunks_of_three(spark):
    plan = plan_chunks(frame(spark, [(k, "a", "b") for k in range(10)]), ["k"], 3, n_ranges=3)
    assert [tuple(r) for r in plan.orderBy("chunk_idx").collect()] == [
        (1, 0, 2, 3), (2, 3, 5, 3), (3, 6, 8, 3), (4, 9, 9, 1)]


def test_size_one_and_a_single_row(spark):
    assert plan_chunks(frame(spark, [(5, "a", "b")]), ["k"], 1).count() == 1
    assert plan_chunks(frame(spark, [(k, "a", "b") for k in range(7)]), ["k"], 1, n_ranges=4).count() == 7


def test_equal_chunk_keys_share_a_chunk(spark):
    rows = [(k // 3, "a", str(k)) for k in range(12)]
    plan = plan_chunks(frame(spark, rows), ["k"], 2, n_ranges=3).orderBy("chunk_idx").collect()
    assert [r["n_rows"] for r in plan] == [3, 3, 3, 3]
    assert [r["chunk_idx"] for r in plan] == [1, 2, 3, 4]


def test_numbers_across_ranges(spark):
    df = spark.createDataFrame([((k * 7) % 500, "x") for k in range(500)], "k long, x string").repartition(5)
    assert all(r["place"] == r["k"] for r in numbered(df, ["k"], "place", n_ranges=6).collect())
    assert numbered(df.where("false"), ["k"], "place").count() == 0


@pytest.mark.parametrize("size, n_ranges", [(1, 9), (4, 30), (50, 13)])
def test_placement_across_ranges(spark, size, n_ranges):
    """Small ranges, so that accounts, chunks and keys of several rows run over their ends."""
    rng = random.Random(size)
    rows = [(rng.choice([None, "a", "b", "b", "b", "c"]), rng.choice([None, *range(12)]), k, rng.choice([0, 0, 1, 1, 2])) for k in range(300)]
    keyed = spark.createDataFrame(rows, "g string, t long, k long, n_src long").repartition(3)
    got = {r.k: r.chunk_idx for r in place(keyed, ["g", "t"], size, n_ranges).collect()}

    def order(g, t):
        return (g is not None, g or ""), (t is not None, t or 0)

    totals, chunks, before, prefix = {}, {}, 0, ()
    for g, t, _, n in rows:
        totals[order(g, t)] = totals.get(order(g, t), 0) + n
    for key in sorted(totals):
        before = before if key[0] == prefix else 0
        prefix = key[0]
        if totals[key]:
            chunks.setdefault((prefix, before // size), len(chunks) + 1)
        totals[key], before = max(1, len(chunks)), before + totals[key]
    assert got == {k: totals[order(g, t)] for g, t, k, _ in rows}


def test_plan_matches_rank_definition_with_prefix_restart(spark):
    rows = [("p" if i % 3 else "q", (i * 37) % 23, i) for i in range(300)]
    df = spark.createDataFrame(rows, "g string, t long, k long")
    plan = plan_chunks(df, ["g", "t"], 17, n_ranges=5)
    con = duckdb.connect()
    con.register("src", df.toPandas())
    want = sorted(con.sql(chunk_plan_sql("src", ["g", "t"], 17)).fetchall())
    assert sorted(tuple(r) for r in plan.select("chunk_idx", "g", "lo_t", "hi_t", "n_rows").collect()) == want
    assert sum(r["n_rows"] for r in plan.collect()) == 300


def test_every_row_lands_in_exactly_one_chunk(spark):
    src = frame(spark, [(k, "a", "b") for k in range(10, 40)])
    tgt = frame(spark, [(k, "a", "b") for k in [1, 2, *range(10, 40, 2), 99]])
    cmp = Comparison(src, tgt, ["k"], chunk_size=7, n_ranges=3)
    chunk = {r["k"]: r["chunk_idx"] for r in cmp.chunk_of_key.collect()}
    assert chunk[1] == chunk[2] == 1
    last = cmp.plan.agg(F.max("chunk_idx")).collect()[0][0]
    assert chunk[99] == last
    plan = {r["chunk_idx"]: r for r in cmp.plan.collect()}
    for k, c in chunk.items():
        if 10 <= k < 40:
            assert plan[c]["lo_k"] <= k <= plan[c]["hi_k"]


def test_checksums_do_not_depend_on_order_or_partitioning(spark):
    rows = [(k, str(k), "x") for k in range(100)]
    a = Comparison(frame(spark, rows), frame(spark, list(reversed(rows)), parts=5), ["k"], chunk_size=10)
    assert a.chunks.where(~F.col("is_match")).count() == 0
    b = Comparison(frame(spark, rows), frame(spark, rows + [rows[3]]), ["k"], chunk_size=10)
    assert b.chunks.where(~F.col("is_match")).select("chunk_idx").collect()[0][0] == 1
