import datetime as dt

from pyspark.sql import functions as F

from parity.operators.diff import row_diff
from parity.streaming import reconcile
from tests.helpers import ops

SCHEMA = "k long, posted timestamp_ntz, v string"


def test_stream_result_equals_batch_and_survives_restart(spark, tmp_path):
    t = dt.datetime(2024, 1, 1)
    src = spark.createDataFrame([(k, t, "v") for k in range(20)], SCHEMA)
    parts = [
        [(k, t, "v") for k in range(0, 8)],
        [(k, t, "v") for k in range(6, 14)] + [(30, t, "extra")],  # repeats of 6 and 7 arrive twice
        [(k, t, "v" if k != 15 else "changed") for k in range(14, 18)] + [(3, t - dt.timedelta(days=400), "late")],
    ]
    landing = tmp_path / "landing"
    out, checkpoint = str(tmp_path / "out"), str(tmp_path / "cp")
    for i, rows in enumerate(parts[:2]):
        spark.createDataFrame(rows, SCHEMA).coalesce(1).write.parquet(str(landing / f"part{i}"))
    glob = str(landing / "part*")
    reconcile.start(spark, src, glob, ["k"], out, checkpoint).awaitTermination()
    first = reconcile.current_changes(spark, out)
    arrived = spark.read.parquet(glob)
    assert ops(first) == ops(row_diff(src, arrived, ["k"]))
    spark.createDataFrame(parts[2], SCHEMA).coalesce(1).write.parquet(str(landing / "part2"))
    reconcile.start(spark, src, glob, ["k"], out, checkpoint).awaitTermination()
    final = reconcile.current_changes(spark, out)
    everything = spark.read.parquet(glob)
    assert ops(final) == ops(row_diff(src, everything, ["k"]))
    assert (3, "update") in ops(final) and (30, "delete") in ops(final)


def test_a_batch_writes_only_the_keys_it_touches(spark, tmp_path):
    schema, landing, out = "k long, part string, v string", tmp_path / "landing", str(tmp_path / "out")
    src = spark.createDataFrame([(k, None, "v") for k in range(20)], schema)
    spark.createDataFrame([(1, None, "v"), (2, None, "other"), (None, "x", "v")], schema).coalesce(1).write.parquet(str(landing / "part0"))
    reconcile.start(spark, src, str(landing / "part*"), ["k", "part"], out, str(tmp_path / "cp")).awaitTermination()
    assert spark.read.parquet(f"{out}/batch=000000000000/v=*").count() == 3
    got = {(r.k, r.part, r.op) for r in reconcile.current_changes(spark, out).collect()}
    assert got == {(k, None, "insert") for k in range(20) if k not in (1, 2)} | {(2, None, "update"), (None, "x", "delete")}


def test_later_batches_do_not_read_the_source_again(spark, tmp_path):
    schema, landing, out, checkpoint = "k long, v string", tmp_path / "landing", str(tmp_path / "out"), str(tmp_path / "cp")
    src = spark.createDataFrame([(k, "v") for k in range(6)], schema)
    unreadable = src.withColumn("v", F.raise_error(F.lit("the source was read again")).cast("string"))
    for part, (source, rows) in enumerate([(src, [(1, "v")]), (unreadable, [(2, "v"), (3, "other"), (9, "v")])]):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(str(landing / f"part{part}"))
        reconcile.start(spark, source, str(landing / "part*"), ["k"], out, checkpoint).awaitTermination()
    assert ops(reconcile.current_changes(spark, out)) == {(0, "insert"), (4, "insert"), (5, "insert"), (3, "update"), (9, "delete")}


def test_small_files_share_a_batch(spark, tmp_path):
    landing, out = tmp_path / "landing", tmp_path / "out"
    rows = spark.createDataFrame([(k, "v") for k in range(12)], "k long, v string")
    rows.repartition(6).write.parquet(str(landing / "part0"))
    reconcile.start(spark, rows, str(landing / "part*"), ["k"], str(out), str(tmp_path / "cp")).awaitTermination()
    assert len(list(out.glob("batch=*"))) == 1
    assert ops(reconcile.current_changes(spark, str(out))) == set()
