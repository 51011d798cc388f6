from parity import session
from parity.plans.lineitem import aggregated_diff

SCHEMA = "l_orderkey long, l_linenumber int, l_quantity double"


def test_tasks_follow_the_rows(spark, monkeypatch):
    rows = [(k, 1, 2.0) for k in range(200)]
    src = spark.createDataFrame([*rows, (0, 1, 1.0)], SCHEMA)
    tgt = spark.createDataFrame([*rows[:-1], (0, 1, 1.0), (1, 1, 0.0), (500, 1, 2.0)], SCHEMA)
    monkeypatch.setattr(session, "ROWS_PER_TASK", 10)
    partitions = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # else so few rows are merged again
    try:
        found = aggregated_diff(src, tgt)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert found.rdd.getNumPartitions() == 21
    assert spark.conf.get("spark.sql.shuffle.partitions") == partitions
    assert {tuple(r) for r in found.collect()} == {(199, 1, "insert"), (1, 1, "update"), (500, 1, "delete")}
