from pyspark.sql import functions as F

PLAIN = "k long, a string, b string"


def frame(spark, rows, schema=PLAIN, parts=None):
    df = spark.createDataFrame(rows, schema)
    return df.repartition(parts) if parts else df


def ops(df, *cols):
    """The (key…, op) rows of a diff as a set of tuples."""
    cols = cols or ("k",)
    return {tuple(r) for r in df.select(*cols, "op").collect()}


def counts(df):
    return {r["op"]: r["count"] for r in df.groupBy("op").count().collect()}


def null_safe_equal(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


__all__ = ["frame", "ops", "counts", "null_safe_equal", "F"]
