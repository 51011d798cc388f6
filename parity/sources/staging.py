"""Copying staged changes to another system and checking what arrived."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parity.session import new_run_id
from parity.sources.publish import publish_df


def transfer(changes: DataFrame, base: str, fmt: str = "parquet", options: dict | None = None,
             jdbc: dict | None = None) -> DataFrame:
    """Writes the staged rows to a destination and returns ``(op, n_rows)`` as read back.

    With ``jdbc`` options the rows are added to a staging table (``dbtable``) through Spark's
    JDBC writer, with the name of this run in a column ``staged_run``; otherwise they are written
    as a new version under ``base`` (files). Readers take the newest run in place of
    earlier copies, which stay. The copy is read back and compared with the staged rows, every column and NULL
    included; any difference raises. ``changes`` is read three times, so callers pass stored rows. For CSV pass a NULL marker other than the
    empty string (``nullValue='\\N'``) and a timestamp format with six fraction
    digits, or empty strings and microseconds do not survive.
    """
    spark = changes.sparkSession
    if jdbc is not None:
        run = new_run_id()
        changes.withColumn("staged_run", F.lit(run)).write.mode("append").format("jdbc").options(**jdbc).save()
        back = spark.read.format("jdbc").options(**jdbc).load().where(F.col("staged_run") == run)
    else:
        path = publish_df(changes, base, fmt, **(options or {}))
        back = spark.read.schema(changes.schema).format(fmt).options(**(options or {})).load(path)
    back = back.select(*changes.columns).persist()
    missing = changes.exceptAll(back).limit(1).count()
    extra = back.exceptAll(changes).limit(1).count()
    if missing or extra:
        raise RuntimeError("the staged rows changed in transfer")
    return back.groupBy("op").agg(F.count(F.lit(1)).cast("long").alias("n_rows"))
