"""A comparison whose target is read as a stream of appended rows.

The source's keys enter the stream first, then the target's rows as they arrive.
Both are aggregated per key (row count and smallest and largest row hash of
each side) in Spark's state store, which lives in the query's checkpoint folder:
a stop and restart resumes from it, neither losing nor repeating a row. A row
that arrives twice leaves the hash range unchanged, so it counts once. No
watermark is set, so late rows (recorded long after they were posted) are never
dropped.

Each micro-batch reads and writes only the keys it touched: what the source holds
for them lies in the state too, so the source is not read again. Their outcomes go to
a folder named by batch id; a replayed batch writes the same keys again. Readers
take each key's newest outcome.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parity.functions.fingerprint import fingerprint
from parity.operators.diff import outcome
from parity.session import settings
from parity.sources.publish import child_folders, latest_version, publish, publish_df

#: The default state store holds every key in memory and copies all of them for each batch; this one touches a batch's keys alone.
STATE_ON_DISK = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",  # it looks every key up once more
}
BYTES_PER_BATCH = 64 << 20
SOURCE_SIDE, TARGET_SIDE = ("n_src", "src_lo", "src_hi"), ("n_tgt", "tgt_lo", "tgt_hi")


def _source_per_key(source: DataFrame, keys: Sequence[str], ignore) -> DataFrame:
    fp = fingerprint(source, keys, ignore)
    return fp.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_src"), F.min("row_hash").alias("src_lo"),
                                 F.max("row_hash").alias("src_hi"))


def _both_sides(side: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``side`` with the columns of both sides; the other side's say that it holds nothing."""
    absent = {c: F.lit(0 if c.startswith("n_") else None).cast("long") for c in (*SOURCE_SIDE, *TARGET_SIDE) if c not in side.columns}
    return side.withColumns(absent).select(*keys, *SOURCE_SIDE, *TARGET_SIDE)


def start(spark: SparkSession, source: DataFrame, target_path: str, keys: Sequence[str], out: str,
          checkpoint: str, ignore: Sequence[str] = (), files_per_batch: int | None = None, fmt: str = "parquet"):
    """Starts the streaming comparison; returns the running query (``availableNow`` trigger).

    ``target_path`` is a folder or glob of files appended by the copy job
    (see :func:`file_glob` for a single file). Outcomes go to ``<out>/batch=<id>``;
    ``<out>/source`` holds every source key with its fingerprints. Each is an insert
    before the target has shown it. A restart goes on with the source as stored there.
    A batch takes ``files_per_batch`` files, or by default as many as hold :data:`BYTES_PER_BATCH`,
    so a target of many small files does not pay a batch for each.

    The aggregation runs in ``update`` mode: each micro-batch receives only the
    keys whose aggregate changed, and writes those that the target holds.
    """
    keys = list(keys)
    if latest_version(spark, f"{out}/source") is None:
        publish_df(_source_per_key(source, keys, ignore), f"{out}/source")
    stored = latest_version(spark, f"{out}/source")
    src_rows = spark.readStream.schema(spark.read.parquet(stored).schema).parquet(stored)
    schema = spark.read.format(fmt).load(target_path).schema
    batch_size = {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {"maxBytesPerTrigger": BYTES_PER_BATCH}
    stream = (spark.readStream.format(fmt).schema(schema)
              .options(**batch_size).load(target_path))
    row_hash = F.col("row_hash")
    tgt_rows = fingerprint(stream.select(*source.columns), keys, ignore).select(
        *keys, F.lit(1).cast("long").alias("n_tgt"), row_hash.alias("tgt_lo"), row_hash.alias("tgt_hi"))
    merge = {"n": F.sum, "lo": F.min, "hi": F.max}
    per_key = _both_sides(src_rows, keys).unionByName(_both_sides(tgt_rows, keys)).groupBy(*keys).agg(
        *[merge["n" if c.startswith("n_") else c[-2:]](c).alias(c) for c in (*SOURCE_SIDE, *TARGET_SIDE)])

    def write_batch(updated: DataFrame, batch_id: int) -> None:
        _write(updated.where("n_tgt > 0").select(*keys, outcome().alias("op")), batch_id, f"{out}/batch={batch_id:012d}")

    writer = (per_key.writeStream.outputMode("update").foreachBatch(write_batch)
              .option("checkpointLocation", checkpoint).trigger(availableNow=True))
    with settings(spark, STATE_ON_DISK):  # a query keeps the settings that it started with
        return writer.start()


def _write(outcomes: DataFrame, batch_id: int, base: str) -> None:
    publish(outcomes.withColumn("_batch", F.lit(batch_id).cast("long")).write, base, "parquet")


def file_glob(path: str) -> str:
    """A glob that matches exactly one file, so the file source lists it from its folder."""
    head, _, name = path.rstrip("/").rpartition("/")
    return f"{head}/[{name[0]}]{name[1:]}"


def current_changes(spark: SparkSession, out: str) -> DataFrame:
    """``(keys…, op)`` after the newest completed batch: each key's newest outcome, equal keys left out."""
    source = spark.read.parquet(latest_version(spark, f"{out}/source"))
    keys = [c for c in source.columns if c not in SOURCE_SIDE]
    outcomes = source.select(*keys, F.lit("insert").alias("op"), F.lit(-1).cast("long").alias("_batch"))
    batches = [version for folder in child_folders(spark, out, "batch=") if (version := latest_version(spark, folder))]
    if batches:
        outcomes = outcomes.unionByName(spark.read.parquet(*batches))
    newest = outcomes.groupBy(*keys).agg(F.max(F.struct("_batch", "op")).alias("_newest"))
    return newest.select(*keys, F.col("_newest.op").alias("op")).where(F.col("op").isNotNull())
