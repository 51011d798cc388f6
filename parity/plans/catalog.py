"""Running the comparisons listed in a catalog table, one per row.

``pair_catalog`` rows name a source and target table, the key, the chunk key
(NULL: the key), ignored columns, a SQL row filter, inclusive bounds as text in
chunk-key order and a chunk size. The catalog is a small, fixed list of pairs,
so it is read to the driver; every comparison itself runs distributed. Each
row is validated first, and a failing pair is reported without stopping the
others.
"""

from __future__ import annotations

import logging
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parity.functions.literals import typed_tuple
from parity.operators.diff import Comparison, op_counts
from parity.operators.sync import repair_part
from parity.plans.common import load, outputs
from parity.plans.scans import normalized
from parity.sources import reports
from parity.sources.pair import align_to_source, schema_report
from parity.sources.publish import publish_df

log = logging.getLogger(__name__)

# Target columns that hold times as text and are converted before comparing.
TEXT_TIME_COLUMNS = {"scans_tgt": "scanned_at"}


def catalog_rows(spark: SparkSession, folder: str) -> list:
    return load(spark, folder, "pair_catalog").orderBy("pair_name").collect()


def _prepared_target(spark, folder, entry, src: DataFrame) -> DataFrame:
    tgt = load(spark, folder, entry["target_table"])
    column = TEXT_TIME_COLUMNS.get(entry["target_table"])
    if column:
        tgt = normalized(tgt, column).where("ok").drop("ok", "raw")
    return align_to_source(src, tgt)


def pair_comparison(spark: SparkSession, folder: str, entry) -> Comparison:
    """The validated comparison for one catalog row."""
    src = load(spark, folder, entry["source_table"])
    tgt = _prepared_target(spark, folder, entry, src)
    keys = list(entry["key_columns"])
    chunk_by = list(entry["chunk_by"] or keys)
    types = {f.name: f.dataType for f in src.schema.fields}
    for c in chunk_by:
        if c not in types:
            raise ValueError(f"chunk column {c!r} does not exist")
    lower = typed_tuple(entry["lower_bound"], [types[c] for c in chunk_by]) if entry["lower_bound"] else None
    upper = typed_tuple(entry["upper_bound"], [types[c] for c in chunk_by]) if entry["upper_bound"] else None
    return Comparison(src, tgt, keys, chunk_by=chunk_by, chunk_size=entry["chunk_size"],
                      ignore=entry["ignore_columns"], where=entry["row_filter"], lower=lower, upper=upper)


def _run_pair(spark: SparkSession, folder: str, entry, out: str):
    name = entry["pair_name"]
    cmp = pair_comparison(spark, folder, entry)
    reports.write_chunk_report(cmp, f"{out}/{name}/chunk_report", entry["source_table"], entry["target_table"])
    reports.write_row_report(cmp, f"{out}/{name}/row_report", entry["source_table"], entry["target_table"])
    counts = cmp.chunks.agg(F.coalesce(F.sum("n_src"), F.lit(0)).cast("long").alias("n_src"),
                            F.coalesce(F.sum("n_tgt"), F.lit(0)).cast("long").alias("n_tgt")).collect()[0]
    ops = op_counts(cmp.diff).collect()[0]
    return (name, counts["n_src"], counts["n_tgt"], ops["n_insert"], ops["n_update"], ops["n_delete"])


def _each_pair(spark: SparkSession, folder: str, job, out: str, schema: str, parallel: int) -> DataFrame:
    """``job`` for each catalog row, several at a time from threads, so the cluster works while the driver plans.

    A pair that fails has NULLs, and is listed with its error under ``failures``, which every run writes anew.
    """
    entries, failures = catalog_rows(spark, folder), []
    width = schema.count(",") + 1

    def run(entry):
        try:
            return job(spark, folder, entry, out)
        except Exception as err:  # a bad pair is reported, the rest still run
            log.warning("pair %s failed: %s", entry["pair_name"], err)
            failures.append((entry["pair_name"], f"{type(err).__name__}: {err}"))
            return (entry["pair_name"], *[None] * (width - 1))

    with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
        results = list(pool.map(run, entries))
    publish_df(spark.createDataFrame(failures, "pair_name string, error string"), f"{out}/failures", "json")
    return spark.createDataFrame(results, schema)


def reconcile_catalog(spark: SparkSession, folder: str, parallel: int = 6) -> DataFrame:
    """Per catalog pair: scoped row counts and changes per operation, with a chunk report and a row report for each."""
    return _each_pair(spark, folder, _run_pair, outputs(spark, "reconcile_catalog", folder),
                      "pair_name string, n_src long, n_tgt long, n_insert long, n_update long, n_delete long", parallel)


def _sync_one(spark: SparkSession, folder: str, entry, out: str) -> tuple:
    src, cmp = load(spark, folder, entry["source_table"]), pair_comparison(spark, folder, entry)
    tgt, column = load(spark, folder, entry["target_table"]), TEXT_TIME_COLUMNS.get(entry["target_table"])
    n_before, unread = tgt.count(), 0
    if column:
        converted = normalized(tgt, column)
        tgt, aside = converted.where("ok").drop("ok", "raw"), converted.where("not ok").drop("ok")
        unread = spark.read.parquet(publish_df(aside, f"{out}/{entry['pair_name']}/unconverted")).count()
    stored, counts = repair_part(src, tgt, cmp, f"{out}/{entry['pair_name']}/repaired")
    return (entry["pair_name"], n_before, counts["n_insert"], counts["n_update"], counts["n_delete"], stored.count() + unread, counts["n_residual"])


def sync_catalog(spark: SparkSession, folder: str, parallel: int = 6) -> DataFrame:
    """Repairs each catalog pair's target inside its filter and bounds, and counts rows before and after.

    Each repaired table is written to a new place; rows whose text time does not convert stay as they are, beside it.
    """
    return _each_pair(spark, folder, _sync_one, outputs(spark, "sync_catalog", folder),
                      "pair_name string, n_before long, n_insert long, n_update long, n_delete long, n_after long, n_residual long", parallel)


def schema_alignment_check(spark: SparkSession, folder: str) -> DataFrame:
    """Per catalog pair and column: whether the target matches the source by name and type."""
    rows = []
    for entry in catalog_rows(spark, folder):
        src = load(spark, folder, entry["source_table"])
        tgt = load(spark, folder, entry["target_table"])
        for column, status, s, t in schema_report(src, tgt, entry["key_columns"], entry["ignore_columns"]):
            rows.append((entry["pair_name"], column, status, s, t))
    return spark.createDataFrame(rows, "pair_name string, column string, status string, src_type string, tgt_type string")
