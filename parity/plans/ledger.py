"""Jobs over the account postings pair ``ledger_src`` / ``ledger_tgt``, the largest pair.

Key ``(account_no, posted_at, entry_seq)``; chunks run along
``(account_no, posted_at)`` and restart at each account. One clearing account
holds about a tenth of all rows: it spans many chunks, and since ranks are
computed over distinct chunk keys spread across key ranges, it never lands in
one task. Account numbers above 2^53 and microsecond times stay exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from parity.functions.fingerprint import xxhash_row
from parity.functions.literals import typed_lit
from parity.operators.chunks import plan_chunks
from parity.operators.diff import Comparison, classify, side_aggregates
from parity.operators.estimate import estimate_changes
from parity.operators.profile import key_profile
from parity.operators.resume import resumable_diff
from parity.operators.summaries import sketch_diff, tree_diff
from parity.operators.sync import repair_part
from parity.plans.chunk_sql import chunk_of_sql, chunk_plan_sql
from parity.plans.common import keyed_diff_sql, lex_range_sql, load, outputs
from parity.plans.staff import key_profile_sql, write_repeated_keys
from parity.session import materialize, run_folder
from parity.sources import reports
from parity.sources.pair import align_to_source
from parity.sources.fingerprint_store import repeated_comparison
from parity.sources.ranges import equal_width_cuts, read_ranges
from parity.streaming import reconcile

SOURCE, TARGET = "ledger_src", "ledger_tgt"
KEYS = ["account_no", "posted_at", "entry_seq"]
CHUNK_BY = ["account_no", "posted_at"]
COLUMNS = ["account_no", "posted_at", "entry_seq", "amount", "currency", "counterparty", "memo", "staff_no",
           "recorded_at"]
VALUES = [c for c in COLUMNS if c not in KEYS]
CHUNK_SIZE = 5000
NOT_YEN = "currency <> 'JPY'"
KEY_SCHEMA = T.StructType([T.StructField("account_no", T.LongType()), T.StructField("posted_at", T.TimestampNTZType()),
                           T.StructField("entry_seq", T.LongType())])


def comparison(spark: SparkSession, folder: str, **kwargs) -> Comparison:
    src = load(spark, folder, SOURCE)
    tgt = align_to_source(src, load(spark, folder, TARGET))
    kwargs.setdefault("chunk_by", CHUNK_BY)
    kwargs.setdefault("chunk_size", CHUNK_SIZE)
    return Comparison(src, tgt, KEYS, **kwargs)


LEDGER_DIFF_SQL = keyed_diff_sql("ledger_src", "ledger_tgt", KEYS, VALUES)


def diff_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """The ledger comparison, writing repeated keys, chunk report and row report."""
    cmp = comparison(spark, folder)
    out = outputs(spark, "diff_ledger", folder)
    write_repeated_keys(spark, cmp.source, cmp.target, KEYS, f"{out}/repeated_keys")
    reports.write_chunk_report(cmp, f"{out}/chunk_report", SOURCE, TARGET)
    reports.write_row_report(cmp, f"{out}/row_report", SOURCE, TARGET)
    return cmp.diff.select(*KEYS, "op")


def ledger_tree_diff(spark: SparkSession, folder: str) -> DataFrame:
    """The ledger comparison by a tree of checksums: only keys below differing sums are shuffled."""
    return tree_diff(comparison(spark, folder)).select(*KEYS, "op")


def ledger_sketch_diff(spark: SparkSession, folder: str) -> DataFrame:
    """The ledger comparison by invertible sketches, as for a replica in another place."""
    return sketch_diff(comparison(spark, folder)).select(*KEYS, "op")


def diff_filtered_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """The ledger comparison over rows whose currency is not 'JPY', each side filtered on its own values."""
    return comparison(spark, folder, where=NOT_YEN).diff.select(*KEYS, "op")


LEDGER_NOT_YEN_DIFF_SQL = keyed_diff_sql("ledger_src", "ledger_tgt", KEYS, VALUES, NOT_YEN, NOT_YEN)


def chunk_plan_composite(spark: SparkSession, folder: str) -> DataFrame:
    """The source cut into chunks of at most 5000 rows along (account_no, posted_at), one account per chunk."""
    return plan_chunks(load(spark, folder, SOURCE), CHUNK_BY, CHUNK_SIZE)


LEDGER_PLAN_SQL = chunk_plan_sql("ledger_src", CHUNK_BY, CHUNK_SIZE)


def key_profile_partial(spark: SparkSession, folder: str) -> DataFrame:
    """How many source rows share each (account_no, posted_at), and whether the chunk size exceeds the largest group."""
    return key_profile(load(spark, folder, SOURCE), CHUNK_BY).withColumn(
        "fits_chunk", F.col("max_group") < CHUNK_SIZE)


LEDGER_PARTIAL_KEY_PROFILE_SQL = (f"SELECT *, max_group < {CHUNK_SIZE} AS fits_chunk FROM "
                                  f"({key_profile_sql('ledger_src', CHUNK_BY)}) AS p")


def chunked_diff(spark: SparkSession, folder: str) -> DataFrame:
    """The keyed comparison run only on rows of mismatching chunks, with each key's chunk."""
    return comparison(spark, folder).chunked_diff().select(*KEYS, "op", "chunk_idx")


LEDGER_DIFF_WITH_CHUNKS_SQL = f"""WITH plan AS ({LEDGER_PLAN_SQL}), d AS ({LEDGER_DIFF_SQL})
SELECT account_no, posted_at, entry_seq, op, {chunk_of_sql("plan", "d", CHUNK_BY)} AS chunk_idx FROM d"""


def changes_per_chunk(spark: SparkSession, folder: str) -> DataFrame:
    """Mismatching chunks with their bounds and the number of keys per operation."""
    cmp = comparison(spark, folder)
    per_chunk = cmp.diff_in_chunks().groupBy("chunk_idx").agg(
        *[F.count_if(F.col("op") == op).cast("long").alias(f"n_{op}") for op in ("insert", "update", "delete")])
    return cmp.plan.join(per_chunk, "chunk_idx").select(
        "chunk_idx", "account_no", "lo_posted_at", "hi_posted_at", "n_insert", "n_update", "n_delete")


LEDGER_CHANGES_PER_CHUNK_SQL = f"""WITH plan AS ({LEDGER_PLAN_SQL}), c AS ({LEDGER_DIFF_WITH_CHUNKS_SQL})
SELECT plan.chunk_idx, plan.account_no, plan.lo_posted_at, plan.hi_posted_at,
count(*) FILTER (WHERE op = 'insert') AS n_insert, count(*) FILTER (WHERE op = 'update') AS n_update,
count(*) FILTER (WHERE op = 'delete') AS n_delete
FROM c JOIN plan ON plan.chunk_idx = c.chunk_idx GROUP BY ALL"""


def report_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Writes the ledger row report and reads its keys back, exactly."""
    cmp = comparison(spark, folder)
    base = f"{outputs(spark, 'report_round_trip', folder)}/row_report"
    reports.write_row_report(cmp, base, SOURCE, TARGET)
    back = reports.read_row_report(spark, base, KEY_SCHEMA)
    return back.select(*KEYS, "op")


def resume_ledger_diff(spark: SparkSession, folder: str, lower=None, stop_after: int | None = None,
                       state: str | None = None) -> DataFrame:
    """The ledger comparison with durable progress: rerun with the same state to continue.

    The state folder defaults to one named after the input folder, under the
    checkpoint folder, so a restart of the same comparison finds it; changed tables or other
    bounds are compared afresh. ``lower`` is an inclusive lower bound on (account_no, posted_at).
    """
    state = state or f"{outputs(spark, 'resume_ledger_diff', folder)}/state"
    result = resumable_diff(load(spark, folder, SOURCE), load(spark, folder, TARGET), KEYS, state, stop_after=stop_after,
                            chunk_by=CHUNK_BY, chunk_size=CHUNK_SIZE, lower=lower)
    if result is None:
        return spark.createDataFrame([], T.StructType([*KEY_SCHEMA.fields, T.StructField("op", T.StringType())]))
    return result.select(*KEYS, "op")


def repeated_diff(source: DataFrame, target: DataFrame, state: str) -> DataFrame:
    """The ledger comparison of two tables read from files; fingerprints of files seen before come from ``state``."""
    return repeated_comparison(source, target, KEYS, state).diff.select(*KEYS, "op")


RANGES = 8


def range_scan(spark: SparkSession, folder: str) -> DataFrame:
    """The source read in eight account ranges with evenly spaced cut points; every row once."""
    src = load(spark, folder, SOURCE)
    cuts = equal_width_cuts(src, "account_no", RANGES)
    return read_ranges(spark, src, "account_no", cuts).select(
        "range_idx", "account_no", "posted_at", "entry_seq", "amount")


def _range_scan_sql() -> str:
    cuts = " + ".join(f"CASE WHEN account_no >= lo + {i} * step THEN 1 ELSE 0 END" for i in range(1, RANGES))
    return f"""WITH b AS (SELECT min(account_no) AS lo, (max(account_no) - min(account_no)) // {RANGES} AS step FROM ledger_src)
SELECT CAST(1 + CASE WHEN step = 0 THEN 0 ELSE {cuts} END AS BIGINT) AS range_idx, account_no, posted_at, entry_seq, amount
FROM ledger_src, b"""


LEDGER_RANGES_SQL = _range_scan_sql()


def drift_estimate(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated inserts, updates and deletes of the ledger pair from a key sample."""
    return estimate_changes(comparison(spark, folder, chunk_size=None))


def ledger_stream_reconcile(spark: SparkSession, folder: str) -> DataFrame:
    """The ledger comparison with the replica read as a stream; the final change set equals diff_ledger.

    Progress and per-key state live in the query's checkpoint folder; the
    change set after each batch is written to its own folder.
    """
    out = run_folder(spark, "ledger_stream_reconcile")
    src = load(spark, folder, SOURCE)
    target = reconcile.file_glob(f"{folder.rstrip('/')}/{TARGET}.parquet")
    query = reconcile.start(spark, src, target, KEYS, f"{out}/changes", f"{out}/checkpoint")
    query.awaitTermination()
    return reconcile.current_changes(spark, f"{out}/changes").select(*KEYS, "op")


PART_FROM = ["9007199254740993", "2025-01-01 00:00:00"]


def sync_ledger_part(spark: SparkSession, folder: str) -> DataFrame:
    """The replica after repairing only rows that are not in yen, from the clearing account's postings of 2025 on."""
    cmp = comparison(spark, folder, where=NOT_YEN, lower=PART_FROM)
    return repair_part(load(spark, folder, SOURCE), load(spark, folder, TARGET), cmp, f"{outputs(spark, 'sync_ledger_part', folder)}/repaired")[0]


def _part_synced_sql() -> str:
    part = f"{NOT_YEN} AND {lex_range_sql(CHUNK_BY, [PART_FROM[0], f"TIMESTAMP '{PART_FROM[1]}'"], None)}"
    same = " AND ".join(f"d.{k} = r.{k}" for k in KEYS)
    cols = ", ".join(COLUMNS)
    return f"""WITH d AS ({keyed_diff_sql("ledger_src", "ledger_tgt", KEYS, VALUES, part, part)})
SELECT {cols} FROM ledger_tgt AS r WHERE NOT EXISTS (SELECT 1 FROM d WHERE {same})
UNION ALL SELECT {cols} FROM ledger_src AS r WHERE EXISTS (SELECT 1 FROM d WHERE {same} AND d.op <> 'delete')"""


LEDGER_PART_SYNCED_SQL = _part_synced_sql()


def ledger_pending_or_drift(spark: SparkSession, folder: str) -> DataFrame:
    """The ledger comparison, with inserts marked that were recorded after the replica's last load and so will still arrive."""
    src, tgt = load(spark, folder, SOURCE), load(spark, folder, TARGET)
    rows = [side.select(*KEYS, xxhash_row(side, VALUES).alias("row_hash"), "recorded_at", F.lit(is_src).alias("_is_src")) for side, is_src in ((src, True), (tgt, False))]
    recorded = F.max(F.when(F.col("_is_src"), F.col("recorded_at"))).alias("recorded_at")
    per_key = materialize(rows[0].unionByName(rows[1]).groupBy(*KEYS).agg(*side_aggregates(F.col("_is_src"), False), recorded))
    last_load = per_key.where("n_src > 0 and n_tgt > 0").agg(F.max("recorded_at")).first()[0]
    after = F.col("recorded_at") > typed_lit(last_load, T.TimestampNTZType())
    return classify(per_key, [*KEYS, "recorded_at"]).select(*KEYS, "op", ((F.col("op") == "insert") & F.coalesce(after, F.lit(False))).alias("is_pending"))


LEDGER_PENDING_SQL = f"""WITH d AS ({LEDGER_DIFF_SQL}),
l AS (SELECT max(recorded_at) AS last_load FROM ledger_src SEMI JOIN ledger_tgt USING ({", ".join(KEYS)}))
SELECT d.*, d.op = 'insert' AND coalesce(s.recorded_at > (SELECT last_load FROM l), FALSE) AS is_pending
FROM d LEFT JOIN (SELECT DISTINCT {", ".join(KEYS)}, recorded_at FROM ledger_src) AS s USING ({", ".join(KEYS)})"""
