"""Jobs over the staff pair: ``staff_src`` (system of record) and ``staff_tgt`` (replica).

Key ``staff_no``; the replica stores the same columns in another order, so it is
aligned to the source by name before anything is compared.
"""

from __future__ import annotations

import datetime as _dt
import time as _time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parity.functions.fingerprint import crc_row, fingerprint, with_key_hash
from parity.operators.chunks import checksum_sum, hash_halves, plan_chunks
from parity.operators import repair
from parity.operators.diff import Comparison, classify, same_rows, side_aggregates
from parity.operators.profile import key_duplicates, key_profile, repeated_keys
from parity.operators.sync import sync_pair
from parity.plans.chunk_sql import chunk_of_sql, chunk_plan_sql
from parity.plans.common import diff_counts_sql, keyed_diff_sql, load, outputs
from parity.session import materialize
from parity.sources import reports
from parity.sources.pair import align_to_source, paired_rows
from parity.sources.publish import publish_df
from parity.sources.staging import transfer

SOURCE, TARGET = "staff_src", "staff_tgt"
KEYS = ["staff_no"]
COLUMNS = ["staff_no", "birth_date", "first_name", "last_name", "gender", "hire_date", "salary", "email",
           "is_active", "tags", "address", "notes", "updated_at"]
VALUES = [c for c in COLUMNS if c not in KEYS]
NAMES = ["first_name", "last_name"]
ACTIVE_WOMEN = "is_active AND gender = 'F'"
CHUNK_SIZE = 1000


def pair(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    src = load(spark, folder, SOURCE)
    return src, align_to_source(src, load(spark, folder, TARGET))


def comparison(spark: SparkSession, folder: str, **kwargs) -> Comparison:
    src, tgt = pair(spark, folder)
    kwargs.setdefault("chunk_size", CHUNK_SIZE)
    return Comparison(src, tgt, KEYS, **kwargs)


def write_repeated_keys(spark, src: DataFrame, tgt: DataFrame, keys, base: str) -> str:
    """Writes ``(side, keys…, n_rows)`` for keys held by more than one row on either side."""
    rows = (repeated_keys(src, keys).withColumn("side", F.lit("source"))
            .unionByName(repeated_keys(tgt, keys).withColumn("side", F.lit("target"))))
    return publish_df(rows, base)


# paired_scan -------------------------------------------------------------
PAIRED_COLUMNS = ["staff_no", "first_name", "last_name", "salary", "updated_at"]


def paired_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Every row of both staff tables tagged with its side, target columns aligned by name."""
    src = load(spark, folder, SOURCE)
    return paired_rows(src, load(spark, folder, TARGET)).select("side", *PAIRED_COLUMNS)


PAIRED_SCAN_SQL = (f"SELECT 'source' AS side, {', '.join(PAIRED_COLUMNS)} FROM staff_src UNION ALL "
                   f"SELECT 'target' AS side, {', '.join(PAIRED_COLUMNS)} FROM staff_tgt")


# comparisons -------------------------------------------------------------
def row_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Every staff key to insert, update or delete, from one keyed comparison without chunks."""
    return comparison(spark, folder).diff.select("staff_no", "op")


STAFF_DIFF_SQL = keyed_diff_sql("staff_src", "staff_tgt", KEYS, VALUES)


def diff_staff(spark: SparkSession, folder: str) -> DataFrame:
    """The staff comparison with its reports.

    Writes the keys repeated on either side, one chunk-report line per chunk
    (matching or not) and one row-report line per mismatching chunk, then
    returns ``(staff_no, op)``.
    """
    cmp = comparison(spark, folder)
    out = outputs(spark, "diff_staff", folder)
    write_repeated_keys(spark, cmp.source, cmp.target, KEYS, f"{out}/repeated_keys")
    reports.write_chunk_report(cmp, f"{out}/chunk_report", SOURCE, TARGET)
    reports.write_row_report(cmp, f"{out}/row_report", SOURCE, TARGET)
    return cmp.diff.select("staff_no", "op")


def ignore_columns(spark: SparkSession, folder: str) -> DataFrame:
    """The staff comparison with first and last names left out of deciding updates."""
    return comparison(spark, folder, ignore=NAMES).diff.select("staff_no", "op")


STAFF_NAMES_IGNORED_DIFF_SQL = keyed_diff_sql("staff_src", "staff_tgt", KEYS, [c for c in VALUES if c not in NAMES])


def row_filter(spark: SparkSession, folder: str) -> DataFrame:
    """The staff comparison over active women only, the filter applied to each side on its own."""
    return comparison(spark, folder, where=ACTIVE_WOMEN).diff.select("staff_no", "op")


STAFF_ACTIVE_WOMEN_DIFF_SQL = keyed_diff_sql("staff_src", "staff_tgt", KEYS, VALUES, ACTIVE_WOMEN, ACTIVE_WOMEN)


def diff_names_ignored_bounded(spark: SparkSession, folder: str) -> DataFrame:
    """Names ignored, staff numbers from 100500 on, chunks of 10000."""
    cmp = comparison(spark, folder, ignore=NAMES, lower=["100500"], chunk_size=10000)
    return cmp.diff.select("staff_no", "op")


STAFF_FROM_100500_NAMES_IGNORED_DIFF_SQL = keyed_diff_sql(
    "staff_src", "staff_tgt", KEYS, [c for c in VALUES if c not in NAMES], "staff_no >= 100500", "staff_no >= 100500")


def staff_exact_diff(spark: SparkSession, folder: str) -> DataFrame:
    """The staff comparison by full column values, no fingerprints: confirms the hashed result."""
    return comparison(spark, folder, exact=True).diff.select("staff_no", "op")


def crc_compat_diff(spark: SparkSession, folder: str) -> DataFrame:
    """The staff comparison as database checksums see it: rows differ only when their CRC32 does."""
    return comparison(spark, folder, algo="crc32").diff.select("staff_no", "op")


def row_fingerprint(spark: SparkSession, folder: str) -> DataFrame:
    """``(staff_no, row_hash)`` for every source row."""
    return fingerprint(load(spark, folder, SOURCE), KEYS)


# keys ----------------------------------------------------------------------
def staff_key_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Whether ``staff_no`` identifies the replica's rows."""
    return key_profile(load(spark, folder, TARGET), KEYS)


def key_profile_sql(table: str, cols) -> str:
    klist = ", ".join(cols)
    nulls = " OR ".join(f"{c} IS NULL" for c in cols)
    return (f"WITH g AS (SELECT {klist}, count(*) AS n, bool_or({nulls}) AS hn FROM {table} GROUP BY {klist}) "
            "SELECT CAST(coalesce(sum(n), 0) AS BIGINT) AS n_rows, count(*) AS n_groups, "
            "count(*) FILTER (WHERE n > 1) AS n_dup_groups, coalesce(max(n), 0) AS max_group, "
            "CAST(coalesce(sum(n) FILTER (WHERE hn), 0) AS BIGINT) AS n_null_keys FROM g")


STAFF_TGT_KEY_PROFILE_SQL = key_profile_sql("staff_tgt", KEYS)


def key_duplicates_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Replica keys held by several rows, split into harmless repeats and conflicts.

    The rows of conflicting keys are written to a quarantine folder.
    """
    tgt = load(spark, folder, TARGET)
    dups = key_duplicates(tgt, KEYS).persist()
    conflicts = dups.where("conflict").select(*KEYS)
    publish_df(tgt.join(conflicts, KEYS, "left_semi"), f"{outputs(spark, 'key_duplicates_quarantine', folder)}/quarantine")
    return dups


STAFF_TGT_DUPLICATE_KEYS_SQL = """WITH n AS (SELECT staff_no, count(*) AS n_rows FROM staff_tgt GROUP BY staff_no),
d AS (SELECT staff_no, count(*) AS n_distinct FROM (SELECT DISTINCT * FROM staff_tgt) AS r GROUP BY staff_no)
SELECT staff_no, n_rows, n_distinct, n_distinct > 1 AS conflict FROM n JOIN d USING (staff_no) WHERE n_rows > 1"""


# chunks --------------------------------------------------------------------
def chunk_plan(spark: SparkSession, folder: str) -> DataFrame:
    """The staff source cut into ranges of 1000 rows by ``staff_no``."""
    return plan_chunks(load(spark, folder, SOURCE), KEYS, CHUNK_SIZE)


STAFF_PLAN_SQL = chunk_plan_sql("staff_src", KEYS, CHUNK_SIZE)


def assign_chunks(spark: SparkSession, folder: str) -> DataFrame:
    """Every row of both staff tables with the source chunk it falls in."""
    cmp = comparison(spark, folder)
    rows = (cmp.source.select(F.lit("source").alias("side"), "staff_no")
            .unionByName(cmp.target.select(F.lit("target").alias("side"), "staff_no")))
    return rows.join(cmp.chunk_of_key, "staff_no").select("side", "staff_no", "chunk_idx")


STAFF_ASSIGN_CHUNKS_SQL = f"""WITH plan AS ({STAFF_PLAN_SQL}),
all_rows AS (SELECT 'source' AS side, staff_no FROM staff_src UNION ALL SELECT 'target' AS side, staff_no FROM staff_tgt)
SELECT side, staff_no, {chunk_of_sql("plan", "all_rows", KEYS)} AS chunk_idx FROM all_rows"""


def chunk_checksum(spark: SparkSession, folder: str) -> DataFrame:
    """Rows and the exact sum of row fingerprints per side and chunk."""
    chunks = comparison(spark, folder).chunks
    return (chunks.select(F.lit("source").alias("side"), "chunk_idx", F.col("n_src").alias("n"),
                          F.col("sum_src").alias("checksum"))
            .unionByName(chunks.select(F.lit("target").alias("side"), "chunk_idx", F.col("n_tgt").alias("n"),
                                       F.col("sum_tgt").alias("checksum"))))


def compare_chunks(spark: SparkSession, folder: str) -> DataFrame:
    """Per chunk: rows per side and whether counts and checksums agree."""
    return comparison(spark, folder).chunks.select("chunk_idx", "n_src", "n_tgt", "is_match")


def _chunk_match_sql() -> str:
    cols = ", ".join(COLUMNS)
    eq = " AND ".join(f"sg.{c} IS NOT DISTINCT FROM tg.{c}" for c in COLUMNS)
    return f"""WITH plan AS ({STAFF_PLAN_SQL}),
s AS (SELECT {chunk_of_sql("plan", "staff_src", KEYS)} AS c, {cols} FROM staff_src),
t AS (SELECT {chunk_of_sql("plan", "staff_tgt", KEYS)} AS c, {cols} FROM staff_tgt),
sg AS (SELECT c, {cols}, count(*) AS n FROM s GROUP BY ALL),
tg AS (SELECT c, {cols}, count(*) AS n FROM t GROUP BY ALL),
bad AS (SELECT DISTINCT coalesce(sg.c, tg.c) AS c FROM sg FULL JOIN tg ON sg.c = tg.c AND sg.n = tg.n AND {eq}
        WHERE sg.c IS NULL OR tg.c IS NULL),
ns AS (SELECT c, count(*) AS n FROM s GROUP BY c), nt AS (SELECT c, count(*) AS n FROM t GROUP BY c)
SELECT plan.chunk_idx, coalesce(ns.n, 0) AS n_src, coalesce(nt.n, 0) AS n_tgt,
       plan.chunk_idx NOT IN (SELECT c FROM bad) AS is_match
FROM plan LEFT JOIN ns ON ns.c = plan.chunk_idx LEFT JOIN nt ON nt.c = plan.chunk_idx"""


STAFF_CHUNK_MATCH_SQL = _chunk_match_sql()


def chunk_report(spark: SparkSession, folder: str) -> DataFrame:
    """Writes one JSON line per staff chunk and returns the lines as read back."""
    cmp = comparison(spark, folder)
    path = reports.write_chunk_report(cmp, f"{outputs(spark, 'chunk_report', folder)}/chunk_report", SOURCE, TARGET)
    back = spark.read.schema(reports.CHUNK_REPORT_SCHEMA).json(path)
    return back.select("chunkidx", "rowcntsrc", "rowcnttgt", "hashsrc", "hashtgt", "match", "tablesrc",
                       "tabletgt", "pkcolumnnames", "lowerboundary")


def diff_summary(spark: SparkSession, folder: str) -> DataFrame:
    """One row: chunk counts, row counts, changes per operation and the match flag."""
    return comparison(spark, folder).summary()


STAFF_SUMMARY_SQL = f"""WITH m AS ({STAFF_CHUNK_MATCH_SQL}), d AS ({diff_counts_sql(STAFF_DIFF_SQL)})
SELECT (SELECT count(*) FROM m) AS n_chunks, (SELECT count(*) FROM m WHERE NOT is_match) AS n_bad_chunks,
(SELECT count(*) FROM staff_src) AS n_src, (SELECT count(*) FROM staff_tgt) AS n_tgt,
d.n_insert, d.n_update, d.n_delete, d.n_insert + d.n_update + d.n_delete = 0 AS is_match FROM d"""


# repair --------------------------------------------------------------------
def staged(spark: SparkSession, folder: str) -> tuple[Comparison, DataFrame]:
    cmp = comparison(spark, folder)
    return cmp, repair.stage(cmp.source, cmp.diff, KEYS)


STAGE_COLUMNS = ["staff_no", "op", "first_name", "last_name", "salary", "tags", "notes", "updated_at"]


def stage_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Full source rows for keys to insert or update, bare keys for deletes."""
    return staged(spark, folder)[1].select(*STAGE_COLUMNS)


def _staged_sql(cols) -> str:
    values = ", ".join(f"CASE WHEN d.op = 'delete' THEN NULL ELSE s.{c} END AS {c}" for c in cols if c not in ("staff_no", "op"))
    return (f"SELECT d.staff_no, d.op, {values} FROM ({STAFF_DIFF_SQL}) AS d "
            "LEFT JOIN staff_src AS s ON s.staff_no = d.staff_no")


STAFF_STAGED_SQL = _staged_sql(STAGE_COLUMNS)


def _applied(spark, folder, ops, cols):
    cmp, changes = staged(spark, folder)
    return repair.apply_changes(cmp.target, changes, KEYS, ops).select(*cols)


def _applied_sql(ops, cols) -> str:
    listed = ", ".join(f"'{o}'" for o in ops)
    upserts = ", ".join(f"'{o}'" for o in ops if o != "delete") or "NULL"
    c = ", ".join(cols)
    return (f"WITH d AS ({STAFF_DIFF_SQL}) "
            f"SELECT {c} FROM staff_tgt WHERE staff_no NOT IN (SELECT staff_no FROM d WHERE op IN ({listed})) "
            f"UNION ALL SELECT {c} FROM staff_src WHERE staff_no IN (SELECT staff_no FROM d WHERE op IN ({upserts}))")


DELETE_COLUMNS = ["staff_no", "first_name", "last_name", "salary", "updated_at"]
UPDATE_COLUMNS = ["staff_no", "first_name", "last_name", "email", "salary", "updated_at"]
CHANGE_COLUMNS = ["staff_no", "first_name", "last_name", "email", "salary", "tags", "address", "updated_at"]


def apply_deletes(spark: SparkSession, folder: str) -> DataFrame:
    """The replica without the rows of keys marked for deletion."""
    return _applied(spark, folder, ["delete"], DELETE_COLUMNS)


STAFF_AFTER_DELETES_SQL = _applied_sql(["delete"], DELETE_COLUMNS)


def apply_inserts(spark: SparkSession, folder: str) -> DataFrame:
    """The replica plus one source row per key to insert."""
    return _applied(spark, folder, ["insert"], DELETE_COLUMNS)


STAFF_AFTER_INSERTS_SQL = _applied_sql(["insert"], DELETE_COLUMNS)


def apply_updates(spark: SparkSession, folder: str) -> DataFrame:
    """The replica with every copy of each update key replaced by the source row."""
    return _applied(spark, folder, ["update"], UPDATE_COLUMNS)


STAFF_AFTER_UPDATES_SQL = _applied_sql(["update"], UPDATE_COLUMNS)


def apply_changes(spark: SparkSession, folder: str) -> DataFrame:
    """The replica after deletes, inserts and updates in one pass."""
    return _applied(spark, folder, ["delete", "insert", "update"], CHANGE_COLUMNS)


STAFF_AFTER_CHANGES_SQL = _applied_sql(["delete", "insert", "update"], CHANGE_COLUMNS)


def repair_script(spark: SparkSession, folder: str) -> DataFrame:
    """The staff change set as SQL in batches of 1000 keys, also written as one text file."""
    _, changes = staged(spark, folder)
    statements = repair.repair_statements(changes, TARGET, KEYS, batch=1000).persist()
    script = repair.ordered_script(statements).select("sql")
    publish_df(script, f"{outputs(spark, 'repair_script', folder)}/script", fmt="text")
    return statements


def sync(spark: SparkSession, folder: str, job: str) -> tuple[DataFrame, DataFrame]:
    """Compare, stage, repair and compare again; returns (stored repaired table, change counts).

    The repaired table is written to a new folder and read back, so the second
    comparison reads what was stored; a non-empty second comparison raises.
    """
    src, tgt = pair(spark, folder)
    stored, counts = sync_pair(src, tgt, KEYS, f"{outputs(spark, job, folder)}/repaired")
    totals = spark.createDataFrame([(counts["n_insert"], counts["n_update"], counts["n_delete"], counts["n_residual"])],
                                   "n_insert long, n_update long, n_delete long, n_residual long")
    return stored, totals


def sync_verify(spark: SparkSession, folder: str) -> DataFrame:
    """Changes applied per operation and the size of the residual comparison (always 0)."""
    return sync(spark, folder, "sync_verify")[1]


STAFF_SYNC_VERIFY_SQL = f"SELECT n_insert, n_update, n_delete, 0 AS n_residual FROM ({diff_counts_sql(STAFF_DIFF_SQL)}) AS c"


def sync_staff(spark: SparkSession, folder: str) -> DataFrame:
    """The repaired replica: exactly the distinct source rows, one per key, in source column order."""
    return sync(spark, folder, "sync_staff")[0]


STAFF_SYNCED_SQL = f"SELECT DISTINCT {', '.join(COLUMNS)} FROM staff_src"


def transfer_staging(spark: SparkSession, folder: str) -> DataFrame:
    """Copies the staged changes to a staging area and counts what arrived per operation."""
    _, changes = staged(spark, folder)
    return transfer(materialize(changes), f"{outputs(spark, 'transfer_staging', folder)}/staging")


STAFF_TRANSFER_COUNTS_SQL = f"SELECT op, count(*) AS n_rows FROM ({STAFF_DIFF_SQL}) AS d GROUP BY op"


def chunk_timing_report(spark: SparkSession, folder: str) -> DataFrame:
    """The staff chunk report with when each side was checksummed and how long it took.

    Each side's chunks are checksummed together by one distributed job
    (fingerprint, place in chunks, aggregate per chunk); every chunk of that
    side carries the job's start time and elapsed milliseconds. Writes the
    report and returns it as read back.
    """
    cmp = comparison(spark, folder)
    index = cmp.chunk_of_key
    timed = {}
    for side_name, side in (("src", cmp.source), ("tgt", cmp.target)):
        started = _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)
        clock = _time.monotonic()
        fp = with_key_hash(fingerprint(side, KEYS), KEYS)
        hi, lo = hash_halves("full_hash")
        sums = (fp.join(index, KEYS).groupBy("chunk_idx")
                .agg(F.count(F.lit(1)).alias(f"n_{side_name}"), F.sum(hi).alias("_h"), F.sum(lo).alias("_l"))
                .select("chunk_idx", f"n_{side_name}", checksum_sum("_h", "_l").cast("string").alias(f"sum_{side_name}")))
        sums = sums.persist()
        sums.count()
        timed[side_name] = (sums, started, int((_time.monotonic() - clock) * 1000))
    (src_sums, src_start, src_ms), (tgt_sums, tgt_start, tgt_ms) = timed["src"], timed["tgt"]
    chunks = (cmp.plan.select("chunk_idx").join(src_sums, "chunk_idx", "left").join(tgt_sums, "chunk_idx", "left")
              .select(F.col("chunk_idx").alias("chunkidx"),
                      F.coalesce("n_src", F.lit(0)).cast("long").alias("rowcntsrc"),
                      F.coalesce("n_tgt", F.lit(0)).cast("long").alias("rowcnttgt"),
                      F.coalesce("sum_src", F.lit("0")).alias("hashsrc"), F.coalesce("sum_tgt", F.lit("0")).alias("hashtgt"))
              .withColumn("match", (F.col("rowcntsrc") == F.col("rowcnttgt")) & (F.col("hashsrc") == F.col("hashtgt")))
              .withColumn("timestampsrc", F.lit(src_start.isoformat(sep=" ")).cast("timestamp_ntz"))
              .withColumn("timestamptgt", F.lit(tgt_start.isoformat(sep=" ")).cast("timestamp_ntz"))
              .withColumn("elapsedmssrc", F.lit(src_ms).cast("long"))
              .withColumn("elapsedmstgt", F.lit(tgt_ms).cast("long")))
    path = reports.write_json_lines(chunks, f"{outputs(spark, 'chunk_timing_report', folder)}/chunk_report")
    return spark.read.schema(chunks.schema).json(path)


# before and after a repair ---------------------------------------------------
def explain_staff_updates(spark: SparkSession, folder: str) -> DataFrame:
    """Each column in which a staff row to update differs from its source, with both values as text."""
    return comparison(spark, folder).explain_updates()


STAFF_UPDATES_EXPLAINED_SQL = " UNION ".join(
    f"SELECT s.staff_no, '{c}' AS column_name FROM staff_src AS s JOIN staff_tgt AS t ON t.staff_no = s.staff_no WHERE s.{c} IS DISTINCT FROM t.{c}"
    for c in VALUES)


def staff_undo_log(spark: SparkSession, folder: str) -> DataFrame:
    """What the repair of the staff replica deletes and overwrites, written first; then the repair is undone from it to prove it whole."""
    cmp, out = comparison(spark, folder), outputs(spark, "staff_undo_log", folder)
    changes = materialize(repair.stage(cmp.source, cmp.diff, KEYS))
    log = spark.read.parquet(publish_df(repair.undo_log(cmp.target, changes, KEYS), f"{out}/log"))
    repaired = spark.read.parquet(publish_df(repair.apply_changes(cmp.target, changes, KEYS), f"{out}/repaired"))
    if not same_rows(repair.undo(repaired, log, KEYS), cmp.target):
        raise RuntimeError("the log does not give back the replica")
    return log


STAFF_UNDO_LOG_SQL = f"""WITH d AS ({STAFF_DIFF_SQL})
SELECT 'restore' AS action, {", ".join(COLUMNS)} FROM staff_tgt WHERE staff_no IN (SELECT staff_no FROM d)
UNION ALL SELECT 'remove', staff_no, {", ".join("NULL" for _ in VALUES)} FROM d WHERE op = 'insert'"""


#: The columns that a row checksum covers, in their order.
CHECKSUM_COLUMNS = ["staff_no", "birth_date", "first_name", "last_name", "gender", "hire_date", "salary", "email", "is_active", "notes", "updated_at"]


def staff_diff_from_checksums(spark: SparkSession, folder: str) -> DataFrame:
    """The staff comparison against row checksums that the source database exported, without reading the source."""
    tgt, sums = load(spark, folder, TARGET), load(spark, folder, "staff_checksums")
    exported = sums.where("hi_staff_no is null").select(F.col("lo_staff_no").alias("staff_no"), F.col("crc").alias("row_hash"), F.lit(True).alias("_is_src"))
    held = tgt.select("staff_no", crc_row(tgt, CHECKSUM_COLUMNS).alias("row_hash"), F.lit(False).alias("_is_src"))
    return classify(exported.unionByName(held).groupBy("staff_no").agg(*side_aggregates(F.col("_is_src"), False)), KEYS).select("staff_no", "op")
