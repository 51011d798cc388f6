"""Turning a change set into a repaired table or a reviewable SQL script.

A change set is ``(keys…, op, source columns…)``: the full source row for
``insert`` and ``update``, the bare key (other columns NULL) for ``delete``.
Applying it removes every target row whose key is listed and adds the staged
source rows, so deletes, inserts and updates land in one anti-join and one
union. The result equals applying the three one after another.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from parity.functions.fingerprint import row_hash
from parity.functions.literals import sql_literal
from parity.operators.ordering import numbered
from parity.operators.scope import null_safe_on
from parity.session import materialize

APPLY_ORDER = ("delete", "insert", "update")


def stage(source: DataFrame, diff: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``(keys…, op, other source columns…)`` for every key of the diff.

    Insert and update rows carry the source row as it is when staging runs
    (exact repeats once); delete rows carry the key only. A listed key no longer
    in the source keeps NULL values.
    """
    keys = list(keys)
    values = [c for c in source.columns if c not in keys]
    changes = diff.select(*keys, "op")
    upserts = changes.where(F.col("op") != "delete").alias("d")
    src = source.alias("s")
    staged = (upserts.join(src, null_safe_on(upserts, src, keys), "left")
              .select(*[F.col(f"d.{k}").alias(k) for k in keys], F.col("d.op").alias("op"),
                      *[F.col(f"s.`{c}`").alias(c) for c in values]))
    if any("map<" in f.dataType.simpleString() for f in source.schema.fields):  # maps cannot be compared, their hashes can
        staged = staged.withColumn("_row", row_hash(source, values)).dropDuplicates([*keys, "op", "_row"]).drop("_row")
    else:
        staged = staged.dropDuplicates()
    types = {f.name: f.dataType for f in source.schema.fields}
    deletes = changes.where(F.col("op") == "delete").select(
        *keys, "op", *[F.lit(None).cast(types[c]).alias(c) for c in values])
    return staged.unionByName(deletes)


def apply_changes(target: DataFrame, changes: DataFrame, keys: Sequence[str],
                  ops: Sequence[str] = APPLY_ORDER) -> DataFrame:
    """The target after applying the chosen operations of a change set, in source column order.

    Every target row whose key the chosen operations list is removed (all its
    copies); each insert and update key then gets exactly one staged source row.
    Rows of other keys, exact repeats included, stay as they are. Applying the
    same change set twice changes nothing more.
    """
    ops = list(ops)
    if not ops or any(o not in APPLY_ORDER for o in ops):
        raise ValueError(f"choose a non-empty subset of {APPLY_ORDER}")
    keys = list(keys)
    chosen = changes.where(F.col("op").isin(ops))
    columns = list(target.columns)
    listed = chosen.select(*keys).distinct()
    kept = target.join(listed, null_safe_on(target, listed, keys), "left_anti").select(*columns)
    added = chosen.where(F.col("op") != "delete").select(*columns)
    return kept.unionByName(added)


def apply_deletes(target, changes, keys):
    return apply_changes(target, changes, keys, ("delete",))


def apply_inserts(target, changes, keys):
    """Adds one staged row per insert key; a target row already holding the key is replaced."""
    return apply_changes(target, changes, keys, ("insert",))


def apply_updates(target, changes, keys):
    """Replaces all target rows of each update key by the staged source row, ignored columns included."""
    return apply_changes(target, changes, keys, ("update",))


def undo_log(target: DataFrame, changes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """What :func:`apply_changes` will take away, to be written before it runs: ``action`` and the target's columns.

    ``restore`` rows are the target's rows of changed keys, all copies; ``remove`` rows are the bare keys to insert.
    """
    listed = changes.select(*keys, "op").distinct()
    held = target.join(listed, null_safe_on(target, listed, keys), "left_semi").select(F.lit("restore").alias("action"), *target.columns)
    added = listed.where("op = 'insert'")
    return held.unionByName(added.select(F.lit("remove").alias("action"), *keys), allowMissingColumns=True)


def undo(repaired: DataFrame, log: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The table as it was before the repair: logged keys leave, and logged rows return."""
    listed = log.select(*keys).distinct()
    kept = repaired.join(listed, null_safe_on(repaired, listed, keys), "left_anti").select(*repaired.columns)
    return kept.unionByName(log.where("action = 'restore'").select(*repaired.columns))


def with_repeats_collapsed(cmp, changes: DataFrame) -> DataFrame:
    """The change set plus an update for each key whose target holds exact repeats of the source row.

    Applying it leaves every key once; only the repeated keys are restaged, so
    the rest of the table is never de-duplicated as a whole.
    """
    repeats = cmp.repeated_equal_keys().withColumn("op", F.lit("update"))
    return changes.unionByName(stage(cmp.source, repeats, cmp.keys))


def _quote_ident(name: str, dialect: str = "ansi") -> str:
    if dialect == "mysql":
        return "`" + name.replace("`", "``") + "`"
    return '"' + name.replace('"', '""') + '"'


def _key_match(keys: Sequence[str], types: dict, dialect: str = "ansi") -> F.Column:
    """``(k1 = v1 AND k2 = v2)`` for one row, NULL key parts as ``IS NULL``."""
    parts = []
    for i, k in enumerate(keys):
        if i:
            parts.append(F.lit(" AND "))
        lit = sql_literal(F.col(k), types[k], dialect)
        name = _quote_ident(k, dialect)
        parts.append(F.when(F.col(k).isNull(), F.lit(f"{name} IS NULL"))
                     .otherwise(F.concat(F.lit(f"{name} = "), lit)))
    return F.concat(F.lit("("), *parts, F.lit(")"))


def repair_statements(changes: DataFrame, table: str, keys: Sequence[str], batch: int = 1000,
                      n_ranges: int | None = None, dialect: str = "ansi") -> DataFrame:
    """``(op, batch, n_keys, sql)``: the change set as SQL, in batches of ``batch`` keys.

    Within each operation keys in ascending order are cut into batches numbered
    from 1. Each batch is complete, terminated statements with every value
    inlined as a literal: ``DELETE`` for deletes; ``DELETE`` then ``INSERT`` for
    inserts (so a key never appears twice) and for updates (so every copy of
    the key is replaced by one row with all source columns). Run all deletes,
    then inserts, then updates. No changes give no rows. ``dialect`` is
    ``ansi`` (standard quoting) or ``mysql`` (backslash escapes, backticks).

    Batch numbers come from a distributed rank, and a batch holds at most
    ``batch`` rows, so no task ever gathers more than one batch.
    """
    keys = list(keys)
    types = {f.name: f.dataType for f in changes.schema.fields}
    columns = [c for c in changes.columns if c != "op"]
    # Ranking reads its input several times, so the change set is computed once and stored.
    ranked = numbered(materialize(changes), ["op", *keys], "_before", n_ranges)
    # The number is global; subtract each operation's start to rank within it.
    starts = ranked.groupBy("op").agg(F.min("_before").alias("_op_start"))
    ranked = ranked.join(F.broadcast(starts), "op")
    ranked = ranked.withColumn("batch", (F.floor((F.col("_before") - F.col("_op_start")) / batch) + 1).cast("long"))
    row_values = F.concat(F.lit("("), F.concat_ws(", ", *[sql_literal(F.col(c), types[c], dialect) for c in columns]),
                          F.lit(")"))
    rendered = ranked.select("op", "batch", F.struct(*[F.col(k) for k in keys]).alias("_k"),
                             _key_match(keys, types, dialect).alias("_match"), row_values.alias("_values"))
    grouped = rendered.groupBy("op", "batch").agg(
        F.count(F.lit(1)).cast("long").alias("n_keys"),
        F.array_sort(F.collect_list(F.struct("_k", "_match", "_values"))).alias("_rows"))
    target = _quote_ident(table, dialect)
    col_list = ", ".join(_quote_ident(c, dialect) for c in columns)
    delete = F.concat(F.lit(f"DELETE FROM {target} WHERE "),
                      F.array_join(F.transform("_rows", lambda r: r["_match"]), "\n   OR "), F.lit(";"))
    insert = F.concat(F.lit(f"INSERT INTO {target} ({col_list}) VALUES\n"),
                      F.array_join(F.transform("_rows", lambda r: r["_values"]), ",\n"), F.lit(";"))
    sql = F.when(F.col("op") == "delete", delete).otherwise(F.concat(delete, F.lit("\n"), insert))
    return grouped.select("op", "batch", "n_keys", sql.alias("sql"))


def ordered_script(statements: DataFrame) -> DataFrame:
    """Statements in execution order: deletes, then inserts, then updates, each by batch."""
    order = F.when(F.col("op") == "delete", 0).when(F.col("op") == "insert", 1).otherwise(2)
    return statements.orderBy(order, "batch")


def change_schema(source: DataFrame, keys: Sequence[str]) -> T.StructType:
    keys = list(keys)
    by_name = {f.name: f for f in source.schema.fields}
    fields = [by_name[k] for k in keys] + [T.StructField("op", T.StringType())]
    fields += [f for f in source.schema.fields if f.name not in keys]
    return T.StructType(fields)
