"""Helpers shared by the jobs: loading tables, run folders, and SQL that states a keyed diff."""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from parity.session import checkpoint_dir


def load(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def outputs(spark: SparkSession, job: str, folder: str) -> str:
    """Where ``job`` over the tables in ``folder`` keeps its reports and tables: the same place in each run.

    Below it every output has versions, of which readers take the newest.
    """
    tag = hashlib.sha256(folder.rstrip("/").encode()).hexdigest()[:12]
    return f"{checkpoint_dir(spark)}/parity/{job}/{tag}"


def _q(name: str) -> str:
    return '"' + name + '"'


def keyed_diff_sql(src: str, tgt: str, keys: Sequence[str], values: Sequence[str],
                   src_where: str | None = None, tgt_where: str | None = None) -> str:
    """SQL for the keyed comparison: ``(keys…, op)`` over distinct rows of both sides.

    ``src`` and ``tgt`` are table names or parenthesised queries. A key is an
    insert (source only), a delete (target only) or an update (both, and either
    side has several distinct rows or the single rows differ, NULL equal to NULL).
    """
    keys, values = list(keys), list(values)
    cols = ", ".join(_q(c) for c in keys + values)
    klist = ", ".join(_q(k) for k in keys)

    def key_eq(a: str, b: str) -> str:
        return " AND ".join(f"{a}.{_q(k)} IS NOT DISTINCT FROM {b}.{_q(k)}" for k in keys)

    val_eq = " AND ".join(f"s.{_q(c)} IS NOT DISTINCT FROM t.{_q(c)}" for c in values) or "TRUE"
    sw = f" WHERE {src_where}" if src_where else ""
    tw = f" WHERE {tgt_where}" if tgt_where else ""
    return f"""WITH s AS (SELECT DISTINCT {cols} FROM {src} AS src_rows{sw}),
t AS (SELECT DISTINCT {cols} FROM {tgt} AS tgt_rows{tw}),
sk AS (SELECT {klist}, count(*) AS n FROM s GROUP BY {klist}),
tk AS (SELECT {klist}, count(*) AS n FROM t GROUP BY {klist}),
eq AS (SELECT {", ".join(f"s.{_q(k)} AS {_q(k)}" for k in keys)} FROM s JOIN t ON {key_eq("s", "t")} AND {val_eq})
SELECT {klist}, 'insert' AS op FROM sk WHERE NOT EXISTS (SELECT 1 FROM tk WHERE {key_eq("tk", "sk")})
UNION ALL
SELECT {klist}, 'delete' AS op FROM tk WHERE NOT EXISTS (SELECT 1 FROM sk WHERE {key_eq("sk", "tk")})
UNION ALL
SELECT {", ".join(f"sk.{_q(k)}" for k in keys)}, 'update' AS op FROM sk JOIN tk ON {key_eq("sk", "tk")}
WHERE sk.n > 1 OR tk.n > 1 OR NOT EXISTS (SELECT 1 FROM eq WHERE {key_eq("eq", "sk")})"""


def diff_counts_sql(diff_sql: str) -> str:
    """One row of change counts per operation over a keyed-diff query."""
    return f"""SELECT count(*) FILTER (WHERE op = 'insert') AS n_insert,
count(*) FILTER (WHERE op = 'update') AS n_update,
count(*) FILTER (WHERE op = 'delete') AS n_delete
FROM ({diff_sql}) AS d"""


def lex_range_sql(cols: Sequence[str], lower: Sequence[str] | None, upper: Sequence[str] | None) -> str:
    """Inclusive lexicographic bounds on ``cols`` as SQL, values given as SQL literals."""
    def build(i: int, values, strict: str, inclusive: str) -> str:
        c, v = _q(cols[i]), values[i]
        if i == len(cols) - 1:
            return f"{c} {inclusive} {v}"
        return f"({c} {inclusive} {v} AND ({c} {strict} {v} OR {build(i + 1, values, strict, inclusive)}))"

    parts = []
    if lower is not None:
        parts.append(build(0, lower, ">", ">="))
    if upper is not None:
        parts.append(build(0, upper, "<", "<="))
    return " AND ".join(parts) or "TRUE"
