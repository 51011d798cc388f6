"""SQL that states chunk plans and chunk placement, for checking the distributed versions."""

from __future__ import annotations

from collections.abc import Sequence


def _q(name: str) -> str:
    return '"' + name + '"'


def chunk_plan_sql(src: str, chunk_cols: Sequence[str], size: int) -> str:
    """``chunk_idx, prefix…, lo_<last>, hi_<last>, n_rows`` by rank within each prefix."""
    cols = list(chunk_cols)
    prefix, last = cols[:-1], cols[-1]
    klist = ", ".join(_q(c) for c in cols)
    part = f"PARTITION BY {', '.join(_q(p) for p in prefix)} " if prefix else ""
    pl = "".join(f"{_q(p)}, " for p in prefix)
    return f"""WITH k AS (SELECT {klist}, count(*) AS c FROM {src} AS plan_rows GROUP BY {klist}),
r AS (SELECT {klist}, c, coalesce(sum(c) OVER ({part}ORDER BY {_q(last)} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS before FROM k),
b AS (SELECT {pl}{_q(last)}, c, CAST(floor(before / {size}) AS BIGINT) AS bucket FROM r),
g AS (SELECT {pl}bucket, min({_q(last)}) AS {_q('lo_' + last)}, max({_q(last)}) AS {_q('hi_' + last)}, CAST(sum(c) AS BIGINT) AS n_rows FROM b GROUP BY {pl}bucket)
SELECT CAST(row_number() OVER (ORDER BY {pl}bucket) AS BIGINT) AS chunk_idx, {pl}{_q('lo_' + last)}, {_q('hi_' + last)}, n_rows FROM g"""


def chunk_of_sql(plan: str, rows: str, chunk_cols: Sequence[str]) -> str:
    """Expression for the chunk of each row of ``rows``: the last plan chunk whose lower
    bound tuple is at or below the row's chunk key, else chunk 1."""
    cols = list(chunk_cols)
    prefix, last = cols[:-1], cols[-1]
    bound = [f"p.{_q(c)}" for c in prefix] + [f"p.{_q('lo_' + last)}"]
    row = [f"{rows}.{_q(c)}" for c in cols]
    if len(cols) == 1:
        cond = f"{bound[0]} <= {row[0]}"
    else:
        cond = f"({', '.join(bound)}) <= ({', '.join(row)})"
    return f"coalesce((SELECT max(p.chunk_idx) FROM {plan} AS p WHERE {cond}), 1)"
