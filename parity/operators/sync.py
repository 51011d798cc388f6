"""Compare, repair, store and compare again."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from parity.operators import repair
from parity.operators.diff import Comparison, op_counts
from parity.session import materialize
from parity.sources.pair import align_to_source
from parity.sources.publish import publish_df


class ResidualDifferences(RuntimeError):
    """A repair left differences behind."""


def repair_part(source: DataFrame, target: DataFrame, cmp: Comparison, base: str, collapse_repeats: bool = False) -> tuple[DataFrame, dict]:
    """Repairs what ``cmp``, a comparison of ``source`` and ``target``, finds, and verifies the stored result.

    ``target`` is the whole table: rows outside the comparison's filter and bounds stay as they are, unless their key is
    repaired. Exact repeats of other keys stay too, or leave one row with ``collapse_repeats``. The repaired table is
    written as a new version under ``base`` and read back; a second comparison of the same part must be empty, else
    :class:`ResidualDifferences` is raised. Returns the stored table and the keys repaired by
    operation (plus ``n_residual``).
    """
    cmp.store_open_keys()
    counts = op_counts(cmp.diff).collect()[0].asDict()
    changes = repair.stage(cmp.source, cmp.diff, cmp.keys)
    changes = materialize(repair.with_repeats_collapsed(cmp, changes) if collapse_repeats else changes)
    stored = source.sparkSession.read.parquet(publish_df(repair.apply_changes(align_to_source(source, target), changes, cmp.keys), base))
    counts["n_residual"] = cmp.again(stored).diff.count()
    if counts["n_residual"]:
        raise ResidualDifferences(f"{counts['n_residual']} differences remain after the repair")
    return stored, counts


def sync_pair(source: DataFrame, target: DataFrame, keys: Sequence[str], base: str,
              **settings) -> tuple[DataFrame, dict]:
    """Brings ``target`` in line with ``source``; see :func:`repair_part`. No compared key keeps exact repeats."""
    return repair_part(source, target, Comparison(source, target, keys, **settings), base, collapse_repeats=True)
