"""Keyed comparison of a source and a target.

The row diff is one aggregation, not a join: both sides' fingerprints are
unioned and grouped by key. Per key and side it keeps the row count and the
smallest and largest row hash. A key is

* ``insert`` when only the source holds it,
* ``delete`` when only the target holds it,
* ``update`` when both hold it and either side has more than one distinct row
  or the single rows differ.

Exact repeated rows have the same hash and so count once. Grouping treats NULL
key parts as equal to each other only, and partial aggregation before the
shuffle collapses a key held by many rows, so a hot key costs one row per task.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from parity.functions.fingerprint import fingerprint, value_text, with_key_hash, xxhash_row
from parity.operators import chunks as ch
from parity.operators.scope import check_ignore, check_keys, null_safe_on, scope
from parity.session import materialize
from parity.sources.pair import align_to_source

OPS = ("insert", "update", "delete")


def side_aggregates(is_src: Column, with_sums: bool) -> list[Column]:
    """Per-key aggregates over a union of both sides' fingerprints, told apart by ``is_src``."""
    aggs = [
        F.count_if(is_src).alias("n_src"),
        F.count_if(~is_src).alias("n_tgt"),
        F.min(F.when(is_src, F.col("row_hash"))).alias("src_lo"),
        F.max(F.when(is_src, F.col("row_hash"))).alias("src_hi"),
        F.min(F.when(~is_src, F.col("row_hash"))).alias("tgt_lo"),
        F.max(F.when(~is_src, F.col("row_hash"))).alias("tgt_hi"),
    ]
    if with_sums:
        hi, lo = ch.hash_halves("full_hash")
        aggs += [
            F.sum(F.when(is_src, hi).otherwise(0)).alias("sh_src"),
            F.sum(F.when(is_src, lo).otherwise(0)).alias("sl_src"),
            F.sum(F.when(~is_src, hi).otherwise(0)).alias("sh_tgt"),
            F.sum(F.when(~is_src, lo).otherwise(0)).alias("sl_tgt"),
        ]
    return aggs


def _one_equal_row() -> Column:
    """Whether both sides hold one distinct row, the same; NULL where a side holds none."""
    return ((F.col("src_lo") == F.col("src_hi")) & (F.col("tgt_lo") == F.col("tgt_hi"))
            & (F.col("src_lo") == F.col("tgt_lo")))


def outcome() -> Column:
    """What a key's aggregates ask for: ``insert``, ``delete``, ``update``, or NULL for an equal key."""
    return (F.when(F.col("n_tgt") == 0, F.lit("insert"))
            .when(F.col("n_src") == 0, F.lit("delete"))
            .when(~_one_equal_row(), F.lit("update")))


def classify(per_key: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``(keys…, op, row_hash)`` for the keys that differ; equal keys give nothing.

    Insert and update carry the source hash, delete the target's.
    """
    return (per_key.select(*keys, outcome().alias("op"),
                           F.when(F.col("n_src") == 0, F.col("tgt_lo")).otherwise(F.col("src_lo")).alias("row_hash"))
            .where(F.col("op").isNotNull()))


class Comparison:
    """One comparison of a source with a target.

    ``keys`` identify rows; ``chunk_by`` (default: the keys) orders them into
    chunks of ``chunk_size`` source rows; ``ignore`` leaves columns out of the
    comparison; ``where`` is a SQL predicate applied to each side on its own
    values; ``lower`` and ``upper`` are inclusive bounds on the chunk key. The
    target is aligned to the source by column name. ``hashed`` gives both sides' fingerprints where
    they are stored already (:mod:`parity.sources.fingerprint_store`).

    Results are lazy DataFrames. The row diff (:attr:`diff`) does not depend on
    chunking; chunk results (:attr:`plan`, :attr:`chunks`) and the chunked diff
    are built on the same per-key aggregate.
    """

    def __init__(self, source: DataFrame, target: DataFrame, keys: Sequence[str],
                 chunk_by: Sequence[str] | None = None, chunk_size: int = 1000,
                 ignore: Sequence[str] | None = None, where=None, lower=None, upper=None,
                 algo: str = "xxhash64", n_ranges: int | None = None, exact: bool = False,
                 hashed: tuple[DataFrame, DataFrame] | None = None):
        self.keys = check_keys(source.columns, keys)
        self.ignore = check_ignore(source.columns, self.keys, ignore)
        self.chunk_by = list(chunk_by or self.keys)
        for c in self.chunk_by:
            if c not in self.keys:
                raise ValueError(f"chunk column {c!r} is not a key column")
        if chunk_size is not None and chunk_size < 1:
            raise ValueError("chunk size must be at least 1")
        self.chunk_size = chunk_size
        self.algo = algo
        self.exact = exact
        self.n_ranges = n_ranges
        self.where = where
        self.lower, self.upper = lower, upper
        self.hashed = hashed
        self._open_keys: DataFrame | None = None
        aligned = align_to_source(source, target)
        self.source = scope(source, self.chunk_by, where, lower, upper)
        self.target = scope(aligned, self.chunk_by, where, lower, upper)

    def again(self, target: DataFrame) -> Comparison:
        """The same part of the source against another target, such as a repaired one."""
        return Comparison(self.source, target, self.keys, chunk_by=self.chunk_by, chunk_size=self.chunk_size, ignore=self.ignore,
                          where=self.where, lower=self.lower, upper=self.upper, algo=self.algo, exact=self.exact)

    # fingerprints -------------------------------------------------------
    def fingerprints(self, side: DataFrame) -> DataFrame:
        return with_key_hash(fingerprint(side, self.keys, self.ignore, self.algo), self.keys)

    def both_sides(self) -> DataFrame:
        """Every row's key and fingerprints, source and target told apart by ``_is_src``."""
        src, tgt = self.hashed or (self.fingerprints(self.source), self.fingerprints(self.target))
        return src.withColumn("_is_src", F.lit(True)).unionByName(tgt.withColumn("_is_src", F.lit(False)))

    @cached_property
    def per_key(self) -> DataFrame:
        """One row per key of either side: counts, hash range per side, hash sums per side.

        Persisted, since the plan, the checksums and the diff all read it.
        """
        self._per_key_ready = True
        return materialize(self.both_sides().groupBy(*self.keys).agg(*side_aggregates(F.col("_is_src"), True)))

    def exact_diff(self) -> DataFrame:
        """The row diff by full values instead of fingerprints.

        Both sides' distinct rows are grouped by every compared column (NULLs
        group together, NaN with NaN), then by key: a key both sides hold is
        equal only when each side has exactly one distinct row and it is the
        same row. Shuffles whole rows, so it costs more than the hashed diff,
        whose result it confirms. ``row_hash`` is NULL here.
        """
        values = [c for c in self.source.columns if c not in self.keys and c not in self.ignore]
        types = {f.name: f.dataType for f in self.source.schema.fields}

        def comparable(c):
            if isinstance(types[c], T.MapType):
                return F.array_sort(F.map_entries(F.col(c))).alias(c)
            return F.col(c)

        cols = [*self.keys, *values]
        src = self.source.select(*[comparable(c) for c in cols], F.lit(True).alias("_is_src"))
        tgt = self.target.select(*[comparable(c) for c in cols], F.lit(False).alias("_is_src"))
        rows = src.unionByName(tgt).groupBy(*cols).agg(
            F.max(F.col("_is_src").cast("int")).alias("_s"), F.max((~F.col("_is_src")).cast("int")).alias("_t"))
        per_key = rows.groupBy(*self.keys).agg(
            F.sum("_s").alias("n_src"), F.sum("_t").alias("n_tgt"), F.count_if((F.col("_s") == 1) & (F.col("_t") == 1)).alias("n_both"))
        op = (F.when(F.col("n_tgt") == 0, F.lit("insert")).when(F.col("n_src") == 0, F.lit("delete"))
              .when(~((F.col("n_src") == 1) & (F.col("n_tgt") == 1) & (F.col("n_both") == 1)), F.lit("update")))
        return (per_key.select(*self.keys, op.alias("op"), F.lit(None).cast("long").alias("row_hash"))
                .where(F.col("op").isNotNull()))

    def repeated_equal_keys(self) -> DataFrame:
        """Keys both sides hold whose target copies are exact repeats of the one source row.

        The diff reports nothing for them; a sync replaces the copies by one row.
        """
        return self._per_key_rows().where((F.col("n_tgt") > 1) & _one_equal_row()).select(*self.keys)

    def _per_key_rows(self) -> DataFrame:
        """The per-key aggregate: stored rows where there are any, else computed anew by each use."""
        if self._open_keys is not None:
            return self._open_keys
        if getattr(self, "_per_key_ready", False):
            return self.per_key
        return self.both_sides().groupBy(*self.keys).agg(*side_aggregates(F.col("_is_src"), False))

    def store_open_keys(self) -> None:
        """Finds the keys that a repair touches in one pass over both tables, and stores them.

        :attr:`diff` and :meth:`repeated_equal_keys` read the stored rows from then on. Keys
        with one equal row on each side are left out, so little is stored.
        """
        settled = F.coalesce(_one_equal_row(), F.lit(False)) & (F.col("n_tgt") == 1)
        self._open_keys = materialize(self._per_key_rows().where(~settled))
        if self.exact:
            self.diff = materialize(self.exact_diff())

    def explain_updates(self) -> DataFrame:
        """``(keys…, column_name, source_value, target_value)``: in which columns the two sides of each update differ.

        Rows of update keys alone are joined. With several differing target rows the smallest value is shown.
        """
        types = {f.name: f.dataType for f in self.source.schema.fields}
        updates = self.diff.where("op = 'update'").select(*self.keys)
        src, tgt = (side.join(updates, null_safe_on(side, updates, self.keys), "left_semi") for side in (self.source, self.target))
        src, tgt = src.alias("s"), tgt.alias("t")
        differing = [F.when(~F.equal_null(f"s.`{c}`", f"t.`{c}`"), F.struct(
            F.lit(c).alias("column_name"), value_text(F.col(f"s.`{c}`"), types[c]).alias("source_value"),
            value_text(F.col(f"t.`{c}`"), types[c]).alias("target_value")))
            for c in self.source.columns if c not in self.keys and c not in self.ignore]
        found = src.join(tgt, null_safe_on(src, tgt, self.keys)).select(
            *[F.col(f"s.`{k}`").alias(k) for k in self.keys], F.explode(F.array_compact(F.array(*differing))).alias("found"))
        return found.groupBy(*self.keys, F.col("found.column_name").alias("column_name")).agg(F.min("found").alias("found")).select(
            *self.keys, "column_name", "found.source_value", "found.target_value")

    # row diff -----------------------------------------------------------
    @cached_property
    def diff(self) -> DataFrame:
        """``(keys…, op, row_hash)``: the keys to insert, update or delete."""
        if self.exact:
            return self.exact_diff()
        return classify(self._per_key_rows(), self.keys)

    # chunks -------------------------------------------------------------
    @cached_property
    def keys_in_chunks(self) -> DataFrame:
        """:attr:`per_key` with ``chunk_idx``, the chunk each key falls in."""
        return ch.place(self.per_key, self.chunk_by, self.chunk_size, self.n_ranges)

    @property
    def plan(self) -> DataFrame:
        """One row per chunk of the scoped source: ``chunk_idx``, bounds and ``n_rows``."""
        *prefix, last = self.chunk_by
        return self.chunks.where("n_src > 0").select("chunk_idx", *prefix, f"lo_{last}", f"hi_{last}", F.col("n_src").alias("n_rows"))

    @property
    def chunk_of_key(self) -> DataFrame:
        """``(chunk_by…, chunk_idx)`` for every chunk key either side holds."""
        found = self.keys_in_chunks.select(*self.chunk_by, "chunk_idx")
        return found if len(self.chunk_by) == len(self.keys) else found.distinct()

    @cached_property
    def chunks(self) -> DataFrame:
        """One row per chunk: counts and order-independent checksums per side, and the match flag.

        ``sum_src`` / ``sum_tgt`` are the exact sums of the rows' 64-bit
        fingerprints (key included), as decimal text. A chunk matches when both
        counts and both sums are equal.
        """
        several = (F.col("src_lo") != F.col("src_hi")) | (F.col("tgt_lo") != F.col("tgt_hi"))
        sums = ["n_src", "n_tgt", "sh_src", "sl_src", "sh_tgt", "sl_tgt"]
        found = ch.per_chunk(self.keys_in_chunks, self.chunk_by, *[F.sum(c).alias(c) for c in sums], F.count_if(several).alias("n_multi_row_keys"))
        result = found.select(
            *found.columns[:-len(sums) - 1], "n_src", "n_tgt",
            ch.checksum_sum("sh_src", "sl_src").cast("string").alias("sum_src"),
            ch.checksum_sum("sh_tgt", "sl_tgt").cast("string").alias("sum_tgt"), "n_multi_row_keys",
        ).withColumn("is_match", (F.col("n_src") == F.col("n_tgt")) & (F.col("sum_src") == F.col("sum_tgt")))
        return materialize(result)

    def diff_in_chunks(self) -> DataFrame:
        """The row diff with ``chunk_idx``, the chunk each key falls in."""
        return classify(self.keys_in_chunks, [*self.keys, "chunk_idx"])

    def chunked_diff(self) -> DataFrame:
        """The keyed comparison run only on keys of chunks whose counts or checksums differ.

        Chunks holding a key with several distinct rows on a side are compared
        too: such a key is an update even when both sides hold the same rows.
        The checksums and this comparison share the stored per-key rows, so each
        table is read once; the result equals :attr:`diff` plus ``chunk_idx``.
        """
        return classify(self.keys_in_chunks.join(self.chunks_to_compare(), "chunk_idx", "left_semi"), [*self.keys, "chunk_idx"])

    def chunks_to_compare(self) -> DataFrame:
        """``chunk_idx`` of chunks that can hold differences: checksums differ or a key has several rows."""
        return self.chunks.where(~F.col("is_match") | (F.col("n_multi_row_keys") > 0)).select("chunk_idx")

    # totals -------------------------------------------------------------
    def summary(self) -> DataFrame:
        """One row: chunk counts, row counts and changes per operation, and the overall match flag.

        Both parts are one-row aggregates, read on the driver and put together there.
        """
        c = self.chunks.agg(F.count(F.lit(1)).alias("n_chunks"),
                            F.count_if(~F.col("is_match")).alias("n_bad_chunks"),
                            F.coalesce(F.sum("n_src"), F.lit(0)).cast("long").alias("n_src"),
                            F.coalesce(F.sum("n_tgt"), F.lit(0)).cast("long").alias("n_tgt")).collect()[0]
        d = op_counts(self.diff).collect()[0]
        row = (c["n_chunks"], c["n_bad_chunks"], c["n_src"], c["n_tgt"], d["n_insert"], d["n_update"], d["n_delete"],
               d["n_insert"] + d["n_update"] + d["n_delete"] == 0)
        return self.source.sparkSession.createDataFrame(
            [row], "n_chunks long, n_bad_chunks long, n_src long, n_tgt long, n_insert long, n_update long, "
                   "n_delete long, is_match boolean")


def row_diff(source: DataFrame, target: DataFrame, keys: Sequence[str], **kwargs) -> DataFrame:
    """``(keys…, op)`` for every key to insert, update or delete; see :class:`Comparison`."""
    cmp = Comparison(source, target, keys, **kwargs)
    return cmp.diff.select(*cmp.keys, "op")


def same_rows(one: DataFrame, other: DataFrame) -> bool:
    """Whether two tables hold the same rows, repeats included, by number and sum of 64-bit row hashes."""

    def total(df: DataFrame):
        high, low = ch.hash_halves("_row")
        rows = df.select(xxhash_row(df, one.columns).alias("_row"))
        return rows.agg(F.count("*"), F.sum(high), F.sum(low)).first()

    return total(one) == total(other)


def op_counts(diff: DataFrame) -> DataFrame:
    """One row with ``n_insert``, ``n_update`` and ``n_delete``."""
    return diff.agg(*[F.count_if(F.col("op") == op).alias(f"n_{op}") for op in OPS])
