"""Finding the keys that differ from small summaries of both tables.

Where replicas drift little, nearly all keys are equal, yet a plain comparison shuffles every one of them. Here each
task sums its rows first, source rows counting up and target rows down, so that equal rows cancel out. Only sums move.

:func:`tree_diff` sums rows by the leading bits of their key's hash. Only nodes whose sums are not zero can hold a
difference; they are split further while that helps, and at last the keys of the nodes left are compared.

:func:`sketch_diff` goes on from those nodes with invertible Bloom lookup tables. Each row is added to three
cells of its part's table; a cell left with one row gives that row away, which is then taken out of its other
cells, and so on until the table is empty and every row without a partner is known. Where a table does not
empty, its part is split and the tables made larger. This suits tables far apart: what moves follows the number of differences alone.

Both need one distinct row for each key of the source. (Keys with the same several rows on both sides would cancel out,
where the plain comparison reports an update.) Exact repeats in the target are found, compared and
come out as equal. NULL key parts are equal to each other.
"""

from __future__ import annotations

from zlib import crc32

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parity.functions.fingerprint import xxhash_row
from parity.operators.chunks import hash_halves
from parity.operators.diff import Comparison, classify, side_aggregates
from parity.session import materialize

#: Nodes of one pass: a task sends at most 2**NODE_BITS sums, and as many differing nodes are broadcast.
NODE_BITS = 20
#: Nodes are split until they hold about this many rows, or until most of them differ.
ROWS_PER_NODE = 8
#: Cells of each of a table's three parts at first, and differing nodes that share a table.
CELLS, NODES_PER_TABLE = 32, 16
#: Tables are split and doubled so often; keys of what is still unsolved are compared as they are.
ROUNDS = 5


def _node(bits: int) -> Column:
    return F.shiftrightunsigned("_path", 64 - bits) if bits else F.lit(0).cast("long")


def _summed(value: Column) -> Column:
    return F.sum(F.when(F.col("_is_src"), value).otherwise(-value))


def _inside(rows: DataFrame, nodes: DataFrame | None, bits: int) -> DataFrame:
    """The rows of ``nodes``; at most ``2**NODE_BITS`` numbers are broadcast."""
    return rows if nodes is None else rows.withColumn("_node", _node(bits)).join(F.broadcast(nodes), "_node", "left_semi").drop("_node")


def rows_of_both(cmp: Comparison) -> DataFrame:
    """Fingerprints of both sides with ``_path``, the hash of the key."""
    rows = cmp.both_sides()
    return rows.withColumn("_path", xxhash_row(rows, cmp.keys))


def differing_nodes(rows: DataFrame) -> tuple[DataFrame, int, int]:
    """``_node`` of the nodes whose rows do not cancel out, the leading bits that number them, and how many there are."""
    high, low = hash_halves("full_hash")
    nodes, bits, n_open, wanted = None, 0, 1, (rows.count() // ROWS_PER_NODE).bit_length()
    while True:
        deeper = min(wanted, bits + NODE_BITS - (n_open - 1).bit_length())
        sums = _inside(rows, nodes, bits).groupBy(_node(deeper).alias("_node")).agg(
            _summed(F.lit(1)).alias("rows"), _summed(high).alias("high"), _summed(low).alias("low"))
        nodes = materialize(sums.where("rows != 0 or high != 0 or low != 0").select("_node"))
        before, bits, n_open = n_open << deeper - bits, deeper, nodes.count()
        if bits == wanted or not n_open or 2 * n_open > before:
            return nodes, bits, n_open


def compare(rows: DataFrame, cmp: Comparison) -> DataFrame:
    return classify(rows.groupBy(*cmp.keys).agg(*side_aggregates(F.col("_is_src"), False)), cmp.keys)


def tree_diff(cmp: Comparison) -> DataFrame:
    """``(keys…, op, row_hash)`` as :attr:`Comparison.diff`; keys of equal nodes are never shuffled."""
    rows = rows_of_both(cmp)
    nodes, bits, _ = differing_nodes(rows)
    return compare(_inside(rows, nodes, bits), cmp)


def places(row: int, cells: int) -> list[int]:
    """The cells of a row hash: 16 bits of it for each of the three parts."""
    return [part * cells + (row >> 16 * part & 0xFFFF) % cells for part in range(3)]


def solve(table: dict[int, list[int]], cells: int) -> list[int] | None:
    """Key hashes of the rows that did not cancel out, or None when the table does not empty.

    A cell holds sums over its rows: their number, the halves of row hash and key hash, and a check value.
    """
    found, waiting = [], list(table)
    while waiting:
        place = waiting.pop()
        n, *sums = table[place]
        if not n or any(value % n for value in sums):
            continue
        row_high, row_low, key_high, key_low, check = (value // n for value in sums)
        row = (row_high << 32 | row_low) & (1 << 64) - 1
        own = places(row, cells)
        signed = row - (row >> 63 << 64)
        if check != crc32(str(signed).encode()) or place not in own or any(p not in table for p in own):
            continue
        found.append(key_high << 32 | key_low)
        taken = table[place][:]
        for p in own:
            table[p] = [a - b for a, b in zip(table[p], taken)]
        waiting += own
    return None if any(any(cell) for cell in table.values()) else found


_SOLVED = pa.schema([("_part", pa.int64()), ("_path", pa.int64())])
_SUMS = ["n", "row_high", "row_low", "key_high", "key_low", "check"]


def differing_keys(rows: DataFrame, bits: int, cells: int) -> DataFrame:
    """``_part, _path``: hashes of keys with a row that the other side lacks; NULL for a part whose table does not empty."""
    (row_high, row_low), (key_high, key_low) = hash_halves("full_hash"), hash_halves("_path")
    place = [F.shiftrightunsigned("full_hash", 16 * part).bitwiseAND(F.lit(0xFFFF)) % cells + part * cells for part in range(3)]
    check = F.crc32(F.col("full_hash").cast("string").cast("binary"))
    values = dict(zip(_SUMS, (F.lit(1), row_high, row_low, key_high, key_low, check)))
    summed = rows.select("_is_src", _node(bits).alias("_part"), *[v.alias(name) for name, v in values.items()], F.explode(F.array(*place)).alias("_cell")).groupBy(
        "_part", "_cell").agg(*[_summed(F.col(name)).alias(name) for name in _SUMS])

    def solved(table: pa.Table) -> pa.Table:
        columns = [table.column(name).to_pylist() for name in ("_cell", *_SUMS)]
        found = solve({place: sums for place, *sums in zip(*columns)}, cells)
        found = [None] if found is None else found
        return pa.table([pa.array([table.column("_part")[0].as_py()] * len(found), pa.int64()), pa.array(found, pa.int64())], schema=_SOLVED)

    return summed.groupBy("_part").applyInArrow(solved, "_part long, _path long")


def sketch_diff(cmp: Comparison) -> DataFrame:
    """``(keys…, op, row_hash)`` as :attr:`Comparison.diff`; only cells and the keys that differ are shuffled."""
    rows = rows_of_both(cmp)
    nodes, bits, n_open = differing_nodes(rows)
    rest, part_bits, cells, known = _inside(rows, nodes, bits), min(NODE_BITS, (n_open // NODES_PER_TABLE).bit_length()), CELLS, []
    for _ in range(ROUNDS):
        found = materialize(differing_keys(rest, part_bits, cells))
        known.append(found.where("_path is not null").select("_path"))
        unsolved = found.where("_path is null").select(F.col("_part").alias("_node"))
        if unsolved.isEmpty():
            break
        rest, part_bits, cells = _inside(rest, unsolved, part_bits), min(NODE_BITS, part_bits + 2), 2 * cells
    else:
        known.append(rest.select("_path"))
    paths = known[0]
    for more in known[1:]:
        paths = paths.unionByName(more)
    return compare(rows.join(paths.distinct(), "_path", "left_semi"), cmp)
