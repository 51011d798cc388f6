"""Mends the order of roles in conversations with the cheapest edits.

A repaired conversation is empty, or an optional system turn followed by pairs of a user turn and an assistant turn. Turns
are taken by ``turn``, nulls first; equal turns by role, then by a hash of the text. The first of these faults counts for each:

* ``blank``: no character outside white space (0x20, 0x09 to 0x0D);
* ``duplicate``: role and text stand in an earlier turn;
* ``truncated``: the last such character is no ``.``, ``!`` or ``?``.

Edits are letters: **K**eep a turn (free), **R** gives it the role that fits (1), **D**elete it (2; the only choice for blank and
duplicate turns), **I**nsert an empty turn of the role that fits (5). A truncated turn that stays costs 5 more. Of equally cheap
repairs the one whose letters come first in ASCII order is taken.

Both wishes are one: a repair is an integer whose high digits are its cost, and whose low digits are its letters, each at its
place, with zeros after the last. The least integer over the graph of turns and roles is the repair.

Defined results: a null role or text counts as one space, so such a text is blank; a null ``conv_id`` is one conversation; repeated rows are
duplicates; a role counts by its first letter; other columns are ignored. A conversation may be of any length: its turns are
sorted by Spark and pass through a task one by one, which holds a few bytes for each.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from parity.llm import text as t

KEEP, REROLE, DELETE, INSERT, TRUNCATED = 0, 1, 2, 5, 5
LETTERS = "\0DIKR"
D, I, K, R = range(1, 5)
DIGIT_BITS = 3
#: Turns whose letters one integer holds. Longer conversations pass the order of what follows on as one more digit.
BLOCK_TURNS = 512
#: What a repaired part ends with, and the role that each may be followed by.
START, SYSTEM, USER, ASSISTANT = range(4)
NEXT = (USER, USER, ASSISTANT, USER)
ROLES = {USER: "user", ASSISTANT: "assistant"}
INITIALS = {"s": SYSTEM, "u": USER, "a": ASSISTANT}
FOLLOWS = {START: (SYSTEM, USER), SYSTEM: (USER,), USER: (ASSISTANT,), ASSISTANT: (USER,)}
BLANK, DUPLICATE, CUT = 1, 2, 3
WHITE = " \t\n\x0b\f\r"
_REPAIRS = pa.schema([(name, pa.int64()) for name in ("conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost")] + [("audit", pa.string())])
_TURNS = pa.schema([("conv_id", pa.int64()), ("turn", pa.int64()), ("role", pa.string()), ("text", pa.string())])
_DIGESTS = pa.schema([("conv_id", pa.int64()), ("repaired_sha256", pa.string())])


class Weights:
    """Integers for repairs of at most ``width`` letters."""

    def __init__(self, width: int):
        self.first = DIGIT_BITS * (width - 1)
        self.cost = DIGIT_BITS * width
        self.letters = (1 << self.cost) - 1

    def before(self, letter: int, cost: int, rest: int) -> int:
        """The repair ``rest`` with one more edit in front of it: its letters move on by one place."""
        return ((rest >> self.cost) + cost << self.cost) | letter << self.first | (rest & self.letters) >> DIGIT_BITS

    def read(self, weight: int) -> tuple[int, bytes]:
        """Cost and letters."""
        return weight >> self.cost, bytes((weight >> shift) & 7 for shift in range(self.first, -1, -DIGIT_BITS)).rstrip(b"\0")


def with_inserts(weights: Weights, values: list[int]) -> list[int]:
    """The least repairs when turns may be inserted first; more than two in a row end where they began."""
    once = [min(v, weights.before(I, INSERT, values[NEXT[end]])) for end, v in enumerate(values)]
    return [min(v, weights.before(I, INSERT, once[NEXT[end]])) for end, v in enumerate(values)]


def before_turn(weights: Weights, turn: int, values: list[int]) -> list[int]:
    """The least repairs from ``turn`` on, for each end before it, given those after it."""
    role, fault = turn & 3, turn >> 2
    deleted = [weights.before(D, DELETE, v) for v in values]
    if fault in (BLANK, DUPLICATE):
        return with_inserts(weights, deleted)
    extra, out = TRUNCATED if fault else 0, []
    for end, v in enumerate(deleted):
        v = min(v, weights.before(R, REROLE + extra, values[NEXT[end]]))
        if role in FOLLOWS[end]:
            v = min(v, weights.before(K, KEEP + extra, values[role]))
        out.append(v)
    return with_inserts(weights, out)


def cheapest_edits(turns: bytes) -> tuple[int, str]:
    """Cost and letters of the repair. ``turns`` has a byte for each turn: its role, and four times the number of its fault.

    No cheapest repair inserts a turn: deleting its partner instead costs 3 less at least, and deleting a
    system turn left alone another 2 at most. So letters stand at the places of their turns, and where a
    conversation is cut into blocks, the order of what may follow stands for it in one digit.
    """
    costs, ranks, blocks = [0, None, None, 0], [0, 0, 0, 0], []
    for stop in range(len(turns), 0, -BLOCK_TURNS):
        block = turns[max(0, stop - BLOCK_TURNS):stop]
        weights = Weights(len(block) + 4)
        never = (2 * INSERT + 1) * (len(turns) + 1)
        values = [(never if cost is None else cost) << weights.cost | rank << weights.first for cost, rank in zip(costs, ranks)]
        values = with_inserts(weights, values)
        for turn in reversed(block):
            values = before_turn(weights, turn, values)
        read = [weights.read(v) for v in values]
        order = sorted({letters for _, letters in read})
        costs, ranks = [cost for cost, _ in read], [1 + order.index(letters) for _, letters in read]
        blocks.append((len(block), order))
    audit, rank = bytearray(), ranks[START]
    for size, order in reversed(blocks):
        letters = order[rank - 1]
        audit += letters[:size]
        rank = letters[size] if len(letters) > size else 0
    return costs[START], "".join(LETTERS[letter] for letter in audit)


@lru_cache(1 << 16)
def short_edits(turns: bytes) -> tuple[int, str]:
    """Short conversations often have the same roles and faults."""
    return cheapest_edits(turns)


def repaired(audit: str, turns: Iterator[tuple[str, str]]) -> Iterator[tuple[str, str]]:
    """Role and text of the turns that the letters of ``audit`` make of ``turns``."""
    end = START
    for letter in audit:
        role, text = ("", "") if letter == "I" else next(turns)
        if letter != "D":
            end = INITIALS[role[0]] if letter == "K" else NEXT[end]
            yield role if letter == "K" else ROLES[end], text


def _turns(rows: DataFrame) -> DataFrame:
    role, text = (F.coalesce(rows[c], F.lit(" ")) for c in ("role", "text"))
    return rows.select(rows["conv_id"].cast("long").alias("conv_id"), rows["turn"].cast("long").alias("turn"), role.alias("role"), text.alias("text"), F.xxhash64(text).alias("high"),
                       F.xxhash64(F.lit(1), text).alias("low"))


def _sorted(rows: DataFrame, *first: str) -> DataFrame:
    """Each conversation's rows one after another in one task, in order."""
    return rows.repartition("conv_id").sortWithinPartitions(F.asc_nulls_first("conv_id"), *first, F.asc_nulls_first("turn"), "role", "high", "low")


def _conversations(batches: Iterator[pa.RecordBatch], *columns: str) -> Iterator[tuple[int | None, Iterator[tuple]]]:
    """Each conversation of a sorted partition with its rows, which must be taken before the next one is."""
    rows = ((key, rest) for batch in batches for key, *rest in zip(*(batch.column(c).to_pylist() for c in ("conv_id", *columns))))
    held = next(rows, None)

    def own(key):
        nonlocal held
        while held is not None and held[0] == key:
            row, held = held[1], next(rows, None)
            yield row

    while held is not None:
        yield held[0], own(held[0])


def _stream(rows: DataFrame, made, schema: pa.Schema, spark_schema: str) -> DataFrame:
    """Hands sorted rows to ``made``, and the tuples it yields to Spark, some thousands at a time."""

    def run(batches):
        found = made(batches)
        while held := list(islice(found, 4096)):
            yield t.rows(schema, *zip(*held))

    return rows.mapInArrow(run, spark_schema)


def find_repairs(conversations: DataFrame) -> DataFrame:
    """One row for each ``conv_id``: missing turn numbers, faults, role changes out of order, and the cost and letters of the repair."""
    turns = _turns(conversations)
    last = F.right(F.rtrim("text", F.lit(WHITE)), F.lit(1))
    earlier = F.row_number().over(Window.partitionBy("conv_id", "role", "high", "low").orderBy(F.asc_nulls_first("turn")))
    seen = turns.select("conv_id", "turn", "role", "high", "low", last.alias("last")).withColumn("again", earlier > 1)
    fault = F.when(F.col("last") == "", BLANK).when(F.col("again"), DUPLICATE).when(~F.col("last").isin(".", "!", "?"), CUT).otherwise(0)
    role = F.coalesce(*(F.when(F.startswith("role", F.lit(initial)), end) for initial, end in INITIALS.items()), F.lit(START))
    marked = seen.select("conv_id", "turn", "role", "high", "low", "again", (4 * fault + role).alias("mark"))

    def summed(batches):
        for conv_id, rows in _conversations(batches, "turn", "mark"):
            marks, faults, illegal, turns, latest = bytearray(), [0] * 4, 0, 0, None
            for turn, mark in rows:
                if marks:
                    illegal += not mark & 3 or marks[-1] & 3 == START or mark & 3 not in FOLLOWS[marks[-1] & 3]
                marks.append(mark)
                faults[mark >> 2] += 1
                if turn is not None and turn != latest:
                    first, latest, turns = turn if latest is None else first, turn, turns + 1
            cost, audit = (short_edits if len(marks) <= 32 else cheapest_edits)(bytes(marks))
            yield conv_id, latest - first + 1 - turns if turns else 0, *faults[1:], illegal, cost, audit

    return _stream(_sorted(marked).select("conv_id", "turn", "mark"), summed, _REPAIRS,
                   "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string")


def _repaired(conversations: DataFrame, repairs: DataFrame, made, schema: pa.Schema, spark_schema: str) -> DataFrame:
    """Calls ``made`` for each conversation of ``repairs`` with its id and the roles and texts after the repair."""
    turns = _turns(conversations).withColumn("audit", F.lit(None).cast("string"))
    heads = repairs.select("conv_id", "audit")  # one row ahead of each conversation's turns
    rows = _sorted(turns.unionByName(heads, allowMissingColumns=True).withColumn("turns", F.col("audit").isNull()), "turns")

    def applied(batches):
        for conv_id, found in _conversations(batches, "audit", "role", "text"):
            audit = next(found)[0]
            yield from made(conv_id, repaired(audit, ((role, text) for _, role, text in found)))

    return _stream(rows.select("conv_id", "audit", "role", "text"), applied, schema, spark_schema)


def repaired_turns(conversations: DataFrame, repairs: DataFrame) -> DataFrame:
    """``conv_id, turn, role, text`` of the repaired conversations, with turns numbered from 0."""

    def rows(conv_id, turns):
        return ((conv_id, at, role, text) for at, (role, text) in enumerate(turns))

    return _repaired(conversations, repairs, rows, _TURNS, "conv_id long, turn long, role string, text string")


def repaired_digests(conversations: DataFrame, repairs: DataFrame) -> DataFrame:
    """``conv_id, repaired_sha256``: of each repaired conversation's ``role:text``, joined by line feeds."""

    def digest(conv_id, turns):
        found = hashlib.sha256()
        for at, (role, text) in enumerate(turns):
            found.update(f"{chr(10) if at else ''}{role}:{text}".encode())
        yield conv_id, found.hexdigest()

    return _repaired(conversations, repairs, digest, _DIGESTS, "conv_id long, repaired_sha256 string")
