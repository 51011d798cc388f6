"""The cheapest repair against trying every edit, over made-up turns."""

import itertools
import random
import re
from functools import lru_cache

import pytest

from parity.llm import conversation_repair as repair

LEGAL = re.compile(r"(s?(ua)+)?")


def every_repair(turns):
    """Cost and letters of all repairs of ``(role, fault)`` turns with at most two inserted turns in a row."""
    def edits(role, fault):
        extra = 5 if fault == repair.CUT else 0
        yield 2, "D", ""
        if fault not in (repair.BLANK, repair.DUPLICATE):
            yield extra, "K", role
            for other in "ua":
                yield 1 + extra, "R", other

    inserts = [(5 * n, "I" * n, "".join(roles)) for n in range(3) for roles in itertools.product("ua", repeat=n)]
    steps = [inserts]
    for role, fault in turns:
        steps += [list(edits(role, fault)), inserts]
    for chosen in itertools.product(*steps):
        if LEGAL.fullmatch("".join(roles for _, _, roles in chosen)):
            yield sum(cost for cost, _, _ in chosen), "".join(letters for _, letters, _ in chosen)


def codes(turns):
    return bytes(4 * fault + repair.INITIALS.get(role, repair.START) for role, fault in turns)


@pytest.mark.parametrize("block", [1, 512])
def test_all_short_conversations(monkeypatch, block):
    monkeypatch.setattr(repair, "BLOCK_TURNS", block)
    assert repair.cheapest_edits(b"") == (0, "")
    for n in (1, 2):
        for turns in itertools.product(itertools.product("suax", range(4)), repeat=n):
            assert repair.cheapest_edits(codes(turns)) == min(every_repair(turns)), turns
    rng = random.Random(2)
    for _ in range(10):
        turns = [(rng.choice("suuaax"), rng.choice([0, 0, 0, 1, 3])) for _ in range(3)]
        assert repair.cheapest_edits(codes(turns)) == min(every_repair(turns)), turns


def plain_repair(turns):
    """The same without inserted turns, for conversations of some length: pairs of cost and letters for each end."""
    best = {"": (0, "")}
    for role, fault in turns:
        found = {}
        for end, (cost, letters) in best.items():
            options = [(2, "D", end)]
            if fault not in (repair.BLANK, repair.DUPLICATE):
                after = {"": "su", "s": "u", "u": "a", "a": "u"}[end]
                extra = 5 if fault == repair.CUT else 0
                options += [(extra, "K", role)] * (role in after) + [(1 + extra, "R", other) for other in "ua" if other in after]
            for more, letter, to in options:
                found[to] = min(found.get(to, (10**9, "")), (cost + more, letters + letter))
        best = found
    return min(best[end] for end in ("", "a") if end in best)


@pytest.mark.parametrize("block", [3, 64, 512])
def test_long_conversations(monkeypatch, block):
    monkeypatch.setattr(repair, "BLOCK_TURNS", block)
    rng = random.Random(3)
    for n in [5, 9, 30, 200, 700]:
        for alphabet in ("u", "ua", "suax", "uuua"):
            turns = [(rng.choice(alphabet), rng.choice([0, 0, 0, 0, 1, 2, 3])) for _ in range(n)]
            assert repair.cheapest_edits(codes(turns)) == plain_repair(turns)


def expected(rows):
    """Of (turn, role, text) rows of one conversation without equal turns of different content."""
    rows = sorted(((turn, " " if role is None else role, " " if text is None else text) for turn, role, text in rows), key=lambda r: (r[0] is not None, r[0] or 0))
    seen, turns, counts = set(), [], [0, 0, 0, 0]
    for _, role, text in rows:
        body = text.strip(" \t\n\x0b\f\r")
        fault = repair.BLANK if not body else repair.DUPLICATE if (role, text) in seen else 0 if body[-1] in ".!?" else repair.CUT
        seen.add((role, text))
        turns.append((role[:1], fault))
        counts[fault] += 1
    numbers = {turn for turn, _, _ in rows if turn is not None}
    illegal = sum(a[0] + b[0] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:]))
    cost, audit = plain_repair(turns)
    kept, roles = [], lru_cache(None)(lambda end: {"": "user", "s": "user", "u": "assistant", "a": "user"}[end])
    end = ""
    for letter, (_, role, text) in zip(audit, rows):
        if letter != "D":
            role = role if letter == "K" else roles(end)
            end = role[0]
            kept.append((role, text))
    return (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0, *counts[1:], illegal, cost, audit), kept


def test_conversations(spark):
    rng = random.Random(5)
    made_up = ["Well.", "Well.", "And then", "Why? ", "", " \n", None, "Sí!", "no end… \t"]  # turns invented for this test
    rows = [(conv, turn, rng.choice(["user", "assistant", "assistant", "system", "tool", None]), rng.choice(made_up) if rng.random() < 0.4 else f"{conv} {turn}.")
            for conv in [*range(60), None] for turn in rng.sample(range(20), rng.randint(1, 9))]
    rows += [(99, turn, rng.choice(["user", "assistant"]), f"{turn} said.") for turn in range(3000)] + [(98, None, "user", "Hello."), (98, None, "user", "Hello."), (97, 4, "user", "x" * 200_000 + ".")]
    frame = spark.createDataFrame([(*r, "clash", 7) for r in rows], "conv_id long, turn long, role string, text string, audit string, mark int").repartition(4)
    repairs = repair.find_repairs(frame)
    found = {r.conv_id: tuple(r)[1:] for r in repairs.collect()}
    turns, texts = {}, {}
    for r in repair.repaired_turns(frame, repairs).collect():
        turns.setdefault(r.conv_id, []).append((r.turn, r.role, r.text))
    for conv_id in {r[0] for r in rows}:
        summary, kept = expected([r[1:] for r in rows if r[0] == conv_id])
        assert found[conv_id] == summary
        assert [t[1:] for t in sorted(turns.get(conv_id, []))] == kept
    assert len(found) == 64


def test_no_rows(spark):
    none = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert repair.find_repairs(none).count() == 0
    assert repair.repaired_digests(none, repair.find_repairs(none)).count() == 0
