import random

import pytest

from parity.operators import summaries
from parity.operators.diff import Comparison
from parity.operators.summaries import differing_nodes, rows_of_both, sketch_diff, tree_diff
from parity.plans import ledger
from tests.helpers import frame, ops
from tests.oracle import assert_same, duck


def pair(spark, changed, n=2000):
    """A source, and a target with every kind of change: missing, extra, changed, repeated and conflicting rows."""
    rng = random.Random(changed)
    src = [(None if k == n else k, rng.choice("ab"), str(k)) for k in range(n + 1)]
    tgt = list(src)
    for i in rng.sample(range(n), changed):
        tgt[i] = rng.choice([None, (i, "other", str(i)), (i, None, str(i)), (-1 - i, "a", "b")])
    tgt = [r for r in tgt if r] + src[5:8] + [(9, "again", "x"), (9, "and again", "x")] * (changed > 0)
    return Comparison(frame(spark, src, parts=3), frame(spark, tgt, parts=4), ["k"])


@pytest.mark.parametrize("changed", [0, 3, 1500])
def test_summaries_find_the_keys_of_the_row_diff(spark, changed):
    cmp = pair(spark, changed)
    want = {tuple(r) for r in cmp.diff.collect()}
    assert {tuple(r) for r in tree_diff(cmp).collect()} == want
    assert {tuple(r) for r in sketch_diff(cmp).collect()} == want


@pytest.mark.parametrize("rounds", [1, 4])
def test_small_tables_are_split_until_they_are_solved(spark, monkeypatch, rounds):
    """Tables far too small for their differences; after the last round the keys left are compared as they are."""
    monkeypatch.setattr(summaries, "CELLS", 2)
    monkeypatch.setattr(summaries, "NODES_PER_TABLE", 100)
    monkeypatch.setattr(summaries, "ROUNDS", rounds)
    cmp = pair(spark, 300)
    assert ops(sketch_diff(cmp)) == ops(cmp.diff)


def test_keys_of_equal_nodes_are_not_shuffled(spark, monkeypatch):
    monkeypatch.setattr(summaries, "NODE_BITS", 6)  # several levels
    rows = rows_of_both(pair(spark, 3))
    nodes, bits, n_open = differing_nodes(rows)
    assert bits > 6 and n_open <= 9
    assert summaries._inside(rows, nodes, bits).count() < 0.05 * rows.count()


def test_no_rows(spark):
    none = frame(spark, []).where("false")
    assert tree_diff(Comparison(none, none, ["k"])).count() == sketch_diff(Comparison(none, none, ["k"])).count() == 0


@pytest.mark.parametrize("job", [ledger.ledger_tree_diff, ledger.ledger_sketch_diff])
def test_ledger(spark, sf001, job):
    assert_same(job(spark, sf001), duck(sf001), ledger.LEDGER_DIFF_SQL)
