"""Text statistics against direct counts, and rules learnt from made-up labels."""

import random
import re

import numpy as np

from parity.llm import quality_rules as q
from parity.llm import text as t


def counts(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    again = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), sum(text.count(c) for c in q.SYMBOLS), len(lines) - len(set(lines)), len(again))


def test_statistics_and_verdicts(spark):
    rng = random.Random(9)
    texts = [None, "", " \n\t", "a b a b a b a b", "x\nx\n \nx\r\n", "é\x0bß|\x85 \x1cq", "to be or not to be or " * 30]
    texts += ["".join(rng.choices(["a", "b", "c$", " ", " ", "\n", "É"], k=rng.randint(1, 120))) for _ in range(60)]
    docs = spark.createDataFrame([(i if i else None, x, "clash") for i, x in enumerate(texts)], "doc_id long, text string, kept string")
    rule = (q.Condition("symbols_per_word", True, 0.2), q.Condition("words", True, 60.0))
    got = q.judge(docs, [rule]).collect()
    assert len(got) == len(texts)
    for r in got:
        want = counts(r.doc.text)
        assert tuple(r[name] for name in q.STATISTICS) == want, r
        assert r.base_failed == (want[0] < 50 or 100 * want[4] > 50 * want[0])
        assert r.kept == (not r.base_failed and not (want[2] / max(want[0], 1) > 0.2 and want[0] > 60))
    assert q.judge(docs.where("false"), []).count() == 0


def test_learns_what_sets_low_quality_apart():
    rng = np.random.default_rng(1)
    values = {"symbols_per_word": rng.random(3000), "capital_share": rng.random(3000), "words": rng.random(3000) * 900}
    bad = (values["symbols_per_word"] > 0.9) | ((values["capital_share"] > 0.8) & (values["words"] < 300))
    rules = q.learn(values, bad)
    found = np.logical_or.reduce([q._covers(rule, values, 3000) for rule in rules])
    assert (found == bad).mean() > 0.98
    assert q.learn(values, np.zeros(3000, bool)) == []


def test_agrees_with_labels(spark, sf001):
    docs, labels = t.load(spark, sf001, "documents"), t.load(spark, sf001, "labels")
    rules = q.learn_rules(docs, labels)
    assert rules
    rows = q.judge(docs.join(labels.where("doc_id is not null"), "doc_id"), rules).selectExpr("doc.quality", "dropped_by is null as good").collect()
    assert sum(r.quality == r.good for r in rows) / len(rows) > 0.95
    assert q.learn_rules(docs, labels.where("false")) == []
