"""Ranks against plain scoring of every document for every item, over small made-up texts and whole tables."""

import math
import os
import random
import re
from collections import Counter

import pytest

from parity.llm import lexical_search
from parity.llm.lexical_search import benchmark_search, rank_documents


def terms(text):
    lower = (text or "").translate({c: c + 32 for c in range(65, 91)})
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lower)


def expected(docs, items, top):
    bags = [(2**63 - 1 if i is None else i, Counter(terms(text))) for i, text in docs]
    n_docs, length = sum(1 for _, bag in bags if bag), sum(bag.total() for _, bag in bags)
    df = Counter(term for _, bag in bags for term in bag)
    out = []
    for item_id, text in items:
        wanted, scores = Counter(terms(text)), []
        for i, bag in bags:
            if bag:
                m = 100 - 75 + 75 * bag.total() * n_docs // length
                score = sum(k * math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[w] + 1))) * (10**9 * bag[w] // (1000 * bag[w] + 8 * m))
                            for w, k in wanted.items() if w in bag)
                if score > 0:
                    scores.append((-score, i))
        out += [(str(item_id), place, str(None if i == 2**63 - 1 else i), -score) for place, (score, i) in enumerate(sorted(scores)[:top], 1)]
    return sorted(out)


def found(df):
    return sorted((str(r.item_id), r["rank"], str(r.doc_id), r.score) for r in df.collect())


@pytest.mark.parametrize("block_bytes", [1 << 19, 200])
def test_matches_plain_scoring(spark, monkeypatch, block_bytes):
    monkeypatch.setattr(lexical_search, "BLOCK_BYTES", block_bytes)
    monkeypatch.setattr(lexical_search, "CELLS", 100)
    rng = random.Random(6)
    words = ["Alpha", "alpha", "béta", "BÉTA", "gamma7", "7", "ÿ", "x_y", "tail-end", *(f"w{i}" for i in range(25))]
    docs = [(i, " ".join(rng.choices(words, k=rng.randint(0, 25)))) for i in range(120)]
    docs += [(i, docs[3][1]) for i in range(200, 240)] + [(300, None), (301, ""), (302, "!?"), (3, docs[3][1]), (None, docs[3][1]), (303, "alpha " * 30_000), (-1, docs[9][1])]
    rng.shuffle(docs)
    items = [(i, " ".join(rng.choices(words, k=rng.randint(1, 12)))) for i in range(12)] + [(12, None), (13, "..."), (14, "unknown"), (None, "alpha 7 7"), (1, "w1 w2")]
    docs_frame = spark.createDataFrame([(i, x, "clash", None, 1) for i, x in docs], "doc_id long, text string, rank string, bag string, m int").repartition(5)
    items_frame = spark.createDataFrame([(i, x, 1) for i, x in items], "item_id long, text string, doc_id int")
    assert found(rank_documents(docs_frame, items_frame, 10)) == expected(docs, items, 10)


def test_no_rows(spark):
    docs, items = spark.createDataFrame([(1, "a word")], "doc_id long, text string"), spark.createDataFrame([(1, "a word")], "item_id long, text string")
    assert rank_documents(docs.where("false"), items).count() == 0
    assert rank_documents(docs, items.where("false")).count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_whole_tables(spark, folder):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    docs, items = ([tuple(r) for r in spark.read.parquet(f"{folder}/{name}.parquet").select(key, "text").collect()]
                   for name, key in (("documents", "doc_id"), ("benchmark", "item_id")))
    assert found(benchmark_search(spark, folder)) == expected(docs, items, 10)
