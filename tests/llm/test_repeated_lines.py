"""Shared lines against brute force over small made-up texts."""

import hashlib
import os
import random
import re

import pytest

from parity.llm.repeated_lines import deduplicated_lines, remove_repeated_lines


def expected(docs, length, documents):
    """For each (id, text): lines, lines dropped and what stays."""
    def key(line):
        return re.sub(r"^[\x20\x09-\x0d]+|[\x20\x09-\x0d]+$", "", line).translate({c: c + 32 for c in range(65, 91)})

    rank = [float("inf") if i is None else i for i, _ in docs]
    holders = {}
    for n, (_, text) in enumerate(docs):
        for k in {key(line) for line in (text or "").split("\n")}:
            holders.setdefault(k, []).append(n)
    out = []
    for n, (i, text) in enumerate(docs):
        lines = (text or "").split("\n")
        stay = [x for x in lines if len(key(x)) < length or len(holders[key(x)]) < documents
                or rank[n] == max(rank[h] for h in holders[key(x)])]
        out.append((str(i), len(lines), len(lines) - len(stay), "\n".join(stay)))
    return sorted(out)


@pytest.fixture(scope="module")
def docs():
    """Texts with shared lines, among them odd ones: null, empty, repeated rows and ids, one very long text."""
    rng = random.Random(4)
    pool = ["All rights reserved, É 2024 ", "\tall rights reserved, É 2024", "ALL RIGHTS RESERVED, é 2024", "x" * 20, "X" * 20 + "\r", "é" * 19, "é" * 20, "",
            " ", "short", "\x0b read on \x0c", *(f"passage number {i} of the pool" for i in range(30))]
    docs = [(i, "\n".join(rng.choices(pool, k=rng.randint(0, 9)) + [f"a line of document {i} alone"] * rng.randint(0, 2))) for i in range(90)]
    docs += [(90, None), (91, ""), (92, "\n"), (5, docs[5][1]), (5, docs[7][1]), (None, docs[8][1]), (None, "x" * 20), (-4, "\n".join(pool * 2000))]
    rng.shuffle(docs)
    return docs


@pytest.mark.parametrize("length, documents, batches", [(20, 3, 4), (1, 2, 7), (20, 40, 1)])
def test_matches_brute_force(spark, docs, length, documents, batches):
    frame = spark.createDataFrame([(i, x, "clash", None, "clash", 1) for i, x in docs], "doc_id long, text string, row string, rank string, spans string, batch int")
    got = remove_repeated_lines(frame.repartition(5), length, documents, batches).collect()
    assert sorted((str(r.doc_id), r.n_lines, r.n_dropped, r.text) for r in got) == expected(docs, length, documents)


def test_no_rows(spark, docs):
    assert remove_repeated_lines(spark.createDataFrame([], "doc_id long, text string")).count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_digests_of_whole_tables(spark, folder):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    docs = [tuple(r) for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()]
    want = [(i, n, gone, hashlib.sha256(text.encode()).hexdigest()) for i, n, gone, text in expected(docs, 20, 3)]
    assert sorted((str(r.doc_id), r.n_lines, r.n_dropped, r.kept_sha256) for r in deduplicated_lines(spark, folder).collect()) == sorted(want)
