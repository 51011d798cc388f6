"""Repeated passages against brute force over small made-up texts."""

import random

import pytest

from parity.llm.repeated_windows import remove_repeated_windows
from parity.llm.suffixes import remove_repeated_strings, suffix_order

SCHEMA = "doc_id long, text string, row string, rank string, spans string"


@pytest.fixture(scope="module")
def docs():
    """Texts that share passages, among them odd ones: null, empty, periodic, repeated rows and ids."""
    rng = random.Random(3)
    words = [a + b for a in "abcdéf" for b in ("x", "yy", "z z", "")]
    passages = [" ".join(rng.choices(words, k=rng.randint(10, 40))) for _ in range(12)]
    texts = []
    for i in range(60):
        parts = [rng.choice([" ".join(rng.choices(words, k=rng.randint(1, 30))), rng.choice(passages)]) for _ in range(rng.randint(0, 5))]
        texts.append((i, rng.choice([" ", "\n", "\t "]).join(parts)))
    texts += [(60, None), (61, ""), (62, "ab " * 80), (63, "ab " * 50), (64, texts[5][1]), (5, texts[5][1]), (5, texts[9][1]), (None, texts[7][1]),
              (None, "of no document " * 9), (65, "x" * 50), (66, "x" * 49), (67, "yx" + "x" * 60)]
    rng.shuffle(texts)
    return texts


def removed(sequences, length):
    """For each (id, sequence): which items a window of a smaller id covers."""
    rank = [float("inf") if i is None else i for i, _ in sequences]
    first = {}
    for r, (_, s) in zip(rank, sequences):
        for k in range(len(s) - length + 1):
            first[s[k:k + length]] = min(r, first.get(s[k:k + length], r))
    out = []
    for r, (_, s) in zip(rank, sequences):
        gone = [False] * len(s)
        for k in range(len(s) - length + 1):
            if first[s[k:k + length]] < r:
                gone[k:k + length] = [True] * length
        out.append(gone)
    return out


def frame(spark, docs):
    return spark.createDataFrame([(i, x, "clash", None, "clash") for i, x in docs], SCHEMA).repartition(5)


@pytest.mark.parametrize("length", [3, 13])
def test_repeated_windows(spark, docs, length):
    words = [(i, tuple((x or "").encode().split())) for i, x in docs]
    want = sorted((str(i), len(w), sum(gone), b" ".join(x for x, g in zip(w, gone) if not g).decode())
                  for (i, w), gone in zip(words, removed(words, length)))
    got = remove_repeated_windows(frame(spark, docs), length).collect()
    assert sorted((str(r.doc_id), r.n_words, r.n_removed, r.text) for r in got) == want
    assert all(r.n_removed == sum(s.end - s.start for s in r.removed) for r in got)


@pytest.mark.parametrize("length", [24, 50])
def test_repeated_strings(spark, docs, length):
    data = [(i, (x or "").encode()) for i, x in docs]
    want = sorted((str(i), len(x), sum(a and not b for a, b in zip(gone, [False, *gone])), bytes(b for b, g in zip(x, gone) if not g))
                  for (i, x), gone in zip(data, removed(data, length)))
    got = remove_repeated_strings(frame(spark, docs), length).collect()
    assert sorted((str(r.doc_id), r.n_bytes, len(r.removed), bytes(r.kept)) for r in got) == want


def test_no_rows(spark, docs):
    none = frame(spark, docs).where("false")
    assert remove_repeated_windows(none).count() == 0
    assert remove_repeated_strings(none).count() == 0


def test_suffix_order_matches_sorting():
    import numpy as np

    rng = np.random.default_rng(5)
    sizes = rng.integers(0, 12, 40)
    symbols = rng.integers(1, 4, (40, 12)).astype(np.uint8)
    strings = [bytes(s[:k]) for s, k in zip(symbols, sizes)]
    owner, offset, common = suffix_order(symbols, sizes, 100)
    got = [strings[i][k:] for i, k in zip(owner, offset)]
    assert got == sorted(s[k:] for s in strings for k in range(len(s) + 1))
    for a, b, n in zip(got, got[1:], common[1:]):
        shared = next((k for k, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
        assert n == shared


def test_regular_long_words_have_different_hashes():
    import numpy as np

    from parity.llm.text import span_hashes

    for bits in range(6, 13):  # each word's letters tell whether the number of ones in their place is odd
        odd = np.array([i.bit_count() & 1 for i in range(1 << bits)], np.uint8)
        data = np.concatenate([97 + odd, 98 - odd, 97 + odd])
        one, other, again = span_hashes(data, np.arange(3) << bits, np.arange(1, 4) << bits)
        assert one == again != other
