"""Encoding and decoding against the tokenizers library."""

import os
import random

import pytest
from tokenizers import Tokenizer

from parity.llm import text as t
from parity.llm import word_bpe


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], word_bpe.FILE))


def odd_texts():
    rng = random.Random(4)
    texts = ["", " \n", "It's they'LL DON'T", "a<|endoftext|>B <|startoftext|><|endoftext|", "\x1c\x1f a\x85b　c", "ΣΑΣ ΟΔΟΣ", "İstanbul ǅ ﬁ",
             "é café 가", "aaaaaaaaaaaaa " * 40, "x" * 5000, "\U0001f600‍\U0001f600 �", "١٢٣ ²½ 12345", "\x00\x01"]
    letters = "aAbBéÉßñçœ'\" .,!0189\n\t$%|#中日本ёЁקש̈́<>st"
    texts += ["".join(rng.choices(letters, k=rng.randint(1, 80))) for _ in range(400)]
    return texts


def test_same_as_library(spark, library, sf0001):
    texts = odd_texts() + [r.text for r in t.load(spark, sf0001, "documents").collect()]
    docs = spark.createDataFrame([*enumerate(texts), (None, None)], "doc_id long, text string").selectExpr("*", "'clash' AS ids").repartition(4)
    ids = word_bpe.encode(docs)
    got = {r.doc_id: r.ids for r in ids.collect()}
    assert got.pop(None) == []
    want = library.encode_batch(texts, add_special_tokens=False)
    assert {i: texts[i] for i in got if got[i] != want[i].ids} == {}
    assert {r.doc_id: r.text for r in word_bpe.decode(ids).where("doc_id is not null").collect()} == {
        i: library.decode(e.ids, skip_special_tokens=False) for i, e in enumerate(want)}
    assert word_bpe.encode(docs.where("false")).count() == 0
