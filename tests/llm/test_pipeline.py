"""The stages one after the other, over made-up and over ordinary documents."""

import corpus_pipeline
from parity.llm import text as t


def test_run(spark, sf001):
    ids = corpus_pipeline.run(spark, sf001)
    docs = t.load(spark, sf001, "documents")
    assert 0.6 * docs.count() < ids.count() < docs.count()
    assert ids.columns == ["doc_id", "ids"]


def test_columns_stay(spark, sf0001):
    docs = t.load(spark, sf0001, "documents").selectExpr("*", "'x' AS row", "1 AS spans", "lang AS kept")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        out = stage(spark, docs, sf0001)
        assert out.columns == docs.columns
        assert stage(spark, docs.where("false"), sf0001).count() == 0
        docs = out
