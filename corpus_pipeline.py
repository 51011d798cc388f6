"""Turns a folder of raw documents into token ids for training a language model.

Every stage takes the documents that the one before it kept and is written down before the next
begins, so a run that loses machines repeats one stage at most. All but the last give
documents with their columns unchanged:

1. quality rules drop documents of low quality;
2. of near copies one document stays;
3. documents that hold a benchmark item go;
4. personal data in texts is replaced by its kind;
5. texts become token ids.

A folder holds ``documents``, ``labels`` and ``benchmark`` as Parquet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from parity.llm import decontaminate, near_copies, private_data, quality_rules, word_bpe
from parity.llm.text import load
from parity.session import run_folder


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return quality_rules.keep_good(docs, load(spark, folder, "labels"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return near_copies.drop_near_copies(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return decontaminate.drop_contaminated(docs, load(spark, folder, "benchmark"))


def mask_private_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return private_data.mask(docs)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return word_bpe.encode(docs)


STAGES = [
    ("quality rules", keep_good),
    ("near copies", drop_near_copies),
    ("benchmark items", drop_contaminated),
    ("personal data", mask_private_data),
    ("token ids", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """``doc_id, ids`` of the documents that all stages keep."""
    out, docs = run_folder(spark, "corpus"), load(spark, folder, "documents")
    for number, (_, stage) in enumerate(STAGES, 1):
        stage(spark, docs, folder).write.parquet(f"{out}/{number}")
        docs = spark.read.parquet(f"{out}/{number}")
    return docs
