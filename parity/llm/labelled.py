"""Bounded samples of labelled texts for models that are trained in one place."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parity.llm import text as t


def sample(docs: DataFrame, labels: DataFrame, label: str, rows: int) -> pa.RecordBatch:
    """``text, label`` of about ``rows`` labelled documents, half of each label if there are enough.

    Which rows are taken depends on their ids alone, so that every run learns from the same ones.
    """
    labels = labels.select("doc_id", labels[label].cast("int").alias("label")).where("doc_id is not null and label in (0, 1)")
    counts = {r.label: r.n for r in labels.groupBy("label").agg(F.count("*").alias("n")).collect()}
    rare = min(counts.values(), default=0)
    wanted = {k: rows // 2 if n > rare else min(n, rows // 2) for k, n in counts.items()}
    share = F.element_at(F.create_map(*(F.lit(v) for k, n in counts.items() for v in (k, min(1.0, wanted[k] / n)))), F.col("label")) if counts else F.lit(0.0)
    chosen = labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share * 1_000_000)
    table = t.texts(docs).join(F.broadcast(chosen), "doc_id").select("doc_id", "text", "label").toArrow()
    table = table.sort_by([("doc_id", "ascending"), ("text", "ascending"), ("label", "ascending")]).combine_chunks()
    return table.select(["text", "label"]).to_batches()[0] if len(table) else pa.RecordBatch.from_pydict({"text": pa.array([], pa.string()), "label": pa.array([], pa.int32())})
