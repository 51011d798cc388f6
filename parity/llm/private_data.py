"""Finds personal data by fixed forms, and by contexts that the corpus shows to announce it.

E-mail and network addresses, card and phone numbers have forms of their own. They and long random
strings are seeds: wherever a word and a mark such as ``token = "`` stand before a value, that
context and that value are linked. Spark then scores the graph in rounds: a context is as sure as the
values it stands before, a value as sure as its surest context. Contexts that stay sure find the values
that have no form of their own.

Defined results: a null text is empty; positions count characters from 0, end exclusive; repeated rows get
equal results; other columns are ignored, and kept by :func:`mask`.
"""

from __future__ import annotations

import re
import zlib

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parity.llm import text as t

KINDS = ("email", "ip", "card", "phone")
LEARNT = "context"
ROUNDS, LEAST_SURE, LEAST_VALUES = 3, 0.6, 5

_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")  # no later start in a run of digits can match where its first fails
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_ANNOUNCED = re.compile(r"""(?<![^\W\d_])([^\W\d_]{2,24})( ?[:=#] ?["']?)([^\s"'<>|]{6,}+)""")
_RANDOM = re.compile(r"(?=[^0-9]*[0-9])(?=[^A-Za-z]*[A-Za-z])(?:[0-9a-fA-F]{32,}|[A-Za-z0-9_-]{40,})")
_SPAN = "struct<kind:string,start:int,end:int>"
_FOUND = f"base array<{_SPAN}>, announced array<struct<context:string,value:long,seed:boolean,known:boolean,start:int,end:int>>"


def _emails(text: str) -> list[tuple[int, int]]:
    out, end, at = [], 0, text.find("@")
    while at >= 0:
        low = max(end, text.rfind("@", end, at) + 1)
        start = low + len(text[low:at].rstrip(_LOCAL))
        if start < at and (domain := _DOMAIN.match(text, at + 1)):
            end = domain.end()
            out.append((start, end))
        at = text.find("@", max(end, at + 1))
    return out


def _luhn(digits: str) -> bool:
    return sum(int(d) if i % 2 == 0 else sum(divmod(2 * int(d), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def _is_ip(text: str) -> bool:
    return all(len(part := p.lstrip("0")) <= 3 and int(part or 0) <= 255 for p in text.split("."))


def _is_card(text: str) -> bool:
    return len(text) <= 40 and 16 <= len(digits := text.replace(" ", "").replace("-", "")) <= 19 and _luhn(digits)


def _is_phone(text: str) -> bool:
    return 8 <= sum("0" <= c <= "9" for c in text) <= 15


def base_spans(text: str) -> list[tuple[str, int, int]]:
    """Data with a form of its own, by kind and place; each kind without overlaps, leftmost first."""
    out = [("email", *span) for span in _emails(text)]
    for kind, pattern, sign, good in (("ip", _IP, ".", _is_ip), ("card", _CARD, "", _is_card), ("phone", _PHONE, "+", _is_phone)):
        if sign in text:
            out += [(kind, *m.span()) for m in pattern.finditer(text) if good(m[0])]
    return out


def _scan(docs: DataFrame) -> DataFrame:
    """``doc_id, row`` with the base spans of each text and every value that a context announces."""
    schema = pa.schema([("doc_id", pa.int64()), ("row", pa.int64()),
                        ("base", pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))),
                        ("announced", pa.list_(pa.struct([("context", pa.string()), ("value", pa.int64()), ("seed", pa.bool_()), ("known", pa.bool_()),
                                                          ("start", pa.int32()), ("end", pa.int32())])))])

    def scanned(batches):
        for batch in batches:
            base, announced = [], []
            for text in batch.column("text").to_pylist():
                spans = base_spans(text)
                base.append([dict(zip(("kind", "start", "end"), s)) for s in spans])
                found = []
                for m in _ANNOUNCED.finditer(text) if ":" in text or "=" in text or "#" in text else ():
                    value = m[3].rstrip(".,;:!?)")
                    if len(value) < 6:
                        continue
                    start, end = m.start(3), m.start(3) + len(value)
                    known = any(a < end and start < b for _, a, b in spans)
                    data = value.encode()
                    found.append({"context": (m[1] + m[2]).lower().replace(" ", ""), "value": zlib.crc32(data) << 31 | zlib.adler32(data) & 0x7FFFFFFF,
                                  "seed": known or _RANDOM.fullmatch(value) is not None, "known": known, "start": start, "end": end})
                announced.append(found)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").cast(pa.int64()), batch.column("row"), pa.array(base, schema.field("base").type),
                                              pa.array(announced, schema.field("announced").type)], schema=schema)

    return t.ranked(docs).select("doc_id", "row", "text").mapInArrow(scanned, f"doc_id long, row long, {_FOUND}")


def sure_contexts(announced: DataFrame) -> DataFrame:
    """``context, sure`` of those that announce personal data, from ``context, value, seed``."""
    links = announced.groupBy("context", "value").agg(F.max("seed").cast("double").alias("seed")).checkpoint()
    values = links.select("context", "value", F.col("seed").alias("sure"))
    for left in reversed(range(ROUNDS)):
        contexts = values.groupBy("context").agg(F.avg("sure").alias("sure"), F.count("*").alias("n")).where(F.col("n") >= LEAST_VALUES).select("context", "sure")
        if left:
            surest = links.join(contexts, "context").groupBy("value").agg(F.max("sure").alias("found"))
            values = links.join(surest, "value", "left").select("context", "value", F.greatest("seed", F.coalesce("found", F.lit(0.0))).alias("sure"))
    return contexts.where(F.col("sure") >= LEAST_SURE)


def find_private(docs: DataFrame) -> DataFrame:
    """``doc_id, row, base, learnt`` of every row: spans with a form of their own, and those their contexts tell."""
    found = _scan(docs).withColumn("number", F.monotonically_increasing_id()).checkpoint()
    announced = found.select("number", F.inline("announced"))
    learnt = (announced.where("not known").join(sure_contexts(announced.select("context", "value", "seed")), "context")
              .groupBy("number").agg(F.sort_array(F.collect_list(F.struct(F.lit(LEARNT).alias("kind"), "start", "end"))).alias("learnt")))
    return found.join(learnt, "number", "left").select("doc_id", "row", "base", F.coalesce("learnt", F.expr(f"cast(array() as array<{_SPAN}>)")).alias("learnt"))


def mask(docs: DataFrame) -> DataFrame:
    """``docs`` with each piece of personal data in ``text`` replaced by its kind in brackets."""
    spans = F.sort_array(F.transform(F.concat("base", "learnt"), lambda s: F.struct(s.start.alias("start"), s.end.alias("end"), s.kind.alias("kind"))))
    marks = find_private(docs).select("row", spans.alias("spans")).where("size(spans) > 0").dropDuplicates(["row"])
    keyed = docs.select(F.struct(*(docs[c] for c in docs.columns)).alias("doc"), t.row_key(docs).alias("row"))

    @F.udf("string", useArrow=True)
    def masked(text, spans):
        out, low = [], 0
        for span in spans:
            if span["end"] > low:  # where kinds overlap, the first that starts names both
                out += [text[low:span["start"]], f"[{span['kind']}]"] if span["start"] >= low else []
                low = span["end"]
        return "".join([*out, text[low:]])

    marked = t.with_spans(keyed, marks)
    text = F.when(F.isnull("spans"), F.col("doc.text")).otherwise(masked("doc.text", F.coalesce("spans", F.array())))
    return marked.select(*(text.alias(c) if c == "text" else F.col("doc")[c].alias(c) for c in docs.columns))


def document_private_data(spark: SparkSession, folder: str) -> DataFrame:
    """How much personal data of each kind every document has, and where."""
    found = find_private(t.load(spark, folder, "documents"))

    def listed(spans):
        return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start.cast("string"), s.end.cast("string"))))

    return found.select("doc_id", *(F.expr(f"cast(size(filter(base, s -> s.kind = '{kind}')) as long)").alias(f"n_{kind}") for kind in KINDS),
                        F.sha2(listed("base"), 256).alias("base_sha256"), listed(F.concat("base", "learnt")).alias("spans"))
