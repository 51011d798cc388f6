"""Keeps or drops documents by an ordered list of rules learnt from labelled ones.

The statistics of a text and the rules are built-in Spark expressions. Rules are learnt by
sequential covering: one rule at a time grows a conjunction of thresholds that sets low quality
apart, is pruned on rows it did not grow on, and takes the rows it covers away. The list becomes one
``CASE WHEN``, which also names the rule that dropped a text.

Defined results: a null or empty text has no words and fails the basic test; without labels of both
kinds no rule is learnt; null labels are ignored; other columns are ignored.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parity.llm import text as t

SPACES = "\t\n\x0b\x0c\r "
SYMBOLS = "#*$%&|<>"
#: The rules are learnt from about this many labelled rows at most, dealt out by id.
LABELLED_ROWS = 20_000
MAX_RULES, MAX_CONDITIONS, LEAST_PRECISION = 12, 4, 0.9
STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
#: What rules may test, from the statistics.
FEATURES = {
    "symbols_per_word": "n_symbols / greatest(n_words, 1)",
    "chars_per_word": "word_chars / greatest(n_words, 1)",
    "repeated_share": "n_repeat_words / greatest(n_words, 1)",
    "dup_lines_per_word": "n_dup_lines / greatest(n_words, 1)",
    "capital_share": "n_capitals / greatest(word_chars, 1)",
    "words": "cast(n_words as double)",
}


def statistics(docs: DataFrame) -> DataFrame:
    """``docs`` with ``STATISTICS`` and ``n_capitals``, all of its column ``text``, which must not be null.

    They come out of a generator, through which the optimizer moves no filter: it would write the
    nested expressions out again for each use.
    """
    blank = " " * len(SPACES)
    return (docs
            .withColumn("_words", F.filter(F.split(F.translate("text", SPACES, blank), " "), lambda w: w != ""))
            .withColumn("_lines", F.filter(F.split("text", "\n"), lambda line: F.translate(line, SPACES, "") != ""))
            .withColumn("_hashes", F.transform("_words", lambda w: F.xxhash64(w)))
            .withColumn("_windows", F.expr("transform(slice(_hashes, 1, greatest(size(_hashes) - 2, 0)), (h, i) -> xxhash64(h, _hashes[i + 1], _hashes[i + 2]))"))
            .withColumn("_again", F.expr("size(_windows) > size(array_distinct(_windows))"))
            .withColumn("_sorted", F.expr("if(_again, sort_array(transform(_windows, (h, i) -> struct(h, i))), null)"))
            .withColumn("_at", F.expr("sort_array(transform(filter(_sorted, (x, j) -> x.h <=> get(_sorted, j - 1).h or x.h <=> get(_sorted, j + 1).h), x -> x.i))"))
            .select(*docs.columns, F.inline_outer(F.array(F.struct(
                F.size("_words").cast("long").alias("n_words"),
                F.length(F.translate("text", SPACES, "")).cast("long").alias("word_chars"),
                (F.length("text") - F.length(F.translate("text", SYMBOLS, ""))).cast("long").alias("n_symbols"),
                (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
                F.expr("coalesce(aggregate(_at, (-3L, 0L), (s, i) -> (cast(i as long), s.col2 + least(3L, i - s.col1))).col2, 0L)").alias("n_repeat_words"),
                F.regexp_count("text", F.lit(r"\p{Lu}")).cast("long").alias("n_capitals"))))))


@dataclass(frozen=True)
class Condition:
    feature: str
    above: bool
    threshold: float

    def holds(self, values: dict[str, np.ndarray]) -> np.ndarray:
        return values[self.feature] > self.threshold if self.above else values[self.feature] <= self.threshold

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold:.6g}"

    def expression(self) -> Column:
        value = F.expr(FEATURES[self.feature])
        return value > self.threshold if self.above else value <= self.threshold


Rule = tuple[Condition, ...]


def _covers(rule: Rule, values: dict[str, np.ndarray], n: int) -> np.ndarray:
    return np.logical_and.reduce([np.ones(n, bool), *(c.holds(values) for c in rule)])


def _grow(values: dict[str, np.ndarray], bad: np.ndarray) -> Rule:
    """Adds the condition that gains most, until the rule covers low quality alone."""
    rule, covered = (), np.ones(len(bad), bool)
    while len(rule) < MAX_CONDITIONS and not bad[covered].all():
        p, n = bad[covered].sum(), covered.sum()
        best = (0.0, None)
        for name, value in values.items():
            for threshold in np.unique(np.quantile(value[covered], np.linspace(0.01, 0.99, 60))):
                for above in (True, False):
                    hit = Condition(name, above, float(threshold)).holds({name: value[covered]})
                    p1, n1 = bad[covered][hit].sum(), hit.sum()
                    if p1 and (gain := p1 * (np.log2(p1 / n1) - np.log2(p / n))) > best[0]:
                        best = gain, Condition(name, above, float(threshold))
        if best[1] is None:
            break
        rule += _centred(best[1], values[best[1].feature][covered]),
        covered = _covers(rule, values, len(bad))
    return rule


def _centred(condition: Condition, value: np.ndarray) -> Condition:
    """The same cut, halfway between the values on its two sides."""
    high, low = value[value > condition.threshold], value[value <= condition.threshold]
    return Condition(condition.feature, condition.above, float(low.max() + high.min()) / 2) if len(high) and len(low) else condition


def learn(values: dict[str, np.ndarray], bad: np.ndarray) -> list[Rule]:
    """Rules for low quality, most telling first; every third row prunes and judges, the others grow."""
    rules, left = [], np.ones(len(bad), bool)
    judges = np.arange(len(bad)) % 3 == 0

    def part(chosen):
        return {name: value[chosen] for name, value in values.items()}, bad[chosen]

    while len(rules) < MAX_RULES and bad[left & ~judges].any() and bad[left & judges].any():
        rule = _grow(*part(left & ~judges))
        judged, truth = part(left & judges)

        def worth(candidate):
            hit = _covers(candidate, judged, len(truth))
            return (truth[hit].sum() + 1) / (hit.sum() + 2) if candidate else 0.0, truth[hit].sum()

        rule = max((rule[:k] for k in range(1, len(rule) + 1)), key=worth, default=())
        hit = _covers(rule, judged, len(truth))
        if not rule or not hit.any() or truth[hit].mean() < LEAST_PRECISION:
            break
        rules.append(rule)
        left &= ~_covers(rule, values, len(bad))
    return rules


def learn_rules(docs: DataFrame, labels: DataFrame) -> list[Rule]:
    """Learns from the documents that ``labels(doc_id, quality)`` calls 1 or 0."""
    labels = labels.select("doc_id", "quality").where("doc_id is not null and quality is not null")
    share = min(1.0, LABELLED_ROWS / max(1, labels.count()))
    chosen = labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))
    rows = statistics(t.texts(docs).join(F.broadcast(chosen), "doc_id"))
    rows = rows.select("doc_id", "quality", *(F.expr(e).alias(name) for name, e in FEATURES.items())).collect()
    rows.sort(key=lambda r: tuple(r))
    return learn({name: np.array([r[name] for r in rows], float) for name in FEATURES}, np.array([r.quality == 0 for r in rows], bool))


def judge(docs: DataFrame, rules: list[Rule]) -> DataFrame:
    """``doc`` (the row), the statistics, ``base_failed``, ``kept`` and ``dropped_by``, a rule or null."""
    rows = statistics(docs.select(F.struct(*(docs[c] for c in docs.columns)).alias("doc"), F.coalesce(docs["text"], F.lit("")).alias("text")))
    verdict = F.lit(None).cast("string")
    for rule in reversed(rules):
        condition = rule[0].expression()
        for part in rule[1:]:
            condition &= part.expression()
        verdict = F.when(condition, F.lit(" and ".join(map(str, rule)))).otherwise(verdict)
    failed = F.expr("n_words < 50 or 100 * n_repeat_words > 50 * n_words")
    return (rows.withColumn("dropped_by", verdict)
            .select("doc", *STATISTICS, failed.alias("base_failed"), (~failed & F.isnull("dropped_by")).alias("kept"), "dropped_by"))


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that pass the basic test and the rules learnt from ``labels``."""
    return judge(docs, learn_rules(docs, labels)).where("kept").select("doc.*")


def document_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Statistics of every document, and whether it is kept."""
    docs = t.load(spark, folder, "documents").select("doc_id", "text")
    return judge(docs, learn_rules(docs, t.load(spark, folder, "labels"))).select("doc.doc_id", *STATISTICS, "base_failed", "kept", "dropped_by")
