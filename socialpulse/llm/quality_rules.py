"""Text quality by a sparse ensemble of rules.

Statistics of each text (shares of signs, capitals, distinct words and the like) feed
boosted trees; every path from a root is a rule, a conjunction of bounds on statistics.
A logistic regression with a lasso penalty weighs the rules and drops most of them.  What
is left is compiled into one Spark column expression, so scoring needs no model object.
"""

from __future__ import annotations

import re
from functools import reduce
from operator import and_
from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from socialpulse.llm.boosted_trees import assemble
from socialpulse.llm.labels import bounded_labels
from socialpulse.sources.scratch import ScratchTables

#: Labelled rows from which rules and weights are fitted.
MOST_LABELLED = 20_000
#: Probability of good quality from which a text is accepted.
ACCEPTED = 0.7

STATISTICS = [
    "words", "word_length", "distinct_words", "distinct_lines", "capitals", "digits", "signs",
    "sentence_ends", "marked_words", "lone_signs", "words_per_line",
]


def with_statistics(docs: DataFrame, text: str) -> DataFrame:
    """``docs`` with the ``STATISTICS``; null counts as empty, for which all are 0."""
    whole = F.coalesce(F.col(text), F.lit(""))

    def count(pattern: str) -> Column:
        return F.regexp_count("_text", F.lit(pattern)).cast("double")

    def share(part: Column, total: Column) -> Column:
        return F.coalesce(part / F.when(total > 0, total), F.lit(0.0))

    # The lambda functions here and below also keep Spark from fusing all of this into one
    # method, which would be too long for the JVM to compile.
    words, lines, size = F.size("_words").cast("double"), F.size("_lines").cast("double"), F.length("_text").cast("double")
    split = docs.withColumn("_text", whole).withColumns(
        {name: F.filter(F.split("_text", gap), lambda part: part != "") for name, gap in (("_words", r"\s+"), ("_lines", r"\n"))}
    )
    counted = split.withColumns(
        {
            "words": F.log1p(words),
            "word_length": share(size, words),
            "distinct_words": share(F.size(F.array_distinct("_words")).cast("double"), words),
            "distinct_lines": share(F.size(F.array_distinct(F.filter("_lines", lambda line: line != ""))).cast("double"), lines),
            "capitals": share(count(r"\p{Lu}"), size),
            "digits": share(count("[0-9]"), size),
            "signs": share(count(r"[^\p{L}\p{N}\s.,;:'\"()?-]"), size),
            "sentence_ends": share(count(r"[.!?](?=\s|$)"), words),
            "marked_words": share(count(r"[^\p{L}\p{N}\s.,;:'\"()?-](?=\s|$)"), words),
            "lone_signs": share(count(r"(?<=\s)[^\p{L}\p{N}\s](?=\s)"), words),
            "words_per_line": share(words, lines),
        }
    )
    return counted.drop("_text", "_words", "_lines")


class Bound(NamedTuple):
    statistic: str
    above: bool
    limit: float

    def column(self) -> Column:
        return F.col(self.statistic) > self.limit if self.above else F.col(self.statistic) <= self.limit


def tree_rules(described: str, names: list[str]) -> list[tuple[Bound, ...]]:
    """All distinct root paths in a tree ensemble's printed form; bounds on one side of a statistic are merged."""
    rules, path = set(), []
    for line in described.splitlines():
        step = re.match(r"( *)(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)", line)
        if re.match(r" *Tree ", line):
            path = []
        if not step:
            continue
        indent = len(step[1])
        path = [p for p in path if p[0] < indent] + [(indent, Bound(names[int(step[2])], step[3] == ">", float(step[4])))]
        tight: dict[tuple[str, bool], float] = {}
        for _, bound in path:
            side = bound.statistic, bound.above
            tight[side] = (max if bound.above else min)(tight.get(side, bound.limit), bound.limit)
        rules.add(tuple(sorted(Bound(*side, limit) for side, limit in tight.items())))
    return sorted(rules)


class QualityRules:
    """Fitted on rows with the ``STATISTICS`` and a ``label`` of 0 or 1 (1 is good).

    ``weights`` maps each rule to its weight.  Rows of one class give that class for all
    texts, and no rows give 1: nothing is rejected without a reason.
    """

    def __init__(self, rows: DataFrame, trees: int = 10, depth: int = 3, penalty: float = 0.002):
        self.weights: dict[tuple[Bound, ...], float] = {}
        low, high = rows.agg(F.min("label"), F.max("label")).first()
        if low == high:
            self.intercept = -20.0 if low == 0 else 20.0
            return
        # A bounded sample: few partitions keep the many short fitting jobs short.
        rows = rows.select(F.col("label").cast("double").alias("label"), *STATISTICS).coalesce(2)
        forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, featureSubsetStrategy="onethird", seed=3)
        rules = tree_rules(forest.fit(assemble(rows, STATISTICS)).toDebugString, STATISTICS)
        names = [f"rule_{i}" for i in range(len(rules))]
        fired = rows.select("label", *(self._fires(r).alias(n) for r, n in zip(rules, names)))
        inputs = VectorAssembler(inputCols=names, outputCol="rules").transform(fired)
        lasso = LogisticRegression(featuresCol="rules", elasticNetParam=1.0, regParam=penalty, maxIter=40).fit(inputs)
        self.intercept = lasso.intercept
        self.weights = {r: float(w) for r, w in zip(rules, lasso.coefficients) if w}

    @staticmethod
    def _fires(rule: tuple[Bound, ...]) -> Column:
        return reduce(and_, (b.column() for b in rule)).cast("double")

    def score(self) -> Column:
        """Probability of good quality, over the ``STATISTICS`` columns."""
        total = reduce(lambda s, r: s + self._fires(r[0]) * r[1], self.weights.items(), F.lit(float(self.intercept)))
        return 1 / (1 + F.exp(-total))


def judge_quality(docs: DataFrame, labels: DataFrame, learned_from: Column | None = None, key: str = "doc_id") -> DataFrame:
    """``key, score, predicted`` per row of ``docs`` (``doc_id, text`` and more).

    Rules are learned from ``labels`` (``doc_id, quality``) of documents among ``docs``,
    restricted to those where ``learned_from`` holds.  ``predicted`` is 1 for accepted
    texts.  Null and empty texts are judged as texts without words.  Texts are read once,
    for their statistics; learning and scoring use those.
    """
    tables = ScratchTables(docs.sparkSession, "quality")
    measured = with_statistics(docs.select(*dict.fromkeys(("doc_id", key)), F.col("text").alias("body")), "body").drop("body")
    measured = tables.save(measured, "statistics")
    known = bounded_labels(labels, "doc_id", "quality", F.lit(True) if learned_from is None else learned_from, MOST_LABELLED)
    rules = QualityRules(tables.save(measured.join(F.broadcast(known), "doc_id"), "labelled"))
    scored = measured.select(key, rules.score().alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= ACCEPTED).cast("int"))
