"""Toxicity scores from boosted trees over dense features, calibrated by isotonic regression.

Insults come from a short list and from the labelled texts: words and word beginnings that
toxic texts use and others hardly ever do.  The trees then weigh how densely a text holds
them, how close they stand to "you", and how it uses capitals, signs and disguised words.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from socialpulse.llm.boosted_trees import BoostedTrees

#: Labelled rows from which words, trees and calibration are fitted.
MOST_LABELLED = 20_000
#: Learned words and beginnings that are kept, the most frequent first.
MOST_TERMS = 500
BEGINNINGS = (4, 5, 6, 7, 8)

INSULTS = frozenset(
    """
    asshole bastard bitch clown crap cretin cunt dickhead disgusting dumb fool freak fuck fucking garbage idiot idiots
    imbecile jerk loser losers moron morons pathetic pig pigs retard scum shit slut stupid trash ugly vermin whore worthless
    abschaum arschloch depp dumm hurensohn idioten miststück schlampe schwachkopf trottel versager wichser
    abruti connard connasse crétin débile enculé imbécile minable ordure pute salope
    asqueroso basura cabrón escoria estúpido gilipollas idiota imbécil inútil mierda puta
    """.split()
)
#: "You" and "your" in English, German, French and Spanish.
SECOND_PERSON = frozenset(
    "you your yours youre u ur du dich dir dein deine ihr euch euer tu toi te ton ta tes vous votre vos tú ti tus usted ustedes".split()
)
NEAR = 5
#: Digits and signs that stand in for letters.
DISGUISE = str.maketrans("013457@$!", "oieastasi")

FEATURES = [
    "words", "listed", "listed_count", "learned", "learned_count", "distinct", "near_you", "capitals", "capital_words",
    "exclamations", "signs", "disguised", "disguised_insults",
]

#: Marks of a word.
LISTED, LEARNED, YOU, CAPITALS, HIDDEN = 1, 2, 4, 8, 16
MARK_BITS = 5
#: Words whose marks one task keeps at a time.
MOST_KNOWN = 200_000
#: Code points that hold all scripts with capitals and the signs.
CODE_POINTS = 0x20000

_word = re.compile(r"[\w@$!*]*\w")
_disguised = re.compile(r"[^\W\d_]+[\d@$!*]+[^\W\d_]|[\d@$!]+[^\W\d_]{2,}")
_spaced = re.compile(r"(?<!\w)[^\W\d_][ .*_-](?:[^\W\d_][ .*_-]){2,}[^\W\d_]\b")


def toxic_terms(labelled: DataFrame, text: str = "text", label: str = "label", most: int = MOST_TERMS) -> list[str]:
    """Words, and beginnings marked by a trailing ``*``, that mark toxic texts.

    A term must be a hundred times as common among toxic texts as among others, and be in
    at least five toxic texts and one in a hundred: rarer ones are mostly chance.  A
    beginning stands for longer words only.  Terms that a shorter beginning covers are left
    out.
    """
    words = F.array_distinct(F.regexp_extract_all(F.lower(F.col(text)), F.lit(r"(\p{L}+)")))
    each = labelled.select(label, F.explode(words).alias("word"))
    starts = [F.when(F.length("word") > n, F.concat(F.substring("word", 1, n), F.lit("*"))) for n in BEGINNINGS]
    terms = each.select(label, F.explode(F.array("word", *starts)).alias("term")).where("term IS NOT NULL")
    counts = terms.groupBy("term").agg(F.sum(label).alias("toxic"), F.sum(1 - F.col(label)).alias("clean"))
    totals = labelled.agg(F.sum(label).alias("t"), F.sum(1 - F.col(label)).alias("c")).first()
    if not totals["t"] or not totals["c"]:
        return []
    ratio = (F.col("toxic") / totals["t"]) / ((F.col("clean") + 0.1) / totals["c"])
    chosen = counts.where((F.col("toxic") >= max(5, totals["t"] / 100)) & (ratio >= 100)).orderBy(F.desc("toxic"), "term").limit(most)
    found = sorted((r["term"] for r in chosen.select("term").collect()), key=lambda t: (len(t), t))
    kept: set[str] = set()
    for term in found:
        word = term.removesuffix("*")
        if not any(f"{word[:n]}*" in kept for n in range(1, len(word))):
            kept.add(term)
    return sorted(kept)


def _character_kinds() -> np.ndarray:
    """1 for capitals and 2 for signs, by code point; those beyond the table are letters."""
    characters = map(chr, range(CODE_POINTS))
    kinds = [1 if c.isupper() else 0 if c.isalnum() or c.isspace() or c == "_" else 2 for c in characters]
    return np.array([*kinds, 0], dtype=np.uint8)


class TextFeatures:
    """Measures texts by the ``FEATURES``, given the learned terms.

    What counts about a word is worked out once and kept: texts repeat their words far more
    often than they bring new ones.
    """

    def __init__(self, terms: Iterable[str]):
        self._exact = frozenset(t for t in terms if not t.endswith("*"))
        starts = {n: frozenset(t[:-1] for t in terms if t.endswith("*") and len(t) == n + 1) for n in BEGINNINGS}
        self._starts = {n: words for n, words in starts.items() if words}
        self._known: dict[str, int] = {}
        self._kinds = _character_kinds()

    def _marks(self, word: str) -> int:
        """The marks of a word as bits; the number of disguised parts stands above them."""
        lower = word.lower()
        plain = "" if lower.isalpha() else lower.translate(DISGUISE)
        learned = lower in self._exact or any(lower[:n] in s and len(lower) > n for n, s in self._starts.items())
        marks = LISTED * (lower in INSULTS) | LEARNED * learned | YOU * (lower in SECOND_PERSON)
        marks |= CAPITALS * (len(word) > 2 and word.isupper()) | HIDDEN * (plain in INSULTS or plain in self._exact)
        if len(self._known) >= MOST_KNOWN:
            self._known.clear()
        self._known[word] = marks | len(_disguised.findall(word)) << MARK_BITS
        return self._known[word]

    def __call__(self, text: str | None) -> list[float]:
        """All 0 for null and texts without words."""
        words = _word.findall(text) if text else []
        if not words:
            return [0.0] * len(FEATURES)
        known = self._known.get
        marks = np.array([m if (m := known(w)) is not None else self._marks(w) for w in words])
        listed, learned, capital_words, hidden = (np.count_nonzero(marks & bit) for bit in (LISTED, LEARNED, CAPITALS, HIDDEN))
        hits = np.flatnonzero(marks & (LISTED | LEARNED))
        you = np.concatenate([[0], np.cumsum(marks & YOU > 0)])
        near = np.count_nonzero(you[np.minimum(hits + NEAR + 1, len(words))] > you[np.maximum(hits - NEAR, 0)])
        hidden += sum(1 for w in _spaced.findall(text) if re.sub(r"[\W_]", "", w).lower() in INSULTS)
        points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype="<u4")
        _, capitals, signs = np.bincount(self._kinds[np.minimum(points, CODE_POINTS)], minlength=3)
        n, size = len(words), len(text)
        return [
            float(np.log1p(n)),
            listed / n,
            float(listed),
            learned / n,
            float(learned),
            float(len({words[i].lower() for i in hits})),
            near / n,
            capitals / size,
            capital_words / n,
            text.count("!") / n,
            signs / size,
            int((marks >> MARK_BITS).sum()) / n,
            float(hidden),
        ]


def with_features(docs: DataFrame, terms: list[str], text: str, *keep: str) -> DataFrame:
    """The columns ``keep`` of ``docs`` and the ``FEATURES`` of each text."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        features = TextFeatures(terms)
        for batch in batches:
            values = [features(t.as_py()) for t in batch.column(batch.num_columns - 1)]
            numbers = np.array(values, dtype=float).reshape(-1, len(FEATURES))
            columns = [*batch.columns[:-1], *(pa.array(numbers[:, i]) for i in range(len(FEATURES)))]
            yield pa.RecordBatch.from_arrays(columns, names=[*keep, *FEATURES])

    kept = ", ".join(f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in keep)
    return docs.select(*keep, text).mapInArrow(measure, f"{kept}, {', '.join(f'{f} double' for f in FEATURES)}")


class ToxicityModel:
    """Fitted on rows with ``text`` and a ``label`` of 0 or 1 (1 is toxic).

    Two thirds of the rows grow the trees and the rest calibrate their scores; where either
    part lacks a class, all rows do both.
    """

    def __init__(self, labelled: DataFrame, tables):
        self.terms = toxic_terms(labelled)
        rows = labelled.withColumn("part", F.pmod(F.xxhash64("text"), F.lit(3)))
        rows = tables.save(with_features(rows, self.terms, "text", "label", "part"), "features")
        calibrating = F.col("part") == 0
        classes = rows.groupBy(calibrating.alias("c")).agg(F.countDistinct("label").alias("n")).where("n = 2").count()
        grown, held = (rows.where(~calibrating), rows.where(calibrating)) if classes == 2 else (rows, rows)
        self._trees = BoostedTrees(grown, FEATURES)
        scored = self._trees.score(held, "raw")
        self._calibration = None if scored.isEmpty() else IsotonicRegression(featuresCol="raw", labelCol="label").fit(scored)

    def score(self, docs: DataFrame, text: str, *keep: str) -> DataFrame:
        """The columns ``keep`` of ``docs`` and ``score``, the probability that the text is toxic; 0 without labelled rows."""
        scored = self._trees.score(with_features(docs, self.terms, text, *keep), "raw")
        if self._calibration is None:
            return scored.select(*keep, F.lit(0.0).alias("score"))
        return self._calibration.transform(scored).select(*keep, F.least(F.greatest("prediction", F.lit(0.0)), F.lit(1.0)).alias("score"))
