"""URL filtering: host and path rules, and boosted trees for the URLs that no rule fits.

The trees read lexical features only: lengths, depth, shares of digits, entropy, counts
of parameters, and how often other URLs with the same host suffix, domain or first section
of the path were blocked.  They learn from labelled URLs.  For that, a URL is described by
what happened to URLs of other folds, since its own label would give itself away.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from socialpulse.llm.boosted_trees import BoostedTrees
from socialpulse.llm.common import LOWER, UPPER, sample_about
from socialpulse.sources.scratch import ScratchTables

#: Labelled URLs from which trees and suffix statistics are fitted.
MOST_LABELLED = 20_000

FEATURES = [
    "url_length", "host_length", "path_length", "depth", "labels", "digits", "host_digits", "hyphens",
    "entropy", "parameters", "query_length",
]
#: What URLs have in common: the host's last label, its last two, and the first section of the path.
LEVELS = ["suffix", "domain", "section"]
FOLDS = 5


def split_url(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path; both empty when the URL is null or has no ``://``."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    whole = F.coalesce(url, F.lit(""))
    return F.translate(F.regexp_extract(whole, pattern, 1), UPPER, LOWER), F.regexp_extract(whole, pattern, 2)


def matching_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest of ``rules`` (``host/path``: ``allow`` or ``block``) that fits, as ``struct<rule, verdict>``, else null.

    A rule fits its host and all subdomains when the path starts with the rule's path.  Of
    rules of one length a block wins.
    """
    fitting = []
    for rule, verdict in sorted(rules.items(), key=lambda r: (-len(r[0]), r[1] != "block", r[0])):
        name, slash, rest = rule.partition("/")
        fits = ((host == name) | host.endswith(f".{name}")) & path.startswith(slash + rest)
        fitting.append(F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))))
    return F.coalesce(*fitting) if fitting else F.lit(None).cast("struct<rule: string, verdict: string>")


def _count(text: str, pattern: str) -> Column:
    return F.regexp_count(F.col(text), F.lit(pattern)).cast("double")


def lexical_features(urls: DataFrame) -> DataFrame:
    """``urls`` (``url, host, path``) with the features that need no training, and the host's last one and two labels."""
    length = F.greatest(F.length("url"), F.lit(1))
    shares = "transform(array_distinct(split(url, '')), c -> (length(url) - length(replace(url, c, ''))) / greatest(length(url), 1))"
    entropy = f"aggregate({shares}, 0D, (total, p) -> total - if(p > 0, p * log2(p), 0D))"
    query = F.length("url") - F.length(F.substring_index("url", "?", 1))
    return urls.withColumn("url", F.coalesce("url", F.lit(""))).withColumns(
        {
            "url_length": F.length("url").cast("double"),
            "host_length": F.length("host").cast("double"),
            "path_length": F.length("path").cast("double"),
            "depth": _count("path", "/"),
            "labels": _count("host", r"\."),
            "digits": _count("url", "[0-9]") / length,
            "host_digits": _count("host", "[0-9]"),
            "hyphens": _count("url", "-"),
            "entropy": F.expr(entropy),
            "parameters": _count("url", "[?&][^&#]"),
            "query_length": query.cast("double"),
            "suffix": F.substring_index("host", ".", -1),
            "domain": F.substring_index("host", ".", -2),
            "section": F.coalesce(F.get(F.split("path", "/"), 1), F.lit("")),
        }
    )


def _counts(rows: DataFrame, *keys: str, label: str = "label", weight: str | None = None) -> DataFrame:
    """How many URLs were blocked, and how many seen, by ``keys``."""
    return rows.groupBy(*keys).agg(F.sum(label).alias("blocked"), (F.sum(weight) if weight else F.count(F.lit(1))).alias("seen"))


def _describe(rows: DataFrame, counts: DataFrame, level: str, *fold: str) -> DataFrame:
    """``rows`` with the share of URLs of their ``level`` that were blocked, a half where none was seen, and their number."""
    blocked, seen = F.coalesce("blocked", F.lit(0)), F.coalesce("seen", F.lit(0))
    joined = rows.join(F.broadcast(counts), [level, *fold], "left")
    return joined.withColumns({f"{level}_blocked": (blocked + 1) / (seen + 2), f"{level}_seen": F.log1p(seen)}).drop("blocked", "seen")


class UrlFilter:
    """Fitted on ``labelled`` URLs: ``url, label`` with 1 for those to block."""

    def __init__(self, labelled: DataFrame, most: int = MOST_LABELLED):
        tables = ScratchTables(labelled.sparkSession, "url-filter")
        host, path = split_url(F.col("url"))
        sample = sample_about(labelled.where("label IS NOT NULL"), "url", most)
        rows = lexical_features(sample.select("url", "label", host.alias("host"), path.alias("path")))
        rows = tables.save(rows.withColumn("fold", F.pmod(F.xxhash64("url"), F.lit(FOLDS))), "labelled")
        # At most one row per sampled URL, so these can be broadcast.
        counts = {level: tables.save(_counts(rows, level, "fold"), level) for level in LEVELS}
        self._totals = {level: _counts(by_fold, level, label="blocked", weight="seen") for level, by_fold in counts.items()}
        described = rows
        for level, by_fold in counts.items():
            others = by_fold.join(F.broadcast(self._totals[level].toDF(level, "all_blocked", "all_seen")), level)
            others = others.select(level, "fold", (F.col("all_blocked") - F.col("blocked")).alias("blocked"), (F.col("all_seen") - F.col("seen")).alias("seen"))
            described = _describe(described, others, level, "fold")
        features = [*FEATURES, *(f"{level}_{figure}" for level in LEVELS for figure in ("blocked", "seen"))]
        self._trees = BoostedTrees(tables.save(described, "described"), features)

    def score(self, urls: DataFrame, name: str = "block_score") -> DataFrame:
        """``urls`` (``url, host, path`` and more) with the probability that a URL should be blocked."""
        described = reduce(lambda rows, level: _describe(rows, self._totals[level], level), LEVELS, lexical_features(urls))
        scored = self._trees.score(described, name)
        return scored.select(*urls.columns, name)


def judge_urls(pages: DataFrame, rules: dict[str, str], key: str = "page_id", url: str = "url") -> DataFrame:
    """Per row of ``pages``: ``key, host, path, rule, verdict, block_score``.

    The longest fitting rule decides; ``rule`` is null where none fits, and there the trees
    do, fitted on the URLs of ``pages`` that rules label.  Without any labelled URL all
    others are allowed.  A null URL or one without ``://`` has an empty host and path.
    """
    host, path = split_url(F.col(url))
    rows = pages.select(F.col(key).alias("key"), F.col(url).alias("url"), host.alias("host"), path.alias("path"))
    rows = rows.withColumn("match", matching_rule(F.col("host"), F.col("path"), rules))
    labelled = rows.where("match IS NOT NULL").select("url", (F.col("match.verdict") == "block").cast("double").alias("label"))
    scored = UrlFilter(labelled).score(rows)
    verdict = F.coalesce("match.verdict", F.when(F.col("block_score") > 0.5, "block").otherwise("allow"))
    return scored.select(F.col("key").alias(key), "host", "path", F.col("match.rule").alias("rule"), verdict.alias("verdict"), "block_score")
