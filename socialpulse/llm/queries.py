"""Each text job over the tables of one folder, with its production settings.

Functions take a session and the folder that holds ``documents.parquet``,
``labels.parquet``, ``benchmark.parquet`` and ``pages.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from socialpulse.llm import decontaminate as benchmark
from socialpulse.llm import exact_duplicates as exact
from socialpulse.llm import language_id, main_text, mix_sources, near_duplicates, pack_tokens, quality_rules, simhash, toxicity, url_filter, whitening
from socialpulse.llm.common import crc_remainder
from socialpulse.llm.labels import bounded_labels
from socialpulse.sources.scratch import ScratchTables
from socialpulse.sources.tables import read_table

#: What is known of some hosts and their sections, by host and path.
URL_RULES = {"org/": "allow", "example.org/es/": "block", "example.org/en/1": "block", "com/fr/": "allow", "com/de/": "block"}


def packed_tokens(spark: SparkSession, root: str) -> DataFrame:
    """All documents as packed sequences of token ids."""
    return pack_tokens.pack_tokens(read_table(spark, root, "documents"))


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document; a fifth of the labels, by key, is never learned from."""
    docs, tables = read_table(spark, root, "documents"), ScratchTables(spark, "toxicity")
    held_out = crc_remainder("doc_id", 5) == 0
    labels = bounded_labels(read_table(spark, root, "labels"), "doc_id", "toxic", ~held_out, toxicity.MOST_LABELLED)
    labelled = docs.join(F.broadcast(labels), "doc_id").select("text", "label")
    model = toxicity.ToxicityModel(tables.save(labelled, "labelled"), tables)
    scored = model.score(docs, "text", "doc_id")
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality of every document; a quarter of the labels, by key, is never learned from."""
    held_out = crc_remainder("doc_id", 4) == 2
    judged = quality_rules.judge_quality(read_table(spark, root, "documents"), read_table(spark, root, "labels"), ~held_out)
    return judged.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def benchmark_contamination(spark: SparkSession, root: str) -> DataFrame:
    """How much of every document consists of benchmark passages."""
    return benchmark.contamination(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))


def exact_copies(spark: SparkSession, root: str) -> DataFrame:
    """Which documents are copies of another but for the case of A-Z, and which of them stays."""
    return exact.exact_duplicates(read_table(spark, root, "documents"))


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words a mix by source weights takes from every document."""
    mixed = mix_sources.mix_sources(read_table(spark, root, "documents"), size_effect=mix_sources.SIZE_EFFECT)
    return mixed.select("doc_id", "size", "source_size", "target", "taken")


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Whether every page's URL is allowed or blocked."""
    return url_filter.judge_urls(read_table(spark, root, "pages"), URL_RULES)


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document; a third of the documents, by key, is never learned from."""
    docs, held_out = read_table(spark, root, "documents"), crc_remainder("doc_id", 3) == 1
    dictionaries = language_id.language_dictionaries(docs.where(~held_out), "text", "lang")
    predicted = language_id.identify_languages(docs, dictionaries)
    return predicted.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "certain")


def near_copies(spark: SparkSession, root: str) -> DataFrame:
    """Groups of near-duplicate documents, and which of each stays."""
    return near_duplicates.near_duplicates(read_table(spark, root, "documents"))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every page."""
    pages = read_table(spark, root, "pages")
    return main_text.main_texts(pages, main_text.fit_labeller(pages))


def similar_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents whose fingerprints are nearly equal."""
    return simhash.simhash_duplicates(read_table(spark, root, "documents"))


def whitened_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Every embedding along the directions in which embeddings vary most, all scaled to unit variance."""
    return whitening.whiten(read_table(spark, root, "embeddings"))
