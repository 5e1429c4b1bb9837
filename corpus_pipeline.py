"""From raw documents to packed training sequences.

``STAGES`` names the steps in order.  Each takes the session, the documents that the step
before it kept, and the folder with the other tables; all but the last return documents
with unchanged columns.  ``run`` applies them to the ``documents`` table of a folder and
writes each step's result, so that a failure costs one step.

    spark-submit corpus_pipeline.py /data/corpus /data/packed
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from socialpulse.llm.common import row_key
from socialpulse.llm.decontaminate import contamination
from socialpulse.llm.mix_sources import SIZE_EFFECT, mix_sources
from socialpulse.llm.near_duplicates import drop_near_duplicates
from socialpulse.llm.pack_tokens import pack_tokens
from socialpulse.llm.quality_rules import judge_quality
from socialpulse.sources.scratch import ScratchTables
from socialpulse.sources.tables import read_table


def keep_good(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    keyed = docs.withColumn("_row", row_key("doc_id", "text"))
    rejected = judge_quality(keyed, read_table(spark, root, "labels"), key="_row").where("predicted = 0").select("_row")
    return keyed.join(rejected, "_row", "left_anti").select(docs.columns)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents of which benchmark passages make up a twentieth or more."""
    keyed = docs.withColumn("_row", row_key("doc_id", "text"))
    found = contamination(keyed, read_table(spark, root, "benchmark"), key="_row").where("contaminated").select("_row")
    return keyed.join(found, "_row", "left_anti").select(docs.columns)


def mix(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Take each document as often as the source weights ask; one taken twice becomes two rows."""
    rows = docs.select(row_key("doc_id", "text").alias("row_key"), "text", "source", F.struct(*docs.columns).alias("row"))
    return mix_sources(rows, key="row_key", size_effect=SIZE_EFFECT).where("copies > 0").select("row", F.explode(F.sequence(F.lit(1), "copies"))).select("row.*")


def pack(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Pack the documents' token ids into training sequences."""
    return pack_tokens(docs)


STAGES = [
    ("quality classifier", keep_good),
    ("near-duplicates", keep_one_of_similar),
    ("benchmark decontamination", drop_contaminated),
    ("source mixing", mix),
    ("token packing", pack),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the ``documents`` table in ``root``; returns the packed sequences."""
    tables = ScratchTables(spark, "corpus-pipeline")
    docs = read_table(spark, root, "documents")
    for _, stage in STAGES:
        docs = tables.save(stage(spark, docs, root), "documents")
    return docs


if __name__ == "__main__":
    run(SparkSession.builder.getOrCreate(), sys.argv[1]).write.parquet(sys.argv[2])
