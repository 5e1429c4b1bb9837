"""Joining labels to the documents that they describe."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from socialpulse.llm.common import sample_about


def bounded_labels(labels: DataFrame, key: str, label: str, allowed: Column, most: int) -> DataFrame:
    """``key, label`` of about ``most`` labelled rows in the ``allowed`` fold, one per key; null labels are left out."""
    known = labels.where(allowed & F.col(label).isNotNull() & F.col(key).isNotNull())
    return sample_about(known.groupBy(key).agg(F.max(label).cast("double").alias("label")), key, most)
