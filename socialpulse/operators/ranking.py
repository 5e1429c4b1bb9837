"""Top-k helpers.

``top_k_per_group`` filters ``row_number() <= k`` over a per-group window.  Spark
plans that filter as a window group limit: each task keeps only its local top ``k``
rows per group before the shuffle, so the final per-group sort sees at most
``k`` rows per task and group, however skewed the groups are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, k: int, *order: Column) -> DataFrame:
    """The first ``k`` rows by ``order``: a per-task top-k, then a final merge."""
    return df.orderBy(*order).limit(k)


def top_k_per_group(df: DataFrame, group: list[str], k: int, *order: Column, rank_col: str = "rank") -> DataFrame:
    """Rows ranked 1..k within each group by ``order``; ``rank_col`` holds the rank."""
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)
