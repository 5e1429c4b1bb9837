"""Bounded-memory estimates: distinct counts and quantiles from mergeable sketches.

Every estimate is a built-in aggregate whose per-task state has a fixed size
(HyperLogLog++ registers, a quantile summary), merged after one small shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from socialpulse.functions.times import seconds_between


def quantile_rows(df: DataFrame, column: str, quantiles, name: str, cast: str, accuracy: int = 10000) -> DataFrame:
    """One row per quantile ``q``: the value at rank about ``q * n`` (error ``n / accuracy``)."""
    qs = [float(q) for q in quantiles]
    summary = df.agg(F.percentile_approx(column, qs, accuracy).alias("values"))
    pairs = F.arrays_zip(F.array(*[F.lit(q) for q in qs]).alias("quantile"), F.col("values").alias("value"))
    return summary.select(F.inline(pairs)).select(F.col("quantile"), F.col("value").cast(cast).alias(name))


def approx_like_rate_quantiles(per_minute: DataFrame, quantiles=(0.5, 0.9, 0.99)) -> DataFrame:
    """Quantiles of the likes-per-minute values: ``quantile, likes_estimate``."""
    return quantile_rows(per_minute, "likes", quantiles, "likes_estimate", "bigint")


def approx_ingest_lag_quantiles(staged_with_landing: DataFrame, quantiles=(0.5, 0.9, 0.99, 0.999)) -> DataFrame:
    """Quantiles of ``landed_at - timestamp`` in seconds: ``quantile, lag_seconds``."""
    lag = seconds_between(F.col("timestamp"), F.col("landed_at"))
    return quantile_rows(staged_with_landing.select(lag.alias("lag")), "lag", quantiles, "lag_seconds", "double")


def approx_distinct_per_day(rows: DataFrame, column: str, name: str, rsd: float = 0.01) -> DataFrame:
    """Per date of ``timestamp``: HyperLogLog++ estimate of distinct ``column`` values."""
    return rows.groupBy(F.to_date("timestamp").alias("ts_date")).agg(F.approx_count_distinct(column, rsd).alias(name))
