"""Sketch-based estimates stay inside their error bounds against exact answers."""

import os

from pyspark.sql import functions as F

from socialpulse.operators import activity, approx, likes, posts, staging, words
from socialpulse.sources import tables
from socialpulse.sources.event_log import valid_lines
from tests.conftest import data_root


def _root():
    return os.path.join(data_root(), "sf0.01")


def test_distinct_estimates(spark):
    lines = tables.event_lines(spark, _root())
    staged = staging.stage_events(lines, columns=("timestamp", "event_name", "user_id"))
    exact = {r.ts_date: r.daus for r in activity.daily_active_users(staged).collect()}
    estimate = {r.ts_date: r.daus_estimate for r in activity.approx_daily_active_users(staged).collect()}
    assert exact.keys() == estimate.keys()
    assert all(abs(estimate[d] - exact[d]) <= 0.05 * exact[d] for d in exact)
    liked = posts.like_targets(lines)
    exact_posts = {r.ts_date: r.n for r in liked.groupBy(F.to_date("timestamp").alias("ts_date")).agg(F.count_distinct("uri").alias("n")).collect()}
    est_posts = {r.ts_date: r.posts_estimate for r in approx.approx_distinct_per_day(liked, "uri", "posts_estimate").collect()}
    assert all(abs(est_posts[d] - exact_posts[d]) <= 0.05 * exact_posts[d] for d in exact_posts)


def _rank_ok(values, q, estimate):
    values = sorted(values)
    n = len(values)
    positions = [i + 1 for i, v in enumerate(values) if v == estimate]
    return any(abs(r - q * n) <= 0.01 * n for r in positions)


def test_quantile_estimates(spark):
    lines = tables.event_lines(spark, _root())
    per_minute = likes.likes_per_minute(staging.stage_events(lines, columns=("timestamp", "event_name")))
    values = [r.likes for r in per_minute.collect()]
    for r in approx.approx_like_rate_quantiles(per_minute).collect():
        assert _rank_ok(values, r.quantile, r.likes_estimate)
    lagged = valid_lines(lines, "landed_at", "timestamp")
    lags = [(r.landed_at - r.timestamp).total_seconds() for r in lagged.collect()]
    for r in approx.approx_ingest_lag_quantiles(lagged).collect():
        assert _rank_ok([round(x, 6) for x in lags], r.quantile, round(r.lag_seconds, 6))


def test_top_word_estimates(spark):
    lines = tables.event_lines(spark, _root())
    staged = staging.stage_events(lines, columns=("record_text",))
    counts = {r.word: r.word_count for r in words.keyword_token_counts(staged).collect()}
    total = sum(counts.values())
    tenth = sorted(counts.values(), reverse=True)[9]
    est = {r.word: r.word_count_estimate for r in words.approx_top_words(staged).collect()}
    assert len(est) <= 10
    for w, e in est.items():
        assert counts[w] - 0.001 * total <= e <= counts[w] + 0.001 * total
        assert counts[w] >= tenth - 0.002 * total
    assert all(w in est for w, c in counts.items() if c > tenth + 0.002 * total)
