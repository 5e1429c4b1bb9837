"""Properties on generated like logs, and laws that tie jobs together on real data."""

import datetime as dt
import os

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from socialpulse.operators import activity, bursts, commits, likes, staging
from socialpulse.sources import tables
from tests.conftest import data_root

BASE = dt.datetime(2025, 3, 10, 0, 0, 0)

# Likes as (user index, microseconds after BASE); bursts are likely with these ranges.
like_logs = st.lists(
    st.tuples(st.integers(0, 3), st.integers(0, 150_000_000)),
    min_size=0,
    max_size=160,
)


def _staged(spark, rows, partitions=3):
    data = [(f"u{u}", BASE + dt.timedelta(microseconds=us), "like") for u, us in rows]
    df = spark.createDataFrame(data, "user_id string, timestamp timestamp_ntz, event_name string")
    return df.repartition(partitions)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=like_logs)
def test_like_log_properties(spark, rows):
    staged = _staged(spark, rows)
    per_minute = likes.likes_per_minute(staged).collect()
    assert sum(r.likes for r in per_minute) == len(rows)
    boundary = {r.user_id for r in bursts.fast_likers(staged, bucket_seconds=60).collect()}
    elapsed = {r.user_id for r in bursts.fast_likers(staged, clock="elapsed", bucket_seconds=60).collect()}
    assert boundary <= elapsed
    assert {r.user_id for r in bursts.fast_liker_counts(staged, bucket_seconds=60).collect()} == elapsed
    reordered = _staged(spark, list(reversed(rows)), partitions=1)
    assert {r.user_id for r in bursts.fast_likers(reordered).collect()} == boundary


def test_laws_between_jobs(spark):
    root = os.path.join(data_root(), "sf0.01")
    lines = tables.event_lines(spark, root)
    staged = staging.stage_events(lines)
    distinct_lines = lines.select("file_name", "line_no").distinct().count()
    assert staged.count() + staging.quarantine_lines(lines).count() == distinct_lines

    by_kind = likes.events_per_minute_by_kind(staged).where(F.col("event_name") == "like").select("ts_minute", F.col("events").alias("likes"))
    assert sorted(map(tuple, by_kind.collect())) == sorted(map(tuple, likes.likes_per_minute(staged).collect()))

    daus = {r.ts_date: r.daus for r in activity.daily_active_users(staged).collect()}
    assert all(r.users <= daus[r.ts_date] for r in activity.dau_by_event_kind(staged).collect())
    active = activity.activity_rows(staged).select("user_id").distinct().count()
    assert sum(r.new_users for r in activity.new_users_per_day(staged).collect()) == active

    dedup = {r.ts_minute: r.likes for r in likes.likes_per_minute_deduplicated(lines).collect()}
    raw = {r.ts_minute: r.likes for r in likes.likes_per_minute(staged).collect()}
    assert all(dedup[m] <= raw.get(m, 0) for m in dedup)

    gap = likes.likes_per_minute_gap_filled(likes.likes_per_minute(staged)).collect()
    assert sum(r.likes for r in gap) == sum(raw.values())
    assert len(gap) == int((max(raw) - min(raw)).total_seconds() // 60) + 1


def test_sampling_keeps_whole_messages(spark):
    root = os.path.join(data_root(), "sf0.01")
    source = tables.repo_commits(spark, root)
    sample = commits.sample_commits(source)
    kept = {r.seq for r in sample.select("seq").distinct().collect()}
    per_seq_all = {r.seq: r.n for r in source.groupBy("seq").agg(F.count(F.lit(1)).alias("n")).collect()}
    per_seq_kept = {r.seq: r.n for r in sample.groupBy("seq").agg(F.count(F.lit(1)).alias("n")).collect()}
    assert all(per_seq_kept[s] == per_seq_all[s] for s in kept)
    sampled = {r.ts_minute: r.likes for r in commits.sampled_commit_likes_per_minute(source).collect()}
    full = {r.ts_minute: r.likes for r in commits.commit_likes_per_minute(source).collect()}
    assert all(v <= full[m] for m, v in sampled.items())


def test_quiet_minutes_of_many_days_are_listed_by_many_tasks(spark):
    ends = [(dt.datetime(2025, 3, 1, 23, 58), 2), (dt.datetime(2025, 4, 9, 0, 1), 3)]
    gap = likes.likes_per_minute_gap_filled(spark.createDataFrame(ends, "ts_minute timestamp_ntz, likes long"))
    rows = gap.collect()
    assert [r.ts_minute for r in rows] == [ends[0][0] + dt.timedelta(minutes=i) for i in range(38 * 1440 + 4)]
    assert sum(r.likes for r in rows) == 5 and (rows[0].likes, rows[-1].likes) == (2, 3)
    # The list of minutes must come after the days are dealt out.
    plan = gap._jdf.queryExecution().optimizedPlan().toString()
    assert "RepartitionByExpression [day" in plan
