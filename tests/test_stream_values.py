"""Exact stream results over two micro-batches of hand-made lines."""

import datetime as dt

import pytest
from tests.helpers import event, lines_df

from socialpulse.streaming import jobs

DAY = dt.date(2025, 3, 3)
LIKE, POST = "a.b.feed.like", "a.b.feed.post"


def at(clock):
    return f"2025-03-03T{clock}"


def land(spark, folder, batches):
    """One file per batch, each landed ten seconds after the one before."""
    for i, events in enumerate(batches):
        landed = dt.datetime(2025, 3, 3, 12, 0, 10 * i)
        lines_df(spark, events, file_name=f"landing/{i}.ndjson", landed_at=landed).coalesce(1).write.mode("append").parquet(folder)


def test_nothing_landed_yet(spark, tmp_path):
    (tmp_path / "in").mkdir()
    run = jobs.stream_likes_per_minute, jobs.stream_events_per_minute_by_kind, jobs.stream_daily_active_users, jobs.stream_top_words
    for i, job in enumerate(run):
        assert job(spark, str(tmp_path / "in"), str(tmp_path / f"out{i}")).count() == 0


def test_like_exactly_two_minutes_late_counts(spark, tmp_path):
    batches = [[event(at("10:10:00"), f"{LIKE}/1")], [event(at("10:12:00"), f"{LIKE}/2")], [event(at("10:10:00"), f"{LIKE}/3")]]
    land(spark, str(tmp_path / "in"), batches)
    got = jobs.stream_likes_per_minute(spark, str(tmp_path / "in"), str(tmp_path / "out"), max_files_per_trigger=1)
    assert {r.ts_minute.minute: r.likes for r in got.collect()} == {10: 2, 12: 1}


def test_missing_kind_is_one_group_across_batches(spark, tmp_path):
    land(spark, str(tmp_path / "in"), [[event(at("10:10:00"), None)], [event(at("10:10:30"), None), event(at("10:10:30"), f"{POST}/1")]])
    got = jobs.stream_events_per_minute_by_kind(spark, str(tmp_path / "in"), str(tmp_path / "out"), max_files_per_trigger=1)
    assert sorted((r.event_name or "", r.events) for r in got.collect()) == [("", 2), ("post", 1)]


def test_day_with_events_of_nobody_has_no_active_users(spark, tmp_path):
    land(spark, str(tmp_path / "in"), [[event(at("10:10:00"), f"{LIKE}/1", repo=None)], [event(at("10:11:00"), f"{LIKE}/2", repo=None)]])
    got = jobs.stream_daily_active_users(spark, str(tmp_path / "in"), str(tmp_path / "out"), max_files_per_trigger=1)
    assert [(r.ts_date, r.daus) for r in got.collect()] == [(DAY, 0)]


def test_words_of_very_old_events_count_and_old_versions_go(spark, tmp_path):
    record = {"text": "engineering tea"}
    times = [at("10:10:00"), "1999-01-01T00:00:00", at("10:12:00"), at("10:13:00")]
    land(spark, str(tmp_path / "in"), [[event(t, f"{POST}/{i}", record=record)] for i, t in enumerate(times)])
    got = jobs.stream_top_words(spark, str(tmp_path / "in"), str(tmp_path / "out"), max_files_per_trigger=1)
    assert {r.word.strip('"'): r.word_count for r in got.collect()} == {"engineering": 4, "tea": 4}
    assert len([p for p in (tmp_path / "out/ranking").iterdir() if p.name.startswith("v")]) == 2


def test_burst_over_two_batches_is_found_once_and_copies_do_not_make_one(spark, tmp_path):
    def likes(user, first, last):
        return [event(at(f"10:10:{i:02d}"), f"{LIKE}/{user}{i}", repo=user) for i in range(first, last)]

    folder = str(tmp_path / "in")
    land(spark, folder, [likes("quick", 0, 30) + likes("slow", 0, 30), likes("quick", 30, 50)])
    copies = lines_df(spark, likes("quick", 0, 30) + likes("slow", 0, 30), file_name="landing/0.ndjson", landed_at=dt.datetime(2025, 3, 3, 12))
    copies.coalesce(1).write.mode("append").parquet(folder)
    land(spark, folder, [[event(at("10:30:00"), f"{LIKE}/later")]])
    got = jobs.stream_fast_likers(spark, folder, str(tmp_path / "out"), max_files_per_trigger=1)
    assert [r.user_id for r in got.collect()] == ["quick"]
    # Only likes that a later one can still meet in a burst are kept.
    kept = max((tmp_path / "out/recent").iterdir())
    assert [r.user_id for r in spark.read.parquet(str(kept)).collect()] == ["u1"]


WITH_STATE = [
    jobs.stream_daily_active_users,
    jobs.stream_likes_per_minute,
    jobs.stream_publish_likes_csv,
    jobs.stream_events_per_minute_by_kind,
]


@pytest.mark.parametrize("job", WITH_STATE)
def test_state_partitions_follow_the_cluster_not_the_batch_jobs(spark, tmp_path, job):
    land(spark, str(tmp_path / "in"), [[event(at("10:10:00"), f"{LIKE}/1")]])
    configured = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "40")
    try:
        assert job(spark, str(tmp_path / "in"), str(tmp_path / "out")).count() == 1
        assert spark.conf.get("spark.sql.shuffle.partitions") == "40"
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", configured)
    partitions = [p for p in (tmp_path / "out/_checkpoint/state/0").iterdir() if p.name.isdigit()]
    assert len(partitions) == max(2 * spark.sparkContext.defaultParallelism, jobs.STATE_PARTITIONS)
