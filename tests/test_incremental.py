"""Incremental maintenance and publishing: equal to full rebuilds, safe to rerun."""

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from socialpulse.operators import activity, quality, staging
from socialpulse.plans import incremental, publish
from socialpulse.sources import tables
from tests.conftest import data_root
from tests.helpers import event, lines_df

LIKE = "a.b.feed.like/1"


def test_late_repair_parses_the_log_once_and_counts_copies_once(spark, tmp_path, monkeypatch):
    spark.catalog.clearCache()
    kept = []

    def watched(rows, *args, **kwargs):
        kept.append(sum(table.numCachedPartitions() for table in spark.sparkContext._jsc.sc().getRDDStorageInfo()) if rows.is_cached else 0)
        return quality.late_lines(rows, *args, **kwargs)

    monkeypatch.setattr(incremental, "late_lines", watched)
    clock = dt.datetime(2025, 3, 10, 10)
    early = lines_df(spark, [event("2025-03-10T09:59:00", LIKE), event("2025-03-10T09:59:30", None, repo=None), "torn {"], "a", clock)
    late = lines_df(spark, [event("2025-03-10T09:00:00", LIKE), event("2025-03-10T09:00:01", LIKE, repo=None)], "b", clock + dt.timedelta(hours=2))
    again = late.withColumn("landed_at", F.col("landed_at") + F.expr("INTERVAL 1 HOUR"))
    # The streamed count of the minute without late lines is made up, to show that it stays.
    streamed = spark.createDataFrame([(dt.datetime(2025, 3, 10, 9, 59), 7)], "ts_minute timestamp_ntz, likes long")
    for name, lines, wanted in (("all", early.unionByName(late).unionByName(again), {0: 2, 59: 7}), ("none", early.limit(0), {59: 7})):
        repaired = incremental.late_repair_likes_per_minute(lines, streamed, str(tmp_path / name))
        assert {r.ts_minute.minute: r.likes for r in repaired.collect()} == wanted
    assert kept[0] > 0


def _lines(spark):
    return tables.event_lines(spark, os.path.join(data_root(), "sf0.001"))


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_merged_summary_equals_full_summary_and_remerge_is_harmless(spark):
    lines = _lines(spark)
    folder = tempfile.mkdtemp(prefix="merge-")
    merged = incremental.merge_user_activity_summary(lines, folder)
    full = activity.user_activity_summary(staging.stage_events(lines, columns=("timestamp", "event_name", "user_id")))
    assert _rows(merged) == _rows(full)
    later = lines.where(F.col("landed_at") >= F.lit("2025-03-20").cast("timestamp_ntz"))
    again = incremental._merge_summary_version(spark, later, [f"{folder}/v0001", f"{folder}/v0002"], f"{folder}/v0003")
    assert _rows(again) == _rows(full)


def test_daily_refresh_equals_full_rebuild(spark):
    lines = _lines(spark)
    refreshed = incremental.incremental_daily_refresh(lines, tempfile.mkdtemp(prefix="daus-"))
    full = activity.daily_active_users(staging.stage_events(lines, columns=("timestamp", "event_name", "user_id")))
    assert _rows(refreshed) == _rows(full)


def test_recount_reads_touched_dates_only(spark):
    folder = tempfile.mkdtemp(prefix="active-users-")
    dates = incremental._add_active_users(_lines(spark), folder)
    plan = incremental._users_per_date(folder, dates.orderBy("ts_date").limit(1))._jdf.queryExecution().toString()
    assert "PartitionFilters: [isnotnull(ts_date" in plan or "PartitionFilters: [(ts_date" in plan


def test_partitioned_staging_rerun_does_not_duplicate(spark):
    lines = _lines(spark)
    folder = tempfile.mkdtemp(prefix="by-date-")
    first = _rows(incremental.persist_staged_events_by_date(lines, folder))
    second = _rows(incremental.persist_staged_events_by_date(lines, folder))
    assert first == second
    assert sum(r[1] for r in first) == staging.stage_events(lines).count()


def test_refresh_publishes_identical_files_twice(spark):
    lines = _lines(spark)
    outputs = []
    for _ in range(2):
        out = tempfile.mkdtemp(prefix="refresh-")
        counts = dict((r.metric, r.row_count) for r in publish.refresh_metrics(lines, out).collect())
        folder = os.path.join(out, "csv")
        files = {}
        for name in sorted(os.listdir(folder)):
            with open(os.path.join(folder, name), "rb") as fh:
                files[name] = fh.read()
        outputs.append((counts, files))
    assert outputs[0] == outputs[1]
    counts, files = outputs[0]
    assert set(files) == {"likes-per-minute.csv", "fast-likers.csv", "top-ten-word.csv", "daus.csv"}
    assert files["likes-per-minute.csv"].startswith(b"ts_minute,likes\n")
    assert counts["likes_per_minute"] == files["likes-per-minute.csv"].count(b"\n") - 1


def test_refresh_can_publish_a_subset(spark):
    out = tempfile.mkdtemp(prefix="refresh-subset-")
    counts = publish.refresh_metrics(_lines(spark), out, metrics=["daily_active_users"]).collect()
    assert [r.metric for r in counts] == ["daily_active_users"]
    assert os.listdir(os.path.join(out, "csv")) == ["daus.csv"]
