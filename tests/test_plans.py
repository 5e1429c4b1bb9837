"""Physical plans: no Python in batch jobs, pruned scans, top-k without a global sort."""

import os

from socialpulse.operators import activity, bursts, likes, staging, words
from socialpulse.sources import tables
from tests.conftest import data_root

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _lines(spark):
    return tables.event_lines(spark, os.path.join(data_root(), "sf0.001"))


def test_batch_jobs_stay_in_the_jvm(spark):
    lines = _lines(spark)
    staged = staging.stage_events(lines)
    for df in (
        staged,
        likes.likes_per_minute(staged),
        bursts.fast_likers(staged),
        bursts.fast_liker_episodes(staged),
        words.top_ten_words(staged),
        words.top_meaningful_words(lines),
        activity.daily_active_users(staged),
    ):
        plan = _plan(df)
        assert not any(node in plan for node in PYTHON_NODES), plan


def test_top_k_is_taken_per_task(spark):
    staged = staging.stage_events(_lines(spark), columns=("record_text",))
    plan = _plan(words.top_ten_words(staged))
    assert "TakeOrderedAndProject" in plan and "rangepartitioning" not in plan


def test_burst_window_is_partitioned_by_time_bucket(spark):
    staged = staging.stage_events(_lines(spark), columns=("timestamp", "event_name", "user_id"))
    plan = _plan(bursts.fast_likers(staged))
    assert "hashpartitioning(user_id" in plan and "bucket" in plan.split("Window")[1].split("\n")[0]


def test_scan_reads_only_the_line_columns_it_needs(spark):
    lines = _lines(spark)
    staged = staging.stage_events(lines, columns=("timestamp", "event_name"))
    plan = _plan(likes.likes_per_minute(staged))
    scan = [row for row in plan.split("\n") if "FileScan parquet" in row][0]
    assert "landed_at" not in scan and "line" in scan


def _exchanges(plan: str) -> list[str]:
    final = plan.split("== Initial Plan ==")[0]
    return [row.strip() for row in final.split("\n") if "Exchange hashpartitioning" in row or "Exchange rangepartitioning" in row]


def test_copy_insensitive_jobs_skip_the_line_shuffle(spark):
    staged = staging.stage_events(_lines(spark), columns=("timestamp", "event_name", "user_id"), deduplicate=False)
    exchanges = _exchanges(_plan(activity.daily_active_users(staged)))
    assert exchanges and not any("file_name" in e for e in exchanges), exchanges


def test_burst_input_is_shuffled_once(spark):
    staged = staging.stage_events(_lines(spark), columns=("timestamp", "event_name", "user_id"), deduplicate=False)
    exchanges = _exchanges(_plan(bursts.fast_likers(staged)))
    keyed_by_line = [e for e in exchanges if "file_name" in e]
    by_bucket = [e for e in exchanges if "hashpartitioning(user_id" in e and "bucket" in e]
    assert not keyed_by_line and len(by_bucket) == 1, exchanges
