"""Visits, conversations, current records and churn: against plain SQL and on small made-up logs."""

import json

import pytest

from socialpulse.operators import activity, commits, sessions, staging, threads
from socialpulse.sources import tables
from tests.oracle import assert_same_rows
from tests.test_against_sql import FOLDERS, _folder


@pytest.mark.parametrize("folder", FOLDERS)
def test_jobs_match_sql(spark, folder):
    root = _folder(folder)
    lines = tables.event_lines(spark, root)
    staged = staging.stage_events(lines)
    split = activity.retention_churn_split(staged, tables.accounts(spark, root), tables.account_status_changes(spark, root))
    assert_same_rows(sessions.user_sessions(staged), root, sessions.USER_SESSIONS_SQL)
    assert_same_rows(split, root, activity.RETENTION_CHURN_SPLIT_SQL)
    assert_same_rows(commits.current_repo_records(tables.repo_commits(spark, root)), root, commits.CURRENT_REPO_RECORDS_SQL)
    assert_same_rows(threads.conversation_threads(lines), root, threads.CONVERSATION_THREADS_SQL)


def test_long_chains_and_loops_of_replies(spark):
    """Invented posts: a chain of 40 replies under a missing post, and two that answer each other."""
    parents = {f"p{i}": f"p{i - 1}" for i in range(1, 41)} | {"a": "b", "b": "a", "c": "a"}
    rows = []
    for i, (name, parent) in enumerate(parents.items()):
        line = {
            "timestamp": f"2025-03-03T00:00:{i:02d}",
            "path": f"app.example.feed.post/{name}",
            "repo": f"user{i % 7}",
            "record": {"reply": {"parent": {"uri": f"at://user{(list(parents).index(parent) if parent in parents else 0) % 7}/app.example.feed.post/{parent}"}}},
        }
        rows.append(("f", i, None, json.dumps(line)))
    lines = spark.createDataFrame(rows, "file_name string, line_no long, landed_at timestamp_ntz, line string")
    found = threads.conversation_threads(lines).collect()
    assert [(r.root_uri, r.root_in_log, r.replies, r.participants, r.depth) for r in found] == [
        ("at://user0/app.example.feed.post/p0", False, 40, 7, 40)
    ]
