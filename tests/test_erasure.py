"""Erasure of deleted accounts from everything stored; all accounts and lines are invented."""

import datetime as dt

import pytest

from socialpulse.plans import erasure, jobs
from socialpulse.session import work_path
from tests.helpers import burst, event, lines_df
from tests.oracle import assert_same_rows
from tests.test_against_sql import FOLDERS, _folder

LIKE = "app.x.feed.like/1"


@pytest.mark.parametrize("folder", FOLDERS)
def test_stored_events_match_sql(spark, folder):
    root = _folder(folder)
    assert_same_rows(jobs.erase_deleted_accounts(spark, root), root, erasure.ERASE_DELETED_ACCOUNTS_SQL)


def _changes(spark, *rows):
    rows = [(i, did, day and dt.datetime(2025, 3, day), status) for i, (did, day, status) in enumerate(rows)]
    return spark.createDataFrame(rows, "change_id long, did string, changed_at timestamp_ntz, status string")


def test_only_the_last_known_status_counts(spark):
    changes = _changes(
        spark, ("gone", 1, "active"), ("gone", 2, "deleted"), ("gone", None, "active"), ("gone", 3, None),
        ("back", 1, "deleted"), ("back", 1, "active"), ("odd", 1, "Deleted"),
    )
    assert [r.user_id for r in erasure.deleted_accounts(changes).collect()] == ["gone"]


def test_nothing_of_an_erased_account_stays_or_comes_back(spark):
    log = burst("gone", 60, "2025-03-03T00:00:00", "2025-03-03T00:00:10")
    log += burst("kept", 60, "2025-03-04T00:00:00", "2025-03-04T00:00:10")
    log += [event("2025-03-04T00:00:00", LIKE, "gone"), event("2025-03-04T00:00:00", LIKE, None)]
    log += [event("bad", LIKE, "gone"), event("bad", LIKE, "kept"), '{"repo": "gone", "path": "torn', "torn"]
    lines, folder = lines_df(spark, log), work_path(spark, "erasure-test")
    changes = _changes(spark, ("gone", 5, "deleted"))

    erasure.store_events(lines, folder)
    assert erasure._stored(spark, f"{folder}/events", erasure.EVENTS_TYPE).count() == 122
    for source in (lines, lines, lines_df(spark, log, "landing/again.ndjson").limit(60)):
        found = erasure.erase_deleted_accounts(source, changes, folder).collect()
        assert sorted({str(r.user_id) for r in found}) == ["None", "kept"]
        assert len(found) == 61
        rejected = spark.read.parquet(f"{folder}/quarantine").collect()
        assert sorted(str(r.user_id) for r in rejected) == ["None", "kept"]
        assert [r.user_id for r in spark.table("fast_likers").collect()] == ["kept"]
        assert spark.read.text(f"{folder}/fast-likers.csv").count() == 2
