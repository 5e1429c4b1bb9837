"""Fast-liker rules on hand-built bursts, checked against a brute-force scan."""

import datetime as dt

from socialpulse.operators import bursts, staging
from tests.helpers import burst, lines_df

DAY = "2025-03-10T"

CASES = {
    "one_short": (49, "00:00:00", "00:00:01"),
    "exactly_enough": (50, "00:00:00", "00:00:59.9"),
    "exactly_a_minute": (50, "00:00:00", "00:01:00"),
    "boundary_split": (50, "00:00:00.9", "00:01:00.1"),
    "crosses_minute": (50, "00:00:50", "00:01:10"),
    "all_tied": (120, "00:00:05", "00:00:05"),
    # Crosses a ten-minute bucket edge: the run starts before 00:10 and ends after it.
    "crosses_bucket": (50, "00:09:30", "00:10:20"),
}


def _staged(spark):
    events = []
    for user, (count, first, rest) in CASES.items():
        events += burst(user, count, DAY + first, DAY + rest)
    return staging.stage_events(lines_df(spark, events), columns=("timestamp", "event_name", "user_id"))


def _brute(times, clock):
    times = sorted(times)
    for i in range(len(times) - 49):
        a, b = times[i], times[i + 49]
        gap = int(b.timestamp()) - int(a.timestamp()) if clock == "boundary" else (b - a).total_seconds()
        if gap < 60:
            return True
    return False


def test_fast_likers_both_clocks(spark):
    staged = _staged(spark)
    boundary = {r.user_id for r in bursts.fast_likers(staged).collect()}
    elapsed = {r.user_id for r in bursts.fast_likers(staged, clock="elapsed").collect()}
    assert boundary == {"exactly_enough", "crosses_minute", "all_tied", "crosses_bucket"}
    assert elapsed == boundary | {"boundary_split"}


def test_fast_likers_match_brute_force(spark):
    staged = _staged(spark)
    rows = staged.where("event_name = 'like'").collect()
    by_user = {}
    for r in rows:
        by_user.setdefault(r.user_id, []).append(r.timestamp.replace(tzinfo=dt.timezone.utc))
    for clock in ("boundary", "elapsed"):
        want = {u for u, ts in by_user.items() if _brute(ts, clock)}
        got = {r.user_id for r in bursts.fast_likers(staged, clock=clock).collect()}
        assert got == want


def test_peak_counts_and_episodes(spark):
    staged = _staged(spark)
    counts = {r.user_id: r.likes for r in bursts.fast_liker_counts(staged).collect()}
    assert counts == {"exactly_enough": 50, "boundary_split": 50, "crosses_minute": 50, "all_tied": 120, "crosses_bucket": 50}
    episodes = {r.user_id: r.likes for r in bursts.fast_liker_episodes(staged).collect()}
    assert episodes == counts


def test_small_buckets_give_same_users(spark):
    staged = _staged(spark)
    default = {r.user_id for r in bursts.fast_likers(staged).collect()}
    narrow = {r.user_id for r in bursts.fast_likers(staged, bucket_seconds=60).collect()}
    assert default == narrow


def test_copies_of_lines_do_not_make_bursts(spark):
    # 30 likes inside a minute, each line landed twice: 60 rows but only 30 likes.
    events = burst("copied", 30, DAY + "00:00:00", DAY + "00:00:10")
    events += burst("real", 50, DAY + "00:00:00", DAY + "00:00:10")
    lines = lines_df(spark, events)
    doubled = lines.unionByName(lines)
    raw = staging.stage_events(doubled, columns=("timestamp", "event_name", "user_id"), deduplicate=False)
    assert {r.user_id for r in bursts.fast_likers(raw).collect()} == {"real"}
    assert {r.user_id: r.likes for r in bursts.fast_liker_counts(raw).collect()} == {"real": 50}
    assert {r.user_id: r.likes for r in bursts.fast_liker_episodes(raw).collect()} == {"real": 50}
