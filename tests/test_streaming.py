"""Streams over a small landing folder equal their batch twins, across a restart."""

import datetime as dt
import os
import tempfile

from socialpulse.operators import activity, bursts, likes, staging
from socialpulse.streaming import jobs as streams
from socialpulse.streaming.landing import stage_landed_files
from tests.helpers import burst, event, lines_df


def _land(spark, df, folder, name):
    staging_dir = os.path.join(folder, "_tmp_" + name)
    df.coalesce(1).write.mode("overwrite").parquet(staging_dir)
    part = [f for f in os.listdir(staging_dir) if f.endswith(".parquet")][0]
    os.makedirs(os.path.join(folder, "landing"), exist_ok=True)
    os.rename(os.path.join(staging_dir, part), os.path.join(folder, "landing", name + ".parquet"))


def _batches(spark):
    first = [event(f"2025-03-10T10:0{i}:00", f"app.x.feed.like/{i}", repo=f"u{i % 2}") for i in range(5)]
    first += burst("bot", 50, "2025-03-10T10:06:00", "2025-03-10T10:06:30")
    second = [event(f"2025-03-10T10:1{i}:00", f"app.x.feed.like/b{i}", repo="u3") for i in range(3)]
    second += ["not json"]
    t1, t2 = dt.datetime(2025, 3, 10, 10, 7), dt.datetime(2025, 3, 10, 10, 14)
    a = lines_df(spark, first, file_name="landing/a.ndjson", landed_at=t1)
    b = lines_df(spark, second, file_name="landing/b.ndjson", landed_at=t2)
    return a, b


def test_streams_equal_batch_after_restart(spark):
    folder = tempfile.mkdtemp(prefix="stream-test-")
    a, b = _batches(spark)
    _land(spark, a, folder, "001")
    # The same file landing twice must not double-count.
    _land(spark, a, folder, "002")
    likes_out, staged_out, fast_out, daus_out = (os.path.join(folder, n) for n in ("likes", "staged", "fast", "daus"))
    streams.stream_likes_per_minute(spark, os.path.join(folder, "landing"), likes_out)
    stage_landed_files(spark, os.path.join(folder, "landing"), staged_out)
    streams.stream_fast_likers(spark, os.path.join(folder, "landing"), fast_out)
    streams.stream_daily_active_users(spark, os.path.join(folder, "landing"), daus_out)
    _land(spark, b, folder, "003")
    streamed = streams.stream_likes_per_minute(spark, os.path.join(folder, "landing"), likes_out)
    staged_rows, quarantined, ledger = stage_landed_files(spark, os.path.join(folder, "landing"), staged_out)
    fast = streams.stream_fast_likers(spark, os.path.join(folder, "landing"), fast_out)
    daus = streams.stream_daily_active_users(spark, os.path.join(folder, "landing"), daus_out)

    all_lines = a.unionByName(a).unionByName(b)
    batch_staged = staging.stage_events(all_lines)
    want_likes = sorted(tuple(r) for r in likes.likes_per_minute(batch_staged).collect())
    assert sorted(tuple(r) for r in streamed.collect()) == want_likes
    assert sorted(tuple(r) for r in staged_rows.collect()) == sorted(tuple(r) for r in batch_staged.collect())
    assert quarantined.count() == 1
    assert sorted((r.file_name, r.lines, r.quarantined_lines) for r in ledger.collect()) == [("landing/a.ndjson", 55, 0), ("landing/b.ndjson", 4, 1)]
    assert sorted(tuple(r) for r in daus.collect()) == sorted(tuple(r) for r in activity.daily_active_users(batch_staged).collect())
    assert {r.user_id for r in fast.collect()} == {r.user_id for r in bursts.fast_likers(batch_staged).collect()} == {"bot"}


def test_late_like_is_flagged_bounded_and_repaired(spark):
    from socialpulse.operators import quality
    from socialpulse.plans import incremental

    folder = tempfile.mkdtemp(prefix="late-test-")
    on_time = [event(f"2025-03-10T10:0{i}:00", f"app.x.feed.like/a{i}", repo="u1") for i in range(6)]
    later = [
        event("2025-03-10T09:00:00", "app.x.feed.like/late", repo="u2"),
        event("2025-03-10T10:06:30", "app.x.feed.like/b1", repo="u3"),
    ]
    a = lines_df(spark, on_time, file_name="landing/a.ndjson", landed_at=dt.datetime(2025, 3, 10, 10, 6))
    b = lines_df(spark, later, file_name="landing/b.ndjson", landed_at=dt.datetime(2025, 3, 10, 10, 7))
    _land(spark, a, folder, "001")
    out = os.path.join(folder, "likes")
    streams.stream_likes_per_minute(spark, os.path.join(folder, "landing"), out)
    _land(spark, b, folder, "002")
    streamed = streams.stream_likes_per_minute(spark, os.path.join(folder, "landing"), out)

    all_lines = a.unionByName(b)
    batch = {r.ts_minute: r.likes for r in likes.likes_per_minute(staging.stage_events(all_lines)).collect()}
    got = {r.ts_minute: r.likes for r in streamed.collect()}
    late_minute = dt.datetime(2025, 3, 10, 9, 0)
    assert [r.timestamp for r in quality.late_lines(all_lines).collect()] == [late_minute]
    for minute, count in batch.items():
        floor = count - (1 if minute == late_minute else 0)
        assert floor <= got.get(minute, 0) <= count
    repaired = incremental.late_repair_likes_per_minute(all_lines, streamed, os.path.join(folder, "repaired"))
    assert {r.ts_minute: r.likes for r in repaired.collect()} == batch
