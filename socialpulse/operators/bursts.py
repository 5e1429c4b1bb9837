"""Bursts of rapid liking: fast likers, their peak counts, episodes and like share.

A user is a fast liker when some like at time ``a`` has, ``n - 1`` positions later in
the user's time-ordered likes, a like at ``b`` with ``b - a`` under ``seconds``.

Skew.  One automated account can hold a large share of all likes, so no window here
is partitioned by user alone.  Likes are partitioned by ``(user_id, bucket)``, where a
bucket is a fixed span of event time (ten minutes by default).  Each bucket also
receives a copy of the likes in the first ``seconds`` of the next bucket.  A run of
likes starting in a bucket and lasting under ``seconds`` then lies wholly inside that
bucket's partition, so offset windows and range counts computed there equal those
over the user's whole history, and a single user's likes spread over as many tasks as
there are buckets.  Only likes in the look-ahead margin are copied (one tenth of the
likes for the default sizes).

Copies of a landed line (a file landed twice) are collapsed inside those same
``(user_id, bucket)`` partitions, so staged rows may be passed in without the
log-wide de-duplication: one shuffle then serves both.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from socialpulse.functions.text import normalize_handle
from socialpulse.functions.times import epoch_micros
from socialpulse.operators.staging_sql import STAGED_EVENTS_CTE

MICROS = 1_000_000
DEFAULT_LIKES = 50
DEFAULT_SECONDS = 60
DEFAULT_BUCKET_SECONDS = 600
CLOCKS = ("boundary", "elapsed")


LINE_KEY = ["file_name", "line_no"]


def _keyed(df: DataFrame) -> bool:
    return all(c in df.columns for c in LINE_KEY)


def like_times(staged: DataFrame, event: str = "like") -> DataFrame:
    """Like rows with a user: ``user_id, timestamp, us`` (epoch microseconds).

    The line key (``file_name, line_no``) is kept when present, so copies of a line
    can be collapsed later; rows without it are taken as distinct likes.
    """
    key = LINE_KEY if _keyed(staged) else []
    return staged.where((F.col("event_name") == event) & F.col("user_id").isNotNull()).select(
        *key, "user_id", "timestamp", epoch_micros(F.col("timestamp")).alias("us")
    )


def bucketed_with_lookahead(likes: DataFrame, seconds: int, bucket_seconds: int) -> DataFrame:
    """Assign each like to its time bucket and copy margin likes into the previous one.

    Output ``user_id, timestamp, us, bucket, owned``: ``owned`` is true on the like's
    own bucket and false on the copy.  Rows are hash-partitioned by
    ``(user_id, bucket)`` and copies of a landed line (same ``file_name, line_no``)
    are collapsed within those partitions, so one shuffle serves both the line
    de-duplication and the per-bucket windows that follow.
    """
    if bucket_seconds < seconds:
        raise ValueError("bucket_seconds must be at least the burst length")
    bucket_us = bucket_seconds * MICROS
    horizon_us = seconds * MICROS
    own = F.floor(F.col("us") / F.lit(bucket_us))
    home = F.struct(own.alias("bucket"), F.lit(True).alias("owned"))
    previous = F.struct((own - 1).alias("bucket"), F.lit(False).alias("owned"))
    in_margin = F.col("us") - own * F.lit(bucket_us) < F.lit(horizon_us)
    placements = F.when(in_margin, F.array(home, previous)).otherwise(F.array(home))
    key = LINE_KEY if _keyed(likes) else []
    placed = likes.select(*key, "user_id", "timestamp", "us", F.inline(placements))
    colocated = placed.repartition("user_id", "bucket")
    if not key:
        return colocated
    return colocated.dropDuplicates(["user_id", "bucket", *key, "owned"]).drop(*key)


def _bucket_window() -> Window:
    return Window.partitionBy("user_id", "bucket").orderBy("us")


def starts_in(rows: DataFrame, n: int, seconds: int, clock: str) -> DataFrame:
    """Burst starts among bucketed like rows (see :func:`bucketed_with_lookahead`)."""
    if clock not in CLOCKS:
        raise ValueError(f"clock must be one of {CLOCKS}")
    end_us = F.lead("us", n - 1).over(_bucket_window())
    starts = rows.select("user_id", "bucket", "us", "owned", end_us.alias("end_us"))
    if clock == "boundary":
        gap_ok = F.floor(F.col("end_us") / MICROS) - F.floor(F.col("us") / MICROS) < seconds
    else:
        gap_ok = F.col("end_us") - F.col("us") < seconds * MICROS
    return starts.where(F.col("owned") & F.col("end_us").isNotNull() & gap_ok).drop("owned")


def burst_starts(
    staged: DataFrame,
    n: int = DEFAULT_LIKES,
    seconds: int = DEFAULT_SECONDS,
    clock: str = "boundary",
    bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
) -> DataFrame:
    """Likes that start a burst: ``user_id, bucket, us, end_us``.

    ``end_us`` is the time of the like ``n - 1`` positions later.  With the
    ``boundary`` clock the gap is counted in whole clock seconds
    (``floor(b) - floor(a)``), so 00:00:00.9 to 00:01:00.1 counts as 60 seconds; with
    ``elapsed`` it is the exact elapsed time.
    """
    rows = bucketed_with_lookahead(like_times(staged), seconds, bucket_seconds)
    return starts_in(rows, n, seconds, clock)


def fast_likers(
    staged: DataFrame,
    n: int = DEFAULT_LIKES,
    seconds: int = DEFAULT_SECONDS,
    clock: str = "boundary",
    bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
) -> DataFrame:
    """Distinct users with ``n`` likes inside ``seconds`` (``clock`` as in :func:`burst_starts`)."""
    return burst_starts(staged, n, seconds, clock, bucket_seconds).select("user_id").distinct()


def fast_liker_counts(
    staged: DataFrame,
    n: int = DEFAULT_LIKES,
    seconds: int = DEFAULT_SECONDS,
    bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
) -> DataFrame:
    """Each fast liker's peak number of likes in any span ``[t, t + seconds)``.

    ``user_id, likes`` for users whose peak reaches ``n``, largest first, then by
    user.  The span starts at one of the user's likes, ties included; elapsed time.

    Every like also puts a mark at the end of its span.  The likes running up to the mark,
    less those before the like, are the likes in the span, so the work does not grow with
    the number of likes per span.
    """
    rows = bucketed_with_lookahead(like_times(staged), seconds, bucket_seconds)
    before = (F.rank().over(_bucket_window()) - 1).cast("long")
    like = F.struct(F.col("us").alias("at"), F.lit(1).alias("like"), F.lit(None).cast("long").alias("before"))
    mark = F.struct((F.col("us") + seconds * MICROS).alias("at"), F.lit(0).alias("like"), before.alias("before"))
    points = rows.select("user_id", "bucket", "owned", like.alias("own"), mark.alias("end"))
    points = points.select("user_id", "bucket", "owned", F.inline(F.array("own", "end")))
    # A mark comes before likes of the same instant, which its span no longer holds.
    upto = Window.partitionBy("user_id", "bucket").orderBy("at", "like").rowsBetween(Window.unboundedPreceding, 0)
    counts = points.withColumn("likes", F.sum("like").over(upto) - F.col("before"))
    peaks = counts.where("owned AND before IS NOT NULL").groupBy("user_id").agg(F.max("likes").alias("likes"))
    return peaks.where(F.col("likes") >= n).orderBy(F.desc("likes"), F.asc("user_id"))


def _merge_intervals(spans: DataFrame, keys: list[str], start: str, end: str) -> DataFrame:
    """Merge overlapping or touching ``[start, end]`` intervals within each key group."""
    w = Window.partitionBy(*keys).orderBy(start, end)
    reach = F.max(end).over(w.rowsBetween(Window.unboundedPreceding, -1))
    opens = (reach.isNull() | (F.col(start) > reach)).cast("int")
    marked = spans.withColumn("_opens", opens)
    grouped = marked.withColumn(
        "_island", F.sum("_opens").over(w.rowsBetween(Window.unboundedPreceding, 0))
    )
    return grouped.groupBy(*keys, "_island").agg(F.min(start).alias(start), F.max(end).alias(end)).drop("_island")


def _likes_inside(episodes: DataFrame, rows: DataFrame, bucket_us: int) -> DataFrame:
    """``episodes`` (``user_id, start_us, end_us``) with ``likes``, counted among bucketed like ``rows``.

    Each episode meets only the buckets that it touches, on the rows' own partitioning.
    Copies in the look-ahead margin are left out by the count, not by a filter: both uses
    of ``rows`` then read one shuffle.
    """
    first, last = (F.floor(F.col(c) / F.lit(bucket_us)) for c in ("start_us", "end_us"))
    touched = episodes.select("*", F.explode(F.sequence(first, last)).alias("bucket"))
    inside = (F.col("us") >= F.col("start_us")) & (F.col("us") <= F.col("end_us"))
    met = rows.join(touched, ["user_id", "bucket"]).groupBy("user_id", "start_us", "end_us")
    return met.agg(F.count(F.when(F.col("owned") & inside, F.lit(1))).alias("likes"))


def fast_liker_episodes(
    staged: DataFrame,
    n: int = DEFAULT_LIKES,
    seconds: int = DEFAULT_SECONDS,
    bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
) -> DataFrame:
    """Bursts as merged time spans: ``user_id, episode_start, episode_end, likes``.

    Every like at ``a`` whose like ``n - 1`` positions later is at ``b`` with
    ``b - a`` under ``seconds`` (elapsed) marks ``[a, b]``; a user's overlapping or
    touching spans merge into one episode; ``likes`` counts the user's likes inside it.

    Spans are merged first within each ``(user, bucket)``.  Only islands near a bucket
    edge (ending past their bucket, or starting within ``seconds`` of its start) can
    meet islands of other buckets; those few (at most two per user and bucket) are
    merged per user.  Likes are then counted in the buckets that episodes touch; likes of
    other users and times are not looked at again.  Spans and counts derive from the same
    bucketed like rows, so the log is staged and shuffled once.
    """
    rows = bucketed_with_lookahead(like_times(staged), seconds, bucket_seconds)
    spans = starts_in(rows, n, seconds, "elapsed").select("user_id", "bucket", F.col("us").alias("start_us"), "end_us")
    local = _merge_intervals(spans, ["user_id", "bucket"], "start_us", "end_us")
    bucket_us = bucket_seconds * MICROS
    near_edge = (F.col("end_us") >= (F.col("bucket") + 1) * bucket_us) | (
        F.col("start_us") < F.col("bucket") * bucket_us + seconds * MICROS
    )
    inner = local.where(~near_edge).select("user_id", "start_us", "end_us")
    edge = _merge_intervals(local.where(near_edge).drop("bucket"), ["user_id"], "start_us", "end_us")
    return _likes_inside(inner.unionByName(edge), rows, bucket_us).select(
        "user_id",
        F.timestamp_micros("start_us").cast("timestamp_ntz").alias("episode_start"),
        F.timestamp_micros("end_us").cast("timestamp_ntz").alias("episode_end"),
        "likes",
    )


def fast_liker_like_share(staged: DataFrame, fast: DataFrame) -> DataFrame:
    """Per date: all likes, likes by the given fast likers, and their share.

    Likes are first counted per ``(date, user)`` (a two-phase aggregate, so a hot
    account is one row per date before any join); only those counts meet ``fast``,
    which adaptive execution broadcasts when its measured size is small.
    """
    likes = staged.where(F.col("event_name") == "like")
    per_user = likes.groupBy(F.to_date("timestamp").alias("ts_date"), "user_id").agg(F.count(F.lit(1)).alias("n"))
    marked = per_user.join(fast.select("user_id", F.lit(True).alias("_fast")), "user_id", "left")
    daily = marked.groupBy("ts_date").agg(
        F.sum("n").cast("bigint").alias("likes"),
        F.coalesce(F.sum(F.when(F.col("_fast"), F.col("n"))), F.lit(0)).cast("bigint").alias("fast_liker_likes"),
    )
    return daily.withColumn("share", F.col("fast_liker_likes") / F.col("likes"))


def with_account_details(fast: DataFrame, accounts: DataFrame) -> DataFrame:
    """Fast likers with their account's trimmed, lower-cased handle and creation time."""
    acc = accounts.select(
        F.col("did").alias("user_id"),
        normalize_handle(F.col("handle")).alias("handle"),
        "created_at",
        F.lit(True).alias("_found"),
    )
    joined = fast.select("user_id").join(acc, "user_id", "left")
    return joined.select("user_id", "handle", "created_at", F.coalesce("_found", F.lit(False)).alias("in_accounts"))


_LIKE_ORDER_CTE = STAGED_EVENTS_CTE + """
, ordered AS (
    SELECT user_id, "timestamp" AS a,
           lead("timestamp", 49) OVER (PARTITION BY user_id ORDER BY "timestamp") AS b
    FROM staged WHERE event_name = 'like' AND user_id IS NOT NULL
)
"""

FAST_LIKERS_SQL = _LIKE_ORDER_CTE + """
SELECT DISTINCT user_id FROM ordered
WHERE b IS NOT NULL AND (epoch_us(b) // 1000000) - (epoch_us(a) // 1000000) < 60
"""

FAST_LIKERS_ELAPSED_SQL = _LIKE_ORDER_CTE + """
SELECT DISTINCT user_id FROM ordered
WHERE b IS NOT NULL AND epoch_us(b) - epoch_us(a) < 60000000
"""

FAST_LIKER_COUNTS_SQL = STAGED_EVENTS_CTE + """
, likes AS (
    SELECT user_id, epoch_us("timestamp") AS us FROM staged
    WHERE event_name = 'like' AND user_id IS NOT NULL
),
windowed AS (
    SELECT user_id, count(*) OVER (PARTITION BY user_id ORDER BY us
                                   RANGE BETWEEN CURRENT ROW AND 59999999 FOLLOWING) AS likes
    FROM likes
)
SELECT user_id, max(likes) AS likes FROM windowed GROUP BY user_id HAVING max(likes) >= 50
ORDER BY likes DESC, user_id
"""

FAST_LIKER_EPISODES_SQL = STAGED_EVENTS_CTE + """
, likes AS (
    SELECT user_id, epoch_us("timestamp") AS us FROM staged
    WHERE event_name = 'like' AND user_id IS NOT NULL
),
spans AS (
    SELECT user_id, a, b FROM (
        SELECT user_id, us AS a, lead(us, 49) OVER (PARTITION BY user_id ORDER BY us) AS b FROM likes
    ) WHERE b IS NOT NULL AND b - a < 60000000
),
marked AS (
    SELECT user_id, a, b,
           CASE WHEN a <= max(b) OVER (PARTITION BY user_id ORDER BY a, b
                                       ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
                THEN 0 ELSE 1 END AS opens
    FROM spans
),
islands AS (
    SELECT user_id, a, b, sum(opens) OVER (PARTITION BY user_id ORDER BY a, b
                                          ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS island
    FROM marked
),
episodes AS (
    SELECT user_id, min(a) AS s, max(b) AS e FROM islands GROUP BY user_id, island
)
SELECT e.user_id, make_timestamp(e.s) AS episode_start, make_timestamp(e.e) AS episode_end,
       (SELECT count(*) FROM likes l WHERE l.user_id = e.user_id AND l.us BETWEEN e.s AND e.e) AS likes
FROM episodes e
"""

FAST_LIKER_LIKE_SHARE_SQL = _LIKE_ORDER_CTE + """
, fast AS (
    SELECT DISTINCT user_id FROM ordered
    WHERE b IS NOT NULL AND (epoch_us(b) // 1000000) - (epoch_us(a) // 1000000) < 60
)
SELECT CAST("timestamp" AS DATE) AS ts_date, count(*) AS likes,
       count(f.user_id) AS fast_liker_likes,
       count(f.user_id) / count(*) AS share
FROM staged s LEFT JOIN fast f ON s.user_id = f.user_id
WHERE s.event_name = 'like'
GROUP BY 1
"""

FAST_LIKERS_WITH_ACCOUNTS_SQL = _LIKE_ORDER_CTE + """
, fast AS (
    SELECT DISTINCT user_id FROM ordered
    WHERE b IS NOT NULL AND (epoch_us(b) // 1000000) - (epoch_us(a) // 1000000) < 60
)
SELECT f.user_id, lower(regexp_replace(a.handle, '^\\s+|\\s+$', '', 'g')) AS handle, a.created_at, a.did IS NOT NULL AS in_accounts
FROM fast f LEFT JOIN accounts a ON a.did = f.user_id
"""
