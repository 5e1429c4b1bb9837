"""Per-minute event series: likes per minute and its variants.

All series group on the event timestamp floored to the minute.  The grouping is a
two-phase hash aggregate (partial counts per task, one shuffle of one row per minute
and task), so a burst of likes in one minute never concentrates raw rows in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from socialpulse.functions.kinds import collection, typed_kind
from socialpulse.functions.times import floor_minute, floor_to
from socialpulse.operators.staging_sql import STAGED_EVENTS_CTE
from socialpulse.sources.event_log import valid_lines


def likes_per_minute(staged: DataFrame, event: str = "like", grain: str = "minute") -> DataFrame:
    """Rows of kind ``event`` per calendar minute: ``ts_minute, likes``, ascending.

    Any namespace counts (``com.example.feed.like`` is a like); replays count each
    time; minutes without likes have no row.  ``grain`` coarsens the buckets (for
    example ``hour``); the column keeps its name.
    """
    return (
        staged.where(F.col("event_name") == event)
        .groupBy(floor_to(F.col("timestamp"), grain).alias("ts_minute"))
        .agg(F.count(F.lit(1)).alias("likes"))
        .orderBy(F.asc_nulls_last("ts_minute"))
    )


def likes_per_minute_typed_scan(lines: DataFrame) -> DataFrame:
    """The script variant: reads only time and path, with the script's kind rule.

    Output ``ts_min, len``.  The kind is item four of the '.'-split head of the path,
    so ``org.example.note/3lj.like`` is not a like here.
    """
    valid = valid_lines(lines, "timestamp", "path", fields=("timestamp", "path"))
    return (
        valid.where(typed_kind(F.col("path")) == "like")
        .groupBy(floor_minute(F.col("timestamp")).alias("ts_min"))
        .agg(F.count(F.lit(1)).alias("len"))
        .orderBy(F.asc_nulls_first("ts_min"))
    )


def likes_per_hour_by_namespace(lines: DataFrame) -> DataFrame:
    """Likes per hour split by collection namespace: ``ts_hour, namespace, likes``.

    The staging rule counts a like from any namespace (``com.example.feed.like``
    included); the namespace is the first two '.'-fields of the collection, so this
    shows how much of the like count comes from non-standard namespaces.
    """
    namespace = F.substring_index(collection(F.col("path")), ".", 2)
    rows = valid_lines(lines, "timestamp", "event_name", namespace.alias("namespace"), fields=("timestamp", "path"))
    return (
        rows.where(F.col("event_name") == "like")
        .groupBy(floor_to(F.col("timestamp"), "hour").alias("ts_hour"), "namespace")
        .agg(F.count(F.lit(1)).alias("likes"))
    )


def events_per_minute_by_kind(staged: DataFrame) -> DataFrame:
    """Rows per (minute, event kind); empty and null kinds form their own groups."""
    return staged.groupBy(
        floor_minute(F.col("timestamp")).alias("ts_minute"), F.col("event_name")
    ).agg(F.count(F.lit(1)).alias("events"))


def likes_per_minute_deduplicated(lines: DataFrame) -> DataFrame:
    """Likes per minute counting each like identity ``(repo, path, cid)`` once.

    A replayed like counts at the least timestamp among its lines.  Null parts of the
    identity equal null parts (``<=>`` grouping semantics of ``groupBy``).
    """
    # Only the earliest time per identity is used, so copies of a line change nothing.
    likes = valid_lines(
        lines,
        "timestamp",
        "repo",
        "path",
        "cid",
        "event_name",
        fields=("timestamp", "repo", "path", "cid"),
        deduplicate=False,
    ).where(F.col("event_name") == "like")
    first = likes.groupBy("repo", "path", "cid").agg(F.min("timestamp").alias("first_seen"))
    return first.groupBy(floor_minute(F.col("first_seen")).alias("ts_minute")).agg(
        F.count(F.lit(1)).alias("likes")
    )


def likes_per_minute_gap_filled(per_minute: DataFrame) -> DataFrame:
    """Likes per minute with a zero row for every quiet minute between first and last.

    The days between the series' bounds are dealt to all tasks, which list the minutes of
    each, so that one stray early date makes many rows but no huge one.  The minutes are
    joined back with a plain equi-join.
    """
    bounds = per_minute.agg(F.min("ts_minute").alias("lo"), F.max("ts_minute").alias("hi"))
    days = bounds.where(F.col("lo").isNotNull()).select(
        "lo", "hi", F.explode(F.sequence(F.to_date("lo"), F.to_date("hi"))).alias("day")
    )
    # With a number given, adaptive execution does not merge the few bytes of days into one task.
    days = days.repartition(int(per_minute.sparkSession.conf.get("spark.sql.shuffle.partitions")), "day")
    minute, kind = F.expr("INTERVAL 1 MINUTE"), per_minute.schema["ts_minute"].dataType
    first = F.greatest("lo", F.col("day").cast(kind))
    last = F.least("hi", F.date_add("day", 1).cast(kind) - minute)
    minutes = days.select(F.explode(F.sequence(first, last, minute)).alias("ts_minute"))
    return (
        minutes.join(per_minute, "ts_minute", "left")
        .select("ts_minute", F.coalesce(F.col("likes"), F.lit(0)).cast("bigint").alias("likes"))
        .orderBy("ts_minute")
    )


LIKES_PER_MINUTE_SQL = STAGED_EVENTS_CTE + """
SELECT date_trunc('minute', "timestamp") AS ts_minute, count(*) AS likes
FROM staged WHERE event_name = 'like'
GROUP BY 1 ORDER BY 1
"""

LIKES_PER_MINUTE_TYPED_SCAN_SQL = STAGED_EVENTS_CTE + """
SELECT date_trunc('minute', "timestamp") AS ts_min, count(*) AS len
FROM valid_lines
WHERE string_split(split_part(path, '/', 1), '.')[4] = 'like'
GROUP BY 1 ORDER BY 1
"""

EVENTS_PER_MINUTE_BY_KIND_SQL = STAGED_EVENTS_CTE + """
SELECT date_trunc('minute', "timestamp") AS ts_minute, event_name, count(*) AS events
FROM staged GROUP BY 1, 2
"""

LIKES_PER_MINUTE_DEDUPLICATED_SQL = STAGED_EVENTS_CTE + """
, firsts AS (
    SELECT repo, path, cid, min("timestamp") AS first_seen
    FROM valid_lines WHERE event_name = 'like' GROUP BY repo, path, cid
)
SELECT date_trunc('minute', first_seen) AS ts_minute, count(*) AS likes FROM firsts GROUP BY 1
"""

LIKES_PER_MINUTE_GAP_FILLED_SQL = STAGED_EVENTS_CTE + """
, lpm AS (
    SELECT date_trunc('minute', "timestamp") AS ts_minute, count(*) AS likes
    FROM staged WHERE event_name = 'like' GROUP BY 1
),
all_minutes AS (
    SELECT unnest(generate_series(min(ts_minute), max(ts_minute), INTERVAL 1 MINUTE)) AS ts_minute
    FROM lpm
)
SELECT m.ts_minute, COALESCE(lpm.likes, 0) AS likes
FROM all_minutes m LEFT JOIN lpm USING (ts_minute)
"""

METRIC_PREVIEW_SQL = LIKES_PER_MINUTE_SQL.rstrip() + " LIMIT 5\n"

LIKES_PER_HOUR_BY_NAMESPACE_SQL = STAGED_EVENTS_CTE + """
SELECT date_trunc('hour', "timestamp") AS ts_hour,
       array_to_string(string_split(split_part(path, '/', 1), '.')[1:2], '.') AS namespace,
       count(*) AS likes
FROM valid_lines WHERE event_name = 'like' GROUP BY 1, 2
"""
