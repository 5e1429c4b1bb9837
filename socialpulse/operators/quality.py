"""Data-quality checks: key tests, freshness, null counts, drift, replays and orphans.

Each check returns failing rows or a small report, so it can be published like any
metric and asserted on.  All of them are single-pass aggregates or equi-joins.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from socialpulse.functions.kinds import typed_kind
from socialpulse.functions.text import normalize_handle
from socialpulse.functions.times import epoch_micros, floor_minute, seconds_between
from socialpulse.operators.staging_sql import STAGED_EVENTS_CTE
from socialpulse.schemas import STAGED_COLUMNS
from socialpulse.sources.event_log import valid_lines


def check_unique(df: DataFrame, column: str) -> DataFrame:
    """Non-null values of ``column`` occurring more than once, with their counts."""
    return df.where(F.col(column).isNotNull()).groupBy(column).count().where(F.col("count") > 1)


def check_not_null(df: DataFrame, column: str) -> DataFrame:
    """Rows whose ``column`` is null."""
    return df.where(F.col(column).isNull())


def key_check_report(tables: dict[str, tuple[DataFrame, str]]) -> DataFrame:
    """``metric, column_name, check, failing_rows, passed`` for unique and not-null tests.

    ``tables`` maps a metric name to ``(table, key column)``.  Each table is scanned
    once; both counts come from one aggregate over its key counts.
    """
    reports = []
    for metric, (df, column) in tables.items():
        per_key = df.groupBy(column).agg(F.count(F.lit(1)).alias("n"))
        counts = per_key.agg(
            F.coalesce(F.sum(F.when(F.col(column).isNull(), F.col("n"))), F.lit(0)).alias("not_null"),
            F.count(F.when(F.col(column).isNotNull() & (F.col("n") > 1), F.lit(1))).alias("unique"),
        )
        reports.append(
            counts.select(
                F.lit(metric).alias("metric"),
                F.lit(column).alias("column_name"),
                F.explode(
                    F.array(
                        F.struct(F.lit("unique").alias("check"), F.col("unique").cast("bigint").alias("failing_rows")),
                        F.struct(F.lit("not_null").alias("check"), F.col("not_null").cast("bigint").alias("failing_rows")),
                    )
                ).alias("c"),
            ).select("metric", "column_name", "c.check", "c.failing_rows", (F.col("c.failing_rows") == 0).alias("passed"))
        )
    return reduce(DataFrame.unionByName, reports)


def source_freshness(
    staged: DataFrame, as_of: str = "2025-03-31 18:00:00", column: str = "timestamp", warn_hours: int = 12, error_hours: int = 24
) -> DataFrame:
    """``newest_event, age_seconds, status``: one row classifying the newest event's age.

    ``error`` when there is no event or the age exceeds ``error_hours``; ``warn``
    when it exceeds ``warn_hours``; else ``pass``.  Exactly 12 hours passes.
    """
    newest = staged.agg(F.max(column).alias("newest_event"))
    as_of_col = F.lit(as_of).cast("timestamp_ntz")
    age_us = epoch_micros(as_of_col) - epoch_micros(F.col("newest_event"))
    age = F.floor(age_us / F.lit(1_000_000)).cast("bigint")
    status = (
        F.when(F.col("newest_event").isNull() | (age_us > error_hours * 3600 * 1_000_000), F.lit("error"))
        .when(age_us > warn_hours * 3600 * 1_000_000, F.lit("warn"))
        .otherwise(F.lit("pass"))
    )
    return newest.select("newest_event", age.alias("age_seconds"), status.alias("status"))


def null_field_report(staged: DataFrame, columns=STAGED_COLUMNS[2:]) -> DataFrame:
    """``column_name, null_rows, total_rows`` for each staged column, in one pass."""
    counts = staged.agg(
        F.count(F.lit(1)).alias("_total"), *[F.count(F.when(F.col(c).isNull(), F.lit(1))).alias(c) for c in columns]
    )
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("null_rows")) for c in columns])
    return counts.select(F.explode(pairs).alias("p"), "_total").select("p.column_name", "p.null_rows", F.col("_total").alias("total_rows"))


def record_field_inventory(lines: DataFrame) -> DataFrame:
    """``event_name, field, lines``: lines whose record object has each top-level key."""
    rows = valid_lines(lines, "event_name", F.json_object_keys(F.to_json("record")).alias("keys"))
    keys = rows.where(F.col("keys").isNotNull()).select("event_name", F.explode("keys").alias("field"))
    return keys.groupBy("event_name", "field").agg(F.count(F.lit(1)).alias("lines"))


def duplicate_events(lines: DataFrame) -> DataFrame:
    """Event identities ``(repo, path, cid)`` seen on two or more distinct lines."""
    rows = valid_lines(lines, "timestamp", "repo", "path", "cid", fields=("timestamp", "repo", "path", "cid")).where(F.col("repo").isNotNull() & F.col("path").isNotNull())
    grouped = rows.groupBy(F.col("repo").alias("user_id"), "path", "cid").agg(
        F.count(F.lit(1)).alias("copies"), F.min("timestamp").alias("first_seen"), F.max("timestamp").alias("last_seen")
    )
    return grouped.where(F.col("copies") > 1)


def event_kind_disagreements(lines: DataFrame) -> DataFrame:
    """``staged_kind, typed_kind, lines`` where the two event-kind rules differ."""
    rows = valid_lines(
        lines, "event_name", typed_kind(F.col("path")).alias("typed_kind"), "path", fields=("timestamp", "path")
    )
    differ = rows.where(F.col("path").isNotNull() & ~F.col("event_name").eqNullSafe(F.col("typed_kind")))
    return differ.groupBy(F.col("event_name").alias("staged_kind"), "typed_kind").agg(F.count(F.lit(1)).alias("lines"))


def orphan_event_accounts(staged: DataFrame, accounts: DataFrame) -> DataFrame:
    """Users in the log without an accounts row: ``user_id, events, first_seen``.

    The log side is aggregated per user before the anti-join, so the join sees one
    row per user on both sides.
    """
    per_user = staged.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("events"), F.min("timestamp").alias("first_seen")
    )
    return per_user.join(accounts.select(F.col("did").alias("user_id")), "user_id", "left_anti")


def account_handle_conflicts(accounts: DataFrame) -> DataFrame:
    """Normalised handles claimed by two or more accounts: ``handle, accounts``."""
    handle = normalize_handle(F.col("handle"))
    valid = accounts.select("did", handle.alias("handle")).where(
        F.col("handle").isNotNull() & (F.col("handle") != "handle.invalid")
    )
    counts = valid.groupBy("handle").agg(F.count_distinct("did").alias("accounts"))
    return counts.where(F.col("accounts") >= 2)


def late_lines(lines: DataFrame, delay_seconds: int = 120, staged: bool = False) -> DataFrame:
    """Staged rows that arrive after the stream watermark has passed them.

    A line is late when its timestamp is more than ``delay_seconds`` before the
    greatest timestamp of files landed strictly earlier.  That maximum is a running
    maximum over distinct landing times, computed in two levels so no task holds all
    landing times: a running maximum within each landing hour, combined with the
    maximum of all earlier hours (one row per hour).  Output: ``timestamp,
    event_name, landed_at``.  Lines that are ``staged`` have these columns already and
    are not parsed again; copies among them stay copies.
    """
    rows = lines if staged else valid_lines(lines, "landed_at", "timestamp", "event_name", fields=("timestamp", "path"))
    hour = F.date_trunc("hour", F.col("landed_at").cast("timestamp")).alias("landing_hour")
    per_landing = rows.groupBy("landed_at", hour).agg(F.max("timestamp").alias("batch_max"))
    within = Window.partitionBy("landing_hour").orderBy("landed_at").rowsBetween(Window.unboundedPreceding, -1)
    per_hour = per_landing.groupBy("landing_hour").agg(F.max("batch_max").alias("hour_max"))
    earlier_hours = Window.orderBy("landing_hour").rowsBetween(Window.unboundedPreceding, -1)
    hour_prefix = per_hour.select("landing_hour", F.max("hour_max").over(earlier_hours).alias("before_hour"))
    seen = per_landing.select("landed_at", "landing_hour", F.max("batch_max").over(within).alias("in_hour")).join(
        hour_prefix, "landing_hour"
    )
    seen = seen.select("landed_at", F.greatest("in_hour", "before_hour").alias("seen_max"))
    marked = rows.join(seen, "landed_at")
    horizon = epoch_micros(F.col("seen_max")) - F.lit(delay_seconds * 1_000_000)
    return marked.where(epoch_micros(F.col("timestamp")) < horizon).select("timestamp", "event_name", "landed_at")


def late_events_by_minute(lines: DataFrame, delay_seconds: int = 120) -> DataFrame:
    """Per event minute: late lines, late likes and the largest landing delay."""
    late = late_lines(lines, delay_seconds)
    delay = seconds_between(F.col("timestamp"), F.col("landed_at"))
    return late.groupBy(floor_minute(F.col("timestamp")).alias("ts_minute")).agg(
        F.count(F.lit(1)).alias("late_lines"),
        F.count(F.when(F.col("event_name") == "like", F.lit(1))).alias("late_likes"),
        F.max(delay).alias("max_delay_seconds"),
    )


SOURCE_FRESHNESS_SQL = STAGED_EVENTS_CTE + """
, newest AS (SELECT max("timestamp") AS newest_event FROM staged)
SELECT newest_event,
       CAST(floor((epoch_us(TIMESTAMP '2025-03-31 18:00:00') - epoch_us(newest_event)) / 1000000) AS BIGINT) AS age_seconds,
       CASE WHEN newest_event IS NULL OR epoch_us(TIMESTAMP '2025-03-31 18:00:00') - epoch_us(newest_event) > CAST(86400000000 AS BIGINT) THEN 'error'
            WHEN epoch_us(TIMESTAMP '2025-03-31 18:00:00') - epoch_us(newest_event) > CAST(43200000000 AS BIGINT) THEN 'warn'
            ELSE 'pass' END AS status
FROM newest
"""

NULL_FIELD_REPORT_SQL = STAGED_EVENTS_CTE + """
SELECT 'timestamp' AS column_name, count(*) FILTER (WHERE "timestamp" IS NULL) AS null_rows, count(*) AS total_rows FROM staged
UNION ALL SELECT 'action', count(*) FILTER (WHERE action IS NULL), count(*) FROM staged
UNION ALL SELECT 'event_name', count(*) FILTER (WHERE event_name IS NULL), count(*) FROM staged
UNION ALL SELECT 'record_text', count(*) FILTER (WHERE record_text IS NULL), count(*) FROM staged
UNION ALL SELECT 'user_id', count(*) FILTER (WHERE user_id IS NULL), count(*) FROM staged
"""

RECORD_FIELD_INVENTORY_SQL = STAGED_EVENTS_CTE + """
SELECT event_name, field, count(*) AS lines FROM (
    SELECT event_name, unnest(json_keys(record)) AS field FROM valid_lines WHERE record IS NOT NULL
) GROUP BY 1, 2
"""

DUPLICATE_EVENTS_SQL = STAGED_EVENTS_CTE + """
SELECT repo AS user_id, path, cid, count(*) AS copies, min("timestamp") AS first_seen, max("timestamp") AS last_seen
FROM valid_lines WHERE repo IS NOT NULL AND path IS NOT NULL
GROUP BY repo, path, cid HAVING count(*) > 1
"""

EVENT_KIND_DISAGREEMENTS_SQL = STAGED_EVENTS_CTE + """
SELECT event_name AS staged_kind, typed_kind, count(*) AS lines FROM (
    SELECT event_name, string_split(split_part(path, '/', 1), '.')[4] AS typed_kind FROM valid_lines WHERE path IS NOT NULL
) WHERE event_name IS DISTINCT FROM typed_kind GROUP BY 1, 2
"""

ORPHAN_EVENT_ACCOUNTS_SQL = STAGED_EVENTS_CTE + """
SELECT user_id, count(*) AS events, min("timestamp") AS first_seen FROM staged
WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT did FROM accounts WHERE did IS NOT NULL)
GROUP BY user_id
"""

ACCOUNT_HANDLE_CONFLICTS_SQL = """
SELECT lower(regexp_replace(handle, '^\\s+|\\s+$', '', 'g')) AS handle, count(DISTINCT did) AS accounts FROM accounts
WHERE handle IS NOT NULL AND lower(regexp_replace(handle, '^\\s+|\\s+$', '', 'g')) <> 'handle.invalid'
GROUP BY 1 HAVING count(DISTINCT did) >= 2
"""

LATE_EVENTS_BY_MINUTE_SQL = STAGED_EVENTS_CTE + """
, batches AS (SELECT landed_at, max("timestamp") AS batch_max FROM valid_lines GROUP BY 1),
seen AS (
    SELECT landed_at, max(batch_max) OVER (ORDER BY landed_at ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen_max
    FROM batches
),
late AS (
    SELECT v.* FROM valid_lines v JOIN seen s USING (landed_at)
    WHERE epoch_us(v."timestamp") < epoch_us(s.seen_max) - 120000000
)
SELECT date_trunc('minute', "timestamp") AS ts_minute, count(*) AS late_lines,
       count(*) FILTER (WHERE event_name = 'like') AS late_likes,
       max((epoch_us(landed_at) - epoch_us("timestamp")) / 1000000.0) AS max_delay_seconds
FROM late GROUP BY 1
"""
