"""Active-user metrics: daily, weekly and 28-day actives, new users, retention.

Activity rows are staged rows of kind follow, like, post or repost with a user.
Distinct counts are exact: Spark plans ``count(DISTINCT user)`` per date as an
aggregate on ``(date, user)`` followed by a count per date, so each stage is a
two-phase hash aggregate and a prolific user collapses to one row per date early.
Rolling windows (7 and 28 days) merge each user's active dates into covered
intervals and count users per date from interval starts and ends, which keeps every
count exact while shuffling each distinct user-date once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from socialpulse.operators.ranking import top_k_per_group
from socialpulse.operators.staging_sql import STAGED_EVENTS_CTE
from socialpulse.schemas import ACTIVITY_KINDS


def activity_rows(staged: DataFrame, kinds=ACTIVITY_KINDS) -> DataFrame:
    """Staged activity rows with a user, plus ``ts_date``."""
    return staged.where(F.col("event_name").isin(list(kinds)) & F.col("user_id").isNotNull()).withColumn(
        "ts_date", F.to_date("timestamp")
    )


def daily_active_users(staged: DataFrame, kinds=ACTIVITY_KINDS) -> DataFrame:
    """``ts_date, daus``: distinct users per date among activity rows, ascending.

    A date whose activity rows all lack a user still appears, with ``daus`` 0.
    """
    rows = staged.where(F.col("event_name").isin(list(kinds)))
    return (
        rows.groupBy(F.to_date("timestamp").alias("ts_date"))
        .agg(F.count_distinct("user_id").alias("daus"))
        .orderBy("ts_date")
    )


def daily_metric_revisions(rows: DataFrame, kinds=ACTIVITY_KINDS) -> DataFrame:
    """``ts_date, landed_date, new_rows, likes, daus, is_final``: each date's figures as files landed.

    ``rows`` are staged rows with their line's ``landed_at``.  ``likes`` and ``daus`` are what
    could be published at the end of ``landed_date``; ``new_rows`` is what that day added.
    A user counts from the first day on which activity of theirs landed, so users are
    reduced once and the running totals add up one row per pair of dates.
    """
    rows = rows.withColumn("ts_date", F.to_date("timestamp")).withColumn("landed_date", F.to_date("landed_at"))
    active = F.when(F.col("event_name").isin(list(kinds)), F.col("user_id"))
    per_user = rows.groupBy("ts_date", "landed_date", active.alias("active_user")).agg(
        F.count(F.lit(1)).alias("new_rows"), F.count(F.when(F.col("event_name") == "like", F.lit(1))).alias("new_likes")
    )
    first = F.min("landed_date").over(Window.partitionBy("ts_date", "active_user"))
    is_new = F.col("active_user").isNotNull() & (F.col("landed_date") == F.col("first_landed"))
    known = per_user.where("active_user IS NOT NULL").withColumn("first_landed", first)
    nobody = per_user.where("active_user IS NULL").withColumn("first_landed", F.col("landed_date"))
    per_day = known.unionByName(nobody).groupBy("ts_date", "landed_date").agg(
        F.sum("new_rows").alias("new_rows"), F.sum("new_likes").alias("new_likes"), F.count(F.when(is_new, F.lit(1))).alias("new_users")
    )
    by_landing = Window.partitionBy("ts_date").orderBy("landed_date")
    return per_day.select(
        "ts_date",
        "landed_date",
        "new_rows",
        F.sum("new_likes").over(by_landing).alias("likes"),
        F.sum("new_users").over(by_landing).alias("daus"),
        F.lead("landed_date").over(by_landing).isNull().alias("is_final"),
    )


def approx_daily_active_users(staged: DataFrame, kinds=ACTIVITY_KINDS, rsd: float = 0.01) -> DataFrame:
    """``ts_date, daus_estimate`` from a HyperLogLog++ sketch per date.

    With a relative standard deviation of 1 % the estimate stays well inside 5 % of
    the exact count; the same input always gives the same estimate.
    """
    rows = staged.where(F.col("event_name").isin(list(kinds)))
    return rows.groupBy(F.to_date("timestamp").alias("ts_date")).agg(
        F.approx_count_distinct("user_id", rsd).alias("daus_estimate")
    )


def dau_by_event_kind(staged: DataFrame, kinds=ACTIVITY_KINDS) -> DataFrame:
    """``ts_date, event_name, users``: distinct users per date and activity kind."""
    rows = activity_rows(staged, kinds)
    return rows.groupBy("ts_date", "event_name").agg(F.count_distinct("user_id").alias("users"))


def _user_dates(staged: DataFrame, kinds=ACTIVITY_KINDS) -> DataFrame:
    return activity_rows(staged, kinds).select("user_id", "ts_date").distinct()


def rolling_distinct_users(user_dates: DataFrame, days: int, name: str) -> DataFrame:
    """Exact distinct users active on ``D - days + 1 .. D``, for every date ``D`` covered.

    A user active on date ``d`` counts for ``d .. d + days - 1``.  Each user's dates
    are merged into maximal covered intervals with a per-user window (at most one row
    per calendar day, however active the user is); every interval adds one at its
    start and removes one after its end, and a running sum over the distinct dates
    gives the count.  The shuffled volume is the distinct user-dates, not ``days``
    copies of them.
    """
    w = Window.partitionBy("user_id").orderBy("ts_date")
    gap = F.datediff("ts_date", F.lag("ts_date").over(w))
    opens = F.when(gap.isNull() | (gap > days), 1).otherwise(0)
    marked = user_dates.select("user_id", "ts_date", opens.alias("_opens"))
    island = F.sum("_opens").over(w.rowsBetween(Window.unboundedPreceding, 0))
    islands = (
        marked.withColumn("_island", island)
        .groupBy("user_id", "_island")
        .agg(F.min("ts_date").alias("first"), F.max("ts_date").alias("last"))
    )
    deltas = islands.select(F.col("first").alias("ts_date"), F.lit(1).alias("delta")).unionByName(
        islands.select(F.date_add("last", days).alias("ts_date"), F.lit(-1).alias("delta"))
    )
    per_date = deltas.groupBy("ts_date").agg(F.sum("delta").alias("delta"))
    # One row per distinct date: the running sum is over the calendar, not the data.
    running = Window.orderBy("ts_date").rowsBetween(Window.unboundedPreceding, 0)
    return per_date.select("ts_date", F.sum("delta").over(running).cast("bigint").alias(name))


def _counts_on(dates: DataFrame, changes: DataFrame, name: str) -> DataFrame:
    """Values of a step function (given at its change dates) on each of ``dates``."""
    w = Window.orderBy("ts_date").rowsBetween(Window.unboundedPreceding, 0)
    marked = dates.select("ts_date", F.lit(None).cast("bigint").alias(name), F.lit(0).alias("_change")).unionByName(
        changes.select("ts_date", name, F.lit(1).alias("_change"))
    )
    filled = marked.select(
        "ts_date", "_change", F.last(name, ignorenulls=True).over(w.orderBy("ts_date", F.desc("_change"))).alias(name)
    )
    return filled.where(F.col("_change") == 0).select("ts_date", F.coalesce(name, F.lit(0)).cast("bigint").alias(name))


def weekly_active_users(staged: DataFrame, kinds=ACTIVITY_KINDS) -> DataFrame:
    """``ts_date, wau`` for every date from the first to the last activity date."""
    user_dates = _user_dates(staged, kinds)
    bounds = user_dates.agg(F.min("ts_date").alias("lo"), F.max("ts_date").alias("hi"))
    dates = bounds.where(F.col("lo").isNotNull()).select(F.explode(F.sequence("lo", "hi")).alias("ts_date"))
    return _counts_on(dates, rolling_distinct_users(user_dates, 7, "wau"), "wau")


def dau_mau_stickiness(staged: DataFrame, kinds=ACTIVITY_KINDS, days: int = 28) -> DataFrame:
    """``ts_date, dau, mau, stickiness`` for each activity date (mau over ``days`` days)."""
    user_dates = _user_dates(staged, kinds)
    dau = user_dates.groupBy("ts_date").agg(F.count(F.lit(1)).alias("dau"))
    mau = _counts_on(dau.select("ts_date"), rolling_distinct_users(user_dates, days, "mau"), "mau")
    return dau.join(mau, "ts_date").select("ts_date", "dau", "mau", (F.col("dau") / F.col("mau")).alias("stickiness"))


def new_users_per_day(staged: DataFrame, kinds=ACTIVITY_KINDS) -> DataFrame:
    """``ts_date, new_users``: users whose first activity date is that date."""
    first = activity_rows(staged, kinds).groupBy("user_id").agg(F.min("ts_date").alias("ts_date"))
    return first.groupBy("ts_date").agg(F.count(F.lit(1)).alias("new_users"))


def most_active_users_per_day(staged: DataFrame, k: int = 10, kinds=ACTIVITY_KINDS) -> DataFrame:
    """``ts_date, rank, user_id, events``: the ``k`` most active users of each date."""
    counts = activity_rows(staged, kinds).groupBy("ts_date", "user_id").agg(F.count(F.lit(1)).alias("events"))
    ranked = top_k_per_group(counts, ["ts_date"], k, F.desc("events"), F.asc("user_id"))
    return ranked.select("ts_date", "rank", "user_id", "events")


def user_activity_summary(staged: DataFrame) -> DataFrame:
    """Per user: first and last sighting, row counts by kind, and active days."""
    rows = staged.where(F.col("user_id").isNotNull())

    def kind_count(kind: str):
        return F.count(F.when(F.col("event_name") == kind, F.lit(1))).alias(kind + "s")

    return rows.groupBy("user_id").agg(
        F.min("timestamp").alias("first_seen"),
        F.max("timestamp").alias("last_seen"),
        F.count(F.lit(1)).alias("events"),
        kind_count("like"),
        kind_count("post"),
        kind_count("repost"),
        kind_count("follow"),
        F.count_distinct(F.to_date("timestamp")).alias("active_days"),
    )


def posts_by_time_of_day(staged: DataFrame) -> DataFrame:
    """``day_of_week`` (ISO, Monday 1), ``hour_of_day`` and ``number_of_posts``."""
    posts = staged.where(F.col("event_name") == "post")
    return posts.groupBy(
        (F.weekday("timestamp") + 1).alias("day_of_week"), F.hour("timestamp").alias("hour_of_day")
    ).agg(F.count(F.lit(1)).alias("number_of_posts"))


def cohort_accounts(accounts: DataFrame, first: str, last: str) -> DataFrame:
    """Accounts created between ``first`` and ``last`` (dates): ``user_id, cohort_date``."""
    created = F.to_date("created_at")
    return accounts.where(created.between(F.lit(first).cast("date"), F.lit(last).cast("date"))).select(
        F.col("did").alias("user_id"), created.alias("cohort_date")
    ).distinct()


def seven_day_retention_by_cohort(
    staged: DataFrame, accounts: DataFrame, first: str = "2025-03-03", last: str = "2025-03-30", days: int = 7
) -> DataFrame:
    """Per signup-date cohort and day offset 0..``days``: cohort size and active members.

    Offsets past ``last`` are omitted.  The cohort table has one row per account, so
    the join with distinct user-dates is an ordinary equi-join on ``user_id``.
    """
    cohort = cohort_accounts(accounts, first, last)
    sizes = cohort.groupBy("cohort_date").agg(F.count(F.lit(1)).alias("cohort_size"))
    grid = sizes.select(
        "cohort_date", "cohort_size", F.explode(F.sequence(F.lit(0), F.lit(days))).alias("day_offset")
    ).where(F.date_add("cohort_date", F.col("day_offset")) <= F.lit(last).cast("date"))
    active = (
        _user_dates(staged)
        .join(cohort, "user_id")
        .select("cohort_date", "user_id", F.datediff("ts_date", "cohort_date").alias("day_offset"))
        .where(F.col("day_offset").between(0, days))
        .groupBy("cohort_date", "day_offset")
        .agg(F.count_distinct("user_id").alias("active_users"))
    )
    return grid.join(active, ["cohort_date", "day_offset"], "left").select(
        "cohort_date",
        F.col("day_offset").cast("int").alias("day_offset"),
        "cohort_size",
        F.coalesce("active_users", F.lit(0)).cast("bigint").alias("active_users"),
    )


def retention_churn_split(
    staged: DataFrame, accounts: DataFrame, changes: DataFrame, first: str = "2025-03-03", last: str = "2025-03-30"
) -> DataFrame:
    """Per signup-date cohort and day up to ``last``: members active, closed or merely inactive on that day.

    ``changes`` (``change_id, did, changed_at, status``) tells when accounts were closed or
    came back; changes without a time or status are ignored.  A member who is active on a
    day counts as active whatever the status.
    """
    cohort = cohort_accounts(accounts, first, last)
    days = cohort.select("user_id", "cohort_date", F.explode(F.sequence("cohort_date", F.lit(last).cast("date"))).alias("ts_date"))
    # The last change of each day; those from before the first day count on that day.
    known = changes.where("changed_at IS NOT NULL AND status IS NOT NULL").withColumnRenamed("did", "user_id").join(cohort, "user_id")
    known = known.groupBy("user_id", F.greatest(F.to_date("changed_at"), "cohort_date").alias("ts_date")).agg(
        F.max_by("status", F.struct("changed_at", "change_id")).alias("status")
    )
    active = _user_dates(staged).withColumn("active", F.lit(True))
    members = days.join(known, ["user_id", "ts_date"], "left").join(active, ["user_id", "ts_date"], "left")
    status = F.last("status", ignorenulls=True).over(Window.partitionBy("user_id").orderBy("ts_date"))
    closed = F.coalesce(status.isin("deactivated", "suspended", "deleted"), F.lit(False))
    members = members.withColumn("closed", closed).withColumn("active", F.coalesce("active", F.lit(False)))
    return members.groupBy("cohort_date", F.datediff("ts_date", "cohort_date").alias("day_offset")).agg(
        F.count(F.lit(1)).alias("cohort_size"),
        F.count_if("active").alias("active_users"),
        F.count_if(~F.col("active") & ~F.col("closed")).alias("inactive_users"),
        F.count_if(~F.col("active") & F.col("closed")).alias("closed_users"),
    )


def activity_buckets(count_col):
    """Bucket label for a first-week activity count: '0', '1-4', '5-19' or '20+'."""
    return (
        F.when(count_col == 0, F.lit("0"))
        .when(count_col < 5, F.lit("1-4"))
        .when(count_col < 20, F.lit("5-19"))
        .otherwise(F.lit("20+"))
    )


def new_account_features(
    staged: DataFrame, accounts: DataFrame, first: str = "2025-03-03", last: str = "2025-03-10"
) -> DataFrame:
    """Per new account: first-week activity count and whether it returned in week three.

    ``user_id, cohort_date, first_week, returned``.  Activity is counted per
    ``(user, date)`` before the join, so the join sees at most one row per user and
    date however active an account is.
    """
    cohort = cohort_accounts(accounts, first, last)
    daily = activity_rows(staged).groupBy("user_id", "ts_date").agg(F.count(F.lit(1)).alias("n"))
    rows = daily.join(cohort, "user_id")
    offset = F.datediff("ts_date", "cohort_date")
    per_user = rows.groupBy("user_id").agg(
        F.coalesce(F.sum(F.when(offset.between(0, 6), F.col("n"))), F.lit(0)).alias("first_week"),
        (F.count(F.when(offset.between(14, 20), F.lit(1))) > 0).alias("returned"),
    )
    return cohort.join(per_user, "user_id", "left").select(
        "user_id",
        "cohort_date",
        F.coalesce("first_week", F.lit(0)).cast("bigint").alias("first_week"),
        F.coalesce("returned", F.lit(False)).alias("returned"),
    )


def first_week_activity_vs_return(staged: DataFrame, accounts: DataFrame) -> DataFrame:
    """Per first-week activity bucket: accounts, those returning in week three, rate."""
    features = new_account_features(staged, accounts)
    return (
        features.groupBy(activity_buckets(F.col("first_week")).alias("bucket"))
        .agg(F.count(F.lit(1)).alias("accounts"), F.count(F.when(F.col("returned"), F.lit(1))).alias("returned"))
        .withColumn("return_rate", F.col("returned") / F.col("accounts"))
    )


_ACTIVITY_CTE = STAGED_EVENTS_CTE + """
, activity AS (
    SELECT user_id, CAST("timestamp" AS DATE) AS ts_date, event_name, "timestamp"
    FROM staged WHERE event_name IN ('follow', 'like', 'post', 'repost') AND user_id IS NOT NULL
),
user_dates AS (SELECT DISTINCT user_id, ts_date FROM activity)
"""

DAILY_ACTIVE_USERS_SQL = STAGED_EVENTS_CTE + """
SELECT CAST("timestamp" AS DATE) AS ts_date, count(DISTINCT user_id) AS daus
FROM staged WHERE event_name IN ('follow', 'like', 'post', 'repost')
GROUP BY 1 ORDER BY 1
"""

DAILY_METRIC_REVISIONS_SQL = STAGED_EVENTS_CTE + """
, landed AS (
    SELECT CAST("timestamp" AS DATE) AS ts_date, CAST(landed_at AS DATE) AS landed_date, event_name, repo AS user_id FROM valid_lines
),
pairs AS (SELECT ts_date, landed_date, count(*) AS new_rows FROM landed GROUP BY ALL)
SELECT p.ts_date, p.landed_date, any_value(p.new_rows) AS new_rows,
       count(*) FILTER (l.event_name = 'like') AS likes,
       count(DISTINCT l.user_id) FILTER (l.event_name IN ('follow', 'like', 'post', 'repost')) AS daus,
       p.landed_date = (SELECT max(landed_date) FROM pairs q WHERE q.ts_date = p.ts_date) AS is_final
FROM pairs p JOIN landed l ON l.ts_date = p.ts_date AND l.landed_date <= p.landed_date
GROUP BY p.ts_date, p.landed_date
"""

DAU_BY_EVENT_KIND_SQL = _ACTIVITY_CTE + """
SELECT ts_date, event_name, count(DISTINCT user_id) AS users FROM activity GROUP BY 1, 2
"""

WEEKLY_ACTIVE_USERS_SQL = _ACTIVITY_CTE + """
, dates AS (SELECT unnest(generate_series(min(ts_date), max(ts_date), INTERVAL 1 DAY))::DATE AS ts_date FROM user_dates)
SELECT d.ts_date, count(DISTINCT u.user_id) AS wau
FROM dates d LEFT JOIN user_dates u ON u.ts_date BETWEEN d.ts_date - 6 AND d.ts_date
GROUP BY 1
"""

DAU_MAU_STICKINESS_SQL = _ACTIVITY_CTE + """
, dau AS (SELECT ts_date, count(*) AS dau FROM user_dates GROUP BY 1),
mau AS (
    SELECT d.ts_date, count(DISTINCT u.user_id) AS mau
    FROM dau d JOIN user_dates u ON u.ts_date BETWEEN d.ts_date - 27 AND d.ts_date GROUP BY 1
)
SELECT ts_date, dau, mau, dau / mau AS stickiness FROM dau JOIN mau USING (ts_date)
"""

NEW_USERS_PER_DAY_SQL = _ACTIVITY_CTE + """
SELECT ts_date, count(*) AS new_users FROM (SELECT user_id, min(ts_date) AS ts_date FROM activity GROUP BY 1) GROUP BY 1
"""

MOST_ACTIVE_USERS_PER_DAY_SQL = _ACTIVITY_CTE + """
, counts AS (SELECT ts_date, user_id, count(*) AS events FROM activity GROUP BY 1, 2)
SELECT ts_date, CAST(rank AS INTEGER) AS rank, user_id, events FROM (
    SELECT *, row_number() OVER (PARTITION BY ts_date ORDER BY events DESC, user_id) AS rank FROM counts
) WHERE rank <= 10
"""

USER_ACTIVITY_SUMMARY_SQL = STAGED_EVENTS_CTE + """
SELECT user_id, min("timestamp") AS first_seen, max("timestamp") AS last_seen, count(*) AS events,
       count(*) FILTER (WHERE event_name = 'like') AS likes,
       count(*) FILTER (WHERE event_name = 'post') AS posts,
       count(*) FILTER (WHERE event_name = 'repost') AS reposts,
       count(*) FILTER (WHERE event_name = 'follow') AS follows,
       count(DISTINCT CAST("timestamp" AS DATE)) AS active_days
FROM staged WHERE user_id IS NOT NULL GROUP BY user_id
"""

POSTS_BY_TIME_OF_DAY_SQL = STAGED_EVENTS_CTE + """
SELECT CAST(isodow("timestamp") AS INTEGER) AS day_of_week, CAST(hour("timestamp") AS INTEGER) AS hour_of_day,
       count(*) AS number_of_posts
FROM staged WHERE event_name = 'post' GROUP BY 1, 2
"""

SEVEN_DAY_RETENTION_BY_COHORT_SQL = _ACTIVITY_CTE + """
, cohort AS (
    SELECT DISTINCT did AS user_id, CAST(created_at AS DATE) AS cohort_date FROM accounts
    WHERE CAST(created_at AS DATE) BETWEEN DATE '2025-03-03' AND DATE '2025-03-30'
),
sizes AS (SELECT cohort_date, count(*) AS cohort_size FROM cohort GROUP BY 1),
grid AS (
    SELECT cohort_date, cohort_size, unnest(range(0, 8)) AS day_offset FROM sizes
)
SELECT g.cohort_date, CAST(g.day_offset AS INTEGER) AS day_offset, g.cohort_size,
       (SELECT count(DISTINCT c.user_id) FROM cohort c JOIN user_dates u USING (user_id)
        WHERE c.cohort_date = g.cohort_date AND u.ts_date = g.cohort_date + CAST(g.day_offset AS INTEGER)) AS active_users
FROM grid g WHERE g.cohort_date + CAST(g.day_offset AS INTEGER) <= DATE '2025-03-30'
"""

RETENTION_CHURN_SPLIT_SQL = _ACTIVITY_CTE + """
, cohort AS (
    SELECT DISTINCT did AS user_id, CAST(created_at AS DATE) AS c FROM accounts
    WHERE CAST(created_at AS DATE) BETWEEN DATE '2025-03-03' AND DATE '2025-03-30'
),
days AS (SELECT user_id, c, unnest(range(0, DATE '2025-03-30' - c + 1)) AS day_offset FROM cohort),
judged AS (
    SELECT d.*, EXISTS (SELECT 1 FROM user_dates u WHERE u.user_id = d.user_id AND u.ts_date = d.c + CAST(day_offset AS INTEGER)) AS active,
           COALESCE((SELECT arg_max(status, (changed_at, change_id)) FROM account_status_changes s
                     WHERE s.did = d.user_id AND status IS NOT NULL AND CAST(changed_at AS DATE) <= d.c + CAST(day_offset AS INTEGER))
                    IN ('deactivated', 'suspended', 'deleted'), false) AS closed
    FROM days d
)
SELECT c AS cohort_date, CAST(day_offset AS INTEGER) AS day_offset, count(*) AS cohort_size, count(*) FILTER (WHERE active) AS active_users,
       count(*) FILTER (WHERE NOT active AND NOT closed) AS inactive_users, count(*) FILTER (WHERE NOT active AND closed) AS closed_users
FROM judged GROUP BY 1, 2
"""

FIRST_WEEK_ACTIVITY_VS_RETURN_SQL = _ACTIVITY_CTE + """
, cohort AS (
    SELECT DISTINCT did AS user_id, CAST(created_at AS DATE) AS c FROM accounts
    WHERE CAST(created_at AS DATE) BETWEEN DATE '2025-03-03' AND DATE '2025-03-10'
),
per_user AS (
    SELECT c.user_id,
           count(a.user_id) FILTER (WHERE a.ts_date BETWEEN c.c AND c.c + 6) AS first_week,
           count(a.user_id) FILTER (WHERE a.ts_date BETWEEN c.c + 14 AND c.c + 20) > 0 AS returned
    FROM cohort c LEFT JOIN activity a USING (user_id) GROUP BY c.user_id
)
SELECT CASE WHEN first_week = 0 THEN '0' WHEN first_week < 5 THEN '1-4' WHEN first_week < 20 THEN '5-19' ELSE '20+' END AS bucket,
       count(*) AS accounts, count(*) FILTER (WHERE returned) AS returned,
       count(*) FILTER (WHERE returned) / count(*) AS return_rate
FROM per_user GROUP BY 1
"""
