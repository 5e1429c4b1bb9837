"""Visits: runs of a user's events without a long pause.

Events of one user in one time slot as long as the pause always belong together, so
they are reduced to a row per slot first.  What is then put in order per user is bounded
by the calendar, however active the user is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from socialpulse.functions.times import epoch_micros
from socialpulse.operators.staging_sql import STAGED_EVENTS_CTE


def user_sessions(staged: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """``user_id, session_start, session_end, events``; a pause of exactly the gap starts a new session."""
    gap = gap_minutes * 60_000_000
    at = epoch_micros(F.col("timestamp"))
    slots = staged.where("user_id IS NOT NULL").groupBy("user_id", (at - F.pmod(at, F.lit(gap))).alias("slot"))
    slots = slots.agg(F.min("timestamp").alias("first"), F.max("timestamp").alias("last"), F.count(F.lit(1)).alias("n"))
    in_order = Window.partitionBy("user_id").orderBy("slot")
    pause = epoch_micros(F.col("first")) - epoch_micros(F.lag("last").over(in_order))
    opened = slots.withColumn("opens", F.when(pause < gap, 0).otherwise(1))
    numbered = opened.withColumn("session", F.sum("opens").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
    sessions = numbered.groupBy("user_id", "session").agg(
        F.min("first").alias("session_start"), F.max("last").alias("session_end"), F.sum("n").alias("events")
    )
    return sessions.drop("session")


USER_SESSIONS_SQL = STAGED_EVENTS_CTE + """
, paused AS (
    SELECT user_id, "timestamp", file_name, line_no,
           "timestamp" - lag("timestamp") OVER (PARTITION BY user_id ORDER BY "timestamp", file_name, line_no) AS pause
    FROM staged WHERE user_id IS NOT NULL
),
numbered AS (
    SELECT *, sum(CASE WHEN pause < INTERVAL 30 MINUTE THEN 0 ELSE 1 END)
                  OVER (PARTITION BY user_id ORDER BY "timestamp", file_name, line_no ROWS UNBOUNDED PRECEDING) AS session
    FROM paused
)
SELECT user_id, min("timestamp") AS session_start, max("timestamp") AS session_end, count(*) AS events
FROM numbered GROUP BY user_id, session
"""
