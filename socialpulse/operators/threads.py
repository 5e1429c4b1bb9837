"""Conversations put together from replies.

Every reply points to its parent.  In each round all replies that have not arrived yet
move on to where their present target points, so the steps they cover double and a chain
of a million replies takes about twenty rounds.  Replies in a loop never arrive; they are
given up once they have made more steps than there are replies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from socialpulse.functions.records import string_field
from socialpulse.operators.posts import post_uri
from socialpulse.operators.staging_sql import STAGED_EVENTS_CTE
from socialpulse.sources.event_log import valid_lines
from socialpulse.sources.scratch import ScratchTables


def first_posts(lines: DataFrame) -> DataFrame:
    """``uri, parent, repo, timestamp`` of the earliest line of each post; ``parent`` is null unless it is a reply."""
    uri, parent = post_uri(F.col("repo"), F.col("path")), string_field(F.col("record"), "$.reply.parent.uri")
    rows = valid_lines(lines, "timestamp", "event_name", "repo", uri.alias("uri"), parent.alias("parent"), deduplicate=False)
    rows = rows.where((F.col("event_name") == "post") & F.col("uri").isNotNull())
    first = F.min_by(F.struct("parent", "repo", "timestamp"), F.struct("timestamp", "file_name", "line_no"))
    return rows.groupBy("uri").agg(first.alias("post")).select("uri", "post.*")


def reply_roots(replies: DataFrame) -> DataFrame:
    """``uri, root, steps`` for each of ``replies`` (``uri, parent``) that does not lead into a loop."""
    tables = ScratchTables(replies.sparkSession, "threads")
    start = replies.select("uri", F.col("parent").alias("root"), F.lit(1).cast("long").alias("steps"), F.lit(False).alias("there"))
    state = tables.save(start, "state")
    most, covered = state.count(), 1
    while covered <= 2 * most and not state.where("NOT there").isEmpty():
        ahead = state.select(F.col("uri").alias("root"), F.col("root").alias("next"), F.col("steps").alias("more"), F.col("there").alias("ends"))
        moved = state.where("NOT there").join(ahead, "root", "left").select(
            "uri",
            F.coalesce("next", "root").alias("root"),
            (F.col("steps") + F.coalesce("more", F.lit(0))).alias("steps"),
            F.coalesce("ends", F.lit(True)).alias("there"),  # a target that is no reply is a root
        )
        state = tables.save(state.where("there").unionByName(moved), "state")
        covered *= 2
    return state.where("there").drop("there")


def conversation_threads(lines: DataFrame) -> DataFrame:
    """Per root: ``root_uri, root_in_log, replies, participants, depth, last_reply_at``.

    A root is the first address above a reply that has no post in the log or no parent.
    """
    posts = ScratchTables(lines.sparkSession, "conversations").save(first_posts(lines), "posts")
    replies = posts.where("parent IS NOT NULL")
    threads = replies.join(reply_roots(replies), "uri").groupBy(F.col("root").alias("root_uri"))
    threads = threads.agg(
        F.count(F.lit(1)).alias("replies"),
        F.count_distinct("repo").alias("participants"),
        F.max("steps").cast("int").alias("depth"),
        F.max("timestamp").alias("last_reply_at"),
    )
    posted = posts.select(F.col("uri").alias("root_uri"), F.lit(True).alias("posted"))
    found = F.coalesce("posted", F.lit(False)).alias("root_in_log")
    return threads.join(posted, "root_uri", "left").select("root_uri", found, "replies", "participants", "depth", "last_reply_at")


CONVERSATION_THREADS_SQL = STAGED_EVENTS_CTE.replace("WITH distinct_lines", "WITH RECURSIVE distinct_lines", 1) + """
, posts AS MATERIALIZED (
    SELECT DISTINCT ON (uri) * FROM (
        SELECT 'at://' || repo || '/' || path AS uri, repo, "timestamp", file_name, line_no,
               CASE WHEN json_type(record, '$.reply.parent.uri') = 'VARCHAR'
                    THEN json_extract_string(record, '$.reply.parent.uri') END AS parent
        FROM valid_lines WHERE event_name = 'post' AND repo IS NOT NULL AND path IS NOT NULL
    ) ORDER BY uri, "timestamp", file_name, line_no
),
replies AS MATERIALIZED (SELECT * FROM posts WHERE parent IS NOT NULL),
walk AS (
    SELECT parent AS root_uri, uri, repo, "timestamp", 1 AS depth FROM replies WHERE parent NOT IN (SELECT uri FROM replies)
    UNION ALL
    SELECT w.root_uri, r.uri, r.repo, r."timestamp", w.depth + 1 FROM walk w JOIN replies r ON r.parent = w.uri
)
SELECT root_uri, root_uri IN (SELECT uri FROM posts) AS root_in_log, count(*) AS replies, count(DISTINCT repo) AS participants,
       max(depth) AS depth, max("timestamp") AS last_reply_at
FROM walk GROUP BY root_uri
"""
