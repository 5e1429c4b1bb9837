"""Post-level metrics: likes per post and author, replies, languages, time to first like.

A post's address is ``at://<repo>/<path>``; likes and replies name their target by
that address (``record.subject.uri`` and ``record.reply.parent.uri``).  Joins between
likes and posts are equi-joins on the address after both sides are reduced to one
row per address, so a very popular post never multiplies rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from socialpulse.functions.records import string_array_field, string_field
from socialpulse.functions.times import seconds_between
from socialpulse.operators.ranking import top_k
from socialpulse.operators.staging_sql import STAGED_EVENTS_CTE
from socialpulse.sources.event_log import valid_lines

# Address of a liked post: at://AUTHOR/COLLECTION/KEY with non-empty parts.
POST_URI_PATTERN = r"^at://([^/]+)/([^/]+)/(.+)$"


def post_uri(repo: Column, path: Column) -> Column:
    """The address of the record a line created."""
    return F.concat(F.lit("at://"), repo, F.lit("/"), path)


def like_targets(lines: DataFrame, deduplicate: bool = True) -> DataFrame:
    """Valid like lines with a string subject address: ``timestamp, repo, uri``.

    ``deduplicate=False`` keeps copies of a line, for uses that only take distinct
    values or earliest times.
    """
    uri = string_field(F.col("record"), "$.subject.uri")
    rows = valid_lines(lines, "timestamp", "repo", "event_name", uri.alias("uri"), deduplicate=deduplicate)
    return rows.where((F.col("event_name") == "like") & F.col("uri").isNotNull())


def post_addresses(lines: DataFrame, deduplicate: bool = True) -> DataFrame:
    """Valid post lines: ``timestamp, uri`` (copies kept when ``deduplicate`` is false)."""
    address = post_uri(F.col("repo"), F.col("path")).alias("uri")
    rows = valid_lines(lines, "timestamp", "event_name", address, fields=("timestamp", "path", "repo"), deduplicate=deduplicate)
    return rows.where((F.col("event_name") == "post") & F.col("uri").isNotNull())


def written_posts(lines: DataFrame) -> DataFrame:
    """``author, path`` of valid post lines that name both; copies and replays kept."""
    rows = valid_lines(lines, "event_name", F.col("repo").alias("author"), "path", fields=("timestamp", "path", "repo"), deduplicate=False)
    return rows.where("event_name = 'post' AND author IS NOT NULL AND path IS NOT NULL").select("author", "path")


def repost_targets(lines: DataFrame) -> DataFrame:
    """``repo, uri`` of valid repost lines with a user and a string subject address; copies and replays kept."""
    uri = string_field(F.col("record"), "$.subject.uri")
    rows = valid_lines(lines, "event_name", "repo", uri.alias("uri"), deduplicate=False)
    return rows.where("event_name = 'repost' AND repo IS NOT NULL AND uri IS NOT NULL").select("repo", "uri")


def top_liked_posts(lines: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` most-liked addresses: ``post_uri, likes, in_log`` (ties by address)."""
    counts = like_targets(lines).groupBy(F.col("uri").alias("post_uri")).agg(F.count(F.lit(1)).alias("likes"))
    top = top_k(counts, k, F.desc("likes"), F.asc("post_uri"))
    # ``top`` holds at most k rows, a proven bound, so it is broadcast to filter posts.
    wanted = F.broadcast(top.select("post_uri"))
    posts = post_addresses(lines, deduplicate=False).select(F.col("uri").alias("post_uri"))
    posted = posts.join(wanted, "post_uri", "left_semi").distinct().withColumn("in_log", F.lit(True))
    return top.join(posted, "post_uri", "left").select(
        "post_uri", "likes", F.coalesce("in_log", F.lit(False)).alias("in_log")
    )


def likes_received_per_author(lines: DataFrame) -> DataFrame:
    """Per liked author: like lines received and distinct likers."""
    likes = like_targets(lines).where(F.col("uri").rlike(POST_URI_PATTERN))
    authored = likes.select(F.regexp_extract("uri", POST_URI_PATTERN, 1).alias("author"), "repo")
    return authored.groupBy("author").agg(
        F.count(F.lit(1)).alias("likes_received"), F.count_distinct("repo").alias("likers")
    )


def time_to_first_like(lines: DataFrame) -> DataFrame:
    """Per liked post in the log: first post time, first like time and the delay."""
    # Only earliest times are taken, so copies of a line need not be collapsed first.
    posted = post_addresses(lines, deduplicate=False).groupBy("uri").agg(F.min("timestamp").alias("posted_at"))
    liked = like_targets(lines, deduplicate=False).groupBy("uri").agg(F.min("timestamp").alias("first_like_at"))
    joined = posted.join(liked, "uri")
    delay = seconds_between(F.col("posted_at"), F.col("first_like_at"))
    return joined.select(F.col("uri").alias("post_uri"), "posted_at", "first_like_at", delay.alias("seconds_to_first_like"))


def reply_counts_per_post(lines: DataFrame) -> DataFrame:
    """Per parent address: distinct replying post addresses and distinct repliers."""
    parent = string_field(F.col("record"), "$.reply.parent.uri")
    # Both counts are distinct counts, so copies of a line need not be collapsed first.
    rows = valid_lines(
        lines,
        "event_name",
        "repo",
        post_uri(F.col("repo"), F.col("path")).alias("uri"),
        parent.alias("parent_uri"),
        deduplicate=False,
    )
    replies = rows.where((F.col("event_name") == "post") & F.col("parent_uri").isNotNull())
    return replies.groupBy("parent_uri").agg(
        F.count_distinct("uri").alias("replies"), F.count_distinct("repo").alias("repliers")
    )


def posts_per_language_per_day(lines: DataFrame) -> DataFrame:
    """Per date and declared language, posts counting each distinct language once.

    Posts with no usable ``langs`` count once under a null language.
    """
    langs = string_array_field(F.col("record"), "$.langs")
    rows = valid_lines(lines, "timestamp", "event_name", langs.alias("langs"))
    posts = rows.where(F.col("event_name") == "post")
    distinct_langs = F.array_distinct(F.filter("langs", lambda x: x.isNotNull()))
    per_post = posts.select(
        F.to_date("timestamp").alias("ts_date"),
        F.explode_outer(F.when(F.size(distinct_langs) > 0, distinct_langs)).alias("lang"),
    )
    return per_post.groupBy("ts_date", "lang").agg(F.count(F.lit(1)).alias("posts"))


_LIKES_CTE = STAGED_EVENTS_CTE + """
, likes AS (
    SELECT "timestamp", repo, json_extract_string(record, '$.subject.uri') AS uri
    FROM valid_lines WHERE event_name = 'like' AND json_type(record, '$.subject.uri') = 'VARCHAR'
),
posts AS (
    SELECT "timestamp", 'at://' || repo || '/' || path AS uri
    FROM valid_lines WHERE event_name = 'post' AND repo IS NOT NULL AND path IS NOT NULL
)
"""

TOP_LIKED_POSTS_SQL = _LIKES_CTE + """
, top AS (SELECT uri AS post_uri, count(*) AS likes FROM likes GROUP BY 1 ORDER BY likes DESC, post_uri LIMIT 100)
SELECT post_uri, likes, post_uri IN (SELECT uri FROM posts) AS in_log FROM top
"""

LIKES_RECEIVED_PER_AUTHOR_SQL = _LIKES_CTE + """
SELECT regexp_extract(uri, '^at://([^/]+)/([^/]+)/(.+)$', 1) AS author, count(*) AS likes_received,
       count(DISTINCT repo) AS likers
FROM likes WHERE regexp_matches(uri, '^at://([^/]+)/([^/]+)/(.+)$') GROUP BY 1
"""

TIME_TO_FIRST_LIKE_SQL = _LIKES_CTE + """
, p AS (SELECT uri, min("timestamp") AS posted_at FROM posts GROUP BY 1),
l AS (SELECT uri, min("timestamp") AS first_like_at FROM likes GROUP BY 1)
SELECT uri AS post_uri, posted_at, first_like_at,
       (epoch_us(first_like_at) - epoch_us(posted_at)) / 1000000.0 AS seconds_to_first_like
FROM p JOIN l USING (uri)
"""

REPLY_COUNTS_PER_POST_SQL = STAGED_EVENTS_CTE + """
SELECT json_extract_string(record, '$.reply.parent.uri') AS parent_uri,
       count(DISTINCT 'at://' || repo || '/' || path) AS replies, count(DISTINCT repo) AS repliers
FROM valid_lines
WHERE event_name = 'post' AND json_type(record, '$.reply.parent.uri') = 'VARCHAR'
GROUP BY 1
"""

POSTS_PER_LANGUAGE_PER_DAY_SQL = STAGED_EVENTS_CTE + """
, post_langs AS (
    SELECT file_name, line_no, CAST("timestamp" AS DATE) AS ts_date,
           CASE WHEN json_type(record, '$.langs') = 'ARRAY'
                THEN list_distinct(list_filter(
                    list_transform(CAST(json_extract(record, '$.langs[*]') AS JSON[]),
                                   lambda x: CASE WHEN json_type(x) = 'VARCHAR' THEN json_extract_string(x, '$') END),
                    lambda x: x IS NOT NULL)) END AS langs
    FROM valid_lines WHERE event_name = 'post'
),
exploded AS (
    SELECT ts_date, unnest(CASE WHEN len(langs) > 0 THEN langs ELSE [NULL] END) AS lang
    FROM (SELECT ts_date, COALESCE(langs, []) AS langs FROM post_langs)
)
SELECT ts_date, lang, count(*) AS posts FROM exploded GROUP BY 1, 2
"""
