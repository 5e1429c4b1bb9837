"""Keeps the requested metric files current while the collector's files land.

Every micro-batch adds to tables from which the metrics follow, whatever the order in which
lines come, so a line that is months late counts like any other:

- likes per minute and word counts are sums;
- the active users of a date are a set, counted again for the dates that a batch touches;
- a user's largest number of likes in a minute can only rise.  It is looked for again among
  the likes around those of the batch, and the largest one found so far counts.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from socialpulse.functions.records import string_field
from socialpulse.operators import activity, bursts, likes, words
from socialpulse.plans.publish import REQUESTED_FILES, run_concurrently
from socialpulse.schemas import ACTIVITY_KINDS
from socialpulse.session import fix_settings
from socialpulse.sources.event_log import valid_lines
from socialpulse.sources.json_files import collector_columns
from socialpulse.sources.sinks import write_csv_file
from socialpulse.streaming.landing import ANY_AGE
from socialpulse.streaming.logs import BatchLog

_MARGIN = dt.timedelta(seconds=bursts.DEFAULT_SECONDS)
_ACTIVE = f"event_name IN {ACTIVITY_KINDS}"
_USER_LIKE = "event_name = 'like' AND user_id IS NOT NULL"


def _by(key: str, how, value: str):
    return lambda rows: rows.groupBy(key).agg(how(value).alias(value))


def _active_days(events: DataFrame) -> list[Row]:
    """One row per calendar day with activity: ``ts_date`` and the users' first and last like."""
    liked_at = F.when(F.expr(_USER_LIKE), F.col("timestamp"))
    days = events.where(_ACTIVE).groupBy("ts_date")
    return days.agg(F.min(liked_at).alias("first_like"), F.max(liked_at).alias("last_like")).collect()


class MetricTables:
    """The tables behind the four files, below ``folder``."""

    def __init__(self, folder: str):
        self.minutes = BatchLog(f"{folder}/likes_per_minute", "ts_minute timestamp_ntz, likes long", _by("ts_minute", F.sum, "likes"))
        self.words = BatchLog(f"{folder}/words", "word string, word_count long", _by("word", F.sum, "word_count"))
        self.peaks = BatchLog(f"{folder}/peaks", "user_id string, likes long", _by("user_id", F.max, "likes"))
        self.daus = BatchLog(f"{folder}/daily_active_users", "ts_date date, daus long", _by("ts_date", F.max, "daus"))
        # Only these two hold more than a metric; both are read by date.
        self.users = BatchLog(f"{folder}/users", "user_id string, ts_date date", DataFrame.distinct, "ts_date")
        self.likes = BatchLog(f"{folder}/likes", "user_id string, timestamp timestamp_ntz, ts_date date", partition="ts_date")

    def add(self, lines: DataFrame, batch_id: int) -> None:
        """Take in the lines of a micro-batch."""
        text = F.when(F.col("event_name") == "post", F.lower(string_field(F.col("record"), "$.text"))).alias("text")
        events = valid_lines(lines, "timestamp", "event_name", F.col("repo").alias("user_id"), text, deduplicate=False)
        events = events.drop("file_name", "line_no").withColumn("ts_date", F.to_date("timestamp")).persist()
        posts = events.where("text IS NOT NULL")
        # The first use parses and keeps the lines; if it were four at once, executors would parse the same lines.
        days = _active_days(events)
        run_concurrently({
            "likes": lambda: self.minutes.add(likes.likes_per_minute(events), batch_id),
            "words": lambda: self.words.add(words.keyword_post_words(posts).groupBy("word").agg(F.count(F.lit(1)).alias("word_count")), batch_id),
            "users": lambda: self._add_users(events, days, batch_id),
            "peaks": lambda: self._add_peaks(events, days, batch_id),
        })
        events.unpersist()

    def _add_users(self, events: DataFrame, days: list[Row], batch_id: int) -> None:
        active = events.where(_ACTIVE).select("user_id", "ts_date").distinct()
        self.users.add(active, batch_id)
        dates = [day["ts_date"] for day in days]
        touched = self.users.read(events.sparkSession, batch_id + 1).where(F.col("ts_date").isin(dates))
        self.daus.add(touched.groupBy("ts_date").agg(F.count_distinct("user_id").alias("daus")), batch_id)

    def _add_peaks(self, events: DataFrame, days: list[Row], batch_id: int) -> None:
        fresh = events.where(_USER_LIKE).select("user_id", "timestamp", "ts_date")
        self.likes.add(fresh, batch_id)
        spans = [(day["first_like"] - _MARGIN, day["last_like"] + _MARGIN) for day in days if day["first_like"]]
        # Both ends of a span can lie outside its day.
        dates = {day["ts_date"] for day in days if day["first_like"]} | {end.date() for span in spans for end in span}
        near = F.lit(False)
        for first, last in spans:
            near |= F.col("timestamp").between(F.lit(first), F.lit(last))
        earlier = self.likes.read(events.sparkSession, batch_id).where(F.col("ts_date").isin(list(dates)) & near)
        around = earlier.join(fresh.select("user_id").distinct(), "user_id", "left_semi").unionByName(fresh)
        self.peaks.add(bursts.fast_liker_counts(around.withColumn("event_name", F.lit("like"))), batch_id)

    def publish(self, spark: SparkSession, folder: str) -> None:
        """Write the four files."""
        by_count = [F.desc("word_count"), F.asc("word")]
        metrics = {
            "likes_per_minute": (self.minutes.read(spark), [F.asc("ts_minute")]),
            "fast_liker_counts": (self.peaks.read(spark), [F.desc("likes"), F.asc("user_id")]),
            "top_meaningful_words": (self.words.read(spark).orderBy(*by_count).limit(10), by_count),
            "daily_active_users": (self.daus.read(spark), [F.asc("ts_date")]),
        }

        def write(metric: str):
            name, rename = REQUESTED_FILES[metric]
            rows, order = metrics[metric]
            return lambda: write_csv_file(rows, f"{folder}/{name}", order_by=order, rename=rename)

        run_concurrently({metric: write(metric) for metric in metrics})


def keep_metrics_current(spark: SparkSession, landing_folder: str, out: str, every: str | None = "30 seconds", max_files_per_trigger=None):
    """Keep the four metric files in ``out`` current with the collector's files in ``landing_folder``.

    Runs until it is stopped and returns the running query; with ``every`` None it takes in
    what has landed and stops.  Files are expected to land whole, by being moved into the
    folder or one below it; names beginning with ``_`` or ``.`` are skipped, as is usual for
    unfinished files.  What the stream remembers is kept in ``<out>/_state``.
    """
    fix_settings(spark)
    tables = MetricTables(f"{out}/_state")
    tables.publish(spark, out)

    def write(batch: DataFrame, batch_id: int) -> None:
        tables.add(batch, batch_id)
        tables.publish(spark, out)

    reader = spark.readStream.option("recursiveFileLookup", "true").option("maxFileAge", ANY_AGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    writer = collector_columns(reader.text(landing_folder)).writeStream.foreachBatch(write).option("checkpointLocation", f"{out}/_state/checkpoint")
    query = (writer.trigger(processingTime=every) if every else writer.trigger(availableNow=True)).start()
    if not every:
        query.awaitTermination()
    return query


METRIC_FILES_SQL = f"""
SELECT 'likes-per-minutes.csv' AS file_name, CAST(row_number() OVER (ORDER BY ts_minute) AS INTEGER) AS position,
       strftime(ts_minute, '%Y-%m-%d %H:%M:%S') AS item, likes AS value FROM ({likes.LIKES_PER_MINUTE_SQL})
UNION ALL
SELECT 'fast-likers.csv', CAST(row_number() OVER (ORDER BY likes DESC, user_id) AS INTEGER), user_id, likes FROM ({bursts.FAST_LIKER_COUNTS_SQL})
UNION ALL
SELECT 'top-10-word.csv', CAST(row_number() OVER (ORDER BY word_count DESC, word) AS INTEGER), word, word_count FROM ({words.TOP_MEANINGFUL_WORDS_SQL})
UNION ALL
SELECT 'daus.csv', CAST(row_number() OVER (ORDER BY ts_date) AS INTEGER), strftime(ts_date, '%Y-%m-%d'), daus FROM ({activity.DAILY_ACTIVE_USERS_SQL})
"""
