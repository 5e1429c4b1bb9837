"""Streaming jobs over a landing folder of event-line files.

The landing folder receives Parquet files shaped like the event-line table
(``file_name, line_no, landed_at, line``).  Streams stage lines with the same expressions
as the batch jobs.  Copies of a line (a file landed twice) repeat its rows exactly.  Jobs
whose result covers every line look such copies up by file, however late they come; those
with an allowance for late events drop them by ``dropDuplicatesWithinWatermark``.

Event-time operators use a two-minute watermark; Spark drops a row only when its
window has already been finalised, so the published results lie between the counts
of non-late rows and of all rows.  Results are kept in :class:`VersionedTable`
sinks, upserted by key from ``foreachBatch`` in update mode, so the last windows of a
finite stream are published too.  Every query checkpoints its progress; after a
stop, a restart resumes from the checkpoint without losing or repeating lines.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from socialpulse.operators import commits as commit_ops
from socialpulse.operators.bursts import fast_likers
from socialpulse.operators.ranking import top_k
from socialpulse.operators.staging import stage_events, staged_columns
from socialpulse.operators.words import keyword_token_counts
from socialpulse.schemas import EVENT_LINES_SCHEMA, KEYWORD, REPO_COMMITS_SCHEMA, STAGED_COLUMNS
from socialpulse.session import fix_settings
from socialpulse.sources.event_log import LINE_KEY, parse_lines
from socialpulse.sources.scratch import ScratchTables
from socialpulse.sources.sinks import write_csv_file
from socialpulse.streaming.alerts import LATENESS
from socialpulse.streaming.landing import landing_stream, seen_lines
from socialpulse.streaming.logs import BatchLog, SeenRows, read_if_written
from socialpulse.streaming.tables import VersionedTable, upsert

# Two minutes late still counts, and Spark drops what is as old as the watermark.
WATERMARK = "2 minutes 1 millisecond"
#: A stream's state gets so many partitions on a small cluster, or fewer if the session uses fewer.
STATE_PARTITIONS = 16


def read_landing_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Event-line files appearing in ``folder``, oldest first, with a declared schema."""
    return landing_stream(spark, folder, EVENT_LINES_SCHEMA, max_files_per_trigger)


def staged_stream(landing: DataFrame, text_mode: str = "json") -> DataFrame:
    """Distinct staged rows of a landing stream, with the query's single watermark.

    Adds ``event_time``, which carries the watermark.  Copies of a line (a file landed
    twice) are identical, so they share that time and are dropped by
    ``dropDuplicatesWithinWatermark`` on the line key.
    """
    exprs = staged_columns(text_mode)
    valid = parse_lines(landing).where(F.col("reason").isNull())
    staged = valid.select(*LINE_KEY, *[exprs[c].alias(c) for c in STAGED_COLUMNS[2:]], "landed_at")
    staged = staged.withColumn("event_time", F.col("timestamp").cast("timestamp"))
    return staged.withWatermark("event_time", WATERMARK).dropDuplicatesWithinWatermark(LINE_KEY)


def _run(rows: DataFrame, write, checkpoint: str, mode: str = "append", available_now: bool = True, processing_time: str | None = None):
    """Pass the micro-batches of ``rows`` to ``write``; waits for the end if only what is available is drained.

    A stream keeps for good the number of state partitions that it first starts with, and
    every micro-batch runs a task for each, full or empty.  The watermark bounds the state,
    so two partitions per task slot are enough however many the session uses for batch jobs.
    """
    writer = rows.writeStream.outputMode(mode).foreachBatch(write).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    spark = rows.sparkSession
    configured = spark.conf.get("spark.sql.shuffle.partitions")
    enough = max(2 * spark.sparkContext.defaultParallelism, STATE_PARTITIONS)
    spark.conf.set("spark.sql.shuffle.partitions", str(min(int(configured), enough)))
    try:
        query = writer.start()  # takes its own copy of the settings
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", configured)
    if available_now:
        query.awaitTermination()
    return query


def _windowed_counts(staged: DataFrame, keys: list, size: str = "1 minute") -> DataFrame:
    grouped = staged.groupBy(F.window("event_time", size).alias("w"), *keys).agg(F.count(F.lit(1)).alias("n"))
    return grouped.select(F.col("w.start").cast("timestamp_ntz").alias("ts_minute"), *keys, "n")


def stream_keyed_counts(staged: DataFrame, table: VersionedTable, keys: list[str], checkpoint: str, **trigger):
    """Publish per-minute counts keyed by ``ts_minute`` and ``keys`` into ``table``."""
    counts = _windowed_counts(staged, keys)

    def write(batch: DataFrame, batch_id: int) -> None:
        table.apply(batch, batch_id, upsert(["ts_minute", *keys]))

    return _run(counts, write, checkpoint, "update", **trigger)


def stream_likes_per_minute(spark: SparkSession, landing_folder: str, out: str, max_files_per_trigger=None) -> DataFrame:
    """Likes per minute kept current in ``<out>/table``; returns the final table."""
    staged = staged_stream(read_landing_stream(spark, landing_folder, max_files_per_trigger))
    likes = staged.where(F.col("event_name") == "like")
    table = VersionedTable(f"{out}/table")
    stream_keyed_counts(likes, table, [], f"{out}/_checkpoint")
    return table.read_or_empty(spark, "ts_minute timestamp_ntz, n bigint").select("ts_minute", F.col("n").alias("likes"))


def stream_events_per_minute_by_kind(spark: SparkSession, landing_folder: str, out: str, max_files_per_trigger=None) -> DataFrame:
    """Events per minute and kind kept current in ``<out>/table``."""
    staged = staged_stream(read_landing_stream(spark, landing_folder, max_files_per_trigger))
    table = VersionedTable(f"{out}/table")
    stream_keyed_counts(staged, table, ["event_name"], f"{out}/_checkpoint")
    counts = table.read_or_empty(spark, "ts_minute timestamp_ntz, event_name string, n bigint")
    return counts.select("ts_minute", "event_name", F.col("n").alias("events"))


def publish_stream(
    changes: DataFrame,
    keys: list[str],
    table_dir: str,
    csv_path: str,
    checkpoint: str,
    every: str = "30 seconds",
    drain: bool = True,
    order_by=None,
):
    """Keep a metric's table and CSV file current from a stream of changed rows.

    ``changes`` is an update-mode aggregate; each micro-batch upserts its rows by
    ``keys`` into a :class:`VersionedTable` and rewrites the CSV as one file from the
    new version.  ``drain=True`` processes what is available and stops (returning the
    final table); otherwise the query runs on an ``every`` processing-time trigger
    and the running query is returned.
    """
    table = VersionedTable(table_dir)
    order = order_by or [F.asc(k) for k in keys]

    def write(batch: DataFrame, batch_id: int) -> None:
        table.apply(batch, batch_id, upsert(keys))
        write_csv_file(table.read(batch.sparkSession), csv_path, order_by=order)

    query = _run(changes, write, checkpoint, "update", available_now=drain, processing_time=every)
    return table.read_or_empty(changes.sparkSession, changes.schema) if drain else query


def stream_publish_likes_csv(
    spark: SparkSession, landing_folder: str, out: str, every: str = "30 seconds", drain: bool = True, max_files_per_trigger=None
):
    """Keep ``likes-per-minutes.csv`` (``time,likes``) current from the landing stream."""
    staged = staged_stream(read_landing_stream(spark, landing_folder, max_files_per_trigger))
    counts = _windowed_counts(staged.where(F.col("event_name") == "like"), [])
    changes = counts.select(F.col("ts_minute").alias("time"), F.col("n").alias("likes"))
    return publish_stream(
        changes, ["time"], f"{out}/table", f"{out}/likes-per-minutes.csv", f"{out}/_checkpoint", every=every, drain=drain
    )


def stream_daily_active_users(spark: SparkSession, landing_folder: str, out: str, max_files_per_trigger=None) -> DataFrame:
    """Exact daily active users from the stream.

    Distinct ``(user, day)`` pairs are kept in de-duplication state keyed on the
    one-day event-time window, which Spark evicts once the two-minute watermark
    passes the end of the day; each newly seen pair adds one to its day's count in
    the published table (a versioned sink, so a replayed batch adds nothing twice).  A day
    on which only events without a user were seen is listed with none.
    """
    staged = staged_stream(read_landing_stream(spark, landing_folder, max_files_per_trigger))
    activity = staged.where(F.col("event_name").isin("follow", "like", "post", "repost"))
    days = activity.select("user_id", F.window("event_time", "1 day").alias("day"))
    pairs = days.dropDuplicates(["user_id", "day"])
    table = VersionedTable(f"{out}/table")

    def add_counts(current: DataFrame | None, batch: DataFrame) -> DataFrame:
        day = F.to_date(F.col("day.start").cast("timestamp_ntz"))
        increments = batch.groupBy(day.alias("ts_date")).agg(F.count("user_id").alias("daus"))
        if current is None:
            return increments
        both = current.unionByName(increments)
        return both.groupBy("ts_date").agg(F.sum("daus").cast("bigint").alias("daus"))

    def write(batch: DataFrame, batch_id: int) -> None:
        table.apply(batch, batch_id, add_counts)

    _run(pairs, write, f"{out}/_checkpoint")
    return table.read_or_empty(spark, "ts_date date, daus bigint")


def stream_top_words(
    spark: SparkSession, landing_folder: str, out: str, keyword: str = KEYWORD, k: int = 10, max_files_per_trigger=None
) -> DataFrame:
    """Running top ``k`` raw tokens of texts containing ``keyword``.

    Each micro-batch adds its own token counts to a table of them; the ranking over all is
    written as version ``v<batch id>``.  Every line counts once, however late it lands.
    """
    seen = seen_lines(f"{out}/seen")
    counts = BatchLog(f"{out}/counts", "word string, word_count long", lambda rows: rows.groupBy("word").agg(F.sum("word_count").alias("word_count")))
    ranking = VersionedTable(f"{out}/ranking")

    def write(batch: DataFrame, batch_id: int) -> None:
        lines = seen.new(stage_events(batch, columns=("record_text",)), batch_id).persist()
        counts.add(keyword_token_counts(lines, keyword), batch_id)
        seen.note(lines, batch_id)
        lines.unpersist()
        top = top_k(counts.read(spark, batch_id + 1), k, F.desc("word_count"), F.asc("word"))
        ranking.apply(top, batch_id, lambda current, fresh: fresh)

    _run(read_landing_stream(spark, landing_folder, max_files_per_trigger), write, f"{out}/_checkpoint")
    return ranking.read_or_empty(spark, "word string, word_count bigint")


def stream_fast_likers(
    spark: SparkSession,
    landing_folder: str,
    out: str,
    n: int = 50,
    seconds: int = 60,
    bucket_seconds: int = 600,
    max_files_per_trigger=None,
) -> DataFrame:
    """Fast likers (clock-second rule) found across micro-batches.

    Each micro-batch runs the batch operator over its own likes and those kept from before,
    so one very active user is spread over many tasks.  A like is kept until the newest one
    is so far ahead that nothing within the allowance for late events can share a burst with
    it.  Copies of a line count once: the original is either among those likes or not counted.
    """
    fix_settings(spark)
    recent, users = VersionedTable(f"{out}/recent"), VersionedTable(f"{out}/table")
    scratch = ScratchTables(spark, "fast-likers")

    def write(batch: DataFrame, batch_id: int) -> None:
        likes = stage_events(batch, columns=("timestamp", "event_name", "user_id"), deduplicate=False)
        likes = likes.where("event_name = 'like' AND user_id IS NOT NULL")
        kept = recent.read(spark, before=batch_id)
        likes = scratch.save(likes if kept is None else kept.unionByName(likes), "likes")
        users.apply(fast_likers(likes, n, seconds, bucket_seconds=bucket_seconds), batch_id, upsert(["user_id"]))
        newest = likes.agg(F.max("timestamp")).first()[0]
        horizon = F.lit(None if newest is None else newest - LATENESS - dt.timedelta(seconds=seconds)).cast("timestamp_ntz")
        recent.apply(likes.where(F.col("timestamp") >= horizon).distinct(), batch_id, lambda current, fresh: fresh)

    _run(read_landing_stream(spark, landing_folder, max_files_per_trigger), write, f"{out}/_checkpoint")
    return users.read_or_empty(spark, "user_id string")


#: Messages per entry of the index that tells repeated deliveries.
SEQ_RANGE = 100_000
COMMIT_EVENTS_SCHEMA = (
    "seq long, op_index int, timestamp timestamp_ntz, action string, path string, cid string, repo string, "
    "record_found boolean, record_text string, record_langs array<string>, record_uri string, record_thumb string"
)


def stream_commits_to_events(spark: SparkSession, commit_folder: str, out: str, max_files_per_trigger=None) -> DataFrame:
    """Turn a commit stream into events, each message once, appended as NDJSON.

    Repeated deliveries of a message (same ``seq``) are told by an index of the sequence
    numbers read so far, however late they come; events are appended to ``<out>/events``
    (Parquet, for reading back) and ``<out>/ndjson`` with bytes masked.
    """
    seen = SeenRows(f"{out}/seen", {"seq": "long"}, F.expr(f"seq div {SEQ_RANGE}"))

    def write(batch: DataFrame, batch_id: int) -> None:
        messages = seen.new(batch, batch_id)
        events = commit_ops.commits_to_events(messages)
        events.write.mode("overwrite").parquet(f"{out}/events/batch={batch_id}")
        commit_ops.mask_binary(events).write.mode("overwrite").option("ignoreNullFields", "false").json(
            f"{out}/ndjson/batch={batch_id}"
        )
        seen.note(messages.select("seq").distinct(), batch_id)

    stream = landing_stream(spark, commit_folder, REPO_COMMITS_SCHEMA, max_files_per_trigger)
    _run(stream, write, f"{out}/_checkpoint")
    return read_if_written(spark, f"{out}/events", COMMIT_EVENTS_SCHEMA)
