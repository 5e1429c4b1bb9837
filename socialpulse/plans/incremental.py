"""Incremental maintenance of published tables.

Parquet tables have no MERGE, and a table cannot be overwritten while it is read.
Each refresh therefore writes a new version folder: untouched rows are copied from
the current version, recomputed rows are added, and the new folder becomes the
current table.  Re-running a refresh with the same input rewrites identical rows.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from socialpulse.operators import likes, staging
from socialpulse.operators.quality import late_lines
from socialpulse.schemas import ACTIVITY_KINDS
from socialpulse.sources.event_log import distinct_lines
from socialpulse.sources.scratch import ScratchTables


def _version(root: str, n: int) -> str:
    return f"{root.rstrip('/')}/v{n:04d}"


def replace_keys(current: DataFrame, fresh: DataFrame, keys: list[str]) -> DataFrame:
    """Rows of ``current`` whose keys are absent from ``fresh``, plus all of ``fresh``; null keys equal each other.

    A merge join, since a broadcast would pass through the driver in every micro-batch of a stream.
    """
    replaced = fresh.select(*(F.col(k).alias(f"_{k}") for k in keys)).hint("merge")
    kept = current.join(replaced, reduce(and_, (F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys)), "left_anti")
    return kept.unionByName(fresh)


def _add_active_users(lines: DataFrame, folder: str) -> DataFrame:
    """Append the distinct dates and users of activity in ``lines`` to the table in ``folder``; returns the dates.

    The table is partitioned by date.  Only distinct users are ever counted from it, so
    adding the same lines again does no harm.
    """
    staged = staging.stage_events(lines, columns=("timestamp", "event_name", "user_id"), deduplicate=False)
    active = staged.where(F.col("event_name").isin(list(ACTIVITY_KINDS)))
    active = active.select(F.to_date("timestamp").alias("ts_date"), "user_id").distinct()
    added = ScratchTables(lines.sparkSession, "active-users").save(active, "added")
    added.repartition("ts_date", F.pmod(F.xxhash64("user_id"), F.lit(8))).write.mode("append").partitionBy("ts_date").parquet(folder)
    return added.select("ts_date").distinct()


def _users_per_date(folder: str, dates: DataFrame) -> DataFrame:
    """``ts_date, daus`` of ``dates``; partitions of other dates are not read."""
    wanted = [row["ts_date"] for row in dates.collect()]  # one row per calendar day
    stored = dates.sparkSession.read.schema("user_id string, ts_date date").parquet(folder)
    return stored.where(F.col("ts_date").isin(wanted)).groupBy("ts_date").agg(F.count_distinct("user_id").alias("daus"))


def incremental_daily_refresh(lines: DataFrame, table_dir: str, cutoff: str = "2025-03-20 00:00:00") -> DataFrame:
    """Publish daily active users from lines landed before ``cutoff``, then refresh.

    Each step parses only its own lines and adds their active users to a table by date
    below ``table_dir``.  The refresh then recounts the dates that the new lines touched;
    the rows of other dates are the ones first published.  Returns the final table.
    """
    spark = lines.sparkSession
    cut = F.lit(cutoff).cast("timestamp_ntz")
    users = f"{table_dir.rstrip('/')}/active_users"

    first, second = _version(table_dir, 1), _version(table_dir, 2)
    dates = _add_active_users(lines.where(F.col("landed_at") < cut), users)
    _users_per_date(users, dates).write.mode("overwrite").parquet(first)
    dates = _add_active_users(lines.where(F.col("landed_at") >= cut), users)
    replace_keys(spark.read.parquet(first), _users_per_date(users, dates), ["ts_date"]).write.mode("overwrite").parquet(second)
    return spark.read.parquet(second)


SUMMARY_COUNTS = ("events", "likes", "posts", "reposts", "follows")


def _merge_summary_version(spark, lines: DataFrame, earlier: list[str], target: str) -> DataFrame:
    """Write version ``target``: the last of the ``earlier`` versions merged with ``lines``.

    A version holds the whole ``summary`` and, of its own lines only, ``user_days`` (users
    and dates not seen in earlier versions) and ``merged_files`` (the landed files).  Files
    already merged are skipped, so merging the same files again changes nothing.  New lines
    are parsed once, into counts per user and date.  Per-user results are then combined:
    counts add, first and last sightings take min and max, and active days grow by the new
    user-days.
    """
    kinds = [c for c in SUMMARY_COUNTS if c != "events"]
    summary_type = "user_id string, first_seen timestamp_ntz, last_seen timestamp_ntz, events bigint, likes bigint, posts bigint, reposts bigint, follows bigint, active_days bigint"

    def stored(name: str, schema: str) -> DataFrame:
        return spark.read.schema(schema).parquet(*(f"{v}/{name}" for v in earlier)) if earlier else spark.createDataFrame([], schema)

    fresh_lines = lines.join(stored("merged_files", "file_name string"), "file_name", "left_anti")
    staged = staging.stage_events(fresh_lines, columns=("timestamp", "event_name", "user_id")).where("user_id IS NOT NULL")
    per_day = staged.groupBy("user_id", F.to_date("timestamp").alias("ts_date")).agg(
        F.min("timestamp").alias("first_seen"),
        F.max("timestamp").alias("last_seen"),
        F.count(F.lit(1)).alias("events"),
        *(F.count(F.when(F.col("event_name") == kind[:-1], F.lit(1))).alias(kind) for kind in kinds),
    )
    per_day = ScratchTables(spark, "merge-summary").save(per_day, "per_day")
    new_days = per_day.select("user_id", "ts_date").join(stored("user_days", "user_id string, ts_date date"), ["user_id", "ts_date"], "left_anti")
    new_days.write.mode("overwrite").parquet(f"{target}/user_days")
    new_days = spark.read.schema(new_days.schema).parquet(f"{target}/user_days").withColumn("active_days", F.lit(1).cast("long"))

    parts = per_day.drop("ts_date").unionByName(new_days.drop("ts_date"), allowMissingColumns=True)
    if earlier:
        parts = parts.unionByName(spark.read.schema(summary_type).parquet(f"{earlier[-1]}/summary"), allowMissingColumns=True)
    merged = parts.groupBy("user_id").agg(
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
        *(F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c) for c in (*SUMMARY_COUNTS, "active_days")),
    )
    merged.write.mode("overwrite").parquet(f"{target}/summary")
    fresh_lines.select("file_name").distinct().write.mode("overwrite").parquet(f"{target}/merged_files")
    return spark.read.parquet(f"{target}/summary")


def merge_user_activity_summary(lines: DataFrame, table_dir: str, cutoff: str = "2025-03-20 00:00:00") -> DataFrame:
    """Store the user activity summary of lines landed before ``cutoff``, then merge the rest.

    Returns the summary after the merge, equal to the summary over all lines.
    """
    spark = lines.sparkSession
    cut = F.lit(cutoff).cast("timestamp_ntz")
    first = _version(table_dir, 1)
    _merge_summary_version(spark, lines.where(F.col("landed_at") < cut), [], first)
    return _merge_summary_version(spark, lines.where(F.col("landed_at") >= cut), [first], _version(table_dir, 2))


def overwrite_dates(rows: DataFrame, table_dir: str) -> None:
    """Write ``rows`` to the table in ``table_dir``, replacing just the dates (``event_date``) that they hold.

    Rows are range-partitioned by date (then line key) before the write: each task writes
    one or two dates, a busy date is split over several tasks by the range sampler, and the
    file count stays near the task count instead of tasks times dates.
    """
    spark = rows.sparkSession
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = rows.repartitionByRange(partitions, "event_date", "file_name", "line_no")
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("event_date").parquet(table_dir)


def persist_staged_events_by_date(lines: DataFrame, table_dir: str) -> DataFrame:
    """Write staged events partitioned by ``event_date``, overwriting touched dates only.

    A rerun replaces the partitions it writes and never appends duplicates.  Returns
    ``event_date, rows, likes`` read back.
    """
    overwrite_dates(staging.stage_events(lines).withColumn("event_date", F.to_date("timestamp")), table_dir)
    stored = lines.sparkSession.read.parquet(table_dir)
    return stored.groupBy("event_date").agg(
        F.count(F.lit(1)).alias("rows"), F.count(F.when(F.col("event_name") == "like", F.lit(1))).alias("likes")
    )


def late_repair_likes_per_minute(lines: DataFrame, streamed: DataFrame, table_dir: str) -> DataFrame:
    """Repair a streamed likes-per-minute table over the minutes that got late lines.

    Minutes with late lines are recomputed from all staged rows and overwrite the
    streamed rows of those minutes; other minutes keep their streamed counts.

    The log is parsed once, into a few narrow columns on the executors' disks.  Copies of a
    line make no other minute late, so they are only collapsed for counting likes.
    """
    spark = lines.sparkSession
    rows = staging.stage_events(lines, columns=("timestamp", "event_name"), deduplicate=False, extra=("landed_at",))
    rows = rows.persist(StorageLevel.DISK_ONLY)
    rows.count()  # else the branches of the next query would start together and each parse the log
    late_minutes = late_lines(rows, staged=True).select(
        F.date_trunc("minute", F.col("timestamp").cast("timestamp")).cast("timestamp_ntz").alias("ts_minute")
    ).distinct()
    late_minutes = ScratchTables(spark, "late-repair").save(late_minutes, "minutes")  # read by both joins
    fresh = likes.likes_per_minute(distinct_lines(rows, "timestamp", "event_name")).join(late_minutes, "ts_minute", "left_semi")
    current = streamed.join(late_minutes, "ts_minute", "left_anti")
    target = _version(table_dir, 1)
    current.unionByName(fresh).write.mode("overwrite").parquet(target)
    rows.unpersist()
    return spark.read.parquet(target)
