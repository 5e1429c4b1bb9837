"""Erasing deleted accounts from stored events and from what was published of them.

``folder`` holds the stored log: ``events`` (staged rows by date), ``quarantine`` (rejected
lines) and ``erased_accounts``.  An erasure rewrites only the dates that hold rows of an
erased account.  Landing a file again adds neither lines already stored nor rows of
accounts on the list, so nothing erased comes back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from socialpulse.operators import bursts, staging
from socialpulse.operators.staging_sql import STAGED_EVENTS_CTE
from socialpulse.plans.incremental import overwrite_dates
from socialpulse.schemas import STAGED_COLUMNS
from socialpulse.sources.event_log import LINE_KEY
from socialpulse.sources.scratch import ScratchTables
from socialpulse.sources.sinks import save_table, write_csv_file

EVENTS_TYPE = (
    "file_name string, line_no bigint, timestamp timestamp_ntz, action string, event_name string, "
    "record_text string, user_id string, event_date date"
)
QUARANTINE_TYPE = "file_name string, line_no bigint, landed_at timestamp_ntz, line string, reason string, user_id string"
ERASED_TYPE = "user_id string"

# The account of a line that is no JSON object, torn ones included.
_REPO_IN_TEXT = r'"repo"\s*:\s*"([^"\\]+)"'


def deleted_accounts(changes: DataFrame) -> DataFrame:
    """``user_id`` of accounts whose last change (``changed_at``, then ``change_id``) says ``deleted``."""
    known = changes.where("changed_at IS NOT NULL AND status IS NOT NULL")
    last = known.groupBy(F.col("did").alias("user_id")).agg(F.max_by("status", F.struct("changed_at", "change_id")).alias("status"))
    return last.where("status = 'deleted'").select("user_id")


def _stored(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The table at ``path``, empty before its first write."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    there = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(folder)
    return spark.read.schema(schema).parquet(path) if there else spark.createDataFrame([], schema)


def store_events(lines: DataFrame, folder: str) -> None:
    """Add the landed ``lines`` to the stored log, except lines it has and rows of erased accounts."""
    spark = lines.sparkSession
    tables = ScratchTables(spark, "store-events")
    erased = _stored(spark, f"{folder}/erased_accounts", ERASED_TYPE)
    both = staging.stage_and_quarantine(lines)
    named = F.coalesce("user_id", F.nullif(F.regexp_extract("line", _REPO_IN_TEXT, 1), F.lit("")))
    both = tables.save(both.withColumn("user_id", named).join(erased, "user_id", "left_anti"), "lines")
    events = both.where("reason IS NULL").select(*STAGED_COLUMNS, F.to_date("timestamp").alias("event_date"))
    known = _stored(spark, f"{folder}/events", EVENTS_TYPE)
    fresh = tables.save(events.join(known.select(*LINE_KEY), LINE_KEY, "left_anti"), "events")
    fresh.repartitionByRange("event_date", *LINE_KEY).write.mode("append").partitionBy("event_date").parquet(f"{folder}/events")
    rejected = both.where("reason IS NOT NULL").select(*LINE_KEY, "landed_at", "line", "reason", "user_id")
    known = _stored(spark, f"{folder}/quarantine", QUARANTINE_TYPE)
    tables.save(rejected.join(known.select(*LINE_KEY), LINE_KEY, "left_anti"), "rejected").write.mode("append").parquet(f"{folder}/quarantine")


def erase_accounts(spark: SparkSession, folder: str, accounts: DataFrame) -> None:
    """Remove all rows of ``accounts`` (``user_id``) from the stored log and remember them.

    The list is written first: an erasure that is cut short goes on when run again, and
    nothing of these accounts is added meanwhile.
    """
    tables = ScratchTables(spark, "erase-accounts")
    accounts = tables.save(accounts.select("user_id").distinct(), "accounts")
    accounts.write.mode("overwrite").parquet(f"{folder}/erased_accounts")
    events = _stored(spark, f"{folder}/events", EVENTS_TYPE)
    touched = [row[0] for row in events.join(accounts, "user_id", "left_semi").select("event_date").distinct().collect()]  # one per calendar day
    if touched:
        kept = events.where(F.col("event_date").isin(touched)).join(accounts, "user_id", "left_anti")
        kept = tables.save(kept.select(*STAGED_COLUMNS, "event_date"), "kept")
        overwrite_dates(kept, f"{folder}/events")
        left = {row[0] for row in kept.select("event_date").distinct().collect()}
        for day in sorted(set(touched) - left):
            # No row is left to replace the day's files with.
            kept.drop("event_date").limit(0).write.mode("overwrite").parquet(f"{folder}/events/event_date={day}")
    rejected = _stored(spark, f"{folder}/quarantine", QUARANTINE_TYPE)
    if not rejected.join(accounts, "user_id", "left_semi").isEmpty():
        tables.save(rejected.join(accounts, "user_id", "left_anti"), "quarantine").write.mode("overwrite").parquet(f"{folder}/quarantine")


def erase_deleted_accounts(lines: DataFrame, changes: DataFrame, folder: str) -> DataFrame:
    """Store ``lines``, erase deleted accounts everywhere, and return the stored events.

    ``fast_likers``, the published result that names users, is made anew from what is left,
    as a table and as ``fast-likers.csv``.
    """
    spark = lines.sparkSession
    store_events(lines, folder)
    erase_accounts(spark, folder, deleted_accounts(changes))
    events = _stored(spark, f"{folder}/events", EVENTS_TYPE)
    named = save_table(bursts.fast_likers(events), "fast_likers", f"{folder}/fast_likers")
    write_csv_file(named, f"{folder}/fast-likers.csv", order_by=[F.asc("user_id")])
    return events.select(*STAGED_COLUMNS)


ERASE_DELETED_ACCOUNTS_SQL = STAGED_EVENTS_CTE + """
, last_status AS (
    SELECT did, arg_max(status, (changed_at, change_id)) AS status
    FROM account_status_changes WHERE changed_at IS NOT NULL AND status IS NOT NULL GROUP BY did
)
SELECT * FROM staged WHERE user_id IS NULL OR user_id NOT IN (SELECT did FROM last_status WHERE status = 'deleted')
"""
