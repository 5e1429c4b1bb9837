"""Staging of landed files that accounts for every line, in whatever order files land.

Each line is staged or quarantined once.  A ledger counts both per file, so a file that came
late or twice shows in it instead of vanishing behind a watermark.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from socialpulse.functions.times import seconds_between
from socialpulse.operators.staging import split_staging, stage_and_quarantine
from socialpulse.operators.staging_sql import STAGED_EVENTS_CTE
from socialpulse.schemas import EVENT_LINES_SCHEMA
from socialpulse.sources.event_log import LINE_KEY
from socialpulse.streaming.logs import BatchLog, SeenRows, read_if_written

STAGED_SCHEMA = "file_name string, line_no long, timestamp timestamp_ntz, action string, event_name string, record_text string, user_id string"
QUARANTINE_SCHEMA = "file_name string, line_no long, landed_at timestamp_ntz, line string, reason string"
LEDGER_SCHEMA = (
    "file_name string, lines long, staged_lines long, quarantined_lines long, "
    "first_event timestamp_ntz, last_event timestamp_ntz, max_delay_seconds double"
)
#: Files stay of interest whatever their age; by default a stream skips those a week older than the newest.
ANY_AGE = "36500d"


def landing_stream(spark: SparkSession, folder: str, schema, max_files_per_trigger: int | None = None) -> DataFrame:
    """Parquet files appearing in ``folder``, those of the oldest change first."""
    reader = spark.readStream.schema(schema).option("maxFileAge", ANY_AGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def seen_lines(folder: str) -> SeenRows:
    """What a stream has read of landed files, by file and line."""
    return SeenRows(folder, {"file_name": "string", "line_no": "long"}, F.col("file_name"))


def _merged_ledger(rows: DataFrame) -> DataFrame:
    sums = [F.sum(c).alias(c) for c in ("lines", "staged_lines", "quarantined_lines")]
    extremes = [F.min("first_event").alias("first_event"), *(F.max(c).alias(c) for c in ("last_event", "max_delay_seconds"))]
    return rows.groupBy("file_name").agg(*sums, *extremes)


def _count_lines(lines: DataFrame) -> DataFrame:
    good = F.col("reason").isNull()
    time = F.when(good, F.col("timestamp"))
    return lines.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(good).alias("staged_lines"),
        F.count_if(~good).alias("quarantined_lines"),
        F.min(time).alias("first_event"),
        F.max(time).alias("last_event"),
        F.max(seconds_between(time, F.col("landed_at"))).alias("max_delay_seconds"),
    )


def stage_landed_files(
    spark: SparkSession, landing_folder: str, out: str, max_files_per_trigger: int | None = None
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Stage what has landed since the last run; returns all staged rows, quarantined lines and the ledger.

    Rows go to ``<out>/staged`` and ``<out>/quarantine``, into one folder per micro-batch
    that a replay overwrites.  Before the first file lands, the tables have no rows.
    """
    seen = seen_lines(f"{out}/seen")
    ledger = BatchLog(f"{out}/ledger", LEDGER_SCHEMA, _merged_ledger)

    def write(batch: DataFrame, batch_id: int) -> None:
        # Kept rows get as many partitions as their size needs, not one per shuffle partition of the session.
        batch.sparkSession.conf.set("spark.sql.optimizer.canChangeCachedPlanOutputPartitioning", "true")
        # A landed file is often a single split, so lines are dealt out before they are parsed.
        read = stage_and_quarantine(batch.repartition(*LINE_KEY)).persist()  # looked through for earlier lines, then written
        lines = seen.new(read, batch_id)
        if lines is not read:  # earlier lines were looked up and left out, which each use below would repeat
            lines = lines.persist(StorageLevel.DISK_ONLY)
        staged, rejected = split_staging(lines)
        staged.write.mode("overwrite").parquet(f"{out}/staged/batch={batch_id}")
        rejected.write.mode("overwrite").parquet(f"{out}/quarantine/batch={batch_id}")
        ledger.add(_count_lines(lines), batch_id)
        seen.note(lines, batch_id)
        lines.unpersist()
        read.unpersist()

    landed = landing_stream(spark, landing_folder, EVENT_LINES_SCHEMA, max_files_per_trigger)
    query = landed.writeStream.foreachBatch(write).option("checkpointLocation", f"{out}/_checkpoint").trigger(availableNow=True)
    query.start().awaitTermination()
    staged = read_if_written(spark, f"{out}/staged", STAGED_SCHEMA)
    return staged, read_if_written(spark, f"{out}/quarantine", QUARANTINE_SCHEMA), ledger.read(spark)


LANDING_LEDGER_SQL = STAGED_EVENTS_CTE + """
SELECT t.file_name, count(*) AS lines, count(v.line_no) AS staged_lines, count(*) - count(v.line_no) AS quarantined_lines,
       min(v."timestamp") AS first_event, max(v."timestamp") AS last_event,
       max(epoch_us(v.landed_at) - epoch_us(v."timestamp")) / 1000000 AS max_delay_seconds
FROM distinct_lines t LEFT JOIN valid_lines v USING (file_name, line_no)
GROUP BY t.file_name
"""
