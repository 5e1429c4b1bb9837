"""NDJSON event files: reading with a declared or inferred schema, writing lines.

``read_events`` with ``RAW_EVENT_SCHEMA`` reads declared fields only and keeps the
nested record as raw JSON text; without a schema Spark infers a nested one.  By
default bad input stops the read (``FAILFAST``); ``strict=False`` keeps torn lines in
``_corrupt_record`` instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from socialpulse.schemas import CORRUPT_COLUMN, TYPED_SCAN_SCHEMA


def read_events(spark: SparkSession, path: str, schema=None, strict: bool = False) -> DataFrame:
    """Read NDJSON events from ``path`` (file, folder or glob)."""
    reader = spark.read.option("mode", "FAILFAST" if strict else "PERMISSIVE")
    if not strict:
        reader = reader.option("columnNameOfCorruptRecord", CORRUPT_COLUMN)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)


def read_typed_scan(spark: SparkSession, path: str) -> DataFrame:
    """The narrow scan of the script variant: ``timestamp`` (zoneless) and ``path`` only."""
    return read_events(spark, path, TYPED_SCAN_SCHEMA)


def collector_columns(text: DataFrame) -> DataFrame:
    """Lines read as text in the shape of the event log: ``file_name, line_no, landed_at, line``.

    ``landed_at`` is the file's time of change; ``line_no`` is null, since files are read in parts.
    """
    return text.select(
        F.col("_metadata.file_path").alias("file_name"),
        F.lit(None).cast("long").alias("line_no"),
        F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("landed_at"),
        F.col("value").alias("line"),
    )


def collector_lines(spark: SparkSession, path: str) -> DataFrame:
    """The raw lines of a collector's file, or of all files below a folder, as ``collector_columns``.

    Lines end at a line feed, a carriage return or both.  Files whose names begin with ``_`` or
    ``.`` are taken for unfinished ones and skipped.
    """
    return collector_columns(spark.read.option("recursiveFileLookup", "true").text(path))


def write_text_lines(lines: DataFrame, path: str) -> str:
    """Write a one-column string DataFrame as text files, one value per line."""
    lines.write.mode("overwrite").text(path)
    return path
