"""Loading the input tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<root>/<name>.parquet``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def event_lines(spark: SparkSession, root: str) -> DataFrame:
    """The landed event log: ``file_name, line_no, landed_at, line``."""
    return read_table(spark, root, "event_lines")


def repo_commits(spark: SparkSession, root: str) -> DataFrame:
    """Decoded repository stream messages."""
    return read_table(spark, root, "repo_commits")


def accounts(spark: SparkSession, root: str) -> DataFrame:
    """Account profile snapshot, one row per ``did``."""
    return read_table(spark, root, "accounts")


def account_status_changes(spark: SparkSession, root: str) -> DataFrame:
    """When accounts were closed or came back: ``change_id, did, changed_at, status``."""
    return read_table(spark, root, "account_status_changes")
