"""Combining the landed log and decoded commits into one event relation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from socialpulse.functions.kinds import event_kind
from socialpulse.sources.event_log import valid_lines


def event_key(user_id: Column, path: Column, cid: Column) -> Column:
    """A surrogate key equal exactly when ``(user_id, path, cid)`` are equal, nulls equal.

    The key is the JSON array of the three parts: JSON keeps a null apart from the
    text ``"null"`` and escapes separators, so the encoding is one-to-one.
    """
    return F.to_json(F.array(user_id, path, cid))


def union_event_logs(lines: DataFrame, commit_events: DataFrame) -> DataFrame:
    """Valid landed lines and commit events with a shared ``event_key``."""
    landed = valid_lines(lines, "timestamp", "repo", "path", "cid", fields=("timestamp", "repo", "path", "cid")).select(
        F.lit("event_lines").alias("source"), F.col("repo").alias("user_id"), "path", "cid", "timestamp"
    )
    decoded = commit_events.select(
        F.lit("repo_commits").alias("source"), F.col("repo").alias("user_id"), "path", "cid", "timestamp"
    )
    both = landed.unionByName(decoded)
    return both.select(
        "source", "user_id", "path", "cid", "timestamp",
        event_kind(F.col("path")).alias("event_name"),
        event_key(F.col("user_id"), F.col("path"), F.col("cid")).alias("event_key"),
    )
