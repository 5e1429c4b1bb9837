"""Spark jobs for social-network event logs.

The package turns landed NDJSON event lines and decoded repository commits into a
typed staging relation and a family of metrics (likes per minute, fast likers, top
words, active users, follow-graph scores, data-quality reports), in batch and with
Structured Streaming.  Every job is a function from DataFrames to a DataFrame, so
Catalyst plans it whole and the same code runs on a laptop or a large cluster.
"""

__all__ = ["schemas", "session"]
