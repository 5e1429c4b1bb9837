"""Declared schemas and fixed vocabularies of the event data."""

from __future__ import annotations

from pyspark.sql import types as T

# The raw event envelope as the collector prints it.  ``record`` stays raw JSON text when
# files are read, so new record kinds never break a read; ``_corrupt_record`` receives torn
# lines.
RAW_EVENT_FIELDS = ("timestamp", "action", "path", "cid", "record", "repo")
CORRUPT_COLUMN = "_corrupt_record"
RAW_EVENT_SCHEMA = T.StructType(
    [T.StructField(name, T.StringType()) for name in RAW_EVENT_FIELDS]
    + [T.StructField(CORRUPT_COLUMN, T.StringType())]
)

# The narrow typed scan of the script variant: only time and path are read.
TYPED_SCAN_SCHEMA = T.StructType(
    [T.StructField("timestamp", T.TimestampNTZType()), T.StructField("path", T.StringType())]
)

# Landed log table: one row per line of a landed NDJSON file.
EVENT_LINES_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("landed_at", T.TimestampNTZType()),
        T.StructField("line", T.StringType()),
    ]
)

BLOCK_TYPE = T.StructType(
    [
        T.StructField("cid", T.StringType()),
        T.StructField("text", T.StringType()),
        T.StructField("langs", T.ArrayType(T.StringType())),
        T.StructField("uri", T.StringType()),
        T.StructField("thumb", T.BinaryType()),
    ]
)
OP_TYPE = T.StructType(
    [
        T.StructField("action", T.StringType()),
        T.StructField("path", T.StringType()),
        T.StructField("cid", T.StringType()),
    ]
)
# Decoded repository stream messages.
REPO_COMMITS_SCHEMA = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("kind", T.StringType()),
        T.StructField("received_at", T.TimestampNTZType()),
        T.StructField("repo", T.StringType()),
        T.StructField("ops", T.ArrayType(OP_TYPE)),
        T.StructField("blocks", T.ArrayType(BLOCK_TYPE)),
    ]
)

STAGED_COLUMNS = ("file_name", "line_no", "timestamp", "action", "event_name", "record_text", "user_id")

# Event kinds that count as user activity in the active-user metrics.
ACTIVITY_KINDS = ("follow", "like", "post", "repost")

# Keyword of the word-frequency metrics.
KEYWORD = "engineering"

# Words excluded from the word-frequency rankings, in addition to the keyword itself.
STOP_WORDS = (
    "&", "a", "and", "at", "every", "for", "has", "in", "into", "is", "it", "its",
    "of", "on", "our", "that", "the", "their", "this", "to", "you",
)

# Placeholder that replaces every bytes value before events are exported as JSON.
BINARY_PLACEHOLDER = "<binary>"
