"""Staging: one flat, typed row per valid landed line.

The staged relation (``file_name, line_no, timestamp, action, event_name, record_text,
user_id``) is what every metric reads.  ``record_text`` has two modes:

* ``json`` (default): the record's ``text`` written as a JSON string literal, so it
  keeps its enclosing quotes and escapes (a newline is the two characters ``\\n``),
  then lower-cased with commas and full stops deleted.  The raw-token word ranking
  depends on exactly this form.
* ``plain``: the decoded text, lower-cased, with commas and full stops deleted.

In both modes the text is null when the record or its ``text`` is absent, null or
not a JSON string.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from socialpulse.functions.records import string_field, string_literal_field
from socialpulse.functions.text import normalize_staged_text
from socialpulse.sources.event_log import distinct_lines, parse_lines, rejected_lines
from socialpulse.schemas import STAGED_COLUMNS

TEXT_MODES = ("json", "plain")


def staged_text(record, text_mode: str = "json"):
    """The normalised ``record_text`` column for a record column."""
    if text_mode not in TEXT_MODES:
        raise ValueError(f"text_mode must be one of {TEXT_MODES}")
    raw = string_literal_field(record, "$.text") if text_mode == "json" else string_field(record, "$.text")
    return normalize_staged_text(raw)


def staged_columns(text_mode: str = "json") -> dict:
    """Staged column expressions over parsed line fields, by staged column name."""
    return {
        "timestamp": F.col("timestamp"),
        "action": F.col("action"),
        "event_name": F.col("event_name"),
        "record_text": staged_text(F.col("record"), text_mode),
        "user_id": F.col("repo"),
    }


# Raw fields each staged column is computed from.
STAGED_SOURCES = {
    "timestamp": "timestamp",
    "action": "action",
    "event_name": "path",
    "record_text": "record",
    "user_id": "repo",
}


def stage_events(lines: DataFrame, text_mode: str = "json", columns=None, deduplicate: bool = True, extra=()) -> DataFrame:
    """Stage landed event lines: one row per distinct valid line, in the staged schema.

    ``columns`` restricts the staged columns beyond the ``file_name, line_no`` key;
    a job that reads only time and kind then parses only those raw fields (the
    nested record is not even re-encoded), and neither decodes texts nor shuffles them.
    ``deduplicate=False`` keeps copies of a line (identical rows) for jobs that are
    insensitive to them or collapse them on their own partitioning.  ``extra`` names
    columns of the landed lines to keep besides, such as ``landed_at``.
    """
    exprs = staged_columns(text_mode)
    wanted = [c for c in STAGED_COLUMNS[2:] if columns is None or c in columns]
    fields = tuple(dict.fromkeys(["timestamp", *[STAGED_SOURCES[c] for c in wanted]]))
    parsed = parse_lines(lines, fields).where(F.col("reason").isNull())
    if not deduplicate:
        return parsed.select("file_name", "line_no", *[exprs[c].alias(c) for c in wanted], *extra)
    return distinct_lines(parsed, *[exprs[c].alias(c) for c in wanted], *extra)


def stage_and_quarantine(lines: DataFrame, text_mode: str = "json", deduplicate: bool = True) -> DataFrame:
    """Both outputs of staging from one parse and one de-duplication.

    One row per distinct landed line: the staged columns, ``landed_at``, ``reason``
    (null for staged lines) and ``line`` (kept only for rejected lines, so the raw
    text of good lines is not carried).  :func:`split_staging` separates the two.
    ``deduplicate=False`` gives a row per line read, for sources without line numbers.
    """
    exprs = staged_columns(text_mode)
    parsed = parse_lines(lines)
    rejected_text = F.when(F.col("reason").isNotNull(), F.col("line")).alias("line")
    columns = ("landed_at", rejected_text, "reason", *[exprs[c].alias(c) for c in STAGED_COLUMNS[2:]])
    return distinct_lines(parsed, *columns) if deduplicate else parsed.select("file_name", "line_no", *columns)


def split_staging(both: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(staged rows, quarantined lines)`` from :func:`stage_and_quarantine` output."""
    staged = both.where(F.col("reason").isNull()).select(*STAGED_COLUMNS)
    rejected = both.where(F.col("reason").isNotNull()).select("file_name", "line_no", "landed_at", "line", "reason")
    return staged, rejected


def quarantine_lines(lines: DataFrame) -> DataFrame:
    """Landed lines that staging rejects, copied unchanged, with ``reason``.

    ``not_json`` for lines that are not a JSON object (empty and truncated lines
    included); ``bad_timestamp`` for objects whose event time is absent, not a string,
    malformed or not a real calendar time.
    """
    return rejected_lines(lines).select("file_name", "line_no", "landed_at", "line", "reason")


def register_staging(staged: DataFrame, name: str = "stg_events") -> DataFrame:
    """Expose staged events to SQL as a temporary view, without storing them."""
    staged.createOrReplaceTempView(name)
    return staged
