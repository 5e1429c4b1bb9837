"""Parsing landed event lines with the declared raw schema.

``parse_lines`` is the single place where a landed line becomes typed fields.  It
parses each line once with ``from_json`` for the fields that a job reads and validates
the event time;
``valid_lines`` then collapses repeated ``(file_name, line_no)`` rows, which are copies
of one line, unless the caller's result cannot depend on copies.

Parsing and the validity filter run before the de-duplication shuffle, and callers
name the columns they need, so the shuffle carries only those (parsed, typically
small) columns.  Copies of a line are identical rows, so the de-duplication is a
``distinct()`` over the line key plus those columns: a hash aggregate whose
map-side phase already drops copies that share a task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from socialpulse.functions.kinds import event_kind
from socialpulse.functions.times import parse_event_time
from socialpulse.schemas import RAW_EVENT_FIELDS
from socialpulse.session import fix_settings

LINE_KEY = ["file_name", "line_no"]

# JSON as its standard has it.
_STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


PARSED_COLUMNS = ("landed_at", "line", "timestamp", "action", "path", "cid", "record", "repo", "event_name")


def _record_type(field: str) -> str:
    return "variant" if field == "record" else "string"


def parse_lines(lines: DataFrame, fields=RAW_EVENT_FIELDS) -> DataFrame:
    """Every landed row with its parsed fields and a rejection reason (no de-duplication).

    Columns: ``file_name, line_no, landed_at, line, timestamp, action, path, cid,
    record, repo, event_name, reason``; ``record`` is a VARIANT.  ``reason`` is null for a
    stageable line, ``not_json`` when the line is not one JSON object and nothing else
    (empty and torn lines included) and ``bad_timestamp`` when the object lacks a
    well-formed, real event time.  ``fields`` narrows the fields that are parsed; those
    left out come back null.

    Each line is read as the first element of a JSON array, since a parser of single values
    would overlook what follows the first.  The second and last element holds a hash of the
    line: should a bracket in the line end the array early, it is missing.  The array goes
    through a generator, which keeps the optimizer from repeating the parse in the filters
    above it.
    """
    unknown = set(fields) - set(RAW_EVENT_FIELDS)
    if unknown or "timestamp" not in fields:
        raise ValueError(f"fields must include timestamp and come from {RAW_EVENT_FIELDS}")
    fix_settings(lines.sparkSession)
    objects = f"array<struct<{', '.join(f'`{f}` {_record_type(f)}' for f in fields)}>>"
    mark = F.xxhash64("line").cast("string")
    parsed = F.from_json(F.concat(F.lit("["), "line", F.lit(',{"timestamp":"'), mark, F.lit('"}]')), objects, _STRICT)
    out = lines.select("file_name", "line_no", "landed_at", "line", F.inline(F.array(F.struct(parsed.alias("parsed")))))
    whole = (F.size("parsed") == 2) & (F.get("parsed", F.lit(1))["timestamp"] == mark)
    out = out.withColumn("j", F.when(whole, F.get("parsed", F.lit(0))))

    def field(name: str):
        return F.col(f"j.{name}") if name in fields else F.lit(None).cast(_record_type(name))

    ts = parse_event_time(F.col("j.timestamp"))
    return out.select(
        "file_name",
        "line_no",
        "landed_at",
        "line",
        ts.alias("timestamp"),
        field("action").alias("action"),
        field("path").alias("path"),
        field("cid").alias("cid"),
        field("record").alias("record"),
        field("repo").alias("repo"),
        event_kind(field("path")).alias("event_name"),
        F.when(F.col("j").isNull(), F.lit("not_json")).when(ts.isNull(), F.lit("bad_timestamp")).alias("reason"),
    )


def distinct_lines(rows: DataFrame, *columns: str | Column) -> DataFrame:
    """Collapse copies of a line: one row per ``(file_name, line_no)``.

    ``columns`` are computed per row before the shuffle; they must be functions of the
    line (copies are identical, so any copy gives the same values).
    """
    return rows.select(*LINE_KEY, *columns).distinct()


def valid_lines(
    lines: DataFrame, *columns: str | Column, fields=RAW_EVENT_FIELDS, deduplicate: bool = True
) -> DataFrame:
    """Distinct stageable lines with the requested parsed columns (default: all).

    The validity filter runs on every landed row before the shuffle; the requested
    columns are the only ones the de-duplication moves.  ``fields`` narrows the
    parsed raw fields (see :func:`parse_lines`).  ``deduplicate=False`` keeps copies
    of a line: jobs whose result depends only on distinct values or on minima and
    maxima give the same answer and skip the log-wide shuffle.
    """
    parsed = parse_lines(lines, fields).where(F.col("reason").isNull())
    wanted = columns or [F.to_json(c).alias(c) if c == "record" else c for c in PARSED_COLUMNS]
    if not deduplicate:
        return parsed.select(*LINE_KEY, *wanted)
    return distinct_lines(parsed, *wanted)


def rejected_lines(lines: DataFrame) -> DataFrame:
    """Distinct lines that cannot be staged, with ``reason``."""
    parsed = parse_lines(lines).where(F.col("reason").isNotNull())
    return distinct_lines(parsed, "landed_at", "line", "reason")
