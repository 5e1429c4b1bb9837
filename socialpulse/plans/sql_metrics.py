"""User-supplied SQL metrics over the staged events view, and schema inference."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from socialpulse.operators.staging import register_staging
from socialpulse.sources.event_log import distinct_lines
from socialpulse.sources.json_files import read_events, write_text_lines
from socialpulse.sources.sinks import save_table, write_csv_file

# An example metric a user might register: events per kind and action.
EVENTS_BY_KIND_SQL = """
SELECT event_name, action, count(*) AS events, count(DISTINCT user_id) AS users
FROM stg_events
GROUP BY event_name, action
"""


def sql_metric(staged: DataFrame, sql: str, view: str = "stg_events") -> DataFrame:
    """Run ``sql`` (Spark SQL) with the staged events registered as ``view``."""
    register_staging(staged, view)
    return staged.sparkSession.sql(sql)


def publish_sql_metric(staged: DataFrame, sql: str, name: str, location: str, csv_path: str | None = None) -> DataFrame:
    """Run a SQL metric, replace table ``name`` with its result and export it as one CSV file.

    Returns the published table.
    """
    table = save_table(sql_metric(staged, sql), name, location)
    if csv_path:
        write_csv_file(table, csv_path, order_by=[F.asc(c) for c in table.columns])
    return table


def infer_event_schema(lines: DataFrame, folder: str) -> DataFrame:
    """Read the landed lines as NDJSON with a schema inferred from the data.

    The distinct lines are written as text files (the landed files' content) and read
    back with ``spark.read.json`` and no schema: Spark infers the union of all fields
    in a distributed pass, including the nested ``record`` object of every kind.
    Torn lines land in ``_corrupt_record``.
    """
    text = distinct_lines(lines, "line").select("line")
    return read_events(lines.sparkSession, write_text_lines(text, folder))
