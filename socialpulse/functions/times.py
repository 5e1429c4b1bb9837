"""Time expressions for zoneless collector clocks.

Sessions run in UTC (see :mod:`socialpulse.session`), so casting a ``timestamp_ntz`` to
``timestamp`` keeps its wall-clock value and epoch arithmetic is exact.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO 8601 without zone, optional 1-6 digit fraction: the only accepted event time text.
EVENT_TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?\z"


def parse_event_time(text: Column) -> Column:
    """Zoneless timestamp of a well-formed event time text, else null.

    The pattern fixes the layout; the cast rejects impossible calendar values such as
    month 13 or February 30.
    """
    return F.when(text.rlike(EVENT_TIME_PATTERN), text.try_cast("timestamp_ntz"))


def epoch_micros(ts: Column) -> Column:
    """Microseconds since the epoch of a zoneless timestamp."""
    return F.unix_micros(ts.cast("timestamp"))


def floor_to(ts: Column, grain: str) -> Column:
    """The timestamp floored to ``grain`` (``second``, ``minute``, ``hour``, ``day``...), kept zoneless."""
    return F.date_trunc(grain, ts.cast("timestamp")).cast("timestamp_ntz")


def floor_minute(ts: Column) -> Column:
    """The timestamp floored to its calendar minute, kept zoneless."""
    return floor_to(ts, "minute")


def seconds_between(start: Column, end: Column) -> Column:
    """``end - start`` in seconds with microsecond fraction, as a double."""
    return (epoch_micros(end) - epoch_micros(start)) / F.lit(1_000_000.0)
