"""Event-kind and collection rules derived from a record path.

A path is ``<collection>/<record key>``, e.g. ``app.example.feed.like/3k``.  Two rules
name the event kind; they agree on ordinary paths and disagree on odd ones.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def event_kind(path: Column) -> Column:
    """Staging rule: the fourth '.'-separated field of the path, cut at the first '/'.

    Empty string when the path has fewer than four fields, null when the path is null.
    ``com.example.note/x.like`` therefore yields ``like``.
    """
    return F.split_part(F.split_part(path, F.lit("."), F.lit(4)), F.lit("/"), F.lit(1))


def typed_kind(path: Column) -> Column:
    """Script rule: cut the path at the first '/', split the head on '.', take item four.

    Null when the item is absent or the path is null, so ``com.example.note/x.like`` has
    no kind under this rule.
    """
    head = F.split_part(path, F.lit("/"), F.lit(1))
    return F.get(F.split(head, r"[.]"), 3)


def collection(path: Column) -> Column:
    """The collection part of a path: everything before the first '/', or the whole path."""
    return F.split_part(path, F.lit("/"), F.lit(1))
