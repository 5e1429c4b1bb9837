"""Builders for small hand-made event logs."""

from __future__ import annotations

import datetime as dt
import json

from socialpulse.schemas import EVENT_LINES_SCHEMA

LANDED = dt.datetime(2025, 3, 31, 0, 0, 0)


def event(ts, path, repo="u1", record=None, action="create", cid="c"):
    return {"timestamp": ts, "action": action, "path": path, "cid": cid, "record": record, "repo": repo}


def lines_df(spark, events, file_name="landing/f.ndjson", landed_at=LANDED):
    """Event-line rows from dicts (serialised as JSON) or raw strings."""
    rows = []
    for i, e in enumerate(events, start=1):
        text = e if isinstance(e, str) else json.dumps(e, ensure_ascii=True)
        rows.append((file_name, i, landed_at, text))
    return spark.createDataFrame(rows, EVENT_LINES_SCHEMA)


def burst(user, count, first, rest, path="app.x.feed.like"):
    """``count`` likes by ``user``: one at ``first``, the others at ``rest``."""
    out = [event(first, f"{path}/{user}-0", repo=user)]
    out += [event(rest, f"{path}/{user}-{i}", repo=user) for i in range(1, count)]
    return out
