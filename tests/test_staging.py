"""Staging rules on hand-built lines, including malformed ones."""

from pyspark.sql import functions as F

from socialpulse.operators import staging
from socialpulse.functions.kinds import event_kind, typed_kind
from tests.helpers import event, lines_df


def test_event_kind_rules(spark):
    paths = ["app.example.feed.like/3k", "com.example.feed.like/1", "a.b.c.d.e/1", "com.example.note/1", "com.example.note/x.like", None]
    df = spark.createDataFrame([(p,) for p in paths], "path string")
    got = [tuple(r) for r in df.select(event_kind(F.col("path")), typed_kind(F.col("path"))).collect()]
    assert got == [("like", "like"), ("like", "like"), ("d", "d"), ("", None), ("like", None), (None, None)]


def test_staging_text_modes_and_rejections(spark):
    raw = [
        event("2025-03-10T17:54:00", "app.x.feed.post/1", record={"text": 'Data "Eng", and\n\ttools.', "langs": ["en"]}),
        event("2025-03-10T17:54:00.5", "app.x.feed.like/2", record={"text": None}),
        event("2025-03-10T17:54:01", "app.x.feed.post/3", record={"text": 5}),
        event("2025-02-30T00:00:00", "app.x.feed.post/4"),
        event("2025-03-10T00:00:00.1234567", "app.x.feed.post/5"),
        event("2025-03-10", "app.x.feed.post/6"),
        event(None, "app.x.feed.post/7"),
        '{"timestamp": "2025-03-10T17:54:00", "action": ',
        "",
        "[1, 2]",
    ]
    lines = lines_df(spark, raw)
    # Repeated copies of a line are one line.
    lines = lines.unionByName(lines)
    staged = {r.line_no: r for r in staging.stage_events(lines).collect()}
    assert sorted(staged) == [1, 2, 3]
    assert staged[1].record_text == '"data "eng" and\\n\\ttools"'.replace('"eng"', '\\"eng\\"')
    assert staged[2].record_text is None and staged[3].record_text is None
    plain = {r.line_no: r.record_text for r in staging.stage_events(lines, text_mode="plain").collect()}
    assert plain[1] == 'data "eng" and\n\ttools'
    reasons = {r.line_no: r.reason for r in staging.quarantine_lines(lines).collect()}
    assert reasons == {4: "bad_timestamp", 5: "bad_timestamp", 6: "bad_timestamp", 7: "bad_timestamp",
                       8: "not_json", 9: "not_json", 10: "not_json"}


def test_unicode_case_mapping(spark):
    raw = [event("2025-03-10T00:00:00", "app.x.feed.post/1", record={"text": "ΟΔΟΣ İstanbul"})]
    text = staging.stage_events(lines_df(spark, raw), text_mode="plain").first().record_text
    assert text == "οδος i̇stanbul"


def test_one_pass_staging_splits_like_the_separate_jobs(spark):
    raw = [
        event("2025-03-10T17:54:00", "app.x.feed.post/1", record={"text": "Hello, World."}),
        event("bad", "app.x.feed.post/2"),
        "{torn",
        event("2025-03-10T17:55:00", "app.x.feed.like/3"),
    ]
    lines = lines_df(spark, raw)
    lines = lines.unionByName(lines)
    staged, rejected = staging.split_staging(staging.stage_and_quarantine(lines))
    assert sorted(map(tuple, staged.collect())) == sorted(map(tuple, staging.stage_events(lines).collect()))
    assert sorted(map(tuple, rejected.collect())) == sorted(map(tuple, staging.quarantine_lines(lines).collect()))
    assert rejected.count() == 2
