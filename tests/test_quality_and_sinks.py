"""Key checks, freshness, CSV layout and binary masking."""

import os
import tempfile

from pyspark.sql import functions as F

from socialpulse.operators import commits, quality
from socialpulse.sources.sinks import write_csv_file


def test_key_checks(spark):
    df = spark.createDataFrame([("a",), ("a",), ("b",), (None,), (None,)], "k string")
    assert [tuple(r) for r in quality.check_unique(df, "k").collect()] == [("a", 2)]
    assert quality.check_not_null(df, "k").count() == 2
    report = {(r.check): (r.failing_rows, r.passed) for r in quality.key_check_report({"m": (df, "k")}).collect()}
    assert report == {"unique": (1, False), "not_null": (2, False)}


def test_freshness_thresholds(spark):
    newest = "2025-03-30 00:00:00"
    df = spark.createDataFrame([(newest,)], "t string").select(F.col("t").cast("timestamp_ntz").alias("timestamp"))
    cases = {"2025-03-30 12:00:00": "pass", "2025-03-30 12:00:01": "warn", "2025-03-31 00:00:00": "warn", "2025-03-31 00:00:01": "error"}
    for as_of, status in cases.items():
        assert quality.source_freshness(df, as_of=as_of).first().status == status
    assert quality.source_freshness(df.limit(0)).first().status == "error"


def test_csv_layout(spark):
    folder = tempfile.mkdtemp(prefix="csv-test-")
    df = spark.createDataFrame([('"q', 1), ("", 2), (None, 3), (" padded ", 4)], "word string, n int")
    path = write_csv_file(df, os.path.join(folder, "out.csv"), order_by=[F.asc("n")])
    with open(path, encoding="utf-8") as fh:
        assert fh.read() == 'word,n\n"""q",1\n"",2\n,3\n padded ,4\n'
    empty = write_csv_file(df.limit(0), os.path.join(folder, "empty.csv"))
    with open(empty, encoding="utf-8") as fh:
        assert fh.read().strip() == "word,n"


def test_binary_masking(spark):
    schema = "s struct<b binary, x int>, a array<binary>, m map<string, binary>, n binary"
    df = spark.createDataFrame([({"b": b"\x00", "x": 1}, [b"\x01"], {"k": b"\x02"}, None)], schema)
    row = commits.mask_binary(df).first()
    assert row.s.b == "<binary>" and row.s.x == 1
    assert row.a == ["<binary>"] and row.m == {"k": "<binary>"} and row.n is None


def test_commit_filters(spark):
    from socialpulse.schemas import REPO_COMMITS_SCHEMA
    import datetime as dt

    t = dt.datetime(2025, 3, 10)
    block = ("c1", "hello", ["en"], None, b"\x00")
    ops = [("create", "app.x.feed.post/1", "c1"), ("create", "app.x.feed.like/2", "c9"),
           ("update", "app.x.feed.post/1", "c1"), ("delete", "app.x.feed.post/3", None)]
    rows = [
        (1, "identity", t, "u", None, None),
        (2, "commit", t, "u", ops, []),
        (3, "commit", t, "u", ops, None),
        (4, "commit", t, "u", ops, [block]),
        (4, "commit", t, "u", ops, [block]),
    ]
    events = commits.commits_to_events(spark.createDataFrame(rows, REPO_COMMITS_SCHEMA)).orderBy("op_index").collect()
    assert [(e.seq, e.op_index, e.record_found, e.record_thumb) for e in events] == [(4, 0, True, "<binary>"), (4, 1, False, None)]


def test_handle_conflicts_ignore_case_and_surrounding_space(spark):
    rows = [("d1", "Alice.example"), ("d2", " alice.EXAMPLE\t"), ("d3", "handle.invalid"), ("d4", "HANDLE.INVALID "),
            ("d5", None), ("d6", None), ("d7", "bob.example")]
    df = spark.createDataFrame(rows, "did string, handle string")
    assert [tuple(r) for r in quality.account_handle_conflicts(df).collect()] == [("alice.example", 2)]


def test_keyword_share_counts_posts_without_text(spark):
    from socialpulse.operators import words
    from tests.helpers import event, lines_df

    raw = [
        event("2025-03-10T10:00:00", "app.x.feed.post/1", record={"text": "Re-Engineering, again"}),
        event("2025-03-10T10:01:00", "app.x.feed.post/2", record={"text": "bioengineering"}),
        event("2025-03-10T10:02:00", "app.x.feed.post/3", record={"langs": ["en"]}),
        event("2025-03-10T10:03:00", "app.x.feed.post/4", record=None),
    ]
    row = words.keyword_posts_per_day(lines_df(spark, raw)).first()
    assert (row.posts, row.keyword_posts, row.share) == (4, 1, 0.25)


def test_ndjson_round_trip_with_declared_and_inferred_schemas(spark):
    from socialpulse.schemas import RAW_EVENT_SCHEMA
    from socialpulse.sources.json_files import read_events, read_typed_scan
    from socialpulse.sources.sinks import write_ndjson

    rows = [("2025-03-10T10:00:00.5", "create", "app.x.feed.like/1", None, '{"subject": {"uri": "at://a/b/c"}}', "u1"),
            ("2025-03-10T10:00:01", "create", "app.x.feed.post/2", "c2", None, "u2")]
    df = spark.createDataFrame(rows, "timestamp string, action string, path string, cid string, record string, repo string")
    folder = os.path.join(tempfile.mkdtemp(prefix="ndjson-"), "events")
    write_ndjson(df.withColumn("record", F.from_json("record", "subject struct<uri string>")), folder)
    typed = read_typed_scan(spark, folder).orderBy("path").collect()
    assert [r.path for r in typed] == ["app.x.feed.like/1", "app.x.feed.post/2"]
    assert typed[0].timestamp.microsecond == 500000
    declared = read_events(spark, folder, RAW_EVENT_SCHEMA).orderBy("path").collect()
    assert declared[0].record == '{"subject":{"uri":"at://a/b/c"}}' and declared[1].record is None
    assert declared[1].cid == "c2" and declared[0].cid is None
    inferred = read_events(spark, folder)
    assert "subject" in inferred.schema["record"].dataType.fieldNames()
