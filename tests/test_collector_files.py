"""Staging from NDJSON files: one file or a folder, any line ends, equal lines, rejected lines."""

from socialpulse.plans import jobs

LIKE = '{"timestamp": "2025-03-03T00:00:01", "path": "app.example.feed.like/a", "repo": "u1"}'
POST = '{"timestamp": "2025-03-03T00:00:02", "path": "app.example.feed.post/b", "repo": "u2", "record": {"text": "A\\u2028B"}}'


def test_files_and_folders(spark, tmp_path):
    inner = tmp_path / "day" / "collector"
    inner.mkdir(parents=True)
    (inner / "1.ndjson").write_bytes(f"{LIKE}\r\n{LIKE}\r\n\r\n{POST}".encode())
    (inner / "2.ndjson").write_bytes(f"{POST}\n{{torn\n".encode())
    staged = jobs.stage_collector_files(spark, str(tmp_path))
    assert sorted((r.event_name, r.user_id) for r in staged.collect()) == [("like", "u1")] * 2 + [("post", "u2")] * 2
    (rejected,) = spark.table("quarantine").collect()
    assert (rejected.line, rejected.reason) == ("{torn", "not_json") and rejected.file_name.endswith("2.ndjson")
    assert jobs.stage_collector_files(spark, str(inner / "1.ndjson")).count() == 3
