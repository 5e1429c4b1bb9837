"""Jobs without a SQL statement: union keys, inferred schema and the return model."""

import os
import tempfile

from pyspark.sql import functions as F

from socialpulse.operators import commits, prediction, staging, unions
from socialpulse.plans import sql_metrics
from socialpulse.sources import tables
from tests.conftest import data_root


def _root():
    return os.path.join(data_root(), "sf0.01")


def test_union_event_key_law(spark):
    lines = tables.event_lines(spark, _root())
    events = commits.commits_to_events(tables.repo_commits(spark, _root()))
    rows = unions.union_event_logs(lines, events).select("user_id", "path", "cid", "event_key").collect()
    by_key, by_tuple = {}, {}
    for r in rows:
        assert r.event_key is not None
        by_key.setdefault(r.event_key, set()).add((r.user_id, r.path, r.cid))
        by_tuple.setdefault((r.user_id, r.path, r.cid), set()).add(r.event_key)
    assert all(len(v) == 1 for v in by_key.values())
    assert all(len(v) == 1 for v in by_tuple.values())


def test_inferred_schema_has_nested_record(spark):
    lines = tables.event_lines(spark, os.path.join(data_root(), "sf0.001"))
    inferred = sql_metrics.infer_event_schema(lines, tempfile.mkdtemp(prefix="infer-"))
    record = inferred.schema["record"].dataType
    assert {"text", "subject", "langs"} <= set(record.fieldNames())
    assert inferred.count() == lines.select("file_name", "line_no").distinct().count()


def test_return_model_beats_majority_on_held_out_accounts(spark):
    root = os.path.join(data_root(), "sf0.1")
    staged = staging.stage_events(tables.event_lines(spark, root), columns=("timestamp", "event_name", "user_id"))
    features = prediction.first_week_features(staged, tables.accounts(spark, root), "2025-03-03", "2025-03-10")
    held_out = F.abs(F.hash("user_id")) % 4 == 0
    model = prediction.return_model(features.where(~held_out))
    test = model.transform(features.where(held_out)).select("label", "prediction").collect()
    accuracy = sum(r.label == r.prediction for r in test) / len(test)
    majority = max(sum(r.label for r in test), sum(1 - r.label for r in test)) / len(test)
    assert accuracy >= majority
    scored = prediction.predict_long_term_return(staged, tables.accounts(spark, root)).collect()
    assert scored and all(0.0 <= r.return_probability <= 1.0 for r in scored)


def test_command_line_runs_a_job(spark):
    from socialpulse import cli

    assert {"likes_per_minute", "refresh_metrics", "fast_likers"} <= set(cli.available_jobs())
    out = os.path.join(tempfile.mkdtemp(prefix="cli-"), "lpm")
    assert cli.main(["likes_per_minute", os.path.join(data_root(), "sf0.001"), "--output", out]) == 0
    assert spark.read.parquet(out).count() > 0


def test_command_line_publishes_to_the_same_place_and_keeps_files_current(spark, tmp_path):
    from socialpulse import cli
    from socialpulse.session import OUTPUT_SETTING

    log = os.path.join(data_root(), "sf0.001")
    try:
        for _ in range(2):
            assert cli.main(["refresh_metrics", log, "--publish-to", str(tmp_path / "published")]) == 0
    finally:
        spark.conf.unset(OUTPUT_SETTING)
    assert {p.name for p in (tmp_path / "published/refresh_metrics/csv").iterdir()} == {"likes-per-minute.csv", "fast-likers.csv", "top-ten-word.csv", "daus.csv"}
    (tmp_path / "landing").mkdir()
    assert cli.main(["keep_metrics_current", str(tmp_path / "landing"), "--output", str(tmp_path / "metrics"), "--once"]) == 0
    assert (tmp_path / "metrics/daus.csv").read_text() == "ts_date,daus\n"
