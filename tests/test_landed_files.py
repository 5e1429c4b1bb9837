"""Streams that count every line however late it lands, and alerts that are sent once."""

import csv
import datetime as dt
import json
import random

import pytest
from pyspark.sql import functions as F
from tests.helpers import burst, event, lines_df

from socialpulse.operators import bursts, staging
from socialpulse.plans.publish import publish_requested_metrics
from socialpulse.schemas import EVENT_LINES_SCHEMA
from socialpulse.streaming import alerts, jobs, landing, logs, metrics

LIKE, POST = "a.b.feed.like", "a.b.feed.post"


def land(lines, folder):
    lines.coalesce(1).write.mode("append").parquet(str(folder))


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_every_line_is_staged_or_quarantined_once_however_late(spark, tmp_path):
    day = dt.datetime(2025, 3, 10, 12)
    files = {
        name: lines_df(spark, [event(f"2025-03-{d:02}T10:00:0{i}", f"{LIKE}/{name}{i}") for i in range(3)] + ["torn {"], name, day + dt.timedelta(hours=h))
        for name, d, h in (("new", 10, 0), ("older", 9, -1), ("ancient", 1, -200))
    }
    out = str(tmp_path / "out")
    (tmp_path / "in").mkdir()
    assert [t.count() for t in landing.stage_landed_files(spark, str(tmp_path / "in"), out)] == [0, 0, 0]
    for name in ("new", "older"):
        land(files[name], tmp_path / "in")
        landing.stage_landed_files(spark, str(tmp_path / "in"), out)
    land(files["ancient"].where("line_no < 3"), tmp_path / "in")
    land(files["new"], tmp_path / "in")
    land(files["ancient"], tmp_path / "in")
    staged, rejected, ledger = landing.stage_landed_files(spark, str(tmp_path / "in"), out, max_files_per_trigger=1)
    everything = files["new"].unionByName(files["older"]).unionByName(files["ancient"])
    assert rows(staged) == rows(staging.stage_events(everything)) and rows(rejected) == rows(staging.quarantine_lines(everything))
    got = {r.file_name: r for r in ledger.collect()}
    assert {n: (r.lines, r.staged_lines, r.quarantined_lines) for n, r in got.items()} == {n: (4, 3, 1) for n in files}
    assert got["older"].max_delay_seconds == 25 * 3600 and got["ancient"].first_event == dt.datetime(2025, 3, 1, 10)


def test_a_file_without_valid_lines_and_a_top_word_that_landed_late(spark, tmp_path):
    record = {"text": "engineering tea"}
    land(lines_df(spark, ["", "{}"], "bad"), tmp_path / "in")
    ledger = landing.stage_landed_files(spark, str(tmp_path / "in"), str(tmp_path / "out"))[2]
    assert [tuple(r) for r in ledger.collect()] == [("bad", 2, 0, 2, None, None, None)]
    jobs.stream_top_words(spark, str(tmp_path / "in"), str(tmp_path / "words"))
    land(lines_df(spark, [event("2025-03-10T10:00:00", f"{POST}/1", record=record)], "late", dt.datetime(2020, 1, 1)), tmp_path / "in")
    got = jobs.stream_top_words(spark, str(tmp_path / "in"), str(tmp_path / "words"))
    assert got.count() == 2


def test_commits_delivered_again_much_later(spark, tmp_path):
    from socialpulse.schemas import REPO_COMMITS_SCHEMA

    (tmp_path / "in").mkdir()
    assert jobs.stream_commits_to_events(spark, str(tmp_path / "in"), str(tmp_path / "out")).count() == 0

    def commit(seq, hour):
        return (seq, "commit", dt.datetime(2025, 3, 10, hour), "u", [("create", f"{LIKE}/{seq}", "c")], [("c", None, None, "at://x", None)])

    for batch in ([commit(7, 20)], [commit(5, 3), commit(7, 20)], [commit(5, 3)]):
        land(spark.createDataFrame(batch, REPO_COMMITS_SCHEMA), tmp_path / "in")
        got = jobs.stream_commits_to_events(spark, str(tmp_path / "in"), str(tmp_path / "out"))
    assert sorted(r.seq for r in got.collect()) == [5, 7]


def test_log_of_batches_merges_parts_and_replays(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(logs, "MERGED_PARTS", 2)
    schema, total = "k string, n long", lambda df: df.groupBy("k").agg(F.sum("n").alias("n"))
    log = logs.BatchLog(str(tmp_path), schema, total)
    for i in range(7):
        if i == 5:  # after a restart the last batch comes again
            log = logs.BatchLog(str(tmp_path), schema, total)
            log.add(spark.createDataFrame([("a", 1), ("b", 4)], schema), 4)
        log.add(spark.createDataFrame([("a", 1), ("b", i)], schema), i)
        assert rows(log.read(spark)) == [("a", i + 1), ("b", i * (i + 1) // 2)]
        assert rows(log.read(spark, before=i)) == ([("a", i), ("b", i * (i - 1) // 2)] if i else [])
    assert (tmp_path / "batches=0-3").exists() and not (tmp_path / "batches=4-4").exists()


def read_files(folder):
    return {p.name: list(csv.reader(p.open(encoding="utf-8"))) for p in folder.glob("*.csv")}


def test_metric_files_stay_current_with_late_lines_and_restarts(spark, tmp_path):
    """All texts and accounts are made up."""
    rng = random.Random(1)
    texts = ["Engineering is fun, fun", 'the "engineering" tea', "tea", None]
    first = burst("bot", 45, "2025-03-10T23:59:30", "2025-03-10T23:59:50") + [event(f"2025-03-10T10:0{i}:00", f"{POST}/{i}", record={"text": t}) for i, t in enumerate(texts)]
    second = burst("bot", 6, "2025-03-11T00:00:10", "2025-03-11T00:00:20") + burst("slow", 30, "2025-03-12T10:00:00", "2025-03-12T10:00:10") + ["torn {", ""]
    third = burst("slow", 25, "2025-03-12T10:00:30", "2025-03-12T10:00:40") + [event("1999-01-01T00:00:00", f"{LIKE}/x", repo=None), event("1999-01-01T00:00:00", f"{POST}/x", repo=None)]
    third += third[-1:]
    folder, out = tmp_path / "in", tmp_path / "metrics"
    folder.mkdir()
    metrics.keep_metrics_current(spark, str(folder), str(out), every=None)
    headers = {"likes-per-minutes.csv": "time,likes", "fast-likers.csv": "user_id,likes", "top-10-word.csv": "word,word_count", "daus.csv": "ts_date,daus"}
    assert read_files(out) == {name: [header.split(",")] for name, header in headers.items()}
    landed = []
    for i, events in enumerate((first, second, third)):
        rng.shuffle(events)
        landed += events
        text = "".join((e if isinstance(e, str) else json.dumps(e)) + "\n" for e in events)
        (folder / f"{i}.ndjson").write_text(text, encoding="utf-8")
        metrics.keep_metrics_current(spark, str(folder), str(out), every=None)
        publish_requested_metrics(lines_df(spark, landed), str(tmp_path / f"batch{i}"))
        assert read_files(out) == read_files(tmp_path / f"batch{i}/requested")
    assert read_files(out)["fast-likers.csv"][1:] == [["slow", "55"], ["bot", "51"]]


def test_burst_on_a_day_with_likes_around_both_midnights(spark, tmp_path):
    day = "2025-03-10T"
    second = burst("bot", 25, f"{day}10:00:20", f"{day}10:00:30") + [event(f"{day}{clock}", f"{LIKE}/{clock}") for clock in ("00:00:10", "23:59:50")]
    tables = metrics.MetricTables(str(tmp_path))
    for i, events in enumerate((burst("bot", 30, f"{day}10:00:00", f"{day}10:00:10"), second)):
        tables.add(lines_df(spark, events, f"{i}"), i)
    assert rows(tables.peaks.read(spark)) == [("bot", 55)]


def test_metrics_share_one_parse_and_reread_only_earlier_likes(spark, tmp_path, monkeypatch):
    spark.catalog.clearCache()
    parsed, read_back = [], []
    together = metrics.run_concurrently

    def watched(tasks):
        if "peaks" in tasks:
            parsed.append(sum(kept.numCachedPartitions() for kept in spark.sparkContext._jsc.sc().getRDDStorageInfo()))
        return together(tasks)

    monkeypatch.setattr(metrics, "run_concurrently", watched)
    tables = metrics.MetricTables(str(tmp_path))
    read = tables.likes.read
    monkeypatch.setattr(tables.likes, "read", lambda session, before=None: read_back.append(read(session, before).count()) or read(session, before))
    halves = burst("bot", 30, "2025-03-10T10:00:00", "2025-03-10T10:00:10"), burst("bot", 25, "2025-03-10T10:00:20", "2025-03-10T10:00:30")
    odd = [event("0000-01-01T00:00:00", None, repo=None), event("2025-03-12T10:00:00", f"{LIKE}/nobody", repo=None), "torn {"]
    for i, events in enumerate((*halves, halves[1], odd, ["torn {"])):
        tables.add(lines_df(spark, events, f"{i}"), min(i, 1) if i < 3 else i - 1)  # the second batch comes again
    assert parsed and all(parsed) and read_back == [0, 30, 30, 55, 55]
    assert rows(tables.peaks.read(spark)) == [("bot", 55)]
    assert rows(tables.daus.read(spark)) == [(dt.date(2025, 3, 10), 1), (dt.date(2025, 3, 12), 0)]


@pytest.mark.parametrize("per_batch", [1, 3])
def test_each_episode_is_alerted_once_when_it_closes(spark, tmp_path, per_batch):
    start = dt.datetime(2025, 3, 10, 10)

    def likes(user, begin, count, gap):
        return [(begin + i * gap, user) for i in range(count)]

    # One account never rests for eleven minutes, another has two bursts, and one is still busy at the end.
    told = likes("a", 0, 700, 0.95) + likes("b", 100, 60, 0.5) + likes("b", 400, 60, 0.5) + likes("c", 960, 55, 0.5) + [(t, "d") for t in range(0, 1000, 20)]
    files = [[] for _ in range(10)]
    for second, user in sorted(told):
        files[int(second // 100)].append(event((start + dt.timedelta(seconds=second)).isoformat(), f"{LIKE}/{user}{second}", repo=user))
    every, seen = spark.createDataFrame([], EVENT_LINES_SCHEMA), []
    for i, events in enumerate(files):
        lines = lines_df(spark, events, f"{i}", start + dt.timedelta(seconds=100 * i + 100))
        every = every.unionByName(lines)
        land(lines, tmp_path / "in")
        if i % per_batch == 0 or i == 9:
            seen.append(alerts.stream_episode_alerts(spark, str(tmp_path / "in"), str(tmp_path / "out")).count())
    got = rows(alerts.stream_episode_alerts(spark, str(tmp_path / "in"), str(tmp_path / "out")))
    wanted = rows(bursts.fast_liker_episodes(staging.stage_events(every)))
    assert got == [w for w in wanted if w[0] != "c"] and len(got) == 3 and len(wanted) == 4
    assert seen == sorted(seen) and 0 < seen[len(seen) - 2] and seen[0] == 0
