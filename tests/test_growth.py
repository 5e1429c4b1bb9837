"""What jobs move between tasks and the driver stays small on large logs."""

import datetime as dt

from tests.helpers import event, lines_df

from socialpulse.operators import communities, graph
from socialpulse.sources.scratch import ScratchTables
from socialpulse.streaming import landing
from socialpulse.streaming.tables import upsert


def test_page_rank_rounds_work_on_numbers(spark, monkeypatch):
    saved = []

    class Watched(ScratchTables):
        def save(self, df, name, *partitions):
            saved.append((name, dict(df.dtypes)))
            return super().save(df, name, *partitions)

    monkeypatch.setattr(graph, "ScratchTables", Watched)
    ranks = {r.user_id: r["rank"] for r in graph.page_rank(spark.createDataFrame([("a", "b"), ("b", "a")], "src string, dst string")).collect()}
    assert {u: round(r, 9) for u, r in ranks.items()} == {"a": 0.5, "b": 0.5}
    assert {types["node"] for name, types in saved if name == "ranks"} == {"bigint"}


def test_community_rounds_broadcast_no_accounts(spark):
    links = spark.createDataFrame([("a", "b", 1), ("b", "a", 1)], "src string, dst string, weight long")
    nodes = spark.createDataFrame([("a", 1, 0, "a"), ("b", 1, 0, "b")], "node string, degree long, inner long, label string")
    moves = communities._weigh_moves(links, nodes, 2, 0)
    assert "Broadcast" not in moves._jdf.queryExecution().executedPlan().toString()


def test_landed_lines_are_kept_before_they_are_looked_up(spark, tmp_path, monkeypatch):
    kept = []

    class Watched(landing.SeenRows):
        def new(self, rows, batch_id):
            kept.append(rows.is_cached)
            return super().new(rows, batch_id)

    monkeypatch.setattr(landing, "SeenRows", Watched)
    lines = lines_df(spark, [event("2025-03-03T10:10:00", "a.b.feed.like/1"), "torn"], landed_at=dt.datetime(2025, 3, 3, 12))
    lines.coalesce(1).write.parquet(str(tmp_path / "in"))
    staged, rejected, ledger = landing.stage_landed_files(spark, str(tmp_path / "in"), str(tmp_path / "out"))
    assert (staged.count(), rejected.count(), ledger.first().lines) == (1, 1, 2)
    assert kept == [True]


def test_lines_that_landed_before_are_looked_up_once(spark, tmp_path, monkeypatch):
    spark.catalog.clearCache()
    kept, count = [], landing._count_lines
    monkeypatch.setattr(landing, "_count_lines", lambda lines: kept.append(lines.is_cached) or count(lines))
    lines = lines_df(spark, [event("2025-03-03T10:10:00", "a.b.feed.like/1"), "torn", event("2025-03-03T10:11:00", None, repo=None)])
    for part in (lines.where("line_no < 3"), lines.unionByName(lines), lines):
        part.coalesce(1).write.mode("append").parquet(str(tmp_path / "in"))
        staged, rejected, ledger = landing.stage_landed_files(spark, str(tmp_path / "in"), str(tmp_path / "out"))
    assert (staged.count(), rejected.count(), [tuple(r)[1:4] for r in ledger.collect()]) == (2, 1, [(3, 2, 1)])
    assert kept == [True] * 3
    assert not list(spark.sparkContext._jsc.sc().getRDDStorageInfo())


def test_small_batches_of_landed_lines_are_written_as_one_file(spark, tmp_path):
    events = [event(f"2025-03-03T10:10:{i:02d}", f"a.b.feed.like/{i}") for i in range(60)]
    lines_df(spark, events, landed_at=dt.datetime(2025, 3, 3, 12)).coalesce(1).write.parquet(str(tmp_path / "in"))
    configured = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "40")
    try:
        staged, _, _ = landing.stage_landed_files(spark, str(tmp_path / "in"), str(tmp_path / "out"))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", configured)
    assert staged.count() == 60
    assert len(list((tmp_path / "out/staged/batch=0").glob("part-*.parquet"))) == 1


def test_published_counts_are_replaced_without_broadcasts(spark):
    current = spark.createDataFrame([(1, 5), (None, 6), (2, 7)], "minute int, n int")
    merged = upsert(["minute"])(current, spark.createDataFrame([(1, 8), (None, 9)], "minute int, n int"))
    assert "Broadcast" not in merged._jdf.queryExecution().executedPlan().toString()
    assert {(r.minute, r.n) for r in merged.collect()} == {(1, 8), (None, 9), (2, 7)}
