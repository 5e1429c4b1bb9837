"""Alerts about bursts of likes, each sent once, as soon as its episode is over.

Between micro-batches only likes are kept that a later like could still join to a burst:
those of the last three minutes before the newest event and those of episodes that are
still open.  Episodes come from the batch operator, whose windows are split by user and
time, so one very active account does not end up in one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from socialpulse.operators.bursts import DEFAULT_LIKES, DEFAULT_SECONDS, fast_liker_episodes
from socialpulse.operators.staging import stage_events
from socialpulse.schemas import EVENT_LINES_SCHEMA
from socialpulse.session import fix_settings
from socialpulse.sources.scratch import ScratchTables
from socialpulse.streaming.landing import landing_stream
from socialpulse.streaming.logs import read_if_written
from socialpulse.streaming.tables import VersionedTable

#: Likes this much older than the newest event of earlier batches are ignored.
LATENESS = dt.timedelta(seconds=120)
EPISODES_SCHEMA = "user_id string, episode_start timestamp_ntz, episode_end timestamp_ntz, likes long"


def stream_episode_alerts(
    spark: SparkSession, landing_folder: str, out: str, n: int = DEFAULT_LIKES, seconds: int = DEFAULT_SECONDS, max_files_per_trigger=None
) -> DataFrame:
    """Append each closed episode of ``n`` likes within ``seconds`` to ``<out>/alerts``; returns all alerts.

    An episode is closed when the newest event is more than the allowed lateness and
    ``seconds`` past its end, for then no like that still counts can prolong it.
    """
    fix_settings(spark)
    likes, clock = VersionedTable(f"{out}/likes"), VersionedTable(f"{out}/newest")
    scratch = ScratchTables(spark, "episode-alerts")

    def write(batch: DataFrame, batch_id: int) -> None:
        staged = scratch.save(stage_events(batch, columns=("timestamp", "event_name", "user_id"), deduplicate=False), "staged")
        earlier = clock.read(spark, before=batch_id)
        before = earlier.first()["newest"] if earlier else None
        newest = max((t for t in (before, staged.agg(F.max("timestamp")).first()[0]) if t is not None), default=None)
        fresh = staged.where("event_name = 'like' AND user_id IS NOT NULL")
        if before is not None:
            fresh = fresh.where(F.col("timestamp") >= F.lit(before - LATENESS))
        kept = likes.read(spark, before=batch_id)
        recent = scratch.save((fresh if kept is None else kept.unionByName(fresh)).distinct(), "recent")
        episodes = scratch.save(fast_liker_episodes(recent, n, seconds), "episodes")
        horizon = F.lit(None if newest is None else newest - LATENESS - dt.timedelta(seconds=seconds)).cast("timestamp_ntz")
        episodes.where(F.col("episode_end") < horizon).write.mode("overwrite").parquet(f"{out}/alerts/batch={batch_id}")
        open_from = episodes.where(F.col("episode_end") >= horizon).groupBy("user_id").agg(F.min("episode_start").alias("open_from"))
        waiting = recent.join(open_from, "user_id", "left").where(F.col("timestamp") >= F.least(horizon, F.coalesce("open_from", horizon)))
        likes.apply(waiting.select(*recent.columns), batch_id, lambda current, batch: batch)
        clock.apply(spark.createDataFrame([(newest,)], "newest timestamp_ntz"), batch_id, lambda current, batch: batch)

    landed = landing_stream(spark, landing_folder, EVENT_LINES_SCHEMA, max_files_per_trigger)
    query = landed.writeStream.foreachBatch(write).option("checkpointLocation", f"{out}/_checkpoint").trigger(availableNow=True)
    query.start().awaitTermination()
    return read_if_written(spark, f"{out}/alerts", EPISODES_SCHEMA)
