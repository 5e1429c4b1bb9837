"""Runnable jobs: each takes a session and the folder holding the input tables.

Every function reads ``event_lines``, ``repo_commits`` and/or ``accounts`` from
``root`` (``<root>/<table>.parquet``), pins the session clock to UTC, runs one job
and returns its result as a DataFrame.  Jobs that publish tables or files write them to
``<output folder>/<job>`` when the session names an output folder (see
:func:`socialpulse.session.output_path`), else to a fresh folder per run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from socialpulse.operators import (
    activity,
    approx,
    bursts,
    commits,
    communities,
    graph,
    likes,
    posts,
    prediction,
    quality,
    sessions,
    staging,
    threads,
    unions,
    words,
)
from socialpulse.plans import erasure, incremental, publish, sql_metrics
from socialpulse.session import input_bytes, output_path, size_shuffles, fix_settings
from socialpulse.sources import tables
from socialpulse.sources.event_log import valid_lines
from socialpulse.sources.json_files import collector_lines
from socialpulse.sources.sinks import preview, save_table, write_csv_file, write_ndjson

TIME_KIND_USER = ("timestamp", "event_name", "user_id")


def _prepare(spark: SparkSession, root: str, *names: str) -> None:
    """Pin the clock to UTC and size shuffles for the tables a job reads."""
    fix_settings(spark)
    size_shuffles(spark, sum(input_bytes(spark, f"{root.rstrip('/')}/{n}.parquet") for n in names))


def _lines(spark: SparkSession, root: str) -> DataFrame:
    _prepare(spark, root, "event_lines")
    return tables.event_lines(spark, root)


def _staged(spark: SparkSession, root: str, columns=TIME_KIND_USER, deduplicate: bool = True) -> DataFrame:
    """Staged rows; ``deduplicate=False`` keeps copies of a line for jobs they cannot affect."""
    return staging.stage_events(_lines(spark, root), columns=columns, deduplicate=deduplicate)


def _staged_copies_ok(spark: SparkSession, root: str, columns=TIME_KIND_USER) -> DataFrame:
    """Staged rows with copies kept, for distinct counts, minima/maxima and burst jobs.

    Copies of a line are identical rows: a distinct count or an extreme value does not
    change, and the burst jobs collapse copies on their own (user, bucket) partitioning,
    so these jobs skip the log-wide de-duplication shuffle.
    """
    return _staged(spark, root, columns, deduplicate=False)


def _publish(df: DataFrame, name: str, csv_name: str | None = None, order_by=()) -> DataFrame:
    """Replace table ``name`` with ``df`` and optionally export it as one CSV file."""
    out = output_path(df.sparkSession, name)
    table = save_table(df, name, f"{out}/table")
    if csv_name:
        write_csv_file(table, f"{out}/{csv_name}", order_by=order_by)
    return table.orderBy(*order_by) if order_by else table


# Staging and its reports.


def stage_events(spark: SparkSession, root: str) -> DataFrame:
    """Stage the log once: staged rows registered as ``stg_events``, rejects as ``quarantine``.

    Lines are parsed and de-duplicated once and written as one table; the staged
    view and the quarantine table are both read from it.
    """
    out = output_path(spark, "stage_events")
    staging.stage_and_quarantine(_lines(spark, root)).write.mode("overwrite").parquet(f"{out}/lines")
    staged, rejected = staging.split_staging(spark.read.parquet(f"{out}/lines"))
    save_table(rejected, "quarantine", f"{out}/quarantine")
    return staging.register_staging(staged)


def stage_collector_files(spark: SparkSession, root: str) -> DataFrame:
    """Stage events straight from collector files: ``root`` is one NDJSON file or a folder of them.

    Rejected lines, empty ones aside, go to the ``quarantine`` table with their reason and
    file.  Equal lines are events of their own, since nothing tells them from copies.
    """
    fix_settings(spark)
    out = output_path(spark, "stage_collector_files")
    staging.stage_and_quarantine(collector_lines(spark, root), deduplicate=False).write.mode("overwrite").parquet(f"{out}/lines")
    staged, rejected = staging.split_staging(spark.read.parquet(f"{out}/lines"))
    save_table(rejected.where("line <> ''").drop("line_no"), "quarantine", f"{out}/quarantine")
    return staging.register_staging(staged.drop("file_name", "line_no"))


def stage_events_plain_text(spark: SparkSession, root: str) -> DataFrame:
    """Staged events with decoded text."""
    return staging.stage_events(_lines(spark, root), text_mode="plain")


def quarantine_bad_lines(spark: SparkSession, root: str) -> DataFrame:
    """Rejected lines with their reason, stored as the ``quarantine`` table."""
    return save_table(staging.quarantine_lines(_lines(spark, root)), "quarantine", output_path(spark, "quarantine"))


def infer_event_schema(spark: SparkSession, root: str) -> DataFrame:
    """The log read back as NDJSON with an inferred nested schema."""
    return sql_metrics.infer_event_schema(_lines(spark, root), output_path(spark, "inferred_events"))


def null_field_report(spark: SparkSession, root: str) -> DataFrame:
    return quality.null_field_report(staging.stage_events(_lines(spark, root)))


def record_field_inventory(spark: SparkSession, root: str) -> DataFrame:
    return quality.record_field_inventory(_lines(spark, root))


def duplicate_events(spark: SparkSession, root: str) -> DataFrame:
    return quality.duplicate_events(_lines(spark, root))


def event_kind_disagreements(spark: SparkSession, root: str) -> DataFrame:
    return quality.event_kind_disagreements(_lines(spark, root))


def source_freshness(spark: SparkSession, root: str) -> DataFrame:
    return quality.source_freshness(_staged_copies_ok(spark, root, ("timestamp",)))


def orphan_event_accounts(spark: SparkSession, root: str) -> DataFrame:
    return quality.orphan_event_accounts(_staged(spark, root), tables.accounts(spark, root))


def account_handle_conflicts(spark: SparkSession, root: str) -> DataFrame:
    fix_settings(spark)
    return quality.account_handle_conflicts(tables.accounts(spark, root))


def late_events_by_minute(spark: SparkSession, root: str) -> DataFrame:
    return quality.late_events_by_minute(_lines(spark, root))


# Likes series.


def likes_per_minute(spark: SparkSession, root: str) -> DataFrame:
    """Likes per minute, published as a table and ``likes-per-minute.csv``."""
    df = likes.likes_per_minute(_staged(spark, root, ("timestamp", "event_name")))
    return _publish(df, "likes_per_minute", "likes-per-minute.csv", [F.asc("ts_minute")])


def metric_preview(spark: SparkSession, root: str) -> DataFrame:
    """The first five minutes of the likes-per-minute table, for a quick look after a run."""
    df = likes.likes_per_minute(_staged(spark, root, ("timestamp", "event_name")))
    return preview(df, 5, [F.asc("ts_minute")])


def likes_per_minute_typed_scan(spark: SparkSession, root: str) -> DataFrame:
    """Script variant, exported as ``likes_per_minute_python.csv``."""
    df = likes.likes_per_minute_typed_scan(_lines(spark, root))
    out = output_path(spark, "likes_per_minute_python")
    df.write.mode("overwrite").parquet(f"{out}/table")
    stored = spark.read.parquet(f"{out}/table")
    write_csv_file(stored, f"{out}/likes_per_minute_python.csv", order_by=[F.asc("ts_min")])
    return stored.orderBy("ts_min")


def likes_per_hour_by_namespace(spark: SparkSession, root: str) -> DataFrame:
    return likes.likes_per_hour_by_namespace(_lines(spark, root))


def events_per_minute_by_kind(spark: SparkSession, root: str) -> DataFrame:
    return likes.events_per_minute_by_kind(_staged(spark, root, ("timestamp", "event_name")))


def likes_per_minute_deduplicated(spark: SparkSession, root: str) -> DataFrame:
    return likes.likes_per_minute_deduplicated(_lines(spark, root))


def likes_per_minute_gap_filled(spark: SparkSession, root: str) -> DataFrame:
    return likes.likes_per_minute_gap_filled(likes.likes_per_minute(_staged(spark, root, ("timestamp", "event_name"))))


def approx_like_rate_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return approx.approx_like_rate_quantiles(likes.likes_per_minute(_staged(spark, root, ("timestamp", "event_name"))))


# Bursts.


def fast_likers(spark: SparkSession, root: str) -> DataFrame:
    """Fast likers (clock-second rule), published as a table and ``fast-likers.csv``."""
    df = bursts.fast_likers(_staged_copies_ok(spark, root))
    return _publish(df, "fast_likers", "fast-likers.csv", [F.asc("user_id")])


def fast_likers_elapsed(spark: SparkSession, root: str) -> DataFrame:
    return bursts.fast_likers(_staged_copies_ok(spark, root), clock="elapsed")


def fast_liker_counts(spark: SparkSession, root: str) -> DataFrame:
    """Peak likes per fast liker, exported as ``fast-likers.csv`` (``user_id,likes``)."""
    df = bursts.fast_liker_counts(_staged_copies_ok(spark, root))
    out = output_path(spark, "fast_liker_counts")
    df.write.mode("overwrite").parquet(f"{out}/table")
    stored = spark.read.parquet(f"{out}/table")
    write_csv_file(stored, f"{out}/fast-likers.csv", order_by=[F.desc("likes"), F.asc("user_id")])
    return stored.orderBy(F.desc("likes"), F.asc("user_id"))


def fast_liker_episodes(spark: SparkSession, root: str) -> DataFrame:
    return bursts.fast_liker_episodes(_staged_copies_ok(spark, root))


def fast_liker_like_share(spark: SparkSession, root: str) -> DataFrame:
    staged = _staged(spark, root)
    return bursts.fast_liker_like_share(staged, bursts.fast_likers(staged))


def fast_likers_with_accounts(spark: SparkSession, root: str) -> DataFrame:
    return bursts.with_account_details(bursts.fast_likers(_staged_copies_ok(spark, root)), tables.accounts(spark, root))


# Words.


def top_ten_words(spark: SparkSession, root: str) -> DataFrame:
    """Raw-token top ten, published as ``top_ten_word`` and ``top-ten-word.csv``."""
    df = words.top_ten_words(_staged(spark, root, ("record_text",)))
    return _publish(df, "top_ten_word", "top-ten-word.csv", [F.desc("word_count"), F.asc("word")])


def top_meaningful_words(spark: SparkSession, root: str) -> DataFrame:
    """Real-word top ten, exported as ``top-10-word.csv``."""
    df = words.top_meaningful_words(_lines(spark, root))
    out = output_path(spark, "top_meaningful_words")
    df.write.mode("overwrite").parquet(f"{out}/table")
    stored = spark.read.parquet(f"{out}/table")
    write_csv_file(stored, f"{out}/top-10-word.csv", order_by=[F.desc("word_count"), F.asc("word")])
    return stored.orderBy(F.desc("word_count"), F.asc("word"))


def top_words_per_day(spark: SparkSession, root: str) -> DataFrame:
    return words.top_words_per_day(_lines(spark, root))


def top_words_by_language(spark: SparkSession, root: str) -> DataFrame:
    return words.top_words_by_language(_lines(spark, root))


def top_hashtags_per_day(spark: SparkSession, root: str) -> DataFrame:
    return words.top_hashtags_per_day(_lines(spark, root))


def keyword_posts_per_day(spark: SparkSession, root: str) -> DataFrame:
    return words.keyword_posts_per_day(_lines(spark, root))


def approx_top_words(spark: SparkSession, root: str) -> DataFrame:
    return words.approx_top_words(_staged(spark, root, ("record_text",)))


# Activity.


def daily_active_users(spark: SparkSession, root: str) -> DataFrame:
    """Daily active users, published as ``daus`` and ``daus.csv``."""
    df = activity.daily_active_users(_staged_copies_ok(spark, root))
    return _publish(df, "daus", "daus.csv", [F.asc("ts_date")])


def daily_metric_revisions(spark: SparkSession, root: str) -> DataFrame:
    rows = valid_lines(
        _lines(spark, root), "landed_at", "timestamp", "event_name", F.col("repo").alias("user_id"), fields=("timestamp", "path", "repo")
    )
    return activity.daily_metric_revisions(rows)


def approx_daily_active_users(spark: SparkSession, root: str) -> DataFrame:
    return activity.approx_daily_active_users(_staged_copies_ok(spark, root))


def dau_by_event_kind(spark: SparkSession, root: str) -> DataFrame:
    return activity.dau_by_event_kind(_staged_copies_ok(spark, root))


def weekly_active_users(spark: SparkSession, root: str) -> DataFrame:
    return activity.weekly_active_users(_staged_copies_ok(spark, root))


def dau_mau_stickiness(spark: SparkSession, root: str) -> DataFrame:
    return activity.dau_mau_stickiness(_staged_copies_ok(spark, root))


def new_users_per_day(spark: SparkSession, root: str) -> DataFrame:
    return activity.new_users_per_day(_staged_copies_ok(spark, root))


def most_active_users_per_day(spark: SparkSession, root: str) -> DataFrame:
    return activity.most_active_users_per_day(_staged(spark, root))


def user_activity_summary(spark: SparkSession, root: str) -> DataFrame:
    return activity.user_activity_summary(_staged(spark, root))


def posts_by_time_of_day(spark: SparkSession, root: str) -> DataFrame:
    return activity.posts_by_time_of_day(_staged(spark, root, ("timestamp", "event_name")))


def seven_day_retention_by_cohort(spark: SparkSession, root: str) -> DataFrame:
    return activity.seven_day_retention_by_cohort(_staged_copies_ok(spark, root), tables.accounts(spark, root))


def retention_churn_split(spark: SparkSession, root: str) -> DataFrame:
    staged = _staged_copies_ok(spark, root)
    return activity.retention_churn_split(staged, tables.accounts(spark, root), tables.account_status_changes(spark, root))


def user_sessions(spark: SparkSession, root: str) -> DataFrame:
    return sessions.user_sessions(_staged(spark, root, ("timestamp", "user_id")))


def first_week_activity_vs_return(spark: SparkSession, root: str) -> DataFrame:
    return activity.first_week_activity_vs_return(_staged(spark, root), tables.accounts(spark, root))


def predict_long_term_return(spark: SparkSession, root: str) -> DataFrame:
    return prediction.predict_long_term_return(_staged(spark, root), tables.accounts(spark, root))


# Posts.


def top_liked_posts(spark: SparkSession, root: str) -> DataFrame:
    return posts.top_liked_posts(_lines(spark, root))


def likes_received_per_author(spark: SparkSession, root: str) -> DataFrame:
    return posts.likes_received_per_author(_lines(spark, root))


def time_to_first_like(spark: SparkSession, root: str) -> DataFrame:
    return posts.time_to_first_like(_lines(spark, root))


def reply_counts_per_post(spark: SparkSession, root: str) -> DataFrame:
    return posts.reply_counts_per_post(_lines(spark, root))


def conversation_threads(spark: SparkSession, root: str) -> DataFrame:
    return threads.conversation_threads(_lines(spark, root))


def posts_per_language_per_day(spark: SparkSession, root: str) -> DataFrame:
    return posts.posts_per_language_per_day(_lines(spark, root))


def approx_distinct_liked_posts_per_day(spark: SparkSession, root: str) -> DataFrame:
    liked = posts.like_targets(_lines(spark, root), deduplicate=False)
    return approx.approx_distinct_per_day(liked, "uri", "posts_estimate")


def approx_ingest_lag_quantiles(spark: SparkSession, root: str) -> DataFrame:
    lagged = valid_lines(_lines(spark, root), "landed_at", "timestamp", fields=("timestamp",))
    return approx.approx_ingest_lag_quantiles(lagged)


# Graph.


def follower_counts(spark: SparkSession, root: str) -> DataFrame:
    return graph.follower_counts(graph.follow_edges(_lines(spark, root)), tables.accounts(spark, root))


def mutual_follows(spark: SparkSession, root: str) -> DataFrame:
    return graph.mutual_follows(graph.follow_edges(_lines(spark, root)))


def follow_graph_components(spark: SparkSession, root: str) -> DataFrame:
    return graph.connected_components(graph.follow_edges(_lines(spark, root)))


def follow_communities(spark: SparkSession, root: str) -> DataFrame:
    return communities.follow_communities(graph.follow_edges(_lines(spark, root)))


def follow_rank(spark: SparkSession, root: str) -> DataFrame:
    return graph.page_rank(graph.follow_edges(_lines(spark, root)))


def most_blocked_accounts(spark: SparkSession, root: str) -> DataFrame:
    return graph.most_blocked_accounts(_lines(spark, root))


def follow_suggestions(spark: SparkSession, root: str) -> DataFrame:
    lines = _lines(spark, root)
    return graph.follow_suggestions(graph.follow_edges(lines), graph.subject_edges(lines, "block"))


def post_reach(spark: SparkSession, root: str) -> DataFrame:
    lines = _lines(spark, root)
    return graph.post_reach(posts.written_posts(lines), posts.repost_targets(lines), graph.follow_edges(lines))


# Commits.


def _commits(spark: SparkSession, root: str) -> DataFrame:
    _prepare(spark, root, "repo_commits")
    return tables.repo_commits(spark, root)


def commits_to_events(spark: SparkSession, root: str) -> DataFrame:
    """Events from decoded commits, exported as NDJSON (bytes masked) and returned."""
    events = commits.commits_to_events(_commits(spark, root))
    out = output_path(spark, "commit_events")
    events.write.mode("overwrite").parquet(f"{out}/table")
    stored = spark.read.parquet(f"{out}/table")
    write_ndjson(commits.mask_binary(stored), f"{out}/ndjson")
    return stored


def sample_commits(spark: SparkSession, root: str) -> DataFrame:
    return commits.sample_commits(_commits(spark, root))


def commit_likes_per_minute(spark: SparkSession, root: str) -> DataFrame:
    return commits.commit_likes_per_minute(_commits(spark, root))


def sampled_commit_likes_per_minute(spark: SparkSession, root: str) -> DataFrame:
    return commits.sampled_commit_likes_per_minute(_commits(spark, root))


def commit_operation_mix(spark: SparkSession, root: str) -> DataFrame:
    return commits.commit_operation_mix(_commits(spark, root))


def current_repo_records(spark: SparkSession, root: str) -> DataFrame:
    return commits.current_repo_records(_commits(spark, root))


def missing_block_report(spark: SparkSession, root: str) -> DataFrame:
    return commits.missing_block_report(_commits(spark, root))


def union_event_logs(spark: SparkSession, root: str) -> DataFrame:
    commit_events = commits.commits_to_events(_commits(spark, root))
    return unions.union_event_logs(_lines(spark, root), commit_events)


# Publishing and maintenance.


def refresh_metrics(spark: SparkSession, root: str) -> DataFrame:
    return publish.refresh_metrics(_lines(spark, root), output_path(spark, "refresh_metrics"))


def publish_requested_metrics(spark: SparkSession, root: str) -> DataFrame:
    return publish.publish_requested_metrics(_lines(spark, root), output_path(spark, "requested_metrics"))


def metric_key_checks(spark: SparkSession, root: str) -> DataFrame:
    """Key tests on the four metric tables of a refresh run."""
    lines = _lines(spark, root)
    out = output_path(spark, "metric_key_checks")
    staged = publish.stage_to_table(lines, out)
    return publish.metric_key_checks(publish.compute_metrics(staged))


def incremental_daily_refresh(spark: SparkSession, root: str) -> DataFrame:
    return incremental.incremental_daily_refresh(_lines(spark, root), output_path(spark, "daus_incremental"))


def merge_user_activity_summary(spark: SparkSession, root: str) -> DataFrame:
    return incremental.merge_user_activity_summary(_lines(spark, root), output_path(spark, "user_activity_summary"))


def persist_staged_events_by_date(spark: SparkSession, root: str) -> DataFrame:
    return incremental.persist_staged_events_by_date(_lines(spark, root), output_path(spark, "staged_by_date"))


def erase_deleted_accounts(spark: SparkSession, root: str) -> DataFrame:
    """Store the staged events, then erase accounts whose last status is ``deleted`` from all that is stored."""
    changes = tables.account_status_changes(spark, root)
    return erasure.erase_deleted_accounts(_lines(spark, root), changes, output_path(spark, "stored_events"))


def custom_sql_metric(spark: SparkSession, root: str) -> DataFrame:
    """An example user SQL metric (events and users per kind and action), published."""
    staged = staging.stage_events(_lines(spark, root))
    out = output_path(spark, "events_by_kind")
    return sql_metrics.publish_sql_metric(
        staged, sql_metrics.EVENTS_BY_KIND_SQL, "events_by_kind", f"{out}/table", f"{out}/events-by-kind.csv"
    )
