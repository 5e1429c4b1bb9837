"""Publishing the core metrics as tables and CSV files.

``refresh_metrics`` stages the event log once, writes the staged rows to a table in
the job folder (a durable, lineage-free input shared by all metrics), computes the
four metrics from it, runs their key checks and only then replaces the published
tables and files.  A second run on the same input produces identical tables and
byte-identical files (rows are written in a total order).
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from socialpulse.operators import activity, bursts, likes, staging, words
from socialpulse.operators.quality import key_check_report
from socialpulse.sources.sinks import save_table, write_csv_file

# Published file of each metric, with its CSV header columns and key column.
METRIC_FILES = {
    "likes_per_minute": ("likes-per-minute.csv", "ts_minute"),
    "fast_likers": ("fast-likers.csv", "user_id"),
    "top_ten_words": ("top-ten-word.csv", "word"),
    "daily_active_users": ("daus.csv", "ts_date"),
}

# File names and headers of the layout the task description requests.
REQUESTED_FILES = {
    "likes_per_minute": ("likes-per-minutes.csv", {"ts_minute": "time"}),
    "fast_liker_counts": ("fast-likers.csv", {}),
    "top_meaningful_words": ("top-10-word.csv", {}),
    "daily_active_users": ("daus.csv", {}),
}


class KeyCheckError(RuntimeError):
    """Raised when a metric table fails a unique or not-null key test."""


def _path(root: str, *parts: str) -> str:
    return "/".join([root.rstrip("/"), *parts])


def run_concurrently(tasks: dict, workers: int = 4) -> dict:
    """Run independent Spark actions from a small thread pool; returns results by key.

    Each metric is its own Spark job; submitting them together lets the scheduler
    fill idle task slots while another job finishes its last stage.
    """
    with ThreadPoolExecutor(max_workers=min(workers, max(1, len(tasks)))) as pool:
        futures = {key: pool.submit(task) for key, task in tasks.items()}
        return {key: future.result() for key, future in futures.items()}


def stage_to_table(lines: DataFrame, out_dir: str) -> DataFrame:
    """Stage the log once and store it; returns the stored staged table."""
    spark = lines.sparkSession
    location = _path(out_dir, "staged_events")
    staging.stage_events(lines).write.mode("overwrite").parquet(location)
    return spark.read.parquet(location)


METRIC_BUILDERS = {
    "likes_per_minute": likes.likes_per_minute,
    "fast_likers": bursts.fast_likers,
    "top_ten_words": words.top_ten_words,
    "daily_active_users": activity.daily_active_users,
}


def compute_metrics(staged: DataFrame, metrics=None) -> dict[str, DataFrame]:
    """The core metrics (or the named subset) over one staged relation."""
    names = list(METRIC_BUILDERS) if metrics is None else list(metrics)
    unknown = set(names) - set(METRIC_BUILDERS)
    if unknown:
        raise ValueError(f"unknown metrics {sorted(unknown)}; choose from {sorted(METRIC_BUILDERS)}")
    return {name: METRIC_BUILDERS[name](staged) for name in names}


def metric_key_checks(tables: dict[str, DataFrame]) -> DataFrame:
    """Unique and not-null tests on each metric's key column."""
    return key_check_report({m: (df, METRIC_FILES[m][1]) for m, df in tables.items() if m in METRIC_FILES})


def refresh_metrics(lines: DataFrame, out_dir: str, metrics=None) -> DataFrame:
    """Rebuild, check and publish the core metrics (or ``metrics``); returns ``metric, row_count``.

    Tables are written as ``<out_dir>/tables/<metric>`` and registered under the
    metric name; CSV files go to ``<out_dir>/csv``.  Key checks run on the computed
    tables before anything is published; a failure raises :class:`KeyCheckError`.
    """
    spark = lines.sparkSession
    staged = stage_to_table(lines, out_dir)

    def candidate(metric: str, df: DataFrame):
        def run() -> DataFrame:
            location = _path(out_dir, "candidates", metric)
            df.write.mode("overwrite").parquet(location)
            return spark.read.parquet(location)

        return run

    computed = run_concurrently({m: candidate(m, df) for m, df in compute_metrics(staged, metrics).items()})
    failures = metric_key_checks(computed).where(~F.col("passed")).collect()
    if failures:
        raise KeyCheckError("; ".join(f"{r.metric}.{r.column_name} {r.check}: {r.failing_rows}" for r in failures))

    def publish_one(metric: str, df: DataFrame):
        def run() -> int:
            table = save_table(df, metric, _path(out_dir, "tables", metric))
            file_name, key = METRIC_FILES[metric]
            order = [F.desc("word_count"), F.asc("word")] if metric == "top_ten_words" else [F.asc(key)]
            write_csv_file(table, _path(out_dir, "csv", file_name), order_by=order)
            return table.count()

        return run

    counts = run_concurrently({m: publish_one(m, df) for m, df in computed.items()})
    return spark.createDataFrame(sorted(counts.items()), "metric string, row_count bigint")


def publish_requested_metrics(lines: DataFrame, out_dir: str) -> DataFrame:
    """Write the four files in the requested layout; returns ``file_name, header, data_rows``."""
    spark = lines.sparkSession
    staged = stage_to_table(lines, out_dir)
    metrics = {
        "likes_per_minute": (likes.likes_per_minute(staged), [F.asc("ts_minute")]),
        "fast_liker_counts": (bursts.fast_liker_counts(staged), [F.desc("likes"), F.asc("user_id")]),
        "top_meaningful_words": (words.top_meaningful_words(lines), [F.desc("word_count"), F.asc("word")]),
        "daily_active_users": (activity.daily_active_users(staged), [F.asc("ts_date")]),
    }
    def publish_one(metric: str, df: DataFrame, order):
        def run():
            file_name, rename = REQUESTED_FILES[metric]
            location = _path(out_dir, "results", metric)
            df.write.mode("overwrite").parquet(location)
            stored = spark.read.parquet(location)
            write_csv_file(stored, _path(out_dir, "requested", file_name), order_by=order, rename=rename)
            header = ",".join(rename.get(c, c) for c in stored.columns)
            return (file_name, header, stored.count())

        return run

    done = run_concurrently({m: publish_one(m, df, order) for m, (df, order) in metrics.items()})
    rows = [done[m] for m in metrics]
    return spark.createDataFrame(rows, "file_name string, header string, data_rows bigint")