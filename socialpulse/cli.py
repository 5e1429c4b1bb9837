"""Command-line entry: run one job over a data folder and store or show its result.

    spark-submit --py-files socialpulse.zip socialpulse/cli.py likes_per_minute /data/events --output /out/lpm
    python -m socialpulse.cli fast_likers /data/events --show 20

The job names are the functions of :mod:`socialpulse.plans.jobs`.  ``--publish-to`` names the
folder for the tables and files that jobs publish.

One more job runs until it is stopped (or, with ``--once``, takes in what has landed): it
keeps the requested metric files in the output folder current while the collector's files land.

    python -m socialpulse.cli keep_metrics_current /data/landing --output /data/metrics
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from socialpulse.plans import jobs
from socialpulse.session import OUTPUT_SETTING
from socialpulse.streaming.metrics import keep_metrics_current

CONTINUOUS_JOB = "keep_metrics_current"


def available_jobs() -> dict:
    """Job functions by name: public functions of ``jobs`` taking ``(spark, root)``."""
    found = {}
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        if name.startswith("_") or fn.__module__ != jobs.__name__:
            continue
        if list(inspect.signature(fn).parameters) == ["spark", "root"]:
            found[name] = fn
    return found


def main(argv=None) -> int:
    known = available_jobs()
    parser = argparse.ArgumentParser(description="Run a socialpulse job over a folder of input tables.")
    parser.add_argument("job", choices=sorted([*known, CONTINUOUS_JOB]))
    parser.add_argument("root", help="folder holding event_lines.parquet, repo_commits.parquet, accounts.parquet, or collector files")
    parser.add_argument("--output", help="write the result here as Parquet (replacing it)")
    parser.add_argument("--show", type=int, default=0, help="print this many result rows")
    parser.add_argument("--publish-to", help="folder in which the job publishes its tables and files, one folder per job")
    parser.add_argument("--once", action="store_true", help=f"{CONTINUOUS_JOB}: take in what has landed and stop")
    args = parser.parse_args(argv)
    if args.job == CONTINUOUS_JOB and not args.output:
        parser.error(f"{CONTINUOUS_JOB} needs --output")

    spark = SparkSession.builder.appName(f"socialpulse-{args.job}").getOrCreate()
    if args.job == CONTINUOUS_JOB:
        query = keep_metrics_current(spark, args.root, args.output, every=None if args.once else "30 seconds")
        query.awaitTermination()
        return 0
    if args.publish_to:
        spark.conf.set(OUTPUT_SETTING, args.publish_to)
    result = known[args.job](spark, args.root)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    if args.show:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    raise SystemExit(main())
