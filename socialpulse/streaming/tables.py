"""A versioned Parquet table maintained from ``foreachBatch``.

Each micro-batch writes a complete new version ``v<batch id>`` computed from the
latest earlier version and the batch.  A micro-batch replayed after a failure has
the same id and input, so it rewrites the same version: the sink is idempotent
without a transactional table format.  Only small keyed results (metrics) go through
this sink; it rewrites the whole table per batch.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from socialpulse.plans.incremental import replace_keys

VERSION_PREFIX = "v"


class VersionedTable:
    """A table stored as numbered version folders under ``root``."""

    def __init__(self, root: str):
        self.root = root.rstrip("/")
        self._written: list[int] = []

    def _fs(self, spark: SparkSession):
        jvm = spark.sparkContext._jvm
        path = jvm.org.apache.hadoop.fs.Path(self.root)
        return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), path

    def versions(self, spark: SparkSession) -> list[int]:
        fs, path = self._fs(spark)
        if not fs.exists(path):
            return []
        out = []
        for status in fs.listStatus(path):
            name = status.getPath().getName()
            complete = fs.exists(status.getPath().suffix("/_SUCCESS"))
            if name.startswith(VERSION_PREFIX) and name[1:].isdigit() and complete:
                out.append(int(name[1:]))
        return sorted(out)

    def path(self, version: int) -> str:
        return f"{self.root}/{VERSION_PREFIX}{version:010d}"

    def _complete(self, spark: SparkSession, version: int) -> bool:
        fs, _ = self._fs(spark)
        jvm = spark.sparkContext._jvm
        return fs.exists(jvm.org.apache.hadoop.fs.Path(f"{self.path(version)}/_SUCCESS"))

    def read(self, spark: SparkSession, before: int | None = None) -> DataFrame | None:
        """The latest version (optionally the latest below ``before``), or None.

        Micro-batch ids are consecutive, so the version just below ``before`` is
        checked directly; the folder is listed only when it is missing.
        """
        if before is not None and before > 0 and self._complete(spark, before - 1):
            return spark.read.parquet(self.path(before - 1))
        candidates = [v for v in self.versions(spark) if before is None or v < before]
        return spark.read.parquet(self.path(candidates[-1])) if candidates else None

    def read_or_empty(self, spark: SparkSession, schema) -> DataFrame:
        """The latest version, or no rows of ``schema`` before the first micro-batch."""
        latest = self.read(spark)
        return spark.createDataFrame([], schema) if latest is None else latest

    def apply(self, batch: DataFrame, batch_id: int, merge: Callable[[DataFrame | None, DataFrame], DataFrame]) -> None:
        """Write version ``batch_id`` = ``merge(previous version, batch)``."""
        spark = batch.sparkSession
        merged = merge(self.read(spark, before=batch_id), batch)
        merged.write.mode("overwrite").parquet(self.path(batch_id))
        self._written = sorted({*self._written, batch_id})  # a replayed batch is one version, not two
        self._remove_old(spark)

    def _remove_old(self, spark: SparkSession) -> None:
        """Remove versions written here that no replay can need: all but the last two."""
        fs, _ = self._fs(spark)
        for version in self._written[:-2]:
            fs.delete(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(self.path(version)), True)
        self._written = self._written[-2:]


def upsert(keys: list[str]) -> Callable[[DataFrame | None, DataFrame], DataFrame]:
    """Merge rule: batch rows replace stored rows with the same key."""

    def merge(current: DataFrame | None, batch: DataFrame) -> DataFrame:
        return batch if current is None else replace_keys(current, batch, keys)

    return merge
