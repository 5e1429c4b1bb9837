"""What streams remember between micro-batches, as tables that grow by one part per batch.

A micro-batch that is replayed after a failure has the same number and rows, so it writes
the same part again and nothing counts twice.  Parts are merged in sixteens, those again in
sixteens and so on: a table has few parts after years of batches, and a row is rewritten
only a handful of times.
"""

from __future__ import annotations

import re
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession

MERGED_PARTS = 16
_PART = re.compile(r"batches=(\d+)-(\d+)$")


def _file_system(spark: SparkSession, path: str):
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), folder


def read_if_written(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The Parquet table at ``path``, or no rows of ``schema`` when nothing was written yet."""
    fs, folder = _file_system(spark, path)
    empty = spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path).select(*empty.columns) if fs.exists(folder) else empty


class BatchLog:
    """Rows added by micro-batches.

    ``merge`` condenses rows of several parts, for instance by summing counts; reading
    applies it too.  ``partition`` names a column that a reader can prune by.
    """

    def __init__(self, root: str, schema: str, merge: Callable[[DataFrame], DataFrame] = lambda rows: rows, partition: str | None = None):
        self._root, self._schema, self._merge, self._partition = root.rstrip("/"), schema, merge, partition
        self._written: set[tuple[int, int]] = set()

    def _path(self, part: tuple[int, int]) -> str:
        return f"{self._root}/batches={part[0]}-{part[1]}"

    def _parts(self, spark: SparkSession, before: int | None) -> list[tuple[int, int]]:
        """The fewest complete parts that hold all batches below ``before``."""
        fs, folder = _file_system(spark, self._root)
        names = [s.getPath() for s in fs.listStatus(folder)] if fs.exists(folder) else []
        found = [(int(m[1]), int(m[2])) for p in names if (m := _PART.search(p.getName())) and fs.exists(p.suffix("/_SUCCESS"))]
        chosen, following = [], 0
        for first, last in sorted(found, key=lambda part: (part[0], -part[1])):
            if first >= following and (before is None or last < before):
                chosen.append((first, last))
                following = last + 1
        return chosen

    def _read(self, spark: SparkSession, parts: list[tuple[int, int]]) -> DataFrame:
        rows = spark.createDataFrame([], self._schema)
        if parts:
            stored = spark.read.schema(self._schema).option("basePath", self._root).parquet(*(self._path(p) for p in parts))
            rows = stored.select(*rows.columns)
        return self._merge(rows)

    def _write(self, rows: DataFrame, part: tuple[int, int]) -> None:
        writer = rows.write.mode("overwrite")
        (writer.partitionBy(self._partition) if self._partition else writer).parquet(self._path(part))
        self._written.add(part)

    def read(self, spark: SparkSession, before: int | None = None) -> DataFrame:
        """All rows, or those of batches below ``before``."""
        return self._read(spark, self._parts(spark, before))

    def add(self, rows: DataFrame, batch_id: int) -> None:
        """Store the rows of one micro-batch."""
        spark = rows.sparkSession
        self._remove_merged(spark, batch_id)
        self._write(rows, (batch_id, batch_id))
        size = MERGED_PARTS
        while (batch_id + 1) % size == 0:
            first = batch_id + 1 - size
            parts = [p for p in self._parts(spark, batch_id + 1) if p[0] >= first]
            self._write(self._read(spark, parts), (first, batch_id))
            size *= MERGED_PARTS

    def _remove_merged(self, spark: SparkSession, batch_id: int) -> None:
        """Remove parts written here that a larger one holds, once their batches cannot be replayed."""
        needed = self._parts(spark, batch_id)
        for part in [p for p in self._written if p[1] < batch_id and p not in needed]:
            fs, folder = _file_system(spark, self._path(part))
            fs.delete(folder, True)
            self._written.remove(part)


class SeenRows:
    """Tells new rows from those that earlier micro-batches brought, however long ago.

    Rows are known by ``keys``.  An index says which batches held rows of a ``group``, such
    as a file, so only the keys of those batches are looked up; most batches meet none.
    """

    def __init__(self, root: str, keys: dict[str, str], group: Column):
        self._root, self._keys, self._group = root.rstrip("/"), keys, group.cast("string").alias("group")
        self._index = BatchLog(f"{self._root}/index", "group string, batch long")

    def new(self, rows: DataFrame, batch_id: int) -> DataFrame:
        """The ``rows`` that no earlier batch had."""
        spark = rows.sparkSession
        groups = rows.select(self._group).distinct()
        met = self._index.read(spark, batch_id).join(groups, "group", "left_semi").select("batch").distinct().collect()  # batch numbers only
        if not met:
            return rows
        schema = ", ".join(f"{name} {kind}" for name, kind in self._keys.items())
        known = spark.read.schema(schema).parquet(*(f"{self._root}/keys/batch-{r['batch']}" for r in met))
        return rows.join(known, list(self._keys), "left_anti")

    def note(self, rows: DataFrame, batch_id: int) -> None:
        """Remember the new rows of a batch."""
        rows.select(*self._keys).write.mode("overwrite").parquet(f"{self._root}/keys/batch-{batch_id}")
        groups = rows.select(self._group).distinct()
        self._index.add(groups.selectExpr("group", f"{batch_id}L AS batch"), batch_id)
