"""Intermediate tables of jobs that work in rounds.

A job that reads its own last result many times writes that result as a table in the
session's shared checkpoint folder and reads it back.  The plan then starts afresh from
a file scan with a true size, and a lost executor costs one round at most.
"""

from __future__ import annotations

import atexit

from pyspark.sql import DataFrame, SparkSession

from socialpulse.session import work_path


class ScratchTables:
    """Numbered tables in one fresh folder; all of it goes when the program ends.

    Saving under a name a second time removes that name's earlier table, so a loop
    holds one state on disk however many rounds it takes.
    """

    def __init__(self, spark: SparkSession, job: str):
        self._spark = spark
        self._folder = work_path(spark, job)
        self._saved = 0
        self._current: dict[str, str] = {}
        atexit.register(self._remove_all)

    def save(self, df: DataFrame, name: str, *partitions: str) -> DataFrame:
        """Write ``df`` as the table ``name``, in folders by ``partitions`` if given, and return it read back."""
        self._saved += 1
        path = f"{self._folder}/{name}-{self._saved}"
        df.write.partitionBy(*partitions).parquet(path)
        earlier = self._current.get(name)
        self._current[name] = path
        if earlier is not None:
            self._remove(earlier)
        return self._spark.read.schema(df.schema).parquet(path).select(*(f"`{c}`" for c in df.columns))

    def drop(self, *names: str) -> None:
        """Remove tables that nothing reads any more."""
        for name in names:
            self._remove(self._current.pop(name))

    def _remove(self, path: str) -> None:
        context = self._spark.sparkContext
        folder = context._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(context._jsc.hadoopConfiguration()).delete(folder, True)

    def _remove_all(self) -> None:
        if self._spark.sparkContext._jsc is not None:
            self._remove(self._folder)
