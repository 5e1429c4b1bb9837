"""Writers: metric tables, single-file CSV exports and NDJSON event files.

Paths may be local or on any Hadoop-compatible store; files are moved with the
Hadoop ``FileSystem`` of the target path.  Only aggregates are written through a
single partition (a CSV file must be one file); event data is written in parallel.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Layout of exported CSV files: header line, standard doubled-quote escaping, no
# trimming of values, zoneless times as yyyy-MM-dd HH:mm:ss and dates as yyyy-MM-dd.
CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss",
    "dateFormat": "yyyy-MM-dd",
    "emptyValue": '""',
    "nullValue": "",
}


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def _replace(spark: SparkSession, fs, source, target) -> None:
    """Move ``source`` onto ``target`` in one step, replacing an earlier file there.

    Readers see either the old or the new file, never neither.  Local disks rename
    through the raw file system (a POSIX rename replaces atomically and no checksum
    side files follow the data); other stores use the ``FileContext`` rename with
    the overwrite option.
    """
    jvm = spark.sparkContext._jvm
    checksummed = jvm.java.lang.Class.forName("org.apache.hadoop.fs.ChecksumFileSystem")
    if checksummed.isInstance(fs):
        fs.getRawFileSystem().rename(source, target)
        return
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    context = jvm.org.apache.hadoop.fs.FileContext.getFileContext(target.toUri(), conf)
    options = spark.sparkContext._gateway.new_array(jvm.org.apache.hadoop.fs.Options.Rename, 1)
    options[0] = jvm.org.apache.hadoop.fs.Options.Rename.OVERWRITE
    context.rename(source, target, options)


def save_table(df: DataFrame, name: str, location: str) -> DataFrame:
    """Replace table ``name`` (stored as Parquet at ``location``) with ``df``; returns it read back."""
    spark = df.sparkSession
    df.write.mode("overwrite").format("parquet").option("path", location).saveAsTable(name)
    return spark.table(name)


def write_csv_file(df: DataFrame, path: str, order_by=(), rename: dict | None = None) -> str:
    """Write ``df`` as exactly one CSV file at ``path`` (replaced in full); returns ``path``.

    Rows are sorted by ``order_by`` within the single partition.  The file is written
    to a fresh sibling folder made by this call, then moved onto ``path`` in one
    rename that replaces the previous file; the sibling folder is removed.
    """
    spark = df.sparkSession
    if rename:
        df = df.select(*[F.col(c).alias(rename.get(c, c)) for c in df.columns])
    staging = f"{path}.parts-{uuid.uuid4().hex[:12]}"
    single = df.coalesce(1) if not order_by else df.repartition(1).sortWithinPartitions(*order_by)
    single.write.mode("overwrite").options(**CSV_OPTIONS).csv(staging)
    fs, staging_path = _fs(spark, staging)
    parts = [st.getPath() for st in fs.listStatus(staging_path) if st.getPath().getName().startswith("part-")]
    _, target = _fs(spark, path)
    if not parts:
        header = staging_path.suffix("/header.csv")
        out = fs.create(header, True)
        out.write(bytearray((",".join(df.columns) + "\n").encode("utf-8")))
        out.close()
        parts = [header]
    _replace(spark, fs, parts[0], target)
    fs.delete(staging_path, True)
    return path


def write_ndjson(df: DataFrame, path: str) -> str:
    """Write one JSON object per row, null fields kept, replacing ``path``."""
    df.write.mode("overwrite").option("ignoreNullFields", "false").json(path)
    return path


def preview(df: DataFrame, n: int = 5, order_by=()) -> DataFrame:
    """The first ``n`` rows of a metric table; ordered first when rows must repeat."""
    return (df.orderBy(*order_by) if order_by else df).limit(n)