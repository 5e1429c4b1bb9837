"""Session settings and shared work folders.

Event times in the log carry no zone, so every job pins the session time zone to UTC
before it builds a plan: ``date_trunc`` and ``unix_micros`` would otherwise shift
zoneless times by the session's offset.

Jobs that must cut lineage or stage intermediate tables write under the folder the
cluster names in ``spark.checkpoint.dir``.  Only a local session without that setting
gets a private temporary folder, which keeps tests self-contained.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def fix_settings(spark: SparkSession) -> SparkSession:
    """Pin the settings that results depend on.

    Event times are UTC.  Of a key that a JSON object repeats, the last value counts;
    by default a record with such a key could not be read at all.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared checkpoint folder of the session.

    Reads ``spark.checkpoint.dir`` (or a directory set with ``setCheckpointDir``).
    When neither is set and the master is local, a private temporary folder is
    created and registered; on a cluster the setting is required, because a
    machine-local folder is not visible to the executors.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(root)
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    root = tempfile.mkdtemp(prefix="socialpulse-")
    sc.setCheckpointDir(root)
    spark.conf.set("spark.checkpoint.dir", root)
    return root


def work_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder path under the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/socialpulse/{name}-{uuid.uuid4().hex[:12]}"


#: Setting that names the folder in which jobs publish their tables and files.
OUTPUT_SETTING = "spark.socialpulse.output.dir"


def output_path(spark: SparkSession, name: str) -> str:
    """Where the job ``name`` publishes: the same place on every run when ``OUTPUT_SETTING`` names a folder.

    Without it each run gets a fresh folder below the checkpoint root.
    """
    root = spark.conf.get(OUTPUT_SETTING, None)
    return f"{root.rstrip('/')}/{name}" if root else work_path(spark, name)


# Share of the input bytes that the widest shuffle of a job carries: jobs parse
# JSON lines and shuffle only a few narrow parsed columns.
SHUFFLE_SHARE = 0.25
ADVISORY_PARTITION_BYTES = 256 * 1024 * 1024


def input_bytes(spark: SparkSession, path: str) -> int:
    """Total size of the files under ``path`` (a metadata call, no data read)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return int(fs.getContentSummary(hpath).getLength()) if fs.exists(hpath) else 0


def size_shuffles(spark: SparkSession, total_input_bytes: int) -> int:
    """Size shuffles for an input of ``total_input_bytes``; returns the partition count.

    Adaptive execution starts from enough partitions for the widest shuffle to be
    cut into pieces of about ``ADVISORY_PARTITION_BYTES`` (never fewer than twice the
    task slots), coalesces small ones at run time and splits skewed join partitions.
    """
    slots = spark.sparkContext.defaultParallelism
    wanted = int(total_input_bytes * SHUFFLE_SHARE // ADVISORY_PARTITION_BYTES) + 1
    partitions = max(2 * slots, wanted)
    settings = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(ADVISORY_PARTITION_BYTES),
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(partitions),
        "spark.sql.shuffle.partitions": str(partitions),
    }
    for key, value in settings.items():
        spark.conf.set(key, value)
    return partitions
