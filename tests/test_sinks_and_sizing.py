"""The versioned stream sink under replays, and shuffle sizing from input bytes."""

import tempfile

from pyspark.sql import functions as F

from socialpulse.session import ADVISORY_PARTITION_BYTES, SHUFFLE_SHARE, size_shuffles
from socialpulse.streaming.tables import VersionedTable, upsert


def _add(current, batch):
    if current is None:
        return batch
    return current.unionByName(batch).groupBy("k").agg(F.sum("n").cast("bigint").alias("n"))


def test_replayed_batches_change_nothing(spark):
    folder = tempfile.mkdtemp(prefix="versions-")
    counts, latest = VersionedTable(f"{folder}/counts"), VersionedTable(f"{folder}/latest")
    first = spark.createDataFrame([("a", 1), ("b", 2)], "k string, n bigint")
    second = spark.createDataFrame([("a", 5)], "k string, n bigint")
    for batch_id, batch in [(0, first), (1, second), (1, second)]:
        counts.apply(batch, batch_id, _add)
        latest.apply(batch, batch_id, upsert(["k"]))
    assert sorted(map(tuple, counts.read(spark).collect())) == [("a", 6), ("b", 2)]
    assert sorted(map(tuple, latest.read(spark).collect())) == [("a", 5), ("b", 2)]
    assert counts.versions(spark) == [0, 1]


def test_shuffle_partitions_follow_input_size(spark):
    slots = spark.sparkContext.defaultParallelism
    assert size_shuffles(spark, 10_000) == 2 * slots
    big = 100 * 2**40
    want = int(big * SHUFFLE_SHARE // ADVISORY_PARTITION_BYTES) + 1
    assert size_shuffles(spark, big) == want
    assert spark.conf.get("spark.sql.shuffle.partitions") == str(want)
    size_shuffles(spark, 10_000)
