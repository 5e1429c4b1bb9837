"""Exact de-duplication in two passes over a Bloom filter of text hashes.

The first pass notes which filter slots two or more rows hit.  For that it counts hits per
slot, which shuffles the slot numbers of all rows, two for each distinct text of a task.  The
second looks up each row's slots: a row with a slot of its own has no copy and passes straight
through; only the others are shuffled with their key and full hash and grouped by the hash,
which removes the filter's false alarms.  Rows carry hashes, never texts, once they have been read.

A filter serves a bounded number of rows.  More rows are dealt out by their hash, and each
share has a filter of its own, so filters fill up no further however many rows there are.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from socialpulse.llm.common import ascii_lower
from socialpulse.sources.scratch import ScratchTables

#: Slots of the filter.  Its table has at most a 64th as many rows of 16 bytes (2 million,
#: 32 MB), which bounds the broadcast whatever the input.
FILTER_SLOTS = 1 << 27
#: Rows to a filter: about one in twenty of those without a copy is then a false alarm.
FILTER_ROWS = 1 << 24


def _slot(seed: int, slots: int):
    return F.pmod(F.xxhash64(F.lit(seed), "text_sha256"), F.lit(slots))


def repeated_slots(hashes: DataFrame, slots: int) -> DataFrame:
    """``word, bits``: the filter slots hit more than once, 64 to a word; empty words are left out."""
    hits = hashes.select(F.explode(F.array(_slot(1, slots), _slot(2, slots))).alias("slot"))
    repeated = hits.groupBy("slot").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    return repeated.groupBy(F.expr("slot div 64").alias("word")).agg(
        F.expr("bit_or(shiftleft(1L, cast(slot % 64 as int)))").alias("bits")
    )


def exact_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", slots: int = FILTER_SLOTS, rows: int = FILTER_ROWS) -> DataFrame:
    """One row per row of ``docs``: ``key, keep_id, group_size, kept, text_sha256``.

    Texts are equal when identical after lower-casing A-Z; null counts as empty, and
    empty texts equal each other.  Of equal texts the row with the largest ``key`` stays;
    rows that repeat that key are all marked kept, and a null key stays only where its
    whole group has none.
    """
    tables = ScratchTables(docs.sparkSession, "exact-duplicates")
    normal = ascii_lower(F.coalesce(F.col(text), F.lit("")))
    shares = max(1, -(-docs.count() // rows))
    hashes = docs.select(key, F.sha2(normal, 256).alias("text_sha256"))
    if shares == 1:
        return _judged(tables.save(hashes, "hashes"), key, slots, tables)
    dealt = hashes.withColumn("_share", F.pmod(F.xxhash64(F.lit(0), "text_sha256"), F.lit(shares)).cast("int"))
    dealt = tables.save(dealt, "hashes", "_share")
    each = (_judged(dealt.where(F.col("_share") == n).drop("_share"), key, slots, tables, f"-{n}") for n in range(shares))
    return reduce(DataFrame.unionByName, each)


def _judged(hashes: DataFrame, key: str, slots: int, tables: ScratchTables, share: str = "") -> DataFrame:
    seen = F.broadcast(tables.save(repeated_slots(hashes, slots), f"slots{share}"))
    looked_up = hashes.withColumn("slot_1", _slot(1, slots)).withColumn("slot_2", _slot(2, slots))
    for n in (1, 2):
        bits = seen.select(F.col("word").alias(f"word_{n}"), F.col("bits").alias(f"bits_{n}"))
        looked_up = looked_up.join(bits, F.expr(f"slot_{n} div 64") == F.col(f"word_{n}"), "left")
    hit = " AND ".join(f"coalesce(getbit(bits_{n}, cast(slot_{n} % 64 as int)), 0) = 1" for n in (1, 2))
    suspects = looked_up.where(hit).select(key, "text_sha256")
    groups = suspects.groupBy("text_sha256").agg(F.max(key).alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
    groups = tables.save(groups, f"groups{share}")  # a table of its own, so that a join can split a text with very many copies
    columns = (key, "keep_id", "group_size", F.col(key).eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")
    single = looked_up.where(f"NOT ({hit})").withColumn("keep_id", F.col(key)).withColumn("group_size", F.lit(1).cast("long"))
    return single.select(*columns).unionByName(suspects.join(groups, "text_sha256").select(*columns))
