"""Benchmark decontamination: documents that contain word windows of benchmark items.

A prefix-filtered set join.  Each benchmark window is a set of short word shingles; a
document can only contain the window if it contains all of them, so it is enough to join
on one, the shingle that is rarest over all documents.  The shingle's offset gives the
only place where the window can start, its length must fit into the document, and the
words there are then compared one by one.

Two passes over the documents do this, however large the benchmark: one counts shingles,
one finds places to compare.  Both first look a shingle up in a broadcast bit map of bounded
size, so that of the documents' words only those around a likely match are moved.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from socialpulse.llm.common import ascii_lower
from socialpulse.sources.scratch import ScratchTables

WINDOW_WORDS = 13
SHINGLE_WORDS = 3
#: Bits of the map of sought shingles.  It has at most a 64th as many rows of 16 bytes
#: (2 million, 32 MB), which bounds the broadcast; ten million shingles fill an eighth of it.
MAP_BITS = 1 << 27
NOT_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words_of(text: str) -> Column:
    """The words of a text: runs of a-z, 0-9 and all characters beyond ASCII, A-Z lower-cased."""
    return F.array_remove(F.split(ascii_lower(F.coalesce(F.col(text), F.lit(""))), NOT_WORD), "")


def _shingle(words: str, at: str, size: int) -> Column:
    return F.xxhash64(*(F.get(F.col(words), F.col(at) + i) for i in range(size)))


def item_windows(items: DataFrame, item: str, text: str, size: int = WINDOW_WORDS) -> DataFrame:
    """``window_id, item, window``: all runs of ``size`` words; a shorter item is one window, an empty one none."""
    words = items.select(F.col(item).alias("item"), words_of(text).alias("words")).where("size(words) > 0")
    runs = F.expr(f"transform(sequence(0, greatest(size(words) - {size}, 0)), i -> slice(words, i + 1, {size}))")
    windows = words.select("item", F.explode(runs).alias("window")).distinct()
    return windows.withColumn("window_id", F.sha2(F.concat_ws(" ", "window"), 256))


def _places(docs: DataFrame, shingles: DataFrame, size: int, bits: int) -> DataFrame:
    """``row, at, shingle, around``: places in ``docs`` whose shingle is one of ``shingles`` or shares its bit.

    ``around`` holds the words of every window that could hold the shingle, from ``WINDOW_WORDS`` before it.
    """
    bit = F.pmod("shingle", F.lit(bits))
    sought = shingles.select(bit.alias("bit")).distinct().groupBy(F.expr("bit div 64").alias("cell"))
    sought = sought.agg(F.expr("bit_or(shiftleft(1L, cast(bit % 64 as int)))").alias("bits"))
    found = docs.select("row", "words", F.posexplode_outer("words").alias("at", "word"))
    found = found.withColumn("shingle", _shingle("words", "at", size)).withColumn("bit", bit)
    found = found.join(F.broadcast(sought), F.expr("bit div 64 = cell")).where("getbit(bits, cast(bit % 64 as int)) = 1")
    around = F.slice("words", F.greatest(F.col("at") - WINDOW_WORDS, F.lit(0)) + 1, F.lit(2 * WINDOW_WORDS))
    return found.select("row", "at", "shingle", around.alias("around"))


def _rarest_shingles(windows: DataFrame, docs: DataFrame, size: int, bits: int, tables: ScratchTables) -> DataFrame:
    """Each window with its shingle that the fewest document positions hold; windows with an absent one are left out."""
    placed = windows.select("window_id", "window", F.posexplode("window").alias("offset", "word"))
    placed = placed.where(F.col("offset") <= F.size("window") - size)
    placed = tables.save(placed.select("window_id", "window", "offset", _shingle("window", "offset", size).alias("shingle")), f"placed_{size}")
    counts = _places(docs, placed, size, bits).groupBy("shingle").agg(F.count(F.lit(1)).alias("n"))
    rarity = placed.join(counts, "shingle", "left").fillna(0, ["n"])
    rarest = rarity.groupBy("window_id").agg(F.min_by(F.struct("window", "offset", "shingle", "n"), F.struct("n", "offset")).alias("r"))
    return rarest.select("window_id", "r.*").where("n > 0").drop("n")


def window_hits(docs: DataFrame, windows: DataFrame, tables: ScratchTables, bits: int = MAP_BITS) -> DataFrame:
    """``row, start, length, window_id``: where ``docs`` (``row, words``) hold ``windows`` (``window_id, window``).

    Windows have at most ``WINDOW_WORDS`` words.  Those shorter than a shingle are sought by
    all their words, with passes of their own.
    """
    shingle_words = F.least(F.size("window"), F.lit(SHINGLE_WORDS))
    hits = []
    for size in sorted(row[0] for row in windows.select(shingle_words).distinct().collect()):
        rarest = tables.save(_rarest_shingles(windows.where(shingle_words == size), docs, size, bits, tables), f"rarest_{size}")
        found = _places(docs, rarest, size, bits).join(rarest, "shingle")
        found = found.withColumn("start", F.col("at") - F.col("offset")).withColumn("length", F.size("window")).where("start >= 0")
        first = F.col("start") - F.greatest(F.col("at") - WINDOW_WORDS, F.lit(0))
        same = F.slice("around", first + 1, F.col("length")) == F.col("window")
        hits.append(found.where(same).select("row", "start", "length", "window_id"))
    none = docs.sparkSession.createDataFrame([], "row struct<id: bigint, hash: bigint>, start int, length int, window_id string")
    return reduce(DataFrame.unionByName, hits) if hits else none


def contamination(
    docs: DataFrame, items: DataFrame, key: str = "doc_id", text: str = "text", item: str = "item_id", bits: int = MAP_BITS
) -> DataFrame:
    """Per row of ``docs``: ``key, n_words, n_hit, n_items, items_sha256, contaminated``.

    A word is hit when it lies inside any occurrence of a 13-word window of an item.  A
    document is contaminated when at least a twentieth of its words are hit.  Null and
    empty texts have no words and are clean; null item ids count as an item without a
    name in ``n_items`` and are left out of ``items_sha256``, the hash of the sorted ids.
    """
    tables = ScratchTables(docs.sparkSession, "decontaminate")
    # Rows that share a key can differ in text, so a row is known by both.
    row = F.struct(F.col(key).cast("long").alias("id"), F.xxhash64(text).alias("hash")).alias("row")
    rows = docs.select(row, F.col(key).alias("key"), words_of(text).alias("words"))
    windows = tables.save(item_windows(items, item, "text"), "windows")
    hits = window_hits(rows, windows.select("window_id", "window").distinct(), tables, bits)
    hits = tables.save(hits.distinct(), "hits")
    before = Window.partitionBy("row").orderBy("start", "length").rowsBetween(Window.unboundedPreceding, -1)
    end = F.col("start") + F.col("length")
    fresh = F.greatest(end - F.greatest("start", F.coalesce(F.max(end).over(before), F.lit(0))), F.lit(0))
    covered = hits.select("row", fresh.alias("fresh")).groupBy("row").agg(F.sum("fresh").alias("n_hit"))
    named = hits.select("row", "window_id").join(windows.select("window_id", "item"), "window_id").select("row", "item").distinct()
    ids = F.array_sort(F.collect_list(F.col("item").cast("string")))
    named = named.groupBy("row").agg(F.count(F.lit(1)).alias("n_items"), F.array_join(ids, ",").alias("ids"))
    found = tables.save(covered.join(named, "row"), "found")
    counted = rows.select("row", "key", F.size("words").cast("long").alias("n_words")).join(found, "row", "left")
    n_hit = F.coalesce("n_hit", F.lit(0)).cast("long")
    return counted.select(
        F.col("key").alias(key),
        "n_words",
        n_hit.alias("n_hit"),
        F.coalesce("n_items", F.lit(0)).cast("long").alias("n_items"),
        F.sha2(F.coalesce("ids", F.lit("")), 256).alias("items_sha256"),
        ((n_hit > 0) & (20 * n_hit >= F.col("n_words"))).alias("contaminated"),
    )
