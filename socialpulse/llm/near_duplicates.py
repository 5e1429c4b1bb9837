"""Near-duplicate documents by MinHash with tensored banding.

Banding needs many table keys per document.  Here two small collections of hashes are
computed, and every pair of one from each is a key: ``SIDE`` hashes on either side give
``SIDE ** 2`` tables, so the MinHash work is about the square root of what separate
tables would take.  A key can only be shared where both its halves are, so halves that no
other document has are dropped before pairs are formed.

Documents that share a key are candidates.  Of each bucket only the smallest and the
largest document meet all others at first, and their confirmed links already join most
groups of copies.  Documents left in a bucket with another component then go through an
exact set join, which compares those that share one of their rarest shingles.  So no link
between components is left out, and a group of thousands of copies does not cost millions
of comparisons.  Every link is confirmed on the full shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from socialpulse.llm.common import row_key
from socialpulse.llm.shingles import mix, shingle_set
from socialpulse.operators.components import smallest_reachable
from socialpulse.sources.scratch import ScratchTables

#: Percent of all shingles of two documents that they share.
SIMILARITY = 75
#: Hashes on each side; each joins ``MINIMA`` minima.  Two documents at the threshold miss
#: each other with a probability of 2 * (1 - 0.75 ** 3) ** 18, one in ten thousand.
SIDE = 18
MINIMA = 3

#: 64-bit words of a set's parity bits.
PARITY_WORDS = 16

_seeds = mix(np.arange(1, 2 * SIDE * MINIMA + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))[:, None]
#: 32 bits are enough to order a set, and numpy works on them twice as fast.
_flips, _factors = (_seeds >> np.uint64(32)).astype(np.uint32), _seeds.astype(np.uint32) | np.uint32(1)


def _side_hashes(shingles: np.ndarray) -> np.ndarray:
    """Both collections, one after the other."""
    high = (shingles >> np.uint64(32)).astype(np.uint32)
    least = np.full(len(_seeds), np.iinfo(np.uint32).max, dtype=np.uint32)
    for start in range(0, len(high), 1024):
        x = (high[None, start : start + 1024] ^ _flips) * _factors
        x ^= x >> np.uint32(15)
        x *= np.uint32(0x846CA68B)
        np.minimum(least, x.min(axis=1), out=least)
    pairs = least.astype(np.uint64).reshape(-1, MINIMA)
    joined = np.arange(1, len(pairs) + 1, dtype=np.uint64)
    for i in range(MINIMA):
        joined = mix(joined ^ pairs[:, i])
    return joined


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, 1000):
            part = batch.slice(start, 1000)
            counts, names, sides = [], [], []
            for text in part.column(1):
                shingles = shingle_set(text.as_py())
                counts.append(len(shingles))
                if len(shingles):
                    # Two sums over the set name it in 128 bits.
                    names.append(np.array([shingles.sum(), mix(shingles ^ np.uint64(1)).sum()], dtype=np.uint64).tobytes())
                    sides.append(_side_hashes(shingles).view(np.int64))
                else:
                    names.append(None)
                    sides.append(None)
            halves = [[None if s is None else s[:SIDE] for s in sides], [None if s is None else s[SIDE:] for s in sides]]
            kind = pa.list_(pa.int64())
            yield pa.RecordBatch.from_arrays(
                [part.column(0), pa.array(counts, pa.int64()), pa.array(names, pa.binary()), *(pa.array(h, kind) for h in halves)],
                names=["key", "n_shingles", "name", "left", "right"],
            )


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, 1000):
            part = batch.slice(start, 1000)
            sets = [shingle_set(text.as_py()) for text in part.column(1)]
            odd = [np.bincount((s >> np.uint64(7)).astype(np.int64) % (64 * PARITY_WORDS), minlength=64 * PARITY_WORDS) & 1 for s in sets]
            columns = [[s.view(np.int64) for s in sets], [np.packbits(o.astype(np.uint8)).view(np.int64) for o in odd]]
            arrays = [part.column(0), *(pa.array(c, pa.list_(pa.int64())) for c in columns)]
            yield pa.RecordBatch.from_arrays(arrays, names=["node", "shingles", "parity"])


def _buckets(heads: DataFrame, tables: ScratchTables) -> DataFrame:
    """``bucket, node``: the table keys of each document whose halves occur in another document too."""
    halves = [heads.select(F.col("key").alias("node"), F.explode(side).alias("half"), F.lit(side).alias("side")) for side in ("left", "right")]
    halves = halves[0].unionByName(halves[1]).repartition("half")
    repeated = halves.groupBy("half").agg(F.min("node").alias("low"), F.max("node").alias("high")).where("low < high")
    both = halves.join(repeated.select("half"), "half", "left_semi").groupBy("node")
    both = both.agg(*(F.collect_list(F.when(F.col("side") == side, F.col("half"))).alias(side) for side in ("left", "right")))
    lefts = tables.save(both, "halves").select("node", F.explode("left").alias("half"), "right")
    return lefts.select("node", "half", F.explode("right").alias("other")).select(F.xxhash64("half", "other").alias("bucket"), "node")


def _confirmed(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The ``pairs`` (``a, b``) whose full shingle sets are similar enough."""
    first = sets.select(F.col("node").alias("a"), F.col("shingles").alias("set_a"))
    second = sets.select(F.col("node").alias("b"), F.col("shingles").alias("set_b"))
    both = pairs.join(first, "a").join(second, "b")
    small, large = F.least(F.size("set_a"), F.size("set_b")), F.greatest(F.size("set_a"), F.size("set_b"))
    shared = F.size(F.array_intersect("set_a", "set_b"))
    alike = 100 * shared >= SIMILARITY * (small + large - shared)
    return both.where(100 * small >= SIMILARITY * large).where(alike).select("a", "b")


def _sharing_rare_shingles(sets: DataFrame, tables: ScratchTables) -> DataFrame:
    """Pairs ``a, b`` of ``sets`` (``node, component, shingles, parity``) that may be similar but are in different components.

    With all shingles in one order, rarest first, two similar sets share a shingle among the
    first ``n - ceil(0.75 n) + 1`` of the larger and the first ``n - ceil(6/7 n) + 1`` of the
    smaller, since at least 6/7 of the smaller are shared.  That leaves out what pages of one
    template have in common as long as they are less similar than that.  Every shingle that
    only one of two sets holds flips one parity bit, so sets whose bits differ in more places
    than similar sets may differ in shingles are passed over.
    """
    size = F.size("shingles").alias("n")
    each = sets.select("node", "component", size, F.explode("shingles").alias("shingle"))
    counts = each.groupBy("shingle").agg(F.count(F.lit(1)).alias("found")).where("found > 1")
    ordered = each.join(counts, "shingle", "left").groupBy("node", "component", "n")
    ordered = ordered.agg(F.array_sort(F.collect_list(F.struct(F.coalesce("found", F.lit(1)).alias("found"), "shingle"))).alias("shingles"))
    first = F.expr(f"slice(shingles, 1, n - cast(ceil({SIMILARITY} * n / 100) as int) + 1)")
    rare = ordered.select("node", "component", "n", F.posexplode(first).alias("place", "s")).where("s.found > 1")
    of_smaller = F.expr(f"place <= n - ceil({2 * SIMILARITY} * n / {100 + SIMILARITY})").alias("of_smaller")
    rare = rare.select("node", "component", "n", of_smaller, "s.shingle").join(sets.select("node", "parity"), "node")
    rare = tables.save(rare, "rare")
    columns = ("node", "component", "n", "parity")
    a, b = (rows.select("shingle", *(F.col(c).alias(f"{c}_{x}") for c in columns)) for rows, x in ((rare.where("of_smaller"), "a"), (rare, "b")))
    sizes = F.expr(f"(n_a < n_b OR n_a = n_b AND node_a < node_b) AND 100 * n_a >= {SIMILARITY} * n_b")
    flipped = " + ".join(f"bit_count(parity_a[{i}] ^ parity_b[{i}])" for i in range(PARITY_WORDS))
    close = F.expr(f"({flipped}) * (100 + {SIMILARITY}) <= (100 - {SIMILARITY}) * (n_a + n_b)")
    pairs = a.join(b, (a.shingle == b.shingle) & F.expr("component_a <> component_b") & sizes & close)
    return pairs.select(F.least("node_a", "node_b").alias("a"), F.greatest("node_a", "node_b").alias("b")).distinct()


def _joined_components(found: DataFrame, links: DataFrame) -> DataFrame:
    """``found`` (``node, component``) after further ``links``, for which whole components serve as nodes."""
    known = found.unionByName(links.select(F.explode(F.array("a", "b")).alias("node")).distinct().join(found, "node", "left_anti").withColumn("component", F.col("node")))
    a, b = (known.select(F.col("node").alias(end), F.col("component").alias(f"component_{end}")) for end in "ab")
    joined = smallest_reachable(links.join(a, "a").join(b, "b"), "component_a", "component_b")
    joined = joined.select(F.col("node").alias("component"), F.col("component").alias("smallest"))
    return known.join(joined, "component", "left").select("node", F.coalesce("smallest", "component").alias("component"))


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per row of ``docs``: ``key, n_shingles, component_id, kept``.

    Documents are linked when they share at least 75 % of the distinct five-word shingles
    of both; a text of fewer words is one shingle.  ``component_id`` is the smallest key
    that links lead to, the document's own included, and ``kept`` marks the row with that
    key.  Texts that are null or without words have no shingles and no links.  Rows with a
    null key are their own component and are kept.
    """
    tables = ScratchTables(docs.sparkSession, "near-duplicates")
    texts = docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"))
    schema = "key long, n_shingles long, name binary, left array<long>, right array<long>"
    sketches = tables.save(texts.mapInArrow(_sketch, schema), "sketches")
    worded = sketches.where("name IS NOT NULL AND key IS NOT NULL")
    # Equal sets are one node, named by its smallest key.
    classes = tables.save(worded.groupBy("name").agg(F.min("key").alias("node"), F.count(F.lit(1)).alias("n")), "classes")
    heads = worded.join(classes.select("name", F.col("node").alias("key")), ["name", "key"])
    keys = _buckets(heads, tables).repartition("bucket")
    ends = keys.groupBy("bucket").agg(F.min("node").alias("low"), F.max("node").alias("high")).where("low < high")
    shared = tables.save(keys.join(ends, "bucket"), "shared")
    nodes = shared.select(F.col("node").alias("key")).distinct()
    sets = texts.join(nodes, "key", "left_semi").mapInArrow(_sets, "node long, shingles array<long>, parity array<long>")
    sets = tables.save(sets, "sets")

    tried = shared.select("node", F.explode(F.array("low", "high")).alias("other")).where("node <> other")
    tried = tables.save(tried.select(F.least("node", "other").alias("a"), F.greatest("node", "other").alias("b")).distinct(), "tried")
    links = tables.save(_confirmed(tried, sets), "links")
    found = tables.save(smallest_reachable(links, "a", "b"), "found")

    members = shared.join(found, "node", "left").select("bucket", "node", F.coalesce("component", "node").alias("component"))
    members = tables.save(members, "members")
    mixed = members.groupBy("bucket").agg(F.min("component").alias("c"), F.max("component").alias("d")).where("c < d")
    open_nodes = members.join(mixed.select("bucket"), "bucket", "left_semi").select("node", "component").distinct()
    rest = _sharing_rare_shingles(sets.join(open_nodes, "node"), tables).join(tried, ["a", "b"], "left_anti")
    more = tables.save(_confirmed(rest, sets), "more")
    if not more.isEmpty():
        found = tables.save(_joined_components(found, more), "joined")

    placed = classes.join(found, "node", "left").select("name", "node", "n", F.coalesce("component", "node").alias("component"))
    placed = tables.save(placed.where("n > 1 OR component <> node").select("name", "component"), "placed")
    rows = sketches.select("key", "n_shingles", "name").join(placed, "name", "left")
    component = F.when(F.col("key").isNotNull(), F.coalesce("component", "key"))
    return rows.select(F.col("key").alias(key), "n_shingles", component.alias("component_id"), component.eqNullSafe(F.col("key")).alias("kept"))


def drop_near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with one document of each group of near-duplicates, the one with the smallest key.

    A null key comes after all others.  Rows equal in key and text count as copies too,
    whatever the text; rows that share only the key do not.
    """
    tables = ScratchTables(docs.sparkSession, "drop-near-duplicates")
    keyed = docs.withColumn("_row", row_key(key, text))
    judged = tables.save(near_duplicates(keyed, "_row", text).select("_row", "component_id", "kept"), "judged")
    copies = judged.where("NOT kept").select("_row", "component_id")
    members = copies.unionByName(copies.select(F.col("component_id").alias("_row"), "component_id")).distinct()
    members = tables.save(keyed.select("_row", F.col(key).alias("id")).join(members, "_row"), "members")
    first = members.groupBy("component_id").agg(F.min_by("_row", F.struct(F.col("id").isNull(), "id", "_row")).alias("first"))
    dropped = members.join(tables.save(first, "first"), "component_id").where("_row <> first").select("_row")
    kept = keyed.join(tables.save(dropped, "dropped"), "_row", "left_anti")
    repeated = tables.save(judged.groupBy("_row").count().where("count > 1").select("_row"), "repeated")
    if not repeated.isEmpty():
        kept = kept.join(repeated, "_row", "left_anti").unionByName(kept.join(repeated, "_row", "left_semi").dropDuplicates(["_row"]))
    return kept.drop("_row")
