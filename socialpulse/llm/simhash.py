"""Near-duplicate documents by SimHash, found through an index of fingerprint bytes.

Fingerprints of 64 bits that differ in at most two bits differ in at most two of their
eight bytes, so they agree in at least four of the first six.  The index lists every
fingerprint under each four of those byte positions and their values.  For pairs that meet
there the equal bytes at all eight positions are tallied, pairs with fewer than six are
passed over, and the bits of the others are compared.

Large groups of similar texts crowd into the same lists.  Members of a long list are not
paired; they are listed under all values one bit away from them instead.  Two fingerprints
differ in at most two bits exactly when they share such a value, so linking each to the
smallest one there joins what pairs would have joined.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from socialpulse.operators.components import smallest_reachable
from socialpulse.sources.scratch import ScratchTables

SHINGLE_WORDS = 3
SEED = 42
#: Bits in which linked fingerprints may differ.
MOST_BITS = 2
#: Members of a list that are paired with each other; those of longer lists are linked through shared neighbours.
MOST_PAIRED = 64

_PIECE_BYTES = 1 << 20
_SPACE = re.compile(rb"[\x20\x09-\x0D]")
_BYTES = np.arange(8) * 256
_BITS_OF_BYTE = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(np.int64)


def _word_lists(raw: bytes) -> Iterator[list[bytes]]:
    """The words of a text in lists of bounded size; a text is only cut between words."""
    start = 0
    while start < len(raw):
        gap = _SPACE.search(raw, start + _PIECE_BYTES)
        end = gap.end() if gap else len(raw)
        yield raw[start:end].lower().split()
        start = end


def fingerprint(text: bytes | None) -> int:
    """The SimHash of a UTF-8 text: a bit is set when it is in over half of the shingles' hashes.

    Shingles are runs of three words with A-Z lower-cased, repeats included; fewer words are
    one shingle, and a text without words has fingerprint zero.
    """
    found, shingles, carried = np.zeros(8 * 256, dtype=np.int64), 0, []
    for words in _word_lists(text or b""):
        words = carried + words
        hashes = b"".join([xxhash.xxh64_digest(b" ".join(run), SEED) for run in zip(*(words[i:] for i in range(SHINGLE_WORDS)))])
        found += np.bincount((np.frombuffer(hashes, dtype=np.uint8).reshape(-1, 8) + _BYTES).ravel(), minlength=8 * 256)
        shingles += len(hashes) // 8
        carried = words[1 - SHINGLE_WORDS :]
    if not shingles:
        return xxhash.xxh64_intdigest(b" ".join(carried), SEED) if carried else 0
    bits = found.reshape(8, 256) @ _BITS_OF_BYTE
    return int.from_bytes(np.packbits(2 * bits > shingles).tobytes(), "big")


def _fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        prints = np.array([fingerprint(text.as_py()) for text in batch.column(1)], dtype=np.uint64)
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints.view(np.int64))], names=["key", "print"])


def _links(prints: DataFrame, tables: ScratchTables) -> DataFrame:
    """``a, b``: links between the distinct ``prints`` (``print``) that join all those within two bits."""
    octets = [F.expr(f"shiftright(print, {8 * i}) & 255") for i in range(8)]
    lists = [F.xxhash64(F.lit(n), *(octets[i] for i in places)) for n, places in enumerate(combinations(range(6), 4))]
    posted = prints.select("print", F.explode(F.array(*lists)).alias("list")).repartition("list")
    sizes = posted.groupBy("list").agg(F.count(F.lit(1)).alias("members")).where("members > 1")
    posted = tables.save(posted.join(sizes, "list"), "posted")

    short = posted.where(F.col("members") <= MOST_PAIRED)
    a, b = (short.select("list", F.col("print").alias(end)) for end in "ab")
    equal_bytes = " + ".join(f"int((a ^ b) & shiftleft(255L, {8 * i}) = 0)" for i in range(8))
    pairs = a.join(b, "list").where("a < b").where(f"{equal_bytes} >= {8 - MOST_BITS}").where(f"bit_count(a ^ b) <= {MOST_BITS}")

    crowded = posted.where(F.col("members") > MOST_PAIRED).select("print").distinct()
    neighbours = F.array(F.col("print"), *(F.expr(f"print ^ shiftleft(1L, {i})") for i in range(64)))
    near = tables.save(crowded.select("print", F.explode(neighbours).alias("value")), "neighbours")
    smallest = near.groupBy("value").agg(F.min("print").alias("b"), F.max("print").alias("most")).where("b < most")
    through = near.join(smallest, "value").where("print <> b").select(F.col("print").alias("a"), "b")
    return pairs.select("a", "b").unionByName(through).distinct()


def simhash_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per row of ``docs``: ``key, fingerprint, component_id``.

    Documents are linked when their fingerprints (16 hexadecimal digits) differ in at most
    two bits.  ``component_id`` is the smallest key that links lead to, the document's own
    included.  Null texts and texts without words have fingerprint zero and are linked like
    any other.  A row without a key links others too, but is never the smallest.
    """
    tables = ScratchTables(docs.sparkSession, "simhash")
    texts = docs.select(F.col(key).alias("key"), F.col(text).cast("binary").alias("text"))
    kind = texts.schema["key"].dataType.simpleString()
    rows = tables.save(texts.mapInArrow(_fingerprints, f"key {kind}, print long"), "fingerprints")
    classes = tables.save(rows.groupBy("print").agg(F.min("key").alias("smallest")), "classes")
    links = tables.save(_links(classes.select("print"), tables), "links")
    joined = smallest_reachable(links, "a", "b").withColumnRenamed("node", "print")
    placed = classes.join(joined, "print", "left").withColumn("component", F.coalesce("component", "print"))
    placed = tables.save(placed, "placed")
    firsts = placed.groupBy("component").agg(F.min("smallest").alias("component_id"))
    named = tables.save(placed.join(firsts, "component").select("print", "component_id"), "named")
    digits = F.lower(F.lpad(F.hex("print"), 16, "0"))
    return rows.join(named, "print").select(F.col("key").alias(key), digits.alias("fingerprint"), "component_id")
