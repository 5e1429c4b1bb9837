"""Language identification by compression.

A text compresses best with a dictionary of text in its own language.  Each language gets
a raw-content zstandard dictionary of sample texts; a text is compressed with each in
turn, and the smallest result names the language.  Texts go through whole, in short
pieces, so that the dictionary and not the text's own earlier part does the work.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from socialpulse.sources.scratch import ScratchTables

#: Documents per language from which a dictionary is cut, the most characters of each, and the dictionary's bytes.
SAMPLE_DOCUMENTS = 200
PART_CHARACTERS = 768
DICTIONARY_BYTES = 48 * 1024
PIECE_BYTES = 4096
#: Parts that are ranked for each that a dictionary takes.
DRAWN = 5
#: Level 7 searches far enough for the short matches that tell languages apart.
LEVEL = 7
#: Share of the smallest size by which the next larger must exceed it to count as certain.
MARGIN = 0.01
UNKNOWN = "und"
_not_letters = re.compile(r"[\W\d_]+")


def letters_only(text: str) -> bytes:
    """Lower-cased words between single spaces: signs and digits tell nothing about the language."""
    return f" {_not_letters.sub(' ', text.lower())} ".encode("utf-8", "replace")


def _equal_shares(parts: list[bytes], total: int) -> bytes:
    """``parts`` joined within ``total`` bytes; what short ones leave over goes to the longer ones."""
    shares = []
    for n, part in enumerate(sorted(parts, key=len)):
        shares.append(part[: total // (len(parts) - n)])
        total -= len(shares[-1])
    return b"".join(shares)


def language_dictionaries(labelled: DataFrame, text: str, lang: str) -> dict[str, bytes]:
    """Sample text of each language; every sampled document gives an equal part, from any place in it.

    The place follows from a hash of the text, so copies give equal parts, which count
    once.  Parts are drawn by their hash, ``SAMPLE_DOCUMENTS`` of a language at most, so a
    rerun draws the same ones.  Collects at most ``PART_CHARACTERS`` of each.
    """
    tables = ScratchTables(labelled.sparkSession, "language-id")
    known = labelled.where(F.col(lang).isNotNull())
    places = F.greatest(F.length(text) - PART_CHARACTERS, F.lit(0)) + 1
    part = F.col(text).substr((F.pmod(F.xxhash64(text), places) + 1).cast("int"), F.lit(PART_CHARACTERS))
    parts = known.select(F.col(lang).alias("lang"), part.alias("part")).where(F.col("part").rlike(r"\p{L}"))
    parts = parts.withColumn("hash", F.xxhash64("part"))
    # Ranking needs a few times the parts that stay, not all of them: the others are passed over where they are read.
    sizes = tables.save(parts.groupBy("lang").agg(F.approx_count_distinct("hash").alias("texts")), "sizes")
    drawn = F.pmod("hash", F.lit(1 << 52)) / F.lit(float(1 << 52)) * F.col("texts") < DRAWN * SAMPLE_DOCUMENTS
    few = parts.join(F.broadcast(sizes), "lang").where(drawn).select("lang", "hash", "part").distinct()
    order = F.row_number().over(Window.partitionBy("lang").orderBy("hash", "part"))
    sample = few.withColumn("n", order).where(F.col("n") <= SAMPLE_DOCUMENTS).select("lang", "n", "part")
    found: dict[str, list[bytes]] = {}
    for row in tables.save(sample, "sample").orderBy("lang", "n").toLocalIterator():
        found.setdefault(row["lang"], []).append(letters_only(row["part"]))
    return {name: _equal_shares(texts, DICTIONARY_BYTES) for name, texts in found.items()}


def identify_languages(docs: DataFrame, dictionaries: dict[str, bytes], key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row of ``docs``: ``key, lang_pred, score, certain``.

    ``lang_pred`` is the language whose dictionary compresses the text best (ties: the
    first by name), or ``und`` when the text is null or has no letter.  ``score`` is its
    share of the likelihood that the sizes stand for, 0 for ``und``.  ``certain`` is false
    where the next language comes within ``MARGIN``: callers that would rather reject a
    text than guess keep the certain rows only.  Without dictionaries all texts are ``und``.
    """
    names = sorted(dictionaries)
    contents = [dictionaries[n] for n in names]

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import zstandard

        packers = []
        for content in contents:
            words = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            words.precompute_compress(level=LEVEL)
            packers.append(zstandard.ZstdCompressor(dict_data=words, level=LEVEL, write_content_size=False, write_dict_id=False))
        for batch in batches:
            best, scores, certain = [], [], []
            for value in batch.column(1):
                value = value.as_py()
                if not value or not packers or not any(map(str.isalpha, value)):
                    best.append(UNKNOWN), scores.append(0.0), certain.append(False)
                    continue
                raw = letters_only(value)
                pieces = [raw[i : i + PIECE_BYTES] for i in range(0, len(raw), PIECE_BYTES)]
                sizes = np.array([sum(len(p.compress(x)) for x in pieces) for p in packers], dtype=float)
                order = np.argsort(sizes, kind="stable")
                best.append(names[order[0]])
                scores.append(float(1 / np.exp2(np.maximum(sizes[order[0]] - sizes, -1000)).sum()))
                certain.append(len(sizes) == 1 or bool(sizes[order[1]] - sizes[order[0]] > MARGIN * sizes[order[0]]))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(best, pa.string()), pa.array(scores, pa.float64()), pa.array(certain, pa.bool_())],
                names=[key, "lang_pred", "score", "certain"],
            )

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(key, text).mapInArrow(predict, f"`{key}` {kind}, lang_pred string, score double, certain boolean")
