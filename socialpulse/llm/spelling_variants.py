"""Groups spelling variants of frequent words: words that one edit turns into each other.

Words are rows of padded code-point matrices.  Two words are one inserted, deleted or
replaced code point apart when their lengths differ by one at most and their common prefix
and common suffix together reach the longer length less one.

Only words that can be that close are laid side by side.  An edit leaves all but one of
three segments of a word as they are, so near words agree on the rest: the letters before
the edited segment and those after it.  Words are gathered by each such pair of prefix and
suffix, and a gathering is cut into blocks, so that one comparison (a tile) holds two blocks
at most however many words share a beginning or an ending.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from socialpulse.llm.common import ascii_lower
from socialpulse.sources.scratch import ScratchTables

LETTERS = "A-Za-zÀ-ÿ"
#: Code points that a word has at least, and how often it occurs at least.
LEAST_LENGTH = 7
LEAST_COUNT = 2
#: A word is a variant of a near one that is so many times as frequent.
TIMES = 10

SEGMENTS = 3
#: Words in a block on average, fewer when they are very long.
BLOCK_WORDS = 256
_BLOCK_LETTERS = 1 << 20
#: Entries of the matrices that are compared at once.
_CELLS = 1 << 21


def word_counts(docs: DataFrame, text: str = "text", least_length: int = LEAST_LENGTH, least_count: int = LEAST_COUNT) -> DataFrame:
    """``word, n``: how often each run of Latin letters occurs in all texts, A-Z lower-cased."""
    runs = F.split(ascii_lower(F.col(text)), f"[^{LETTERS}]+")
    words = docs.select(F.explode(runs).alias("word")).where(F.char_length("word") >= least_length)
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= least_count)


def _segment_start(shorter, segment: int):
    """Where a segment begins in a word, or in the shorter of two words."""
    return shorter * segment // SEGMENTS


def _gatherings(words: DataFrame) -> DataFrame:
    """``word, n, shorter, segment, around``: what each word keeps when an edit falls into a segment.

    ``shorter`` is the length of the shorter of two near words, the word's own or one less;
    ``around`` is a hash of the letters outside the segment.
    """
    length = F.char_length("word")
    sized = words.select("word", "n", F.explode(F.array(length, length - 1)).alias("shorter")).where("shorter > 0")

    def around(segment: int) -> Column:
        before = F.expr(f"left(word, shorter * {segment} div {SEGMENTS})")
        after = F.expr(f"right(word, shorter - shorter * {segment + 1} div {SEGMENTS})")
        return F.struct(F.lit(segment).alias("segment"), F.xxhash64("shorter", F.lit(segment), before, after).alias("around"))

    places = F.explode(F.array(*(around(s) for s in range(SEGMENTS)))).alias("place")
    return sized.select("word", "n", F.col("shorter").cast("int").alias("shorter"), places).select("word", "n", "shorter", "place.*")


def _tiles(gathered: DataFrame, tables: ScratchTables) -> DataFrame:
    """``shorter, segment, words``: one row per pair of blocks, each word as ``second, n, word``.

    ``second`` tells the two blocks apart; it is null in a tile that compares a block with itself.
    """
    gathered = gathered.repartition("around")
    members = gathered.groupBy("around").agg(F.count(F.lit(1)).alias("members")).where("members > 1")
    gathered = tables.save(gathered.join(members, "around"), "gathered")
    in_block = F.greatest(F.lit(1), F.least(F.lit(BLOCK_WORDS), F.lit(_BLOCK_LETTERS) / (F.col("shorter") + 1))).cast("long")
    blocks = gathered.withColumn("blocks", F.ceil(F.col("members") / in_block)).withColumn("block", F.pmod(F.xxhash64("word"), "blocks"))
    paired = blocks.withColumn("other", F.explode(F.expr("sequence(0, blocks - 1)")))
    second = F.when(F.col("block") != F.col("other"), F.col("block") > F.col("other"))
    tile = paired.groupBy("around", "shorter", "segment", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))
    words = tile.agg(F.collect_list(F.struct(second.alias("second"), "n", "word")).alias("words"))
    return words.where("size(words) > 1").select("shorter", "segment", "words")


def _matrix(words: list[str], padding: int) -> tuple[np.ndarray, np.ndarray]:
    """Code points of words in rows, from the left and, reversed, from the right; rows end in ``padding``."""
    sides = []
    for side in (words, [w[::-1] for w in words]):
        text = np.array(side, dtype=np.str_)
        points = text.view(np.uint32).reshape(len(side), -1)
        points = np.hstack([points, np.zeros((len(side), 1), dtype=np.uint32)])
        points[points == 0] = padding
        sides.append(points)
    return sides[0], sides[1]


def _common(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many entries rows of ``a`` and ``b`` share from the left; their padding differs."""
    return (a != b).argmax(axis=1)


def near_pairs(words: list[str], firsts: np.ndarray, seconds: np.ndarray, shorter: np.ndarray, segment: np.ndarray) -> np.ndarray:
    """Which pairs of ``words`` are one edit apart, the first segment that it can fall into being ``segment``."""
    lengths = np.array([len(w) for w in words])
    (left_a, right_a), (left_b, right_b) = _matrix(words, 0x110000), _matrix(words, 0x110001)
    near = np.zeros(len(firsts), dtype=bool)
    step = max(1, _CELLS // left_a.shape[1])
    for start in range(0, len(firsts), step):
        part = slice(start, start + step)
        a, b, m, s = firsts[part], seconds[part], shorter[part], segment[part]
        longer = np.maximum(lengths[a], lengths[b])
        fits = (np.minimum(lengths[a], lengths[b]) == m) & (longer <= m + 1)
        prefix, suffix = _common(left_a[a], left_b[b]), _common(right_a[a], right_b[b])
        after = m - _segment_start(m, s + 1)
        here = (prefix >= _segment_start(m, s)) & (suffix >= after) & ((s == 0) | (suffix < m - _segment_start(m, s)))
        near[part] = fits & here & (prefix + suffix >= longer - 1)
    return near


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each word of a tile: how many words are near, and the most frequent of them."""
    for batch in batches:
        start = 0
        sizes = np.diff(batch.column("words").offsets.to_numpy())
        while start < batch.num_rows:
            # Small tiles go together, up to about a million pairs.
            ends = np.cumsum(sizes[start:].astype(np.int64) ** 2)
            count = max(1, int(np.searchsorted(ends, 1 << 20)))
            yield _compare_tiles(batch.slice(start, count))
            start += count


def _compare_tiles(batch: pa.RecordBatch) -> pa.RecordBatch:
    tiles, rows = batch.column("words"), batch.column("words").flatten()
    words, n = rows.field("word").to_pylist(), rows.field("n").to_numpy()
    block = rows.field("second").cast(pa.int8()).fill_null(-1).to_numpy(zero_copy_only=False)
    sizes = np.diff(tiles.offsets.to_numpy())
    begins = np.cumsum(sizes) - sizes
    of_word = np.repeat(np.arange(len(sizes)), sizes)
    # Each word meets those after it in its tile.
    later = (begins + sizes)[of_word] - np.arange(len(words)) - 1
    a = np.repeat(np.arange(len(words)), later)
    b = np.arange(len(a)) - np.repeat(np.cumsum(later) - later, later) + a + 1
    across = (block[a] != block[b]) | (block[a] == -1)
    a, b = a[across], b[across]
    tile = of_word[a]
    shorter, segment = (batch.column(c).to_numpy()[tile].astype(np.int64) for c in ("shorter", "segment"))
    near = near_pairs(words, a, b, shorter, segment) if len(a) else np.zeros(0, dtype=bool)
    a, b = np.concatenate([a[near], b[near]]), np.concatenate([b[near], a[near]])
    found: dict[int, list] = {}
    for i, j in zip(a.tolist(), b.tolist()):
        rank = (-int(n[j]), words[j])
        entry = found.setdefault(i, [0, rank])
        entry[0] += 1
        entry[1] = min(entry[1], rank)
    columns = [
        pa.array([words[i] for i in found], pa.string()),
        pa.array([e[0] for e in found.values()], pa.int64()),
        pa.array([-e[1][0] for e in found.values()], pa.int64()),
        pa.array([e[1][1] for e in found.values()], pa.string()),
    ]
    return pa.RecordBatch.from_arrays(columns, names=["word", "n_near", "form_n", "form"])


def _roots(forms: DataFrame, tables: ScratchTables) -> DataFrame:
    """``word, root``: where the ``forms`` (``word, form``) lead to.  Each round doubles the steps that were followed.

    A form is many times as frequent as its word, so chains are short and never circular.
    """
    roots = tables.save(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = tables.save(roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "moved")
        roots = tables.save(moved.select("word", "root"), "roots")
        if moved.where("moved").isEmpty():
            return roots


def spelling_variants(counts: DataFrame, times: int = TIMES) -> DataFrame:
    """One row per word of ``counts`` (``word, n``, each word once): ``word, form, root, n, n_near, form_n``.

    ``n_near`` counts the words one edit away.  ``form`` is the most frequent of them (of
    equals the smallest in code-point order) when it is ``times`` as frequent as the word,
    and ``root`` is where the forms lead to, the word itself without one.  Null and empty
    words are left out.
    """
    tables = ScratchTables(counts.sparkSession, "spelling-variants")
    counts = tables.save(counts.where("word <> ''").select("word", "n"), "counts")
    tiles = _tiles(_gatherings(counts), tables)
    near = tiles.mapInArrow(_compare, "word string, n_near long, form_n long, form string")
    best = F.min_by(F.struct("form", "form_n"), F.struct(-F.col("form_n"), "form")).alias("best")
    near = near.groupBy("word").agg(F.sum("n_near").alias("n_near"), best)
    is_form = F.col("best.form_n") >= times * F.col("n")
    found = counts.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), *(F.when(is_form, F.col(f"best.{c}")).alias(c) for c in ("form", "form_n"))
    )
    found = tables.save(found, "found")
    roots = _roots(found.where("form IS NOT NULL"), tables)
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
