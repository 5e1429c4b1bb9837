"""Mixing sources to target weights by Pareto order sampling.

Each source gets a target number of words.  A document is first taken as many whole
times as target over source size allows; what is left of the target is drawn without
replacement.  For the draw each document gets a random number ``u`` and an inclusion
probability ``p``, and documents are taken in order of ``u / (1 - u)`` over
``p / (1 - p)`` until the target is met.  The size of the sample is thus fixed, while
documents with a higher preference are likelier to be in it.  The odds can also follow a
document's size, as long texts fill training sequences with fewer breaks.

The order is cut without sorting a source in one task: documents fall into ranges of the
order, sums per range show in which range the cut lies, and only that range is sorted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from socialpulse.sources.scratch import ScratchTables

SOURCE_WEIGHTS = (5, 2, 1)
#: Words that the mix takes in all, as a share of the words there are.
MIX_SHARE = 1.5
MAX_COPIES = 2
#: Most by which a document's size raises or lowers its odds in production.
SIZE_EFFECT = 4.0
#: Ranges into which the order of one source is cut.
RANGES = 4096


def word_count(text: str) -> Column:
    """Runs of characters other than ASCII white space; null has none."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def _rank(odds: Column, p_odds: Column, size: Column, mean_size: Column, size_effect: float) -> Column:
    """Odds of ``u`` over odds of ``p``, which grow with a document's size against its source's mean."""
    return odds / (p_odds * F.greatest(F.least(size / mean_size, F.lit(float(size_effect))), F.lit(1 / size_effect)))


def source_targets(sizes: DataFrame, weights=SOURCE_WEIGHTS, share: float = MIX_SHARE, most: int = MAX_COPIES) -> DataFrame:
    """``source, source_size, mean_size, target``: words that each source adds to the mix.

    ``mean_size`` is that of the documents with words.

    Weights are dealt to the sources in code-point order, null last, and repeat.  Targets
    follow them, but stop at ``most`` times the source's size; the excess goes to the
    others by weight.  With the sources sorted by size over weight, those up to some
    place are full and the rest share alike, so running sums give the answer directly.
    These windows see one row per source.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.coalesce(F.avg(F.when(F.col("size") > 0, F.col("size"))), F.lit(1.0)).alias("mean_size"))
    place = F.row_number().over(Window.orderBy(F.asc_nulls_last("source")))
    totals = totals.withColumn("weight", F.get(F.array(*map(F.lit, weights)), (place - 1) % len(weights)))
    full = F.col("source_size") * F.lit(float(most))
    order = Window.orderBy(full / F.col("weight"), F.asc_nulls_last("source"))
    earlier = order.rowsBetween(Window.unboundedPreceding, -1)
    every = Window.orderBy(F.lit(1)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    left = F.sum("source_size").over(every) * F.lit(share) - F.coalesce(F.sum(full).over(earlier), F.lit(0.0))
    sharing = F.sum("weight").over(order.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    levels = totals.withColumn("full", full).withColumn("level", left / sharing)
    # The first source that does not fill up fixes the level for all after it.
    levels = levels.withColumn("open_at", F.when(F.col("level") * F.col("weight") < F.col("full"), F.row_number().over(order)))
    level = F.min_by("level", "open_at").over(every)
    return levels.select("source", "source_size", "mean_size", F.coalesce(F.least("full", level * F.col("weight")), F.col("full")).alias("target"))


def mix_sources(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    source: str = "source",
    preference: str | None = None,
    size_effect: float = 1.0,
    seed: int = 1,
) -> DataFrame:
    """``docs`` with ``size, source_size, target, copies, taken``; rows with 0 copies are not in the mix.

    ``taken`` is ``copies * size``.  Each source's sum of ``taken`` comes as near to its
    target as whole documents allow: the order is cut at the nearer side of the document
    that crosses the target, and one more document fills the gap where its size brings the
    sum nearer.  Ties in the order fall by key.  ``preference`` names a column of positive
    numbers that multiply the odds of inclusion (null: 1).  So does a document's size over the
    mean of its source, by ``size_effect`` at most and its inverse at least.  Documents without words are
    taken with 0 words.  The same input and ``seed`` give the same mix.
    """
    tables = ScratchTables(docs.sparkSession, "mix-sources")
    u = (F.pmod(F.xxhash64(F.lit(seed), F.col(key), F.col(text)), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    odds = u / (1 - u)
    if preference is not None:
        odds = odds / F.coalesce(F.col(preference).cast("double"), F.lit(1.0))
    sized = docs.withColumns({"_size": word_count(text), "_odds": odds, "_source": F.col(source), "_key": F.col(key)})
    narrow = tables.save(sized.select(F.col("_key").alias("key"), F.col("_source").alias("source"), F.col("_size").alias("size"), F.col("_odds").alias("odds")), "sizes")

    targets = source_targets(narrow)
    copies = F.coalesce(F.floor(F.col("target") / F.col("source_size")), F.lit(0))
    targets = targets.withColumn("whole", F.when(F.col("source_size") > 0, copies).otherwise(0).cast("int"))
    p = F.col("target") / F.greatest("source_size", F.lit(1)) - F.col("whole")
    targets = targets.withColumn("left", F.col("target") - F.col("whole") * F.col("source_size"))
    targets = tables.save(targets.withColumn("p_odds", F.greatest(p, F.lit(1e-12)) / F.greatest(1 - p, F.lit(1e-12))), "targets")

    # Ranks are mapped to 0..1 and cut into ranges.
    rank = _rank(F.col("odds"), F.col("p_odds"), F.col("size"), F.col("mean_size"), size_effect)
    reach = F.least((rank / (1 + rank) * RANGES).cast("int"), F.lit(RANGES - 1))
    ranked = narrow.join(targets, narrow.source.eqNullSafe(targets.source)).select(
        "key", narrow.source, "size", "left", rank.alias("rank"), reach.alias("reach")
    )
    sums = ranked.groupBy("source", "reach", "left").agg(F.sum("size").alias("words"))
    running = F.sum("words").over(Window.partitionBy("source").orderBy("reach"))
    cuts = sums.withColumn("running", running).where("running > left AND left > 0").groupBy("source")
    cuts = tables.save(cuts.agg(F.min("reach").alias("cut"), F.min_by(F.col("running") - F.col("words"), "reach").alias("before")), "cuts")

    # Documents of the range that holds the cut, in order; then one that fills the gap.
    near = ranked.join(cuts, ranked.source.eqNullSafe(cuts.source)).where("reach >= cut").select(
        "key", ranked.source, "size", "left", "rank", "reach", "cut", "before"
    )
    total = F.col("before") + F.sum("size").over(Window.partitionBy("source").orderBy("rank", "key", "size").rowsBetween(Window.unboundedPreceding, 0))
    edge = near.where("reach = cut").withColumn("total", total)
    edge = tables.save(edge.withColumn("inside", F.expr("abs(total - left) <= abs(total - size - left)")), "edge")
    # Documents without words are always inside, also after one that was left out.
    worded = F.col("inside") & (F.col("size") > 0)
    reached = edge.groupBy("source").agg(
        F.coalesce(F.max(F.when(worded, F.col("total"))), F.first("before")).alias("reached"),
        F.max_by(F.struct("rank", "key"), F.when(worded, F.struct("rank", "key"))).alias("last"),
    )
    gap = F.col("left") - F.col("reached")
    spare = near.join(reached.withColumnRenamed("source", "s"), F.col("source").eqNullSafe(F.col("s")))
    spare = spare.where(F.col("last").isNull() | (F.struct("rank", "key") > F.col("last"))).where(F.abs(gap - F.col("size")) < F.abs(gap))
    filler = spare.groupBy("source").agg(F.min_by("key", F.struct(F.abs(gap - F.col("size")), F.col("rank"), F.col("key"))).alias("key"))
    picked = edge.where("inside").select("key").unionByName(filler.select("key")).distinct()
    picked = tables.save(picked.select(F.col("key").alias("_picked")), "picked")

    plan = targets.join(cuts.withColumnRenamed("source", "s"), F.col("source").eqNullSafe(F.col("s")), "left").drop("s")
    plan = tables.save(plan.withColumnsRenamed({c: f"_{c}" for c in plan.columns}).withColumnRenamed("__source", "_source").withColumnRenamed("_source", "_plan"), "plan")
    out = sized.join(plan, F.col("_source").eqNullSafe(F.col("_plan"))).join(picked, F.col("_key") == F.col("_picked"), "left")
    rank = _rank(F.col("_odds"), F.col("_p_odds"), F.col("_size"), F.col("_mean_size"), size_effect)
    reach = F.least((rank / (1 + rank) * RANGES).cast("int"), F.lit(RANGES - 1))
    # A source whose last range is still below the target is taken whole.
    drawn = (F.col("_left") > 0) & (F.coalesce(reach < F.col("_cut"), F.lit(True)) | F.col("_picked").isNotNull())
    copies = (F.col("_whole") + drawn.cast("int")).cast("int")
    results = {"size": F.col("_size"), "source_size": F.col("_source_size"), "target": F.col("_target"), "copies": copies, "taken": copies * F.col("_size")}
    return out.select(*(docs[c] for c in docs.columns if c not in results), *(c.alias(n) for n, c in results.items()))
