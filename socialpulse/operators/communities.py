"""Communities of the follow graph: groups with many links inside and few between them.

The Louvain method by whole tables.  In each round every account looks up how many of its
links lead into each neighbouring group and what modularity it would gain by moving there;
a random half of those that gain do move, since neighbours that all moved at once would
keep swapping places.  When moves stop paying, groups become the nodes of a smaller graph
and the rounds start again.  A round joins the links with one label per node and
aggregates them, so a widely followed account is no task of its own.  Its joins are merge
joins: broadcasts would pass the accounts through the driver several times a round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from socialpulse.operators.components import smallest_reachable
from socialpulse.sources.scratch import ScratchTables

#: Rounds without a better grouping after which a level ends.
PATIENCE = 2
#: Gain in modularity that counts as better.
TOLERANCE = 1e-3


def _weigh_moves(links: DataFrame, nodes: DataFrame, ends: int, turn: int) -> DataFrame:
    """``nodes`` with ``within`` (link ends that stay in the present group) and the group to go to ``next``.

    ``nodes`` holds ``node, degree, inner, label``; ``inner`` counts link ends inside the node itself.
    """
    totals = nodes.groupBy("label").agg(F.sum("degree").alias("total"))
    near = links.join(nodes.select(F.col("node").alias("dst"), "label").hint("merge"), "dst").select(F.col("src").alias("node"), "label", "weight")
    # The present group is an option even for a node without links into it.
    near = near.unionByName(nodes.select("node", "label", F.lit(0).cast("long").alias("weight")))
    options = near.groupBy("node", "label").agg(F.sum("weight").alias("weight")).join(totals.hint("merge"), "label")
    options = options.withColumnRenamed("label", "option").join(nodes.hint("merge"), "node")
    stays = F.col("option") == F.col("label")
    others = F.col("total") - F.when(stays, F.col("degree")).otherwise(0)
    options = options.withColumn("score", F.col("weight") - F.col("degree") * others / F.lit(float(ends)))
    best = options.groupBy("node", "degree", "inner", "label").agg(
        F.max(F.struct("score", "option")).alias("best"),
        F.max(F.when(stays, F.col("score"))).alias("present"),
        F.max(F.when(stays, F.col("weight"))).alias("within"),
    )
    moves = (F.col("best.score") > F.col("present") + 1e-9) & (F.pmod(F.xxhash64("node", F.lit(turn)), F.lit(2)) == 0)
    return best.select("node", "degree", "inner", "label", "within", F.when(moves, F.col("best.option")).otherwise(F.col("label")).alias("next"))


def _modularity(weighed: DataFrame, ends: int) -> float:
    groups = weighed.groupBy("label").agg(F.sum(F.col("inner") + F.col("within")).alias("inside"), F.sum("degree").alias("total"))
    share = F.col("total") / F.lit(float(ends))
    return groups.agg(F.sum(F.col("inside") / F.lit(float(ends)) - share * share)).first()[0]


def _settle(links: DataFrame, nodes: DataFrame, ends: int, tables: ScratchTables) -> tuple[DataFrame, float]:
    """Move nodes between groups until that no longer pays; the best grouping met and its modularity."""
    best, best_name, best_score, turn, since = None, None, float("-inf"), 0, 0
    while since < PATIENCE:
        name = f"round-{turn}"
        weighed = tables.save(_weigh_moves(links, nodes, ends, turn), name)
        score = _modularity(weighed, ends)
        since = 0 if score > best_score + TOLERANCE else since + 1
        earlier = f"round-{turn - 1}"
        if score > best_score:
            if best_name not in (None, earlier):
                tables.drop(best_name)
            best, best_name, best_score = weighed, name, score
        if turn and earlier != best_name:
            tables.drop(earlier)
        nodes = weighed.select("node", "degree", "inner", F.col("next").alias("label"))
        turn += 1
    return tables.save(best.select("node", "degree", "inner", "within", "label"), "settled"), best_score


def follow_communities(edges: DataFrame) -> DataFrame:
    """``user_id, community, members``: one group per account of the follow graph (``src, dst``).

    Two accounts are linked once when either follows the other.  ``community`` is the
    smallest id of the group.  Members of a group reach each other over links inside it: a
    group that falls apart is split, which never lowers modularity.
    """
    tables = ScratchTables(edges.sparkSession, "communities")
    pairs = edges.select(F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b")).where("a <> b").distinct()
    pairs = tables.save(pairs, "pairs")
    links = pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
    links = tables.save(links.select(F.col("a").alias("src"), F.col("b").alias("dst"), F.lit(1).cast("long").alias("weight")), "links")
    ends = links.count()
    nodes = links.groupBy(F.col("src").alias("node")).agg(F.sum("weight").alias("degree"))
    nodes = nodes.select("node", "degree", F.lit(0).cast("long").alias("inner"), F.col("node").alias("label"))
    members = nodes.select(F.col("node").alias("user_id"), F.col("node").alias("label"))
    reached = float("-inf")
    while ends:
        settled, score = _settle(links, nodes, ends, tables)
        labels = settled.select("node", F.col("label").alias("group"))
        members = members.join(labels, members["label"] == labels["node"]).select("user_id", F.col("group").alias("label"))
        members = tables.save(members, "members")
        if score <= reached + TOLERANCE:
            break
        reached = score
        merged = links.join(labels.toDF("src", "a"), "src").join(labels.toDF("dst", "b"), "dst").where("a <> b")
        links = tables.save(merged.groupBy(F.col("a").alias("src"), F.col("b").alias("dst")).agg(F.sum("weight").alias("weight")), "links")
        nodes = settled.groupBy(F.col("label").alias("node")).agg(
            F.sum("degree").alias("degree"), F.sum(F.col("inner") + F.col("within")).alias("inner")
        )
        nodes = tables.save(nodes.withColumn("label", F.col("node")), "nodes")
    inside = pairs.join(members.toDF("a", "of_a"), "a").join(members.toDF("b", "of_b"), "b").where("of_a = of_b").select("a", "b")
    alone = members.select(F.col("user_id").alias("a"), F.col("user_id").alias("b"))
    found = tables.save(smallest_reachable(inside.unionByName(alone), "a", "b").toDF("user_id", "community"), "found")
    return found.join(found.groupBy("community").agg(F.count(F.lit(1)).alias("members")), "community").select("user_id", "community", "members")
