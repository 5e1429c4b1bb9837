"""Connected components of an undirected graph held as a table of links.

Alternates two steps until nothing changes.  Every link points from a larger node
(``child``) to a smaller one (``parent``):

- *Reach over*: the child of a link moves to its parent's own smallest parent.
- *Gather*: all parents of one child are linked to the smallest of them.

Both keep components as they are, and together they turn each into a star around its
smallest node.  Rounds grow with the logarithm of the longest path, so a chain of
thousands of nodes takes about a dozen.  The parents are written before the links meet
them, so that adaptive execution can split the links of a hub.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from socialpulse.sources.scratch import ScratchTables


def _smallest_parent(links: DataFrame, node: str) -> DataFrame:
    return links.groupBy(F.col("child").alias(node)).agg(F.min("parent").alias("smallest"))


def _fingerprint(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count(F.lit(1)), F.expr("bit_xor(xxhash64(child, parent))")).first())


def smallest_reachable(links: DataFrame, a: str, b: str) -> DataFrame:
    """``node, component``: the smallest node that each linked node can reach.

    ``a`` and ``b`` name the two ends of a link, of any ordered type.  Links with a
    null end are ignored; a node that only links to itself is its own component.
    """
    tables = ScratchTables(links.sparkSession, "components")
    ends = links.select(F.col(a).alias("a"), F.col(b).alias("b")).where("a IS NOT NULL AND b IS NOT NULL")
    alone = tables.save(ends.where("a = b").select(F.col("a").alias("node")).distinct(), "alone")
    links = ends.where("a <> b").select(F.greatest("a", "b").alias("child"), F.least("a", "b").alias("parent"))
    links = tables.save(links.distinct(), "links")
    before = _fingerprint(links)
    while before[0]:
        parents = tables.save(_smallest_parent(links, "parent"), "parents")
        reached = links.join(parents, "parent", "left").select("child", F.coalesce("smallest", "parent").alias("parent"))
        parents = _smallest_parent(reached, "child")
        siblings = reached.join(parents, "child").where("parent <> smallest")
        links = parents.select("child", F.col("smallest").alias("parent")).unionByName(
            siblings.select(F.col("parent").alias("child"), F.col("smallest").alias("parent"))
        )
        links = tables.save(links.distinct(), "links")
        after = _fingerprint(links)
        if after == before:
            break
        before = after
    members = links.select(F.col("child").alias("node"), F.col("parent").alias("component"))
    roots = links.select(F.col("parent").alias("node")).distinct().withColumn("component", F.col("node"))
    found = members.unionByName(roots)
    return found.unionByName(alone.join(found, "node", "left_anti").withColumn("component", F.col("node")))
