"""Follow and block graphs: followers, mutual pairs, suggestions, reach of posts, components and PageRank.

Edges come from distinct valid follow lines (``action`` create) from ``repo`` to the
string ``record.subject``, self-follows excluded; repeated edges are one edge.

PageRank keeps one row per node and joins it with the edge table once per round.  Each
round's state is written to the session's checkpoint folder, so a lost executor
recomputes at most one round and plans stay small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from socialpulse.functions.records import string_field
from socialpulse.operators.components import smallest_reachable
from socialpulse.operators.ranking import top_k, top_k_per_group
from socialpulse.operators.staging_sql import STAGED_EVENTS_CTE
from socialpulse.sources.event_log import valid_lines
from socialpulse.sources.scratch import ScratchTables


def subject_edges(lines: DataFrame, kind: str, action: str | None = None) -> DataFrame:
    """Distinct ``src, dst`` edges of lines of ``kind`` whose subject is a string."""
    subject = string_field(F.col("record"), "$.subject")
    # Edges are de-duplicated below, which also collapses copies of a line.
    rows = valid_lines(lines, "event_name", "action", "repo", subject.alias("subject"), deduplicate=False)
    keep = (F.col("event_name") == kind) & F.col("repo").isNotNull() & F.col("subject").isNotNull()
    if action is not None:
        keep = keep & (F.col("action") == action)
    return rows.where(keep).select(F.col("repo").alias("src"), F.col("subject").alias("dst")).distinct()


def follow_edges(lines: DataFrame) -> DataFrame:
    """Distinct follow edges ``src -> dst`` without self-follows."""
    return subject_edges(lines, "follow", "create").where(F.col("src") != F.col("dst"))


def follower_counts(edges: DataFrame, accounts: DataFrame) -> DataFrame:
    """Per followed account: distinct followers and whether it is in the accounts table."""
    counts = edges.groupBy(F.col("dst").alias("user_id")).agg(F.count(F.lit(1)).alias("followers"))
    known = accounts.select(F.col("did").alias("user_id")).distinct().withColumn("_known", F.lit(True))
    return counts.join(known, "user_id", "left").select(
        "user_id", "followers", F.coalesce("_known", F.lit(False)).alias("in_accounts")
    )


def mutual_follows(edges: DataFrame) -> DataFrame:
    """Unordered pairs following each other: ``user_a < user_b`` in code-point order."""
    forward = edges.where(F.col("src") < F.col("dst")).select(F.col("src").alias("user_a"), F.col("dst").alias("user_b"))
    backward = edges.where(F.col("src") > F.col("dst")).select(F.col("dst").alias("user_a"), F.col("src").alias("user_b"))
    return forward.join(backward, ["user_a", "user_b"])


def most_blocked_accounts(lines: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` accounts blocked by the most distinct accounts (ties by account)."""
    blocks = subject_edges(lines, "block")
    counts = blocks.groupBy(F.col("dst").alias("user_id")).agg(F.count(F.lit(1)).alias("blockers"))
    return top_k(counts, k, F.desc("blockers"), F.asc("user_id"))


def follow_suggestions(edges: DataFrame, blocks: DataFrame, k: int = 10) -> DataFrame:
    """``user_id, rank, suggested_id, common_follows``: up to ``k`` accounts that each account could follow next.

    A candidate is followed by accounts that the user follows, and ranks by how many do (ties
    by id).  Accounts already followed, and pairs with a block either way, are left out.
    Every path over two follows counts.  The edges are written first, so that adaptive
    execution can split the join where one account has very many followers.
    """
    edges = ScratchTables(edges.sparkSession, "suggestions").save(edges.select("src", "dst"), "edges")
    onward = edges.select(F.col("src").alias("via"), F.col("dst").alias("suggested_id"))
    paths = edges.select(F.col("src").alias("user_id"), F.col("dst").alias("via")).join(onward, "via")
    common = paths.where("user_id <> suggested_id").groupBy("user_id", "suggested_id").agg(F.count(F.lit(1)).alias("common_follows"))
    unwanted = edges.unionByName(blocks.select("src", "dst")).unionByName(blocks.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    unwanted = unwanted.select(F.col("src").alias("user_id"), F.col("dst").alias("suggested_id"))
    candidates = common.join(unwanted, ["user_id", "suggested_id"], "left_anti")
    ranked = top_k_per_group(candidates, ["user_id"], k, F.desc("common_follows"), F.asc("suggested_id"))
    return ranked.select("user_id", "rank", "suggested_id", "common_follows")


def post_reach(posts: DataFrame, reposts: DataFrame, edges: DataFrame) -> DataFrame:
    """``author, path, reposters, follower_reach, reach`` of each post in ``posts`` (``author, path``).

    ``reposts`` (``repo, uri``) names who shared which address and ``edges`` who follows
    whom.  ``reach`` counts the distinct accounts, other than the author, that follow the
    author or a reposter.  A post that nobody shared reaches just its author's followers, so
    followers are listed one by one only for shared posts.
    """
    tables = ScratchTables(posts.sparkSession, "post-reach")
    edges = tables.save(edges.select(F.col("dst").alias("sharer"), F.col("src").alias("follower")), "edges")
    posts = posts.select("author", "path", F.concat(F.lit("at://"), "author", F.lit("/"), "path").alias("uri")).distinct()
    shared = posts.join(reposts.select("uri", F.col("repo").alias("sharer")).distinct(), "uri").where("sharer <> author")
    shared = tables.save(shared.select("author", "path", "sharer"), "shared")
    reposters = shared.groupBy("author", "path").agg(F.count(F.lit(1)).alias("reposters"))
    # The author's own followers are counted below; here only those that reposters add.
    added = shared.join(edges, "sharer").where("follower <> author").select("author", "path", "follower").distinct()
    own = edges.select(F.col("sharer").alias("author"), "follower")
    added = added.join(own, ["author", "follower"], "left_anti").groupBy("author", "path").agg(F.count(F.lit(1)).alias("added"))
    followers = edges.groupBy(F.col("sharer").alias("author")).agg(F.count(F.lit(1)).alias("follower_reach"))
    found = posts.join(followers, "author", "left").join(reposters.join(added, ["author", "path"], "left"), ["author", "path"], "left")
    found = found.fillna(0, ["reposters", "follower_reach", "added"])
    return found.select("author", "path", "reposters", "follower_reach", (F.col("follower_reach") + F.col("added")).alias("reach"))


def connected_components(edges: DataFrame) -> DataFrame:
    """``user_id, component``: the smallest id of each node's undirected component."""
    found = smallest_reachable(edges, "src", "dst")
    return found.select(F.col("node").alias("user_id"), "component")


def page_rank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-10, max_rounds: int = 300
) -> DataFrame:
    """``user_id, rank``: PageRank of the follow graph, ranks summing to one.

    Nodes without out-edges spread their rank evenly over all nodes.  Each round is
    one join of the edge table with the current ranks, one aggregate by target and
    one small aggregate that yields both the L1 change and the next round's dangling
    mass; iteration stops when the L1 change falls below ``tolerance``.  Rounds work on
    numbers instead of user ids, which are several times as long.
    """
    spark = edges.sparkSession
    tables = ScratchTables(spark, "page-rank")
    edges = tables.save(edges.select("src", "dst"), "edges")
    users = edges.select(F.col("src").alias("user_id")).unionByName(edges.select(F.col("dst").alias("user_id"))).distinct()
    users = tables.save(users.withColumn("node", F.monotonically_increasing_id()), "users")
    numbered = edges.join(users.toDF("src", "from"), "src").join(users.toDF("dst", "to"), "dst")
    edges = tables.save(numbered.select(F.col("from").alias("src"), F.col("to").alias("dst")), "edges")
    out_degree = edges.groupBy(F.col("src").alias("node")).agg(F.count(F.lit(1)).alias("out_degree"))
    nodes = tables.save(users.select("node").join(out_degree, "node", "left").fillna(0, ["out_degree"]), "nodes")
    stats = nodes.agg(F.count(F.lit(1)), F.count(F.when(F.col("out_degree") == 0, F.lit(1)))).first()
    n, dangling_nodes = stats[0], stats[1]
    if n == 0:
        return spark.createDataFrame([], "user_id string, rank double")
    ranks = nodes.select("node", "out_degree", F.lit(1.0 / n).alias("rank"))
    dangling = dangling_nodes / n
    for _ in range(max_rounds):
        shares = (
            edges.join(ranks.where(F.col("out_degree") > 0).withColumnRenamed("node", "src"), "src")
            .select("dst", (F.col("rank") / F.col("out_degree")).alias("share"))
            .groupBy(F.col("dst").alias("node"))
            .agg(F.sum("share").alias("incoming"))
        )
        base = (1.0 - damping) / n + damping * dangling / n
        new_rank = F.lit(base) + F.lit(damping) * F.coalesce("incoming", F.lit(0.0))
        updated = ranks.join(shares, "node", "left").select("node", "out_degree", "rank", new_rank.alias("new_rank"))
        updated = tables.save(updated, "ranks")
        summary = updated.agg(
            F.sum(F.abs(F.col("new_rank") - F.col("rank"))),
            F.coalesce(F.sum(F.when(F.col("out_degree") == 0, F.col("new_rank"))), F.lit(0.0)),
        ).first()
        ranks = updated.select("node", "out_degree", F.col("new_rank").alias("rank"))
        dangling = summary[1]
        if summary[0] < tolerance:
            break
    else:
        raise RuntimeError(f"ranks still move by {summary[0]:.3g} in total after {max_rounds} rounds")
    return users.join(ranks, "node").select("user_id", "rank")


_FOLLOW_EDGES_CTE = STAGED_EVENTS_CTE + """
, edges AS (
    SELECT DISTINCT repo AS src, json_extract_string(record, '$.subject') AS dst
    FROM valid_lines
    WHERE event_name = 'follow' AND action = 'create' AND repo IS NOT NULL
      AND json_type(record, '$.subject') = 'VARCHAR' AND json_extract_string(record, '$.subject') <> repo
)
"""

FOLLOWER_COUNTS_SQL = _FOLLOW_EDGES_CTE + """
SELECT dst AS user_id, count(*) AS followers, dst IN (SELECT did FROM accounts) AS in_accounts
FROM edges GROUP BY dst
"""

MUTUAL_FOLLOWS_SQL = _FOLLOW_EDGES_CTE + """
SELECT e.src AS user_a, e.dst AS user_b FROM edges e JOIN edges r ON r.src = e.dst AND r.dst = e.src
WHERE e.src < e.dst
"""

MOST_BLOCKED_ACCOUNTS_SQL = STAGED_EVENTS_CTE + """
SELECT json_extract_string(record, '$.subject') AS user_id, count(DISTINCT repo) AS blockers
FROM valid_lines
WHERE event_name = 'block' AND repo IS NOT NULL AND json_type(record, '$.subject') = 'VARCHAR'
GROUP BY 1 ORDER BY blockers DESC, user_id LIMIT 10
"""

FOLLOW_SUGGESTIONS_SQL = _FOLLOW_EDGES_CTE + """
, blocks AS (
    SELECT DISTINCT repo AS src, json_extract_string(record, '$.subject') AS dst FROM valid_lines
    WHERE event_name = 'block' AND repo IS NOT NULL AND json_type(record, '$.subject') = 'VARCHAR'
),
candidates AS (
    SELECT a.src AS user_id, c.dst AS suggested_id, count(*) AS common_follows
    FROM edges a JOIN edges c ON c.src = a.dst AND c.dst <> a.src
    GROUP BY ALL
),
ranked AS (
    SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY common_follows DESC, suggested_id) AS rank,
           suggested_id, common_follows
    FROM candidates
    WHERE (user_id, suggested_id) NOT IN (SELECT (src, dst) FROM edges)
      AND (user_id, suggested_id) NOT IN (SELECT (src, dst) FROM blocks)
      AND (suggested_id, user_id) NOT IN (SELECT (src, dst) FROM blocks)
)
SELECT * FROM ranked WHERE rank <= 10
"""

POST_REACH_SQL = _FOLLOW_EDGES_CTE + """
, written AS (SELECT DISTINCT repo AS author, path FROM valid_lines WHERE event_name = 'post' AND repo IS NOT NULL AND path IS NOT NULL),
reposted AS (
    SELECT DISTINCT w.author, w.path, l.repo AS reposter
    FROM written w JOIN valid_lines l ON json_extract_string(l.record, '$.subject.uri') = 'at://' || w.author || '/' || w.path
    WHERE l.event_name = 'repost' AND l.repo <> w.author AND json_type(l.record, '$.subject.uri') = 'VARCHAR'
),
sharers AS (SELECT * FROM reposted UNION ALL SELECT author, path, author FROM written),
reached AS (
    SELECT s.author, s.path, count(DISTINCT e.src) FILTER (e.src <> s.author) AS reach
    FROM sharers s JOIN edges e ON e.dst = s.reposter GROUP BY ALL
)
SELECT w.author, w.path,
       (SELECT count(*) FROM reposted r WHERE r.author = w.author AND r.path = w.path) AS reposters,
       (SELECT count(*) FROM edges e WHERE e.dst = w.author) AS follower_reach,
       coalesce(r.reach, 0) AS reach
FROM written w LEFT JOIN reached r ON r.author = w.author AND r.path = w.path
"""
