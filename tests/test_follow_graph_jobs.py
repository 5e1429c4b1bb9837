"""Suggestions, reach, communities and metric revisions: against plain SQL and small invented logs."""

import pytest

from socialpulse.operators import activity, graph
from socialpulse.operators.communities import follow_communities
from socialpulse.operators.posts import repost_targets, written_posts
from socialpulse.plans import jobs
from tests.helpers import event, lines_df
from tests.oracle import assert_same_rows
from tests.test_against_sql import FOLDERS, _folder


@pytest.mark.parametrize("folder", FOLDERS)
def test_jobs_match_sql(spark, folder):
    root = _folder(folder)
    assert_same_rows(jobs.follow_suggestions(spark, root), root, graph.FOLLOW_SUGGESTIONS_SQL)
    assert_same_rows(jobs.post_reach(spark, root), root, graph.POST_REACH_SQL)
    assert_same_rows(jobs.daily_metric_revisions(spark, root), root, activity.DAILY_METRIC_REVISIONS_SQL)


def _edges(spark, *pairs):
    return spark.createDataFrame(pairs or [], "src string, dst string")


def test_suggestions_leave_out_followed_and_blocked_accounts(spark):
    edges = _edges(spark, *[("me", v) for v in "abc"], *[(v, "x") for v in "abc"], ("a", "y"), ("b", "y"), ("a", "z"), ("a", "b"), ("c", "w"), ("a", "me"))
    blocks = _edges(spark, ("y", "me"))
    mine = [tuple(r) for r in graph.follow_suggestions(edges, blocks).where("user_id = 'me'").orderBy("rank").collect()]
    assert mine == [("me", 1, "x", 3), ("me", 2, "w", 1), ("me", 3, "z", 1)]


def test_reach_counts_followers_of_reposters_once(spark):
    post, repost, follow = "app.x.feed.post/1", "app.x.feed.repost/1", "app.x.graph.follow/1"
    shared = {"subject": {"uri": f"at://ann/{post}"}}
    log = [event("2025-03-03T00:00:00", post, "ann", {"text": "hi"}), event("2025-03-03T00:00:00", post, "lone", {"text": "hi"})]
    log += [event("2025-03-03T00:00:01", repost, who, shared) for who in ("bob", "bob", "cy", "ann")]
    log += [event("2025-03-03T00:00:02", follow, a, {"subject": b}) for a, b in ["da", "db", "eb", "ec", "ab"]]
    names = {"a": "ann", "b": "bob", "c": "cy"}
    for line in log[-5:]:
        line["repo"] = names.get(line["repo"], line["repo"])
        line["record"]["subject"] = names.get(line["record"]["subject"], line["record"]["subject"])
    lines = lines_df(spark, log)
    found = graph.post_reach(written_posts(lines), repost_targets(lines), graph.follow_edges(lines)).collect()
    assert {r.author: tuple(r)[2:] for r in found} == {"ann": (2, 1, 2), "lone": (0, 0, 0)}


def _modularity(pairs, group):
    """Share of links inside groups less what chance would put there."""
    inside = sum(group[a] == group[b] for a, b in pairs) / len(pairs)
    ends = [group[v] for pair in pairs for v in pair]
    return inside - sum((ends.count(g) / len(ends)) ** 2 for g in set(ends))


def _groupings(nodes):
    """Every way to put ``nodes`` into groups."""
    if not nodes:
        yield {}
        return
    for rest in _groupings(nodes[1:]):
        for g in range(len(set(rest.values())) + 1):
            yield rest | {nodes[0]: g}


def test_communities_are_near_the_best_of_all_groupings(spark):
    pairs = [("a", "b"), ("b", "c"), ("c", "a"), ("c", "d"), ("d", "e"), ("e", "f"), ("f", "d"), ("f", "g"), ("g", "h"), ("a", "h")]
    best = max(_modularity(pairs, g) for g in _groupings(sorted({v for p in pairs for v in p})))
    found = follow_communities(_edges(spark, *pairs, ("b", "a"))).collect()
    assert _modularity(pairs, {r.user_id: r.community for r in found}) >= best - 0.05
    for r in found:
        group = [o.user_id for o in found if o.community == r.community]
        assert (r.community, r.members) == (min(group), len(group))


def test_a_ring_of_cliques_falls_into_its_cliques(spark):
    cliques = [[f"{c}{i}" for i in range(6)] for c in "abcdefgh"]
    pairs = [(v, w) for clique in cliques for v in clique for w in clique if v < w]
    pairs += [(cliques[i][0], cliques[i - 1][1]) for i in range(8)]
    found = {r.user_id: r.community for r in follow_communities(_edges(spark, *pairs)).collect()}
    assert found == {v: clique[0] for clique in cliques for v in clique}


def test_no_edges_give_no_rows(spark):
    assert follow_communities(_edges(spark)).isEmpty()
    assert graph.follow_suggestions(_edges(spark), _edges(spark)).isEmpty()
