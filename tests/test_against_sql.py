"""Each job against its plain-SQL statement over the smallest and the odd data folders."""

import os

import pytest

from socialpulse.operators import activity, bursts, commits, graph, likes, posts, quality, staging_sql, staging, words
from socialpulse.sources import tables
from tests.conftest import data_root
from tests.oracle import assert_same_rows, duck_rows

FOLDERS = ["sf0.001", "odd"]


def _folder(name):
    path = os.path.join(data_root(), name)
    if not os.path.exists(path):
        path = os.path.join(os.path.dirname(data_root().rstrip("/")), name)
    return path


def _cases(spark, root):
    lines = tables.event_lines(spark, root)
    acc = tables.accounts(spark, root)
    cm = tables.repo_commits(spark, root)
    st = staging.stage_events(lines)
    edges = graph.follow_edges(lines)
    return {
        "stage": (st, staging_sql.STAGE_EVENTS_SQL),
        "quarantine": (staging.quarantine_lines(lines), staging_sql.QUARANTINE_LINES_SQL),
        "likes_per_minute": (likes.likes_per_minute(st), likes.LIKES_PER_MINUTE_SQL),
        "typed_scan": (likes.likes_per_minute_typed_scan(lines), likes.LIKES_PER_MINUTE_TYPED_SCAN_SQL),
        "by_kind": (likes.events_per_minute_by_kind(st), likes.EVENTS_PER_MINUTE_BY_KIND_SQL),
        "by_namespace": (likes.likes_per_hour_by_namespace(lines), likes.LIKES_PER_HOUR_BY_NAMESPACE_SQL),
        "dedup": (likes.likes_per_minute_deduplicated(lines), likes.LIKES_PER_MINUTE_DEDUPLICATED_SQL),
        "gap_filled": (likes.likes_per_minute_gap_filled(likes.likes_per_minute(st)), likes.LIKES_PER_MINUTE_GAP_FILLED_SQL),
        "fast": (bursts.fast_likers(st), bursts.FAST_LIKERS_SQL),
        "fast_elapsed": (bursts.fast_likers(st, clock="elapsed"), bursts.FAST_LIKERS_ELAPSED_SQL),
        "fast_counts": (bursts.fast_liker_counts(st), bursts.FAST_LIKER_COUNTS_SQL),
        "episodes": (bursts.fast_liker_episodes(st), bursts.FAST_LIKER_EPISODES_SQL),
        "top_ten": (words.top_ten_words(st), words.TOP_TEN_WORDS_SQL),
        "meaningful": (words.top_meaningful_words(lines), words.TOP_MEANINGFUL_WORDS_SQL),
        "per_day_words": (words.top_words_per_day(lines), words.TOP_WORDS_PER_DAY_SQL),
        "hashtags": (words.top_hashtags_per_day(lines), words.TOP_HASHTAGS_PER_DAY_SQL),
        "dau": (activity.daily_active_users(st), activity.DAILY_ACTIVE_USERS_SQL),
        "wau": (activity.weekly_active_users(st), activity.WEEKLY_ACTIVE_USERS_SQL),
        "sticky": (activity.dau_mau_stickiness(st), activity.DAU_MAU_STICKINESS_SQL),
        "retention": (activity.seven_day_retention_by_cohort(st, acc), activity.SEVEN_DAY_RETENTION_BY_COHORT_SQL),
        "summary": (activity.user_activity_summary(st), activity.USER_ACTIVITY_SUMMARY_SQL),
        "top_liked": (posts.top_liked_posts(lines), posts.TOP_LIKED_POSTS_SQL),
        "langs": (posts.posts_per_language_per_day(lines), posts.POSTS_PER_LANGUAGE_PER_DAY_SQL),
        "followers": (graph.follower_counts(edges, acc), graph.FOLLOWER_COUNTS_SQL),
        "mutual": (graph.mutual_follows(edges), graph.MUTUAL_FOLLOWS_SQL),
        "commit_events": (commits.commits_to_events(cm), commits.COMMITS_TO_EVENTS_SQL),
        "sample": (commits.sample_commits(cm), commits.SAMPLE_COMMITS_SQL),
        "mix": (commits.commit_operation_mix(cm), commits.COMMIT_OPERATION_MIX_SQL),
        "missing_blocks": (commits.missing_block_report(cm), commits.MISSING_BLOCK_REPORT_SQL),
        "late": (quality.late_events_by_minute(lines), quality.LATE_EVENTS_BY_MINUTE_SQL),
        "inventory": (quality.record_field_inventory(lines), quality.RECORD_FIELD_INVENTORY_SQL),
    }


@pytest.mark.parametrize("folder", FOLDERS)
def test_jobs_match_sql(spark, folder):
    root = _folder(folder)
    failures = []
    for name, (df, sql) in _cases(spark, root).items():
        try:
            assert_same_rows(df, root, sql)
        except AssertionError as exc:
            failures.append(f"{name}: {exc}")
    assert not failures, "\n".join(failures)


def test_components_and_rank_against_brute_force(spark):
    root = _folder("sf0.001")
    lines = tables.event_lines(spark, root)
    edges = graph.follow_edges(lines)
    pairs = duck_rows(root, graph._FOLLOW_EDGES_CTE + "SELECT src, dst FROM edges")
    nodes = sorted({x for p in pairs for x in p})
    parent = {v: v for v in nodes}

    def find(v):
        while parent[v] != v:
            v = parent[v]
        return v

    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for v in nodes:
        groups.setdefault(find(v), []).append(v)
    want = {v: min(g) for g in groups.values() for v in g}
    assert {r.user_id: r.component for r in graph.connected_components(edges).collect()} == want

    out = {v: [b for a, b in pairs if a == v] for v in nodes}
    n = len(nodes)
    rank = {v: 1 / n for v in nodes}
    for _ in range(500):
        dangling = sum(rank[v] for v in nodes if not out[v])
        new = {v: 0.15 / n + 0.85 * dangling / n for v in nodes}
        for a in nodes:
            for b in out[a]:
                new[b] += 0.85 * rank[a] / len(out[a])
        rank = new
    got = {r.user_id: r.rank for r in graph.page_rank(edges).collect()}
    assert max(abs(got[v] - rank[v]) for v in nodes) < 1e-8
