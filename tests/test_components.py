"""Connected components against union-find, on shapes that need many rounds."""

import random

import pytest

from socialpulse.operators import graph
from socialpulse.operators.components import smallest_reachable


def union_find(pairs):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in pairs:
        a, b = find(a), find(b)
        parent[max(a, b)] = min(a, b)
    return {x: find(x) for x in parent}


def components(spark, pairs):
    rows = smallest_reachable(spark.createDataFrame(pairs, "a long, b long"), "a", "b").collect()
    assert len(rows) == len({r.node for r in rows})
    return {r.node: r.component for r in rows}


@pytest.mark.parametrize("length", [130, 10_000])
def test_long_chain_with_shuffled_labels(spark, length):
    labels = list(range(length))
    random.Random(5).shuffle(labels)
    pairs = list(zip(labels, labels[1:]))
    assert components(spark, pairs) == union_find(pairs)


def test_random_graph_self_links_and_nulls(spark):
    rng = random.Random(2)
    pairs = [(rng.randrange(400), rng.randrange(400)) for _ in range(300)] + [(900, 900), (7, 7)]
    assert components(spark, [*pairs, (None, 3), (4, None)]) == union_find(pairs)


def test_no_links(spark):
    assert components(spark, []) == {}


def test_rank_that_has_not_settled_is_an_error(spark):
    edges = spark.createDataFrame([("a", "b"), ("b", "c"), ("c", "a"), ("a", "c")], "src string, dst string")
    with pytest.raises(RuntimeError, match="after 2 rounds"):
        graph.page_rank(edges, max_rounds=2)
