"""Test tree traversal and connected components against results computed in plain Python."""

from __future__ import annotations

import random

import pytest

from tests.support import assert_same_rows, collect_sorted_rows, settings
from tidemark.operators.graph import find_connected_groups, trace_to_roots
from tidemark.sources.readers import create_literal_df


def path_to_root(parents, node):
    path = [node]
    while parents[path[-1]] in parents:
        if parents[path[-1]] in path:
            return None
        path.append(parents[path[-1]])
    return path


@pytest.mark.parametrize("length", [1, 4, 5, 16, 70])
def test_trace_to_roots_matches_reference_implementation(spark, length):
    rng = random.Random(length)
    parents = {node: node - 1 for node in range(length)}
    parents |= {100 + node: rng.randrange(length) - 1 for node in range(20)}
    parents |= {200: None, 201: 201, 202: 203, 203: 204, 204: 202, 205: 204}
    weights = {node: rng.choice([None, 1, 5]) for node in parents}
    paths = {node: path_to_root(parents, node) for node in parents}

    def sum_weights(nodes):
        return sum(weights[node] or 0 for node in nodes)

    def compute_expected(node):
        if paths[node] is None:
            return [None] * 4
        subtree = [other for other, path in paths.items() if path and node in path]
        return (
            paths[node][-1],
            len(paths[node]) - 1,
            sum_weights(paths[node]),
            sum_weights(subtree),
        )

    rows = [(node, parents[node], weights[node]) for node in parents]
    nodes_df = create_literal_df(spark, rows, "id int, parent int, weight int")
    traced_df = trace_to_roots(
        nodes_df, "id", "parent", path_weight="weight", subtree_weight="weight"
    )
    actual_df = traced_df.selectExpr(
        "id", "root.id AS root", "depth", "path_total", "subtree_total"
    )
    assert_same_rows(actual_df, [(node, *compute_expected(node)) for node in parents])


def test_connected_groups_span_long_chains_and_shared_values(spark):
    rng = random.Random(5)
    nodes = rng.sample(range(1000), 200)
    chain = nodes[:80]
    star = nodes[80:190]
    isolated = nodes[190:]
    rows = [
        (node, f"link {i + offset}")
        for i, node in enumerate(chain)
        for offset in (0, 1)
    ]
    rows += [(node, "common") for node in star] * 2 + [
        (node, None) for node in isolated
    ]
    rows += [(None, "common"), (None, "link 3")]
    groups_df = find_connected_groups(
        create_literal_df(spark, rows, "id int, value string"), "id", "value"
    )
    expected = [chain, star, *[[node] for node in isolated]]
    assert_same_rows(
        groups_df, [(n, min(group), len(group)) for group in expected for n in group]
    )


def test_graph_operators_handle_skewed_parent_key(spark):
    is_hot = "id % 3 = 1"
    nodes_df = spark.range(0, 18_000, 1, 4).selectExpr(
        "id", f"if({is_hot}, 0, NULL) AS parent", "1 w"
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        traced_df = trace_to_roots(nodes_df, "id", "parent", subtree_weight="w")
        assert collect_sorted_rows(
            traced_df.filter("subtree_total > 1"), "id", "subtree_total"
        ) == [(0, 6001)]
        groups_df = find_connected_groups(nodes_df, "id", "parent").filter(
            "group_size > 1"
        )
        assert collect_sorted_rows(
            groups_df.groupBy("group", "group_size").count()
        ) == [(1, 6000, 6000)]
