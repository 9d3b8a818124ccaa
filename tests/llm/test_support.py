"""Tests for connected components, tile assignment and row numbering."""

from __future__ import annotations

import random
from collections import defaultdict
from itertools import combinations

from tests.llm.corpora import reference_connected_components
from tests.support import assert_same_rows, collect_sorted_rows, settings
from tidemark.llm.support.components import connected_components, assign_tiles
from tidemark.llm.support.numbering import add_row_numbers
from tidemark.sources.readers import create_literal_df


def test_connected_components_match_reference_with_few_edges_per_task(spark):
    chain = random.Random(1).sample(range(120), 120)
    star = [(299, leaf) for leaf in range(200, 299)]
    edges = [*zip(chain, chain[1:]), *star, (150, 150), (160, 161), (161, 160)]
    components_df = connected_components(
        create_literal_df(spark, edges, "a long, b long"), links_per_task=40
    )
    roots = enumerate(reference_connected_components(300, edges))
    assert_same_rows(
        components_df, [(node, root) for node, root in roots if node != root]
    )


def test_tiles_are_bounded_and_cover_all_pairs_with_an_unsettled_node(spark):
    rows = [(1, node, 1, node >= 25) for node in range(300)] + [(2, 999, 1, False)]
    members_df = create_literal_df(
        spark, rows, "bucket long, node long, weight int, settled boolean"
    )
    nodes_by_tile = defaultdict(list)
    for tile, node in collect_sorted_rows(assign_tiles(members_df, chunk_size=10)):
        nodes_by_tile[tile].append(node)
    covered_pairs = {
        pair
        for nodes in nodes_by_tile.values()
        for pair in combinations(sorted(nodes), 2)
    }
    assert covered_pairs >= {
        pair for pair in combinations(range(300), 2) if pair[0] < 25
    }
    assert max(map(len, nodes_by_tile.values())) < 60
    assert len(nodes_by_tile) < 3 * 30


def test_row_numbers_follow_sort_order_with_nulls_and_skewed_key_prefix(spark):
    keys = [(None, 1), (None, 2), ("", None)] + [
        ('h"ot é', number) for number in range(2000)
    ]
    df = create_literal_df(
        spark, random.Random(2).sample(keys, len(keys)), "name string, n long"
    )
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        numbered_df, total_rows = add_row_numbers(df.repartition(3), ["name", "n"])
        assert_same_rows(
            numbered_df, [(*key, number) for number, key in enumerate(keys)]
        )
        by_partition = numbered_df.selectExpr(
            "spark_partition_id() AS task", "row_number"
        ).groupBy("task")
        partition_sizes_df = by_partition.agg({"row_number": "count"})
        assert (
            max(size for _, size in collect_sorted_rows(partition_sizes_df))
            < total_rows / 3
        )
