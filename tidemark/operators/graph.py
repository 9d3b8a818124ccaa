"""Graph operators for hierarchy traversal and connected components."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.operators.skew import salted_join
from tidemark.sources.scratch import materialize


def trace_to_roots(
    nodes: DataFrame,
    node_column: str,
    parent_column: str,
    *,
    root_columns: Sequence[str] = (),
    path_weight: str | None = None,
    subtree_weight: str | None = None,
) -> DataFrame:
    """Trace each of the distinct ``nodes`` to its root, a node whose parent is null or missing.

    Returns the node, ``root`` (a struct of the root node and its ``root_columns``), ``depth``,
    ``path_total`` (``path_weight`` summed from the node to its root) and ``subtree_total``
    (``subtree_weight`` summed over the node and its descendants). Weights are integers, with null
    treated as 0. All results are null for nodes in a cycle and for their descendants.

    Uses pointer jumping: each node stores aggregates for a segment of its ancestor path, and each
    iteration doubles the segment's length. The number of iterations is logarithmic in the depth,
    and the state always has one row per node rather than one per ancestor.
    """
    state = materialize(
        nodes.select(
            F.col(node_column).alias("node"),
            F.col(parent_column).alias("beyond"),
            F.struct(node_column, *root_columns).alias("root"),
            F.lit(0).alias("depth"),
            F.coalesce(path_weight or F.lit(0), F.lit(0))
            .cast("bigint")
            .alias("path_total"),
            F.coalesce(subtree_weight or F.lit(0), F.lit(0))
            .cast("bigint")
            .alias("subtree_total"),
        )
    )
    reached_root = F.col("beyond").isNull()
    for iteration in count(1):
        state = materialize(_jump_pointers(state, gather=subtree_weight is not None))
        max_depth = F.coalesce(F.max(F.when(reached_root, F.col("depth"))), F.lit(-1))
        # Depths are contiguous, so unless the maximum resolved depth is close to the segment
        # length, every unresolved node must lead to a cycle.
        should_continue = F.bool_or(~reached_root) & (max_depth >= 2**iteration - 2)
        if not state.agg(should_continue).first()[0]:
            break
    result_columns = ["root", "depth", "path_total", "subtree_total"]
    return state.select(
        F.col("node").alias(node_column),
        *[F.when(reached_root, F.col(name)).alias(name) for name in result_columns],
    )


def _jump_pointers(state: DataFrame, gather: bool) -> DataFrame:
    """Extend each node's path segment with the segment of the ancestor that ``beyond`` points to."""
    segment_struct = F.struct("beyond", "root", "depth", "path_total")
    segments = state.select(F.col("node").alias("beyond"), segment_struct.alias("rest"))
    unresolved = state.filter(F.col("beyond").isNotNull())
    next_segment = F.col("rest")
    next_segment_total = F.when(next_segment.isNull(), 0).otherwise(
        next_segment["path_total"]
    )
    extended = salted_join(unresolved, segments, ["beyond"], "left").select(
        "node",
        next_segment["beyond"].alias("beyond"),
        F.coalesce(next_segment["root"], "root").alias("root"),
        F.coalesce(F.col("depth") + 1 + next_segment["depth"], "depth").alias("depth"),
        F.try_add("path_total", next_segment_total).alias("path_total"),
        "subtree_total",
    )
    next_state = extended.unionByName(state.filter(F.col("beyond").isNull()))
    if not gather:
        return next_state
    # A node's subtree total covers descendants within one segment length. The nodes that point
    # to it hold the totals for the next segment down.
    descendant_totals = (
        unresolved.groupBy("beyond").sum("subtree_total").toDF("node", "more")
    )
    subtree_total = F.col("subtree_total") + F.coalesce("more", F.lit(0))
    return (
        next_state.join(descendant_totals, "node", "left")
        .withColumn("subtree_total", subtree_total)
        .drop("more")
    )


def find_connected_groups(
    memberships: DataFrame, node_column: str, link_column: str
) -> DataFrame:
    """Find the connected components of nodes that share non-null ``link_column`` values.

    Returns each node with its ``group`` (the component's smallest node) and ``group_size``. Nodes
    that share a value are linked only to the smallest of them, so a frequent value produces a star
    rather than a clique. Each iteration attaches every node to its smallest neighbour and contracts
    the resulting trees into their roots. The number of linked nodes at least halves every two
    iterations.
    """
    node_links = materialize(
        memberships.select(node_column, link_column)
        .dropna(subset=node_column)
        .distinct()
    )
    star_centers = (
        node_links.dropna(subset=link_column)
        .groupBy(link_column)
        .agg(F.min(node_column).alias("low"), F.count("*").alias("size"))
        .filter(F.col("size") > 1)
    )
    edges = _distinct_edges(
        salted_join(node_links, star_centers, [link_column]), node_column, "low"
    )
    root_mappings = []
    while not edges.isEmpty():
        parent_edges = edges.groupBy("high").agg(F.min("low").alias("low"))
        trees = trace_to_roots(parent_edges, "high", "low", root_columns=["low"])
        root_mapping = trees.select(
            F.col("high").alias(node_column), F.col("root.low").alias("group")
        )
        root_mappings.append(root_mapping)
        contracted_edges = _relabel(
            _relabel(edges, "high", root_mapping), "low", root_mapping, key_source=edges
        )
        edges = _distinct_edges(contracted_edges, "high", "low")

    # A node belongs to the same component as its root, so resolve the mappings in reverse order.
    final_mapping = node_links.select(
        node_column, F.col(node_column).alias("group")
    ).limit(0)
    for root_mapping in reversed(root_mappings):
        final_mapping = materialize(
            _relabel(root_mapping, "group", final_mapping).unionByName(final_mapping)
        )
    nodes = (
        node_links.select(node_column)
        .distinct()
        .withColumn("group", F.col(node_column))
    )
    groups = _relabel(nodes, "group", final_mapping)
    group_sizes = final_mapping.groupBy("group").agg(
        (F.count("*") + 1).alias("group_size")
    )
    return salted_join(groups, group_sizes, ["group"], "left", final_mapping).fillna(
        {"group_size": 1}
    )


def _distinct_edges(pairs: DataFrame, src_column: str, dst_column: str) -> DataFrame:
    endpoints = F.greatest(src_column, dst_column).alias("high"), F.least(
        src_column, dst_column
    ).alias("low")
    return materialize(
        pairs.filter(F.col(src_column) != F.col(dst_column))
        .select(*endpoints)
        .distinct()
    )


def _relabel(
    df: DataFrame, column: str, mapping: DataFrame, key_source: DataFrame | None = None
) -> DataFrame:
    """Replace ``column`` values using an (old, new) ``mapping``, keeping unmapped values as is."""
    joined = salted_join(df, mapping.toDF(column, "_to"), [column], "left", key_source)
    return joined.withColumn(column, F.coalesce("_to", column)).drop("_to")
