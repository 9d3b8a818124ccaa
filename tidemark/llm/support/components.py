"""Verify candidate pairs within buckets and compute connected components of the resulting graph."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.support.tables import salted_lookup_join, write_intermediate
from tidemark.llm.support.workers import map_batches, map_groups
from tidemark.operators.skew import find_skewed_keys
from tidemark.sources.scratch import temporary_steps

CHUNK_SIZE = 1024
EDGES_PER_TASK = 1_000_000

_EDGE_SCHEMA = pa.schema({"node": pa.int64(), "root": pa.int64()})

# Takes the members of a tile and returns a square matrix marking which pairs are similar.
Comparison = Callable[[pa.StructArray], np.ndarray]


def assign_tiles(members: DataFrame, chunk_size: int = CHUNK_SIZE) -> DataFrame:
    """Assign each bucket's nodes to tiles of bounded size so that every pair shares a tile.

    ``members`` has ``bucket``, ``node``, ``weight`` and ``settled``; the result has ``tile`` and
    ``node``. Each bucket is split into chunks with a total weight of about ``chunk_size``. A tile
    is a pair of chunks, so a large bucket is spread across many tasks. A bucket's ``settled`` nodes
    are already known to be connected, so their chunks are not paired with each other.
    """
    is_settled = F.col("settled")
    n_unsettled_chunks = F.ceil(
        F.sum(F.when(~is_settled, F.col("weight"))) / chunk_size
    )
    n_chunks = F.ceil(F.sum("weight") / chunk_size)
    chunk_counts = (
        members.groupBy("bucket")
        .agg(
            n_unsettled_chunks.alias("open"),
            n_chunks.alias("all"),
            F.count("*").alias("size"),
        )
        .filter((F.col("size") > 1) & (F.col("open") > 0))
    )
    # Unsettled nodes are assigned to the first ``open`` chunks; every tile includes one of those.
    chunk = F.pmod(
        F.xxhash64("node"), F.when(is_settled, F.col("all")).otherwise(F.col("open"))
    )
    n_partners = F.when(F.col("chunk") < F.col("open"), F.col("all")).otherwise(
        F.col("open")
    )
    tile = F.xxhash64(
        "bucket", F.least("chunk", "partner"), F.greatest("chunk", "partner")
    )
    return (
        salted_lookup_join(members, chunk_counts, "bucket")
        .withColumn("chunk", chunk)
        .withColumn("partner", F.explode(F.sequence(F.lit(0), n_partners - 1)))
        .filter((F.col("chunk") != F.col("partner")) | (F.col("all") == 1))
        .select(tile.alias("tile"), "node")
    )


def find_edges_within_tiles(tiled_df: DataFrame, compare: Comparison) -> DataFrame:
    """Return edges (``node``, ``root``) connecting the nodes ``compare`` finds similar in a tile.

    The edges form a spanning forest, so a tile yields fewer edges than nodes instead of all pairs.
    """
    member = F.struct(*[name for name in tiled_df.columns if name != "tile"])
    tiles = (
        tiled_df.groupBy("tile")
        .agg(F.collect_list(member).alias("members"))
        .select("members")
    )
    return map_batches(tiles, partial(_verify_tiles, compare=compare), _EDGE_SCHEMA)


def connected_components(
    input_edges: DataFrame, links_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its connected component.

    ``input_edges`` has two columns of non-null longs. Each iteration partitions the edges into
    groups of about ``links_per_task``, contracts each group into stars, and redirects each edge to
    its root's parent (pointer jumping). The edge count never grows, and the number of iterations
    is logarithmic in the component size.
    """
    endpoints = F.greatest(*input_edges.columns).alias("node"), F.least(
        *input_edges.columns
    ).alias("root")
    with temporary_steps(input_edges.sparkSession):
        edges = write_intermediate(
            input_edges.select(*endpoints)
            .filter(F.col("node") != F.col("root"))
            .distinct()
        )
        while True:
            n_groups = max(1, math.ceil(edges.count() / links_per_task))
            stars = _contract(edges, n_groups)
            if n_groups == 1 or _are_disjoint_stars(stars := write_intermediate(stars)):
                return write_intermediate(stars, keep=True)
            parents = stars.groupBy("node").agg(F.min("root")).toDF("root", "above")
            stars_with_parents = salted_lookup_join(stars, parents, "root", "left")
            edges = write_intermediate(
                stars_with_parents.select(
                    "node", F.nvl("above", "root").alias("root")
                ).distinct()
            )


def find_component_representatives(nodes: DataFrame, roots: DataFrame) -> DataFrame:
    """Return each ``node`` with the minimum ``first`` among the ``nodes`` in its component."""
    members = roots.unionByName(
        roots.select(F.col("root").alias("node"), "root").distinct()
    )
    connected_nodes = write_intermediate(
        nodes.select("node", "first").join(members, "node")
    )
    representatives = connected_nodes.groupBy("root").agg(
        F.min("first").alias("leader")
    )
    node_representatives = salted_lookup_join(
        connected_nodes, representatives, "root"
    ).select("node", "leader")
    return nodes.join(node_representatives, "node", "left").select(
        "node", F.nvl("leader", "first").alias("first")
    )


def _contract(edges: DataFrame, n_groups: int) -> DataFrame:
    skewed_keys = find_skewed_keys(edges, ["node"]) if n_groups > 1 else None
    salt = (
        F.pmod(F.xxhash64("root"), skewed_keys.tasks_for_row())
        if skewed_keys
        else F.lit(0)
    )
    group_key = F.pmod(F.xxhash64("node", salt), F.lit(n_groups))
    return map_groups(edges, group_key, _contract_group, _EDGE_SCHEMA)


def _contract_group(edges: pa.Table) -> pa.Table:
    stars = _build_star_edges(
        np.stack([edges["node"].to_numpy(), edges["root"].to_numpy()])
    )
    return pa.table(list(stars), schema=_EDGE_SCHEMA)


def _are_disjoint_stars(stars: DataFrame) -> bool:
    """Return whether every leaf has exactly one root and no root is also a leaf."""
    roles = stars.selectExpr(
        "stack(2, node, 1, 0, root, 0, 1) AS (member, as_leaf, as_root)"
    )
    role_counts = roles.groupBy("member").agg(
        (F.sum("as_leaf") + F.max("as_root")).alias("roles")
    )
    return role_counts.filter(F.col("roles") > 1).isEmpty()


def _verify_tiles(
    batches: Iterator[pa.RecordBatch], compare: Comparison
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        edges = [np.empty((2, 0), np.int64)]
        for tile in batch["members"]:
            members = tile.values
            left, right = np.nonzero(compare(members))
            pairs = members.field("node").to_numpy()[
                np.stack([left, right])[:, left > right]
            ]
            edges.append(
                pairs if pairs.shape[1] < len(members) else _build_star_edges(pairs)
            )
        yield pa.record_batch(
            list(_build_star_edges(np.concatenate(edges, axis=1))), schema=_EDGE_SCHEMA
        )


def _build_star_edges(edges: np.ndarray) -> np.ndarray:
    """Reduce a 2 x N edge array to one edge from each non-root node to its component's minimum."""
    nodes, endpoints = np.unique(edges.ravel(), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    parents = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(parents, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(grandparents := parents[parents], parents):
            parents = grandparents
        endpoints = parents[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    return np.stack([nodes, nodes[parents]])[:, parents != np.arange(len(nodes))]
