"""Near-duplicate paragraph detection using MinHash locality-sensitive hashing (LSH)."""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.support import components
from tidemark.llm.support.tables import salted_lookup_join, write_intermediate
from tidemark.llm.support.words import splitmix64_mix
from tidemark.operators.skew import salted_join

# Shingles per unit of tile weight, so a long paragraph counts as several tile members.
_SHINGLES_PER_WEIGHT = 256
_SHINGLE_BATCH_SIZE = 2048


@dataclass(frozen=True)
class MinHash:
    """MinHash LSH settings for matching paragraphs by the Jaccard similarity of word shingles.

    Paragraphs match if their similarity is at least ``threshold``. A pair exactly at the threshold
    is found with probability ``recall``, and more similar pairs with higher probability.
    ``chunk_size`` is the number of paragraphs a task compares at once and does not affect results.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    recall: float = 0.999
    max_hashes: int = 128
    chunk_size: int = components.CHUNK_SIZE

    def __post_init__(self) -> None:
        if not (
            self.shingle_words >= 1 and 0 < self.threshold < 1 and 0 < self.recall < 1
        ):
            raise ValueError(
                "need shingle_words >= 1, and threshold and recall between 0 and 1"
            )
        if self._bands_needed(1) > self.max_hashes:
            raise ValueError(
                f"{self.max_hashes} hashes cannot reach a recall of {self.recall}"
            )

    @cached_property
    def layout(self) -> tuple[int, int]:
        """The band count and size, using the largest (most selective) size meeting ``recall``."""
        band_size = 1
        while (band_size + 1) * self._bands_needed(band_size + 1) <= self.max_hashes:
            band_size += 1
        return self._bands_needed(band_size), band_size

    def band_keys(self, shingles: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Return one row of LSH band keys per segment of shingle hashes.

        ``starts`` holds the start offset of each segment. Segments must be non-empty.
        """
        num_bands, band_size = self.layout
        seeds = splitmix64_mix(np.arange(1, num_bands * band_size + 1, dtype=np.uint64))
        hashes = shingles.astype(np.uint32)
        keys = np.tile(seeds[:num_bands], (len(starts), 1))
        for i, (xor_mask, multiplier) in enumerate(
            seeds.view(np.uint32).reshape(-1, 2)
        ):
            min_hashes = np.minimum.reduceat(
                (hashes ^ xor_mask) * (multiplier | 1), starts
            )
            keys[:, i // band_size] = splitmix64_mix(
                keys[:, i // band_size] + min_hashes
            )
        return keys.view(np.int64)

    def _bands_needed(self, band_size: int) -> int:
        return math.ceil(
            math.log1p(-self.recall) / math.log1p(-(self.threshold**band_size))
        )


def find_bucket_collisions(paragraphs: DataFrame) -> DataFrame:
    """Return the ``bucket``, ``node`` and ``size`` of paragraphs that share an LSH bucket.

    ``paragraphs`` must be deduplicated and have ``node``, ``size``, ``copies`` and ``bands``.
    Each output row also has the bucket's paragraph count (``members``) and its ``hub``, the most
    likely original: the paragraph with the most copies, with ties broken by smallest size.
    """
    banded = paragraphs.select(
        F.explode("bands").alias("bucket"), "node", "size", "copies"
    )
    hub = F.max_by("node", F.col("copies") + 1 / F.col("size"))
    buckets = banded.groupBy("bucket").agg(
        hub.alias("hub"), F.count("*").alias("members")
    )
    return write_intermediate(
        salted_lookup_join(
            banded.drop("copies"), buckets.filter(F.col("members") > 1), "bucket"
        )
    )


def build_similarity_edges(
    collisions: DataFrame, shingles: DataFrame, method: MinHash
) -> DataFrame:
    """Return edges between similar paragraphs, enough to connect every similar pair in a bucket.

    ``shingles`` holds the distinct ``shingles`` of each colliding ``node``. Each paragraph is first
    compared with its bucket's hub, which resolves large near-duplicate clusters in linear time.
    Unmatched paragraphs are then compared with the rest of their bucket in tiles.
    """
    non_hubs = collisions.filter(F.col("node") != F.col("hub"))
    hub_edges = write_intermediate(
        _filter_similar_pairs(
            non_hubs.select("node", "hub").distinct(), shingles, method
        )
    )
    bucket_members = write_intermediate(
        non_hubs.filter(F.col("members") > 2)
        .join(hub_edges.withColumn("settled", F.lit(True)), ["node", "hub"], "left")
        .select(
            "bucket",
            "node",
            F.ceil(F.col("size") / _SHINGLES_PER_WEIGHT).alias("weight"),
            F.col("settled").isNotNull().alias("settled"),
        )
    )
    unmatchable = _find_unmatchable_nodes(
        shingles.join(bucket_members, "node", "left_semi"), method
    )
    candidates = write_intermediate(
        bucket_members.join(unmatchable, "node", "left_anti")
    )
    tiles = components.assign_tiles(candidates, method.chunk_size).join(
        shingles, "node"
    )
    compare = partial(_pairwise_jaccard_matches, threshold=method.threshold)
    return hub_edges.union(components.find_edges_within_tiles(tiles, compare))


def _filter_similar_pairs(
    pairs: DataFrame, shingles: DataFrame, method: MinHash
) -> DataFrame:
    """Return the (``node``, ``hub``) pairs whose exact Jaccard similarity meets the threshold."""
    pairs = write_intermediate(pairs)
    hubs = shingles.select(
        F.col("node").alias("hub"), F.col("shingles").alias("hub_shingles")
    )
    joined = salted_join(pairs, hubs, ["hub"]).join(shingles, "node")
    intersection_size = F.size(F.array_intersect("shingles", "hub_shingles"))
    jaccard = intersection_size / (
        F.size("shingles") + F.size("hub_shingles") - intersection_size
    )
    return joined.filter(jaccard >= method.threshold).select("node", "hub")


def _find_unmatchable_nodes(shingles: DataFrame, method: MinHash) -> DataFrame:
    """Return nodes with too many unshared shingles to meet the threshold with any other node.

    Pruning them removes paragraphs that only quote the same passage, without losing any edges.
    """
    return (
        shingles.select(
            "node", F.size("shingles").alias("size"), F.explode("shingles").alias("s")
        )
        .groupBy("s")
        .agg(
            F.min("node").alias("node"),
            F.min("size").alias("size"),
            F.count("*").alias("uses"),
        )
        .filter(F.col("uses") == 1)
        .groupBy("node", "size")
        .count()
        .filter((F.col("size") - F.col("count")) / F.col("size") < method.threshold)
    )


def _pairwise_jaccard_matches(members: pa.StructArray, threshold: float) -> np.ndarray:
    """Return a boolean matrix of the pairs whose exact Jaccard similarity meets ``threshold``.

    Intersection sizes come from multiplying the shared-shingle incidence matrix by its transpose.
    """
    shingle_sets = members.field("shingles")
    sizes = shingle_sets.value_lengths().to_numpy()
    _, shingle_ids, counts = np.unique(
        shingle_sets.flatten(), return_inverse=True, return_counts=True
    )
    is_shared = counts[shingle_ids] > 1
    rows = np.repeat(np.arange(len(sizes)), sizes)[is_shared]
    batch_ids, columns = np.divmod(
        np.cumsum(counts > 1)[shingle_ids[is_shared]] - 1, _SHINGLE_BATCH_SIZE
    )
    intersection_sizes = np.zeros((len(sizes), len(sizes)), np.int32)
    for batch_id in range(batch_ids.max(initial=-1) + 1):
        in_batch = batch_ids == batch_id
        incidence = np.zeros((len(sizes), columns[in_batch].max() + 1), np.float32)
        incidence[rows[in_batch], columns[in_batch]] = 1
        intersection_sizes += (incidence @ incidence.T).astype(np.int32)
    return (
        intersection_sizes / (sizes[:, None] + sizes - intersection_sizes) >= threshold
    )
