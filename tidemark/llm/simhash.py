"""Near-duplicate document detection using SimHash with pigeonhole blocking.

Each fingerprint is split into ``blocks`` blocks. Two fingerprints within Hamming distance
``max_distance`` differ in at most that many blocks, so using every combination of
``blocks - max_distance`` blocks as a join key finds all such pairs, with no false negatives
(Manku, Jain and Das Sarma, 2007).
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tidemark.llm.support import components
from tidemark.llm.support.tables import (
    ROW_KEY_COLUMNS,
    unnest_row,
    nest_row,
    salted_lookup_join,
    row_key,
    write_intermediate,
)
from tidemark.llm.support.workers import map_texts
from tidemark.sources.scratch import temporary_steps

_SHINGLE_BATCH_SIZE = 1 << 15


@dataclass(frozen=True)
class SimHash:
    """Settings for SimHash fingerprinting and matching.

    More ``blocks`` give longer join keys and fewer random collisions, but more keys per document:
    at distance 3, six blocks give 20 keys of about 32 bits, which suits billions of documents.
    ``chunk_size`` is the number of nodes a task compares at once. Neither setting affects results.
    """

    shingle_words: int = 3
    max_distance: int = 3
    seed: int = 42
    blocks: int = 6
    chunk_size: int = components.CHUNK_SIZE

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 <= self.max_distance < self.blocks <= 64:
            raise ValueError(
                "need shingle_words >= 1 and 0 <= max_distance < blocks <= 64"
            )

    def key_masks(self) -> list[int]:
        """Return the bitmask for each combination of blocks, as a signed 64-bit integer."""
        boundaries = [64 * block // self.blocks for block in range(self.blocks + 1)]
        block_masks = [
            (1 << high) - (1 << low) for low, high in zip(boundaries, boundaries[1:])
        ]
        masks = map(sum, combinations(block_masks, self.blocks - self.max_distance))
        return [mask - (mask >> 63 << 64) for mask in masks]


def simhash_components(docs: DataFrame, method: SimHash = SimHash()) -> DataFrame:
    """Return the ``doc_id``, signed ``fingerprint`` and ``component_id`` of each row.

    ``component_id`` is the smallest id in the connected component of near-duplicate fingerprints.
    Text is hashed without truncation after ASCII lowercasing, and text shorter than a shingle is
    treated as one shingle. Null text and text with no words get fingerprint 0 and match normally.

    Rows with null ids are matched too, but ``component_id`` is null only if every id in the
    component is null. Duplicate rows are preserved. Empty input produces empty output.
    """
    component_id = F.col("first.doc_id").alias("component_id")
    return _assign_components(docs, method).select(
        "doc_id", "fingerprint", component_id
    )


def drop_near_duplicates(docs: DataFrame, method: SimHash = SimHash()) -> DataFrame:
    """Keep exactly one row, unchanged, from each component found by :func:`simhash_components`.

    The row with the smallest id (nulls last) is kept, with ties broken by text hash. Among rows
    with the same id and text, an arbitrary one is kept.
    """
    clustered = _assign_components(docs, method)
    is_representative = (F.col("id") == F.col("first.id")) & (
        F.col("digest") == F.col("first.digest")
    )
    key_counts = clustered.groupBy(
        *ROW_KEY_COLUMNS, is_representative.alias("leads")
    ).count()
    duplicate_keys = write_intermediate(
        key_counts.filter(~F.col("leads") | (F.col("count") > 1))
    )
    rows = nest_row(docs, *row_key())
    deduplicated = rows.join(duplicate_keys, ROW_KEY_COLUMNS, "left_anti")
    if not (tied_representatives := duplicate_keys.filter("leads")).isEmpty():
        deduplicated = deduplicated.unionByName(
            rows.dropDuplicates(ROW_KEY_COLUMNS).join(
                tied_representatives, ROW_KEY_COLUMNS, "left_semi"
            )
        )
    return unnest_row(deduplicated)


def _assign_components(docs: DataFrame, method: SimHash) -> DataFrame:
    """Return each row's key, fingerprint and component representative.

    The ``first`` struct holds the representative's row key and ``doc_id``.
    """
    fingerprint = map_texts(
        partial(_compute_fingerprints, method=method), pa.int64(), F.col("text")
    )
    with temporary_steps(docs.sparkSession):
        fingerprints = write_intermediate(
            docs.select(*row_key(), "doc_id", fingerprint.alias("node"))
        )
        # Deduplicate first so that only distinct fingerprints enter the similarity join.
        nodes = write_intermediate(
            fingerprints.groupBy("node").agg(
                F.min(F.struct(*ROW_KEY_COLUMNS, "doc_id")).alias("first")
            )
        )
        roots = components.connected_components(
            _find_near_duplicate_pairs(nodes, method)
        )
        clustered = salted_lookup_join(
            fingerprints,
            components.find_component_representatives(nodes, roots),
            "node",
        )
        return write_intermediate(
            clustered.withColumnRenamed("node", "fingerprint"), keep=True
        )


def _find_near_duplicate_pairs(nodes: DataFrame, method: SimHash) -> DataFrame:
    bucket_keys = [
        F.xxhash64(F.lit(mask), F.col("node").bitwiseAND(mask))
        for mask in method.key_masks()
    ]
    members = nodes.select(
        F.explode(F.array(*bucket_keys)).alias("bucket"),
        "node",
        F.lit(1).alias("weight"),
        F.lit(False).alias("settled"),
    )
    tiles = components.assign_tiles(members, method.chunk_size)
    return components.find_edges_within_tiles(
        tiles, partial(_pairwise_hamming_matches, limit=method.max_distance)
    )


def _pairwise_hamming_matches(members: pa.StructArray, limit: int) -> np.ndarray:
    fingerprints = members.field("node").to_numpy().view(np.uint64)
    return np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= limit


def _compute_fingerprints(texts: Sequence[bytes], method: SimHash) -> pa.Array:
    fingerprint_bits = np.empty((len(texts), 64), bool)
    for row, text in enumerate(texts):
        words = text.lower().split()
        shifted = [
            words[shift:] for shift in range(min(method.shingle_words, len(words)))
        ]
        shingles = map(b" ".join, zip(*shifted))
        hashes = np.fromiter(
            map(xxh64_intdigest, shingles, repeat(method.seed)), np.uint64
        )
        bit_counts = np.zeros(64, np.int64)
        for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
            bits = np.unpackbits(
                hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8)
            )
            bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
        fingerprint_bits[row] = 2 * bit_counts > len(hashes)
    return pa.array(np.packbits(fingerprint_bits).view(np.int64))
