"""Deterministic global shuffling and sharding using a Feistel permutation of row numbers.

Rows are numbered by id, and a keyed permutation maps each row number to a position. Shard and slot
are derived arithmetically from the position, so a data loader can map rows to slots and back using
only the seed and the row count.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from numpy.typing import ArrayLike
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.support.numbering import add_row_numbers
from tidemark.llm.support.tables import unnest_row, nest_row, row_key
from tidemark.llm.support.words import splitmix64_mix
from tidemark.llm.support.workers import map_arrays

_FEISTEL_ROUNDS = 8


@dataclass(frozen=True)
class Permutation:
    """A keyed permutation of the integers in ``[0, size)``.

    A Feistel network permutes all integers of an even bit width. Cycle walking reapplies it until
    the result is below ``size``, which takes fewer than four iterations on average (Black and
    Rogaway, 2002).
    """

    size: int
    seed: int = 0

    def positions(self, row_numbers: ArrayLike) -> np.ndarray:
        """Map row numbers to shuffled positions. A position is ``slot * num_shards + shard``."""
        return self._walk(row_numbers, self._forward)

    def row_numbers(self, positions: ArrayLike) -> np.ndarray:
        """Map shuffled positions back to row numbers."""
        return self._walk(positions, self._backward)

    @property
    def _half_bits(self) -> int:
        return max(1, ((self.size - 1).bit_length() + 1) // 2)

    def _keys(self) -> np.ndarray:
        seed = splitmix64_mix(np.array([self.seed % 2**64], np.uint64))
        return splitmix64_mix(seed + np.arange(1, _FEISTEL_ROUNDS + 1, dtype=np.uint64))

    def _scramble(self, half: np.ndarray, key: np.uint64) -> np.ndarray:
        return splitmix64_mix(half + key) >> (64 - self._half_bits)

    def _forward(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        for key in self._keys():
            left, right = right, left ^ self._scramble(right, key)
        return left << self._half_bits | right

    def _backward(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        for key in self._keys()[::-1]:
            left, right = right ^ self._scramble(left, key), left
        return left << self._half_bits | right

    def _walk(
        self, indices: ArrayLike, network: Callable[..., np.ndarray]
    ) -> np.ndarray:
        values = np.array(indices, np.int64, ndmin=1).view(np.uint64)
        if (values >= self.size).any():
            raise ValueError(f"numbers must be from 0 to {self.size - 1}")
        pending = np.arange(len(values))
        while len(pending):
            values[pending] = network(*np.divmod(values[pending], 1 << self._half_bits))
            pending = pending[values[pending] >= self.size]
        return values.view(np.int64)


def assign_shards(docs: DataFrame, num_shards: int, seed: int = 0) -> DataFrame:
    """Add zero-based ``row_number``, ``shard`` and ``slot`` (consecutive within a shard) columns.

    Shard sizes differ by at most one row, and the result is independent of input partitioning.
    Rows are numbered by ``doc_id`` (nulls last), then by text hash; rows that tie on both get
    consecutive numbers. Text of any length, including null, passes unchanged through one shuffle.
    If there are fewer rows than shards, the last shards are empty.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    numbered, row_count = add_row_numbers(
        nest_row(docs, *row_key()), ["id"], ties=["digest"]
    )
    permute = partial(_permute, permutation=Permutation(row_count, seed))
    with_positions = numbered.withColumn(
        "position", map_arrays(permute, pa.int64(), "row_number")
    )
    return unnest_row(
        with_positions,
        row_number=F.col("row_number"),
        shard=(F.col("position") % num_shards).cast("int"),
        slot=F.expr(f"position DIV {num_shards}"),
    )


def write_shards(
    sharded_docs: DataFrame, path: str, rows_per_file: int = 100_000
) -> None:
    """Write :func:`assign_shards` output as Parquet under ``shard=S/part=P``, sorted by slot.

    Each part holds ``rows_per_file`` consecutive slots, so a shard can be written in parallel.
    Any existing ``part`` column is overwritten. The write fails if ``path`` already exists.
    """
    parts = sharded_docs.withColumn("part", F.expr(f"slot DIV {rows_per_file}"))
    sorted_parts = parts.repartition("shard", "part").sortWithinPartitions(
        "shard", "part", "slot"
    )
    sorted_parts.write.parquet(path, partitionBy=["shard", "part"])


def _permute(row_numbers: pa.Array, permutation: Permutation) -> pa.Array:
    return pa.array(permutation.positions(row_numbers.to_numpy()))
