"""Tests for the Feistel permutation and the shard assignments derived from it."""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.llm.corpora import EDGE_CASE_ROWS, documents, given
from tests.support import assert_same_rows, sort_rows, collect_sorted_rows
from tidemark.llm.queries import shard_assignments
from tidemark.llm.sharding import Permutation, assign_shards, write_shards


def test_permutation_is_bijective_and_round_trips_for_any_size():
    for size in [*range(70), 255, 256, 257, 4097]:
        permutation = Permutation(size, seed=size - 3)
        positions = permutation.positions(range(size))
        assert (
            sorted(positions)
            == permutation.row_numbers(positions).tolist()
            == list(range(size))
        )
    large_permutation = Permutation(10**15)
    assert large_permutation.row_numbers(
        large_permutation.positions(10**15 - 1)
    ).tolist() == [10**15 - 1]
    with pytest.raises(ValueError):
        large_permutation.positions([-1])


def test_positions_are_uncorrelated_with_row_numbers_neighbours_and_other_seeds():
    row_numbers = np.arange(20_000)
    positions, other_seed_positions = (
        Permutation(len(row_numbers), seed).positions(row_numbers) for seed in (0, 1)
    )
    for comparison in (row_numbers, np.roll(positions, 1), other_seed_positions):
        assert abs(np.corrcoef(positions, comparison)[0, 1]) < 0.03


def test_edge_case_rows_get_same_slots_regardless_of_partitioning(spark):
    columns = ("doc_id", "text", "shard", "slot", "digest")
    actual = collect_sorted_rows(
        assign_shards(documents(spark, EDGE_CASE_ROWS), 4), *columns
    )
    assert sort_rows(row[:2] for row in actual) == sort_rows(EDGE_CASE_ROWS)
    assert sorted(slot * 4 + shard for _, _, shard, slot, _ in actual) == list(
        range(len(EDGE_CASE_ROWS))
    )
    assert {row[4] for row in actual} == {"extra"}
    reordered_docs = documents(spark, EDGE_CASE_ROWS[::-1]).repartition(5)
    assert collect_sorted_rows(assign_shards(reordered_docs, 4), *columns) == actual


def test_sample_corpus_shard_and_slot_are_determined_by_rank(spark, data_root):
    rows = sorted(given(f"{data_root}/sf0.01", "documents", "doc_id", "text"))
    expected = []
    for rank, position in enumerate(
        Permutation(len(rows)).positions(range(len(rows))).tolist()
    ):
        doc_id = rows[rank][0]
        content = rows[rank][1].encode()
        slot, shard = divmod(position, 16)
        size = len(content) + 1
        checksum = zlib.crc32(content)
        expected.append((doc_id, size, checksum, "rows", shard, slot, None, rank))
    assert_same_rows(shard_assignments(spark, f"{data_root}/sf0.01"), expected)


def test_shard_files_contain_consecutive_slots(spark, path):
    write_shards(
        assign_shards(documents(spark, [(n, "t") for n in range(25)]), 2), path, 5
    )
    assert pq.read_table(f"{path}/shard=1/part=1")["slot"].to_pylist() == [
        5,
        6,
        7,
        8,
        9,
    ]
    assert spark.read.parquet(path).count() == 25


def test_empty_input_returns_no_rows(spark):
    assert collect_sorted_rows(assign_shards(documents(spark, []), 16)) == []
