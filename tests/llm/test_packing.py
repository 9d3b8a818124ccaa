"""Tests for best-fit vector bin packing."""

from __future__ import annotations

import math
import zlib
from collections import defaultdict
from itertools import accumulate

import numpy as np
import pytest

from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    given,
    reference_token_ids,
    random_sentence,
)
from tests.support import sort_rows, collect_sorted_rows
from tidemark.llm.packing import (
    SequenceCapacity,
    assemble_sequences,
    pack_best_fit,
    pack_documents,
)
from tidemark.llm.queries import packed_pieces


def reference_chunks(rows, max_length):
    for doc_id, text in rows:
        token_ids = reference_token_ids(text)
        ends = sorted(range(len(token_ids), 0, -max_length))
        for chunk_index, (start, end) in enumerate(zip([0, *ends], ends)):
            yield doc_id, chunk_index, start, end - start, np.array(
                token_ids[start:end], "<u4"
            ).tobytes()


def validate_and_group_sequences(packed_rows, capacity):
    """Group chunks by sequence, asserting that they are contiguous and within capacity limits."""
    sequences = defaultdict(list)
    for chunk in sorted(packed_rows, key=lambda chunk: chunk[6]):
        sequences[chunk[5]].append(chunk)
    for chunks in sequences.values():
        lengths = [chunk[3] for chunk in chunks]
        assert [chunk[6] for chunk in chunks] == list(
            accumulate(lengths[:-1], initial=0)
        )
        usage = sum(lengths), len(lengths), sum(length**2 for length in lengths)
        assert all(amount <= limit for amount, limit in zip(usage, capacity.limits))
    return sequences


def test_assigns_each_chunk_to_sequence_with_smallest_residual_norm():
    capacity = SequenceCapacity(128, 4, 4096, weights=(1.0, 0.5, 2.0))
    lengths = np.random.default_rng(1).integers(1, 65, 400)
    free_capacities, expected = [], []
    for length in lengths.tolist():
        residuals = [
            np.subtract(free, (length, 1, length**2))
            for free in [*free_capacities, capacity.limits]
        ]
        norms = [
            sum((residual * capacity.weights / capacity.limits) ** 2)
            for residual in residuals
        ]
        candidates = [
            (norms[i], i) for i in range(len(free_capacities)) if min(residuals[i]) >= 0
        ]
        _, best_index = min(candidates, default=(0, len(free_capacities)))
        free_capacities[best_index : best_index + 1] = [residuals[best_index]]
        expected.append(best_index)
    assert pack_best_fit(lengths, capacity)[0].tolist() == expected


@pytest.mark.parametrize(
    "capacity",
    [SequenceCapacity(), SequenceCapacity(512, documents=3, attention=300**2)],
)
def test_packs_every_token_exactly_once_within_capacity(spark, capacity):
    rows = [*EDGE_CASE_ROWS, (20, " a" * 2047), (21, " a" * 2048), (22, " a" * 4095)]
    rows += [(100 + size, random_sentence(size, size)) for size in range(60)]
    packed_df = pack_documents(
        documents(spark, rows), capacity=capacity, pieces_per_group=30
    )
    packed_rows = collect_sorted_rows(packed_df)
    assert sort_rows(row[:5] for row in packed_rows) == sort_rows(
        reference_chunks(rows, capacity.longest_piece)
    )

    sequences = validate_and_group_sequences(packed_rows, capacity)
    for sequence_id, input_ids, doc_ids, _ in collect_sorted_rows(
        assemble_sequences(packed_df)
    ):
        chunks = sequences.pop(sequence_id)
        assert np.array(input_ids, "<u4").tobytes() == b"".join(
            chunk[4] for chunk in chunks
        )
        assert doc_ids == [chunk[0] for chunk in chunks]
    assert not sequences


def test_sample_corpus_packing_is_near_optimal(spark, data_root):
    packed_rows = collect_sorted_rows(packed_pieces(spark, f"{data_root}/sf0.01"))
    chunks = list(
        reference_chunks(
            given(f"{data_root}/sf0.01", "documents", "doc_id", "text"), 2048
        )
    )
    assert [row[:5] for row in packed_rows] == sort_rows(
        (*chunk[:4], zlib.crc32(chunk[4])) for chunk in chunks
    )
    min_sequences = math.ceil(sum(chunk[3] for chunk in chunks) / 2048)
    assert (
        len(validate_and_group_sequences(packed_rows, SequenceCapacity()))
        <= min_sequences * 1.005
    )


def test_empty_input_returns_no_sequences(spark):
    assert (
        collect_sorted_rows(assemble_sequences(pack_documents(documents(spark, []))))
        == []
    )
