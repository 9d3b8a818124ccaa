"""Tests for SimHash grouping against a brute-force pairwise comparison."""

from __future__ import annotations

import re
from itertools import combinations

import pytest
from xxhash import xxh64_intdigest

from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    replace_words,
    given,
    random_sentence,
    reference_connected_components,
)
from tests.support import assert_same_rows, collect_sorted_rows
from tidemark.llm.queries import near_duplicate_groups
from tidemark.llm.simhash import SimHash, drop_near_duplicates, simhash_components


def fingerprint(text):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [f"{xxh64_intdigest(shingle.encode(), 42):064b}" for shingle in shingles]
    return sum(
        (2 * bits.count("1") > len(bits)) << 63 - i
        for i, bits in enumerate(zip(*hashes))
    )


def reference_simhash_groups(rows):
    rows = sorted(rows, key=lambda row: (row[0] is None, row[0] or 0))
    simhashes = [fingerprint(text) for _, text in rows]
    pairs = combinations(range(len(rows)), 2)
    edges = [(i, j) for i, j in pairs if (simhashes[i] ^ simhashes[j]).bit_count() <= 3]
    roots = reference_connected_components(len(rows), edges)
    return [
        (row[0], simhash, rows[root][0])
        for row, simhash, root in zip(rows, simhashes, roots)
    ]


@pytest.mark.parametrize("method", [SimHash(), SimHash(blocks=4, chunk_size=8)])
def test_components_match_brute_force(spark, method):
    near_duplicates = [
        (100 + i, replace_words(random_sentence(0, 150), i)) for i in range(150)
    ]
    rows = [
        *EDGE_CASE_ROWS,
        *near_duplicates,
        (7, random_sentence(0, 150)),
        (None, random_sentence(8, 80)),
    ]
    expected = [
        (doc_id, simhash - (simhash >> 63 << 64), group_id)
        for doc_id, simhash, group_id in reference_simhash_groups(rows)
    ]
    assert 20 < len({group_id for *_, group_id in expected}) < 150
    assert_same_rows(simhash_components(documents(spark, rows), method), expected)


def test_sample_corpus_groups_match_brute_force(spark, data_root):
    expected = reference_simhash_groups(
        given(f"{data_root}/sf0.001", "documents", "doc_id", "text")
    )
    actual = near_duplicate_groups(spark, f"{data_root}/sf0.001")
    assert_same_rows(
        actual,
        [
            (doc_id, f"{simhash:016x}", group_id)
            for doc_id, simhash, group_id in expected
        ],
    )


def test_any_three_bit_flips_leave_at_least_one_key_unchanged():
    masks = SimHash().key_masks()
    for bits in combinations(range(64), 3):
        flipped_bits = sum(1 << bit for bit in bits)
        assert any(mask & flipped_bits == 0 for mask in masks)


def test_keeps_exactly_one_row_per_group(spark):
    docs = documents(
        spark, [*EDGE_CASE_ROWS, (50, random_sentence(8, 80).capitalize())]
    )
    deduplicated_docs = drop_near_duplicates(docs)
    assert deduplicated_docs.columns == docs.columns
    expected = set(EDGE_CASE_ROWS) - {
        EDGE_CASE_ROWS[1],
        EDGE_CASE_ROWS[2],
        (None, None),
    }
    assert_same_rows(deduplicated_docs.select("doc_id", "text"), expected)


def test_empty_input_returns_no_rows(spark):
    assert collect_sorted_rows(simhash_components(documents(spark, []))) == []


def test_rejects_too_few_blocks():
    with pytest.raises(ValueError):
        SimHash(blocks=3)
