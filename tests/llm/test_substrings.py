"""Tests for passage deduplication against a brute-force comparison of paragraphs and n-grams."""

from __future__ import annotations

from collections import defaultdict
from itertools import combinations, groupby

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    replace_words,
    given,
    random_sentence,
    reference_connected_components,
)
from tests.support import assert_same_rows, collect_sorted_rows
from tidemark.llm.minhash import MinHash
from tidemark.llm.queries import deduplicated_passages
from tidemark.llm.substrings import remove_repeated_passages, deduplicate_passages


def reference_cluster_representatives(paragraphs):
    """Cluster word lists by Jaccard similarity and map each to the first index in its component."""
    shingle_sets = [
        {tuple(words[pos : pos + 5]) for pos in range(max(1, len(words) - 4))}
        for words in paragraphs
    ]
    first_seen, inverted_index = {}, defaultdict(list)
    canonical_indices = [
        first_seen.setdefault(frozenset(shingles), index)
        for index, shingles in enumerate(shingle_sets)
    ]
    for index in first_seen.values():
        for shingle in shingle_sets[index]:
            inverted_index[shingle].append(index)
    pairs = {
        pair for indices in inverted_index.values() for pair in combinations(indices, 2)
    }
    edges = [
        (i, j)
        for i, j in pairs
        if 5 * len(shingle_sets[i] & shingle_sets[j])
        >= 4 * len(shingle_sets[i] | shingle_sets[j])
    ]
    roots = reference_connected_components(len(paragraphs), edges)
    return [roots[index] for index in canonical_indices]


def reference_deduplicated_words(rows):
    """Return words by unique ID, excluding repeated paragraphs, paragraph runs and n-grams."""
    paragraphs, spans, first_seen, duplicate_positions = [], [], {}, set()
    for doc_id, text in sorted(rows):
        words = []
        for paragraph in filter(
            None, map(bytes.split, text.encode().lower().split(b"\n"))
        ):
            paragraphs.append(paragraph)
            spans.append((doc_id, len(words), len(words) + len(paragraph)))
            words += paragraph
        for offset in range(len(words) - 49):
            if first_seen.setdefault(
                tuple(words[offset : offset + 50]), (doc_id, offset)
            ) <= (doc_id, offset - 50):
                duplicate_positions |= {
                    (doc_id, pos) for pos in range(offset, offset + 50)
                }
    roots = reference_cluster_representatives(paragraphs)
    first_run_ends = {}
    for i, (doc_id, start, end) in enumerate(spans):
        if roots[i] != i and end - start >= 50:
            duplicate_positions |= {(doc_id, pos) for pos in range(start, end)}
        for j in range(i, len(paragraphs)):
            if spans[j][0] != doc_id:
                break
            run, end = tuple(roots[i : j + 1]), spans[j][2]
            sizes = [len(paragraphs[root]) for root in run]
            is_minimal_run = sum(sizes) >= 50 > sum(sizes) - max(sizes[0], sizes[-1])
            if is_minimal_run and first_run_ends.setdefault(run, (doc_id, end)) <= (
                doc_id,
                start,
            ):
                duplicate_positions |= {(doc_id, pos) for pos in range(start, end)}
    retained_words = {doc_id: [] for doc_id, _ in rows}
    for doc_id, text in rows:
        for is_duplicate, group in groupby(
            enumerate(text.split()),
            lambda item: (doc_id, item[0]) in duplicate_positions,
        ):
            words = [word for _, word in group]
            retained_words[doc_id] += [] if is_duplicate and len(words) >= 50 else words
    return retained_words


def assert_matches_brute_force(result, rows):
    expected = reference_deduplicated_words(rows)
    original_texts = dict(rows)
    actual = collect_sorted_rows(
        result, "doc_id", "text", "n_removed_words", "removed_spans"
    )
    assert len(actual) == len(rows)
    for doc_id, text, n_removed, spans in actual:
        remaining_text = original_texts[doc_id]
        assert text.split() == expected[doc_id]
        assert n_removed == len(remaining_text.split()) - len(text.split())
        for span in reversed(spans):
            remaining_text = (
                remaining_text[: span["start"]] + remaining_text[span["end"] :]
            )
        assert text == remaining_text
    assert any(n_removed for _, _, n_removed, _ in actual)


def test_finds_all_matches_in_oversized_lsh_buckets(spark):
    base_text = random_sentence(1, 90)
    shared_prefix = random_sentence(2, 48)
    variants = [
        replace_words(base_text, *range(44 - step, 45 + step))
        for step in range(0, 30, 2)
    ]
    variants += [replace_words(base_text, 45, pos) for pos in range(0, 90, 3)]
    variants += [
        f"{shared_prefix} {random_sentence(100 + size, 2 + size // 3)}"
        for size in range(45)
    ]
    rows = [
        (i * 37 % 101, f"{random_sentence(i + 500, 9)}\n{text}")
        for i, text in enumerate(variants)
    ]
    result = remove_repeated_passages(documents(spark, rows), MinHash(chunk_size=4))
    assert_matches_brute_force(result, rows)


def test_removes_only_previously_seen_ngrams_from_overlapping_excerpts(spark):
    rng = np.random.default_rng(3)
    sources = [
        random_sentence(3, 300).split(),
        random_sentence(4, 7).split() * 45,
        ["la"] * 300,
    ]
    texts = []
    for i in range(60):
        start = rng.integers(0, 200)
        size = rng.integers(48, 100)
        words = [f"before{i}", *sources[i % 3][start : start + size], f"after{i}"]
        texts += ["\n".join(words)] * (1 + i % 2)
    rows = list(zip(rng.permutation(len(texts)).tolist(), texts))
    assert_matches_brute_force(remove_repeated_passages(documents(spark, rows)), rows)


def test_sample_corpus_deduplication_matches_brute_force(spark, data_root):
    rows = given(f"{data_root}/sf0.001", "documents", "doc_id", "text")
    assert_matches_brute_force(
        deduplicated_passages(spark, f"{data_root}/sf0.001"), rows
    )


def test_removes_duplicates_at_any_position_and_preserves_edge_case_rows(spark):
    passage = random_sentence(20, 70)
    short_passage = random_sentence(21, 49)
    repeated_passage = random_sentence(22, 50)
    wrapped_passage = "\n".join(
        " ".join(passage.split()[i : i + 10]) for i in range(0, 70, 10)
    )
    cases = [
        (
            20,
            f"First.\n{passage}\n{short_passage} a",
            f"First.\n{passage}\n{short_passage} a",
        ),
        (21, f"Één.\n\n{replace_words(passage, 35)}\nEnd.", "Één.\n\nEnd."),
        (
            22,
            f"{random_sentence(23, 60)} {passage} after",
            f"{random_sentence(23, 60)} after",
        ),
        (23, f"{wrapped_passage}\nTail.", "Tail."),
        (
            24,
            f"{random_sentence(24, 30)} {short_passage}",
            f"{random_sentence(24, 30)} {short_passage}",
        ),
        (
            25,
            f"{repeated_passage}\nBetween.\n{repeated_passage}",
            f"{repeated_passage}\nBetween.",
        ),
        (None, f"Head.\n{passage}", "Head."),
        (None, f"Head.\n{passage}", "Head."),
    ]
    fully_duplicated_rows = [(26, f" {passage}\n"), (27, f"Quote: {passage}")]
    rows = [*EDGE_CASE_ROWS, *[case[:2] for case in cases], *fully_duplicated_rows]
    docs = documents(spark, rows).withColumn("n_chars", F.length("text").cast("long"))
    deduplicated_docs = deduplicate_passages(docs)
    assert deduplicated_docs.dtypes == docs.dtypes
    expected = [*EDGE_CASE_ROWS, *[case[::2] for case in cases]]
    assert_same_rows(
        deduplicated_docs.select("doc_id", "text", "n_chars"),
        [
            (doc_id, text, None if text is None else len(text))
            for doc_id, text in expected
        ],
    )


def test_removes_short_near_duplicate_paragraphs_only_if_run_reaches_min_words(spark):
    first = random_sentence(40, 20)
    second = random_sentence(41, 28)
    third = random_sentence(42, 20)
    second_edited_end = replace_words(second, 27)
    second_edited_start = replace_words(second, 0)
    unchanged_rows = [
        (1, f"A heading\n{first}\n{second}\n{third}\nThe end."),
        (2, f"Too few:\n{first}\n{second_edited_start}"),
        (3, f"{third}\n{second_edited_end}\n{first}"),
        (4, f"{first}\nApart.\n{second_edited_end}\nAgain.\n{third}"),
    ]
    near_duplicate_row = (
        5,
        f"Own.\nA heading\n{first}\n\n{second_edited_end}\n{third}\nThe end.\nOwn too.",
    )
    result = remove_repeated_passages(
        documents(spark, [*unchanged_rows, near_duplicate_row])
    )
    assert_same_rows(
        result.select("doc_id", "text"), [*unchanged_rows, (5, "Own.\nOwn too.")]
    )


def test_removes_passages_repeated_within_document_or_across_rows_with_same_id(spark):
    repeated_passage = random_sentence(30, 55)
    same_id_passage = random_sentence(31, 55)
    null_id_passage = random_sentence(32, 55)
    phrase = random_sentence(33, 10)
    rows = [
        (1, f"A {repeated_passage} b {repeated_passage} c"),
        (2, " ".join([phrase] * 30)),
    ]
    for doc_id, passage in [(3, same_id_passage), (None, null_id_passage)]:
        rows += [
            (doc_id, f"{random_sentence(seed, 30)} {passage}") for seed in (34, 35)
        ]
    result = remove_repeated_passages(documents(spark, rows))
    expected_removed_counts = [
        (1, 55),
        (2, 250),
        (3, 0),
        (3, 55),
        (None, 0),
        (None, 55),
    ]
    assert_same_rows(
        result.select("doc_id", "n_removed_words"), expected_removed_counts
    )
    texts = dict(collect_sorted_rows(result, "doc_id", "text"))
    assert (texts[1], texts[2]) == (f"A {repeated_passage} b c", " ".join([phrase] * 5))


def test_lsh_bands_meet_recall_at_threshold_and_rarely_collide_at_low_similarity():
    hashes = np.random.default_rng(0).integers(0, 2**64, (4000, 100), np.uint64)

    def compute_collision_rate(size):
        starts = np.arange(len(hashes)) * size
        left = hashes[:, :size].ravel()
        right = hashes[:, -size:].ravel()
        band_matches = MinHash().band_keys(left, starts) == MinHash().band_keys(
            right, starts
        )
        return band_matches.any(axis=1).mean()

    assert compute_collision_rate(90) > 0.997
    assert compute_collision_rate(60) < 0.02


def test_rejects_invalid_settings(spark):
    with pytest.raises(ValueError, match="cannot reach"):
        MinHash(max_hashes=2)
    with pytest.raises(ValueError, match="min_words"):
        remove_repeated_passages(documents(spark, []), min_words=3)
