"""Tests for winnowing-based decontamination against a brute-force n-gram search."""

from __future__ import annotations

import random
import re
from collections import defaultdict

import pytest

from tests.llm.corpora import EDGE_CASE_ROWS, documents, random_sentence, table
from tests.support import assert_same_rows, collect_sorted_rows, settings
from tidemark.llm.decontamination import (
    Winnowing,
    measure_contamination,
    drop_contaminated,
)


def reference_split_words(text):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def search(rows, items):
    ngram_index = defaultdict(set)
    for item_id, text in items:
        words = reference_split_words(text)
        for i in range(max(len(words) - 9, bool(words))):
            ngram_index[tuple(words[i : i + 10])].add(
                "" if item_id is None else str(item_id)
            )
    for doc_id, text in rows:
        words = reference_split_words(text)
        matched_positions = set()
        matched_items = set()
        for size in set(map(len, ngram_index)):
            for i in range(len(words) - size + 1):
                if item_ids := ngram_index.get(tuple(words[i : i + size])):
                    matched_positions.update(range(i, i + size))
                    matched_items |= item_ids
        yield doc_id, len(words), len(matched_positions), sorted(
            matched_positions
        ), sorted(matched_items)


def benchmark(spark, items):
    return table(spark, items, "item_id long, text string")


@pytest.mark.parametrize("phrase_words", [1, 7, 10])
def test_contamination_matches_brute_force_search(spark, phrase_words):
    rng = random.Random(3)
    # A two-word vocabulary produces many ties and near misses.
    texts = [
        " ".join(rng.choices(["ab", "C"], k=rng.randint(5, 40))) for _ in range(120)
    ]
    items = [
        *enumerate(texts[:20]),
        (30, None),
        (31, "?!"),
        (32, "one"),
        (None, "ÉCOLE, École"),
    ]
    items += [
        (33, random_sentence(7, 80)),
        (33, random_sentence(7, 80)),
        (33, random_sentence(1100, 30)),
        (34, "z " * 30),
    ]
    rows = [
        *EDGE_CASE_ROWS,
        *enumerate(texts[20:], 100),
        (40, "z-" * 9),
        (41, "Z_" * 500),
    ]
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        method = Winnowing(phrase_words=phrase_words)
        actual = measure_contamination(
            documents(spark, rows), benchmark(spark, items), method
        )
        assert_same_rows(actual, search(rows, items))


def test_drops_only_contaminated_rows_for_duplicate_ids(spark):
    docs = documents(spark, EDGE_CASE_ROWS)
    clean_docs = drop_contaminated(
        docs,
        benchmark(spark, [(1, random_sentence(9, 10)), (2, random_sentence(10, 12))]),
    )
    assert clean_docs.columns == docs.columns
    expected = [
        row
        for row in EDGE_CASE_ROWS
        if row[1] not in (random_sentence(9, 80), random_sentence(10, 80))
    ]
    assert_same_rows(clean_docs.select("doc_id", "text"), expected)


def test_empty_tables(spark):
    rows = [(1, "a b")]
    empty_benchmark_result = measure_contamination(
        documents(spark, rows), benchmark(spark, [])
    )
    assert collect_sorted_rows(empty_benchmark_result) == [(1, 2, 0, [], [])]
    assert (
        collect_sorted_rows(
            measure_contamination(documents(spark, []), benchmark(spark, rows))
        )
        == []
    )
