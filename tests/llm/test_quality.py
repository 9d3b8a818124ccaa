"""Tests for quality metrics, filtering policies and rule ablations."""

from __future__ import annotations

import re
from collections import Counter

import pytest

from tests.llm.corpora import EDGE_CASE_ROWS, documents, random_sentence
from tests.support import assert_same_rows, collect_sorted_rows
from tidemark.llm import quality
from tidemark.sources.readers import create_literal_df


def reference_quality_metrics(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        i + n
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for n in range(3)
    }
    lines = [line for line in text.split("\n") if line.strip(" \t\r\x0b\x0c")]
    num_symbols = sum(map(text.count, "#*$%&|<>"))
    return (
        len(words),
        sum(map(len, words)),
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_metrics_match_reference_implementation(spark):
    rows = [
        *EDGE_CASE_ROWS,
        (20, "a a a a"),
        (21, "a b c\na b c\n \n \nA b c #|\na b c "),
        (22, "a b c"),
    ]
    columns = [
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    metrics_df = quality.compute_quality_metrics(documents(spark, rows))
    assert_same_rows(
        metrics_df.select(columns),
        [(doc_id, *reference_quality_metrics(text)) for doc_id, text in rows],
    )


def test_each_rule_sets_its_own_failure_bit(spark):
    clean_text = random_sentence(1, 100)
    lines = [random_sentence(seed, 20) for seed in range(5)]
    # Each text is constructed to fail exactly one rule.
    failing_texts = {
        "too_few_words": random_sentence(1, 49),
        "repetitive": f"{clean_text} {clean_text}",
        "symbol_heavy": clean_text.replace("a", "a#"),
        "odd_word_length": " ".join(word * 4 for word in clean_text.split()),
        "few_lettered_words": clean_text.replace(" ", " -- "),
        "garbled": clean_text.replace("a", "\ufffd"),
        "repeated_lines": f"{clean_text}\nYes.\n{lines[0]}\nYes.\n{lines[2]}\nYes.",
        "mostly_capitals": clean_text.upper(),
        "digit_heavy": clean_text.replace(" ", "123 "),
        "unfinished_lines": clean_text[:-1],
        "mostly_bullets": "\n".join(f"• {line}" for line in lines),
        "trailing_off": "..\n".join(lines),
    }
    assert list(failing_texts) == list(quality.RULES)
    metrics_df = quality.compute_quality_metrics(
        documents(spark, [(-1, clean_text), *enumerate(failing_texts.values())])
    )
    expected = [(-1, 0, True)] + [
        (bit, 1 << bit, bit >= 6) for bit in range(len(failing_texts))
    ]
    actual = quality.apply_policy(metrics_df)
    assert_same_rows(actual.select("doc_id", "failure_bits", "kept"), expected)


def test_ablations_count_rows_rejected_solely_by_each_rule(spark):
    failed_rules = [
        [],
        ["too_few_words"],
        ["too_few_words", "symbol_heavy"],
        ["repeated_lines"],
        ["repeated_lines", "digit_heavy"],
    ]
    rows = [
        (quality.rule_mask(rule_names), 10**i)
        for i, rule_names in enumerate(failed_rules)
    ]
    ablations_df = quality.compute_rule_ablations(
        create_literal_df(spark, rows, "failure_bits long, n_words long")
    )
    actual = {
        (version, rule): stats
        for version, _, rule, *stats in collect_sorted_rows(ablations_df)
    }
    assert actual[1, "too_few_words"] == [
        2,
        3,
        2,
        110,
        quality.rule_mask(["symbol_heavy"]),
    ]
    assert actual[3, "too_few_words"][:4] == [2, 2, 1, 10]
    assert actual[3, "repeated_lines"][:4] == [2, 2, 1, 10_000]
    assert actual[3, "garbled"] == [0, 2, 0, 0, 0]


def test_filtering_leaves_passing_rows_unchanged(spark):
    docs = documents(spark, EDGE_CASE_ROWS)
    filtered_docs = quality.drop_low_quality(docs)
    assert filtered_docs.columns == docs.columns
    assert_same_rows(
        filtered_docs,
        [
            row
            for row in collect_sorted_rows(docs)
            if reference_quality_metrics(row[1])[0] >= 50
        ],
    )


def test_empty_input_returns_no_metrics_or_ablations(spark):
    metrics_df = quality.compute_quality_metrics(documents(spark, []))
    assert (
        collect_sorted_rows(metrics_df)
        == collect_sorted_rows(quality.compute_rule_ablations(metrics_df))
        == []
    )


def test_rejects_unknown_rule_name():
    with pytest.raises(ValueError, match="no rules named dull"):
        quality.rule_mask(["dull"])
