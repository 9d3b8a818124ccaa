"""Rule-based document quality filtering, with rule failures stored as a bitmask.

The text is scanned once to build a metrics table of a few dozen bytes per document. Current and
future policies, as well as rule ablations, are evaluated from that table alone.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.support.tables import unnest_row, nest_row
from tidemark.llm.support.words import Words, byte_class
from tidemark.llm.support.workers import map_texts

# Failure condition for each rule. A rule's position is its bit index, so add new rules at the end.
RULES = {
    "too_few_words": "n_words < 50",
    "repetitive": "100 * n_repeat_words > 50 * n_words",
    "symbol_heavy": "10 * n_symbols > n_words",
    "odd_word_length": "word_chars NOT BETWEEN 2 * n_words AND 15 * n_words",
    "few_lettered_words": "100 * n_lettered_words < 70 * n_words",
    "garbled": "100 * n_broken_chars > word_chars",
    "repeated_lines": "100 * n_dup_lines > 30 * n_lines",
    "mostly_capitals": "2 * n_capitals > word_chars",
    "digit_heavy": "4 * n_digits > word_chars",
    "unfinished_lines": "100 * n_finished_lines < 12 * n_lines",
    "mostly_bullets": "100 * n_bullet_lines > 90 * n_lines",
    "trailing_off": "100 * n_ellipsis_lines > 30 * n_lines",
}

# Each UTF-8 code point has exactly one byte outside 0x80-0xBF, so these classes count characters.
_CHARACTER_CLASSES = {
    "word_chars": byte_class(rb"[^\x20\x09-\x0D\x80-\xBF]"),
    "n_symbols": byte_class(rb"[#*$%&|<>]"),
    "n_capitals": byte_class(rb"[A-Z]"),
    "n_digits": byte_class(rb"[0-9]"),
    "n_broken_chars": byte_class(rb"[\x00-\x08\x0E-\x1F\x7F]"),
}
_LINE_METRICS = (
    "n_lines",
    "n_dup_lines",
    "n_finished_lines",
    "n_bullet_lines",
    "n_ellipsis_lines",
)
METRICS = (
    "n_words",
    "n_repeat_words",
    "n_lettered_words",
    *_CHARACTER_CLASSES,
    *_LINE_METRICS,
)

_LETTERS = byte_class(rb"[A-Za-z\xC3-\xE1\xE3-\xEF]")
_SENTENCE_ENDS = tuple(mark.encode() for mark in ".!?\"'”»。！？")
_BULLETS = tuple(mark.encode() for mark in "-*•◦▪")
_ELLIPSES = (b"...", "…".encode())
_REPLACEMENT_CHARACTER = "\N{REPLACEMENT CHARACTER}".encode()


def rule_mask(names: Iterable[str]) -> int:
    """Return the bitmask for the given rule names."""
    if unknown := set(names) - set(RULES):
        raise ValueError(f"there are no rules named {', '.join(sorted(unknown))}")
    return sum(1 << bit for bit, name in enumerate(RULES) if name in names)


@dataclass(frozen=True)
class QualityPolicy:
    """A filter policy allowing no ``fatal`` failures and at most ``tolerance`` ``minor`` ones."""

    fatal: tuple[str, ...]
    minor: tuple[str, ...] = ()
    tolerance: int = 0

    def keeps(self, failure_bits: Column) -> Column:
        """Return a boolean column that is true where ``failure_bits`` passes this policy."""
        minor_failures = F.bit_count(failure_bits.bitwiseAND(rule_mask(self.minor)))
        no_fatal_failures = failure_bits.bitwiseAND(rule_mask(self.fatal)) == 0
        return no_fatal_failures & (minor_failures <= self.tolerance)


_BASE_RULES = ("too_few_words", "repetitive")
_NON_PROSE_RULES = ("symbol_heavy", "odd_word_length", "few_lettered_words", "garbled")
_FORMATTING_RULES = (
    "repeated_lines",
    "mostly_capitals",
    "digit_heavy",
    "unfinished_lines",
    "mostly_bullets",
    "trailing_off",
)

# Policies by version. Never modify a published version, so that corpora stay reproducible.
POLICIES = {
    1: QualityPolicy(_BASE_RULES),
    2: QualityPolicy(_BASE_RULES + _NON_PROSE_RULES),
    3: QualityPolicy(_BASE_RULES + _NON_PROSE_RULES, _FORMATTING_RULES, tolerance=1),
}
BASE_POLICY = POLICIES[1]
CURRENT_POLICY = POLICIES[3]


def compute_quality_metrics(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, the ``METRICS`` columns and the ``failure_bits`` bitmask for each row.

    Text is processed without truncation or a shuffle. Null text is treated as empty and fails
    ``too_few_words``. Null ids and duplicate rows are preserved. Empty input produces empty output.
    """
    return _evaluate_rules(docs.select("doc_id", "text"), "doc_id")


def apply_policy(
    metrics: DataFrame, policy: QualityPolicy = CURRENT_POLICY
) -> DataFrame:
    """Add a boolean ``kept`` column indicating whether each document passes ``policy``."""
    return metrics.withColumn("kept", policy.keeps(F.col("failure_bits")))


def drop_low_quality(
    docs: DataFrame, policy: QualityPolicy = CURRENT_POLICY
) -> DataFrame:
    """Return the rows that pass ``policy``, unchanged. See :func:`compute_quality_metrics`."""
    metrics = _evaluate_rules(nest_row(docs, F.col("text")), "row")
    return unnest_row(apply_policy(metrics, policy).filter("kept"))


def compute_rule_ablations(
    metrics: DataFrame, policies: Mapping[int, QualityPolicy] = POLICIES
) -> DataFrame:
    """Compute the effect of removing each rule from each policy version.

    ``n_failed`` counts documents that fail the rule, and ``n_kept`` those that pass the policy.
    ``n_regained`` and ``words_regained`` count the extra documents and words kept without the rule.
    ``failed_with`` is the bitmask of all other rules that fail on any of the same documents.

    The metrics are pre-aggregated by ``failure_bits``. Empty input produces empty output.
    """
    failure_bits = F.col("failure_bits")
    rule_bit = F.expr("shiftleft(1L, bit)")
    other_bits = failure_bits.bitwiseAND(F.bitwise_not(rule_bit))
    policy_results = [
        F.struct(
            F.lit(version).alias("version"),
            policy.keeps(failure_bits).alias("kept"),
            (policy.keeps(other_bits) & ~policy.keeps(failure_bits)).alias("regained"),
        )
        for version, policy in policies.items()
    ]

    def sum_if(col_name: str, condition: Column) -> Column:
        return F.sum(F.when(condition, F.col(col_name)).otherwise(0))

    return (
        metrics.groupBy(failure_bits)
        .agg(F.count("*").alias("documents"), F.sum("n_words").alias("words"))
        .select("*", F.posexplode(F.lit(list(RULES))).alias("bit", "rule"))
        .select("*", F.inline(F.array(*policy_results)))
        .groupBy("version", "bit", "rule")
        .agg(
            sum_if("documents", failure_bits != other_bits).alias("n_failed"),
            sum_if("documents", F.col("kept")).alias("n_kept"),
            sum_if("documents", F.col("regained")).alias("n_regained"),
            sum_if("words", F.col("regained")).alias("words_regained"),
            F.bit_or(F.when(failure_bits != other_bits, other_bits).otherwise(0)).alias(
                "failed_with"
            ),
        )
    )


def _evaluate_rules(df: DataFrame, passthrough_col: str) -> DataFrame:
    return_type = pa.struct({name: pa.int64() for name in METRICS})
    metrics = df.select(
        passthrough_col,
        map_texts(_compute_text_metrics, return_type, F.col("text")).alias("measured"),
    )
    bitmask_sql = " | ".join(
        f"if({condition}, {1 << bit}L, 0L)"
        for bit, condition in enumerate(RULES.values())
    )
    return metrics.select(passthrough_col, "measured.*").withColumn(
        "failure_bits", F.expr(bitmask_sql)
    )


def _compute_text_metrics(texts: Sequence[bytes]) -> pa.StructArray:
    words = Words(texts, keep_case=True)
    counts = {
        name: np.add.reduceat(
            words.flags(char_class), words.text_starts[:-1], dtype=np.int64
        )
        for name, char_class in _CHARACTER_CLASSES.items()
    }
    counts["n_broken_chars"] += [text.count(_REPLACEMENT_CHARACTER) for text in texts]
    counts["n_words"] = np.diff(words.bounds)
    counts["n_repeat_words"] = words.count_by_text(_flag_repeated_ngrams(words, 3))
    has_letter = np.logical_or.reduceat(words.flags(_LETTERS), words.starts)
    counts["n_lettered_words"] = words.count_by_text(has_letter)
    counts.update(zip(_LINE_METRICS, zip(*map(_count_lines, texts))))
    columns = [pa.array(counts[name], pa.int64()) for name in METRICS]
    return pa.StructArray.from_arrays(columns, METRICS)


def _flag_repeated_ngrams(words: Words, ngram_size: int) -> np.ndarray:
    """Flag words that belong to an n-gram occurring more than once in the same text."""
    ngram_starts = words.windows(ngram_size)
    keys = words.grams(ngram_size)[ngram_starts] + words.owners[ngram_starts]
    order = np.argsort(keys)
    equal_to_next = np.flatnonzero(np.diff(keys[order]) == 0)
    repeated_starts = ngram_starts[
        order[np.concatenate([equal_to_next, equal_to_next + 1])]
    ]
    flags = np.zeros(len(words), bool)
    flags[repeated_starts[:, None] + np.arange(ngram_size)] = True
    return flags


def _count_lines(text: bytes) -> tuple[int, ...]:
    lines = [line for line in text.split(b"\n") if line and not line.isspace()]
    trimmed = [line.strip() for line in lines]
    return (
        len(lines),
        len(lines) - len(set(lines)),
        sum(line.endswith(_SENTENCE_ENDS) for line in trimmed),
        sum(line.startswith(_BULLETS) for line in trimmed),
        sum(line.endswith(_ELLIPSES) for line in trimmed),
    )
