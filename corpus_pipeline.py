"""Build packed training sequences from raw documents: filter, deduplicate, decontaminate, pack.

Each stage takes the Spark session, the previous stage's output and the source table directory.
All stages except the last preserve their input columns, regardless of column names. Every stage
processes texts of any length without truncation and returns an empty result for empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.llm.decontamination import drop_contaminated
from tidemark.llm.packing import pack_documents
from tidemark.llm.quality import drop_low_quality
from tidemark.llm.queries import read_table, summarise_pieces
from tidemark.llm.simhash import drop_near_duplicates
from tidemark.llm.substrings import deduplicate_passages
from tidemark.llm.support.tables import write_intermediate
from tidemark.sources.scratch import temporary_steps


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that fail the current policy, including null and empty texts. IDs are ignored."""
    return drop_low_quality(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest ID (nulls last) in each SimHash group.

    Duplicate rows collapse to one row. Null texts and texts with no words form a single group.
    """
    return drop_near_duplicates(docs)


def remove_repeated_substrings(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove previously seen passages, update ``n_chars``, and drop documents that become empty.

    Null and empty texts pass through, null IDs sort last, and duplicate rows get the same edits.
    """
    return deduplicate_passages(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows that share a word 10-gram with a benchmark item or contain a shorter item in full.

    Null and empty texts are kept. Rows with null or duplicate IDs are evaluated independently.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the chunks of all rows, including duplicates, into sequences. Null text is one token."""
    return summarise_pieces(pack_documents(docs))


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("simhash_near_dedup", remove_near_duplicates),
    ("substring_dedup", remove_repeated_substrings),
    ("decontamination", remove_benchmark_leaks),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, writing each result to the shared checkpoint directory."""
    docs = read_table(spark, sf_dir, "documents")
    with temporary_steps(spark):
        for _, stage in STAGES:
            with temporary_steps(spark):
                docs = write_intermediate(stage(spark, docs, sf_dir), keep=True)
        return write_intermediate(docs, keep=True)
