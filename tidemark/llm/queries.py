"""Queries that run each corpus operator on full tables with production settings.

The data directory contains ``documents``, ``pages``, ``benchmark`` and ``labels`` as
``<name>.parquet``. Large outputs, such as token ids, are reported as checksums.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import quality
from tidemark.llm.decontamination import measure_contamination
from tidemark.llm.extraction import extract_main_text
from tidemark.llm.packing import pack_documents
from tidemark.llm.sharding import assign_shards
from tidemark.llm.simhash import simhash_components
from tidemark.llm.substrings import remove_repeated_passages
from tidemark.llm.support.tables import write_intermediate
from tidemark.llm.token_files import read_token_files, write_token_files
from tidemark.llm.toxicity import train_toxicity_model, score_toxicity
from tidemark.sources.scratch import scratch_folder

NUM_SHARDS = 16
TOXICITY_THRESHOLD = 0.3


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table from Parquet."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def deduplicated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate passages, keeping the first occurrence, and report removals per document."""
    docs = read_table(spark, data_dir, "documents")
    return remove_repeated_passages(docs.select("doc_id", "text"))


def token_records(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Write token files to ``folder`` (scratch by default) and checksum the records read back."""
    folder = folder or scratch_folder(spark, "tokens")
    write_token_files(read_table(spark, data_dir, "documents"), folder)
    records = read_token_files(spark, folder)
    return records.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text and count its boilerplate lines."""
    texts = extract_main_text(read_table(spark, data_dir, "pages"))
    n_chars = F.length("text").cast("long").alias("n_chars")
    return texts.select("page_id", "url", "text", n_chars, "n_lines", "n_shared_lines")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a toxicity lexicon with 25% of the labels held out, then score every document."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = train_toxicity_model(
        docs, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    predicted = (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    scored = score_toxicity(docs, model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", predicted)


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into training sequences and return the placement of each piece."""
    return summarise_pieces(pack_documents(read_table(spark, data_dir, "documents")))


def summarise_pieces(pieces: DataFrame) -> DataFrame:
    """Replace the token ids of each packed piece with a CRC32 checksum."""
    checksum = F.crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id", "piece", "start", "length", checksum, "sequence_id", "offset"
    )


def shard_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and slot.

    Shards are balanced by row count. Adding a shard requires a full reshard.
    """
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    text = F.coalesce("text", F.lit(""))
    return assign_shards(docs, NUM_SHARDS).select(
        "doc_id",
        (F.octet_length(text).cast("long") + 1).alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
        "row_number",
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash fingerprint and near-duplicate group."""
    groups = simhash_components(read_table(spark, data_dir, "documents"))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def benchmark_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report benchmark contamination per document: overlapping words and matched items."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return measure_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize quality metrics, then apply the base and current policies to each document."""
    metrics = write_intermediate(
        quality.compute_quality_metrics(read_table(spark, data_dir, "documents"))
    )
    return quality.apply_policy(metrics).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        (~quality.BASE_POLICY.keeps(F.col("failure_bits"))).alias("base_failed"),
        "kept",
        "failure_bits",
    )
