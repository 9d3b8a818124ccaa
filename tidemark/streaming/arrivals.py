"""Helpers to stream files from a landing directory and process all available data."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tidemark.sources.scratch import temporary_steps


def read_landing_stream(
    spark: SparkSession,
    landing_path: str,
    schema: str | StructType,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Read Parquet files under ``landing_path`` recursively as a stream."""
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", True)
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing_path)


def drain(
    stream_df: DataFrame,
    checkpoint: str,
    process_batch: Callable[[DataFrame], None],
    output_mode: str = "append",
) -> None:
    """Run ``process_batch`` on each micro-batch available since ``checkpoint``, then stop.

    Spark replays the last micro-batch after a crash, so ``process_batch`` must be idempotent.
    """
    if not checkpoint:
        raise ValueError("a checkpoint location is required")

    def process_cached_batch(batch_df: DataFrame, _batch_id: int) -> None:
        # Cache the micro-batch to avoid decoding all its columns again on every use.
        batch_df.persist()
        try:
            with temporary_steps(batch_df.sparkSession):
                process_batch(batch_df)
        finally:
            batch_df.unpersist()

    query = (
        stream_df.writeStream.outputMode(output_mode)
        .foreachBatch(process_cached_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
