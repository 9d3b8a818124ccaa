"""Bronze feed checks for defects that would otherwise propagate into the history tables."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.fleet.feeds import (
    CONTRACT_SPEC,
    DEPARTMENT_SPEC,
    READING_SPEC,
    VEHICLE_VALUE_COLUMNS,
    VEHICLE_SPEC,
    compute_reading_distances,
)
from tidemark.fleet.tables import LINE_ID, LOAD_TS, read_feeds, read_table, table_path
from tidemark.functions.keys import business_key, key_text, text_digest
from tidemark.operators.changes import find_hash_mismatches, check_snapshot_sizes
from tidemark.operators.rows import union_all
from tidemark.operators.screening import find_rejected_lines
from tidemark.operators.spec import LoadSpec
from tidemark.plans.catch_up import screen_batches
from tidemark.session import run_concurrently

SNAPSHOT_FEEDS = ("bronze_vehicles", "bronze_pool", "bronze_departments")
KEYED_FEEDS = {
    "bronze_vehicles": VEHICLE_SPEC,
    "bronze_contracts": CONTRACT_SPEC,
    "bronze_odometer": READING_SPEC,
    "bronze_departments": DEPARTMENT_SPEC,
}


def rejected_odometer_lines(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Write valid odometer rows, quarantine the rest and return the rejected lines with reasons."""
    source = read_table(spark, data_dir, "bronze_odometer")
    path = table_path(spark, warehouse, "screened_odometer")
    quarantine = screen_batches(source, path, READING_SPEC, strict=strict).read(
        "quarantine"
    )
    line_columns = [
        f"line.{name}" for name in (LINE_ID, *READING_SPEC.key_columns, LOAD_TS)
    ]
    return quarantine.select(*line_columns, "reason", "rejected_rows")


def unreliable_vehicle_hashes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return vehicle rows whose source hash would cause a missed or spurious change on load."""
    source = read_table(spark, data_dir, "bronze_vehicles")
    source = source.withColumn("notes", text_digest("notes"))
    return find_hash_mismatches(source, VEHICLE_SPEC, VEHICLE_VALUE_COLUMNS)


def colliding_reading_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return reading surrogate keys that collide because they ignore case, padding and nulls."""
    keys = READING_SPEC.key_columns
    natural_key_counts = (
        read_table(spark, data_dir, "bronze_odometer").groupBy(*keys).count()
    )
    return (
        natural_key_counts.groupBy(
            key_text(keys).alias("key_text"),
            business_key(keys).alias("suk_reading_key"),
        )
        .agg(F.count("*").alias("natural_keys"), F.sum("count").alias("row_count"))
        .filter(F.col("natural_keys") > 1)
    )


def snapshot_volumes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each full snapshot's size, flagging those small enough to cause a mass deletion."""
    return check_snapshot_sizes(
        read_feeds(spark, data_dir, SNAPSHOT_FEEDS), LOAD_TS, LINE_ID, ["feed"]
    )


def odometer_rollbacks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return readings that are lower than the vehicle's previous reading after all corrections."""
    distances = compute_reading_distances(
        read_table(spark, data_dir, "bronze_odometer")
    )
    return distances.filter(F.col("distance_km") < 0)


def rejections_by_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rejected lines and rows per keyed feed, batch and rejection reason."""

    def find_rejections(feed: str, spec: LoadSpec) -> DataFrame:
        source = spec.prepare(read_table(spark, data_dir, feed))
        rejected = find_rejected_lines(
            source, spec, keep_unhashed=feed in SNAPSHOT_FEEDS
        )
        return rejected.select(F.lit(feed).alias("feed"), f"line.{LOAD_TS}", "*").drop(
            "line"
        )

    rejections = run_concurrently(
        spark, [partial(find_rejections, *entry) for entry in KEYED_FEEDS.items()]
    )
    return (
        union_all(rejections)
        .groupBy("feed", LOAD_TS, "reason")
        .agg(
            F.count("*").alias("line_count"),
            F.sum("rejected_rows").alias("rejected_rows"),
        )
    )
