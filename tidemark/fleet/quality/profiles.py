"""Approximate, single-scan data profiling for the feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.fleet.tables import LOAD_TS, read_table
from tidemark.operators.sketches import (
    distinct_sketch,
    estimate_overlaps,
    estimate_frequent_values,
    merge_sketches,
)

VEHICLE_FEEDS = (
    "bronze_contracts",
    "bronze_expenses",
    "bronze_odometer",
    "bronze_vehicles",
)


def expense_batch_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each expense batch.

    Row and null counts are exact. Distinct counts of vehicles, suppliers and cumulative vehicles
    are HyperLogLog estimates.
    """
    batches = (
        read_table(spark, data_dir, "bronze_expenses")
        .groupBy(LOAD_TS)
        .agg(
            F.count("*").alias("row_count"),
            F.count_if(F.col("vehicle_code").isNull()).alias("null_codes"),
            distinct_sketch("vehicle_code").alias("vehicles"),
            distinct_sketch("supplier_id").alias("suppliers"),
        )
    )
    # The window is unpartitioned, but it only processes one sketch per batch.
    cumulative_sketch = merge_sketches("vehicles").over(Window.orderBy(LOAD_TS))
    sketch_columns = ("vehicles", "suppliers", "vehicles_so_far")
    return batches.withColumn("vehicles_so_far", cumulative_sketch).withColumns(
        {name: F.hll_sketch_estimate(name) for name in sketch_columns}
    )


def shared_vehicle_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct vehicle code counts and their overlap for each pair of feeds."""
    feeds = {feed: read_table(spark, data_dir, feed) for feed in VEHICLE_FEEDS}
    return estimate_overlaps(feeds, "vehicle_code").toDF(
        "left_feed", "right_feed", "left_vehicles", "right_vehicles", "shared_vehicles"
    )


def dominant_expense_keys(
    spark: SparkSession, data_dir: str, min_share: float = 0.01
) -> DataFrame:
    """Estimate which vehicle codes and suppliers have at least ``min_share`` of expense rows."""
    expenses = read_table(spark, data_dir, "bronze_expenses")
    return estimate_frequent_values(
        expenses, ["vehicle_code", "supplier_id"], min_share
    )
