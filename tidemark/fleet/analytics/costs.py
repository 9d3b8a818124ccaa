"""Point-in-time attribution of expenses to vehicle versions and departments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.fleet.feeds import (
    VEHICLE_SPEC,
    deduplicate_lines,
    compute_reading_distances,
)
from tidemark.fleet.tables import LINE_ID, LOAD_TS, read_table, table_path
from tidemark.functions.metadata import VALID_FROM
from tidemark.functions.times import month_start
from tidemark.operators.rows import union_all
from tidemark.operators.scd2 import build_history
from tidemark.operators.skew import salted_join
from tidemark.operators.spec import Versioning
from tidemark.operators.temporal import as_of_join
from tidemark.sources.target import Target, Write


def expenses_with_vehicle_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the vehicle's segment, fuel and department as of ``expense_ts`` to each expense line."""
    expenses_df = read_table(spark, data_dir, "bronze_expenses")
    vehicles_df = read_table(spark, data_dir, "bronze_vehicles")
    versions_df = build_history(
        vehicles_df, VEHICLE_SPEC, Versioning(grain="instant")
    ).select(
        "vehicle_code",
        F.col(VALID_FROM).alias("version_from"),
        "segment_code",
        "fuel_type",
        "department_id",
    )
    lines_df = deduplicate_lines(expenses_df, "vehicle_code", "expense_ts", "amount")
    return as_of_join(
        lines_df,
        versions_df,
        ["vehicle_code"],
        "expense_ts",
        "version_from",
        key_sources=[expenses_df],
    )


def department_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate monthly spend by category and the vehicle's department as of ``expense_ts``."""
    expenses_df = read_table(spark, data_dir, "bronze_expenses")
    moves_df = read_table(spark, data_dir, "silver_moves")
    charges_df = as_of_join(
        deduplicate_lines(
            expenses_df, "vehicle_code", "expense_ts", "category", "amount"
        ),
        moves_df.select("vehicle_code", "move_ts", "move_id", "department_id"),
        ["vehicle_code"],
        "expense_ts",
        "move_ts",
        tiebreak=["move_id"],
        key_sources=[expenses_df, moves_df],
    )
    month = month_start("expense_ts").alias("month_start")
    return charges_df.groupBy(month, "department_id", "category").agg(
        F.count("*").alias("line_count"),
        F.count_distinct("vehicle_code").alias("vehicles"),
        F.sum("amount").alias("total_amount"),
    )


def cost_per_km(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly spend, distance and cost per kilometre for each vehicle."""
    expenses_df = read_table(spark, data_dir, "bronze_expenses")
    spend_df = deduplicate_lines(
        expenses_df.withColumn("month_start", month_start("expense_ts")),
        "vehicle_code",
        "month_start",
        "amount",
    )
    distances_df = compute_reading_distances(
        read_table(spark, data_dir, "bronze_odometer")
    )
    distances_df = distances_df.withColumn("month_start", month_start("reading_date"))
    monthly_totals_df = (
        union_all([spend_df.drop(LINE_ID), distances_df])
        .dropna(subset=["vehicle_code", "month_start"])
        .groupBy("vehicle_code", "month_start")
        .agg(
            F.sum("amount").alias("total_amount"),
            F.sum("distance_km").alias("distance_km"),
        )
    )
    distance = F.col("distance_km")
    return monthly_totals_df.withColumn(
        "cost_per_km",
        F.when(distance > 0, F.col("total_amount").cast("double") / distance),
    )


def placeholder_vehicles(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Write a placeholder dimension member for each vehicle with early-arriving expenses.

    An expense is early if it occurred before the vehicle appeared in any snapshot. A member is
    ``inferred`` until it appears in the vehicle feed, and ``resolved`` afterwards.
    """
    vehicles_df = read_table(spark, data_dir, "bronze_vehicles")
    first_seen_df = vehicles_df.groupBy("vehicle_code").agg(
        F.min(LOAD_TS).alias("listed_at")
    )
    expenses_df = read_table(spark, data_dir, "bronze_expenses")
    valid_expenses_df = expenses_df.dropna(subset=["vehicle_code", "expense_ts"])
    is_unmatched = F.col("listed_at").isNull()
    early_expenses_df = salted_join(
        valid_expenses_df, first_seen_df, ["vehicle_code"], "left"
    ).filter(is_unmatched | (F.col("expense_ts") < F.col("listed_at")))
    members_df = (
        deduplicate_lines(
            early_expenses_df, "vehicle_code", "listed_at", "expense_ts", "amount"
        )
        .groupBy("vehicle_code")
        .agg(
            F.when(F.bool_or(is_unmatched), "inferred")
            .otherwise("resolved")
            .alias("member_state"),
            F.min("expense_ts").alias("first_expense_ts"),
            F.min("listed_at").alias("listed_at"),
            F.count("*").alias("line_count"),
            F.sum("amount").alias("total_amount"),
        )
    )
    target = Target(spark, table_path(spark, warehouse, "placeholder_vehicles"))
    target.commit(rows=Write(members_df))
    return target.read()
