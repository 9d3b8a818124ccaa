"""The daily vehicle fact table: fuel, distance and status for each vehicle and day."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.fleet.feeds import (
    deduplicate_lines,
    get_daily_snapshots,
    compute_reading_distances,
)
from tidemark.fleet.gold.carried_readings import get_readings_since
from tidemark.fleet.tables import (
    ACTIVE,
    LINE_ID,
    PERIOD_END,
    PERIOD_START,
    TableReader,
    source_tables,
)
from tidemark.functions.times import execution_date, in_date_range
from tidemark.operators.checks import find_duplicate_keys
from tidemark.operators.rows import union_all
from tidemark.plans.backfill import Checkpoint, DatedModel, backfill
from tidemark.plans.gate import Check, run_checks
from tidemark.plans.run_log import RunLog
from tidemark.sources.scratch import scratch_folder

JOB = "fleet_gold"
MODEL = "fact_vehicle_daily"
GRAIN = ("snapshot_date", "vehicle_code")
SCHEMA = """
    snapshot_date date, vehicle_code string, nm_fuel_l double, nm_actual_km double,
    flg_is_active_vehicle int
"""


def build_daily_fact(
    vehicles: DataFrame,
    expenses: DataFrame,
    odometer: DataFrame,
    first: date,
    last: date,
) -> DataFrame:
    """Build fact rows from ``first`` to ``last`` for the vehicles in each day's latest snapshot.

    The three sources are unioned and aggregated, which takes one shuffle instead of two joins.
    """
    is_active = F.col("vehicle_status").eqNullSafe(ACTIVE).cast("int")
    daily_vehicles = get_daily_snapshots(vehicles, first, last).select(
        *GRAIN, LINE_ID, is_active.alias("is_active")
    )
    in_period = in_date_range("snapshot_date", first, last)
    dated_expenses = expenses.withColumn(
        "snapshot_date", F.col("expense_ts").cast("date")
    )
    fuel_expenses = deduplicate_lines(
        dated_expenses.filter(in_period).dropna(subset="litres"), *GRAIN, "litres"
    )
    distances = compute_reading_distances(
        odometer.filter(F.col("reading_date") <= last)
    )
    daily_distances = distances.withColumnRenamed(
        "reading_date", "snapshot_date"
    ).filter(in_period)
    return (
        union_all([daily_vehicles, fuel_expenses.drop(LINE_ID), daily_distances])
        .dropna(subset="vehicle_code")
        .groupBy(*GRAIN)
        .agg(
            F.sum("litres").cast("double").alias("nm_fuel_l"),
            F.max("distance_km").cast("double").alias("nm_actual_km"),
            F.max_by("is_active", LINE_ID).alias("flg_is_active_vehicle"),
        )
        .dropna(subset="flg_is_active_vehicle")
    )


def daily_fact_model(name: str, read_feed: TableReader, warehouse: str) -> DatedModel:
    """Create the fact's ``DatedModel``, which stores each vehicle's last reading in ``warehouse``."""

    def build(first: date, last: date) -> DataFrame:
        vehicles = read_feed("bronze_vehicles")
        expenses = read_feed("bronze_expenses")
        readings = get_readings_since(
            read_feed("bronze_odometer"), first, f"{warehouse}/{name}_readings"
        )
        return build_daily_fact(vehicles, expenses, readings, first, last)

    return DatedModel(name, SCHEMA, "snapshot_date", build)


def catch_up_daily_fact(
    spark: SparkSession,
    data_dir: str,
    warehouse: str,
    checkpoint_dir: str,
    *,
    exec_date: str | date | None = None,
    initialise: bool = False,
    check: bool = False,
) -> DataFrame:
    """Backfill the dates since the model's checkpoint and optionally run data quality checks."""
    exec_date = execution_date(exec_date)
    log = RunLog(spark, f"{warehouse}/run_log", JOB)
    fact = backfill(
        spark,
        daily_fact_model(MODEL, source_tables(spark, data_dir), warehouse),
        f"{warehouse}/{MODEL}",
        Checkpoint(spark, checkpoint_dir, JOB, MODEL),
        exec_date=exec_date,
        initialise=initialise,
        log=log,
    ).read()
    if check:
        checks = [
            Check("one_row_per_vehicle_day", lambda: find_duplicate_keys(fact, GRAIN)),
            Check(
                "odometer_runs_forward", lambda: fact.filter(F.col("nm_actual_km") < 0)
            ),
        ]
        run_checks(
            spark, checks, f"{warehouse}/{MODEL}_checks", exec_date=exec_date, log=log
        )
    return fact


def daily_vehicle_fact(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    first_date: date = PERIOD_START,
    exec_date: date = PERIOD_END,
) -> DataFrame:
    """Backfill the fact through ``exec_date``, from ``first_date`` if it has no checkpoint."""
    warehouse = warehouse or scratch_folder(spark, "warehouse")
    checkpoint_dir = f"{warehouse}/checkpoints"
    checkpoint = Checkpoint(spark, checkpoint_dir, JOB, MODEL)
    if checkpoint.last_date is None:
        checkpoint.advance(first_date - timedelta(days=1))
    return catch_up_daily_fact(
        spark, data_dir, warehouse, checkpoint_dir, exec_date=exec_date
    )
