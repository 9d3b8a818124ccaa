"""Daily utilisation and double-booking metrics for pool vehicles."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.fleet.feeds import deduplicate_lines, get_daily_snapshots
from tidemark.fleet.tables import PERIOD_END, PERIOD_START, read_table
from tidemark.functions.times import TIMESTAMP_NTZ, seconds_between
from tidemark.plans.backfill import DatedModel
from tidemark.plans.warehouse import Warehouse
from tidemark.sources.scratch import scratch_folder

MODEL = "pool_utilisation"
SCHEMA = """
    usage_date date, vehicle_code string, bookings bigint, booked_hours double,
    double_booked_hours double, peak_bookings bigint
"""

_GRAIN = ("usage_date", "vehicle_code")


def build_pool_utilisation(bookings: DataFrame, first: date, last: date) -> DataFrame:
    """Compute utilisation per day and vehicle from the latest bookings snapshot as of that day.

    Uses a sweep line: bookings become start (+1) and end (-1) events, and a running sum counts
    concurrent bookings. This avoids a self-join, however many bookings a vehicle has.
    """
    day = F.col("snapshot_date")
    clipped_columns = {
        "usage_date": day,
        "start": F.greatest("booked_from", day.cast(TIMESTAMP_NTZ)),
        "end": F.least("booked_to", F.date_add(day, 1).cast(TIMESTAMP_NTZ)),
    }
    intervals = (
        get_daily_snapshots(bookings, first, last)
        .dropna(subset=["vehicle_code", "booked_from", "booked_to"])
        .withColumns(clipped_columns)
        .filter(F.col("start") < F.col("end"))
    )
    event_window = Window.partitionBy(*_GRAIN).orderBy("instant")
    sweep_columns = {
        "in_force": F.sum("change").over(event_window),
        "seconds": seconds_between(
            F.col("instant"), F.lead("instant").over(event_window)
        ),
    }

    def sum_booked_hours(min_bookings: int) -> Column:
        seconds = F.when(F.col("in_force") >= min_bookings, F.col("seconds")).otherwise(
            0
        )
        return F.sum(seconds).cast("double") / 3600

    return (
        deduplicate_lines(intervals, *_GRAIN, "start", "end")
        .selectExpr(*_GRAIN, "stack(2, `start`, 1, `end`, -1) AS (instant, change)")
        .groupBy(*_GRAIN, "instant")
        .agg(
            F.sum("change").alias("change"),
            F.count_if(F.col("change") > 0).alias("starting"),
        )
        .withColumns(sweep_columns)
        .groupBy(*_GRAIN)
        .agg(
            F.sum("starting").alias("bookings"),
            sum_booked_hours(1).alias("booked_hours"),
            sum_booked_hours(2).alias("double_booked_hours"),
            F.max("in_force").alias("peak_bookings"),
        )
    )


def pool_utilisation(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    first_date: date = PERIOD_START,
    exec_date: date = PERIOD_END,
) -> DataFrame:
    """Backfill the pool mart through ``exec_date``, from ``first_date`` if it has no checkpoint."""
    tables = Warehouse(
        spark, warehouse or scratch_folder(spark, "warehouse"), "fleet_pool"
    )
    if tables.checkpoint(MODEL).last_date is None:
        tables.checkpoint(MODEL).advance(first_date - timedelta(days=1))

    def build(first: date, last: date) -> DataFrame:
        return build_pool_utilisation(
            read_table(spark, data_dir, "bronze_pool"), first, last
        )

    tables.backfill([DatedModel(MODEL, SCHEMA, "usage_date", build)], exec_date)
    return tables.table(MODEL)
