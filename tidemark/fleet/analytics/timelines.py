"""Point-in-time and historical views of the fleet and its contracts."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.fleet.feeds import CONTRACT_SPEC, VEHICLE_SPEC
from tidemark.fleet.tables import (
    ARRIVAL_TS,
    ELECTRIC,
    LINE_ID,
    LOAD_TS,
    PERIOD_END,
    PERIOD_START,
    VEHICLE_KEY,
    read_table,
)
from tidemark.functions.metadata import (
    VALID_FROM,
    VALID_TO,
    is_current,
    is_live,
    last_valid_day,
)
from tidemark.functions.times import (
    TIMESTAMP_NTZ,
    OPEN_END,
    time_literal,
    seconds_between,
)
from tidemark.operators.batches import build_batch_calendar
from tidemark.operators.changes import find_snapshot_runs
from tidemark.operators.intervals import expand_as_of_dates, count_daily_members
from tidemark.operators.scd2 import build_history
from tidemark.operators.screening import select_candidates, build_observations
from tidemark.operators.spec import Versioning
from tidemark.operators.temporal import find_late_arrival_discrepancies, overlap_join

_VEHICLE_COLUMNS = (
    VEHICLE_KEY,
    "buk_vehicle_code",
    "license_plate",
    "buk_segment_key",
    "fuel_type",
)
_DAY = timedelta(days=1)


def current_vehicles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current dimension rows, flagging each vehicle as live or soft-deleted."""
    current_df = read_table(spark, data_dir, "dim_vehicle").filter(is_current())
    last_valid_date = F.when(~is_live(), last_valid_day())
    return current_df.select(
        *_VEHICLE_COLUMNS,
        is_live().alias("is_live"),
        last_valid_date.alias("last_valid_date"),
    )


def vehicles_at_month_ends(
    spark: SparkSession, data_dir: str, last: date = PERIOD_END, months: int = 12
) -> DataFrame:
    """Return the vehicle dimension as of ``last`` and the preceding month ends."""
    as_of_dates = [last]
    while len(as_of_dates) < months:
        as_of_dates.append(as_of_dates[-1].replace(day=1) - _DAY)
    snapshots = expand_as_of_dates(
        read_table(spark, data_dir, "dim_vehicle"), as_of_dates
    )
    return snapshots.select("as_of_date", *_VEHICLE_COLUMNS).distinct()


def fleet_size_by_day(
    spark: SparkSession,
    data_dir: str,
    first: date = date(2023, 3, 1),
    last: date = PERIOD_END,
) -> DataFrame:
    """Count total and electric vehicles per segment and day."""
    count_conditions = {
        "vehicles": F.lit(True),
        "electric_vehicles": F.col("fuel_type") == ELECTRIC,
    }
    history = read_table(spark, data_dir, "dim_vehicle")
    daily_counts = count_daily_members(
        history, "buk_vehicle_code", ["buk_segment_key"], count_conditions, first, last
    )
    return daily_counts.withColumnRenamed("day", "fleet_date")


def time_in_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number and duration of periods per vehicle and status, with an ongoing flag."""
    source = read_table(spark, data_dir, "bronze_vehicles")
    candidates = select_candidates(
        VEHICLE_SPEC.prepare(source), VEHICLE_SPEC, keep_unhashed=True
    )
    observations = build_observations(candidates, VEHICLE_SPEC)
    group_keys = ["vehicle_code", "vehicle_status"]
    status_runs = find_snapshot_runs(
        observations, group_keys, LOAD_TS, build_batch_calendar(source, LOAD_TS)
    )
    seconds = seconds_between(
        F.col("first_batch"), F.coalesce("next_batch", "last_batch")
    )
    return status_runs.groupBy(*group_keys).agg(
        F.count("*").alias("spells"),
        (F.sum(seconds).cast("double") / 3600).alias("total_hours"),
        (F.max(seconds).cast("double") / 3600).alias("longest_hours"),
        F.bool_or(F.col("next_batch").isNull()).alias("ongoing"),
    )


def contract_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the periods in which neither a contract nor its vehicle changed."""
    versioning = Versioning(grain="instant", bounds="half_open")
    contracts, vehicles = (
        build_history(read_table(spark, data_dir, feed), spec, versioning)
        for feed, spec in (
            ("bronze_contracts", CONTRACT_SPEC),
            ("bronze_vehicles", VEHICLE_SPEC),
        )
    )
    contract_columns = ["contract_status", "monthly_rent"]
    vehicle_columns = ["vehicle_status", "department_id"]
    periods = overlap_join(
        contracts.select(
            "contract_code", "vehicle_code", *contract_columns, VALID_FROM, VALID_TO
        ),
        vehicles.select("vehicle_code", *vehicle_columns, VALID_FROM, VALID_TO),
        ["vehicle_code"],
        VALID_FROM,
        VALID_TO,
        key_source=read_table(spark, data_dir, "bronze_contracts"),
    )
    return periods.select(
        "contract_code",
        F.col(VALID_FROM).alias("period_from"),
        F.nullif(F.col(VALID_TO), time_literal(OPEN_END)).alias("period_to"),
        "vehicle_code",
        *contract_columns,
        *vehicle_columns,
    )


def outdated_contract_knowledge(
    spark: SparkSession,
    data_dir: str,
    first: date = PERIOD_START,
    last: date = PERIOD_END,
) -> DataFrame:
    """Find contracts whose latest record had not yet arrived by midnight at the end of each day."""
    stale_df = find_late_arrival_discrepancies(
        read_table(spark, data_dir, "bronze_contracts"),
        keys=["contract_code"],
        order=[LOAD_TS, LINE_ID],
        arrival_time=ARRIVAL_TS,
        values=["contract_status", "monthly_rent"],
        first=first + _DAY,
        last=last + _DAY,
    )
    output_columns = {
        "line_id": LINE_ID,
        "status": "contract_status",
        "rent": "monthly_rent",
    }
    return stale_df.select(
        F.col("as_of_date").cast(TIMESTAMP_NTZ).alias("as_of_ts"),
        "contract_code",
        *[
            F.col(f"{prefix}_row")[column].alias(f"{prefix}_{suffix}")
            for prefix in ("known", "true")
            for suffix, column in output_columns.items()
        ],
    )
