"""History tables for the vehicle feed, whose batches are full snapshots of the fleet."""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.fleet.feeds import VEHICLE_VALUE_COLUMNS, VEHICLE_SPEC, history_view
from tidemark.fleet.tables import (
    LINE_ID,
    LOAD_TS,
    RUN_TIME,
    VEHICLE_KEY,
    read_table,
    table_path,
)
from tidemark.functions.keys import text_digest
from tidemark.functions.metadata import ROW_HASH, WRITTEN_AT
from tidemark.functions.times import time_literal
from tidemark.operators.batches import (
    BATCH,
    IS_PARTIAL,
    build_batch_calendar,
    fill_daily_batches,
    get_high_water_mark,
)
from tidemark.operators.changes import build_change_feed, check_snapshot_sizes
from tidemark.operators.scd2 import build_history
from tidemark.operators.spec import Deletes, Versioning
from tidemark.plans.catch_up import catch_up, load_batch
from tidemark.plans.loads import Type1, Type2
from tidemark.sources.target import Target

VEHICLE_HISTORY = Type2(
    replace(VEHICLE_SPEC, surrogate_key=VEHICLE_KEY),
    Versioning(grain="instant", deletes=Deletes(on_return="ignore")),
)
VEHICLE_HISTORY_WITH_RETURNS = Type2(
    VEHICLE_SPEC, Versioning(grain="instant", deletes=Deletes())
)

SNAPSHOT_TIME_OF_DAY = timedelta(hours=6)
VEHICLE_SUMMARY_COLUMNS = (
    "vehicle_code",
    "license_plate",
    "vehicle_status",
    "department_id",
)


def vehicle_history(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Load all pending snapshots; missing vehicles are soft-deleted and never reactivated."""
    source = read_table(spark, data_dir, "bronze_vehicles")
    target = catch_up(
        source, table_path(spark, warehouse, "vehicle_history"), VEHICLE_HISTORY
    )
    attributes = [
        "license_plate",
        "segment_code",
        "fuel_type",
        "vehicle_status",
        "department_id",
    ]
    return history_view(
        target.read(), VEHICLE_KEY, "vehicle_code", *attributes, ROW_HASH, LOAD_TS
    )


def vehicle_history_with_returns(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Load all pending snapshots; a soft-deleted vehicle that reappears gets a new version."""
    source = read_table(spark, data_dir, "bronze_vehicles")
    path = table_path(spark, warehouse, "vehicle_history_with_returns")
    target = catch_up(source, path, VEHICLE_HISTORY_WITH_RETURNS)
    return history_view(target.read(), *VEHICLE_SUMMARY_COLUMNS, ROW_HASH, LOAD_TS)


def vehicle_history_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a day-grain history, dating each delete the day before the snapshot that detects it."""
    versioning = Versioning(deletes=Deletes(dated="day_before", on_return="ignore"))
    history = build_history(
        read_table(spark, data_dir, "bronze_vehicles"), VEHICLE_SPEC, versioning
    )
    return history_view(history, *VEHICLE_SUMMARY_COLUMNS, ROW_HASH, LOAD_TS)


def vehicle_history_loaded_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the history as if each snapshot were written on the following Monday.

    A snapshot can only delete versions written before its own timestamp.
    """
    history = build_history(
        read_table(spark, data_dir, "bronze_vehicles"),
        VEHICLE_SPEC,
        Versioning(
            grain="instant", deletes=Deletes(on_return="ignore", guard="write_time")
        ),
        written_at=lambda snapshot_ts: F.next_day(snapshot_ts.cast("date"), "Monday"),
    )
    return history_view(
        history, "vehicle_code", "vehicle_status", ROW_HASH, LOAD_TS, WRITTEN_AT
    )


def vehicle_history_expected_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the history, treating a missing day as an empty snapshot that closes every version."""
    source = read_table(spark, data_dir, "bronze_vehicles")
    calendar = fill_daily_batches(
        build_batch_calendar(source, LOAD_TS), SNAPSHOT_TIME_OF_DAY
    )
    versioning = VEHICLE_HISTORY_WITH_RETURNS.versioning
    history = build_history(source, VEHICLE_SPEC, versioning, calendar=calendar)
    return history_view(history, *VEHICLE_SUMMARY_COLUMNS, ROW_HASH, LOAD_TS)


def vehicle_history_with_volume_guard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the history; snapshots that appear truncated can insert and update, but not delete."""
    source = read_table(spark, data_dir, "bronze_vehicles")
    snapshot_sizes = check_snapshot_sizes(source, LOAD_TS, LINE_ID)
    calendar = snapshot_sizes.select(LOAD_TS, "suspect").toDF(BATCH, IS_PARTIAL)
    versioning = VEHICLE_HISTORY_WITH_RETURNS.versioning
    history = build_history(source, VEHICLE_SPEC, versioning, calendar=calendar)
    return history_view(history, *VEHICLE_SUMMARY_COLUMNS, ROW_HASH, LOAD_TS)


def vehicle_department_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track department changes as SCD2, overwriting license plate and chassis number as SCD1."""
    type1_columns = ("license_plate", "chassis_no")
    history = build_history(
        read_table(spark, data_dir, "bronze_vehicles"),
        replace(VEHICLE_SPEC, tracked="department_id"),
        Versioning(grain="instant"),
        overwritten=type1_columns,
    )
    previous_department = F.lag("department_id").over(
        Window.partitionBy("vehicle_code").orderBy(LOAD_TS)
    )
    history = history.withColumn("previous_department_id", previous_department)
    return history_view(
        history,
        "vehicle_code",
        "department_id",
        "previous_department_id",
        *type1_columns,
        LOAD_TS,
    )


def vehicle_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive a CDC feed of inserts, updates and deletes by comparing consecutive snapshots."""
    source = read_table(spark, data_dir, "bronze_vehicles")
    source = source.withColumn("notes", text_digest("notes"))
    return build_change_feed(
        source,
        VEHICLE_SPEC,
        compared=VEHICLE_VALUE_COLUMNS,
        carried=VEHICLE_SUMMARY_COLUMNS[1:],
    )


def vehicle_register(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    initial_load_time: datetime = datetime(2024, 1, 2),
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Initialize an SCD1 table from the first snapshot, then upsert the latest snapshot."""
    source = read_table(spark, data_dir, "bronze_vehicles")
    load = Type1(VEHICLE_SPEC)
    target = Target(spark, table_path(spark, warehouse, "vehicle_register"))
    target.create(load.shape(source).schema, load.layout)
    first_ts, latest_ts = source.agg(F.min(LOAD_TS), F.max(LOAD_TS)).first()
    merge_snapshot = partial(load_batch, source, target.path, load, skip_earlier=True)
    if first_ts and target.progress is None:
        merge_snapshot(first_ts, written_at=initial_load_time)
    if latest_ts and target.progress != str(latest_ts):
        target = merge_snapshot(latest_ts, written_at=run_time)
    attributes = ["license_plate", "fuel_type", "vehicle_status", "department_id"]
    return target.read().select(
        LINE_ID, "vehicle_code", *attributes, ROW_HASH, LOAD_TS, WRITTEN_AT
    )


def vehicle_turnover(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    initial_load_time: datetime = datetime(2024, 2, 29),
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Merge the latest snapshot into the history built from all earlier snapshots.

    Rows written at ``run_time`` identify the updated, inserted, reactivated or deleted vehicles.
    """
    source = read_table(spark, data_dir, "bronze_vehicles")
    load = VEHICLE_HISTORY_WITH_RETURNS
    path = table_path(spark, warehouse, "vehicle_turnover")
    latest_ts = get_high_water_mark(source, LOAD_TS)
    earlier_snapshots = source.filter(F.col(LOAD_TS) < time_literal(latest_ts))
    target = catch_up(earlier_snapshots, path, load, written_at=initial_load_time)
    if latest_ts and target.progress != str(latest_ts):
        target = load_batch(source, path, load, latest_ts, written_at=run_time)
    return history_view(
        target.read(), LINE_ID, *VEHICLE_SUMMARY_COLUMNS, ROW_HASH, WRITTEN_AT
    )
