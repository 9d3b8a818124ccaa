"""Persist each vehicle's last reading so nightly runs avoid a full scan of the odometer history."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.fleet.feeds import READING_SPEC, get_latest_records
from tidemark.fleet.tables import ARRIVAL_TS, LINE_ID, LOAD_TS
from tidemark.functions.times import time_literal
from tidemark.operators.batches import get_high_water_mark
from tidemark.operators.skew import broadcast_if_small
from tidemark.sources.target import Target, Write

_COLUMNS = ("vehicle_code", "reading_date", "odometer_km", LOAD_TS, LINE_ID)
_ARRIVAL_WATERMARK = "arrived_through"


def get_readings_since(odometer: DataFrame, first: date, state_path: str) -> DataFrame:
    """Return odometer rows dated ``first`` or later, plus each vehicle's last earlier reading.

    The last readings are persisted in the state table at ``state_path`` and updated incrementally
    from newer and late-arriving rows. Older rows are searched again only for a vehicle whose
    stored reading has been retracted, or if ``first`` is earlier than the state's checkpoint.
    """
    state_table = Target(odometer.sparkSession, state_path)
    reading_date = F.col("reading_date")
    candidates = odometer.select(*_COLUMNS)
    if state_table.has() and state_table.progress <= str(first):
        candidates = _get_latest_reading_candidates(odometer, state_table)
    # Also keep tombstones (null readings) after the last reading, or a late row could undo them.
    latest_first_window = Window.partitionBy("vehicle_code").orderBy(
        reading_date.desc()
    )
    newer_reading_count = F.count("odometer_km").over(
        latest_first_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    latest_readings = (
        get_latest_records(candidates.filter(reading_date < first), READING_SPEC)
        .withColumn("newer_readings", newer_reading_count)
        .filter(F.col("newer_readings") == 0)
        .select(
            *_COLUMNS,
            odometer.agg(F.max(ARRIVAL_TS)).scalar().alias(_ARRIVAL_WATERMARK),
        )
    )
    if state_table.has() and state_table.progress > str(first):
        prior_readings = latest_readings
    else:
        state_table.commit(first, rows=Write(latest_readings))
        prior_readings = state_table.read()
    return (
        odometer.filter(reading_date >= first)
        .select(*_COLUMNS)
        .unionByName(prior_readings.drop(_ARRIVAL_WATERMARK))
    )


def _get_latest_reading_candidates(
    odometer: DataFrame, state_table: Target
) -> DataFrame:
    """Return all rows that could be a vehicle's latest reading, given the stored state."""
    state_df = state_table.read()
    if (watermark := get_high_water_mark(state_df, _ARRIVAL_WATERMARK)) is None:
        return odometer.select(*_COLUMNS)
    is_newer = F.col("reading_date") >= time_literal(state_table.progress, "date")
    updates = odometer.filter(
        is_newer | (F.col(ARRIVAL_TS) >= time_literal(watermark))
    ).select(*_COLUMNS)
    candidates = state_df.drop(_ARRIVAL_WATERMARK).unionByName(updates)

    tombstones = updates.filter(F.col("odometer_km").isNull())
    retracted_df = state_df.dropna(subset="odometer_km").join(
        tombstones, READING_SPEC.key_columns, "semi"
    )
    affected_vehicles = broadcast_if_small(retracted_df.select("vehicle_code"))
    return candidates.unionByName(
        odometer.join(affected_vehicles, "vehicle_code", "semi").select(*_COLUMNS)
    )
