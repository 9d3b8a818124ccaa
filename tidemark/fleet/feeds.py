"""Load specs and business keys for the bronze feeds, and cleaning steps shared across models."""

from __future__ import annotations

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.fleet.tables import LINE_ID, LOAD_TS
from tidemark.functions.metadata import (
    IS_CURRENT,
    VALID_FROM,
    VALID_TO,
    with_text_bounds,
)
from tidemark.functions.times import time_literal
from tidemark.operators.batches import (
    BATCH,
    build_batch_calendar,
    collect_time_aggregate,
    with_adjacent_batches,
)
from tidemark.operators.rows import all_not_null, latest_per_key
from tidemark.operators.skew import (
    KeyHistogram,
    broadcast_if_small,
    deduplicate_skewed_keys,
)
from tidemark.operators.spec import LoadSpec

KEYLESS_SPEC = LoadSpec(time_column=LOAD_TS, line_id=LINE_ID)
VEHICLE_SPEC = replace(KEYLESS_SPEC, keys="vehicle_code")
CONTRACT_SPEC = replace(KEYLESS_SPEC, keys="contract_code")
READING_SPEC = replace(KEYLESS_SPEC, keys=("vehicle_code", "reading_date"))
DEPARTMENT_SPEC = replace(
    KEYLESS_SPEC,
    keys="department_id",
    tracked=("parent_department_id", "department_name", "cost_centre"),
)

VEHICLE_VALUE_COLUMNS = (
    "license_plate",
    "chassis_no",
    "segment_code",
    "fuel_type",
    "vehicle_status",
    "department_id",
    "notes",
)
CONTRACT_VALUE_COLUMNS = (
    "vehicle_code",
    "contract_type",
    "contract_status",
    "contract_end_date",
    "km_limit",
    "monthly_rent",
)
BOOKING_VALUE_COLUMNS = (
    "vehicle_code",
    "driver_id",
    "booked_from",
    "booked_to",
    "purpose",
    "booking_state",
)


def history_view(history: DataFrame, *columns: str) -> DataFrame:
    """Select ``columns`` from a history, plus its validity bounds as strings and current flag."""
    return with_text_bounds(history.select(*columns, VALID_FROM, VALID_TO, IS_CURRENT))


def deduplicate_lines(df: DataFrame, *columns: str) -> DataFrame:
    """Select the line ID and ``columns``, dropping duplicates caused by retried writes."""
    return df.select(LINE_ID, *columns).distinct()


def get_latest_records(df: DataFrame, spec: LoadSpec) -> DataFrame:
    """Return the latest record for each key, excluding rows with a null key column."""
    keys = spec.key_columns
    return latest_per_key(df.filter(all_not_null(keys)), keys, [LOAD_TS, LINE_ID])


def get_latest_snapshot(df: DataFrame, spec: LoadSpec) -> DataFrame:
    """Return the feed's latest snapshot, deduplicated by key."""
    return get_latest_records(
        df.filter(F.col(LOAD_TS) == df.agg(F.max(LOAD_TS)).scalar()), spec
    )


def compute_reading_distances(
    odometer: DataFrame, histogram: KeyHistogram | None = None
) -> DataFrame:
    """Compute ``distance_km`` since the previous reading for each vehicle and reading date.

    Pass a ``histogram`` of vehicle codes to skip the scan that detects hot keys.
    """
    order_columns = [LOAD_TS, LINE_ID]
    valid_df = odometer.filter(all_not_null(READING_SPEC.key_columns))
    vehicle_window = Window.partitionBy("vehicle_code").orderBy(
        "reading_date", *order_columns
    )
    is_latest_for_date = (
        ~F.lead("reading_date").over(vehicle_window).eqNullSafe(F.col("reading_date"))
    )
    readings = (
        deduplicate_skewed_keys(
            valid_df, ["vehicle_code"], "reading_date", order_columns, histogram
        )
        .withColumn("is_final", is_latest_for_date)
        .filter(F.col("is_final") & F.col("odometer_km").isNotNull())
    )
    distance = F.col("odometer_km") - F.lag("odometer_km").over(vehicle_window)
    return readings.select(
        "vehicle_code", "reading_date", distance.alias("distance_km")
    )


def get_daily_snapshots(snapshots: DataFrame, first: date, last: date) -> DataFrame:
    """Return the latest snapshot as of each ``snapshot_date`` from ``first`` to ``last``."""
    candidates = snapshots.filter(F.col(LOAD_TS).cast("date") <= last)
    start = F.greatest(F.col(BATCH).cast("date"), F.lit(first))
    end = F.least(F.date_sub(F.col("next_batch").cast("date"), 1), F.lit(last))
    effective_batches = with_adjacent_batches(
        build_batch_calendar(candidates, LOAD_TS)
    ).filter(start <= end)
    snapshot_date = F.explode(F.sequence(start, end)).alias("snapshot_date")
    batch_dates = broadcast_if_small(
        effective_batches.select(F.col(BATCH).alias(LOAD_TS), snapshot_date)
    )
    # Filter on a literal lower bound, as the join alone would scan every older snapshot too.
    min_load_ts = time_literal(collect_time_aggregate(batch_dates, F.min(LOAD_TS)))
    return candidates.filter(F.col(LOAD_TS) >= min_load_ts).join(batch_dates, LOAD_TS)
