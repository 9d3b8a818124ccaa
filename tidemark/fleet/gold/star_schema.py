"""Atomic refresh of the fleet star schema from the silver tables.

Changes to vehicles and readings are detected from column values because the source hash is
unreliable. This keeps the fact consistent with the daily vehicle fact built directly from the feeds.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import replace
from datetime import date, timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.fleet.feeds import (
    DEPARTMENT_SPEC,
    READING_SPEC,
    VEHICLE_SPEC,
    deduplicate_lines,
    compute_reading_distances,
)
from tidemark.fleet.gold.daily_fact import GRAIN
from tidemark.fleet.gold.dimensions import (
    build_contract_dimension,
    build_vehicle_dimension,
)
from tidemark.fleet.gold.warehouse import LoadedFiles, SilverTable, catch_up_silver
from tidemark.fleet.quality.rules import fleet_checks
from tidemark.fleet.silver.bookings import BOOKING_SNAPSHOTS
from tidemark.fleet.silver.contracts import CONTRACT_HISTORY
from tidemark.fleet.silver.expenses import EXPENSE_LEDGER
from tidemark.fleet.silver.lookups import DEPARTMENT_HISTORY, segments
from tidemark.fleet.silver.odometer import READING_MONTH_PARTITION_EXPR
from tidemark.fleet.silver.vehicles import VEHICLE_HISTORY_WITH_RETURNS
from tidemark.fleet.tables import (
    ACTIVE,
    LINE_ID,
    LOAD_TS,
    PERIOD_END,
    VEHICLE_KEY,
    read_table,
)
from tidemark.functions.metadata import (
    VALID_FROM,
    VALID_TO,
    first_valid_day,
    is_current,
    is_live,
)
from tidemark.functions.times import (
    TIMESTAMP_NTZ,
    OPEN_END,
    execution_date,
    time_literal,
)
from tidemark.operators.batches import get_high_water_mark, collect_time_aggregate
from tidemark.operators.rows import latest_per_key, union_all
from tidemark.operators.skew import KeyHistogram
from tidemark.operators.spec import Projection
from tidemark.operators.temporal import as_of_join
from tidemark.plans.gate import run_checks
from tidemark.plans.loads import Type1, Type2
from tidemark.plans.run_log import RunLog
from tidemark.session import run_concurrently
from tidemark.sources.readers import create_literal_df
from tidemark.sources.scratch import materialize, scratch_folder, temporary_steps
from tidemark.sources.target import Target, Write

STAR_SCHEMA_TABLE = "star_schema"
REPORT_TABLE = "star_schema_checks"
FACT_TABLE = "fact_vehicle_daily_snapshot"
# Spend, distance and bookings with no matching vehicle day, kept so that totals reconcile.
UNMATCHED_TABLE = "unmatched_measures"

_BUILT_FROM = "built_from"
_MONTH_PARTITION_EXPR = "trunc(snapshot_date, 'month')"
_MEASURES = ("nm_fuel_l", "nm_actual_km", "nm_amount_eur", "nm_bookings")
_MOVES_TABLE = "silver_moves"
_VEHICLES = "vehicle_states"
_READINGS = "odometer_values"

_VEHICLE_STATE_SPEC = replace(
    VEHICLE_SPEC,
    tracked=(
        "license_plate",
        "segment_code",
        "fuel_type",
        "vehicle_status",
        "department_id",
    ),
    projection=Projection(exclude="notes"),
)
SILVER_TABLES = {
    _VEHICLES: SilverTable(
        "bronze_vehicles",
        Type2(_VEHICLE_STATE_SPEC, VEHICLE_HISTORY_WITH_RETURNS.versioning),
    ),
    _READINGS: SilverTable(
        "bronze_odometer",
        Type1(
            replace(READING_SPEC, tracked="odometer_km"), READING_MONTH_PARTITION_EXPR
        ),
    ),
    "contract_history": SilverTable("bronze_contracts", CONTRACT_HISTORY),
    "expense_ledger": SilverTable("bronze_expenses", EXPENSE_LEDGER),
    "booking_snapshots": SilverTable("bronze_pool", BOOKING_SNAPSHOTS),
    "department_history": SilverTable("bronze_departments", DEPARTMENT_HISTORY),
}

# For each table, the column holding the earliest time at which a row can affect the fact.
_EFFECTIVE_DATE_COLUMNS = {
    _READINGS: "reading_date",
    "expense_ledger": "expense_ts",
    "booking_snapshots": "booked_from",
    _MOVES_TABLE: "move_ts",
}


class FeedsBehindError(RuntimeError):
    """Raised when silver tables have pending batches that would leave the mart inconsistent."""


def refresh_star_schema(
    spark: SparkSession,
    data_dir: str,
    warehouse: str,
    log: RunLog,
    exec_date: str | date | None = None,
    loaded: Mapping[str, LoadedFiles] | None = None,
) -> Target:
    """Refresh the four dimensions and the fact through ``exec_date`` in one atomic commit.

    Readers never see a partial refresh. Raises :class:`FeedsBehindError` before building anything
    if a silver table lags its feed. Fact partitions before the earliest affected month are not
    rewritten. Feeds in ``loaded`` are rescanned for pending batches only if their files changed.
    """
    star, end_date = Target(spark, f"{warehouse}/{STAR_SCHEMA_TABLE}"), execution_date(
        exec_date
    )
    end_date = (
        max(end_date, date.fromisoformat(star.progress)) if star.progress else end_date
    )
    with log.stage(STAR_SCHEMA_TABLE, [end_date]), temporary_steps(spark):
        targets = {name: Target(spark, f"{warehouse}/{name}") for name in SILVER_TABLES}
        _require_caught_up(spark, data_dir, targets, loaded or {})
        silver = {name: target.read() for name, target in targets.items()}
        silver[_MOVES_TABLE] = read_table(spark, data_dir, _MOVES_TABLE)
        dim_vehicle, segment_rows, start_month, moves_watermark = run_concurrently(
            spark,
            [
                lambda: materialize(_build_vehicle_dimension(silver[_VEHICLES])),
                lambda: segments(spark, data_dir, warehouse),
                lambda: _find_earliest_affected_month(star, silver, end_date),
                lambda: get_high_water_mark(silver[_MOVES_TABLE], LOAD_TS),
            ],
        )
        watermarks = [(name, target.progress) for name, target in targets.items()]
        watermarks.append((_MOVES_TABLE, moves_watermark and str(moves_watermark)))
        contracts = silver["contract_history"]
        tables = {
            "dim_vehicle": dim_vehicle,
            "dim_fleet_contract": build_contract_dimension(
                contracts, dim_vehicle, also=["contract_start_date"]
            ),
            "dim_department": _build_department_dimension(silver["department_history"]),
            "dim_segment": _build_segment_dimension(segment_rows),
            _BUILT_FROM: create_literal_df(
                spark, watermarks, "name string, progress string"
            ).coalesce(1),
        }
        fact_writes = (
            _plan_fact_writes(star, silver, dim_vehicle, start_month, end_date)
            if start_month
            else {}
        )
        star.commit(
            end_date, **{name: Write(df) for name, df in tables.items()}, **fact_writes
        )
    return star


def run_star_schema(
    spark: SparkSession,
    data_dir: str,
    warehouse: str,
    exec_date: str | date | None = None,
    check: bool = False,
) -> Target:
    """Load pending batches into all six silver tables and refresh the star schema.

    If ``check`` is set, run the seven business rules on the published tables. Violations only warn.
    """
    exec_date = execution_date(exec_date)
    log = RunLog(spark, f"{warehouse}/run_log", "fleet_star_schema")
    loaded = catch_up_silver(spark, data_dir, warehouse, SILVER_TABLES, log)
    star = refresh_star_schema(spark, data_dir, warehouse, log, exec_date, loaded)

    def read_published(name: str) -> DataFrame:
        return (
            read_table(spark, data_dir, name)
            if name == _MOVES_TABLE
            else star.read(name)
        )

    if check:
        checks = fleet_checks(read_published, exec_date)
        run_checks(
            spark, checks, f"{warehouse}/{REPORT_TABLE}", exec_date=exec_date, log=log
        )
    return star


def star_schema_fact(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    exec_date: date = PERIOD_END,
) -> DataFrame:
    """Refresh the star schema from the feeds and return its daily fact table."""
    warehouse = warehouse or scratch_folder(spark, "warehouse")
    return run_star_schema(spark, data_dir, warehouse, exec_date).read(FACT_TABLE)


def star_schema_report(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    exec_date: date = PERIOD_END,
) -> DataFrame:
    """Refresh the star schema from the feeds and return the business rule check results."""
    warehouse = warehouse or scratch_folder(spark, "warehouse")
    run_star_schema(spark, data_dir, warehouse, exec_date, check=True)
    report = Target(spark, f"{warehouse}/{REPORT_TABLE}").read()
    return report.select("check_name", "violations", "status")


def _require_caught_up(
    spark: SparkSession,
    data_dir: str,
    targets: Mapping[str, Target],
    loaded: Mapping[str, LoadedFiles],
) -> None:
    def is_stale(name: str) -> bool:
        target = targets[name]
        pending = read_table(spark, data_dir, SILVER_TABLES[name].feed)
        if name in loaded:
            pending = loaded[name].left_to_load(pending)
        if target.progress is not None:
            pending = pending.filter(F.col(LOAD_TS) > time_literal(target.progress))
        return not (target.has() and pending.isEmpty())

    stale_flags = run_concurrently(spark, [partial(is_stale, name) for name in targets])
    if stale_tables := [name for name, stale in zip(targets, stale_flags) if stale]:
        raise FeedsBehindError(
            f"silver tables have pending batches: {', '.join(stale_tables)}"
        )


def _find_earliest_affected_month(
    star: Target, silver: Mapping[str, DataFrame], exec_date: date
) -> date | None:
    """Return the earliest month affected by rows or dates added since the last refresh, if any."""
    if star.progress is None:
        return date.min
    watermarks = {
        name: time_literal(progress or date.min)
        for name, progress in star.read(_BUILT_FROM).collect()
    }
    change_times = [
        silver[name]
        .filter(F.col(LOAD_TS) > watermarks[name])
        .select(F.col(time_column).alias("time"))
        for name, time_column in {
            **_EFFECTIVE_DATE_COLUMNS,
            _VEHICLES: VALID_FROM,
        }.items()
    ]
    is_newly_closed = (_end() > watermarks[_VEHICLES]) & (F.col(VALID_TO) != OPEN_END)
    change_times.append(
        silver[_VEHICLES].filter(is_newly_closed).select(_end().alias("time"))
    )
    change_dates = union_all(
        [df.select(F.col("time").cast("date")) for df in change_times]
    )
    candidate_dates = [collect_time_aggregate(change_dates, F.min("time"))]
    if str(exec_date) > star.progress:
        candidate_dates.append(date.fromisoformat(star.progress) + timedelta(days=1))
    return min((day.replace(day=1) for day in candidate_dates if day), default=None)


def _end() -> Column:
    """Return a vehicle version's exclusive end: the timestamp of the snapshot that closed it."""
    return F.col(VALID_TO) + F.expr("INTERVAL 1 MILLISECOND")


def _last_complete_day() -> Column:
    return F.date_sub(_end().cast("date"), 1)


def _build_vehicle_dimension(history: DataFrame) -> DataFrame:
    """Build the vehicle dimension. Vehicles that left the fleet are end-dated but stay current."""
    deleted_vehicles = history.filter(is_current() & ~is_live()).select(
        F.col("vehicle_code").alias("buk_vehicle_code"),
        _last_complete_day().cast(TIMESTAMP_NTZ).alias("last_day"),
    )
    is_deleted = is_current() & F.col("last_day").isNotNull()
    valid_to = F.when(is_deleted, F.greatest(VALID_FROM, "last_day")).otherwise(
        F.col(VALID_TO)
    )
    versions = build_vehicle_dimension(history)
    end_dated = versions.join(deleted_vehicles, "buk_vehicle_code", "left").withColumn(
        VALID_TO, valid_to
    )
    return end_dated.select(*versions.columns)


def _build_department_dimension(history: DataFrame) -> DataFrame:
    current = history.filter(is_current())
    return current.select(
        "department_id", *DEPARTMENT_SPEC.tracked, is_live().alias("is_open")
    )


def _build_segment_dimension(rows: DataFrame) -> DataFrame:
    order_columns = ["valid_since", "segment_name", "litres_per_100km"]
    latest = latest_per_key(
        rows.dropna(subset="segment_code"), ["segment_code"], order_columns
    )
    return latest.withColumnRenamed("segment_code", "buk_segment_key")


def _plan_fact_writes(
    star: Target,
    silver: Mapping[str, DataFrame],
    dim_vehicle: DataFrame,
    start_month: date,
    last: date,
) -> dict[str, Write]:
    """Plan overwrites of the partitions from ``start_month`` onward and the null-date partition."""
    first = time_literal(start_month, "date")
    date_spine, measures = run_concurrently(
        star.spark,
        [
            lambda: _with_allocations(
                _build_vehicle_date_spine(silver[_VEHICLES], dim_vehicle, first, last),
                silver[_MOVES_TABLE],
            ),
            lambda: _aggregate_measures(silver, first),
        ],
    )
    joined = materialize(date_spine.join(measures, list(GRAIN), "full"))
    is_in_spine = F.col("flg_is_active_vehicle").isNotNull()
    tables = {
        FACT_TABLE: joined.filter(is_in_spine).fillna({"nm_bookings": 0}),
        UNMATCHED_TABLE: joined.filter(~is_in_spine).select(*GRAIN, *_MEASURES),
    }
    months = star.partitions(FACT_TABLE) | star.partitions(UNMATCHED_TABLE)
    months_to_replace = [
        month for month in months if month is None or month >= str(start_month)
    ]
    return {
        name: Write(df, _MONTH_PARTITION_EXPR, months_to_replace)
        for name, df in tables.items()
    }


def _build_vehicle_date_spine(
    history: DataFrame, dim_vehicle: DataFrame, first: Column, last: date
) -> DataFrame:
    """Return one row per vehicle and day from ``first`` to ``last``, with its surrogate key.

    A vehicle is included only if it was in the fleet at the end of that day.
    """
    version_starts = dim_vehicle.select(
        F.col("buk_vehicle_code").alias("vehicle_code"),
        VEHICLE_KEY,
        F.col(VALID_FROM).alias("since"),
    )
    date_range = F.greatest(first_valid_day(), first), F.least(
        _last_complete_day(), F.lit(last)
    )
    in_range = history.filter(date_range[0] <= date_range[1])
    return as_of_join(
        in_range, version_starts, ["vehicle_code"], VALID_FROM, "since"
    ).select(
        F.explode(F.sequence(*date_range)).alias("snapshot_date"),
        "vehicle_code",
        VEHICLE_KEY,
        "department_id",
        F.col("vehicle_status")
        .eqNullSafe(ACTIVE)
        .cast("int")
        .alias("flg_is_active_vehicle"),
    )


def _with_allocations(days: DataFrame, moves: DataFrame) -> DataFrame:
    """Add the driver allocated to the vehicle as of the end of each day."""
    moved_on = F.col("move_ts").cast("date").alias("moved_on")
    allocations = moves.select(
        "vehicle_code", moved_on, "move_ts", "move_id", "driver_id"
    )
    allocated = as_of_join(
        days,
        allocations,
        ["vehicle_code"],
        "snapshot_date",
        "moved_on",
        tiebreak=["move_ts", "move_id"],
        key_sources=[moves],
    )
    return allocated.select(*days.columns, "driver_id")


def _aggregate_measures(silver: Mapping[str, DataFrame], first: Column) -> DataFrame:
    def select_period(df: DataFrame, time_column: str) -> DataFrame:
        day = F.col(time_column).cast("date")
        return df.filter(F.col(time_column).isNull() | (day >= first)).withColumn(
            "snapshot_date", day
        )

    readings = silver[_READINGS]
    is_earlier = F.col("reading_date") < first
    earlier_by_vehicle = (
        readings.filter(is_earlier).dropna(subset="odometer_km").groupBy("vehicle_code")
    )
    previous_readings = earlier_by_vehicle.agg(
        F.max("reading_date").alias("reading_date"),
        F.max_by("odometer_km", "reading_date").alias("odometer_km"),
    )
    # Readings are already unique per vehicle and date, so skip counting keys for skew handling.
    empty_histogram = KeyHistogram(F.hash("vehicle_code"), sizes={}, marks={})
    distances = compute_reading_distances(
        union_all([readings.filter(~is_earlier), previous_readings]), empty_histogram
    )
    expenses = deduplicate_lines(
        select_period(silver["expense_ledger"], "expense_ts"),
        *GRAIN,
        "litres",
        "amount_eur",
    )
    bookings = (
        select_period(silver["booking_snapshots"], "booked_from")
        .select(*GRAIN, "booked_from")
        .distinct()
    )
    return (
        union_all(
            [expenses.drop(LINE_ID), select_period(distances, "reading_date"), bookings]
        )
        .groupBy(*GRAIN)
        .agg(
            F.sum("litres").cast("double").alias("nm_fuel_l"),
            F.max("distance_km").cast("double").alias("nm_actual_km"),
            F.sum("amount_eur").alias("nm_amount_eur"),
            F.count("booked_from").alias("nm_bookings"),
        )
    )
