"""Schemas and readers for the fleet source tables, and paths for its output tables."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.rows import union_all
from tidemark.plans.run_log import RUN_LOG_SCHEMA
from tidemark.sources.scratch import scratch_folder

# Returns the DataFrame for a table name.
TableReader = Callable[[str], DataFrame]

LINE_ID = "meta_line_id"
LOAD_TS = "meta_load_ts"
ARRIVAL_TS = "meta_arrival_ts"
VEHICLE_KEY = "suk_vehicle_key"

# Labels used by the source systems. Comparisons require an exact match.
ACTIVE = "Activo"
ELECTRIC = "Elétrico"
OPERATING_LEASE = "Alug. Operacional"

# Models default to this closed reporting period so that results are reproducible.
# Scheduled runs through the CLI use yesterday's date and the current time instead.
PERIOD_START = date(2024, 1, 1)
PERIOD_END = date(2024, 2, 29)
RUN_TIME = datetime(2024, 3, 1)

_BRONZE_COLUMNS = {
    "bronze_vehicles": """
        vehicle_code string, license_plate string, chassis_no string, segment_code string,
        fuel_type string, vehicle_status string, department_id bigint, notes string,
        meta_row_hash string""",
    "bronze_contracts": """
        contract_code string, vehicle_code string, previous_contract_code string,
        contract_type string, contract_status string, contract_start_date date,
        contract_end_date date, km_limit bigint, monthly_rent decimal(12,2),
        services array<string>, terms struct<term_months: int, excess_km_cents: int>,
        meta_row_hash string""",
    "bronze_odometer": """
        vehicle_code string, reading_date date, odometer_km bigint, reading_source string,
        meta_row_hash string""",
    "bronze_expenses": """
        vehicle_code string, supplier_id bigint, expense_ts timestamp_ntz, category string,
        description string, litres decimal(12,2), amount decimal(12,2)""",
    "bronze_pool": """
        vehicle_code string, driver_id bigint, booked_from timestamp_ntz, booked_to timestamp_ntz,
        purpose string, booking_state string""",
    "bronze_departments": """
        department_id bigint, parent_department_id bigint, department_name string,
        cost_centre string""",
}
BRONZE_FEEDS = tuple(_BRONZE_COLUMNS)

_VALIDITY_SCHEMA = "meta_valid_from timestamp_ntz, meta_valid_to timestamp_ntz, meta_is_current boolean"

SCHEMAS = {
    **{
        feed: f"{LINE_ID} bigint, {columns}, {LOAD_TS} timestamp_ntz, {ARRIVAL_TS} timestamp_ntz"
        for feed, columns in _BRONZE_COLUMNS.items()
    },
    "silver_moves": """
        move_id bigint, vehicle_code string, driver_id bigint, department_id bigint,
        move_ts timestamp_ntz, meta_row_hash string, meta_is_last_move string,
        meta_load_ts timestamp_ntz""",
    "dim_vehicle": f"""
        suk_vehicle_key bigint, buk_vehicle_code string, license_plate string,
        buk_segment_key string, fuel_type string, {_VALIDITY_SCHEMA}""",
    "dim_fleet_contract": f"""
        buk_contract_code string, suk_vehicle_key bigint, contract_type string,
        contract_status string, contract_start_date date, contract_end_date date,
        km_limit bigint, {_VALIDITY_SCHEMA}""",
    "fact_vehicle_daily_snapshot": """
        suk_vehicle_key bigint, snapshot_date date, nm_fuel_l double, nm_actual_km double,
        flg_is_active_vehicle int""",
    "run_log": RUN_LOG_SCHEMA,
    "segment_csv": "line_no bigint, line_text string",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a source table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def source_tables(spark: SparkSession, data_dir: str) -> TableReader:
    """Return a function that reads source tables from ``data_dir`` by name."""
    return partial(read_table, spark, data_dir)


def read_feeds(spark: SparkSession, data_dir: str, feeds: Sequence[str]) -> DataFrame:
    """Union the ingestion metadata of several bronze tables, with the table name in ``feed``."""
    columns = (LINE_ID, LOAD_TS, ARRIVAL_TS)
    return union_all(
        [
            read_table(spark, data_dir, f).select(F.lit(f).alias("feed"), *columns)
            for f in feeds
        ]
    )


def table_path(spark: SparkSession, warehouse: str | None, name: str) -> str:
    """Return a table's path in ``warehouse``, or a new scratch path if no warehouse is given."""
    return f"{warehouse or scratch_folder(spark, 'warehouse')}/{name}"
