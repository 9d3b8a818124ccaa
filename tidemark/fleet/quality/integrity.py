"""Star schema integrity checks, and repairs for SCD2 intervals and stale fact keys."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.fleet.tables import (
    PERIOD_END,
    PERIOD_START,
    VEHICLE_KEY,
    read_table,
    table_path,
)
from tidemark.functions.metadata import IS_CURRENT, first_valid_day, last_valid_day
from tidemark.operators.checks import find_grain_violations, find_orphan_keys
from tidemark.operators.intervals import (
    find_fact_gaps,
    find_interval_defects,
    find_stale_keys,
    repair_intervals,
)
from tidemark.operators.rows import union_all
from tidemark.operators.skew import salted_join
from tidemark.session import run_concurrently
from tidemark.sources.scratch import materialize
from tidemark.sources.target import Target, Write

FACT_TABLE = "fact_vehicle_daily_snapshot"

_BUSINESS_KEYS = {
    "dim_vehicle": "buk_vehicle_code",
    "dim_fleet_contract": "buk_contract_code",
}


def defective_histories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find vehicles and contracts with overlaps, gaps, inverted bounds or no unique current row."""
    histories = [
        read_table(spark, data_dir, table)
        .dropna(subset=key)
        .withColumns({"table_name": F.lit(table), "business_key": F.col(key)})
        for table, key in _BUSINESS_KEYS.items()
    ]
    return find_interval_defects(union_all(histories), ["table_name", "business_key"])


def repaired_histories(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Write and return both dimensions with repaired intervals, quarantining superseded rows."""

    def repair(table: str, key: str) -> DataFrame:
        versions, superseded = repair_intervals(
            read_table(spark, data_dir, table), key, VEHICLE_KEY
        )
        target = Target(spark, table_path(spark, warehouse, f"{table}_repaired"))
        target.commit(
            rows=Write(versions.drop("repaired")), quarantine=Write(superseded)
        )
        return versions.filter(F.col(key).isNotNull()).select(
            F.lit(table).alias("table_name"),
            F.col(key).alias("business_key"),
            VEHICLE_KEY,
            first_valid_day().alias("valid_from_date"),
            last_valid_day().alias("valid_to_date"),
            IS_CURRENT,
            "repaired",
        )

    repair_tasks = [
        partial(repair, table, key) for table, key in _BUSINESS_KEYS.items()
    ]
    return union_all(run_concurrently(spark, repair_tasks))


def unknown_vehicle_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orphan vehicle keys: those in facts or contracts but not in the vehicle dimension."""
    dimension = read_table(spark, data_dir, "dim_vehicle")
    date_columns = {
        FACT_TABLE: F.col("snapshot_date"),
        "dim_fleet_contract": first_valid_day(),
    }
    reports = [
        find_orphan_keys(
            read_table(spark, data_dir, table), dimension, VEHICLE_KEY, date_column
        ).select(F.lit(table).alias("table_name"), "*")
        for table, date_column in date_columns.items()
    ]
    return union_all(reports)


def repeated_vehicle_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate vehicle days. A ``variants`` count above 1 means the measures conflict."""
    measures = ["nm_fuel_l", "nm_actual_km", "flg_is_active_vehicle"]
    facts = read_table(spark, data_dir, FACT_TABLE)
    return find_grain_violations(facts, [VEHICLE_KEY, "snapshot_date"], measures)


def missing_vehicle_days(
    spark: SparkSession,
    data_dir: str,
    start_date: date = PERIOD_START,
    end_date: date = PERIOD_END,
) -> DataFrame:
    """Return the date ranges to backfill, where a vehicle was in the fleet but has no fact rows."""
    dimension = read_table(spark, data_dir, "dim_vehicle")
    facts = read_table(spark, data_dir, FACT_TABLE)
    return find_fact_gaps(
        dimension,
        facts,
        "buk_vehicle_code",
        VEHICLE_KEY,
        "snapshot_date",
        start_date,
        end_date,
    )


def repaired_fact_keys(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Write the fact table with stale vehicle keys replaced and return the affected rows.

    A row whose vehicle has no version valid on its date keeps its key and has a null ``new_key``.
    """
    dimension = read_table(spark, data_dir, "dim_vehicle")
    facts = read_table(spark, data_dir, FACT_TABLE)
    stale_keys = materialize(
        find_stale_keys(
            dimension, facts, "buk_vehicle_code", VEHICLE_KEY, "snapshot_date"
        )
    )
    joined = salted_join(facts, stale_keys, [VEHICLE_KEY, "snapshot_date"], "left")
    repaired = joined.withColumn(VEHICLE_KEY, F.coalesce("new_key", VEHICLE_KEY))
    target = Target(spark, table_path(spark, warehouse, f"{FACT_TABLE}_repaired"))
    target.commit(rows=Write(repaired.select(*facts.columns)))
    return joined.filter(F.col("buk_vehicle_code").isNotNull()).select(
        "buk_vehicle_code",
        "snapshot_date",
        F.col(VEHICLE_KEY).alias("old_key"),
        "new_key",
    )
