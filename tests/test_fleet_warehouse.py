"""End-to-end tests for the fleet warehouse jobs."""

from __future__ import annotations

from datetime import date

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from tests.support import assert_same_rows, connect_fleet_database, collect_sorted_rows
from tidemark import RunLog, Target, read_run_log
from tidemark.fleet.definitions import discover_models, get_sql_definition
from tidemark.fleet.gold import star_schema
from tidemark.fleet.gold.daily_fact import daily_vehicle_fact
from tidemark.fleet.gold.star_schema import UNMATCHED_TABLE
from tidemark.fleet.gold.warehouse import MART, contract_mart, run_warehouse
from tidemark.fleet.tables import LOAD_TS, VEHICLE_KEY, read_table
from tidemark.operators.checks import find_duplicate_keys, find_orphan_keys
from tidemark.operators.intervals import find_interval_defects, find_stale_keys


def test_failed_layer_aborts_run_and_next_run_resumes(spark, fleet_data, tmp_path):
    data_dir = fleet_data["rough"]
    warehouse = str(tmp_path / "warehouse")
    january_df = read_table(spark, data_dir, "bronze_vehicles").filter(
        F.month(LOAD_TS) == 1
    )
    january_df.write.parquet(f"{tmp_path}/bronze_vehicles.parquet")
    with pytest.raises(AnalysisException, match="bronze_contracts"):
        run_warehouse(spark, str(tmp_path), warehouse)
    assert not Target(spark, f"{warehouse}/{MART}").has()
    failures_df = read_run_log(spark, f"{warehouse}/run_log").filter(
        "status = 'FAILED'"
    )
    assert collect_sorted_rows(failures_df, "stage") == [("silver",)]

    with connect_fleet_database(data_dir) as conn:
        expected = conn.sql(get_sql_definition(contract_mart)).fetchall()
    assert_same_rows(contract_mart(spark, data_dir, warehouse), expected)
    timed_stages_df = read_run_log(spark, f"{warehouse}/run_log").filter(
        "get(results, 0).execution_time > 0"
    )
    expected_stages = {"vehicle_versions", "contract_history", "silver", MART, "test"}
    assert {
        stage for (stage,) in collect_sorted_rows(timed_stages_df, "stage")
    } == expected_stages


def test_incremental_daily_fact_matches_sql_definition(spark, fleet_data, path):
    data_dir = fleet_data["rough"]
    daily_vehicle_fact(spark, data_dir, path, exec_date=date(2024, 1, 20))
    with connect_fleet_database(data_dir) as conn:
        expected = conn.sql(get_sql_definition(daily_vehicle_fact)).fetchall()
    assert_same_rows(daily_vehicle_fact(spark, data_dir, path), expected)


@pytest.mark.parametrize(
    "name",
    ["booking_loads", "expense_ledger", "placeholder_vehicles", "vehicle_dimension"],
)
def test_model_is_idempotent(spark, fleet_data, path, name):
    model = discover_models()[name]
    first_run = collect_sorted_rows(model(spark, fleet_data["rough"], path))
    assert collect_sorted_rows(model(spark, fleet_data["rough"], path)) == first_run


def test_star_schema_refresh_fails_when_feeds_are_behind(spark, fleet_data, path):
    run_log = RunLog(spark, f"{path}/run_log", "refresh")
    with pytest.raises(star_schema.FeedsBehindError, match="contract_history"):
        star_schema.refresh_star_schema(spark, fleet_data["rough"], path, run_log)
    assert Target(spark, f"{path}/{star_schema.STAR_SCHEMA_TABLE}").version == 0


@pytest.mark.parametrize("tables", ["rough", "empty"])
def test_star_schema_passes_integrity_checks_and_reconciles_with_sources(
    spark, fleet_data, path, tables
):
    fact_df = star_schema.star_schema_fact(spark, fleet_data[tables], path)
    target = Target(spark, f"{path}/{star_schema.STAR_SCHEMA_TABLE}")
    vehicles_df = target.read("dim_vehicle")
    contracts_df = target.read("dim_fleet_contract")
    assert target.version == 1
    assert fact_df.isEmpty() == (tables == "empty")
    for violations_df in (
        find_duplicate_keys(fact_df, ["snapshot_date", "vehicle_code"]),
        find_duplicate_keys(target.read("dim_segment"), "buk_segment_key"),
        find_duplicate_keys(target.read("dim_department"), "department_id"),
        find_orphan_keys(fact_df, vehicles_df, VEHICLE_KEY, F.lit(0)),
        find_orphan_keys(
            contracts_df.dropna(subset=VEHICLE_KEY), vehicles_df, VEHICLE_KEY, F.lit(0)
        ),
        find_stale_keys(
            vehicles_df, fact_df, "buk_vehicle_code", VEHICLE_KEY, "snapshot_date"
        ),
        find_interval_defects(vehicles_df, ["buk_vehicle_code"]),
        find_interval_defects(contracts_df, ["buk_contract_code"]),
    ):
        assert collect_sorted_rows(violations_df) == []

    with connect_fleet_database(fleet_data[tables]) as conn:
        conn.register("fact", fact_df.toArrow())
        expected = conn.sql("""
            SELECT snapshot_date, vehicle_code,
                (SELECT sum(amount) FROM (SELECT DISTINCT * FROM bronze_expenses) e
                    WHERE e.vehicle_code = fact.vehicle_code AND expense_ts::DATE = snapshot_date),
                (SELECT m.driver_id FROM silver_moves m
                    WHERE m.vehicle_code = fact.vehicle_code AND move_ts::DATE <= snapshot_date
                    ORDER BY move_ts DESC, move_id DESC LIMIT 1)
            FROM fact
            """).fetchall()
    actual_df = fact_df.select(
        "snapshot_date", "vehicle_code", "nm_amount_eur", "driver_id"
    )
    assert_same_rows(actual_df, expected)

    with connect_fleet_database(fleet_data[tables]) as conn:
        expected_daily = conn.sql(get_sql_definition(daily_vehicle_fact))
        assert_same_rows(
            fact_df.select(expected_daily.columns), expected_daily.fetchall()
        )
        expected_total = conn.sql(
            "SELECT sum(amount) FROM (SELECT DISTINCT * FROM bronze_expenses)"
        )
        spend_df = fact_df.select("nm_amount_eur").union(
            target.read(UNMATCHED_TABLE).select("nm_amount_eur")
        )
        assert_same_rows(
            spend_df.agg(F.sum("nm_amount_eur")), expected_total.fetchall()
        )
