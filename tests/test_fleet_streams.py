"""Test each fleet stream on two small synthetic batches, with a restart between them."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

import pytest

from tests.fleet_rows import make_log_entry, fact, line, make_vehicle_row
from tests.support import at, collect_sorted_rows
from tidemark import Target
from tidemark.fleet import streams
from tidemark.fleet.tables import ELECTRIC, read_table
from tidemark.sources.readers import create_literal_df


@pytest.fixture
def run(spark, fleet_of, path):
    def run_batches(job, table, batches, *lookup_dfs):
        for batch_id, rows in enumerate(batches):
            batch_df = read_table(spark, fleet_of(**{table: rows}), table)
            batch_df.write.parquet(f"{path}/landing/{batch_id}")
            result_df = job(spark, f"{path}/landing", path, *lookup_dfs)
        return result_df

    return run_batches


def test_late_arriving_contract_change_splits_version(run):
    def make_change(day, row_hash):
        return line(day, at(day), contract_code="C", meta_row_hash=row_hash)

    batches = [[make_change(1, "a"), make_change(3, "a")], [make_change(2, "b")]]
    history_df = run(streams.stream_contract_history, "bronze_contracts", batches)
    actual = collect_sorted_rows(
        history_df, "meta_load_ts", "meta_row_hash", "meta_is_current"
    )
    assert actual == [(at(1), "a", 0), (at(2), "b", 0), (at(3), "a", 1)]


def test_late_row_for_applied_snapshot_is_quarantined(spark, run, path):
    def make_snapshot_row(line_id, day, code):
        return line(line_id, at(day), vehicle_code=code, meta_row_hash="a")

    snapshot_sizes = [(at(1), 1), (at(2), 1)]
    control_totals_df = create_literal_df(
        spark, snapshot_sizes, "meta_load_ts timestamp_ntz, line_count int"
    )
    batches = [
        [make_snapshot_row(1, 1, "V")],
        [make_snapshot_row(2, 1, "X"), make_snapshot_row(3, 2, "W")],
    ]
    history_df = run(
        streams.stream_vehicle_history, "bronze_vehicles", batches, control_totals_df
    )
    assert collect_sorted_rows(history_df, "vehicle_code", "meta_valid_to") == [
        ("V", "2024-01-02 05:59:59.999"),
        ("W", "9999-12-31 00:00:00.000"),
    ]
    quarantine_df = Target(spark, f"{path}/streamed_vehicle_history").read("quarantine")
    assert collect_sorted_rows(quarantine_df, "line.vehicle_code", "reason") == [
        ("X", "late")
    ]


def test_keeps_latest_reading_by_load_timestamp(run):
    def make_reading(day, km):
        return line(
            day,
            at(day),
            vehicle_code="V",
            reading_date=date(2024, 1, 1),
            odometer_km=km,
        )

    batches = [[make_reading(1, 10), make_reading(3, 30)], [make_reading(2, 20)]]
    readings_df = run(streams.stream_odometer_readings, "bronze_odometer", batches)
    assert collect_sorted_rows(readings_df, "odometer_km") == [(30,)]


@pytest.mark.parametrize(
    "name, column, amounts",
    [
        ("expense_ledger", "amount", [(1,), (2,)]),
        ("daily_spend", "total_amount", [(3,)]),
    ],
)
def test_deduplicates_expenses_and_quarantines_null_ids(
    spark, run, path, name, column, amounts
):
    def make_expense(line_id, amount):
        return line(line_id, vehicle_code="V", expense_ts=at(1), amount=Decimal(amount))

    null_id_rows = [make_expense(None, 4), make_expense(None, 8)]
    batches = [
        [make_expense(1, 1)],
        [make_expense(1, 1), make_expense(2, 2), *null_id_rows],
    ]
    result_df = run(getattr(streams, f"stream_{name}"), "bronze_expenses", batches)
    assert collect_sorted_rows(result_df, column) == amounts
    assert Target(spark, f"{path}/streamed_{name}").read("quarantine").count() == 2


def test_alerts_keep_state_for_electric_vehicles_only(spark, run, fleet_of, path):
    vehicles_df = read_table(
        spark, fleet_of(dim_vehicle=[make_vehicle_row(1, ELECTRIC)] * 2), "dim_vehicle"
    )
    batches = [[fact(1, 2.0), fact(2, 9.0)], [fact(1, 3.0), fact(1, 0.0)]]
    alerts_df = run(
        streams.stream_fuel_alerts, "fact_vehicle_daily_snapshot", batches, vehicles_df
    )
    assert collect_sorted_rows(
        alerts_df, "suk_vehicle_key", "violations", "total_fuel_l"
    ) == [(1, 2, 5.0)]
    state_df = spark.read.format("statestore").load(
        f"{path}/checkpoints/streamed_fuel_alerts"
    )
    assert state_df.count() == 1


def test_tracks_stage_across_days_without_rewriting_earlier_days(spark, run, path):
    batches = [
        [make_log_entry(1, "RUNNING"), make_log_entry(2, "FAILED")],
        [make_log_entry(3, "RUNNING"), make_log_entry(4)],
    ]
    stages_df = run(streams.stream_stage_states, "run_log", batches)
    assert collect_sorted_rows(stages_df) == [
        ("job", 1, "gold", 2, 1, at(1), at(4), "SUCCESSFUL")
    ]
    assert Target(spark, f"{path}/streamed_stage_states").unused_folders() == []
