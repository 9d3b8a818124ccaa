"""Edge-case tests for fleet models, using small synthetic datasets."""

from __future__ import annotations

import unicodedata
from datetime import date, datetime, timedelta
from decimal import Decimal

from tests.fleet_rows import (
    make_log_entry,
    fact,
    make_lease_row,
    line,
    make_vehicle_row,
)
from tests.support import assert_same_rows, at, collect_sorted_rows
from tidemark import Target
from tidemark.fleet import streams
from tidemark.fleet.analytics.categories import suggested_categories
from tidemark.fleet.analytics.usage import distance_forecast
from tidemark.fleet.gold.star_schema import star_schema_fact
from tidemark.fleet.monitoring.runs import daily_model_metrics, dates_still_to_run
from tidemark.fleet.quality import profiles, rules
from tidemark.fleet.quality.consumption import consumption_quantiles
from tidemark.fleet.quality.integrity import FACT_TABLE, repaired_fact_keys
from tidemark.fleet.silver.vehicles import (
    vehicle_history_with_volume_guard,
    vehicle_turnover,
)
from tidemark.fleet.tables import ACTIVE, ELECTRIC, read_table


def test_valid_mart_passes_all_rules_at_boundary_values(spark, fleet_of):
    data_dir = fleet_of(
        dim_vehicle=[
            make_vehicle_row(1),
            make_vehicle_row(2, ELECTRIC),
            make_vehicle_row(3, None),
            make_vehicle_row(4),
            make_vehicle_row(5),
        ],
        dim_fleet_contract=[
            make_lease_row(1, rules.MAX_KM),
            make_lease_row(2, rules.MAX_ELECTRIC_KM),
            make_lease_row(3, rules.MAX_KM + 1),
            make_lease_row(
                4, 1, contract_type=None, contract_end_date=date(2025, 1, 1)
            ),
        ],
        fact_vehicle_daily_snapshot=[
            fact(1, 5.0, 0.0),
            fact(2, 0.0, 9.0),
            fact(2, -1.0),
            fact(2),
        ],
    )
    assert (
        collect_sorted_rows(rules.gate_report(spark, data_dir).drop("check_name"))
        == [(0, "pass", False, "SUCCESSFUL")] * 7
    )


def test_values_just_past_thresholds_are_violations(spark, fleet_of):
    electric_nfd = unicodedata.normalize("NFD", ELECTRIC)
    data_dir = fleet_of(
        dim_vehicle=[
            make_vehicle_row(1, electric_nfd),
            make_vehicle_row(2, ELECTRIC),
            make_vehicle_row(2, ELECTRIC),
        ],
        dim_fleet_contract=[
            make_lease_row(1, 2_400_001),
            make_lease_row(2, 180_001),
            make_lease_row(
                2, 1, contract_type=None, contract_end_date=date(2024, 12, 31)
            ),
        ],
        fact_vehicle_daily_snapshot=[fact(1, 5.0), fact(2, 0.01)],
    )
    assert collect_sorted_rows(rules.excessive_lease_limits(spark, data_dir)) == [
        (1, 2_400_001)
    ]
    assert (
        collect_sorted_rows(rules.excessive_electric_lease_limits(spark, data_dir))
        == [(2, 180_001)] * 2
    )
    assert (
        collect_sorted_rows(rules.fuelled_electric_vehicles(spark, data_dir))
        == [(2, 0.01)] * 2
    )
    assert collect_sorted_rows(rules.too_few_vehicles(spark, data_dir)) == [(2, 2)]
    assert collect_sorted_rows(rules.lease_shortfall(spark, data_dir)) == [(3, 2)]
    assert rules.lease_shortfall(spark, data_dir, exec_date=date(2025, 1, 1)).isEmpty()


def test_fact_key_repair_preserves_rows_and_measures(spark, fleet_of, path):
    old_version = make_vehicle_row(1, meta_valid_to=at(2, 0), meta_is_current=False)
    new_version = make_vehicle_row(2, buk_vehicle_code="V1", meta_valid_from=at(4, 0))
    facts = [fact(1, float(day), day=date(2024, 1, day)) for day in (2, 3, 4, 4)]
    data_dir = fleet_of(
        dim_vehicle=[old_version, old_version, new_version],
        fact_vehicle_daily_snapshot=[*facts, fact(None), fact(9)],
    )
    assert collect_sorted_rows(
        repaired_fact_keys(spark, data_dir, path), "new_key"
    ) == [(2,), (2,), (None,)]
    stored_df = (
        Target(spark, f"{path}/{FACT_TABLE}_repaired")
        .read()
        .select("suk_vehicle_key", "nm_fuel_l")
    )
    assert_same_rows(
        stored_df, [(1, 2.0), (1, 3.0), (2, 4.0), (2, 4.0), (9, None), (None, None)]
    )


def test_pending_dates_ignore_malformed_exec_dates(spark, fleet_of):
    malformed_dates = [
        "2024-02-30",
        "2024-02-28 24:00:00",
        "2024-02-28T06:00:00",
        "2024-2-28",
        "",
    ]
    malformed_dates += [
        "2024-02-28\n",
        "2024-02-28 06:00:00.1234567",
        "2024-02-28 06:00",
        None,
    ]
    log_entries = [
        make_log_entry(i, exec_date=text) for i, text in enumerate(malformed_dates, 1)
    ]
    log_entries += [
        make_log_entry(20, exec_date=" 2024-02-26 23:59:59.5 "),
        make_log_entry(21, "FAILED", job_name="new"),
    ]
    assert collect_sorted_rows(
        dates_still_to_run(spark, fleet_of(run_log=log_entries)), "job_name", "run_date"
    ) == [
        ("job", date(2024, 2, 27)),
        ("job", date(2024, 2, 28)),
        ("new", date(2024, 2, 28)),
    ]


def test_last_error_is_truncated_by_code_points(spark, fleet_of):
    results = [{"message": "first"}, None, {"message": "🚗" * 300}, {"message": ""}]
    data_dir = fleet_of(
        run_log=[make_log_entry(1, results=results)] * 2 + [make_log_entry(2)]
    )
    assert collect_sorted_rows(
        daily_model_metrics(spark, data_dir), "failures", "last_error"
    ) == [(3, "🚗" * 200)]


def test_profiles_are_exact_for_small_inputs(spark, fleet_of):
    expenses = [
        line(1),
        line(2, at(2), vehicle_code=""),
        line(3, at(3), vehicle_code="v"),
    ]
    data_dir = fleet_of(
        bronze_expenses=expenses * 2, bronze_vehicles=[line(1, vehicle_code="")]
    )
    assert collect_sorted_rows(profiles.expense_batch_profile(spark, data_dir)) == [
        (at(1), 2, 2, 0, 0, 0),
        (at(2), 2, 0, 1, 0, 1),
        (at(3), 2, 0, 1, 0, 2),
    ]
    overlaps = collect_sorted_rows(profiles.shared_vehicle_estimates(spark, data_dir))
    assert ("bronze_expenses", "bronze_vehicles", 2, 1, 1) in overlaps
    dominant_keys_df = profiles.dominant_expense_keys(spark, data_dir)
    assert collect_sorted_rows(dominant_keys_df) == [
        ("vehicle_code", "", 2, 6),
        ("vehicle_code", "v", 2, 6),
    ]


def test_quantiles_are_weighted_by_duplicate_dimension_rows(spark, fleet_of):
    facts = [fact(1, 1.0, 1.0), fact(2, 2.0, 1.0), fact(2, 3.0, 1.0), fact(2, 1.0, 0.0)]
    data_dir = fleet_of(
        dim_vehicle=[make_vehicle_row(1)] * 5 + [make_vehicle_row(2)],
        fact_vehicle_daily_snapshot=facts,
    )
    assert collect_sorted_rows(consumption_quantiles(spark, data_dir)) == [
        (None, 7, 1.0, 3.0, 3.0)
    ]


def test_forecast_captures_weekly_seasonality_per_vehicle(spark, fleet_of):
    days = [date(2024, 1, 1) + timedelta(days=n) for n in range(60)]
    commuter_facts = [fact(1, km=40.0 * (day.weekday() < 5), day=day) for day in days]
    other_facts = [
        fact(2, km=7.0),
        fact(2, km=-90.0),
        fact(3, km=1.0, day=days[-1]),
        fact(None, km=1.0),
    ]
    data_dir = fleet_of(
        dim_vehicle=[make_vehicle_row(1), make_vehicle_row(2), make_vehicle_row(3)],
        fact_vehicle_daily_snapshot=commuter_facts + other_facts,
    )
    actual = collect_sorted_rows(
        distance_forecast(spark, data_dir),
        "buk_vehicle_code",
        "actual_km",
        "forecast_km",
    )
    assert set(actual) == {("V1", 40.0, 40.0), ("V1", 0.0, 0.0), ("V2", None, 7.0)}


def test_suggestions_ignore_labels_after_training_cutoff(spark, fleet_of):
    after_cutoff = datetime(2024, 3, 1)
    expenses = [
        line(1, category="fuel", description="diesel refill"),
        line(2, category="toll", description="bridge crossing"),
        line(3, category="toll", description="lane charge"),
        line(4, after_cutoff, category="wash", description="DIESEL   Refill"),
        line(5, description="words never seen"),
        line(6, after_cutoff),
    ]
    suggestions_df = suggested_categories(spark, fleet_of(bronze_expenses=expenses * 2))
    assert collect_sorted_rows(suggestions_df) == [
        (4, "wash", "fuel"),
        (5, None, "toll"),
        (6, None, "toll"),
    ]
    untrained_df = suggested_categories(spark, fleet_of(bronze_expenses=expenses[3:]))
    assert collect_sorted_rows(untrained_df, "predicted_category") == [(None,)] * 3


def test_star_schema_fact_for_single_vehicle(spark, fleet_of):
    vehicle_key = {"vehicle_code": "V"}
    fuel_expense = line(
        1, **vehicle_key, expense_ts=at(2), litres=Decimal(5), amount=Decimal(9)
    )
    data_dir = fleet_of(
        bronze_vehicles=[
            line(
                1,
                at(1),
                **vehicle_key,
                meta_row_hash="a",
                vehicle_status=ACTIVE,
                department_id=1,
            ),
            line(2, at(3), **vehicle_key, meta_row_hash="b"),
            line(3, at(4)),
        ],
        bronze_expenses=[fuel_expense, fuel_expense],
        bronze_odometer=[
            line(
                day,
                **vehicle_key,
                reading_date=at(day).date(),
                odometer_km=km,
                meta_row_hash="a",
            )
            for day, km in ((1, 100), (3, 130))
        ],
        bronze_pool=[
            line(day, at(day), **vehicle_key, booked_from=at(3)) for day in (1, 2)
        ],
        silver_moves=[
            line(1, **vehicle_key, move_id=1, driver_id=7, move_ts=at(2, 23))
        ],
    )
    assert collect_sorted_rows(
        star_schema_fact(spark, data_dir).drop("suk_vehicle_key")
    ) == [
        (date(2024, 1, 1), "V", 1, 1, None, None, None, None, 0),
        (date(2024, 1, 2), "V", 1, 1, 7, 5.0, None, 9, 0),
        (date(2024, 1, 3), "V", None, 0, 7, None, 30.0, None, 1),
    ]


def test_stage_completes_when_events_arrive_out_of_order(spark, fleet_of, path):
    batches = [
        [make_log_entry(4), make_log_entry(5, "RUNNING", stage="test")],
        [
            make_log_entry(1, "RUNNING"),
            make_log_entry(2, "FAILED"),
            make_log_entry(3, "RUNNING"),
            make_log_entry(4),
        ],
    ]
    for batch_id, entries in enumerate(batches):
        log_df = read_table(spark, fleet_of(run_log=entries * 2), "run_log")
        log_df.write.parquet(f"{path}/landing/{batch_id}")
        stages_df = streams.stream_stage_states(spark, f"{path}/landing", path)
    assert collect_sorted_rows(stages_df.drop("job_name", "run_id")) == [
        ("gold", 2, 1, at(1), at(4), "SUCCESSFUL"),
        ("test", 1, 0, at(5), None, "RUNNING"),
    ]


def snapshots(*daily_specs):
    """Build daily snapshot rows from one string of code/hash pairs per day, e.g. "Aa Ba"."""
    return [
        line(100 * day + i, at(day), vehicle_code=code, meta_row_hash=row_hash)
        for day, spec in enumerate(daily_specs, 1)
        for i, (code, row_hash) in enumerate(spec.split())
    ]


def test_truncated_snapshot_applies_upserts_but_not_deletes(spark, fleet_of):
    data_dir = fleet_of(
        bronze_vehicles=snapshots("Aa Ba Ca Da", "Ab Ea", "Ab Ba Ca Ea")
    )
    history_df = vehicle_history_with_volume_guard(spark, data_dir)
    validity_df = history_df.selectExpr(
        "vehicle_code", "day(meta_load_ts)", "substr(meta_valid_to, 6, 5)"
    )
    assert collect_sorted_rows(validity_df) == [
        ("A", 1, "01-02"),
        ("A", 2, "12-31"),
        ("B", 1, "12-31"),
        ("C", 1, "12-31"),
        ("D", 1, "01-03"),
        ("E", 2, "12-31"),
    ]


def test_latest_snapshot_is_merged_into_full_history(spark, fleet_of):
    history_df = vehicle_turnover(
        spark, fleet_of(bronze_vehicles=snapshots("Aa Ba", "Ab", "Ba"))
    )
    validity_df = history_df.selectExpr(
        "meta_line_id", "substr(meta_valid_to, 6, 5)", "meta_is_current"
    )
    assert collect_sorted_rows(validity_df) == [
        (100, "01-02", 0),
        (101, "01-02", 0),
        (200, "01-03", 1),
        (300, "12-31", 1),
    ]
