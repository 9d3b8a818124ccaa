"""Tests for nightly incremental refreshes of gold tables, using small synthetic datasets."""

from __future__ import annotations

import os
import shutil
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException

from tests.fleet_rows import line, make_vehicle_row
from tests.support import OPEN_END_TIME, at, collect_sorted_rows
from tidemark import DatedModel, Target, Warehouse, read_run_log
from tidemark.fleet.feeds import compute_reading_distances
from tidemark.fleet.gold import star_schema
from tidemark.fleet.gold.carried_readings import get_readings_since
from tidemark.fleet.gold.pool import pool_utilisation
from tidemark.fleet.quality.integrity import repaired_histories
from tidemark.fleet.tables import ELECTRIC, read_table
from tidemark.operators import skew
from tidemark.operators.intervals import find_interval_defects, repair_intervals
from tidemark.plans.run_reports import outstanding_dates


def make_odometer_row(line_id, reading_ts, km, load_ts, **overrides):
    values = {"vehicle_code": "V", "reading_date": reading_ts.date(), "odometer_km": km}
    return line(line_id, load_ts, **values) | overrides


def test_carried_forward_readings_handle_corrections_retractions_and_late_rows(
    spark, fleet_of, path
):
    rows = [make_odometer_row(day, at(day), 100 * day, at(day)) for day in (1, 2, 3)]

    def compute_distance(day, *new_rows):
        rows.extend(new_rows)
        data_dir = fleet_of(
            bronze_odometer=[*rows, make_odometer_row(99, at(day), 1000, at(day))]
        )
        readings_df = get_readings_since(
            read_table(spark, data_dir, "bronze_odometer"), at(day).date(), path
        )
        assert readings_df.dropna(subset="odometer_km").count() == 2
        return collect_sorted_rows(
            compute_reading_distances(readings_df).dropna(), "distance_km"
        )

    assert compute_distance(5) == [(700,)]
    assert compute_distance(6, make_odometer_row(10, at(3), 350, at(6))) == [(650,)]
    assert compute_distance(7, make_odometer_row(11, at(3), None, at(7))) == [(800,)]
    assert compute_distance(
        8, make_odometer_row(12, at(3), 999, at(4), meta_arrival_ts=at(8))
    ) == [(800,)]


def test_incremental_star_refresh_skips_unchanged_months_and_runs_quality_checks(
    spark, fleet_of, path
):
    def make_ts(month, day):
        return datetime(2024, month, day, 6)

    def make_fuel_expense_row(line_id, expense_ts, load_ts, code="V"):
        measures = {"litres": Decimal(5), "amount": Decimal(9)}
        return line(
            line_id, load_ts, vehicle_code=code, expense_ts=expense_ts, **measures
        )

    electric_vehicle = {"vehicle_code": "V", "fuel_type": ELECTRIC}
    rows = {
        "bronze_vehicles": [
            line(1, make_ts(1, 30), **electric_vehicle),
            line(2, make_ts(1, 30), vehicle_code="W"),
        ],
        "bronze_odometer": [
            make_odometer_row(n, make_ts(n, 2), 100 * n, make_ts(3, 2))
            for n in (1, 2, 3)
        ],
        "bronze_expenses": [
            make_fuel_expense_row(1, make_ts(1, 31), make_ts(2, 1), "unknown")
        ],
    }
    initial_star = star_schema.run_star_schema(
        spark, fleet_of(**rows), path, "2024-03-02"
    )
    january_files = initial_star.read(
        star_schema.FACT_TABLE, ["2024-01-01"]
    ).inputFiles()

    rows["bronze_vehicles"].append(line(3, make_ts(3, 3), **electric_vehicle))
    rows["bronze_odometer"].append(
        make_odometer_row(4, make_ts(2, 2), 250, make_ts(3, 3))
    )
    rows["bronze_expenses"].append(
        make_fuel_expense_row(2, make_ts(3, 1), make_ts(3, 3))
    )
    star = star_schema.run_star_schema(
        spark, fleet_of(**rows), path, "2024-03-03", check=True
    )
    fact_df = star.read(star_schema.FACT_TABLE)
    assert january_files and set(january_files) < set(fact_df.inputFiles())
    assert collect_sorted_rows(
        fact_df.dropna(subset="nm_actual_km"), "nm_actual_km"
    ) == [(50.0,), (150.0,)]
    versions = collect_sorted_rows(
        star.read("dim_vehicle"), "buk_vehicle_code", "meta_valid_to", "meta_is_current"
    )
    assert versions == [("V", OPEN_END_TIME, True), ("W", datetime(2024, 3, 2), True)]

    report = collect_sorted_rows(
        Target(spark, f"{path}/{star_schema.REPORT_TABLE}").read(),
        "check_name",
        "status",
    )
    assert len(report) == 7
    assert [row for row in report if row[1] != "pass"] == [
        ("check_electric_fuel", "fail")
    ]

    rebuilt_star = star_schema.run_star_schema(
        spark, fleet_of(**rows), f"{path}-anew", "2024-03-03"
    )
    for name in (star_schema.FACT_TABLE, star_schema.UNMATCHED_TABLE):
        assert collect_sorted_rows(star.read(name)) == collect_sorted_rows(
            rebuilt_star.read(name)
        )


@pytest.fixture
def after_silver(monkeypatch):
    """Register a callback to run between the silver catch-up and the star schema refresh."""
    catch_up_silver = star_schema.catch_up_silver

    def register_callback(callback):
        def catch_up_with_callback(*args):
            result = catch_up_silver(*args)
            callback()
            return result

        monkeypatch.setattr(star_schema, "catch_up_silver", catch_up_with_callback)

    return register_callback


def test_star_refresh_does_not_rescan_bronze_or_profile_odometer_readings(
    spark, fleet_of, path, after_silver, monkeypatch
):
    rows = [
        make_odometer_row(day, at(day), km, at(day))
        for day, km in [(1, 100), (2, None), (3, 250)]
    ] * 2
    rows += [
        make_odometer_row(4, at(3), 300, at(4)),
        make_odometer_row(5, at(4), 900, at(4), vehicle_code=None),
    ]
    data_dir = fleet_of(
        bronze_vehicles=[line(1, vehicle_code="V")], bronze_odometer=rows
    )
    profiled_files, take_census = [], skew.take_census

    def corrupt_bronze_files():
        # Invalid content makes any scan fail; backdate the mtime so the files look unmodified.
        for file in Path(data_dir).glob("bronze_*.parquet"):
            file.write_text("not Parquet")
            os.utime(file, (1, 1))

    def take_census_spy(df, *args):
        profiled_files.extend(df.inputFiles())
        return take_census(df, *args)

    after_silver(corrupt_bronze_files)
    monkeypatch.setattr(skew, "take_census", take_census_spy)
    fact_df = star_schema.run_star_schema(spark, data_dir, path, "2024-01-04").read(
        star_schema.FACT_TABLE
    )
    assert collect_sorted_rows(fact_df, "snapshot_date", "nm_actual_km") == [
        (at(day).date(), 200.0 if day == 3 else None) for day in (1, 2, 3, 4)
    ]
    assert profiled_files and not [
        file for file in profiled_files if "odometer_values" in file
    ]


def test_star_refresh_fails_when_batches_arrive_during_catch_up(
    spark, fleet_of, path, tmp_path, after_silver
):
    first_batch_dir, late_batch_dir = (
        fleet_of(bronze_expenses=[line(day, at(day))], bronze_pool=[line(day, at(day))])
        for day in (1, 2)
    )
    data_dir = shutil.copytree(
        first_batch_dir,
        tmp_path / "feeds",
        ignore=shutil.ignore_patterns("bronze_pool*"),
    )
    pool_dir = data_dir / "bronze_pool.parquet"
    pool_dir.mkdir()
    shutil.copy2(f"{first_batch_dir}/bronze_pool.parquet", pool_dir / "first.parquet")

    def add_one_file_and_rewrite_another():
        os.utime(
            shutil.copy(
                f"{late_batch_dir}/bronze_pool.parquet", pool_dir / "later.parquet"
            ),
            (1, 1),
        )
        shutil.copy(f"{late_batch_dir}/bronze_expenses.parquet", data_dir)

    after_silver(add_one_file_and_rewrite_another)
    with pytest.raises(
        star_schema.FeedsBehindError, match=": expense_ledger, booking_snapshots$"
    ):
        star_schema.run_star_schema(spark, str(data_dir), path, "2024-01-04")
    assert Target(spark, f"{path}/{star_schema.STAR_SCHEMA_TABLE}").version == 0


def test_run_log_identifies_lagging_model(spark, path):
    def build_date_range(start_date, end_date):
        return spark.sql(
            "SELECT explode(sequence(:a, :b)) AS day", {"a": start_date, "b": end_date}
        )

    def make_model(name, build=build_date_range):
        return DatedModel(name, "day date", "day", build)

    Warehouse(spark, path).backfill(
        [make_model("ahead"), make_model("behind")], "2024-01-01"
    )
    models = [
        make_model("ahead"),
        make_model("behind", lambda *_: spark.table("not_there")),
    ]
    with pytest.raises(AnalysisException):
        Warehouse(spark, path).backfill(models, "2024-01-03")
    outstanding_df = outstanding_dates(
        read_run_log(spark, f"{path}/run_log"), date(2024, 1, 3)
    )
    assert collect_sorted_rows(outstanding_df, "stage", "run_date") == [
        ("behind", at(day).date()) for day in (2, 3)
    ]
    failures_df = (
        Warehouse(spark, path).backfill_outcomes(models).filter("status = 'FAILED'")
    )
    assert collect_sorted_rows(failures_df) == [
        (2, "behind", date(2024, 1, 2), "FAILED", None, 2)
    ]


def test_pool_utilisation_splits_by_day_and_treats_adjacent_bookings_as_non_overlapping(
    spark, fleet_of
):
    intervals = [
        (at(1, 8), at(1, 12)),
        (at(1, 12), at(2, 3)),
        (at(1, 11), at(1, 14)),
        (at(2), at(1)),
    ]
    rows = [
        line(n, vehicle_code="V", booked_from=start, booked_to=end)
        for n, (start, end) in enumerate(intervals)
    ]
    assert collect_sorted_rows(
        pool_utilisation(spark, fleet_of(bronze_pool=rows * 2))
    ) == [
        (date(2024, 1, 1), "V", 3, 16.0, 3.0, 2),
        (date(2024, 1, 2), "V", 1, 3.0, 0.0, 1),
    ]


def test_history_repair_is_valid_complete_and_idempotent(spark, fleet_of, path):
    def make_version_row(key, start_day, valid_to, code="V"):
        return make_vehicle_row(
            key,
            buk_vehicle_code=code,
            meta_valid_from=at(start_day, 0),
            meta_valid_to=valid_to,
        )

    rows = [make_version_row(1, 1, OPEN_END_TIME)] * 2 + [
        make_version_row(2, 1, at(3, 0)),
        make_version_row(3, 9, at(8, 0)),
    ]
    repaired_histories(
        spark,
        fleet_of(dim_vehicle=[*rows, make_version_row(4, 5, at(1, 0), None)]),
        path,
    )
    target = Target(spark, f"{path}/dim_vehicle_repaired")
    assert collect_sorted_rows(
        target.read(), "suk_vehicle_key", "meta_valid_to", "meta_is_current"
    ) == [
        (1, at(8, 0), False),
        (3, at(9, 0), True),
        (4, at(1, 0), True),
    ]
    assert collect_sorted_rows(
        target.read("quarantine"), "suk_vehicle_key", "survivor_key"
    ) == [(1, 1), (2, 1)]
    assert find_interval_defects(
        target.read().dropna(subset="buk_vehicle_code"), []
    ).isEmpty()
    second_pass_df, rejected_df = repair_intervals(
        target.read(), "buk_vehicle_code", "suk_vehicle_key"
    )
    assert (
        collect_sorted_rows(second_pass_df.drop("repaired"))
        == collect_sorted_rows(target.read())
        and rejected_df.isEmpty()
    )
