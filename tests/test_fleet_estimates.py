"""Tests for fleet models that SQL cannot define: approximations, ML models and content hashes."""

from __future__ import annotations

import math
from datetime import date
from statistics import fmean

import pytest
from pyspark.sql import functions as F

from tests.support import assert_same_rows, connect_fleet_database, collect_sorted_rows
from tidemark.fleet.analytics import categories
from tidemark.fleet.analytics.usage import distance_forecast
from tidemark.fleet.quality import profiles
from tidemark.fleet.quality.consumption import consumption_quantiles
from tidemark.fleet.silver.bookings import booking_hashes
from tidemark.fleet.tables import read_table
from tidemark.operators.sketches import (
    estimate_overlaps,
    estimate_frequent_values,
    estimate_weighted_quantiles,
)


@pytest.fixture(params=["given", "rough", "empty"])
def data_dir(request, fleet_data):
    return fleet_data[request.param]


def query_duckdb(data_dir, sql):
    with connect_fleet_database(data_dir) as conn:
        return conn.sql(sql).fetchall()


def is_about(estimate, truth, scale=None):
    return abs(estimate - truth) <= max(2, 0.05 * (scale or truth))


def is_approx_quantile(estimate, sorted_values, quantile):
    min_rank = max(1, math.floor((quantile - 0.005) * len(sorted_values)))
    max_rank = min(
        len(sorted_values), math.ceil((quantile + 0.005) * len(sorted_values))
    )
    return sorted_values[min_rank - 1] <= estimate <= sorted_values[max_rank - 1]


def test_batch_profile_is_within_tolerance(spark, data_dir):
    expected = query_duckdb(
        data_dir,
        """
        SELECT meta_load_ts, count(*), count(*) - count(vehicle_code),
            count(DISTINCT vehicle_code), count(DISTINCT supplier_id),
            (SELECT count(DISTINCT vehicle_code) FROM bronze_expenses earlier
                WHERE earlier.meta_load_ts <= batch.meta_load_ts)
        FROM bronze_expenses batch GROUP BY meta_load_ts ORDER BY meta_load_ts
        """,
    )
    actual = sorted(
        collect_sorted_rows(profiles.expense_batch_profile(spark, data_dir))
    )
    for actual_row, expected_row in zip(actual, expected, strict=True):
        assert actual_row[:3] == expected_row[:3]
        assert all(map(is_about, actual_row[3:], expected_row[3:]))


def test_shared_vehicle_estimates_are_within_tolerance(spark, data_dir):
    codes = {
        feed: set(query_duckdb(data_dir, f"SELECT vehicle_code FROM {feed}"))
        - {(None,)}
        for feed in profiles.VEHICLE_FEEDS
    }
    pairs = collect_sorted_rows(profiles.shared_vehicle_estimates(spark, data_dir))
    assert len({pair[:2] for pair in pairs if pair[0] < pair[1]}) == len(pairs) == 6
    for left, right, left_count, right_count, shared_count in pairs:
        assert is_about(left_count, len(codes[left])) and is_about(
            right_count, len(codes[right])
        )
        assert is_about(
            shared_count,
            len(codes[left] & codes[right]),
            len(codes[left] | codes[right]),
        )


def test_detects_all_dominant_keys(spark, data_dir):
    expected = query_duckdb(
        data_dir,
        """
        SELECT 'vehicle_code', vehicle_code, count(*) FROM bronze_expenses GROUP BY ALL
        UNION ALL
        SELECT 'supplier_id', supplier_id::TEXT, count(*) FROM bronze_expenses GROUP BY ALL
        """,
    )
    expected_total = sum(row_count for _, _, row_count in expected) // 2
    counts = {
        (column, value): row_count
        for column, value, row_count in expected
        if value is not None
    }
    actual = collect_sorted_rows(profiles.dominant_expense_keys(spark, data_dir))
    assert {row[:2] for row in actual} >= {
        key for key in counts if counts[key] >= expected_total / 100
    }
    for column, value, estimate, total_rows in actual:
        assert total_rows == expected_total
        assert (
            abs(estimate - counts[column, value])
            <= expected_total / 200
            <= counts[column, value]
        )


def test_consumption_quantiles_are_within_rank_tolerance(spark, data_dir):
    ratios = dict(
        query_duckdb(
            data_dir,
            """
            SELECT buk_segment_key, list_sort(list(nm_fuel_l / nm_actual_km))
            FROM fact_vehicle_daily_snapshot JOIN dim_vehicle USING (suk_vehicle_key)
            WHERE flg_is_active_vehicle = 1 AND meta_is_current
                AND nm_fuel_l > 0 AND nm_actual_km > 0
            GROUP BY ALL
            """,
        )
    )
    actual = collect_sorted_rows(consumption_quantiles(spark, data_dir))
    assert {row[0]: row[1] for row in actual} == {
        key: len(ratios[key]) for key in ratios
    }
    for segment, _, *estimates in actual:
        for estimate, quantile in zip(estimates, (0.5, 0.95, 0.99)):
            assert is_approx_quantile(estimate, ratios[segment], quantile)


def test_sketches_stay_within_tolerance_when_input_exceeds_capacity(spark):
    tables = {"a": spark.range(300_000), "b": spark.range(200_000, 600_000)}
    [(_, _, *estimates)] = collect_sorted_rows(estimate_overlaps(tables, "id"))
    assert all(map(is_about, estimates, (300_000, 400_000, 100_000)))

    skewed_df = tables["a"].selectExpr(
        "if(id % 100 = 0, -1, if(id % 250 = 1, -2, id)) AS value"
    )
    [(_, value, estimate, _)] = collect_sorted_rows(
        estimate_frequent_values(skewed_df, ["value"], 0.01)
    )
    assert value == "-1" and is_about(estimate, 3000)

    weighted_df = spark.range(50_000).selectExpr(
        "1 g", "double(id) value", "id div 5000 + 1 w"
    )
    sorted_values = [value for value in range(50_000) for _ in range(value // 5000 + 1)]
    [(_, total_weight, median)] = collect_sorted_rows(
        estimate_weighted_quantiles(weighted_df, ["g"], "value", "w", {"p": 0.5})
    )
    assert total_weight == len(sorted_values) and is_approx_quantile(
        median, sorted_values, 0.5
    )


def test_booking_hashes_group_rows_by_identical_content(spark, data_dir):
    expected = query_duckdb(
        data_dir,
        """
        SELECT DISTINCT meta_line_id, 64, min(meta_line_id) OVER (
            PARTITION BY vehicle_code, driver_id, booked_from, booked_to, purpose, booking_state)
        FROM bronze_pool
        """,
    )
    hashes_df = booking_hashes(spark, data_dir)
    assert_same_rows(
        hashes_df.withColumn("meta_row_hash", F.length("meta_row_hash")), expected
    )


def test_forecast_reports_actuals_and_baseline(spark, data_dir):
    expected = query_duckdb(
        data_dir,
        """
        WITH days AS (
            SELECT vehicle, snapshot_date AS day, max(nm_actual_km) AS km
            FROM fact_vehicle_daily_snapshot
            JOIN (SELECT suk_vehicle_key, min(buk_vehicle_code) AS vehicle FROM dim_vehicle
                GROUP BY ALL) USING (suk_vehicle_key)
            WHERE nm_actual_km >= 0 AND vehicle IS NOT NULL GROUP BY ALL
        ), ahead AS (
            SELECT vehicle, DATE '2024-02-16' + unnest(range(14))::INT AS day, avg(km) AS baseline
            FROM days WHERE days.day < '2024-02-16' GROUP BY vehicle
        )
        SELECT vehicle, day, km, baseline, true FROM ahead LEFT JOIN days USING (vehicle, day)
        """,
    )
    forecast_df = distance_forecast(spark, data_dir)
    assert_same_rows(
        forecast_df.withColumn("forecast_km", F.col("forecast_km") >= 0), expected
    )


def test_forecast_beats_baseline_without_data_leakage(spark, fleet_data, tmp_path):
    source_dir = fleet_data["given"]
    forecast_rows = collect_sorted_rows(distance_forecast(spark, source_dir))
    eval_rows = [row[2:] for row in forecast_rows if row[2] is not None]
    forecast_mae = fmean(abs(actual - predicted) for actual, _, predicted in eval_rows)
    assert forecast_mae <= 0.95 * fmean(
        abs(actual - baseline) for actual, baseline, _ in eval_rows
    )

    fact_df = read_table(spark, source_dir, "fact_vehicle_daily_snapshot")
    train_df = fact_df.filter(F.col("snapshot_date") < date(2024, 2, 16))
    train_df.write.parquet(f"{tmp_path}/fact_vehicle_daily_snapshot.parquet")
    read_table(spark, source_dir, "dim_vehicle").write.parquet(
        f"{tmp_path}/dim_vehicle.parquet"
    )
    train_only_forecast_df = distance_forecast(spark, str(tmp_path)).drop("actual_km")
    assert_same_rows(
        train_only_forecast_df, [row[:2] + row[3:] for row in forecast_rows]
    )


def test_categories_are_suggested_for_all_non_training_rows(spark, data_dir):
    expenses = query_duckdb(
        data_dir,
        """
        SELECT DISTINCT meta_line_id, category, category IS NOT NULL AND meta_load_ts < '2024-02-15'
        FROM bronze_expenses
        """,
    )
    actual = collect_sorted_rows(categories.suggested_categories(spark, data_dir))
    assert sorted(row[:2] for row in actual) == sorted(
        row[:2] for row in expenses if not row[2]
    )
    assert {row[2] for row in actual} <= {
        category for _, category, is_training in expenses if is_training
    }


def test_saved_category_model_is_accurate_and_reused(
    spark, fleet_data, tmp_path, monkeypatch
):
    source_dir = fleet_data["given"]
    warehouse = str(tmp_path / "warehouse")
    first_run = collect_sorted_rows(
        categories.suggested_categories(spark, source_dir, warehouse)
    )
    assert (
        fmean(label == predicted for _, label, predicted in first_run if label) >= 0.85
    )

    noisy_description = F.upper(F.replace("description", F.lit(" "), F.lit("   ")))
    unlabelled_df = read_table(spark, source_dir, "bronze_expenses").withColumns(
        {"description": noisy_description, "category": F.lit(None).cast("string")}
    )
    unlabelled_df.write.parquet(f"{tmp_path}/bronze_expenses.parquet")
    monkeypatch.delattr(categories, "train_category_model")
    second_run = collect_sorted_rows(
        categories.suggested_categories(spark, str(tmp_path), warehouse)
    )
    assert {(row[0], row[2]) for row in first_run} < {
        (row[0], row[2]) for row in second_run
    }
