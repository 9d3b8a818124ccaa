"""Vehicle usage aggregates and distance forecasts."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.fleet.tables import ACTIVE, VEHICLE_KEY, read_table
from tidemark.functions.metadata import VALID_TO, is_current
from tidemark.functions.times import month_start
from tidemark.operators.intervals import map_keys_to_members
from tidemark.operators.rows import first_per_key, union_all
from tidemark.operators.skew import salted_join
from tidemark.sources.readers import create_literal_df
from tidemark.sources.scratch import materialize

VEHICLE_CODE = "buk_vehicle_code"


def usage_with_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up days, km and fuel by month, segment and fuel type; ``depth`` 0 is the grand total."""
    levels = ["month_start", "buk_segment_key", "fuel_type"]
    measures = {
        "vehicle_days": F.count("*"),
        "active_days": F.count_if(F.col("flg_is_active_vehicle") == 1),
        "total_km": F.sum("nm_actual_km"),
        "total_fuel_l": F.sum("nm_fuel_l"),
    }
    monthly_usage = (
        _read_facts(spark, data_dir)
        .groupBy(VEHICLE_KEY, month_start("snapshot_date").alias("month_start"))
        .agg(*[measure.alias(name) for name, measure in measures.items()])
    )
    dedup_order = [F.desc(VALID_TO), *[F.asc_nulls_last(name) for name in levels[1:]]]
    dim_vehicle = first_per_key(
        read_table(spark, data_dir, "dim_vehicle"), [VEHICLE_KEY], dedup_order
    )
    depth = (len(levels) - F.bit_count(F.grouping_id())).alias("depth")
    sums = [F.sum(name).alias(name) for name in measures]
    subtotals = (
        monthly_usage.join(dim_vehicle, VEHICLE_KEY, "left")
        .rollup(*levels)
        .agg(depth, *sums)
    )
    # Spark's rollup omits the grand total row when the input is empty.
    zero_total = create_literal_df(
        spark, [(0, 0, 0)], "depth int, vehicle_days bigint, active_days bigint"
    )
    return union_all([subtotals, zero_total]).groupBy("depth", *levels).agg(*sums)


def projected_contract_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extrapolate each active contract's distance over its term and compare it with the limit.

    Daily distances are collected into monthly arrays to limit join fan-out: a contract matches
    one row per month instead of one per day.
    """
    start = F.col("contract_start_date")
    end = F.col("contract_end_date")
    key_mapping = _read_vehicle_key_mapping(spark, data_dir)
    contracts = (
        read_table(spark, data_dir, "dim_fleet_contract")
        .filter(
            is_current()
            & (F.col("contract_status") == ACTIVE)
            & (F.col("km_limit") > 0)
        )
        .select("buk_contract_code", VEHICLE_KEY, start, end, "km_limit")
        .dropna()
    )
    distances_by_month = (
        salted_join(
            _read_facts(spark, data_dir).dropna(subset="nm_actual_km"),
            key_mapping,
            [VEHICLE_KEY],
        )
        .groupBy(VEHICLE_CODE, "snapshot_date")
        .agg(F.sum("nm_actual_km").alias("km"))
        .groupBy(VEHICLE_CODE, month_start("snapshot_date").alias("month"))
        .agg(F.collect_list(F.struct("snapshot_date", "km")).alias("days"))
    )
    overlaps_term = (F.col("month") <= end) & (F.last_day("month") >= start)
    observed_days = F.filter("days", lambda day: day.snapshot_date.between(start, end))
    driven_km = F.aggregate(observed_days, F.lit(0.0), lambda acc, day: acc + day.km)
    contract_vehicles = salted_join(
        contracts.distinct(), key_mapping, [VEHICLE_KEY], key_source=contracts
    )
    term_days = F.datediff(end, start) + 1
    return (
        salted_join(materialize(contract_vehicles), distances_by_month, [VEHICLE_CODE])
        .filter(overlaps_term)
        .groupBy(*contracts.columns)
        .agg(
            F.sum(F.size(observed_days)).alias("observed_days"),
            F.sum(driven_km).alias("driven_km"),
        )
        .filter(F.col("observed_days") > 0)
        .withColumn(
            "projected_km", F.col("driven_km") / F.col("observed_days") * term_days
        )
        .withColumn("limit_share", F.col("projected_km") / F.col("km_limit"))
    )


def distance_forecast(
    spark: SparkSession, data_dir: str, first: date = date(2024, 2, 16), days: int = 14
) -> DataFrame:
    """Forecast each vehicle's daily distance for ``days`` days from ``first``, using earlier data.

    Vehicles differ in typical distance and weekend usage, so the forecast is the vehicle's
    weekday or weekend median, which minimises absolute error. ``actual_km`` and the vehicle's
    historical mean, ``baseline_km``, are included for evaluation.
    """
    last = first + timedelta(days=days - 1)
    day, km = F.col("snapshot_date"), F.col("km")
    valid_facts = _read_facts(spark, data_dir).filter(
        (F.col("nm_actual_km") >= 0) & (day <= last)
    )
    training_km = F.when((day < first) & (km < float("inf")), km)
    profiles = (
        salted_join(
            valid_facts, _read_vehicle_key_mapping(spark, data_dir), [VEHICLE_KEY]
        )
        .groupBy(VEHICLE_CODE, "snapshot_date")
        .agg(F.max("nm_actual_km").alias("km"))
        .groupBy(VEHICLE_CODE)
        .agg(
            F.avg(F.when(day < first, km)).alias("baseline_km"),
            F.median(training_km).alias("any_day_km"),
            F.median(F.when(~_is_weekend(day), training_km)).alias("weekday_km"),
            F.median(F.when(_is_weekend(day), training_km)).alias("weekend_km"),
            F.collect_list(F.when(day >= first, F.struct(day, km))).alias("actuals"),
        )
        .filter(F.col("baseline_km").isNotNull())
    )
    forecast_date = F.col("forecast_date")
    median_km = F.when(_is_weekend(forecast_date), F.col("weekend_km")).otherwise(
        F.col("weekday_km")
    )
    forecast_df = profiles.withColumn(
        "forecast_date", F.explode(F.sequence(F.lit(first), F.lit(last)))
    )
    return forecast_df.select(
        VEHICLE_CODE,
        forecast_date,
        F.try_element_at(F.map_from_entries("actuals"), forecast_date).alias(
            "actual_km"
        ),
        "baseline_km",
        F.coalesce(median_km, "any_day_km", F.lit(0.0)).alias("forecast_km"),
    )


def _read_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "fact_vehicle_daily_snapshot")


def _read_vehicle_key_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    return map_keys_to_members(
        read_table(spark, data_dir, "dim_vehicle"), VEHICLE_CODE, VEHICLE_KEY
    )


def _is_weekend(day: Column) -> Column:
    return F.weekday(day) >= 5
