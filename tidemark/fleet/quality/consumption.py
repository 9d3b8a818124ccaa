"""Fuel consumption baselines and outlier detection by vehicle segment."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.fleet.tables import VEHICLE_KEY, read_table
from tidemark.functions.metadata import is_current
from tidemark.operators.outliers import find_group_outliers, find_outliers_iteratively
from tidemark.operators.sketches import estimate_weighted_quantiles
from tidemark.operators.skew import salted_join

SEGMENT = "buk_segment_key"
CONSUMPTION = "av_consumption_lit_km"
MIN_TRAINING_DAYS = 10

_VEHICLE_COLUMNS = (VEHICLE_KEY, "license_plate", SEGMENT)


def heavy_consumers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return current vehicles whose mean litres per km exceeds 3x their segment's stddev."""
    facts = read_table(spark, data_dir, "fact_vehicle_daily_snapshot")
    return consumption_rule(facts, read_table(spark, data_dir, "dim_vehicle"))


def consumption_rule(facts: DataFrame, dim_vehicle: DataFrame) -> DataFrame:
    """Apply the :func:`heavy_consumers` rule to the given fact table and vehicle dimension."""
    means = _average_by_vehicle(
        facts.filter(_is_active_day()), dim_vehicle.filter(is_current())
    )
    return find_group_outliers(means, SEGMENT, CONSUMPTION).select(
        *means.columns,
        F.col("group_deviation").alias("desvio_padrao_segment"),
        F.col("upper_limit").alias("limite_superior"),
    )


def consumers_above_segment_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return current vehicles consuming over three standard deviations above their segment mean."""
    means = _average_by_vehicle(
        _read_active_days(spark, data_dir), _read_current_vehicles(spark, data_dir)
    )
    return find_group_outliers(
        means, SEGMENT, CONSUMPTION, center="mean"
    ).withColumnsRenamed(
        {"group_mean": "segment_mean", "group_deviation": "segment_deviation"}
    )


def masked_heavy_consumers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find outliers iteratively, including those masked by more extreme ones in their segment."""
    active_days = _read_active_days(spark, data_dir).filter(_has_fuel_and_distance())
    means = _average_by_vehicle(active_days, _read_current_vehicles(spark, data_dir))
    outliers = find_outliers_iteratively(means, SEGMENT, CONSUMPTION)
    return outliers.select(
        *means.columns, F.col("pass_no").alias("round_no"), "upper_limit"
    )


def consumption_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the p50, p95 and p99 of daily litres per km for each segment."""
    active_days = _read_active_days(spark, data_dir).filter(_has_fuel_and_distance())
    ratios = active_days.select(VEHICLE_KEY, _litres_per_km().alias("ratio"))
    weighted = salted_join(
        ratios, _count_rows_per_key(spark, data_dir, SEGMENT), [VEHICLE_KEY]
    )
    quantiles = {"p50": 0.5, "p95": 0.95, "p99": 0.99}
    return estimate_weighted_quantiles(
        weighted, [SEGMENT], "ratio", "weight", quantiles
    )


def fuel_baselines(
    spark: SparkSession, data_dir: str, held_out_from: date = date(2024, 2, 16)
) -> DataFrame:
    """Fit a least-squares regression of litres on distance per segment and fuel type.

    Days before ``held_out_from`` are the training set, and RMSE is computed on the rest. Both need
    only sums, so the fact is scanned once and pre-aggregated per key before the dimension join.
    """
    x, y = F.col("nm_actual_km"), F.col("nm_fuel_l")
    is_training = F.col("snapshot_date") < held_out_from
    terms = {"rows": F.lit(1), "x": x, "y": y, "xx": x * x, "xy": x * y, "yy": y * y}
    split_terms = {
        f"{split}_{name}": F.when(in_split, term).otherwise(0)
        for split, in_split in (("train", is_training), ("test", ~is_training))
        for name, term in terms.items()
    }
    vehicle_stats = (
        _read_active_days(spark, data_dir)
        .filter(_has_fuel_and_distance())
        .groupBy(VEHICLE_KEY)
        .agg(
            F.min(F.when(is_training, x)).alias("shortest"),
            F.max(F.when(is_training, x)).alias("longest"),
            *[F.sum(term).alias(name) for name, term in split_terms.items()],
        )
    )
    weights = _count_rows_per_key(spark, data_dir, SEGMENT, "fuel_type")
    group_stats = (
        salted_join(
            weights,
            vehicle_stats,
            [VEHICLE_KEY],
            key_source=_read_current_vehicles(spark, data_dir),
        )
        .groupBy(SEGMENT, "fuel_type")
        .agg(
            (F.min("shortest") < F.max("longest")).alias("distances_vary"),
            *[F.sum(F.col(name) * F.col("weight")).alias(name) for name in split_terms],
        )
        .filter(F.col("distances_vary") & (F.col("train_rows") >= MIN_TRAINING_DAYS))
    )
    slope = _covariance("train", "x", "y") / _covariance("train", "x", "x")
    intercept = _mean("train", "y") - slope * _mean("train", "x")
    bias = _mean("test", "y") - intercept - slope * _mean("test", "x")
    residual_variance = (
        _covariance("test", "y", "y")
        - 2 * slope * _covariance("test", "x", "y")
        + slope**2 * _covariance("test", "x", "x")
    )
    return group_stats.select(
        SEGMENT,
        "fuel_type",
        "train_rows",
        "test_rows",
        intercept.alias("base_litres"),
        slope.alias("litres_per_km"),
        F.sqrt(bias**2 + F.greatest(residual_variance, F.lit(0.0))).alias("test_rmse"),
    )


def _mean(split: str, term: str) -> Column:
    return F.try_divide(f"{split}_{term}", f"{split}_rows")


def _covariance(split: str, left: str, right: str) -> Column:
    return _mean(split, left + right) - _mean(split, left) * _mean(split, right)


def _read_active_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "fact_vehicle_daily_snapshot").filter(
        _is_active_day()
    )


def _is_active_day() -> Column:
    return (F.col("flg_is_active_vehicle") == 1) & F.col(VEHICLE_KEY).isNotNull()


def _read_current_vehicles(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "dim_vehicle").filter(is_current())


def _count_rows_per_key(
    spark: SparkSession, data_dir: str, *attributes: str
) -> DataFrame:
    """Collapse duplicate dimension rows into a ``weight`` count to avoid join fan-out."""
    vehicles = _read_current_vehicles(spark, data_dir)
    return vehicles.groupBy(VEHICLE_KEY, *attributes).agg(F.count("*").alias("weight"))


def _has_fuel_and_distance() -> Column:
    return (F.col("nm_fuel_l") > 0) & (F.col("nm_actual_km") > 0)


def _litres_per_km() -> Column:
    return F.try_divide("nm_fuel_l", "nm_actual_km")


def _average_by_vehicle(facts: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Return the mean litres per km for each vehicle, with its dimension attributes.

    Duplicate dimension rows cannot change a mean, so facts are aggregated before the join.
    """
    means = facts.groupBy(VEHICLE_KEY).agg(F.avg(_litres_per_km()).alias(CONSUMPTION))
    vehicle_attributes = vehicles.select(*_VEHICLE_COLUMNS).distinct()
    return salted_join(vehicle_attributes, means, [VEHICLE_KEY], key_source=vehicles)
