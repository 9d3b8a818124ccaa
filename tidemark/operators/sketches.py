"""Approximate profiling with mergeable sketches: scan once, shuffle only fixed-size summaries."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.operators.rows import union_all

# Sketches of 2^14 entries have a standard error of about 0.8%.
_HLL_LG_CONFIG_K = 14
_QUANTILE_STEPS = 500
_MERGE_FAN_IN = 1000


def distinct_sketch(column: str) -> Column:
    """Aggregate the distinct non-null values of ``column`` into a HyperLogLog sketch."""
    return F.hll_sketch_agg(_hash_for_sketch(column), _HLL_LG_CONFIG_K)


def merge_sketches(column: str) -> Column:
    """Aggregate sketches built by :func:`distinct_sketch` into their union."""
    return F.hll_union_agg(column)


def estimate_overlaps(tables: Mapping[str, DataFrame], column: str) -> DataFrame:
    """Estimate distinct counts of ``column`` for each pair of tables and for their intersection."""
    sketch = F.theta_sketch_agg(_hash_for_sketch(column), _HLL_LG_CONFIG_K)
    partial_dfs = [
        tables[name].groupBy(_merge_group()).agg(sketch.alias(name)) for name in tables
    ]
    merged_sketches = [
        F.theta_union_agg(name, _HLL_LG_CONFIG_K).alias(name) for name in tables
    ]
    sketches_df = union_all(partial_dfs).agg(*merged_sketches)
    pairs = [
        F.struct(
            F.lit(left).alias("left_table"),
            F.lit(right).alias("right_table"),
            F.theta_sketch_estimate(left).alias("left_values"),
            F.theta_sketch_estimate(right).alias("right_values"),
            F.theta_sketch_estimate(F.theta_intersection(left, right)).alias(
                "shared_values"
            ),
        )
        for left, right in combinations(sorted(tables), 2)
    ]
    return sketches_df.select(F.inline(F.array(*pairs)))


def estimate_frequent_values(
    df: DataFrame, columns: Sequence[str], min_support: float
) -> DataFrame:
    """Return each column's non-null values whose relative frequency is at least ``min_support``.

    Estimates are within ``min_support / 50``, so the cutoff is set at 75% of ``min_support``:
    no frequent value is missed, and none below half of ``min_support`` is returned.
    """
    num_candidates = F.lit(math.ceil(2 / min_support))
    max_items_tracked = F.lit(math.ceil(200 / min_support))
    partial_df = df.groupBy(_merge_group()).agg(
        F.count("*").alias("total_rows"),
        *[
            F.call_function(
                "approx_top_k_accumulate", F.col(c), max_items_tracked
            ).alias(c)
            for c in columns
        ],
    )

    def summarize_column(name: str) -> Column:
        merged_sketch = F.call_function(
            "approx_top_k_combine", F.col(name), max_items_tracked
        )
        top_k = F.call_function("approx_top_k_estimate", merged_sketch, num_candidates)
        top_k_strings = top_k.cast(
            "array<struct<key_value: string, estimated_rows: bigint>>"
        )
        return F.struct(F.lit(name).alias("column_name"), top_k_strings.alias("top"))

    summaries = F.array(*map(summarize_column, columns)).alias("summaries")
    is_frequent = F.col("estimated_rows") >= 0.75 * min_support * F.col("total_rows")
    # Group by a constant so that, unlike with a global aggregate, no merge runs on an empty table.
    return (
        partial_df.groupBy(F.lit("all"))
        .agg(summaries, F.sum("total_rows").alias("total_rows"))
        .select(F.inline("summaries"), "total_rows")
        .select("column_name", F.inline("top"), "total_rows")
        .filter(F.col("key_value").isNotNull() & is_frequent)
    )


def estimate_weighted_quantiles(
    df: DataFrame,
    group_columns: Sequence[str],
    value_column: str,
    weight_column: str,
    quantiles: Mapping[str, float],
) -> DataFrame:
    """Estimate weighted quantiles of ``value_column`` per group, within 0.2% rank error.

    Each row counts ``weight_column`` times, but Spark's quantile sketch does not support weights.
    Instead of replicating rows, this splits each weight into powers of two, builds a sketch per
    power, and merges evenly spaced points from those sketches. ``observations`` is the exact
    total weight.
    """
    highest_bit = F.length(F.bin(weight_column)) - 1
    exploded_df = df.withColumn("bit", F.explode(F.sequence(F.lit(0), highest_bit)))
    midpoints = ", ".join(
        f"{(step + 0.5) / _QUANTILE_STEPS}D" for step in range(_QUANTILE_STEPS)
    )
    points_df = (
        exploded_df.filter(F.bit_get(weight_column, "bit") == 1)
        .groupBy(*group_columns, "bit", _merge_group())
        .agg(
            F.call_function("shiftleft", F.count(value_column), F.col("bit")).alias(
                "mass"
            ),
            F.percentile_approx(
                value_column, F.expr(f"array({midpoints})"), 2000
            ).alias("points"),
        )
        .select(*group_columns, "mass", F.posexplode("points").alias("step", "point"))
    )
    group_window = Window.partitionBy(*group_columns)
    point_weight = F.col("mass").cast("double")
    rank = F.sum(point_weight).over(group_window.orderBy("point")) / F.sum(
        point_weight
    ).over(group_window)
    estimates = [
        F.min(F.when(F.col("rank") >= quantile, F.col("point"))).alias(name)
        for name, quantile in quantiles.items()
    ]
    total_weight = F.sum(F.when(F.col("step") == 0, F.col("mass"))).alias(
        "observations"
    )
    return (
        points_df.withColumn("rank", rank)
        .groupBy(*group_columns)
        .agg(total_weight, *estimates)
    )


def _merge_group() -> Column:
    """Return the grouping key for a two-level merge, so no task gets every partition's sketch."""
    return F.floor(F.spark_partition_id() / _MERGE_FAN_IN).alias("_merge_group")


def _hash_for_sketch(column: str) -> Column:
    """Hash the non-null values of ``column``, because sketches ignore empty strings."""
    return F.when(F.col(column).isNotNull(), F.xxhash64(column))
