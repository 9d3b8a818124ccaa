"""Detection of high outliers within groups.

There may be only a few large groups, so statistics are aggregated and joined back. A window
function would process each group in a single task.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.operators.rows import union_all
from tidemark.operators.skew import broadcast_if_small, salted_join
from tidemark.operators.spec import validate_choice
from tidemark.sources.scratch import materialize


def find_group_outliers(
    df: DataFrame,
    group_column: str,
    value_column: str,
    num_stddevs: float = 3,
    center: str = "zero",
) -> DataFrame:
    """Return rows more than ``num_stddevs`` sample standard deviations above ``center``.

    ``center`` is ``zero`` or the group's ``mean``. Adds ``group_mean``, ``group_deviation`` and
    ``upper_limit``. Rows with a null group or value, and single-row groups, are never flagged.
    """
    validate_choice("center", center, "zero", "mean")
    non_null_rows = _materialize_non_null_rows(df, group_column, value_column)
    thresholds = _compute_outlier_thresholds(
        non_null_rows, group_column, value_column, num_stddevs, center
    ).drop("_highest")
    return salted_join(non_null_rows, thresholds, [group_column]).filter(
        F.col(value_column) > F.col("upper_limit")
    )


def find_outliers_iteratively(
    df: DataFrame, group_column: str, value_column: str, num_stddevs: float = 3
) -> DataFrame:
    """Iteratively remove outliers above the mean until none remain (one-sided sigma clipping).

    Returns the removed rows with the ``pass_no`` that removed them and its ``upper_limit``. A
    group's remaining values are always those at or below its latest threshold, so each pass stores
    one row per group that still has outliers, and the input is materialized only once.
    """
    non_null_rows = _materialize_non_null_rows(df, group_column, value_column)
    remaining, pass_thresholds = non_null_rows, []
    for pass_no in count(1):
        thresholds = _compute_outlier_thresholds(
            remaining, group_column, value_column, num_stddevs, "mean"
        )
        thresholds = broadcast_if_small(
            thresholds.select(group_column, "upper_limit", "_highest")
        )
        pass_thresholds.append(thresholds.withColumn("pass_no", F.lit(pass_no)))
        if thresholds.isEmpty():
            break
        inliers = salted_join(non_null_rows, thresholds, [group_column]).filter(
            F.col(value_column) <= F.col("upper_limit")
        )
        remaining = inliers.select(group_column, value_column)
    is_removed_in_pass = (F.col(value_column) > F.col("upper_limit")) & (
        F.col(value_column) <= F.col("_highest")
    )
    return (
        salted_join(non_null_rows, union_all(pass_thresholds), [group_column])
        .filter(is_removed_in_pass)
        .drop("_highest")
    )


def _materialize_non_null_rows(
    df: DataFrame, group_column: str, value_column: str
) -> DataFrame:
    """Materialize rows with a non-null group and value, for reuse in the aggregation and join."""
    return materialize(
        df.filter(F.col(group_column).isNotNull() & F.col(value_column).isNotNull())
    )


def _compute_outlier_thresholds(
    df: DataFrame, group_column: str, value_column: str, num_stddevs: float, center: str
) -> DataFrame:
    """Return the statistics and upper limit for each group that has an outlier."""
    # Floating-point error can put the mean of identical values just below them, flagging them all.
    stats = df.groupBy(group_column).agg(
        F.greatest(F.avg(value_column), F.min(value_column)).alias("group_mean"),
        F.stddev_samp(value_column).alias("group_deviation"),
        F.max(value_column).alias("_highest"),
    )
    baseline = F.col("group_mean") if center == "mean" else F.lit(0.0)
    thresholds = stats.withColumn(
        "upper_limit", baseline + num_stddevs * F.col("group_deviation")
    )
    return thresholds.filter(F.col("_highest") > F.col("upper_limit"))
