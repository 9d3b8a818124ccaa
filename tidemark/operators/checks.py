"""Data quality checks. Each returns the failing rows, so an empty result means the check passed."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.metadata import is_last_move
from tidemark.operators.rows import union_all
from tidemark.operators.skew import salted_join
from tidemark.operators.spec import Names, normalize_names


def find_duplicate_keys(rows: DataFrame, keys: Names) -> DataFrame:
    """Return the keys that occur more than once, with their row count in ``dup``."""
    key_counts = rows.groupBy(*normalize_names(keys)).agg(F.count("*").alias("dup"))
    return key_counts.filter(F.col("dup") > 1)


def several_last_moves(rows: DataFrame, keys: Names) -> DataFrame:
    """Return the keys that have more than one row flagged as the latest."""
    return find_duplicate_keys(rows.filter(is_last_move()), keys)


def find_grain_violations(
    rows: DataFrame, keys: Sequence[str], value_columns: Sequence[str]
) -> DataFrame:
    """Like :func:`find_duplicate_keys`, with a distinct count of ``value_columns`` in ``variants``."""
    variant_counts = rows.groupBy(*keys, *value_columns).agg(F.count("*").alias("dup"))
    key_counts = variant_counts.groupBy(*keys).agg(
        F.sum("dup").alias("dup"), F.count("*").alias("variants")
    )
    return key_counts.filter(F.col("dup") > 1)


def find_orphan_keys(
    rows: DataFrame, dimension: DataFrame, key: str, date_expr: Column
) -> DataFrame:
    """Return the ``key`` values missing from ``dimension``, with their row count and date range."""
    key_stats = rows.groupBy(key).agg(
        F.count("*").alias("row_count"),
        F.min(date_expr).alias("first_date"),
        F.max(date_expr).alias("last_date"),
    )
    dimension_keys = (
        dimension.select(key).distinct().withColumn("_is_known", F.lit(True))
    )
    # Avoid an anti join: it could be pushed below the aggregation, where hot keys still cause skew.
    joined = key_stats.join(dimension_keys, key, "left")
    return joined.filter(F.col("_is_known").isNull()).drop("_is_known")


@dataclass(frozen=True)
class ForbiddenReferenceRule:
    """A rule that no row in ``suspects`` may reference a row in ``members`` by ``key``."""

    suspects: DataFrame
    members: DataFrame
    key: str

    def violations(self) -> DataFrame:
        """Return each ``suspects`` row once for every ``members`` row it references."""
        return salted_join(self.suspects, self.members.select(self.key), [self.key])

    def count(self) -> int:
        """Count violations from each side's per-key row counts, avoiding a row-level join."""
        suspect_counts = self.suspects.groupBy(self.key).agg(
            F.count("*").alias("suspects")
        )
        member_counts = self.members.groupBy(self.key).agg(
            F.count("*").alias("members")
        )
        pair_count = F.sum(F.col("suspects") * F.col("members"))
        return (
            suspect_counts.join(member_counts, self.key).agg(pair_count).first()[0] or 0
        )


def compare_counts(
    aggregates: Mapping[str, tuple[DataFrame, Column]], violates: Column
) -> DataFrame:
    """Compute one named aggregate per table and return them as one row if ``violates`` is true."""
    totals = [
        df.agg(agg_expr.alias(name)) for name, (df, agg_expr) in aggregates.items()
    ]
    return (
        union_all(totals)
        .agg(*[F.max(name).alias(name) for name in aggregates])
        .filter(violates)
    )
