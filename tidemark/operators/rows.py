"""Row-level helpers for null checks, unions and deduplication by key."""

from __future__ import annotations

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.metadata import IS_LAST_MOVE


def all_not_null(columns: Sequence[str]) -> Column:
    """Return a condition that is true when all ``columns`` are non-null."""
    return reduce(operator.and_, [F.col(name).isNotNull() for name in columns])


def union_all(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union ``dfs`` by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def first_per_key(
    df: DataFrame, keys: Sequence[str | Column], order: Sequence[Column]
) -> DataFrame:
    """Return the first row for each key, sorted by ``order``.

    Spark applies the rank filter both before and after the shuffle, so each input partition
    shuffles only one row per key, even for heavily skewed keys.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return (
        df.withColumn("_position", row_number)
        .filter(F.col("_position") == 1)
        .drop("_position")
    )


def latest_per_key(
    df: DataFrame, keys: Sequence[str | Column], order: Sequence[str | Column]
) -> DataFrame:
    """Return the latest row for each key, sorted by ``order`` descending with nulls last."""
    return first_per_key(df, keys, [F.desc(column) for column in order])


def flag_latest(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], line_id: str
) -> DataFrame:
    """Set ``meta_is_last_move`` to Y on each key's latest line by ``order``, then ``line_id``.

    Lines with a null in any key column get N. The flags are joined back on ``line_id`` rather
    than on the key, so hot keys do not skew the join.
    """
    latest_df = latest_per_key(df.filter(all_not_null(keys)), keys, [*order, line_id])
    flags_df = latest_df.select(line_id, F.lit("Y").alias(IS_LAST_MOVE))
    return (
        df.drop(IS_LAST_MOVE)
        .join(flags_df, line_id, "left")
        .fillna({IS_LAST_MOVE: "N"})
    )
