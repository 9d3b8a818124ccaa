"""Assign global row numbers without an unpartitioned window."""

from __future__ import annotations

import json
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

_RANGES_PER_PARTITION = 32
_MAX_RANGES = 200_000


def add_row_numbers(
    df: DataFrame, order_by: Sequence[str], ties: Sequence[str] = ()
) -> tuple[DataFrame, int]:
    """Return ``df`` with a consecutive, zero-based ``row_number``, along with the row count.

    Rows are ordered by ``order_by``, with ``ties`` as tiebreakers. Sampled keys split the sort
    order into a bounded number of ranges, which affect partitioning but not the resulting numbers.
    A pass over the ``order_by`` columns counts the rows per range, and full rows are shuffled once.
    The range boundaries are literals in the query plan, so a retried task gives the same numbers.
    """
    sort_key = F.struct(*order_by)
    row_count = df.count()
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    target_ranges = min(_RANGES_PER_PARTITION * n_partitions, _MAX_RANGES)
    keys_df = df.select(sort_key.alias("key"))
    sorted_keys = F.sort_array(F.collect_set("key"))
    sample_df = keys_df.sample(min(1.0, target_ranges / max(row_count, 1)), seed=0)
    boundaries, n_boundaries = sample_df.agg(
        F.to_json(sorted_keys), F.size(sorted_keys)
    ).first()
    boundaries = F.from_json(
        F.lit(boundaries), ArrayType(keys_df.schema["key"].dataType)
    )

    bucketed_df = df.withColumn(
        "_range", _bisect_right(sort_key, boundaries, n_boundaries)
    )
    range_counts = dict(bucketed_df.groupBy("_range").count().collect())
    offsets = list(
        accumulate(
            [range_counts.get(range_id, 0) for range_id in range(n_boundaries)],
            initial=0,
        )
    )
    range_offset = F.from_json(F.lit(json.dumps(offsets)), "array<long>")[
        F.col("_range")
    ]
    local_row_number = F.row_number().over(
        Window.partitionBy("_range").orderBy(*order_by, *ties)
    )
    return (
        bucketed_df.withColumn("row_number", range_offset + local_row_number - 1).drop(
            "_range"
        ),
        row_count,
    )


def _bisect_right(key: Column, boundaries: Column, n_boundaries: int) -> Column:
    """Count the sorted ``boundaries`` less than or equal to ``key`` using binary search."""
    steps = F.lit([1 << bit for bit in range(n_boundaries.bit_length(), -1, -1)])

    def advance(count: Column, step: Column) -> Column:
        return F.when(
            F.get(boundaries, count + step - 1) <= key, count + step
        ).otherwise(count)

    return F.aggregate(steps, F.lit(0), advance)
