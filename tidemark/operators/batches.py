"""Order a feed's batches, find pending batches and flag late-arriving rows.

A *calendar* is a table with one row per batch, identified by the ``batch`` column. It grows with
the number of loads rather than data volume, so ordering it in an unpartitioned window is safe.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.times import TimeLike, time_literal
from tidemark.operators.skew import broadcast_if_small

BATCH = "batch"
# Optional calendar column that flags a partial snapshot, which does not list every active record.
IS_PARTIAL = "is_partial"

# The high-water mark of a target that exists but has no rows.
INITIAL_HIGH_WATER_MARK = "1900-01-01 00:00:00"


def build_batch_calendar(df: DataFrame, time_column: str) -> DataFrame:
    """Return the distinct non-null batch times of a feed."""
    return df.select(F.col(time_column).alias(BATCH)).dropna().distinct()


def with_adjacent_batches(calendar: DataFrame) -> DataFrame:
    """Add each batch's ``batch_no`` (1-based), ``previous_batch`` and ``next_batch``."""
    batch_window = Window.orderBy(BATCH)
    return calendar.withColumns(
        {
            "batch_no": F.row_number().over(batch_window).cast("bigint"),
            "previous_batch": F.lag(BATCH).over(batch_window),
            "next_batch": F.lead(BATCH).over(batch_window),
        }
    )


def fill_daily_batches(calendar: DataFrame, time_of_day: timedelta) -> DataFrame:
    """Add a batch at ``time_of_day`` for each missing day between the first and last batch."""
    gap_start = F.date_add(F.col(BATCH).cast("date"), 1)
    gap_end = F.date_sub(F.col("next_batch").cast("date"), 1)
    dtype = calendar.schema[BATCH].dataType
    missing_batches = F.transform(
        F.sequence(gap_start, gap_end), lambda day: day.cast(dtype) + F.lit(time_of_day)
    )
    batches = F.when(
        gap_start <= gap_end, F.array_prepend(missing_batches, F.col(BATCH))
    ).otherwise(F.array(BATCH))
    return with_adjacent_batches(calendar).select(F.explode(batches).alias(BATCH))


def collect_time_aggregate(df: DataFrame, aggregate: Column) -> TimeLike | None:
    """Collect a time aggregate to the driver. Unlike ``first()``, this preserves any time zone."""
    return df.select(aggregate).toArrow()[0][0].as_py()


def get_high_water_mark(df: DataFrame, time_column: str) -> TimeLike | None:
    """Return the maximum value of ``time_column``, or None if ``df`` is empty."""
    return collect_time_aggregate(df, F.max(time_column))


def find_pending_batches(
    source: DataFrame,
    time_column: str,
    target: DataFrame | None,
    target_time_column: str | None = None,
) -> DataFrame:
    """Find source batches after the target's high-water mark, or all if ``target`` is None.

    Returns the time column, ``batch_no`` (the 1-based load order) and ``row_count``.
    """
    batch_time = F.col(time_column)
    pending = source.filter(batch_time.isNotNull())
    if target is not None:
        # Use a literal so the filter is pushed down to the scan and skips already loaded batches.
        max_target_time = get_high_water_mark(target, target_time_column or time_column)
        high_water_mark = time_literal(
            max_target_time or INITIAL_HIGH_WATER_MARK,
            source.schema[time_column].dataType,
        )
        pending = source.filter(batch_time > high_water_mark)
    row_counts = pending.groupBy(batch_time.alias(BATCH)).agg(
        F.count("*").alias("row_count")
    )
    return with_adjacent_batches(row_counts).select(
        F.col(BATCH).alias(time_column), "batch_no", "row_count"
    )


def expand_backfill_dates(
    progress: DataFrame, last_date_column: str, end_date: date
) -> DataFrame:
    """Repeat each row for every ``run_date`` after its ``last_date_column``, through ``end_date``.

    A model that has never run (null in ``last_date_column``) gets ``end_date`` only.
    """
    end = F.lit(end_date)
    pending = progress.filter(
        F.col(last_date_column).isNull() | (F.col(last_date_column) < end)
    )
    start = F.coalesce(F.date_add(last_date_column, 1), end)
    return pending.withColumn("run_date", F.explode(F.sequence(start, end)))


def with_lateness(
    df: DataFrame, time_column: str, arrival_column: str, feeds: Sequence[str] = ()
) -> DataFrame:
    """Flag late-arriving rows that an incremental load by high-water mark would skip.

    ``overtaken_at`` is the earliest arrival time of any later batch, and ``is_late`` is true if the
    row arrived after that. ``feeds`` lists the columns that identify each feed.
    """
    batch_keys = [*feeds, time_column]
    later_batches_window = (
        Window.partitionBy(*feeds)
        .orderBy(F.desc(time_column))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    first_arrivals = df.groupBy(*batch_keys).agg(
        F.min(arrival_column).alias("first_arrival")
    )
    arrival_cutoffs = first_arrivals.select(
        *batch_keys,
        F.min("first_arrival").over(later_batches_window).alias("overtaken_at"),
    )
    is_late = F.coalesce(F.col(arrival_column) > F.col("overtaken_at"), F.lit(False))
    joined = df.join(broadcast_if_small(arrival_cutoffs), batch_keys, "left")
    return joined.select(*df.columns, "overtaken_at", is_late.alias("is_late"))
