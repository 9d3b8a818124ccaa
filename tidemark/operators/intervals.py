"""Queries and checks for day-grain history tables with inclusive start and end dates.

Histories need not be clean: intervals may be duplicated, overlap, leave gaps or be inverted.
Rows are pre-aggregated by start date, so a window partition has at most one row per day regardless
of how many rows a key has.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tidemark.functions.metadata import (
    IS_CURRENT,
    VALID_FROM,
    VALID_TO,
    first_valid_day,
    is_current,
    last_valid_day,
)
from tidemark.functions.times import in_date_range
from tidemark.operators.rows import first_per_key, union_all
from tidemark.operators.skew import salted_join
from tidemark.sources.scratch import materialize

# Sets of days are encoded as bitmaps, one integer per block of days. This shrinks the facts before
# their only shuffle, and only the days that fail a check are expanded back into rows.
_BLOCK_DAYS = 62


def expand_as_of_dates(history: DataFrame, dates: Sequence[date]) -> DataFrame:
    """Return each row once per date in ``dates`` on which it is valid, adding ``as_of_date``."""
    exploded = history.withColumn("as_of_date", F.explode(F.lit(list(dates))))
    return exploded.filter(
        F.col("as_of_date").between(first_valid_day(), last_valid_day())
    )


def find_interval_defects(history: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return keys with overlaps, gaps, inverted intervals or a current row count other than one."""
    is_well_formed = first_valid_day() <= last_valid_day()
    start_stats = history.groupBy(*keys, first_valid_day().alias("start")).agg(
        F.count("*").alias("versions"),
        F.count_if(is_current()).alias("current_rows"),
        F.count_if(is_well_formed).alias("sound"),
        F.max(F.when(is_well_formed, last_valid_day())).alias("end"),
    )
    start_stats = start_stats.withColumn(
        "lead", F.datediff("start", F.max("end").over(_preceding_rows_window(keys)))
    )
    # When well-formed intervals share a start date, all but the first count as overlaps.
    overlap_count = F.when(F.col("lead") <= 0, F.col("sound")).otherwise(
        F.greatest(F.col("sound") - 1, F.lit(0))
    )
    counts = start_stats.groupBy(*keys).agg(
        F.sum("versions").alias("versions"),
        F.sum("current_rows").alias("current_rows"),
        F.sum(F.col("versions") - F.col("sound")).alias("inverted"),
        F.sum(overlap_count).alias("overlapping"),
        F.count_if((F.col("sound") > 0) & (F.col("lead") > 1)).alias("gaps"),
    )
    defect_count = F.col("inverted") + F.col("overlapping") + F.col("gaps")
    return counts.filter((F.col("current_rows") != 1) | (defect_count > 0))


def repair_intervals(
    history: DataFrame, member_key: str, version_key: str
) -> tuple[DataFrame, DataFrame]:
    """Repair the defects reported by :func:`find_interval_defects`.

    Returns the history with a ``repaired`` flag, and the discarded duplicates with the retained
    row's key in ``survivor_key``.

    Rows are deduplicated by member and start date, preferring the latest end date, then the
    greatest ``version_key``, then a current row. Each retained version ends the day before the next
    starts. The last is marked current and keeps its end date, unless that precedes its start. Rows
    with a null ``member_key`` are unchanged.
    """
    member_rows = history.filter(F.col(member_key).isNotNull()).withColumn(
        "_start", first_valid_day()
    )
    priority_order = [last_valid_day().desc(), F.desc(version_key), is_current().desc()]
    survivors = materialize(
        first_per_key(member_rows, [member_key, "_start"], priority_order)
    )
    survivor_keys = survivors.select(
        member_key, "_start", F.col(version_key).alias("survivor_key")
    )
    duplicates = salted_join(
        member_rows.exceptAll(survivors),
        survivor_keys,
        [member_key, "_start"],
        "left",
        member_rows,
    )

    next_start = F.lead("_start").over(Window.partitionBy(member_key).orderBy("_start"))
    new_end = F.coalesce(
        F.date_sub(next_start, 1), F.greatest("_start", last_valid_day())
    )
    end_changed = new_end != last_valid_day()
    dtypes = dict(history.dtypes)
    repaired_columns = {
        VALID_TO: F.when(end_changed, new_end.cast(dtypes[VALID_TO])).otherwise(
            F.col(VALID_TO)
        ),
        IS_CURRENT: next_start.isNull().cast(dtypes[IS_CURRENT]),
        "repaired": end_changed | (next_start.isNull() != is_current()),
    }
    null_member_rows = history.filter(F.col(member_key).isNull()).withColumn(
        "repaired", F.lit(False)
    )
    repaired = (
        survivors.withColumns(repaired_columns)
        .drop("_start")
        .unionByName(null_member_rows)
    )
    return repaired, duplicates.drop("_start")


def count_daily_members(
    history: DataFrame,
    member_key: str,
    group_columns: Sequence[str],
    conditions: Mapping[str, Column],
    start_date: date,
    end_date: date,
) -> DataFrame:
    """Count distinct members with a valid row matching each condition, per ``day`` and group.

    Each member's intervals are converted to +1/-1 deltas and accumulated with running sums, which
    avoids exploding to one row per member per day. Days on which all counts are 0 are omitted.
    """
    intervals = _clip_intervals(
        history.filter(F.col(member_key).isNotNull()), start_date, end_date
    )
    max_end_dates = intervals.groupBy(member_key, *group_columns, "start").agg(
        *[
            F.max(F.when(condition, F.col("end"))).alias(name)
            for name, condition in conditions.items()
        ]
    )
    delta_structs = []
    for name in conditions:
        previous_max_end = F.max(name).over(
            _preceding_rows_window([member_key, *group_columns])
        )
        effective_start = F.greatest("start", F.date_add(previous_max_end, 1))
        for day, delta in ((effective_start, 1), (F.date_add(name, 1), -1)):
            delta_columns = [
                F.lit(delta if other_name == name else 0).alias(other_name)
                for other_name in conditions
            ]
            delta_structs.append(
                F.struct(
                    F.when(effective_start <= F.col(name), day).alias("day"),
                    *delta_columns,
                )
            )
    daily_deltas = (
        max_end_dates.select(*group_columns, F.array(*delta_structs).alias("steps"))
        .select(*group_columns, F.inline("steps"))
        .filter(F.col("day").isNotNull())
        .groupBy(*group_columns, "day")
        .agg(*[F.sum(name).alias(name) for name in conditions])
    )
    group_window = Window.partitionBy(*group_columns).orderBy("day")
    running_counts = daily_deltas.withColumns(
        {name: F.sum(name).over(group_window) for name in conditions}
        | {"through": F.date_sub(F.lead("day").over(group_window), 1)}
    )
    nonzero_counts = running_counts.filter(F.array_max(F.array(*conditions)) > 0)
    return nonzero_counts.select(
        F.explode(F.sequence("day", "through")).alias("day"),
        *group_columns,
        *conditions,
    )


def find_fact_gaps(
    history: DataFrame,
    facts: DataFrame,
    member_key: str,
    version_key: str,
    date_column: str,
    start_date: date,
    end_date: date,
) -> DataFrame:
    """Return the date ranges in which a member is valid but none of its version keys has a fact."""
    fact_bitmaps = _fact_day_bitmaps(
        facts.filter(in_date_range(date_column, start_date, end_date)),
        version_key,
        date_column,
    )
    member_rows = history.filter(F.col(member_key).isNotNull())
    actual_bitmaps = salted_join(
        member_rows.select(member_key, version_key), fact_bitmaps, [version_key]
    ).drop(version_key)
    expected_bitmaps = (
        _clip_intervals(member_rows, start_date, end_date)
        .withColumn(
            "block", F.explode(F.sequence(_block_index("start"), _block_index("end")))
        )
        .select(member_key, "block", _interval_day_bitmap().alias("covered"))
    )
    missing_days = _subtract_day_bitmaps(
        union_all([expected_bitmaps, actual_bitmaps]), member_key, "covered", "used"
    )
    run_id = F.date_sub(
        "day", F.row_number().over(Window.partitionBy(member_key).orderBy("day"))
    )
    return (
        missing_days.withColumn("run", run_id)
        .groupBy(member_key, "run")
        .agg(
            F.min("day").alias("gap_from"),
            F.max("day").alias("gap_to"),
            F.count("*").alias("missing_days"),
        )
        .drop("run")
    )


def map_keys_to_members(
    history: DataFrame, member_key: str, version_key: str
) -> DataFrame:
    """Map each version key to its member, choosing the smallest if there are several."""
    return (
        history.select(version_key, member_key)
        .dropna()
        .groupBy(version_key)
        .agg(F.min(member_key).alias(member_key))
    )


def find_stale_keys(
    history: DataFrame,
    facts: DataFrame,
    member_key: str,
    version_key: str,
    date_column: str,
) -> DataFrame:
    """Return distinct fact keys and dates where the key is in ``history`` but not valid that day.

    ``new_key`` is the member's version that is valid on that date, or null if there is none. If
    several are valid, the latest start takes precedence, then the greatest key.
    """
    history = history.withColumns({"start": first_valid_day(), "end": last_valid_day()})
    bitmaps = salted_join(
        history, _fact_day_bitmaps(facts, version_key, date_column), [version_key]
    )
    bitmaps = bitmaps.withColumn("covered", _interval_day_bitmap())
    uncovered_days = _subtract_day_bitmaps(bitmaps, version_key, "used", "covered")
    stale_keys = materialize(
        uncovered_days.join(
            map_keys_to_members(history, member_key, version_key), version_key
        )
    )

    versions = history.select(
        member_key, F.struct(VALID_FROM, version_key).alias("version"), "start", "end"
    )
    lookup_dates = stale_keys.select(member_key, "day").distinct()
    is_valid_on_day = F.col("day").between(F.col("start"), F.col("end"))
    replacements = (
        salted_join(versions, lookup_dates, [member_key])
        .filter(is_valid_on_day)
        .groupBy(member_key, "day")
        .agg(F.max("version")[version_key].alias("new_key"))
    )
    with_replacements = salted_join(
        stale_keys, replacements, [member_key, "day"], "left"
    )
    return with_replacements.withColumnRenamed("day", date_column)


def _preceding_rows_window(keys: Sequence[str]) -> WindowSpec:
    return (
        Window.partitionBy(*keys)
        .orderBy("start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _clip_intervals(history: DataFrame, start_date: date, end_date: date) -> DataFrame:
    """Return the rows that overlap the date range, with ``start`` and ``end`` clipped to it."""
    bounds = {
        "start": F.greatest(first_valid_day(), F.lit(start_date)),
        "end": F.least(last_valid_day(), F.lit(end_date)),
    }
    return history.withColumns(bounds).filter(F.col("start") <= F.col("end"))


def _block_index(date_column: str) -> Column:
    return F.floor(F.unix_date(date_column) / _BLOCK_DAYS).cast("int")


def _position_in_block(date_column: str) -> Column:
    return F.unix_date(date_column) - F.col("block") * _BLOCK_DAYS


def _fact_day_bitmaps(facts: DataFrame, key: str, date_column: str) -> DataFrame:
    """Build the ``used`` bitmap of days that have a fact, per non-null key and block."""
    with_block = facts.dropna(subset=key).withColumn("block", _block_index(date_column))
    day_mask = _bit_mask(_position_in_block(date_column))
    return with_block.groupBy(key, "block").agg(F.bit_or(day_mask).alias("used"))


def _interval_day_bitmap() -> Column:
    """Build a bitmap of the days in a row's block from ``start`` to ``end``, inclusive."""
    low_bit = F.greatest(_position_in_block("start"), F.lit(0))
    high_bit = F.least(_position_in_block("end"), F.lit(_BLOCK_DAYS - 1))
    return F.when(low_bit <= high_bit, _bit_mask(high_bit + 1) - _bit_mask(low_bit))


def _subtract_day_bitmaps(
    bitmaps: DataFrame, key: str, include_column: str, exclude_column: str
) -> DataFrame:
    """Return, per key, each ``day`` set in any ``include_column`` but no ``exclude_column`` bitmap."""
    keep_mask = F.bitwise_not(F.coalesce(F.bit_or(exclude_column), F.lit(0)))
    day = F.date_from_unix_date(F.col("block") * _BLOCK_DAYS + F.col("position"))
    return (
        bitmaps.groupBy(key, "block")
        .agg(F.bit_or(include_column).bitwiseAND(keep_mask).alias("days"))
        .filter(F.col("days") != 0)
        .withColumn("position", F.explode(F.sequence(F.lit(0), F.lit(_BLOCK_DAYS - 1))))
        .filter(F.bit_get("days", "position") == 1)
        .select(key, day.alias("day"))
    )


def _bit_mask(position: Column) -> Column:
    return F.call_function("shiftleft", F.lit(1).cast("bigint"), position)
