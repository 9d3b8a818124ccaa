"""Metadata columns read and written by loads, and related predicates."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.times import OPEN_END, format_timestamp_millis

ROW_HASH = "meta_row_hash"
IS_LAST_MOVE = "meta_is_last_move"
VALID_FROM = "meta_valid_from"
VALID_TO = "meta_valid_to"
IS_CURRENT = "meta_is_current"
WRITTEN_AT = "meta_exec_date"
CREATED_AT = "meta_created_at"
UPDATED_AT = "meta_updated_at"


def is_current() -> Column:
    """Match each key's latest version, even if soft-deleted. The flag may be 0/1 or boolean."""
    return F.col(IS_CURRENT).cast("int") == 1


def is_live() -> Column:
    """Match each key's latest version, unless it is soft-deleted."""
    return is_current() & (F.col(VALID_TO) == OPEN_END)


def is_last_move() -> Column:
    """Match rows that the source system flagged as the latest for their key."""
    return F.col(IS_LAST_MOVE) == "Y"


def first_valid_day() -> Column:
    """Return the first valid date of a day-grain version."""
    return F.col(VALID_FROM).cast("date")


def last_valid_day() -> Column:
    """Return the last valid date of a day-grain version with inclusive bounds."""
    return F.col(VALID_TO).cast("date")


def require_no_column_conflicts(df: DataFrame, reserved_names: Iterable[str]) -> None:
    """Raise ``ValueError`` if metadata in ``reserved_names`` would overwrite source columns."""
    if conflicts := sorted(
        set(reserved_names) & {column.lower() for column in df.columns}
    ):
        raise ValueError(
            f"the load writes {', '.join(conflicts)}; exclude or rename the source's"
        )


def with_metadata(df: DataFrame, metadata: dict[str, Column]) -> DataFrame:
    """Add metadata columns to source rows."""
    require_no_column_conflicts(df, metadata)
    return df.withColumns(metadata)


def with_text_bounds(history: DataFrame) -> DataFrame:
    """Format validity bounds as strings, as the open-end timestamp is out of range for pandas."""
    bounds = [name for name in (VALID_FROM, VALID_TO) if name in history.columns]
    return history.withColumns(
        {name: format_timestamp_millis(F.col(name)) for name in bounds}
    )
