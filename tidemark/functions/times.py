"""Date and time expressions whose TIMESTAMP_NTZ results do not depend on the session time zone.

Spark's ``date_trunc``, ``date_format`` and ``timestampdiff`` first convert to the session time
zone, which shifts timestamps that fall into a daylight-saving gap. The helpers here avoid them.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, TimestampType

TimeLike = str | date | datetime

OPEN_END = "9999-12-31 00:00:00"
TIMESTAMP_NTZ = "timestamp_ntz"


def time_literal(
    value: TimeLike | None, dtype: str | DataType = TIMESTAMP_NTZ
) -> Column:
    """Return a date or timestamp literal of the given type."""
    return F.lit(None if value is None else str(value)).cast(dtype)


def in_date_range(column: str, first: date, last: date) -> Column:
    """Check whether the date in ``column`` is between ``first`` and ``last``, inclusive."""
    return F.col(column).between(
        time_literal(first, "date"), time_literal(last, "date")
    )


def now() -> datetime:
    """Return the current time in UTC."""
    return datetime.now(timezone.utc)


def execution_date(value: str | date | None) -> date:
    """Parse a job's execution date, defaulting to yesterday (UTC) if it is None or blank."""
    if isinstance(value, datetime):
        return value.date()
    if isinstance(value, date):
        return value
    if value is None or not value.strip():
        return now().date() - timedelta(days=1)
    return date.fromisoformat(value.strip())


def timestamp_type(rows: DataFrame, column: str) -> str:
    """Return the type for timestamps derived from ``column``: zone-aware only if the column is."""
    is_tz_aware = isinstance(rows.schema[column].dataType, TimestampType)
    return "timestamp" if is_tz_aware else TIMESTAMP_NTZ


def day_before(time: Column) -> Column:
    """Subtract one day from ``time``, keeping the time of day."""
    return time - F.expr("INTERVAL 1 DAY")


def millisecond_before(time: Column) -> Column:
    """Subtract one millisecond from ``time``."""
    return time - F.expr("INTERVAL 1 MILLISECOND")


def ceil_to_date(time: Column) -> Column:
    """Return the date of the first midnight at or after ``time``."""
    return F.date_add((time - F.expr("INTERVAL 1 MICROSECOND")).cast("date"), 1)


def month_start(column: str) -> Column:
    """Truncate a date or timestamp column to the first day of the month."""
    return F.trunc(F.col(column).cast("date"), "month")


def seconds_between(start: Column, end: Column) -> Column:
    """Return the elapsed seconds as an exact decimal."""
    return (end - start).cast("decimal(18,6)")


def format_timestamp_seconds(time: Column) -> Column:
    """Format ``time`` as ``yyyy-MM-dd HH:mm:ss``."""
    return F.substring(time.cast("string"), 1, 19)


def format_timestamp_millis(time: Column) -> Column:
    """Format ``time`` as ``yyyy-MM-dd HH:mm:ss.SSS``."""
    fraction = F.rpad(F.substring(time.cast("string"), 21, 3), 3, "0")
    return F.concat(format_timestamp_seconds(time), F.lit("."), fraction)
