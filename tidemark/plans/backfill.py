"""Jobs for gold tables: backfill missing dates, restate published dates or run a full refresh."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidemark.functions.times import execution_date, time_literal, in_date_range
from tidemark.operators.changes import join_old_and_new
from tidemark.plans.run_log import RunLog, table_name
from tidemark.sources.readers import is_missing_table
from tidemark.sources.scratch import materialize, temporary_steps
from tidemark.sources.target import Target, Write

logger = logging.getLogger(__name__)

DAYS_PER_PASS = 366


@dataclass(frozen=True)
class DatedModel:
    """A date-partitioned mart in which each date can be computed independently.

    ``build`` returns the rows for an inclusive date range.
    """

    name: str
    schema: str
    date_column: str
    build: Callable[[date, date], DataFrame]


class Checkpoint:
    """Tracks the last date built for a given job and model."""

    def __init__(
        self, spark: SparkSession, location: str, job: str, model: str
    ) -> None:
        if not (location and location.strip()):
            raise ValueError("a checkpoint location is required")
        self._state = Target(spark, f"{location.rstrip('/')}/{job}/{model}")

    @property
    def last_date(self) -> date | None:
        """The last date built, or None if the model has never run."""
        return self._state.progress and date.fromisoformat(self._state.progress)

    def advance(self, day: date) -> None:
        """Advance the checkpoint to ``day``. An earlier date is a no-op."""
        if self.last_date is None or day > self.last_date:
            self._state.commit(day)

    def dates_until(self, exec_date: date) -> list[date]:
        """Return the pending dates through ``exec_date``, or only that date on the first run."""
        if self.last_date is None:
            return [exec_date]
        days_behind = (exec_date - self.last_date).days
        return [self.last_date + timedelta(days=n) for n in range(1, days_behind + 1)]


def backfill(
    spark: SparkSession,
    model: DatedModel,
    path: str,
    checkpoint: Checkpoint,
    *,
    exec_date: str | date | None = None,
    initialise: bool = False,
    days_per_pass: int = DAYS_PER_PASS,
    log: RunLog | None = None,
) -> Target:
    """Build every date after ``checkpoint`` through ``exec_date``, which defaults to yesterday.

    Each pass computes multiple dates in one job and overwrites their partitions before advancing
    the checkpoint, so a restart may repeat work but never duplicates rows. With ``initialise``,
    the run only has to create the table with its schema, so a missing source is tolerated.
    """
    target = Target(spark, path)
    target.create(StructType.fromDDL(model.schema), model.date_column)
    log = log or RunLog.beside(spark, target.path)
    pending_dates = checkpoint.dates_until(execution_date(exec_date))
    if not pending_dates:
        logger.info("%s is up to date", model.name)
    try:
        for offset in range(0, len(pending_dates), days_per_pass):
            dates = pending_dates[offset : offset + days_per_pass]
            with log.stage(model.name, dates), temporary_steps(spark):
                df = _build_date_range(model, dates[0], dates[-1])
                target.commit(rows=Write(df, model.date_column, replaces=dates))
                checkpoint.advance(dates[-1])
    except AnalysisException as error:
        if not (initialise and is_missing_table(error)):
            raise
        logger.warning("%s was created, but a source does not exist yet", model.name)
    return target


def restate(
    model: DatedModel,
    path: str,
    checkpoint: Checkpoint,
    candidate_dates: DataFrame,
    keys: Sequence[str],
) -> DataFrame:
    """Recompute the published dates in ``candidate_dates`` and overwrite those that changed.

    ``keys`` uniquely identify a row within its date. Returns the rows that differ, with ``old``
    and ``new`` structs. The checkpoint is not modified.
    """
    target = Target(candidate_dates.sparkSession, path)
    day = F.col(model.date_column)
    join_keys = [model.date_column, *keys]
    dates = _distinct_dates(
        candidate_dates.filter(day <= F.lit(checkpoint.last_date)), model
    )
    published = target.read(partitions=dates)
    rebuilt = _build_date_range(model, dates[0], dates[-1]) if dates else published
    pairs = materialize(
        join_old_and_new(published, rebuilt.filter(_is_in_dates(day, dates)), join_keys)
    )
    differences = pairs.filter(~F.col("old").eqNullSafe(F.col("new")))
    if changed_dates := _distinct_dates(differences, model):
        df = pairs.filter(
            _is_in_dates(day, changed_dates) & F.col("new").isNotNull()
        ).select("new.*")
        target.commit(rows=Write(df, model.date_column, replaces=changed_dates))
    return differences


def rebuild(
    spark: SparkSession,
    path: str,
    build: Callable[[], DataFrame],
    *,
    exec_date: date | None = None,
    log: RunLog | None = None,
) -> Target:
    """Overwrite the entire table at ``path``. On failure, log the error and keep the old table."""
    target = Target(spark, path)
    log = log or RunLog.beside(spark, target.path)
    with log.stage(table_name(path), [exec_date]), temporary_steps(spark):
        target.commit(rows=Write(build()))
    return target


def _build_date_range(model: DatedModel, first: date, last: date) -> DataFrame:
    return model.build(first, last).filter(
        in_date_range(model.date_column, first, last)
    )


def _is_in_dates(day: Column, dates: Sequence[date]) -> Column:
    return day.isin([time_literal(value, "date") for value in dates])


def _distinct_dates(df: DataFrame, model: DatedModel) -> list[date]:
    """Return the sorted distinct dates, collecting at most one row per day for any input size."""
    days = df.select(F.col(model.date_column).cast("date")).distinct()
    return sorted(row[0] for row in days.collect())
