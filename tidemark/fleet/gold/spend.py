"""Spend marts aggregated from the expense ledger."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.fleet.feeds import deduplicate_lines
from tidemark.fleet.tables import ARRIVAL_TS, read_table
from tidemark.functions.times import (
    TimeLike,
    execution_date,
    time_literal,
    in_date_range,
)
from tidemark.plans.backfill import Checkpoint, DatedModel, backfill, rebuild, restate
from tidemark.sources.scratch import scratch_folder

JOB = "fleet_spend"
BY_VEHICLE = "spend_by_vehicle"
BY_CATEGORY = "spend_by_category"
DAILY_EXPENSES = "daily_expenses"

_GROUP_BY_COLUMNS = {
    BY_VEHICLE: ("vehicle_code", "category"),
    BY_CATEGORY: ("category",),
    DAILY_EXPENSES: ("vehicle_code", "category"),
}


def spend_model(name: str, read_expenses: Callable[[], DataFrame]) -> DatedModel:
    """Return the model for a spend mart, with line count and total amount per day and group."""
    group_columns = _GROUP_BY_COLUMNS[name]

    def build(start_date: date, end_date: date) -> DataFrame:
        lines = _lines_between(read_expenses(), start_date, end_date, *group_columns)
        return lines.groupBy("expense_date", *group_columns).agg(
            F.count("*").alias("line_count"), F.sum("amount").alias("total_amount")
        )

    group_ddl = ", ".join(f"{column} string" for column in group_columns)
    schema = (
        f"expense_date date, {group_ddl}, line_count bigint, total_amount decimal(22,2)"
    )
    return DatedModel(name, schema, "expense_date", build)


def catch_up_spend(
    spark: SparkSession,
    model: DatedModel,
    warehouse: str,
    exec_date: str | date | None = None,
    initialise: bool = False,
) -> DataFrame:
    """Backfill the missing dates of a spend mart and return the mart."""
    path = f"{warehouse}/{model.name}"
    checkpoint = spend_checkpoint(spark, warehouse, model)
    target = backfill(
        spark, model, path, checkpoint, exec_date=exec_date, initialise=initialise
    )
    return target.read()


def spend_checkpoint(
    spark: SparkSession, warehouse: str, model: DatedModel
) -> Checkpoint:
    """Return the checkpoint for a spend mart."""
    return Checkpoint(spark, f"{warehouse}/checkpoints", JOB, model.name)


def first_day_of_spend(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    exec_date: date = date(2024, 2, 20),
) -> DataFrame:
    """Initialise the spend mart before its source exists, run it, then initialise it again.

    Without a checkpoint only ``exec_date`` is built. The second initialisation is a no-op.
    """
    warehouse = warehouse or scratch_folder(spark, "warehouse")
    empty_dir = scratch_folder(spark, "sources")
    bootstrap_model = spend_model(
        BY_VEHICLE, lambda: read_table(spark, empty_dir, "bronze_expenses")
    )
    model = spend_model(
        BY_VEHICLE, lambda: read_table(spark, data_dir, "bronze_expenses")
    )
    catch_up_spend(spark, bootstrap_model, warehouse, exec_date, initialise=True)
    catch_up_spend(spark, model, warehouse, exec_date)
    return catch_up_spend(spark, model, warehouse, exec_date, initialise=True)


def restate_spend(
    expenses: DataFrame, name: str, warehouse: str, since: TimeLike
) -> DataFrame:
    """Recompute published dates that received lines at or after ``since`` and return the diff."""
    model = spend_model(name, lambda: expenses)
    late_lines = expenses.filter(F.col(ARRIVAL_TS) >= time_literal(since))
    checkpoint = spend_checkpoint(expenses.sparkSession, warehouse, model)
    changes = restate(
        model,
        f"{warehouse}/{name}",
        checkpoint,
        _with_expense_date(late_lines),
        _GROUP_BY_COLUMNS[name],
    )
    measures = {"lines": "line_count", "amount": "total_amount"}
    diff_columns = [
        F.coalesce(F.col(side)[measure], F.lit(0)).alias(f"{side}_{label}")
        for label, measure in measures.items()
        for side in ("old", "new")
    ]
    return changes.select("expense_date", *_GROUP_BY_COLUMNS[name], *diff_columns)


def build_spend_to_date(expenses: DataFrame, exec_date: date) -> DataFrame:
    """Return each vehicle's daily, month-to-date and year-to-date spend as of ``exec_date``."""
    year_start = exec_date.replace(month=1, day=1)

    def sum_amount_since(start: date) -> Column:
        return F.coalesce(
            F.sum(F.when(F.col("expense_date") >= start, F.col("amount"))), F.lit(0)
        )

    return (
        _lines_between(expenses, year_start, exec_date, "vehicle_code")
        .groupBy("vehicle_code")
        .agg(
            F.lit(exec_date).alias("exec_date"),
            F.count("*").alias("line_count"),
            sum_amount_since(exec_date).alias("day_amount"),
            sum_amount_since(exec_date.replace(day=1)).alias("month_amount"),
            sum_amount_since(year_start).alias("year_amount"),
        )
    )


def rebuild_spend_to_date(
    spark: SparkSession,
    data_dir: str,
    warehouse: str,
    exec_date: str | date | None = None,
) -> DataFrame:
    """Fully refresh the spend-to-date table as of ``exec_date``, which defaults to yesterday."""
    as_of_date = execution_date(exec_date)

    def build() -> DataFrame:
        return build_spend_to_date(
            read_table(spark, data_dir, "bronze_expenses"), as_of_date
        )

    return rebuild(
        spark, f"{warehouse}/spend_to_date", build, exec_date=as_of_date
    ).read()


def spend_to_date(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    exec_dates: Sequence[date] = (date(2024, 1, 31), date(2024, 2, 28)),
) -> DataFrame:
    """Overwrite the spend-to-date table for each of ``exec_dates`` and return the last result."""
    warehouse = warehouse or scratch_folder(spark, "warehouse")
    results = [
        rebuild_spend_to_date(spark, data_dir, warehouse, day) for day in exec_dates
    ]
    return results[-1]


def _with_expense_date(expenses: DataFrame) -> DataFrame:
    return expenses.withColumn("expense_date", F.col("expense_ts").cast("date"))


def _lines_between(
    expenses: DataFrame, start_date: date, end_date: date, *group_columns: str
) -> DataFrame:
    in_period = _with_expense_date(expenses).filter(
        in_date_range("expense_date", start_date, end_date)
    )
    return deduplicate_lines(in_period, "expense_date", *group_columns, "amount")
