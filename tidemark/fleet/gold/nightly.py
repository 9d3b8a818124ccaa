"""The nightly job that backfills the fleet's daily marts."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tidemark.fleet.gold.daily_fact import daily_fact_model
from tidemark.fleet.gold.spend import DAILY_EXPENSES, spend_model
from tidemark.fleet.tables import TableReader
from tidemark.plans.backfill import DatedModel
from tidemark.plans.warehouse import Warehouse

JOB = "fleet_nightly"
DAILY_FACT = "daily_vehicle_fact"
MODELS = (DAILY_EXPENSES, DAILY_FACT)


def run_nightly_marts(
    spark: SparkSession,
    read_feed: TableReader,
    warehouse: str,
    exec_date: str | date | None = None,
    start_after: date | None = None,
) -> None:
    """Backfill daily expenses, then the daily fact, through ``exec_date`` (default: yesterday).

    A mart with no checkpoint starts after ``start_after`` if given, otherwise at ``exec_date``.
    """
    tables = Warehouse(spark, warehouse, JOB)
    for checkpoint in map(tables.checkpoint, MODELS):
        if start_after and checkpoint.last_date is None:
            checkpoint.advance(start_after)
    tables.backfill(_build_models(read_feed, warehouse), exec_date)


def nightly_outcomes(
    spark: SparkSession, read_feed: TableReader, warehouse: str
) -> DataFrame:
    """Return the dates attempted per run and mart, with the mart's remaining lag."""
    return Warehouse(spark, warehouse, JOB).backfill_outcomes(
        _build_models(read_feed, warehouse)
    )


def _build_models(read_feed: TableReader, warehouse: str) -> list[DatedModel]:
    return [
        spend_model(DAILY_EXPENSES, lambda: read_feed("bronze_expenses")),
        daily_fact_model(DAILY_FACT, read_feed, warehouse),
    ]
