"""Reports on the fleet's run log."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tidemark.fleet.tables import read_table
from tidemark.plans import run_reports


def dates_still_to_run(
    spark: SparkSession, data_dir: str, exec_date: date = date(2024, 2, 28)
) -> DataFrame:
    """Return the pending dates through ``exec_date`` for each job and stage."""
    return run_reports.outstanding_dates(
        read_table(spark, data_dir, "run_log"), exec_date
    )


def daily_model_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return success and failure counts, elapsed time and the latest error per day and model."""
    return run_reports.model_metrics(read_table(spark, data_dir, "run_log"))


def check_failure_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count runs, blocking failures, non-blocking failures and errors per job and check."""
    return run_reports.check_failures(read_table(spark, data_dir, "run_log"))
