"""Monitoring reports over run logs, such as those written by this library's jobs."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.operators.batches import expand_backfill_dates
from tidemark.plans.run_log import CHECK_STAGE, SUCCESSFUL

ERROR_EXCERPT_LENGTH = 200

_DATE_PATTERN = r"(?!0000)\d{4}-\d{2}-\d{2}"
_TIME_OF_DAY_PATTERN = r"([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?"
_DATE_OR_TIMESTAMP_PATTERN = rf"\A *({_DATE_PATTERN})( {_TIME_OF_DAY_PATTERN})? *\z"


def outstanding_dates(log_df: DataFrame, exec_date: date) -> DataFrame:
    """Return each ``run_date`` after the last success through ``exec_date``, per job and stage.

    Entries whose ``exec_date`` is not a valid date or timestamp are ignored.
    """
    parsed_date = F.regexp_extract("exec_date", _DATE_OR_TIMESTAMP_PATTERN, 1).try_cast(
        "date"
    )
    last_success_df = (
        log_df.filter(F.col("stage") != CHECK_STAGE)
        .groupBy("job_name", "stage")
        .agg(
            F.max(F.when(F.col("status") == SUCCESSFUL, parsed_date)).alias("last_date")
        )
    )
    pending_dates_df = expand_backfill_dates(last_success_df, "last_date", exec_date)
    return pending_dates_df.select("job_name", "stage", "run_date", "last_date")


def model_metrics(log_df: DataFrame) -> DataFrame:
    """Aggregate successes, their runtimes, failures and the last error by day, stage and model."""
    succeeded = F.col("result.status").eqNullSafe("success")
    error_excerpt = F.nullif(
        F.substring("result.message", 1, ERROR_EXCERPT_LENGTH), F.lit("")
    )
    results_df = _explode_results(
        log_df.filter(F.col("stage") != CHECK_STAGE),
        F.col("stage"),
        F.col("result.node"),
        succeeded.alias("succeeded"),
        F.when(succeeded, F.col("result.execution_time")).alias("seconds"),
        F.when(~succeeded, error_excerpt).alias("error"),
    )
    error_order = F.when(
        F.col("error").isNotNull(), F.struct("logged_at", "log_id", "position")
    )
    return results_df.groupBy(
        F.col("logged_at").cast("date").alias("log_date"), "stage", "node"
    ).agg(
        F.count_if("succeeded").alias("successes"),
        F.count_if(~F.col("succeeded")).alias("failures"),
        F.sum("seconds").alias("total_seconds"),
        F.max("seconds").alias("max_seconds"),
        F.max_by("error", error_order).alias("last_error"),
    )


def check_failures(log_df: DataFrame) -> DataFrame:
    """Return execution, failure and error counts and the last blocked time per job and check."""
    status = F.col("result.status")
    is_blocking_failure = (status == "fail") & F.col("result.blocking").eqNullSafe(True)
    results_df = _explode_results(
        log_df.filter(F.col("stage") == CHECK_STAGE),
        F.col("job_name"),
        F.col("result.node").alias("check_name"),
        is_blocking_failure.alias("blocked"),
        (status.isin("fail", "warn") & ~is_blocking_failure).alias("tolerated"),
        (status == "error").alias("broke"),
    )
    return results_df.groupBy("job_name", "check_name").agg(
        F.count("*").alias("executions"),
        F.count_if("blocked").alias("blocking_failures"),
        F.count_if("tolerated").alias("non_blocking_failures"),
        F.count_if("broke").alias("errors"),
        F.max(F.when(F.col("blocked"), F.col("logged_at"))).alias("last_blocked_at"),
    )


def _explode_results(log_df: DataFrame, *columns: Column) -> DataFrame:
    """Explode ``results``, projecting ``columns`` before deduplicating to keep rows narrow."""
    exploded_df = log_df.select(
        "*", F.posexplode("results").alias("position", "result")
    )
    non_null_df = exploded_df.filter(F.col("result").isNotNull())
    return non_null_df.select("log_id", "position", "logged_at", *columns).distinct()
