"""Run data quality checks, report the results, and fail the job on blocking failures."""

from __future__ import annotations

import logging
import time
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tidemark.operators.checks import ForbiddenReferenceRule
from tidemark.operators.spec import validate_choice
from tidemark.plans.run_log import (
    CHECK_STAGE,
    FAILED,
    RUNNING,
    SUCCESSFUL,
    ExecutionResult,
    RunLog,
)
from tidemark.session import run_concurrently
from tidemark.sources.readers import create_literal_df
from tidemark.sources.target import Target, Write

logger = logging.getLogger(__name__)

REPORT_SCHEMA = """
    check_name string, violations bigint, status string, blocks boolean, run_status string,
    message string
"""


class BlockingCheckError(RuntimeError):
    """Raised when one or more blocking checks did not pass."""


@dataclass(frozen=True)
class Check:
    """A named data quality check.

    Attributes:
        violations: Callable that returns the violating rows. It is deferred until the check
            runs, so an error from a missing table or column affects only this check.
        blocking: Whether a failure or error should stop the job.
        severity: With ``warn``, violations are reported as warnings and the check never blocks.
    """

    name: str
    violations: Callable[[], DataFrame | ForbiddenReferenceRule]
    blocking: bool = False
    severity: str = "fail"

    def __post_init__(self) -> None:
        validate_choice("severity", self.severity, "fail", "warn")


@dataclass(frozen=True)
class _CheckResult:
    check: Check
    status: str
    seconds: float
    violations: int | None = None
    message: str | None = None

    @property
    def blocks(self) -> bool:
        return (
            self.check.blocking
            and self.check.severity == "fail"
            and self.status != "pass"
        )


def run_checks(
    spark: SparkSession,
    checks: Sequence[Check],
    report_path: str,
    *,
    exec_date: date | None = None,
    log: RunLog | None = None,
) -> DataFrame:
    """Run ``checks`` concurrently, then write and return a report with one row per check.

    A check's ``status`` is pass, warn, fail or error. Violations and check errors are recorded
    without raising; pass the report to :func:`enforce` to fail the job on blocking checks.
    """
    target = Target(spark, report_path)
    log = log or RunLog.beside(spark, target.path)
    log.record(CHECK_STAGE, RUNNING, [exec_date])
    results = run_concurrently(spark, [partial(_run_check, check) for check in checks])
    run_status = FAILED if any(result.blocks for result in results) else SUCCESSFUL

    rows = [
        (r.check.name, r.violations, r.status, r.blocks, run_status, r.message)
        for r in results
    ]
    target.commit(rows=Write(create_literal_df(spark, rows, REPORT_SCHEMA)))
    execution_results = [
        ExecutionResult(r.check.name, r.status, r.seconds, r.message, r.check.blocking)
        for r in results
    ]
    log.record(CHECK_STAGE, run_status, [exec_date], execution_results)
    return target.read()


def enforce(report_df: DataFrame) -> None:
    """Raise :class:`BlockingCheckError` listing the blocking failures in ``report_df``, if any."""
    if failed_checks := sorted(
        row.check_name for row in report_df.filter("blocks").collect()
    ):
        raise BlockingCheckError(f"blocking checks failed: {', '.join(failed_checks)}")


def _run_check(check: Check) -> _CheckResult:
    start_time = time.monotonic()
    try:
        violation_count = check.violations().count()
    except Exception as error:
        logger.warning("check %s could not run: %s", check.name, error)
        return _CheckResult(
            check, "error", time.monotonic() - start_time, message=str(error)
        )
    if violation_count:
        logger.warning("check %s found %d violations", check.name, violation_count)
    status = check.severity if violation_count else "pass"
    return _CheckResult(check, status, time.monotonic() - start_time, violation_count)
