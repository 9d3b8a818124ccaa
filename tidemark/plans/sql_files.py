"""Models and checks defined in Spark SQL files. Each is named after its file.

Queries run against the session catalog and, when given a warehouse, its stored tables as well.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence
from datetime import date
from functools import partial
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from tidemark.plans.backfill import DatedModel
from tidemark.plans.gate import Check
from tidemark.plans.warehouse import Warehouse


def run_sql(
    tables: SparkSession | Warehouse, file: str, **parameters: object
) -> DataFrame:
    """Run the query in a local file, binding ``parameters`` to its ``:name`` markers."""
    return tables.sql(Path(file).read_text(encoding="utf-8"), args=parameters)


def sql_model(
    tables: SparkSession | Warehouse, file: str, schema: str, date_column: str
) -> DatedModel:
    """Create a :class:`DatedModel` from a query over the date range ``:first`` to ``:last``."""

    def build(first: date, last: date) -> DataFrame:
        return run_sql(tables, file, first=first, last=last)

    return DatedModel(Path(file).stem, schema, date_column, build)


def sql_checks(
    tables: SparkSession | Warehouse,
    files: Sequence[str],
    exec_date: date,
    blocking_checks: Collection[str] = (),
    warning_checks: Collection[str] = (),
) -> list[Check]:
    """Create checks from queries that select violating rows and may use ``:exec_date``."""
    check_names = [Path(file).stem for file in files]
    if unknown_names := {*blocking_checks, *warning_checks} - set(check_names):
        raise ValueError(
            f"there are no checks named {', '.join(sorted(unknown_names))}"
        )
    return [
        Check(
            name,
            partial(run_sql, tables, file, exec_date=exec_date),
            blocking=name in blocking_checks,
            severity="warn" if name in warning_checks else "fail",
        )
        for name, file in zip(check_names, files)
    ]
