"""History tables for the contract feed, whose incremental batches contain only changes."""

from __future__ import annotations

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tidemark.fleet.feeds import CONTRACT_VALUE_COLUMNS, CONTRACT_SPEC, history_view
from tidemark.fleet.tables import LOAD_TS, read_table, table_path
from tidemark.functions.metadata import ROW_HASH
from tidemark.operators.changes import find_column_changes
from tidemark.operators.scd2 import build_history
from tidemark.operators.spec import Versioning
from tidemark.plans.catch_up import catch_up
from tidemark.plans.loads import Type2

CONTRACT_HISTORY = Type2(replace(CONTRACT_SPEC, surrogate_key="suk_contract_key"))
DAILY_CONTRACT_HISTORY = Type2(
    replace(CONTRACT_SPEC, by_day=True), Versioning(bounds="half_open")
)

CONTRACT_SUMMARY_COLUMNS = (
    "contract_code",
    "vehicle_code",
    "contract_status",
    "km_limit",
    "monthly_rent",
)


def contract_history(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Load all pending batches into a day-grain SCD2 table with a surrogate key per version."""
    source = read_table(spark, data_dir, "bronze_contracts")
    target = catch_up(
        source, table_path(spark, warehouse, "contract_history"), CONTRACT_HISTORY
    )
    return history_view(
        target.read(),
        "suk_contract_key",
        "contract_code",
        *CONTRACT_VALUE_COLUMNS,
        ROW_HASH,
        LOAD_TS,
    )


def daily_contract_history(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    through: date | None = None,
) -> DataFrame:
    """Load each contract's end-of-day state into an SCD2 table with no gaps or overlaps.

    ``through`` is the last date to load and defaults to yesterday.
    """
    source = read_table(spark, data_dir, "bronze_contracts")
    path = table_path(spark, warehouse, "daily_contract_history")
    target = catch_up(source, path, DAILY_CONTRACT_HISTORY, through=through)
    return history_view(target.read(), *CONTRACT_SUMMARY_COLUMNS, ROW_HASH, LOAD_TS)


def contract_terms_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an SCD2 history of each contract's services and terms, detecting changes by value."""
    spec = replace(CONTRACT_SPEC, tracked=("services", "terms"))
    source = read_table(spark, data_dir, "bronze_contracts")
    history = build_history(source, spec, Versioning(grain="instant"))
    return history_view(history, "contract_code", "services", "terms", LOAD_TS)


def contract_field_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return column-level contract changes with their old and new values."""
    source = read_table(spark, data_dir, "bronze_contracts")
    return find_column_changes(source, CONTRACT_SPEC, CONTRACT_VALUE_COLUMNS)
