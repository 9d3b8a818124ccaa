"""The append-only expense ledger."""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.fleet.feeds import KEYLESS_SPEC
from tidemark.fleet.tables import (
    ARRIVAL_TS,
    LINE_ID,
    LOAD_TS,
    RUN_TIME,
    read_table,
    table_path,
)
from tidemark.functions.metadata import with_text_bounds
from tidemark.functions.times import time_literal
from tidemark.operators.scd2 import build_open_versions
from tidemark.operators.spec import Projection, Versioning
from tidemark.plans.catch_up import catch_up, load_in_full
from tidemark.plans.loads import AppendOnly
from tidemark.sources.target import Target

EXPENSE_LEDGER = AppendOnly(
    replace(
        KEYLESS_SPEC,
        surrogate_key="suk_expense_key",
        projection=Projection(
            exclude=("description", ARRIVAL_TS), rename={"amount": "amount_eur"}
        ),
    )
)

# Exclusions are case-sensitive and ignore missing columns, so only description is dropped.
CENTS_PROJECTION = Projection(
    columns=(LINE_ID, "vehicle_code", "category", "description", "amount", LOAD_TS),
    exclude=("description", "CATEGORY", "no_such_column"),
    rename={
        "vehicle_code": "asset_code",
        "amount": "amount_cents",
        LOAD_TS: "batch_ts",
    },
    expressions={
        "vehicle_code": "upper(trim(vehicle_code))",
        "amount": "cast(amount * 100 as bigint)",
    },
)


def expense_ledger(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    initial_load_time: datetime = datetime(2024, 2, 1),
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Run an initial full load of batches before ``initial_load_time``, then append the rest."""
    source = read_table(spark, data_dir, "bronze_expenses")
    path = table_path(spark, warehouse, "expense_ledger")
    if Target(spark, path).progress is None:
        initial_batches = source.filter(
            F.col(LOAD_TS) < time_literal(initial_load_time)
        )
        load_in_full(
            initial_batches, path, EXPENSE_LEDGER, written_at=initial_load_time
        )
    return catch_up(source, path, EXPENSE_LEDGER, written_at=run_time).read()


def shaped_expenses(
    spark: SparkSession,
    data_dir: str,
    projection: Projection = CENTS_PROJECTION,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Preview the expense rows that a history load with ``projection`` would insert."""
    source = read_table(spark, data_dir, "bronze_expenses")
    spec = replace(KEYLESS_SPEC, projection=projection)
    return with_text_bounds(build_open_versions(source, spec, Versioning(), run_time))
