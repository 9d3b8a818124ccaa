"""Odometer readings, which later batches may correct, resend or revert."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from tidemark.fleet.feeds import READING_SPEC, history_view, deduplicate_lines
from tidemark.fleet.tables import LINE_ID, LOAD_TS, read_table, table_path
from tidemark.functions.metadata import ROW_HASH
from tidemark.operators.rows import flag_latest
from tidemark.operators.scd2 import build_history
from tidemark.operators.spec import Projection, Versioning
from tidemark.plans.catch_up import catch_up
from tidemark.plans.loads import Type1

READING_KEY = "suk_reading_key"
READING_MONTH_PARTITION_EXPR = "trunc(reading_date, 'month')"
ODOMETER_READINGS = Type1(
    replace(READING_SPEC, surrogate_key=READING_KEY), READING_MONTH_PARTITION_EXPR
)

_VALUE_COLUMNS = ("odometer_km", "reading_source", ROW_HASH)


def odometer_readings(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Upsert all pending batches into an SCD1 table with the latest value of each reading."""
    source = read_table(spark, data_dir, "bronze_odometer")
    target = catch_up(
        source, table_path(spark, warehouse, "odometer_readings"), ODOMETER_READINGS
    )
    return target.read().select(
        READING_KEY, *READING_SPEC.key_columns, *_VALUE_COLUMNS, LOAD_TS
    )


def odometer_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a millisecond-grain SCD2 history of each reading, with generic asset column names."""
    renames = {
        "vehicle_code": "asset_code",
        "reading_date": "read_on",
        LOAD_TS: "batch_ts",
    }
    spec = replace(
        READING_SPEC, surrogate_key=READING_KEY, projection=Projection(rename=renames)
    )
    source = read_table(spark, data_dir, "bronze_odometer")
    history = build_history(source, spec, Versioning(grain="instant"))
    return history_view(
        history, READING_KEY, *spec.key_columns, *_VALUE_COLUMNS, "batch_ts"
    )


def flagged_odometer_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate odometer lines and flag the latest per vehicle, as the gold merge expects."""
    source = read_table(spark, data_dir, "bronze_odometer")
    lines = deduplicate_lines(
        source, "vehicle_code", "reading_date", "odometer_km", LOAD_TS
    )
    return flag_latest(lines, ["vehicle_code"], ["reading_date", LOAD_TS], LINE_ID)
