"""Lookup tables for departments and the manually maintained vehicle segments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.fleet.feeds import DEPARTMENT_SPEC, history_view
from tidemark.fleet.tables import LOAD_TS, read_table, table_path
from tidemark.operators.scd2 import build_history
from tidemark.operators.spec import Deletes, Versioning
from tidemark.plans.loads import Type2
from tidemark.sources.seeds import load_seed

DEPARTMENT_HISTORY = Type2(
    DEPARTMENT_SPEC, Versioning(grain="instant", deletes=Deletes())
)

SEGMENT_SCHEMA = """
    segment_code string, segment_name string, litres_per_100km decimal(6,2), valid_since date
"""


def department_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the department SCD2 history by comparing values, including deletes and reinserts."""
    source = read_table(spark, data_dir, "bronze_departments")
    history = build_history(source, DEPARTMENT_SPEC, DEPARTMENT_HISTORY.versioning)
    return history_view(history, "department_id", *DEPARTMENT_SPEC.tracked, LOAD_TS)


def segments(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Overwrite the segment lookup table from its seed CSV, skipping malformed lines."""
    lines = read_table(spark, data_dir, "segment_csv")
    return load_seed(
        lines, table_path(spark, warehouse, "segments"), SEGMENT_SCHEMA
    ).read()
