"""Fleet streaming jobs.

Each job reads the files added to its ``landing`` directory since its last run, updates its
table in ``warehouse``, stops, and returns the table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.fleet.feeds import CONTRACT_SPEC, READING_SPEC, history_view
from tidemark.fleet.quality.rules import electric_fuel_rule
from tidemark.fleet.silver.contracts import CONTRACT_SUMMARY_COLUMNS
from tidemark.fleet.silver.odometer import READING_MONTH_PARTITION_EXPR
from tidemark.fleet.silver.vehicles import (
    VEHICLE_HISTORY_WITH_RETURNS,
    VEHICLE_SUMMARY_COLUMNS,
)
from tidemark.fleet.tables import ARRIVAL_TS, LINE_ID, LOAD_TS, SCHEMAS, VEHICLE_KEY
from tidemark.functions.metadata import ROW_HASH
from tidemark.operators.skew import broadcast_if_small
from tidemark.operators.spec import Versioning
from tidemark.plans.loads import Type2
from tidemark.plans.run_log import FAILED, RUNNING
from tidemark.streaming.arrivals import read_landing_stream
from tidemark.streaming.histories import keep_history, keep_snapshot_history
from tidemark.streaming.tables import (
    append_once,
    keep_aggregates,
    keep_latest,
    keep_totals,
)


def stream_contract_history(
    spark: SparkSession, landing: str, warehouse: str
) -> DataFrame:
    """Update the contract SCD2 history, inserting late-arriving rows in chronological order."""
    changes = _read_landing_stream(spark, landing, "bronze_contracts")
    load = Type2(CONTRACT_SPEC, Versioning(grain="instant"))
    target = keep_history(
        changes, *_get_stream_paths(warehouse, "streamed_contract_history"), load
    )
    return history_view(target.read(), *CONTRACT_SUMMARY_COLUMNS, ROW_HASH, LOAD_TS)


def stream_vehicle_history(
    spark: SparkSession, landing: str, warehouse: str, control_totals: DataFrame
) -> DataFrame:
    """Update the vehicle SCD2 history, applying each snapshot once it reaches its control total."""
    target = keep_snapshot_history(
        _read_landing_stream(spark, landing, "bronze_vehicles"),
        control_totals,
        *_get_stream_paths(warehouse, "streamed_vehicle_history"),
        VEHICLE_HISTORY_WITH_RETURNS,
    )
    return history_view(target.read(), *VEHICLE_SUMMARY_COLUMNS, ROW_HASH, LOAD_TS)


def stream_odometer_readings(
    spark: SparkSession, landing: str, warehouse: str
) -> DataFrame:
    """Upsert the latest value of each odometer reading, by load timestamp and then line ID."""
    keys = READING_SPEC.key_columns
    order_columns = [LOAD_TS, LINE_ID]
    readings = _read_landing_stream(spark, landing, "bronze_odometer")
    return keep_latest(
        readings.select(*keys, "odometer_km", "reading_source", *order_columns),
        *_get_stream_paths(warehouse, "streamed_odometer_readings"),
        keys=keys,
        order=order_columns,
        partition_by=READING_MONTH_PARTITION_EXPR,
    ).read()


def stream_expense_ledger(
    spark: SparkSession, landing: str, warehouse: str
) -> DataFrame:
    """Append each expense line exactly once to a ledger partitioned by load date."""
    lines = _read_landing_stream(spark, landing, "bronze_expenses").drop(
        "description", ARRIVAL_TS
    )
    return append_once(
        lines.withColumn("load_date", F.col(LOAD_TS).cast("date")),
        *_get_stream_paths(warehouse, "streamed_expense_ledger"),
        line_id=LINE_ID,
        partition_by="load_date",
    ).read()


def stream_daily_spend(spark: SparkSession, landing: str, warehouse: str) -> DataFrame:
    """Update daily line counts, amounts and litres per vehicle, including late-arriving lines."""
    expenses = _read_landing_stream(spark, landing, "bronze_expenses")
    lines = expenses.dropna(subset="expense_ts").withColumns(
        {
            "expense_date": F.col("expense_ts").cast("date"),
            "line_count": F.lit(1).cast("bigint"),
            "total_amount": F.col("amount").cast("decimal(22,2)"),
            "total_litres": F.col("litres").cast("decimal(22,2)"),
        }
    )
    return keep_totals(
        lines,
        *_get_stream_paths(warehouse, "streamed_daily_spend"),
        line_id=LINE_ID,
        keys=["expense_date", "vehicle_code"],
        measures=dict.fromkeys(["line_count", "total_amount", "total_litres"], F.sum),
        partition_by="trunc(expense_date, 'month')",
    ).read()


def stream_fuel_alerts(
    spark: SparkSession, landing: str, warehouse: str, dim_vehicle: DataFrame
) -> DataFrame:
    """Maintain one aggregated alert per current electric vehicle that reports fuel consumption."""
    rule = electric_fuel_rule(
        _read_landing_stream(spark, landing, "fact_vehicle_daily_snapshot"), dim_vehicle
    )
    electric_vehicle_keys = broadcast_if_small(
        rule.members.select(VEHICLE_KEY).distinct()
    )
    violations = rule.suspects.join(electric_vehicle_keys, VEHICLE_KEY)
    alerts = violations.groupBy(VEHICLE_KEY).agg(
        F.count("*").alias("violations"),
        F.sum("nm_fuel_l").alias("total_fuel_l"),
        F.min("snapshot_date").alias("first_date"),
        F.max("snapshot_date").alias("last_date"),
    )
    paths = _get_stream_paths(warehouse, "streamed_fuel_alerts")
    return keep_aggregates(alerts, *paths, keys=[VEHICLE_KEY]).read()


def stream_stage_states(spark: SparkSession, landing: str, warehouse: str) -> DataFrame:
    """Track attempts and status per run and stage; unfinished stages have a null ``ended_at``.

    The table is partitioned by log date, so a micro-batch never reads or rewrites old runs.
    """
    is_start = F.col("status") == RUNNING
    entries = _read_landing_stream(spark, landing, "run_log").withColumns(
        {
            "log_date": F.col("logged_at").cast("date"),
            "attempts": is_start.cast("bigint"),
            "failures": (F.col("status") == FAILED).cast("bigint"),
            "started_at": F.when(is_start, F.col("logged_at")),
            "last_entry": F.struct("logged_at", "log_id", "status"),
        }
    )
    stage_keys = ["job_name", "run_id", "stage"]
    measures = {
        "attempts": F.sum,
        "failures": F.sum,
        "started_at": F.min,
        "last_entry": F.max,
    }
    daily_totals = keep_totals(
        entries,
        *_get_stream_paths(warehouse, "streamed_stage_states"),
        line_id="log_id",
        keys=["log_date", *stage_keys],
        measures=measures,
        partition_by="log_date",
    ).read()
    agg_exprs = [agg_func(name).alias(name) for name, agg_func in measures.items()]
    stages = daily_totals.groupBy(*stage_keys).agg(*agg_exprs)
    last_entry = F.col("last_entry")
    ended_at = F.when(last_entry.status != RUNNING, last_entry.logged_at)
    return stages.withColumns(
        {"ended_at": ended_at, "last_status": last_entry.status}
    ).drop("last_entry")


def _read_landing_stream(spark: SparkSession, landing: str, table: str) -> DataFrame:
    return read_landing_stream(spark, landing, SCHEMAS[table])


def _get_stream_paths(warehouse: str, name: str) -> tuple[str, str]:
    """Return the table path and checkpoint path for a stream."""
    return f"{warehouse}/{name}", f"{warehouse}/checkpoints/{name}"
