"""Materialised models that join each current contract to its vehicle's latest odometer reading."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tidemark.fleet.silver.contracts import CONTRACT_HISTORY
from tidemark.fleet.silver.odometer import ODOMETER_READINGS
from tidemark.functions.times import TimeLike
from tidemark.plans.warehouse import Warehouse
from tidemark.session import run_concurrently

LATEST_CONTRACT_READINGS_SQL = """
    SELECT contract_code, vehicle_code, contract_status, km_limit, reading_date, odometer_km
    FROM contract_history
    LEFT JOIN (
        SELECT vehicle_code, max(reading_date) AS reading_date,
            max_by(odometer_km, reading_date) AS odometer_km
        FROM odometer_readings
        WHERE odometer_km IS NOT NULL
        GROUP BY vehicle_code
    ) USING (vehicle_code)
    WHERE meta_is_current = 1
"""
DUPLICATE_CONTRACTS_SQL = """
    SELECT contract_code FROM contract_readings GROUP BY contract_code HAVING count(*) > 1
"""


def refresh_contract_readings(
    contracts: DataFrame,
    odometer: DataFrame,
    warehouse: str,
    run_time: TimeLike | None = None,
) -> DataFrame:
    """Incrementally load both feeds, join their tables, merge into gold and check the result."""
    tables = Warehouse(contracts.sparkSession, warehouse, "contract_readings")
    audit_kwargs = {"written_at": run_time}
    load_tasks = [
        lambda: tables.load(
            "contract_history", contracts, CONTRACT_HISTORY, **audit_kwargs
        ),
        lambda: tables.load(
            "odometer_readings", odometer, ODOMETER_READINGS, **audit_kwargs
        ),
    ]
    run_concurrently(tables.spark, load_tasks)
    tables.model("latest_contract_readings", LATEST_CONTRACT_READINGS_SQL)
    gold_df = tables.merge(
        "contract_readings", "latest_contract_readings", "contract_code", **audit_kwargs
    )
    tables.check(
        "contract_readings_checks", one_row_per_contract=DUPLICATE_CONTRACTS_SQL
    )
    return gold_df
