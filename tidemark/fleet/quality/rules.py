"""Fleet business rules, exposed as individual data quality checks and combined reports."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.fleet.quality.consumption import consumption_rule
from tidemark.fleet.tables import (
    ACTIVE,
    ELECTRIC,
    OPERATING_LEASE,
    PERIOD_END,
    VEHICLE_KEY,
    TableReader,
    read_table,
    source_tables,
    table_path,
)
from tidemark.functions.metadata import is_current
from tidemark.operators.checks import (
    ForbiddenReferenceRule,
    compare_counts,
    several_last_moves,
)
from tidemark.plans.gate import Check, run_checks

# Maximum plausible distance limits for an operating lease.
MAX_KM = 2_400_000
MAX_ELECTRIC_KM = 180_000

BLOCKING_CHECKS = ("check_one_last_move", "check_electric_fuel", "check_km_limit")
WARNING_CHECKS = ("check_electric_fuel", "check_count_comparison")

_MOVES = "silver_moves"
_CONTRACTS = "dim_fleet_contract"
_DIMENSIONS = (_CONTRACTS, "dim_vehicle")
_FACT_AND_VEHICLES = ("fact_vehicle_daily_snapshot", "dim_vehicle")


def is_lease_above(km_limit: int) -> Column:
    """Return a predicate for operating leases whose distance limit exceeds ``km_limit``."""
    return (F.col("contract_type") == OPERATING_LEASE) & (F.col("km_limit") > km_limit)


def electric_fuel_rule(
    facts: DataFrame, dim_vehicle: DataFrame
) -> ForbiddenReferenceRule:
    """Build the rule that current electric vehicles must have no fuel consumption."""
    fuel_facts = facts.filter(F.col("nm_fuel_l") > 0)
    electric_vehicles = dim_vehicle.filter(
        is_current() & (F.col("fuel_type") == ELECTRIC)
    )
    return ForbiddenReferenceRule(fuel_facts, electric_vehicles, VEHICLE_KEY)


def lease_limit_rule(
    contracts: DataFrame, dim_vehicle: DataFrame, electric: bool
) -> ForbiddenReferenceRule:
    """Build the distance limit rule for current leases of ``electric`` or non-electric vehicles."""
    is_electric = F.col("fuel_type") == ELECTRIC
    limit, matches_fuel_type = (
        (MAX_ELECTRIC_KM, is_electric) if electric else (MAX_KM, ~is_electric)
    )
    leases = contracts.filter(is_current() & is_lease_above(limit))
    vehicles = dim_vehicle.filter(is_current() & matches_fuel_type)
    return ForbiddenReferenceRule(
        leases.select(VEHICLE_KEY, "km_limit"), vehicles, VEHICLE_KEY
    )


def vehicle_count_rule(contracts: DataFrame, dim_vehicle: DataFrame) -> DataFrame:
    """Check that there are more current vehicles than current contracts."""
    counts = {
        "vehicles": (
            dim_vehicle.filter(is_current()),
            F.count_distinct("buk_vehicle_code"),
        ),
        "contracts": (
            contracts.filter(is_current()),
            F.count_distinct("buk_contract_code"),
        ),
    }
    return compare_counts(counts, violates=F.col("vehicles") <= F.col("contracts"))


def lease_coverage_rule(contracts: DataFrame, exec_date: date) -> DataFrame:
    """Check that every current contract due for renewal is an operating lease.

    A contract is due if it is active and either is open-ended or ends in the year of ``exec_date``.
    """
    end_date = F.col("contract_end_date")
    ends_this_year = end_date.between(
        date(exec_date.year, 1, 1), date(exec_date.year, 12, 31)
    )
    is_due = (F.col("contract_status") == ACTIVE) & (end_date.isNull() | ends_this_year)
    counts = contracts.filter(is_current() & is_due).agg(
        F.count("*").alias("num_plates_sub"),
        F.count_if(F.col("contract_type") == OPERATING_LEASE).alias("nm_contracts_aov"),
    )
    return counts.filter(F.col("num_plates_sub") > F.col("nm_contracts_aov"))


def vehicles_with_several_last_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return vehicles with more than one move flagged as the latest."""
    return several_last_moves(read_table(spark, data_dir, _MOVES), "vehicle_code")


def fuelled_electric_vehicles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily fact rows that report fuel consumption for a current electric vehicle."""
    rule = electric_fuel_rule(*map(source_tables(spark, data_dir), _FACT_AND_VEHICLES))
    return rule.violations().select(VEHICLE_KEY, "nm_fuel_l")


def excessive_lease_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return current leases of non-electric vehicles with a limit above ``MAX_KM``."""
    dimensions = map(source_tables(spark, data_dir), _DIMENSIONS)
    return lease_limit_rule(*dimensions, electric=False).violations()


def excessive_electric_lease_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return current leases of electric vehicles with a limit above ``MAX_ELECTRIC_KM``."""
    dimensions = map(source_tables(spark, data_dir), _DIMENSIONS)
    return lease_limit_rule(*dimensions, electric=True).violations()


def too_few_vehicles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return current vehicle and contract counts, or no rows if vehicles outnumber contracts."""
    return vehicle_count_rule(*map(source_tables(spark, data_dir), _DIMENSIONS))


def lease_shortfall(
    spark: SparkSession, data_dir: str, exec_date: date = PERIOD_END
) -> DataFrame:
    """Count contracts due for renewal and leases among them; return no rows if all are leases."""
    return lease_coverage_rule(read_table(spark, data_dir, _CONTRACTS), exec_date)


def fleet_checks(table_reader: TableReader, exec_date: date) -> list[Check]:
    """Build non-blocking checks for all seven rules on the tables from ``table_reader``."""

    def build_check(
        name: str, rule: Callable, tables: Sequence[str], **options: object
    ) -> Check:
        return Check(
            f"check_{name}", lambda: rule(*map(table_reader, tables), **options)
        )

    return [
        build_check("one_last_move", several_last_moves, [_MOVES], keys="vehicle_code"),
        build_check("electric_fuel", electric_fuel_rule, _FACT_AND_VEHICLES),
        build_check("km_limit", lease_limit_rule, _DIMENSIONS, electric=False),
        build_check("km_limit_electric", lease_limit_rule, _DIMENSIONS, electric=True),
        build_check("count_comparison", vehicle_count_rule, _DIMENSIONS),
        build_check(
            "lease_coverage", lease_coverage_rule, [_CONTRACTS], exec_date=exec_date
        ),
        build_check("consumption_outliers", consumption_rule, _FACT_AND_VEHICLES),
    ]


def advisory_report(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    exec_date: date = PERIOD_END,
) -> DataFrame:
    """Run all checks and save the results. Violations do not fail the job."""
    checks = fleet_checks(source_tables(spark, data_dir), exec_date)
    path = table_path(spark, warehouse, "advisory_report")
    report = run_checks(spark, checks, path, exec_date=exec_date)
    return report.select("check_name", "violations", "status")


def gate_report(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    exec_date: date = PERIOD_END,
) -> DataFrame:
    """Run all checks and save the results with their severities.

    Pass the report to ``enforce`` to stop the job on blocking failures.
    """
    checks = [
        replace(
            check,
            blocking=check.name in BLOCKING_CHECKS,
            severity="warn" if check.name in WARNING_CHECKS else "fail",
        )
        for check in fleet_checks(source_tables(spark, data_dir), exec_date)
    ]
    path = table_path(spark, warehouse, "gate_report")
    return run_checks(spark, checks, path, exec_date=exec_date).drop("message")
