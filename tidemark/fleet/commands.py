"""The ``tidemark fleet`` commands."""

from __future__ import annotations

import inspect
from argparse import ArgumentParser, Namespace
from collections.abc import Callable
from datetime import date

from pyspark.sql import SparkSession

from tidemark.fleet import streams
from tidemark.fleet.definitions import discover_models
from tidemark.fleet.gold.contract_readings import refresh_contract_readings
from tidemark.fleet.gold.daily_fact import catch_up_daily_fact
from tidemark.fleet.gold.nightly import run_nightly_marts
from tidemark.fleet.gold.spend import rebuild_spend_to_date
from tidemark.fleet.gold.star_schema import run_star_schema
from tidemark.fleet.gold.warehouse import LAYERS, run_warehouse
from tidemark.fleet.quality.rules import advisory_report, gate_report
from tidemark.fleet.tables import source_tables
from tidemark.functions.times import execution_date, now
from tidemark.plans.gate import enforce
from tidemark.sources.readers import read_source

STREAMS = {
    "contract-history": streams.stream_contract_history,
    "odometer-readings": streams.stream_odometer_readings,
    "expense-ledger": streams.stream_expense_ledger,
    "daily-spend": streams.stream_daily_spend,
    "stage-states": streams.stream_stage_states,
}
STREAMS_WITH_LOOKUP = {
    "vehicle-history": streams.stream_vehicle_history,
    "fuel-alerts": streams.stream_fuel_alerts,
}


def add_fleet_commands(parser: ArgumentParser) -> None:
    """Add the fleet's jobs to ``parser`` as subcommands."""
    subparsers = parser.add_subparsers(required=True, metavar="job")

    def add_command(
        name: str, handler: Callable, *folder_options: str
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        for option in folder_options:
            subparser.add_argument(f"--{option}", required=True, metavar="FOLDER")
        subparser.set_defaults(run=handler)
        return subparser

    run_parser = add_command("run", _run, "data", "warehouse")
    run_parser.add_argument("--layers", nargs="+", choices=LAYERS, default=LAYERS)

    fact_parser = add_command(
        "daily-fact", _daily_fact, "data", "warehouse", "checkpoints"
    )
    fact_parser.add_argument(
        "--initialise", action="store_true", help="tolerate a missing source"
    )
    fact_parser.add_argument(
        "--check", action="store_true", help="run advisory checks afterwards"
    )

    spend_parser = add_command("spend", _spend, "data", "warehouse")

    check_parser = add_command("check", _check, "data", "warehouse")
    check_parser.add_argument(
        "--gate", action="store_true", help="fail if a blocking check does"
    )

    star_parser = add_command("star", _star, "data", "warehouse")
    star_parser.add_argument(
        "--check", action="store_true", help="run the business rules afterwards"
    )

    nightly_parser = add_command("nightly", _nightly, "data", "warehouse")
    nightly_parser.add_argument(
        "--start-after", type=date.fromisoformat, help="where new marts begin"
    )

    add_command("contract-readings", _contract_readings, "data", "warehouse")

    stream_parser = add_command("stream", _stream, "landing", "warehouse")
    stream_parser.add_argument("name", choices=[*STREAMS, *STREAMS_WITH_LOOKUP])
    stream_parser.add_argument(
        "--lookup", help="the control totals, or the vehicle dimension"
    )

    model_parser = add_command("model", _model, "data")
    model_parser.add_argument(
        "name", choices=sorted(discover_models()), metavar="name", help="%(choices)s"
    )
    model_parser.add_argument(
        "--warehouse", metavar="FOLDER", help="where a model keeps its tables"
    )
    model_parser.add_argument(
        "--output", metavar="FOLDER", help="write the result here as Parquet"
    )
    model_parser.add_argument(
        "--replay", action="store_true", help="load the newest batch a second time"
    )

    for job_parser in (
        fact_parser,
        spend_parser,
        check_parser,
        star_parser,
        nightly_parser,
        model_parser,
    ):
        job_parser.add_argument(
            "--exec-date", type=execution_date, default="", help="else yesterday"
        )


def _run(spark: SparkSession, arguments: Namespace) -> None:
    """Incrementally load the silver history tables, then rebuild and check the contract mart."""
    run_warehouse(spark, arguments.data, arguments.warehouse, arguments.layers)


def _daily_fact(spark: SparkSession, arguments: Namespace) -> None:
    """Backfill missing dates in the daily vehicle fact table."""
    catch_up_daily_fact(
        spark,
        arguments.data,
        arguments.warehouse,
        arguments.checkpoints,
        exec_date=arguments.exec_date,
        initialise=arguments.initialise,
        check=arguments.check,
    )


def _star(spark: SparkSession, arguments: Namespace) -> None:
    """Incrementally load the silver tables and refresh the star schema."""
    exec_date = arguments.exec_date
    run_star_schema(
        spark, arguments.data, arguments.warehouse, exec_date, arguments.check
    )


def _nightly(spark: SparkSession, arguments: Namespace) -> None:
    """Backfill missing dates in the daily expenses and daily fact tables."""
    feeds = source_tables(spark, arguments.data)
    exec_date = arguments.exec_date
    run_nightly_marts(
        spark, feeds, arguments.warehouse, exec_date, arguments.start_after
    )


def _contract_readings(spark: SparkSession, arguments: Namespace) -> None:
    """Refresh the table of current contracts and their latest odometer readings."""
    feeds = map(
        source_tables(spark, arguments.data), ("bronze_contracts", "bronze_odometer")
    )
    refresh_contract_readings(*feeds, arguments.warehouse)


def _spend(spark: SparkSession, arguments: Namespace) -> None:
    """Rebuild the table of daily, month-to-date and year-to-date spend."""
    rebuild_spend_to_date(
        spark, arguments.data, arguments.warehouse, arguments.exec_date
    )


def _check(spark: SparkSession, arguments: Namespace) -> None:
    """Run the business rule checks and save the report."""
    run_report = gate_report if arguments.gate else advisory_report
    report = run_report(spark, arguments.data, arguments.warehouse, arguments.exec_date)
    report.show(truncate=False)
    if arguments.gate:
        enforce(report)


def _stream(spark: SparkSession, arguments: Namespace) -> None:
    """Process the files that have landed since a stream's last run."""
    if arguments.name in STREAMS:
        STREAMS[arguments.name](spark, arguments.landing, arguments.warehouse)
    elif arguments.lookup:
        lookup = read_source(spark, arguments.lookup)
        STREAMS_WITH_LOOKUP[arguments.name](
            spark, arguments.landing, arguments.warehouse, lookup
        )
    else:
        raise ValueError(f"the {arguments.name} stream requires --lookup")


def _model(spark: SparkSession, arguments: Namespace) -> None:
    """Run a single model or report up to the execution date, and show or write its result."""
    model = discover_models()[arguments.name]
    available_kwargs = {
        "warehouse": arguments.warehouse,
        "replay": arguments.replay,
        "exec_dates": [arguments.exec_date],
        **dict.fromkeys(["exec_date", "last", "through"], arguments.exec_date),
        **dict.fromkeys(["run_time", "opened_at"], now()),
    }
    parameters = inspect.signature(model).parameters
    kwargs = {
        name: value for name, value in available_kwargs.items() if name in parameters
    }
    result = model(spark, arguments.data, **kwargs)
    if arguments.output:
        result.write.parquet(arguments.output)
    else:
        result.show(truncate=False)
