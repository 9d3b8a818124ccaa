"""Command-line interface with one subcommand per job, intended for use by a scheduler."""

from __future__ import annotations

import logging
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable, Sequence
from dataclasses import fields, replace
from functools import partial

from pyspark.sql import SparkSession

from tidemark.fleet.commands import add_fleet_commands
from tidemark.functions.metadata import ROW_HASH
from tidemark.functions.times import execution_date
from tidemark.operators.spec import Deletes, LoadSpec, Projection
from tidemark.plans import loads
from tidemark.plans.backfill import Checkpoint, backfill, rebuild
from tidemark.plans.catch_up import (
    adopt,
    catch_up,
    load_batch,
    load_in_full,
    merge_latest,
    merge_values,
)
from tidemark.plans.gate import BlockingCheckError, enforce, run_checks
from tidemark.plans.sql_files import run_sql, sql_checks, sql_model
from tidemark.plans.warehouse import Warehouse
from tidemark.session import build_session
from tidemark.sources.catalog import Descriptions, publish_table
from tidemark.sources.readers import read_source
from tidemark.sources.seeds import load_seed, read_lines
from tidemark.sources.target import MAIN_TABLE, Target, require_same_columns

logger = logging.getLogger("tidemark")

_SOURCE_HELP = "the folder of a stored table, a Parquet path or a catalog table"
_BUCKETS_HELP = "in how many parts to store the rows that can change"

LOAD_KINDS = {
    "type1": loads.Type1,
    "type2": loads.Type2,
    "snapshot-log": loads.SnapshotLog,
    "append": loads.AppendOnly,
    "content-history": loads.ContentHistory,
    "load-history": loads.LoadHistory,
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run a subcommand and return its exit status, which is 1 if a blocking check fails."""
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logger.setLevel(logging.INFO)
    try:
        arguments.run(build_session(), arguments)
    except BlockingCheckError as error:
        logger.error("%s", error)
        return 1
    return 0


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="tidemark", description="Warehouse loads and checks on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable[[SparkSession, Namespace], None]
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.add_argument(
            "--target", required=True, help="the folder of the stored table"
        )
        subparser.set_defaults(run=handler)
        return subparser

    _add_load_options(add_command("load", _load))

    latest_parser = add_command("merge-latest", _merge_latest)
    values_parser = add_command("merge", _merge)
    _add_source_options(latest_parser)
    values_parser.add_argument("--source", required=True, help=_SOURCE_HELP)
    for merge_parser in (latest_parser, values_parser):
        merge_parser.add_argument(
            "--keys", nargs="+", required=True, help="the natural key"
        )
        merge_parser.add_argument(
            "--buckets", type=int, default=loads.BUCKETS, help=_BUCKETS_HELP
        )

    seed_parser = add_command("seed", _seed)
    seed_parser.add_argument("--file", required=True, help="a CSV file with a header")
    seed_parser.add_argument(
        "--schema", required=True, help='its columns, as in "code string, n int"'
    )

    publish_parser = add_command("publish", _publish)
    publish_parser.add_argument(
        "--table", default=MAIN_TABLE, help="which table of the target"
    )
    publish_parser.add_argument("--name", required=True, help="its name in the catalog")
    publish_parser.add_argument("--description")
    publish_parser.add_argument(
        "--describe",
        nargs="+",
        type=_parse_key_value,
        default=[],
        metavar="COLUMN=TEXT",
    )

    _add_sql_options(
        add_command("rebuild", _rebuild),
        add_command("backfill", _backfill),
        add_command("check", _check),
    )
    add_command("status", _status)
    add_fleet_commands(
        subparsers.add_parser("fleet", help="Run a job of the fleet warehouse.")
    )
    return parser


def _add_source_options(parser: ArgumentParser) -> None:
    parser.add_argument("--source", required=True, help=_SOURCE_HELP)
    parser.add_argument("--line-id", help="the column that numbers delivered lines")
    parser.add_argument("--hash-column", default=ROW_HASH)


def _add_load_options(parser: ArgumentParser) -> None:
    parser.add_argument("kind", choices=LOAD_KINDS)
    _add_source_options(parser)
    parser.add_argument("--time-column", required=True, help="the batch time")
    parser.add_argument("--keys", nargs="+", default=(), help="the natural key")
    parser.add_argument(
        "--tracked", nargs="+", default=(), help="compare these, not a hash"
    )
    parser.add_argument("--surrogate-key", help="the name of a key column to compute")
    parser.add_argument(
        "--by-day", action="store_true", help="load whole calendar days"
    )
    parser.add_argument(
        "--no-stamp", action="store_true", help="leave out the write time"
    )
    parser.add_argument(
        "--partition-by", help="a column or SQL expression to store rows by"
    )
    parser.add_argument("--buckets", type=int, help=_BUCKETS_HELP)
    parser.add_argument(
        "--skip-earlier", action="store_true", help="let --batch pass pending ones"
    )
    parser.add_argument(
        "--adopt", metavar="TABLE", help="only take over this existing table"
    )
    parser.add_argument(
        "--strict", action="store_true", help="fail if a key repeats in a batch"
    )

    column_group = parser.add_argument_group("columns")
    column_group.add_argument("--columns", nargs="+", default=())
    column_group.add_argument("--exclude", nargs="+", default=())
    column_group.add_argument(
        "--rename", nargs="+", type=_parse_key_value, default=[], metavar="OLD=NEW"
    )
    column_group.add_argument(
        "--expressions",
        nargs="+",
        type=_parse_key_value,
        default=[],
        metavar="COLUMN=SQL",
    )

    history_group = parser.add_argument_group("histories")
    history_group.add_argument("--grain", choices=["day", "instant"])
    history_group.add_argument("--bounds", choices=["inclusive", "half_open"])
    history_group.add_argument(
        "--deletes", choices=["same_day", "day_before"], help="end absent keys"
    )
    history_group.add_argument(
        "--on-return", choices=["reopen", "ignore"], default="reopen"
    )
    history_group.add_argument(
        "--guard", choices=["none", "write_time"], default="none"
    )

    mode_group = parser.add_mutually_exclusive_group()
    mode_group.add_argument(
        "--through", help="the last batch to load; with --by-day, yesterday"
    )
    mode_group.add_argument(
        "--batch", help="merge this one batch instead of catching up"
    )
    mode_group.add_argument(
        "--full", action="store_true", help="a first load, refused if repeated"
    )


def _add_sql_options(
    rebuild_parser: ArgumentParser,
    backfill_parser: ArgumentParser,
    check_parser: ArgumentParser,
) -> None:
    for parser in (rebuild_parser, backfill_parser, check_parser):
        parser.add_argument(
            "--exec-date", type=execution_date, default="", help="else yesterday"
        )
        parser.add_argument(
            "--warehouse", help="a folder of stored tables that queries may name"
        )
    rebuild_parser.add_argument(
        "--sql", required=True, help="a query, which may use :exec_date"
    )

    backfill_parser.add_argument(
        "--sql", required=True, help="a query for the dates :first to :last"
    )
    backfill_parser.add_argument(
        "--schema", required=True, help='its columns, as in "day date, n bigint"'
    )
    backfill_parser.add_argument("--date-column", required=True)
    backfill_parser.add_argument("--checkpoints", required=True, metavar="FOLDER")
    backfill_parser.add_argument(
        "--job", required=True, help="each job keeps a checkpoint per query"
    )
    backfill_parser.add_argument(
        "--initialise", action="store_true", help="tolerate a missing source"
    )

    check_parser.add_argument(
        "--sql", nargs="+", required=True, help="queries that select violations"
    )
    check_parser.add_argument("--blocking", nargs="+", default=(), metavar="NAME")
    check_parser.add_argument("--warning", nargs="+", default=(), metavar="NAME")


def _parse_key_value(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise ArgumentTypeError(f"expected NAME=VALUE, got {text!r}")
    return name, value


def _build_load_from_args(arguments: Namespace) -> loads.LoadStrategy:
    spec = LoadSpec(
        time_column=arguments.time_column,
        keys=arguments.keys,
        line_id=arguments.line_id,
        hash_column=arguments.hash_column,
        tracked=arguments.tracked,
        by_day=arguments.by_day,
        surrogate_key=arguments.surrogate_key,
        stamp=not arguments.no_stamp,
        projection=Projection(
            columns=arguments.columns,
            exclude=arguments.exclude,
            rename=dict(arguments.rename),
            expressions=dict(arguments.expressions),
        ),
    )
    load = LOAD_KINDS[arguments.kind](spec)
    supported_options = {field.name for field in fields(load)}
    deletes = arguments.deletes and Deletes(
        dated=arguments.deletes, on_return=arguments.on_return, guard=arguments.guard
    )
    versioning_options = {
        "grain": arguments.grain,
        "bounds": arguments.bounds,
        "deletes": deletes,
    }
    if versioning_options := {
        name: value for name, value in versioning_options.items() if value
    }:
        if "versioning" not in supported_options:
            raise ValueError(f"a {arguments.kind} load keeps no versions to date")
        load = replace(load, versioning=replace(load.versioning, **versioning_options))
    if arguments.partition_by:
        if "partition_by" not in supported_options:
            raise ValueError(
                f"a {arguments.kind} load is always stored by its current flag"
            )
        load = replace(load, partition_by=arguments.partition_by)
    if arguments.buckets:
        if "buckets" not in supported_options:
            raise ValueError(
                f"a {arguments.kind} load has no keys to store its rows by"
            )
        load = replace(load, buckets=arguments.buckets)
    return load


def _load(spark: SparkSession, arguments: Namespace) -> None:
    """Bring a table up to date with the batches of its source."""
    load = _build_load_from_args(arguments)
    source_df = read_source(spark, arguments.source)
    if arguments.adopt:
        existing_df = read_source(spark, arguments.adopt)
        require_same_columns(existing_df.schema, load.shape(source_df).schema)
        adopt(existing_df, arguments.target, load, arguments.through)
    elif arguments.batch:
        skip_earlier = arguments.skip_earlier
        load_batch(
            source_df,
            arguments.target,
            load,
            arguments.batch,
            skip_earlier=skip_earlier,
        )
    else:
        job = load_in_full if arguments.full else catch_up
        job(
            source_df,
            arguments.target,
            load,
            through=arguments.through,
            strict=arguments.strict,
        )


def _merge_latest(spark: SparkSession, arguments: Namespace) -> None:
    """Upsert the rows that a source flags as each key's latest."""
    merge_latest(
        read_source(spark, arguments.source),
        arguments.target,
        arguments.keys,
        line_id=arguments.line_id,
        hash_column=arguments.hash_column,
    )


def _merge(spark: SparkSession, arguments: Namespace) -> None:
    """Upsert a table, updating the keys in which any value differs."""
    source_df = read_source(spark, arguments.source)
    merge_values(source_df, arguments.target, arguments.keys, buckets=arguments.buckets)


def _seed(spark: SparkSession, arguments: Namespace) -> None:
    """Replace a lookup table with the well-formed lines of a CSV file."""
    load_seed(read_lines(spark, arguments.file), arguments.target, arguments.schema)


def _publish(spark: SparkSession, arguments: Namespace) -> None:
    """Copy a stored table into the catalog, for readers who use SQL."""
    has_descriptions = arguments.description or arguments.describe
    descriptions = Descriptions(arguments.description, dict(arguments.describe))
    target = Target(spark, arguments.target)
    location = f"{target.path}/published"
    df = target.read(arguments.table)
    publish_table(
        df, arguments.name, location, descriptions if has_descriptions else None
    )


def _tables(spark: SparkSession, arguments: Namespace) -> SparkSession | Warehouse:
    return Warehouse(spark, arguments.warehouse) if arguments.warehouse else spark


def _rebuild(spark: SparkSession, arguments: Namespace) -> None:
    """Replace a table with the result of a SQL file."""
    sql_context = _tables(spark, arguments)
    query = partial(run_sql, sql_context, arguments.sql, exec_date=arguments.exec_date)
    rebuild(spark, arguments.target, query, exec_date=arguments.exec_date)


def _backfill(spark: SparkSession, arguments: Namespace) -> None:
    """Build the dates that a dated table lacks, from a SQL file."""
    sql_context = _tables(spark, arguments)
    model = sql_model(
        sql_context, arguments.sql, arguments.schema, arguments.date_column
    )
    backfill(
        spark,
        model,
        arguments.target,
        Checkpoint(spark, arguments.checkpoints, arguments.job, model.name),
        exec_date=arguments.exec_date,
        initialise=arguments.initialise,
    )


def _check(spark: SparkSession, arguments: Namespace) -> None:
    """Run SQL files as checks, store their report, and fail if a blocking one does."""
    sql_context = _tables(spark, arguments)
    exec_date = arguments.exec_date
    checks = sql_checks(
        sql_context, arguments.sql, exec_date, arguments.blocking, arguments.warning
    )
    enforce(run_checks(spark, checks, arguments.target, exec_date=exec_date))


def _status(spark: SparkSession, arguments: Namespace) -> None:
    """Print a table's progress, and the data folders that it no longer uses."""
    target = Target(spark, arguments.target)
    print(f"version {target.version}, loaded through {target.progress or 'nothing'}")
    for folder in target.unused_folders():
        print(f"unused {folder}")
