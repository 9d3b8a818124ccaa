"""Bronze-to-gold pipeline: load the silver histories, then build and check the contract mart."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.fleet.feeds import VEHICLE_SPEC
from tidemark.fleet.quality.rules import MAX_ELECTRIC_KM, MAX_KM, is_lease_above
from tidemark.fleet.silver.contracts import CONTRACT_HISTORY
from tidemark.fleet.tables import ACTIVE, ELECTRIC, read_table
from tidemark.functions.metadata import is_current
from tidemark.functions.times import now
from tidemark.operators.spec import validate_choice
from tidemark.plans.backfill import rebuild
from tidemark.plans.catch_up import catch_up
from tidemark.plans.gate import Check, run_checks
from tidemark.plans.loads import LoadStrategy, Type2, current_partitions
from tidemark.plans.run_log import RunLog
from tidemark.session import run_concurrently
from tidemark.sources.scratch import scratch_folder
from tidemark.sources.target import Target

SILVER, GOLD = LAYERS = ("silver", "gold")
MART = "contract_mart"


class SilverTable(NamedTuple):
    """The bronze source feed and load strategy of a silver table."""

    feed: str
    load: LoadStrategy


class LoadedFiles(NamedTuple):
    """The fully loaded files of a feed and the time they were listed."""

    paths: set[str]
    listed_at: datetime

    def left_to_load(self, feed: DataFrame) -> DataFrame:
        """Return rows that may be pending: all if any file is new, else those in modified files."""
        if not self.paths.issuperset(feed.inputFiles()):
            return feed
        # Some file systems truncate modification times to whole seconds.
        # Spark prunes the older files without opening them.
        cutoff = self.listed_at.replace(microsecond=0)
        return feed.filter(F.col("_metadata.file_modification_time") >= cutoff)


_SILVER_TABLES = {
    "vehicle_versions": SilverTable("bronze_vehicles", Type2(VEHICLE_SPEC)),
    "contract_history": SilverTable("bronze_contracts", CONTRACT_HISTORY),
}


def catch_up_silver(
    spark: SparkSession,
    data_dir: str,
    warehouse: str,
    tables: Mapping[str, SilverTable],
    log: RunLog,
) -> dict[str, LoadedFiles]:
    """Load pending batches into silver tables concurrently and return each table's loaded files."""

    def load_table(name: str, table: SilverTable) -> LoadedFiles:
        listed_at = now()
        source = read_table(spark, data_dir, table.feed)
        catch_up(source, f"{warehouse}/{name}", table.load, log=log)
        # A daily load stops at yesterday, so any of its files may still have pending rows.
        return LoadedFiles(
            set() if table.load.spec.by_day else set(source.inputFiles()), listed_at
        )

    with log.stage(SILVER):
        loaded = run_concurrently(
            spark, [partial(load_table, name, table) for name, table in tables.items()]
        )
    return dict(zip(tables, loaded))


def build_contract_mart(contracts: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Aggregate current contracts, vehicles, rent and km limit violations by segment and fuel type.

    Contracts are pre-aggregated per vehicle, so the join is one-to-one even for a placeholder code.
    """
    per_vehicle = (
        contracts.filter(is_current())
        .groupBy("vehicle_code")
        .agg(
            F.count("*").alias("contracts"),
            F.sum(
                F.when(F.col("contract_status") == ACTIVE, F.col("monthly_rent"))
            ).alias("rent"),
            F.count_if(is_lease_above(MAX_ELECTRIC_KM)).alias("if_electric"),
            F.count_if(is_lease_above(MAX_KM)).alias("if_other"),
        )
    )
    vehicle_attributes = vehicles.filter(is_current()).select(
        "vehicle_code", "segment_code", "fuel_type", F.lit(True).alias("is_matched")
    )
    is_electric = F.col("fuel_type") == ELECTRIC
    violations = F.when(is_electric, F.col("if_electric")).when(
        ~is_electric, F.col("if_other")
    )
    return (
        per_vehicle.join(vehicle_attributes, "vehicle_code", "left")
        .groupBy("segment_code", "fuel_type")
        .agg(
            F.sum("contracts").alias("contracts"),
            F.count("is_matched").alias("vehicles"),
            F.coalesce(F.sum("rent"), F.lit(0))
            .cast("decimal(22,2)")
            .alias("active_rent"),
            F.sum(violations.otherwise(0)).alias("km_limit_violations"),
        )
    )


def run_warehouse(
    spark: SparkSession, data_dir: str, warehouse: str, layers: Sequence[str] = LAYERS
) -> None:
    """Run ``layers``, silver before gold. A failure is logged and aborts the remaining stages."""
    for layer in layers:
        validate_choice("layer", layer, *LAYERS)
    log = RunLog(spark, f"{warehouse}/run_log", "fleet_warehouse")
    if SILVER in layers:
        catch_up_silver(spark, data_dir, warehouse, _SILVER_TABLES, log)
    if GOLD in layers:

        def read_current(name: str) -> DataFrame:
            history = Target(spark, f"{warehouse}/{name}")
            return history.read(partitions=current_partitions(history))

        def build() -> DataFrame:
            return build_contract_mart(
                read_current("contract_history"), read_current("vehicle_versions")
            )

        mart = rebuild(spark, f"{warehouse}/{MART}", build, log=log).read()
        check = Check(
            "groups_with_excessive_limits",
            lambda: mart.filter("km_limit_violations > 0"),
        )
        run_checks(spark, [check], f"{warehouse}/{MART}_checks", log=log)


def contract_mart(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Run both layers and return the contract mart."""
    warehouse = warehouse or scratch_folder(spark, "warehouse")
    run_warehouse(spark, data_dir, warehouse)
    return Target(spark, f"{warehouse}/{MART}").read()
