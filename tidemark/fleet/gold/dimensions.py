"""SCD Type 2 vehicle and contract dimensions, with a version for each day an attribute changed."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.fleet.feeds import CONTRACT_SPEC, VEHICLE_SPEC
from tidemark.fleet.tables import VEHICLE_KEY, read_table, table_path
from tidemark.functions.metadata import (
    IS_CURRENT,
    VALID_FROM,
    VALID_TO,
    is_current,
    with_text_bounds,
)
from tidemark.operators.scd2 import build_history
from tidemark.operators.spec import LoadSpec, Projection, Versioning
from tidemark.operators.temporal import as_of_join
from tidemark.plans.backfill import rebuild
from tidemark.sources.catalog import Descriptions, publish_table, read_descriptions

_VEHICLE_ATTRIBUTES = ("license_plate", "segment_code", "fuel_type")
_CONTRACT_ATTRIBUTES = (
    "contract_type",
    "contract_status",
    "contract_end_date",
    "km_limit",
)

_VEHICLE_DIMENSION_SPEC = replace(
    VEHICLE_SPEC,
    tracked=_VEHICLE_ATTRIBUTES,
    surrogate_key=VEHICLE_KEY,
    projection=Projection(
        columns=("vehicle_code", *_VEHICLE_ATTRIBUTES),
        rename={"vehicle_code": "buk_vehicle_code", "segment_code": "buk_segment_key"},
    ),
)

CURRENT_VEHICLES_DESCRIPTIONS = Descriptions(
    table="Current vehicles",
    columns={
        VEHICLE_KEY: "Version key",
        "buk_vehicle_code": "The vehicle's code",
        "fuel_type": "Elétrico; or a fuel",
    },
)


def build_vehicle_dimension(vehicles: DataFrame) -> DataFrame:
    """Build surrogate-keyed versions of plate, segment and fuel type from bronze or silver rows."""
    return _build_daily_versions(vehicles, _VEHICLE_DIMENSION_SPEC)


def build_contract_dimension(
    contracts: DataFrame, dim_vehicle: DataFrame, also: Sequence[str] = ()
) -> DataFrame:
    """Build contract versions, each referencing the vehicle version as of its valid-to time.

    ``also`` lists additional attributes to track.
    """
    attributes = (*_CONTRACT_ATTRIBUTES, *also)
    projection = Projection(
        columns=("contract_code", "vehicle_code", *attributes),
        rename={
            "contract_code": "buk_contract_code",
            "vehicle_code": "buk_vehicle_code",
        },
    )
    spec = replace(
        CONTRACT_SPEC, tracked=("vehicle_code", *attributes), projection=projection
    )
    vehicle_versions = dim_vehicle.select(
        "buk_vehicle_code", VEHICLE_KEY, F.col(VALID_FROM).alias("since")
    )
    contract_versions = as_of_join(
        _build_daily_versions(contracts, spec),
        vehicle_versions,
        ["buk_vehicle_code"],
        VALID_TO,
        "since",
        key_sources=[spec.prepare(contracts)],
    )
    return contract_versions.select(
        "buk_contract_code", VEHICLE_KEY, *attributes, VALID_FROM, VALID_TO, IS_CURRENT
    )


def vehicle_dimension(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Rebuild the vehicle dimension table. Existing versions keep their surrogate keys."""

    def build() -> DataFrame:
        return build_vehicle_dimension(read_table(spark, data_dir, "bronze_vehicles"))

    target = rebuild(spark, table_path(spark, warehouse, "dim_vehicle"), build)
    return with_text_bounds(target.read())


def contract_dimension(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Rebuild the contract dimension table."""

    def build() -> DataFrame:
        vehicles = build_vehicle_dimension(
            read_table(spark, data_dir, "bronze_vehicles")
        )
        return build_contract_dimension(
            read_table(spark, data_dir, "bronze_contracts"), vehicles
        )

    target = rebuild(spark, table_path(spark, warehouse, "dim_fleet_contract"), build)
    return with_text_bounds(target.read())


def publish_current_vehicles(
    dim_vehicle: DataFrame, table_name: str, location: str, describe: bool = False
) -> None:
    """Publish the current vehicles to the catalog, optionally with table and column descriptions."""
    columns = [VEHICLE_KEY, "buk_vehicle_code", "license_plate", "fuel_type"]
    current_df = dim_vehicle.filter(is_current()).select(*columns)
    publish_table(
        current_df,
        table_name,
        location,
        CURRENT_VEHICLES_DESCRIPTIONS if describe else None,
    )


def current_vehicles_dictionary(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Publish and rebuild the current vehicles table, then return its catalog data dictionary.

    There is one row per column, with its non-null count, and one named ``*`` for the table.
    """
    table_name = "current_vehicles" if warehouse else f"current_vehicles_{uuid4().hex}"
    location = table_path(spark, warehouse, "current_vehicles")
    dim_vehicle = read_table(spark, data_dir, "dim_vehicle")
    publish_current_vehicles(dim_vehicle, table_name, location, describe=True)
    publish_current_vehicles(dim_vehicle, table_name, location)

    published_df = spark.table(table_name)
    descriptions = read_descriptions(spark, table_name)
    column_descriptions = {
        column: descriptions.columns.get(column) for column in published_df.columns
    }
    entries = [
        F.struct(
            F.lit(column).alias("object_name"),
            F.lit(description).cast("string").alias("description"),
            F.count(column).alias("filled_rows"),
        )
        for column, description in {
            **column_descriptions,
            "*": descriptions.table,
        }.items()
    ]
    return published_df.agg(F.array(*entries).alias("entries")).select(
        F.inline("entries")
    )


def _build_daily_versions(df: DataFrame, spec: LoadSpec) -> DataFrame:
    history = build_history(df, replace(spec, by_day=True, stamp=False), Versioning())
    return history.withColumn(IS_CURRENT, is_current())
