"""Hierarchies and entity resolution: department trees, renewal chains and re-registered vehicles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.fleet.feeds import (
    CONTRACT_SPEC,
    DEPARTMENT_SPEC,
    VEHICLE_SPEC,
    get_latest_records,
    get_latest_snapshot,
)
from tidemark.fleet.tables import read_table
from tidemark.operators.graph import find_connected_groups, trace_to_roots
from tidemark.sources.scratch import materialize


def department_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each current department's root, depth, and direct and subtree vehicle counts.

    Root, depth and total are null for departments in a cycle and for their descendants.
    """
    departments = get_latest_snapshot(
        read_table(spark, data_dir, "bronze_departments"), DEPARTMENT_SPEC
    )
    vehicles = get_latest_snapshot(
        read_table(spark, data_dir, "bronze_vehicles"), VEHICLE_SPEC
    )
    vehicle_counts = vehicles.groupBy("department_id").agg(
        F.count("*").alias("own_vehicles")
    )
    nodes = materialize(
        departments.select("department_id", "parent_department_id")
        .join(vehicle_counts, "department_id", "left")
        .fillna({"own_vehicles": 0})
    )
    hierarchy = trace_to_roots(
        nodes, "department_id", "parent_department_id", subtree_weight="own_vehicles"
    )
    return hierarchy.join(nodes, "department_id").select(
        "department_id",
        F.col("root.department_id").alias("root_id"),
        "depth",
        "own_vehicles",
        F.col("subtree_total").alias("total_vehicles"),
    )


def renewal_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each contract back to its original, which is null if the renewal chain has a cycle."""
    chains = trace_to_roots(
        get_latest_records(
            read_table(spark, data_dir, "bronze_contracts"), CONTRACT_SPEC
        ),
        "contract_code",
        "previous_contract_code",
        root_columns=["contract_start_date"],
        path_weight="km_limit",
    )
    return chains.select(
        "contract_code",
        F.col("root.contract_code").alias("original_code"),
        F.col("depth").alias("renewals"),
        F.col("root.contract_start_date").alias("original_start_date"),
        F.col("path_total").alias("chain_km_limit"),
    )


def vehicle_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign one identity to all vehicle codes connected by a shared plate or chassis number."""
    match_keys = [
        F.when(F.trim(column) != "", F.concat(F.lit(f"{column}:"), column))
        for column in ("license_plate", "chassis_no")
    ]
    vehicles = read_table(spark, data_dir, "bronze_vehicles")
    edges = vehicles.select(
        "vehicle_code", F.explode(F.array(*match_keys)).alias("mark")
    )
    return find_connected_groups(edges, "vehicle_code", "mark").withColumnRenamed(
        "group", "identity_code"
    )
