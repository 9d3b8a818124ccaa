"""Current vehicle allocations."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tidemark.functions.times import TimeLike
from tidemark.plans.catch_up import merge_latest


def merge_allocations(
    moves: DataFrame, warehouse: str, run_time: TimeLike | None = None
) -> DataFrame:
    """Upsert the moves flagged as latest into the allocation table, and return that table."""
    path = f"{warehouse}/vehicle_allocations"
    return merge_latest(
        moves, path, "vehicle_code", line_id="move_id", written_at=run_time
    ).read()
