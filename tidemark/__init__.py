"""Tidemark builds current-state tables, history tables and validated marts from recurring loads."""

from tidemark.operators.spec import Deletes, LoadSpec, Projection, Versioning
from tidemark.plans.backfill import Checkpoint, DatedModel, backfill, rebuild, restate
from tidemark.plans.catch_up import (
    adopt,
    catch_up,
    load_batch,
    load_in_full,
    merge_latest,
    merge_values,
    repair_history,
    screen_batches,
)
from tidemark.plans.gate import BlockingCheckError, Check, enforce, run_checks
from tidemark.plans.loads import (
    AppendOnly,
    ContentHistory,
    LoadHistory,
    SnapshotLog,
    Type1,
    Type2,
)
from tidemark.plans.run_log import RunLog, read_run_log
from tidemark.plans.warehouse import Warehouse
from tidemark.session import build_session
from tidemark.sources.catalog import Descriptions, publish_table
from tidemark.sources.seeds import load_seed
from tidemark.sources.target import Target

__all__ = [
    "AppendOnly",
    "BlockingCheckError",
    "Check",
    "Checkpoint",
    "ContentHistory",
    "DatedModel",
    "Deletes",
    "Descriptions",
    "LoadHistory",
    "LoadSpec",
    "Projection",
    "RunLog",
    "SnapshotLog",
    "Target",
    "Type1",
    "Type2",
    "Versioning",
    "Warehouse",
    "adopt",
    "backfill",
    "build_session",
    "catch_up",
    "enforce",
    "load_batch",
    "load_in_full",
    "load_seed",
    "merge_latest",
    "merge_values",
    "publish_table",
    "read_run_log",
    "rebuild",
    "repair_history",
    "restate",
    "run_checks",
    "screen_batches",
]
