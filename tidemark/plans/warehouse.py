"""A folder of stored tables that models, merges and checks can reference by name."""

from __future__ import annotations

import re
from collections.abc import Sequence
from contextlib import ExitStack
from datetime import date
from functools import partial
from threading import Lock
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.times import execution_date
from tidemark.operators.rows import union_all
from tidemark.operators.spec import Names
from tidemark.plans.backfill import Checkpoint, DatedModel, backfill, rebuild
from tidemark.plans.catch_up import catch_up, merge_values
from tidemark.plans.gate import Check, run_checks
from tidemark.plans.loads import LoadStrategy
from tidemark.plans.run_log import RUNNING, SUCCESSFUL, RunLog, read_run_log
from tidemark.sources.files import Folder
from tidemark.sources.readers import create_literal_df
from tidemark.sources.target import MAIN_TABLE, Target, append

_RUNS_SCHEMA = "run_id bigint, run_no int, stage string, run_date date, last_date date"

# Temporary views are session-scoped, so only one query at a time may register and use them.
_temp_views_lock = Lock()


class Warehouse:
    """One run of ``job`` on the tables in ``folder``. Every step is logged and raises on failure.

    A table is named after its folder. Its auxiliary tables take a suffix, for example
    ``<table>__quarantine``.
    """

    def __init__(
        self, spark: SparkSession, folder: str, job: str = "warehouse"
    ) -> None:
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.job = job
        self.log = RunLog(spark, self._path("run_log"), job)

    def table(self, name: str) -> DataFrame:
        """Read the current version of a stored table without copying its data."""
        folder, _, aux_table = name.partition("__")
        return Target(self.spark, self._path(folder)).read(aux_table or MAIN_TABLE)

    def sql(self, query: str, args: dict[str, Any] | None = None) -> DataFrame:
        """Run ``spark.sql`` with the stored tables available by name as temporary views."""
        folders = set(Folder(self.spark, self.folder).names())
        with _temp_views_lock, ExitStack() as cleanup_stack:
            for name in set(re.findall(r"\w+", query)):
                folder, _, aux_table = name.partition("__")
                target = folder in folders and Target(self.spark, self._path(folder))
                if target and target.has(aux_table or MAIN_TABLE):
                    target.read(aux_table or MAIN_TABLE).createTempView(name)
                    cleanup_stack.callback(self.spark.catalog.dropTempView, name)
            return self.spark.sql(query, args)

    def load(
        self, name: str, source: DataFrame | str, strategy: LoadStrategy, **options: Any
    ) -> DataFrame:
        """Incrementally load a table from ``source``, passing ``options`` to :func:`catch_up`."""
        source_df = self.table(source) if isinstance(source, str) else source
        return catch_up(
            source_df, self._path(name), strategy, log=self.log, **options
        ).read()

    def model(
        self, name: str, query: str, exec_date: str | date | None = None
    ) -> DataFrame:
        """Overwrite a table with the result of ``query``, which may use ``:exec_date``."""
        run_date = execution_date(exec_date)
        build = partial(self.sql, query, {"exec_date": run_date})
        return rebuild(
            self.spark, self._path(name), build, exec_date=run_date, log=self.log
        ).read()

    def merge(self, name: str, source: str, keys: Names, **options: Any) -> DataFrame:
        """Upsert table ``source`` into ``name``, passing ``options`` to :func:`merge_values`."""
        source_df = self.table(source)
        return merge_values(
            source_df, self._path(name), keys, log=self.log, **options
        ).read()

    def check(self, report_table: str, **queries: str) -> DataFrame:
        """Run violation queries as non-blocking checks and write results to ``report_table``."""
        checks = [
            Check(name, partial(self.sql, query)) for name, query in queries.items()
        ]
        return run_checks(self.spark, checks, self._path(report_table), log=self.log)

    def checkpoint(self, model_name: str) -> Checkpoint:
        """Return the checkpoint that tracks this job's backfill progress for a model."""
        return Checkpoint(self.spark, self._path("checkpoints"), self.job, model_name)

    def backfill(
        self, models: Sequence[DatedModel], exec_date: str | date | None = None
    ) -> None:
        """Backfill ``models`` in order, each from its own checkpoint through ``exec_date``.

        A model failure aborts the run without rolling back earlier commits. On success or failure,
        each model's checkpoint position is appended to the ``<job>_runs`` table.
        """
        run_date = execution_date(exec_date)
        try:
            for model in models:
                path, checkpoint = self._path(model.name), self.checkpoint(model.name)
                backfill(
                    self.spark,
                    model,
                    path,
                    checkpoint,
                    exec_date=run_date,
                    log=self.log,
                )
        finally:
            runs_target = Target(self.spark, self._path(f"{self.job}_runs"))
            run_key = self.log.run_id, runs_target.version + 1
            checkpoint_rows = [
                (*run_key, m.name, run_date, self.checkpoint(m.name).last_date)
                for m in models
            ]
            runs_target.commit(
                rows=append(
                    create_literal_df(
                        self.spark, checkpoint_rows, _RUNS_SCHEMA
                    ).coalesce(1)
                )
            )

    def backfill_outcomes(self, models: Sequence[DatedModel]) -> DataFrame:
        """Return the logged ``status`` of every date this job attempted, per run and model.

        ``row_count`` is the table's current row count for a successfully built date.
        ``days_behind`` is how far the model's checkpoint lagged the run date when the run ended.
        """
        row_count_dfs = [
            self.table(model.name)
            .groupBy(
                F.lit(model.name).alias("stage"),
                F.col(model.date_column).alias("exec_date"),
            )
            .count()
            for model in models
        ]
        succeeded = F.col("status") == SUCCESSFUL
        return (
            read_run_log(self.spark, self._path("run_log"))
            .filter(F.col("status") != RUNNING)
            .withColumn("exec_date", F.col("exec_date").try_cast("date"))
            .join(self.table(f"{self.job}_runs"), ["run_id", "stage"])
            .join(union_all(row_count_dfs), ["stage", "exec_date"], "left")
            .select(
                "run_no",
                "stage",
                "exec_date",
                "status",
                F.when(succeeded, F.coalesce("count", F.lit(0))).alias("row_count"),
                F.datediff("run_date", "last_date").alias("days_behind"),
            )
        )

    def _path(self, name: str) -> str:
        return f"{self.folder}/{name}"
