"""Job run logs, stored as JSON Lines files that Spark can read as a table."""

from __future__ import annotations

import json
import logging
import time
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tidemark.functions.times import now
from tidemark.sources.files import Folder

logger = logging.getLogger(__name__)

RUNNING = "RUNNING"
SUCCESSFUL = "SUCCESSFUL"
FAILED = "FAILED"
CHECK_STAGE = "test"

RUN_LOG_SCHEMA = """
    log_id bigint, run_id bigint, job_name string, stage string, exec_date string, status string,
    logged_at timestamp_ntz,
    results array<struct<
        node: string, status: string, execution_time: double, message: string, blocking: boolean>>
"""


@dataclass(frozen=True)
class ExecutionResult:
    """The result of running one model or check within a stage."""

    node: str
    status: str
    execution_time: float | None = None
    message: str | None = None
    blocking: bool | None = None


class RunLog:
    """Writes the log entries for a single job run."""

    def __init__(self, spark: SparkSession, path: str, job_name: str) -> None:
        self._folder = Folder(spark, path)
        self.run_id = _new_id()
        self.job_name = job_name

    @classmethod
    def beside(cls, spark: SparkSession, target_path: str) -> RunLog:
        """Create a log in the target's ``run_log`` folder, using the table name as the job name."""
        return cls(spark, f"{target_path}/run_log", table_name(target_path))

    def record(
        self,
        stage: str,
        status: str,
        exec_dates: Sequence[object] = (None,),
        results: Sequence[ExecutionResult] = (),
    ) -> None:
        """Write one entry per batch or date in ``exec_dates``."""
        common_fields = {
            "run_id": self.run_id,
            "job_name": self.job_name,
            "stage": stage,
            "status": status,
            "logged_at": now().replace(tzinfo=None).isoformat(),
            "results": [asdict(result) for result in results],
        }
        entries = [
            {"log_id": _new_id(), "exec_date": exec_date, **common_fields}
            for exec_date in exec_dates
        ]
        lines = [json.dumps(entry, default=str) for entry in entries]
        self._folder.add(f"{uuid4().hex}.json", "\n".join(lines))
        logger.info("%s %s: %s", self.job_name, stage, status)

    @contextmanager
    def stage(
        self, model_name: str, exec_dates: Sequence[object] = (None,)
    ) -> Iterator[None]:
        """Log the start, outcome and elapsed time of the enclosed block.

        Each model is logged as its own stage so that other models' progress cannot mask its lag.
        """
        self.record(model_name, RUNNING, exec_dates[:1])
        start_time = time.monotonic()
        try:
            yield
        except Exception as error:
            self.failure(model_name, exec_dates[0], start_time, error)
            raise
        self.success(model_name, exec_dates, start_time)

    def success(
        self, model_name: str, exec_dates: Sequence[object], start_time: float
    ) -> None:
        """Log success for batches or dates loaded together, splitting the elapsed time evenly."""
        avg_seconds = (time.monotonic() - start_time) / len(exec_dates)
        self.record(
            model_name,
            SUCCESSFUL,
            exec_dates,
            [ExecutionResult(model_name, "success", avg_seconds)],
        )

    def failure(
        self, model_name: str, exec_date: object, start_time: float, error: Exception
    ) -> None:
        """Log the batch or date on which a model failed."""
        result = ExecutionResult(
            model_name, "error", time.monotonic() - start_time, str(error)
        )
        self.record(model_name, FAILED, [exec_date], [result])


def read_run_log(spark: SparkSession, path: str) -> DataFrame:
    """Read all entries in a run log folder."""
    return spark.read.schema(RUN_LOG_SCHEMA).json(path)


def table_name(path: str) -> str:
    """Return the last component of a target path."""
    return str(path).rstrip("/").rpartition("/")[2]


def _new_id() -> int:
    return uuid4().int >> 65
