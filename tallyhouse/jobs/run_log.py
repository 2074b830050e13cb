"""Run a layer's tasks and record their results in the run log.

Scheduling is left to the caller.
"""

import logging
from collections.abc import Callable, Iterable, Mapping
from datetime import datetime, timedelta
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc

from tallyhouse.functions.times import timestamp_literal, utc_now
from tallyhouse.operators.rows import literal_table
from tallyhouse.schemas import TASK_RUNS
from tallyhouse.session import run_concurrently
from tallyhouse.sources.bronze import read_table
from tallyhouse.sources.published import republish
from tallyhouse.sources.warehouse import Warehouse

SUCCEEDED = "SUCCEEDED"
FAILED = "FAILED"
SKIPPED = "SKIPPED"

logger = logging.getLogger(__name__)


class TaskRun(NamedTuple):
    """The result of one task run, including the number of rows loaded."""

    name: str
    state: str
    scheduled_time: datetime
    completed_time: datetime
    error_message: str | None
    rows_loaded: int


class TasksFailed(RuntimeError):
    """One or more tasks in a layer failed. The others have finished, and all are in the run log."""


class TaskSkipped(Exception):
    """A task's input is missing. The task is logged as skipped rather than succeeded or failed."""


def run_tasks(
    warehouse: Warehouse,
    tasks: Mapping[str, Callable[[], int]],
    scheduled_time: datetime,
) -> list[TaskRun]:
    """Run independent tasks concurrently, log their results and refresh any published tables.

    A failed task does not stop the others.
    """

    def run_task(name: str) -> TaskRun:
        try:
            rows_loaded = tasks[name]()
        except TaskSkipped as reason:
            logger.warning("%s was skipped: %s", name, reason)
            return TaskRun(name, SKIPPED, scheduled_time, utc_now(), None, 0)
        except Exception as error:
            logger.error("%s failed: %s", name, error)
            message = f"{type(error).__name__}: {error}"
            return TaskRun(name, FAILED, scheduled_time, utc_now(), message, 0)
        logger.info("%s loaded %d rows", name, rows_loaded)
        return TaskRun(name, SUCCEEDED, scheduled_time, utc_now(), None, rows_loaded)

    runs = run_concurrently(warehouse.spark, run_task, tasks)
    entries = [[getattr(run, column) for column in TASK_RUNS.names] for run in runs]
    warehouse.run_log.append(literal_table(warehouse.spark, entries, TASK_RUNS))
    republish(warehouse)
    return runs


def require_success(runs: Iterable[TaskRun]) -> None:
    """Raise ``TasksFailed`` if any of the runs failed."""
    errors = [f"{run.name}: {run.error_message}" for run in runs if run.state == FAILED]
    if errors:
        raise TasksFailed("\n".join(errors))


def get_recent_runs(
    task_runs: DataFrame, now: datetime | None = None, hours: int = 24
) -> DataFrame:
    """Return the runs scheduled no earlier than ``hours`` before ``now``, newest first."""
    cutoff = timestamp_literal((now or utc_now()) - timedelta(hours=hours))
    recent = task_runs.filter(col("scheduled_time") >= cutoff)
    return recent.orderBy(desc("scheduled_time"), "name")


def run_history(
    spark: SparkSession,
    bronze_dir: str,
    warehouse_dir: str | None = None,
    now: datetime | None = None,
) -> DataFrame:
    """Return the state, timestamps and errors of runs from the last 24 hours.

    Reads the run log if ``warehouse_dir`` is given, otherwise a scheduler's ``task_runs`` export.
    """
    if warehouse_dir:
        return get_recent_runs(
            Warehouse.existing(spark, warehouse_dir).run_log.read(), now
        )
    return get_recent_runs(read_table(spark, bronze_dir, "task_runs"), now)
