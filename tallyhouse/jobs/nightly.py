"""The unattended nightly pipeline, which continues after task failures and audits every table."""

from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, create_map, lit

from tallyhouse.functions.times import timestamp_literal, utc_now
from tallyhouse.jobs.full_run import table_summary
from tallyhouse.jobs.gold_refresh import run_gold_tasks
from tallyhouse.jobs.ingest import ingest
from tallyhouse.jobs.run_log import TaskRun, get_recent_runs
from tallyhouse.jobs.silver_loads import DAILY_LOADS, refresh_silver
from tallyhouse.sources.landing import DEFAULT_DIALECT, CsvDialect
from tallyhouse.sources.warehouse import Warehouse


def run_nightly(
    warehouse: Warehouse,
    landing_dir: str,
    *,
    run_time: datetime | None = None,
    strict: bool = False,
    as_of: date | None = None,
    dialect: CsvDialect = DEFAULT_DIALECT,
) -> list[TaskRun]:
    """Process newly landed files through bronze, silver and gold, and return the task results.

    A failed load leaves its rows pending for the next run, and the reports are still refreshed
    from the available silver data. Each table's row count and control total are then appended to
    the audit log.
    """
    run_time = run_time or utc_now()
    runs = ingest(warehouse, landing_dir, dialect=dialect, load_time=run_time)
    runs += refresh_silver(warehouse, strict=strict, run_time=run_time).values()
    runs += run_gold_tasks(warehouse, as_of, run_time=run_time)

    task_by_table = {load.table: load.task for load in DAILY_LOADS}
    summary = table_summary(warehouse).replace(task_by_table, subset="table_name")
    end_times = [(lit(run.name), timestamp_literal(run.completed_time)) for run in runs]
    completed_time = create_map(*(column for pair in end_times for column in pair))[
        col("name")
    ]
    audit_df = summary.withColumnRenamed("table_name", "name")
    warehouse.audit_log.append(
        audit_df.withColumn("completed_time", completed_time).coalesce(1)
    )
    return runs


def get_nightly_history(warehouse: Warehouse, now: datetime | None = None) -> DataFrame:
    """Return the last 24 hours of runs with their row counts and control totals, newest first."""
    runs = warehouse.run_log.read()
    audits = warehouse.audit_log.read()
    audited = runs.join(audits, ["name", "completed_time"], "left")
    return get_recent_runs(
        audited.select(*runs.columns, "row_count", "control_total"), now
    )
