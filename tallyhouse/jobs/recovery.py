"""Recover from batches rejected by strict silver loads."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.jobs.silver_loads import DAILY_LOADS, SilverLoad, refresh_silver
from tallyhouse.operators.rows import literal_table
from tallyhouse.schemas import STRING, LONG, table_schema
from tallyhouse.session import run_concurrently
from tallyhouse.sources.warehouse import Warehouse

_OUTCOME_SCHEMA = table_schema(
    run_no=LONG,
    table_name=STRING,
    state=STRING,
    rows_loaded=LONG,
    rows_pending=LONG,
    error_message=STRING,
)


def silver_failed_batch_recovery(
    spark: SparkSession, bronze_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load in strict mode, retry failures in lenient mode, then verify that strict mode passes.

    The first run logs each table that has invalid values, with one example. The second loads their
    pending rows with invalid values set to null. Returns the outcome of each run per table.
    """
    warehouse = Warehouse.open(spark, warehouse_dir, bronze_dir=bronze_dir)

    def count_pending(load: SilverLoad) -> int:
        return load.pending_rows(warehouse).count()

    outcomes = []
    for run_no, strict in enumerate((True, False, True), start=1):
        runs = refresh_silver(warehouse, strict=strict)
        pending_counts = run_concurrently(spark, count_pending, DAILY_LOADS)
        for (table, run), pending in zip(runs.items(), pending_counts, strict=True):
            outcomes.append(
                (run_no, table, run.state, run.rows_loaded, pending, run.error_message)
            )
    return literal_table(spark, outcomes, _OUTCOME_SCHEMA)
