"""End-to-end warehouse pipeline from landing files to bronze, silver and gold."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from tallyhouse.functions.money import exact_sum, amount_to_double
from tallyhouse.jobs.gold_refresh import refresh_gold
from tallyhouse.jobs.ingest import ingest
from tallyhouse.jobs.run_log import require_success
from tallyhouse.jobs.silver_loads import refresh_silver
from tallyhouse.operators.rows import union_by_name
from tallyhouse.plans.reports import REPORTS, TableReader
from tallyhouse.schemas import LAYERS
from tallyhouse.sources.landing import DEFAULT_DIALECT, CsvDialect
from tallyhouse.sources.warehouse import Warehouse

_CONTROL_COLUMNS = {
    "fact_order_items": "total_value",
    "fact_payments": "payment_value",
    **{report.name: report.amount for report in REPORTS},
}


def run_warehouse(
    spark: SparkSession,
    landing_dir: str,
    warehouse_dir: str | None = None,
    *,
    reset: bool = False,
    strict: bool = False,
    as_of: date | None = None,
    dialect: CsvDialect = DEFAULT_DIALECT,
) -> DataFrame:
    """Incrementally load new landing files through to gold and return ``table_summary``.

    Safe to run daily or after an interruption: each step resumes from its own checkpoint. If a
    task fails, its layer finishes, ``TasksFailed`` is raised, and downstream layers are unchanged.
    ``reset`` starts from empty tables and reloads every landing file.
    """
    warehouse = Warehouse.open(spark, warehouse_dir, reset=reset)
    require_success(ingest(warehouse, landing_dir, dialect=dialect))
    require_success(refresh_silver(warehouse, strict=strict).values())
    refresh_gold(warehouse, as_of)
    return table_summary(warehouse)


def table_summary(warehouse: Warehouse) -> DataFrame:
    """Return each table's layer, row count and control total of its main amount column, if any."""
    return summarize_tables(warehouse.read)


def summarize_tables(read_table: TableReader) -> DataFrame:
    """Build the ``table_summary`` output, using ``read_table`` to read each table by name."""

    def summarize_table(layer: str, name: str) -> DataFrame:
        amount_col = _CONTROL_COLUMNS.get(name)
        control_total = (
            amount_to_double(exact_sum(amount_col)) if amount_col else lit(None)
        )
        return read_table(name).agg(
            lit(name).alias("table_name"),
            lit(layer).alias("layer"),
            count("*").alias("row_count"),
            control_total.cast("double").alias("control_total"),
        )

    return union_by_name(
        summarize_table(layer, name)
        for layer, tables in LAYERS.items()
        for name in tables
    )
