"""Roll back the bad loads in a date range, along with all data derived from them."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnull, lit, xxhash64

from tallyhouse.functions.times import timestamp_literal
from tallyhouse.jobs.full_run import table_summary
from tallyhouse.jobs.gold_refresh import run_gold_tasks
from tallyhouse.jobs.run_log import require_success
from tallyhouse.jobs.silver_loads import (
    BACKFILL_LOADS,
    ITEMS,
    ORDERS,
    PAYMENTS,
    refresh_silver,
)
from tallyhouse.operators.rows import row_counts, union_by_name
from tallyhouse.schemas import BRONZE, GOLD, LOAD_TS, SILVER
from tallyhouse.session import run_concurrently
from tallyhouse.sources import bronze
from tallyhouse.sources.published import republish
from tallyhouse.sources.warehouse import Warehouse

# Loads that transform each bronze row independently.
_ROW_LEVEL_LOADS = (ORDERS, ITEMS, PAYMENTS)
_DIGEST_COLUMNS = ("high", "low")


def roll_back_loads(
    warehouse: Warehouse, start: date, end: date, as_of: date | None = None
) -> DataFrame:
    """Remove the bronze rows loaded in ``[start, end)`` and rebuild the downstream tables.

    The remaining rows are copied to a new generation, where silver and gold are built in a single
    backfill. It replaces the old generation only once complete, so an interrupted rollback changes
    nothing. Rolled-back files stay marked as loaded and are not reingested. Reopen the warehouse
    afterwards; live tables restart from scratch. If the range has no rows, nothing is written.

    Returns:
        A before/after comparison of each table, treated as a multiset of rows.
    """
    spark = warehouse.spark
    if not warehouse.bronze_dir.startswith(warehouse.folder):
        raise ValueError(
            "Loads can only be withdrawn from a warehouse's own bronze tables."
        )
    in_range = (col(LOAD_TS) >= timestamp_literal(start)) & (
        col(LOAD_TS) < timestamp_literal(end)
    )
    if (
        union_by_name(warehouse.read(name).select(LOAD_TS) for name in BRONZE)
        .filter(in_range)
        .isEmpty()
    ):
        return _compare(warehouse, warehouse, in_range)

    with warehouse.next_generation() as rebuilt:

        def copy_retained_rows(table: str) -> None:
            rows = bronze.read_with_source_file(
                spark, warehouse.bronze_dir, table
            ).filter(~in_range)
            paths = bronze.loaded_paths(spark, warehouse.bronze_dir, table)
            bronze.append_load(rebuilt.bronze_dir, table, rows, paths)

        run_concurrently(spark, copy_retained_rows, BRONZE)
        rebuilt.run_log.append(warehouse.run_log.read())
        rebuilt.audit_log.append(warehouse.audit_log.read())
        require_success(refresh_silver(rebuilt, BACKFILL_LOADS).values())
        require_success(run_gold_tasks(rebuilt, as_of))
    republish(rebuilt)
    return _compare(warehouse, rebuilt, in_range)


def _compare(before: Warehouse, after: Warehouse, in_range: Column) -> DataFrame:
    """Diff each table row by row, unless checksums show that no rows were added."""
    tables = BRONZE | SILVER | GOLD
    deltas = {
        name: _compute_row_digests(name, after.read(name), 1).union(
            _compute_row_digests(name, before.read(name), -1)
        )
        for name in tables
    }
    deleted = {name: before.read(name).filter(in_range) for name in BRONZE}
    deleted |= {
        load.table: load.transform(deleted[load.source]) for load in _ROW_LEVEL_LOADS
    }
    delete_only = _find_delete_only_tables(deltas, deleted)

    rows_to_diff = union_by_name(
        deltas[name] for name in tables if name not in delete_only
    )
    net_counts = rows_to_diff.groupBy("table_name", *_DIGEST_COLUMNS).agg(
        F.sum("sign").alias("gained")
    )
    added_rows = net_counts.filter(net_counts.gained > 0)
    added_counts = added_rows.groupBy("table_name").agg(
        F.sum("gained").alias("rows_added")
    )
    before_counts = row_counts({name: before.read(name) for name in tables})
    summary = (
        table_summary(after)
        .withColumnRenamed("row_count", "rows_after")
        .join(before_counts.withColumnRenamed("row_count", "rows_before"), "table_name")
        .join(added_counts, "table_name", "left")
        .fillna(0, "rows_added")
        .withColumn("rows_removed", expr("rows_before + rows_added - rows_after"))
    )
    count_columns = ["rows_before", "rows_after", "rows_removed", "rows_added"]
    return summary.select("table_name", *count_columns, "control_total")


def _find_delete_only_tables(
    deltas: Mapping[str, DataFrame], deleted: Mapping[str, DataFrame]
) -> set[str]:
    """Return the tables changed only by removing the ``deleted`` rows, without shuffling rows."""
    rows = union_by_name(
        deltas[name].union(_compute_row_digests(name, deleted[name], 1))
        for name in deleted
    )
    terms = [
        col("sign"),
        *(col(half).cast("decimal(20,0)") * rows.sign for half in _DIGEST_COLUMNS),
    ]
    checksums = rows.groupBy("table_name").agg(*map(F.sum, terms)).collect()
    return deleted.keys() - {name for name, *sums in checksums if any(sums)}


def _compute_row_digests(table: str, rows: DataFrame, sign: int) -> DataFrame:
    """Compute a 128-bit digest of each row as two 64-bit columns."""
    # xxhash64 skips nulls, so hash each column's null flag as well.
    columns = rows.drop("dw_load_ts").columns
    hash_inputs = [*map(isnull, columns), *columns]
    hashes = (xxhash64(lit(half), *hash_inputs).alias(half) for half in _DIGEST_COLUMNS)
    return rows.select(lit(table).alias("table_name"), *hashes, lit(sign).alias("sign"))
