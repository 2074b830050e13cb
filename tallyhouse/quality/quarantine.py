"""Quarantine malformed records and unparseable values so that upstream producers can fix them.

Each job overwrites its table in the ``quarantine`` layer of ``warehouse_dir`` and returns its rows.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_size,
    col,
    lit,
    octet_length,
    regexp_replace,
    replace,
)

from tallyhouse.operators.rows import union_by_name
from tallyhouse.plans import silver
from tallyhouse.sources.bronze import read_table
from tallyhouse.sources.landing import expected_columns
from tallyhouse.sources.warehouse import Warehouse


def csv_rejected_records(
    spark: SparkSession, bronze_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Quarantine archived CSV records that have the wrong field count, with file and position.

    ``landing_records`` stores each record as raw text. Headers and empty records are skipped.
    """
    unquoted = regexp_replace("record_text", '"[^"]*"', "")
    delimiter_count = octet_length(unquoted) - octet_length(replace(unquoted, lit(",")))
    rejected = (
        read_table(spark, bronze_dir, "landing_records")
        .filter((col("record_no") != 1) & (col("record_text") != ""))
        .select(
            "file_path",
            "record_no",
            "record_text",
            array_size(expected_columns("file_path"))
            .cast("bigint")
            .alias("expected_fields"),
            (delimiter_count + 1).cast("bigint").alias("found_fields"),
        )
        .filter(col("found_fields") != col("expected_fields"))
    )
    return _quarantine(rejected, "csv_rejected_records", warehouse_dir)


def silver_cast_rejects(
    spark: SparkSession, bronze_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Quarantine each bronze value that would fail a strict load, with table, column and row ID."""
    rejected = union_by_name(
        silver.find_unparseable_values(read_table(spark, bronze_dir, name)).select(
            lit(name).alias("table_name"), "*"
        )
        for name in silver.TYPED_TABLES
    )
    return _quarantine(rejected, "silver_cast_rejects", warehouse_dir)


def _quarantine(df: DataFrame, table_name: str, warehouse_dir: str | None) -> DataFrame:
    table = Warehouse.open(df.sparkSession, warehouse_dir).table(
        "quarantine", table_name
    )
    table.replace(df)
    return table.read()
