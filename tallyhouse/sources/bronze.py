"""Batch reads, streaming reads and appends for bronze tables.

Each table is stored in the bronze directory as ``<table>.parquet``: a single file, a directory of
files, or a directory with one subdirectory per load. Tables are append-only.
"""

import uuid
from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from tallyhouse import schemas
from tallyhouse.functions.times import timestamp_literal
from tallyhouse.operators.rows import empty_table, literal_table, union_by_name
from tallyhouse.session import run_concurrently
from tallyhouse.sources import files
from tallyhouse.sources.arrivals import file_stream_options
from tallyhouse.sources.compression import compressed_writer

_SCHEMAS = {
    **schemas.BRONZE,
    "task_runs": schemas.TASK_RUNS,
    "landing_records": schemas.LANDING_RECORDS,
    "inbox_records": schemas.LANDING_RECORDS,
}
_PATHS = schemas.table_schema(**{schemas.SOURCE_FILE: schemas.STRING})
# Location of each load's source file manifest. The leading underscore hides it from table scans.
_PATHS_FOLDER = "_origin/paths"


def table_path(bronze_dir: str, table: str) -> str:
    """Return the path of a table in the bronze directory."""
    return files.join_path(bronze_dir, f"{table}.parquet")


def read_table(spark: SparkSession, bronze_dir: str, table: str) -> DataFrame:
    """Read all rows of a bronze table."""
    return _scan(spark, table_path(bronze_dir, table), _SCHEMAS[table])


def read_with_source_file(
    spark: SparkSession, bronze_dir: str, table: str
) -> DataFrame:
    """Read a bronze table with its source file column, which is null where unknown."""
    return _scan(
        spark, table_path(bronze_dir, table), StructType([*_SCHEMAS[table], *_PATHS])
    )


def stream_location(spark: SparkSession, bronze_dir: str, table: str) -> str:
    """Return the table's directory, or a glob for a single file, as file streams require either."""
    path = table_path(bronze_dir, table)
    return (
        files.join_path(bronze_dir, f"{{{table}.parquet}}")
        if files.is_file(spark, path)
        else path
    )


def stream_table(
    spark: SparkSession, bronze_dir: str, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a bronze table as a stream, resuming from the consuming query's checkpoint."""
    options = file_stream_options(files_per_batch)
    reader = spark.readStream.schema(_SCHEMAS[table]).options(**options)
    return reader.parquet(stream_location(spark, bronze_dir, table))


def append_load(
    bronze_dir: str, table: str, df: DataFrame, source_paths: DataFrame
) -> DataFrame:
    """Append ``df`` to a table, record its ``source_paths``, and return the written rows.

    Both are written to a staging directory, then committed with a single rename.
    """
    spark = df.sparkSession
    load_id = f"load-{uuid.uuid4().hex}"
    staging_dir = files.join_path(bronze_dir, "_drafts", load_id)
    writers = {
        "rows": compressed_writer(df),
        _PATHS_FOLDER: compressed_writer(source_paths),
    }
    run_concurrently(
        spark,
        lambda name: writers[name].parquet(files.join_path(staging_dir, name)),
        writers,
    )
    load_dir = files.join_path(table_path(bronze_dir, table), load_id)
    files.rename(spark, staging_dir, load_dir)
    return _scan(spark, load_dir, df.schema)


def loaded_paths(spark: SparkSession, bronze_dir: str, table: str) -> DataFrame:
    """Return the paths of all source files ingested into a table, including files with no rows."""
    manifest_glob = files.join_path(
        table_path(bronze_dir, table), "load-*", _PATHS_FOLDER
    )
    if not files.glob_paths(spark, manifest_glob):
        return empty_table(spark, _PATHS)
    return _scan(spark, manifest_glob, _PATHS)


def path_table(spark: SparkSession, paths: Iterable[str]) -> DataFrame:
    """Build a DataFrame of one load's source file paths."""
    return literal_table(spark, [[path] for path in paths], _PATHS)


def split_by_load(df: DataFrame, since: date) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows loaded before ``since`` and rows loaded at or after it."""
    before_cutoff = col(schemas.LOAD_TS) < timestamp_literal(since)
    return df.filter(before_cutoff), df.filter(~before_cutoff)


def load_times(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Return the ``table_name`` and ``load_ts`` of every bronze row."""
    load_ts = col(schemas.LOAD_TS).alias("load_ts")
    return union_by_name(
        read_table(spark, bronze_dir, name).select(
            lit(name).alias("table_name"), load_ts
        )
        for name in schemas.BRONZE
    )


def _scan(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(path, recursiveFileLookup=True)
