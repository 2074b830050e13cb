"""Ingest files from exporters that reorder columns, add columns or send duplicate files.

Unlike landing directory ingestion, inbox ingestion maps fields by header name and deduplicates
files by content as well as by path.
"""

from datetime import datetime
from functools import partial
from itertools import islice

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_except,
    array_position,
    arrays_overlap,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    get,
    isnotnull,
    isnull,
    length,
    lit,
    lower,
    size,
    struct,
    substr,
    transform,
    trim,
    when,
    xxhash64,
    zeroifnull,
)

from tallyhouse.functions.times import timestamp_literal, utc_now
from tallyhouse.jobs.run_log import require_success, run_tasks
from tallyhouse.operators.joins import lookup
from tallyhouse.operators.rows import union_by_name
from tallyhouse.schemas import (
    FEED_COLUMNS,
    LOAD_TS,
    SOURCE_FILE,
    STRING,
    TIMESTAMP,
    bronze_name,
    table_schema,
)
from tallyhouse.sources import bronze, files, landing, records
from tallyhouse.sources.scratch import materialized
from tallyhouse.sources.tables import Table
from tallyhouse.sources.warehouse import Warehouse

# Prefix that distinguishes an inbox file from a landing file with the same path in bronze.
ORIGIN = "inbox:"

_FILES_PER_BATCH = 10_000
_AUDIT_SCHEMA = table_schema(
    file_path=STRING,
    landed_at=TIMESTAMP,
    content=STRING,
    reason=STRING,
    repeat_of=STRING,
)


def ingest_inbox(
    warehouse: Warehouse,
    inbox_dir: str,
    archive: DataFrame | None = None,
    load_time: datetime | None = None,
) -> None:
    """Load new files from an inbox with one subdirectory per feed, quarantining rejected files.

    Header matching ignores quotes, surrounding spaces, case and a byte order mark. A valid header
    has all of the feed's columns and no duplicate names. Records whose field count differs from
    the header's are skipped. A file duplicates an earlier one, in the inbox or the record
    ``archive``, if both have the same header and records, regardless of quoting and record order.
    """
    warehouse.create_tables()
    listing = landing.list_files(warehouse.spark, inbox_dir)
    with materialized(
        listing.join(_read_audited_files(warehouse), "file_path", "anti")
    ) as new_files:
        file_iter = new_files.orderBy("last_modified", "file_path").toLocalIterator()
        while paths := [file.file_path for file in islice(file_iter, _FILES_PER_BATCH)]:
            paths_df = bronze.path_table(warehouse.spark, paths).toDF("file_path")
            batch = new_files.join(paths_df, "file_path")
            _ingest_batch(
                warehouse, inbox_dir, paths, batch, archive, load_time or utc_now()
            )


def get_quarantined_files(warehouse: Warehouse) -> DataFrame:
    """Return each quarantined ``file_path``, its ``reason`` and, for duplicates, the original."""
    return (
        _get_quarantine_table(warehouse)
        .read()
        .select("file_path", "reason", "repeat_of")
    )


def profile_loaded_columns(warehouse: Warehouse) -> DataFrame:
    """Return row count, null count, text length and max value per inbox file and bronze column."""

    def unpivot_feed(feed: str) -> DataFrame:
        df = bronze.read_with_source_file(
            warehouse.spark, warehouse.bronze_dir, bronze_name(feed)
        )
        inbox_rows = df.filter(col(SOURCE_FILE).startswith(ORIGIN)).select(
            substr(SOURCE_FILE, lit(len(ORIGIN) + 1)).alias("file_path"),
            lit(bronze_name(feed)).alias("table_name"),
            *FEED_COLUMNS[feed],
        )
        return inbox_rows.unpivot(
            ["file_path", "table_name"], None, "column_name", "value"
        )

    grouped = union_by_name(map(unpivot_feed, FEED_COLUMNS)).groupBy(
        "file_path", "column_name", "table_name"
    )
    return grouped.agg(
        count("*").alias("rows_loaded"),
        count_if(isnull("value")).alias("null_count"),
        zeroifnull(F.sum(length("value"))).alias("text_length"),
        F.max("value").alias("max_value"),
    )


def _ingest_batch(
    warehouse: Warehouse,
    inbox_dir: str,
    paths: list[str],
    listing: DataFrame,
    archive: DataFrame | None,
    load_time: datetime,
) -> None:
    spark = warehouse.spark
    patterns = [files.join_path(inbox_dir, files.escape_glob(path)) for path in paths]
    records_df = records.read_records(spark, patterns).withColumn(
        "fields", records.fields("text")
    )
    path_col = landing.relative_path(spark, inbox_dir, records.FILE).alias("file_path")
    known_files = [_read_audited_files(warehouse)]
    if archive is not None:
        archived = archive.withColumns(
            {
                "is_header": col("record_no") == 1,
                "fields": records.fields("record_text"),
            }
        )
        landed_at = F.min("landed_at").alias("landed_at")
        known_files.append(
            _compute_file_digests(archived.filter("record_text != ''"), landed_at)
        )

    with (
        materialized(records_df.select(path_col, "is_header", "fields")) as parsed,
        materialized(
            _audit_files(
                listing, _compute_file_digests(parsed), union_by_name(known_files)
            )
        ) as audit,
    ):
        accepted = audit.filter(isnull("reason"))
        load_feed = partial(_load, warehouse, parsed, accepted, load_time)
        tasks = {bronze_name(feed): partial(load_feed, feed) for feed in FEED_COLUMNS}
        require_success(run_tasks(warehouse, tasks, load_time))
        _get_accepted_table(warehouse).append(accepted)
        _get_quarantine_table(warehouse).append(audit.dropna(subset="reason"))


def _compute_file_digests(split: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Return each file's header ``names`` and a 128-bit digest that sums its record hashes."""
    names = transform("fields", lambda name: lower(trim(name)))
    record = when(col("is_header"), names).otherwise(col("fields"))
    hashes = (xxhash64(lit(seed), "is_header", record) for seed in (1, 2))
    hash_sums = (F.sum(hash_col.cast("decimal(38,0)")) for hash_col in hashes)
    return split.groupBy("file_path").agg(
        F.max(when(col("is_header"), names)).alias("names"),
        concat_ws(":", *hash_sums).alias("content"),
        *extra_aggs,
    )


def _audit_files(
    listing: DataFrame, digests: DataFrame, known_files: DataFrame
) -> DataFrame:
    """Return the listed files with a rejection ``reason``, which is null for accepted files."""
    landed_files = listing.withColumnRenamed("last_modified", "landed_at")
    new_files = landed_files.join(digests, "file_path", "left")
    # A previously audited file remains the original, even if a duplicate has an earlier timestamp.
    is_new = isnotnull("is_new").alias("is_new")
    sort_key = struct(isnull("settled"), "landed_at", is_new, "file_path")
    all_files = union_by_name([known_files, new_files.withColumn("is_new", lit(True))])
    originals = all_files.groupBy("content").agg(F.min(sort_key).alias("original"))
    is_original = col("original.is_new") & (
        col("original.file_path") == col("file_path")
    )
    duplicate_of = when(~is_original, col("original.file_path"))

    expected = landing.expected_columns("file_path")
    names = col("names")
    reason = (
        when(isnull(names), "empty_or_hidden")
        .when(isnotnull(duplicate_of), "repeat")
        .when(isnull(expected), "unknown_feed")
        .when(~arrays_overlap(names, expected), "no_header")
        .when(size(array_distinct(names)) < size(names), "column_given_twice")
        .when(size(array_except(expected, names)) > 0, "column_missing")
    )
    audited = lookup(new_files, originals, "content", "left")
    return audited.withColumns({"reason": reason, "repeat_of": duplicate_of}).drop(
        "original"
    )


def _load(
    warehouse: Warehouse,
    split: DataFrame,
    accepted: DataFrame,
    load_time: datetime,
    feed: str,
) -> int:
    table = bronze_name(feed)
    columns = FEED_COLUMNS[feed]
    feed_files = accepted.filter(col("file_path").startswith(f"{feed}/")).select(
        "file_path",
        concat(lit(ORIGIN), "file_path").alias(SOURCE_FILE),
        size("names").alias("width"),
        *(
            (array_position("names", name) - 1).cast("int").alias(name)
            for name in columns
        ),
    )
    loaded_paths = bronze.loaded_paths(warehouse.spark, warehouse.bronze_dir, table)
    feed_files = feed_files.join(loaded_paths, SOURCE_FILE, "anti")
    if feed_files.isEmpty():
        return 0
    is_valid = ~col("is_header") & (size("fields") == col("width"))
    valid_records = split.join(feed_files, "file_path").filter(is_valid)
    null_if_missing = partial(landing.null_if_missing, dialect=landing.DEFAULT_DIALECT)
    df = valid_records.select(
        *(null_if_missing(get("fields", name)).alias(name) for name in columns),
        timestamp_literal(load_time).alias(LOAD_TS),
        SOURCE_FILE,
    )
    return bronze.append_load(
        warehouse.bronze_dir, table, df, feed_files.select(SOURCE_FILE)
    ).count()


def _get_accepted_table(warehouse: Warehouse) -> Table:
    return warehouse.table("orchestration", "inbox_files", _AUDIT_SCHEMA)


def _get_quarantine_table(warehouse: Warehouse) -> Table:
    return warehouse.table("quarantine", "inbox_files", _AUDIT_SCHEMA)


def _read_audited_files(warehouse: Warehouse) -> DataFrame:
    audited = (
        _get_accepted_table(warehouse)
        .read()
        .union(_get_quarantine_table(warehouse).read())
    )
    return audited.withColumn("settled", lit(True))
