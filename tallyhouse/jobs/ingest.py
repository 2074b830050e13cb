"""Landed CSV files to bronze tables, each file exactly once."""

import logging
from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    count_if,
    isnull,
    length,
    lit,
    zeroifnull,
)
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.functions.times import timestamp_literal, utc_now
from tallyhouse.jobs.run_log import (
    SKIPPED,
    TaskSkipped,
    TaskRun,
    require_success,
    run_tasks,
)
from tallyhouse.operators.rows import literal_table, union_by_name
from tallyhouse.schemas import FEED_COLUMNS, LOAD_TS, SOURCE_FILE, bronze_name
from tallyhouse.sources import bronze, files, landing
from tallyhouse.sources.arrivals import stream_new_files
from tallyhouse.sources.landing import DEFAULT_DIALECT, MALFORMED, CsvDialect
from tallyhouse.sources.warehouse import Warehouse
from tallyhouse.streaming.batches import process_pending_batches, with_trigger

FILES_PER_BATCH = 10_000

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class FeedLoader:
    """Appends a feed's new files to its bronze table, skipping malformed records.

    New files are discovered by a stream and identified by path. Rows are committed together with
    their source paths, so a restart neither loses nor duplicates data.

    Attributes:
        load_time: The load timestamp for each row. Defaults to the start of its batch.
        tally: Running counts of loaded ``files``, loaded ``rows`` and ``skipped`` records.
    """

    warehouse: Warehouse
    landing_dir: str
    feed: str
    dialect: CsvDialect = DEFAULT_DIALECT
    load_time: datetime | None = None
    tally: Counter = field(default_factory=Counter)

    def catch_up(self) -> int:
        """Load the files that have landed since the last run and return the row count."""
        spark = self.warehouse.spark
        if files.glob_paths(spark, self.dialect.location(self.landing_dir, self.feed)):
            process_pending_batches(self._arrivals(), self._checkpoint(), self._load)
            landing.require_visible(spark, self.landing_dir, self.feed, self.dialect)
        elif self.feed in (self.dialect.file_names or {}):
            raise TaskSkipped(f"{self.dialect.file_names[self.feed]} has not landed.")
        return self.tally["rows"]

    def watch(self, interval: str) -> StreamingQuery:
        """Start a streaming load with a trigger interval such as ``"10 minutes"``."""
        writer = self._arrivals().writeStream.foreachBatch(self._load)
        return with_trigger(writer, interval).start(
            checkpointLocation=self._checkpoint()
        )

    def _arrivals(self) -> DataFrame:
        location = self.dialect.location(self.landing_dir, self.feed)
        return stream_new_files(self.warehouse.spark, location, FILES_PER_BATCH)

    def _checkpoint(self) -> str:
        return files.join_path(
            self.warehouse.bronze_dir, "_checkpoints", bronze_name(self.feed)
        )

    def _load(self, batch_df: DataFrame, _batch_id: int) -> None:
        spark = batch_df.sparkSession
        table = bronze_name(self.feed)
        path_col = landing.relative_path(spark, self.landing_dir, "uri").alias(
            SOURCE_FILE
        )
        loaded_paths = bronze.loaded_paths(spark, self.warehouse.bronze_dir, table)
        new_files = dict(
            batch_df.select(path_col, "uri")
            .join(loaded_paths, SOURCE_FILE, "anti")
            .collect()
        )
        if not new_files:
            return
        uris = list(new_files.values())
        records = landing.read_files(
            spark, self.landing_dir, self.feed, uris, self.dialect
        )
        metrics = Observation()
        observed_df = records.observe(
            metrics,
            count_if(isnull(MALFORMED)).alias("rows"),
            count(MALFORMED).alias("skipped"),
        )
        load_ts = timestamp_literal(self.load_time or utc_now())
        df = landing.filter_well_formed(observed_df).withColumn(LOAD_TS, load_ts)
        bronze.append_load(
            self.warehouse.bronze_dir, table, df, bronze.path_table(spark, new_files)
        )
        self.tally.update(files=len(new_files), **metrics.get)
        if metrics.get["skipped"]:
            logger.warning(
                "%s skipped %d malformed records", table, metrics.get["skipped"]
            )


def ingest(
    warehouse: Warehouse,
    landing_dir: str,
    feeds: Iterable[str] = FEED_COLUMNS,
    *,
    dialect: CsvDialect = DEFAULT_DIALECT,
    load_time: datetime | None = None,
) -> list[TaskRun]:
    """Load each feed's newly landed files concurrently and log the task results.

    Raises if the landing directory has no feeds. A feed whose named file is missing is logged as
    skipped.
    """
    landing.landed_feeds(warehouse.spark, landing_dir, dialect)
    return [
        run
        for _, run in _run_loaders(warehouse, landing_dir, feeds, dialect, load_time)
    ]


def load_named_files(
    warehouse: Warehouse,
    landing_dir: str,
    dialect: CsvDialect,
    load_time: datetime | None = None,
) -> DataFrame:
    """Load the file that ``dialect`` specifies for each feed and return a summary per table.

    ``status`` is ``missing``, ``already_loaded`` or ``loaded``. ``rows_loaded`` and
    ``records_skipped`` cover this run; ``table_rows`` and ``text_length`` cover the whole table.
    """
    outcomes = _run_loaders(
        warehouse, landing_dir, dialect.file_names, dialect, load_time
    )
    require_success(run for _, run in outcomes)

    def summarize_load(loader: FeedLoader, run: TaskRun) -> DataFrame:
        load_status = "loaded" if loader.tally["files"] else "already_loaded"
        row_length = length(concat_ws("", *FEED_COLUMNS[loader.feed]))
        return warehouse.read(run.name).agg(
            lit(run.name).alias("table_name"),
            lit("missing" if run.state == SKIPPED else load_status).alias("status"),
            lit(loader.tally["rows"]).cast("bigint").alias("rows_loaded"),
            lit(loader.tally["skipped"]).cast("bigint").alias("records_skipped"),
            count("*").alias("table_rows"),
            zeroifnull(F.sum(row_length)).alias("text_length"),
        )

    summary = union_by_name(summarize_load(*outcome) for outcome in outcomes)
    return literal_table(warehouse.spark, summary.collect(), summary.schema)


def summarize_loaded_files(warehouse: Warehouse) -> DataFrame:
    """Return the table, row count and null field count for each file loaded into bronze."""

    def count_nulls_per_row(feed: str) -> DataFrame:
        table = bronze_name(feed)
        return bronze.read_with_source_file(
            warehouse.spark, warehouse.bronze_dir, table
        ).select(
            col(SOURCE_FILE).alias("file_path"),
            lit(table).alias("table_name"),
            sum(isnull(name).cast("int") for name in FEED_COLUMNS[feed]).alias(
                "null_fields"
            ),
        )

    return (
        union_by_name(map(count_nulls_per_row, FEED_COLUMNS))
        .groupBy("file_path", "table_name")
        .agg(count("*").alias("rows_loaded"), F.sum("null_fields").alias("null_fields"))
    )


def _run_loaders(
    warehouse: Warehouse,
    landing_dir: str,
    feeds: Iterable[str],
    dialect: CsvDialect,
    load_time: datetime | None,
) -> list[tuple[FeedLoader, TaskRun]]:
    warehouse.create_tables()
    load_time = load_time or utc_now()
    loaders = [
        FeedLoader(warehouse, landing_dir, feed, dialect, load_time) for feed in feeds
    ]
    tasks = {bronze_name(loader.feed): loader.catch_up for loader in loaders}
    return list(zip(loaders, run_tasks(warehouse, tasks, load_time), strict=True))
