"""The six incremental loads from bronze to silver.

A streaming query records each new file of a load's bronze table in an arrivals log. A run processes
all pending files as one batch, including after a failure, and commits it with the latest arrivals
version. That version is the load's offset, so the offset and the rows are committed atomically.
"""

from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass, replace
from datetime import datetime
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit, timestamp_millis

from tallyhouse.functions.times import timestamp_literal, utc_now
from tallyhouse.jobs.run_log import TaskRun, run_tasks
from tallyhouse.operators.gathering import copartition
from tallyhouse.operators.history import CURRENT, START
from tallyhouse.operators.joins import join_null_safe, filter_by_keys, stored_keys
from tallyhouse.operators.rows import union_by_name
from tallyhouse.plans import silver
from tallyhouse.schemas import LOAD_TS, STRING, LONG, table_schema
from tallyhouse.sources.arrivals import stream_new_files
from tallyhouse.sources.bronze import stream_location
from tallyhouse.sources.scratch import materialized
from tallyhouse.sources.tables import Table
from tallyhouse.sources.warehouse import Warehouse
from tallyhouse.streaming.batches import process_pending_batches

_ARRIVALS_SCHEMA = table_schema(uri=STRING, modified=LONG)


class ValueParseError(ValueError):
    """Raised when a strict load cannot parse a value as its column's type."""


class WriteContext(NamedTuple):
    """The warehouse, target table, version and run time of a batch write."""

    warehouse: Warehouse
    target: Table
    version: int
    run_time: datetime


def _append(rows: DataFrame, write: WriteContext) -> int:
    write.target.append(
        rows.withColumn("dw_load_ts", timestamp_literal(write.run_time)), write.version
    )
    return write.target.read_added([write.version]).count()


def _merge_customers(rows: DataFrame, write: WriteContext) -> int:
    _, target, version, run_time = write
    with materialized(rows, compact=True) as batch_df:
        existing_df = target.read_matching(batch_df, target.key)
        target.upsert(
            silver.CUSTOMER_HISTORY.merged_keys(existing_df, batch_df, run_time),
            version,
        )
    return target.read_added([version]).filter(CURRENT).count()


def _backfill_customers(rows: DataFrame, write: WriteContext) -> int:
    """Rebuild history for the batch's customers from all their bronze rows, including late data."""
    warehouse, target, version, _ = write
    if not target.versions():
        target.upsert(_build_customer_history(rows), version)
        return target.read().count()
    with stored_keys(rows, target.key) as keys_df:
        existing_df = target.read_matching(keys_df, target.key)
        bronze_df = filter_by_keys(warehouse.read("raw_customers"), keys_df, target.key)
        target.upsert(
            silver.CUSTOMER_HISTORY.build(silver.customer_observations(bronze_df)),
            version,
        )
        rebuilt_df = target.read_added([version])
        return join_null_safe(
            rebuilt_df, existing_df, [*target.key, START], "anti"
        ).count()


def _build_customer_history(customers_df: DataFrame) -> DataFrame:
    history = silver.CUSTOMER_HISTORY
    splits = copartition([customers_df], history.key)
    return union_by_name(
        history.build(history.sightings(*split.tables, LOAD_TS)) for split in splits
    )


@dataclass(frozen=True)
class SilverLoad:
    """The incremental load definition for one silver table.

    Attributes:
        source: The bronze source table.
        task: The task name in the run log.
        transform: Cleans a source batch. Also receives each table in ``lookups`` in full.
        store: Writes a cleaned batch and returns the number of rows added.
    """

    table: str
    source: str
    task: str
    transform: Callable[..., DataFrame]
    lookups: tuple[str, ...] = ()
    store: Callable[[DataFrame, WriteContext], int] = _append

    def run(
        self,
        warehouse: Warehouse,
        *,
        strict: bool = False,
        run_time: datetime | None = None,
    ) -> int:
        """Load the pending bronze rows and return the number of silver rows added.

        Unparseable values become null. If ``strict``, they raise ``ValueParseError`` instead:
        nothing is written and the batch stays pending.
        """
        target = warehouse.silver(self.table)
        pending_versions = self._note_arrivals(warehouse, target)
        if not pending_versions:
            return 0
        batch_df = self._rows_of(warehouse, target, pending_versions)
        if strict and self.source in silver.TYPED_TABLES:
            self._require_readable(batch_df)
        cleaned_df = self.transform(batch_df, *map(warehouse.read, self.lookups))
        return self.store(
            cleaned_df,
            WriteContext(
                warehouse, target, pending_versions[-1], run_time or utc_now()
            ),
        )

    def pending_rows(self, warehouse: Warehouse) -> DataFrame:
        """Return the bronze rows that the next run will load, without advancing the offset."""
        target = warehouse.silver(self.table)
        return self._rows_of(warehouse, target, self._note_arrivals(warehouse, target))

    def _note_arrivals(self, warehouse: Warehouse, target: Table) -> range:
        """Record new bronze files in the arrivals log and return all its pending versions."""
        arrivals = target.companion("arrivals", _ARRIVALS_SCHEMA)

        def record_files(files_df: DataFrame, batch_id: int) -> None:
            if not arrivals.holds_batch(batch_id):
                arrivals.append(files_df, batch_id)

        location = stream_location(warehouse.spark, warehouse.bronze_dir, self.source)
        process_pending_batches(
            stream_new_files(warehouse.spark, location), target.checkpoint, record_files
        )
        return range(target.next_version(), arrivals.next_version())

    def _rows_of(
        self, warehouse: Warehouse, target: Table, versions: range
    ) -> DataFrame:
        """Read the files logged in ``versions``, pruning files older than the earliest of them."""
        bronze_df = warehouse.read(self.source)
        if not versions:
            return bronze_df.limit(0)
        files_df = target.companion("arrivals", _ARRIVALS_SCHEMA).read_added(versions)
        if versions.start:
            min_modified = timestamp_millis(
                lit(files_df.orderBy("modified").first().modified)
            )
            bronze_df = bronze_df.filter(
                col("_metadata.file_modification_time") >= min_modified
            )
        with_uri_df = bronze_df.withColumn("uri", col("_metadata.file_path"))
        return with_uri_df.join(files_df, "uri", "semi").drop("uri")

    def _require_readable(self, batch_df: DataFrame) -> None:
        invalid = silver.find_unparseable_values(batch_df).first()
        if invalid:
            raise ValueParseError(
                f"{self.source}.{invalid.column_name} holds {invalid.raw_value!r} in row {invalid.row_id}"
            )


ORDERS = SilverLoad("fact_orders", "raw_orders", "t_fact_orders", silver.order_facts)
ITEMS = SilverLoad(
    "fact_order_items", "raw_order_items", "t_fact_items", silver.item_facts
)
PAYMENTS = SilverLoad(
    "fact_payments", "raw_payments", "t_fact_payments", silver.payment_facts
)
REVIEWS = SilverLoad(
    "fact_reviews", "raw_reviews", "t_fact_reviews", silver.review_facts
)
PRODUCTS = SilverLoad(
    "dim_products",
    "raw_products",
    "t_dim_products",
    silver.product_dimension,
    lookups=("raw_category_translation",),
)
# A daily run sees only each customer's latest location, and changes take effect at the run time.
CUSTOMERS = SilverLoad(
    "dim_customers",
    "raw_customers",
    "t_dim_customers",
    silver.latest_customers,
    store=_merge_customers,
)
# A backfill replays every bronze load at its load timestamp, so location changes between runs are
# preserved and the result does not depend on how the loads were split across runs.
CUSTOMER_BACKFILL = replace(
    CUSTOMERS, transform=silver.clean_customers, store=_backfill_customers
)

DAILY_LOADS = (ORDERS, ITEMS, PAYMENTS, REVIEWS, CUSTOMERS, PRODUCTS)
BACKFILL_LOADS = (ORDERS, ITEMS, PAYMENTS, REVIEWS, CUSTOMER_BACKFILL, PRODUCTS)


def refresh_silver(
    warehouse: Warehouse,
    loads: Iterable[SilverLoad] = DAILY_LOADS,
    *,
    strict: bool = False,
    run_time: datetime | None = None,
) -> dict[str, TaskRun]:
    """Run the loads concurrently, log them, and return their results keyed by table name."""
    loads, run_time = list(loads), run_time or utc_now()
    tasks = {
        load.task: partial(load.run, warehouse, strict=strict, run_time=run_time)
        for load in loads
    }
    runs = run_tasks(warehouse, tasks, run_time)
    return {load.table: run for load, run in zip(loads, runs, strict=True)}


def summarize_loads(warehouse: Warehouse, runs: Mapping[str, TaskRun]) -> DataFrame:
    """Return the loaded and total row counts for each table in a refresh's ``runs``."""
    return union_by_name(
        warehouse.read(table).agg(
            lit(table).alias("table_name"),
            lit(run.rows_loaded).cast("bigint").alias("rows_loaded"),
            count("*").alias("table_rows"),
        )
        for table, run in runs.items()
    )
