"""Upsert batches of re-sent rows into tables that are not populated by a silver load."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, when, zeroifnull

from tallyhouse.functions.times import utc_now
from tallyhouse.operators.dedup import one_per_key
from tallyhouse.operators.joins import join_null_safe
from tallyhouse.periods import PREVIOUS_REPORTING_DATE
from tallyhouse.plans import silver
from tallyhouse.schemas import CURRENT_ORDERS, LOAD_TS
from tallyhouse.sources.bronze import split_by_load
from tallyhouse.sources.scratch import materialize, materialized
from tallyhouse.sources.tables import KeyedTable
from tallyhouse.sources.warehouse import Warehouse


def current_orders_table(warehouse: Warehouse) -> KeyedTable:
    """Return the current orders table, which has one row per order."""
    return warehouse.keyed_table(
        "silver", "current_orders", CURRENT_ORDERS, ["order_id"]
    )


def merge_orders(table: KeyedTable, raw_orders: DataFrame) -> None:
    """Upsert a batch of orders, writing only the orders present in the batch.

    Of the existing and incoming rows, the one with the latest load time is kept, so merges are
    idempotent and batches can be applied in any order.
    """
    deduplicated = one_per_key(
        silver.clean_orders(raw_orders), table.key, newest=LOAD_TS
    )
    with materialized(deduplicated) as incoming:
        existing = table.read_matching(incoming, table.key).withColumnRenamed(
            "load_ts", LOAD_TS
        )
        latest = silver.latest_orders(
            incoming.union(existing.select(*incoming.columns))
        )
        table.upsert(latest.withColumnRenamed(LOAD_TS, "load_ts"))


def orders_upsert(
    spark: SparkSession,
    bronze_dir: str,
    warehouse_dir: str | None = None,
    since: date = PREVIOUS_REPORTING_DATE,
) -> DataFrame:
    """Upsert the rows loaded on or after ``since`` and return the current row for each order.

    If the table does not exist, it is initialized from the earlier rows.
    """
    warehouse = Warehouse.open(spark, warehouse_dir, bronze_dir=bronze_dir)
    table = current_orders_table(warehouse)
    historical, incoming = split_by_load(warehouse.read("raw_orders"), since)
    if not table.versions():
        merge_orders(table, historical)
    merge_orders(table, incoming)
    return table.read()


def merge_customers(
    table: KeyedTable, raw_customers: DataFrame, run_time: datetime
) -> DataFrame:
    """Merge a batch into the customer dimension, labeling customers as new, moved or unchanged."""
    history = silver.CUSTOMER_HISTORY
    batch = materialize(silver.latest_customers(raw_customers))
    existing = materialize(table.read_matching(batch, ["customer_id"]))
    table.upsert(history.merged_keys(existing, batch, run_time))

    action = col("action")
    version_counts = existing.groupBy("customer_id").agg(count("*").alias("stored"))
    return join_null_safe(
        history.compare(existing, batch), version_counts, ["customer_id"], "left"
    ).select(
        "customer_id",
        when(action == "changed", "moved").otherwise(action).alias("action"),
        col("old.city").alias("old_city"),
        col("old.state").alias("old_state"),
        col("city").alias("new_city"),
        col("state").alias("new_state"),
        (zeroifnull("stored") + (action != "unchanged").cast("int")).alias("versions"),
    )


def customer_merge_actions(
    spark: SparkSession,
    bronze_dir: str,
    warehouse_dir: str | None = None,
    since: date = PREVIOUS_REPORTING_DATE,
    run_time: datetime | None = None,
) -> DataFrame:
    """Merge customers loaded on or after ``since``, labeling each as new, moved or unchanged.

    If the dimension does not exist, it is initialized from the earlier rows.
    """
    warehouse = Warehouse.open(spark, warehouse_dir, bronze_dir=bronze_dir)
    table = warehouse.silver("dim_customers")
    historical, incoming = split_by_load(warehouse.read("raw_customers"), since)
    if not table.versions():
        table.upsert(
            silver.CUSTOMER_HISTORY.build(silver.customer_observations(historical))
        )
    return merge_customers(table, incoming, run_time or utc_now())
