"""Refresh a single silver table from a bronze directory and return its rows.

With a ``warehouse_dir``, each call loads incrementally. Without one, the table is built from
scratch in the session's shared checkpoint directory. With ``strict``, an unparseable value fails
the load and leaves the batch pending instead of becoming null.
"""

import logging

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.jobs import silver_loads
from tallyhouse.sources.published import republish
from tallyhouse.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)


def fact_orders(
    spark: SparkSession,
    bronze_dir: str,
    warehouse_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Load typed orders with their delivery delay and late flag, one row per source row."""
    return _load(silver_loads.ORDERS, spark, bronze_dir, warehouse_dir, strict)


def fact_order_items(
    spark: SparkSession,
    bronze_dir: str,
    warehouse_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Load typed order items that have a positive price, with their total including freight."""
    return _load(silver_loads.ITEMS, spark, bronze_dir, warehouse_dir, strict)


def fact_payments(
    spark: SparkSession,
    bronze_dir: str,
    warehouse_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Load typed payments that have an order ID."""
    return _load(silver_loads.PAYMENTS, spark, bronze_dir, warehouse_dir, strict)


def fact_reviews(
    spark: SparkSession,
    bronze_dir: str,
    warehouse_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Load typed reviews with a comment flag, one row per review per run."""
    return _load(silver_loads.REVIEWS, spark, bronze_dir, warehouse_dir, strict)


def dim_products(
    spark: SparkSession,
    bronze_dir: str,
    warehouse_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Load typed products with English category and volume, one row per product per run."""
    return _load(silver_loads.PRODUCTS, spark, bronze_dir, warehouse_dir, strict)


def dim_customers(
    spark: SparkSession, bronze_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load customer city and state history (SCD Type 2), each version valid from its first load."""
    return _load(
        silver_loads.CUSTOMER_BACKFILL, spark, bronze_dir, warehouse_dir, strict=False
    )


def _load(
    load: silver_loads.SilverLoad,
    spark: SparkSession,
    bronze_dir: str,
    warehouse_dir: str | None,
    strict: bool,
) -> DataFrame:
    warehouse = Warehouse.open(spark, warehouse_dir, bronze_dir=bronze_dir)
    rows_loaded = load.run(warehouse, strict=strict)
    republish(warehouse)
    logger.info("%s loaded %d rows", load.task, rows_loaded)
    return warehouse.read(load.table).drop("dw_load_ts")
