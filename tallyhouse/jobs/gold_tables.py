"""Publish gold reports directly from a bronze directory, without persisting silver.

Each call overwrites the stored report in ``warehouse_dir`` and returns its rows. If
``warehouse_dir`` is omitted, the report is stored in the session's shared checkpoint directory.
"""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators.rows import row_counts
from tallyhouse.plans import reports
from tallyhouse.plans.marketplace import Marketplace
from tallyhouse.plans.reports import REPORTS, Report
from tallyhouse.session import run_concurrently
from tallyhouse.sources.published import republish
from tallyhouse.sources.warehouse import Warehouse


def publish_from_bronze(
    warehouse: Warehouse, report: Report, as_of: date | None = None
) -> None:
    """Rebuild and overwrite a report from all bronze data. ``as_of`` defaults to today."""
    marketplace = Marketplace(warehouse.spark, warehouse.bronze_dir)
    warehouse.gold(report.name).replace(report.build(marketplace.table, as_of))
    republish(warehouse, [report.name])


def rpt_daily_revenue(
    spark: SparkSession, bronze_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Publish order, customer, revenue and delay metrics for delivered orders by purchase date."""
    return _publish_report(reports.DAILY_REVENUE, spark, bronze_dir, warehouse_dir)


def rpt_product_performance(
    spark: SparkSession, bronze_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Publish orders, revenue, average price and reviews per product, highest revenue first."""
    return _publish_report(
        reports.PRODUCT_PERFORMANCE, spark, bronze_dir, warehouse_dir
    )


def rpt_payment_analysis(
    spark: SparkSession, bronze_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Publish orders, total value and averages per payment method, highest value first."""
    return _publish_report(reports.PAYMENT_ANALYSIS, spark, bronze_dir, warehouse_dir)


def rpt_seller_performance(
    spark: SparkSession, bronze_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Publish orders, revenue, average score and late items per seller, highest revenue first."""
    return _publish_report(reports.SELLER_PERFORMANCE, spark, bronze_dir, warehouse_dir)


def rpt_customer_segments(
    spark: SparkSession,
    bronze_dir: str,
    warehouse_dir: str | None = None,
    as_of: date | None = None,
) -> DataFrame:
    """Publish each customer's RFM metrics and segment on ``as_of``, which defaults to today."""
    warehouse = Warehouse.open(spark, warehouse_dir, bronze_dir=bronze_dir)
    publish_from_bronze(warehouse, reports.CUSTOMER_SEGMENTS, as_of)
    return warehouse.read(reports.CUSTOMER_SEGMENTS.name)


def gold_row_counts(
    spark: SparkSession, bronze_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return the row count of each stored report, publishing any missing reports first."""
    warehouse = Warehouse.open(spark, warehouse_dir, bronze_dir=bronze_dir)
    missing = [
        report for report in REPORTS if not warehouse.gold(report.name).versions()
    ]
    run_concurrently(spark, partial(publish_from_bronze, warehouse), missing)
    return row_counts({report.name: warehouse.read(report.name) for report in REPORTS})


def _publish_report(
    report: Report, spark: SparkSession, bronze_dir: str, warehouse_dir: str | None
) -> DataFrame:
    warehouse = Warehouse.open(spark, warehouse_dir, bronze_dir=bronze_dir)
    publish_from_bronze(warehouse, report)
    return report.in_order(warehouse.read(report.name))
