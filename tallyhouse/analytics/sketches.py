"""Approximate aggregations using compact, mergeable sketches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    count,
    inline,
    isnotnull,
    lit,
    percentile_approx,
    struct,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    to_date,
    trunc,
)

from tallyhouse.functions.times import month_start
from tallyhouse.operators.joins import lookup
from tallyhouse.plans import gold
from tallyhouse.plans.marketplace import Marketplace
from tallyhouse.sources.warehouse import Warehouse

# A theta sketch retains the 2**14 smallest hashes. Counts are exact up to that cardinality and
# have a 0.8% standard error above it.
_SKETCH_LG_K = 14
_PERCENTILE_ACCURACY = 2000


def daily_sketches(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Build order and customer theta sketches per purchase day from delivered orders with items."""
    delivered = gold.delivered(orders).dropna(subset="purchase_ts")
    return (
        lookup(delivered, items.select("order_id").distinct(), "order_id")
        .groupBy(to_date("purchase_ts").alias("day"))
        .agg(
            theta_sketch_agg("order_id", _SKETCH_LG_K).alias("orders"),
            theta_sketch_agg("customer_id", _SKETCH_LG_K).alias("customers"),
        )
    )


def estimate_distinct_per_period(sketches: DataFrame) -> DataFrame:
    """Estimate distinct orders and customers per day, month and overall from ``daily_sketches``."""
    period_starts = {
        "day": col("day"),
        "month": trunc("day", "month"),
        "all": lit(None),
    }
    periods = [
        struct(lit(period_type).alias("period_type"), start.alias("period_start"))
        for period_type, start in period_starts.items()
    ]
    estimates = [
        theta_sketch_estimate(theta_union_agg(name, _SKETCH_LG_K)).alias(
            f"approx_{name}"
        )
        for name in ("orders", "customers")
    ]
    period_sketches = sketches.select(inline(array(*periods)), "orders", "customers")
    return period_sketches.groupBy("period_type", "period_start").agg(*estimates)


def approx_unique_customers(
    spark: SparkSession, bronze_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Estimate distinct orders and customers per day, month and overall.

    Distinct counts are not additive, so daily sketches are merged instead. The sketches are stored
    in the gold layer so later queries can avoid rescanning orders.
    """
    marketplace = Marketplace(spark, bronze_dir)
    sketch_table = Warehouse.open(spark, warehouse_dir).table("gold", "daily_sketches")
    sketch_table.replace(daily_sketches(marketplace.order_rows, marketplace.items))
    return estimate_distinct_per_period(sketch_table.read())


def approx_delay_percentiles(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Estimate p50, p90 and p99 delivery delay per purchase month, within 0.05% rank error."""
    delivered = gold.delivered(Marketplace(spark, bronze_dir).order_rows)
    valid_orders = delivered.dropna(subset="delivery_delay_days")
    percentiles = (50, 90, 99)
    fractions = [pct / 100 for pct in percentiles]
    delays = percentile_approx("delivery_delay_days", fractions, _PERCENTILE_ACCURACY)
    return valid_orders.groupBy(month_start("purchase_ts").alias("order_month")).agg(
        count("*").alias("row_count"),
        *(delays[index].alias(f"p{pct}_days") for index, pct in enumerate(percentiles)),
    )


def approx_top_products(
    spark: SparkSession, bronze_dir: str, share: float = 0.002
) -> DataFrame:
    """Find heavy hitters: all products with at least ``share`` of units sold.

    False positives are possible, but none below ``share / 2``. A single pass builds a
    frequent-items sketch with count error under ``share / 4`` of total units. Only the sketches
    are shuffled, not the product rows.
    """
    items = Marketplace(spark, bronze_dir).items.filter(isnotnull("product_id"))
    k = round(2 / share)
    max_tracked = round(20 / share)
    top_k = call_function("approx_top_k", col("product_id"), lit(k), lit(max_tracked))
    return (
        items.agg(top_k.alias("leaders"), count("*").alias("total_units"))
        .select(inline("leaders").alias("product_id", "approx_units"), "total_units")
        .filter(col("approx_units") >= 0.75 * share * col("total_units"))
    )
