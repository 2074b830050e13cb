"""Seller analytics: performance, revenue concentration and location history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    avg,
    col,
    count,
    count_if,
    desc,
    isnotnull,
    try_divide,
    when,
)

from tallyhouse.functions.money import exact_sum, amount_to_double
from tallyhouse.functions.parsing import parse_time
from tallyhouse.functions.times import SECONDS_PER_HOUR, seconds_between
from tallyhouse.operators.history import Scd2Dimension
from tallyhouse.operators.joins import lookup
from tallyhouse.operators.ranking import rank_with_running_total
from tallyhouse.plans import gold, silver
from tallyhouse.plans.marketplace import Marketplace
from tallyhouse.schemas import LOAD_TS
from tallyhouse.sources.bronze import read_table

_SELLER_HISTORY = Scd2Dimension(
    key="seller_id", tracked=("seller_city", "seller_state")
)


def seller_scorecard(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Summarize delivered orders, late deliveries, revenue and reviews per seller.

    Items are pre-aggregated to avoid double counting. A multi-seller order counts once per seller.
    """
    marketplace = Marketplace(spark, bronze_dir)
    items = marketplace.items.filter(isnotnull("seller_id"))
    parcels = items.groupBy("order_id", "seller_id").agg(
        F.sum("total_value").alias("value")
    )
    orders = marketplace.delivered_orders.join(
        marketplace.order_reviews, "order_id", "left"
    )
    return (
        lookup(parcels, orders.fillna(0, "reviews"), "order_id")
        .groupBy("seller_id")
        .agg(
            count("*").alias("delivered_orders"),
            count_if("is_late").alias("late_orders"),
            (100 * count_if("is_late") / count("*")).alias("late_order_pct"),
            F.sum("value").alias("revenue"),
            F.sum("reviews").alias("review_count"),
            try_divide(F.sum("score"), F.sum("scores")).alias("avg_review"),
        )
    )


def seller_revenue_concentration(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Rank sellers by delivered revenue, excluding freight, and compute their cumulative share."""
    marketplace = Marketplace(spark, bronze_dir)
    items = marketplace.items.filter(isnotnull("seller_id"))
    sales = lookup(items, gold.delivered(marketplace.placed_orders), "order_id")
    sellers = sales.groupBy("seller_id").agg(
        amount_to_double(exact_sum("price")).alias("revenue")
    )
    ranked = rank_with_running_total(
        sellers, [desc("revenue"), asc("seller_id")], "revenue"
    )
    return ranked.select(
        "seller_id",
        "revenue",
        col("rank").alias("seller_rank"),
        try_divide("revenue", "grand_total").alias("revenue_share"),
        try_divide("running_total", "grand_total").alias("cumulative_share"),
    )


def seller_dispatch_compliance(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Count each seller's late carrier handovers and compute their average delay in hours.

    A parcel is one seller's items within an order. Reads from bronze because silver retains neither
    the shipping deadline nor the carrier handover timestamp.
    """
    parcels = (
        read_table(spark, bronze_dir, "raw_order_items")
        .filter(isnotnull("seller_id") & isnotnull("order_id"))
        .groupBy("order_id", "seller_id")
        .agg(F.max(parse_time("shipping_limit_date")).alias("limit"))
    )
    handovers = (
        read_table(spark, bronze_dir, "raw_orders")
        .groupBy("order_id")
        .agg(F.min(parse_time("order_delivered_carrier_date")).alias("handover"))
    )
    delay_hours = seconds_between("limit", "handover") / SECONDS_PER_HOUR
    return (
        lookup(parcels, handovers, "order_id", "left")
        .groupBy("seller_id")
        .agg(
            count("*").alias("parcel_count"),
            count(delay_hours).alias("timed_parcels"),
            count_if(delay_hours > 0).alias("late_parcels"),
            avg(when(delay_hours > 0, delay_hours)).alias("avg_hours_late"),
        )
    )


def seller_location_history(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Build an SCD Type 2 history of seller locations using the same rules as customer history.

    The gold seller report has one row per spelling of a location; this tracks only actual moves.
    """
    sellers = silver.clean_sellers(read_table(spark, bronze_dir, "raw_sellers"))
    return _SELLER_HISTORY.build(_SELLER_HISTORY.sightings(sellers, LOAD_TS))
