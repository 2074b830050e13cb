"""Drill-down queries on the orders, line items, payments and reviews behind the gold metrics."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    desc_nulls_first,
    isnotnull,
    isnull,
    lit,
)

from tallyhouse.functions.money import amount, exact_sum, round_amount, rounded_ratio
from tallyhouse.functions.times import (
    days_between,
    day_start,
    month_start,
    resolve_reporting_date,
)
from tallyhouse.operators.joins import lookup
from tallyhouse.operators.rows import union_by_name
from tallyhouse.plans import gold
from tallyhouse.plans.marketplace import Marketplace
from tallyhouse.plans.reports import CUSTOMER_SEGMENTS


def delivered_order_rows(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Return the delivered order rows that feed the daily and product reports."""
    return gold.delivered(Marketplace(spark, bronze_dir).order_rows)


def order_lateness(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Return each order's estimated and actual delivery timestamps, delay and late flag."""
    return Marketplace(spark, bronze_dir).orders.select(
        "order_id",
        "estimated_delivery_ts",
        "delivered_ts",
        "delivery_delay_days",
        "is_late",
    )


def order_durations(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Compute the days from purchase to approval and to delivery for each order."""
    return Marketplace(spark, bronze_dir).orders.select(
        "order_id",
        days_between("purchase_ts", "approved_ts").alias("days_to_approve"),
        days_between("purchase_ts", "delivered_ts").alias("days_to_deliver"),
    )


def status_conflicts(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Find order rows whose status contradicts the presence or absence of a delivery timestamp."""
    status = col("order_status")
    has_delivery_ts = isnotnull("delivered_ts")
    has_conflict = ((status == "delivered") & ~has_delivery_ts) | (
        (status != "delivered") & has_delivery_ts
    )
    orders_df = Marketplace(spark, bronze_dir).order_rows
    return orders_df.filter(has_conflict).select(
        "order_id", "order_status", "delivered_ts"
    )


def undelivered_order_ages(
    spark: SparkSession, bronze_dir: str, as_of: date | None = None
) -> DataFrame:
    """Return orders with no delivery timestamp and their age in calendar days since purchase."""
    undelivered_df = Marketplace(spark, bronze_dir).orders.filter(
        isnull("delivered_ts")
    )
    age_days = datediff(lit(resolve_reporting_date(as_of)), "purchase_ts").cast(
        "bigint"
    )
    return undelivered_df.select("order_id", "order_status", age_days.alias("age_days"))


def purchase_log(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Return all orders sorted by ascending purchase timestamp, nulls last."""
    orders_df = Marketplace(spark, bronze_dir).placed_orders
    purchases_df = orders_df.select("purchase_ts", "order_id", "customer_id")
    return purchases_df.orderBy(asc_nulls_last("purchase_ts"), "order_id")


def orders_per_day(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Count orders of any status per day; the daily report counts only delivered orders."""
    orders_df = Marketplace(spark, bronze_dir).placed_orders
    by_day = orders_df.groupBy(day_start("purchase_ts").alias("order_date"))
    return by_day.agg(count("*").alias("order_count"))


def monthly_order_statuses(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Count orders by purchase month and latest status."""
    orders_df = Marketplace(spark, bronze_dir).placed_orders
    by_month_status = orders_df.groupBy(
        month_start("purchase_ts").alias("order_month"), "order_status"
    )
    return by_month_status.agg(count("*").alias("order_count"))


def monthly_late_orders(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Count late and on-time orders by purchase month."""
    orders_df = Marketplace(spark, bronze_dir).orders
    return orders_df.groupBy(month_start("purchase_ts").alias("order_month")).agg(
        count_if("is_late").alias("late_orders"),
        count_if(orders_df.delivery_delay_days <= 0).alias("timely_orders"),
    )


def lifecycle_completeness(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Count the non-null values of each lifecycle timestamp by order status."""
    timestamp_cols = (
        "purchase_ts",
        "approved_ts",
        "delivered_ts",
        "estimated_delivery_ts",
    )
    non_null_counts = [count(name).alias(f"with_{name}") for name in timestamp_cols]
    by_status = Marketplace(spark, bronze_dir).order_rows.groupBy("order_status")
    return by_status.agg(count("*").alias("row_count"), *non_null_counts)


def last_purchases(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Return the timestamp of each customer's latest purchase with line items, used for recency."""
    marketplace = Marketplace(spark, bronze_dir)
    purchases_df = gold.purchases(marketplace.order_rows, marketplace.items)
    by_customer = purchases_df.dropna(subset="customer_id").groupBy("customer_id")
    return by_customer.agg(F.max("purchase_ts").alias("last_purchase_ts"))


def segment_sizes(
    spark: SparkSession, bronze_dir: str, as_of: date | None = None
) -> DataFrame:
    """Return the customer count and total spend of each segment."""
    customers_df = CUSTOMER_SEGMENTS.build(Marketplace(spark, bronze_dir).table, as_of)
    return customers_df.groupBy("segment").agg(
        count("*").alias("customer_count"),
        round_amount(exact_sum("monetary")).alias("spend"),
    )


def line_costs(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Return each line item's total and its freight as a percentage of price."""
    items_df = Marketplace(spark, bronze_dir).items
    freight_pct = (100 * items_df.freight_value / items_df.price).alias("freight_pct")
    return items_df.select("order_id", "order_item_id", "total_value", freight_pct)


def lines_with_buyers(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Join line items to their order status and customer, dropping unmatched items."""
    marketplace = Marketplace(spark, bronze_dir)
    orders_df = lookup(
        marketplace.placed_orders, marketplace.customer_locations, "customer_id"
    )
    return lookup(marketplace.items, orders_df, "order_id").select(
        "order_id",
        "order_item_id",
        "total_value",
        "order_status",
        "customer_id",
        "state",
    )


def sales_by_seller_state(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Aggregate line item count and value by seller state, for known sellers only."""
    marketplace = Marketplace(spark, bronze_dir)
    by_state = lookup(marketplace.items, marketplace.sellers, "seller_id").groupBy(
        "seller_state"
    )
    total_value = round_amount(exact_sum("total_value")).alias("value")
    return by_state.agg(count("*").alias("line_count"), total_value)


def seller_takings(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Return each seller's revenue, split into goods and freight."""
    by_seller = Marketplace(spark, bronze_dir).items.groupBy("seller_id")
    return by_seller.agg(
        round_amount(exact_sum("price")).alias("goods"),
        round_amount(exact_sum("freight_value")).alias("freight"),
    )


def seller_reach(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Count distinct orders and products per seller."""
    by_seller = Marketplace(spark, bronze_dir).items.groupBy("seller_id")
    return by_seller.agg(
        count_distinct("order_id").alias("order_count"),
        count_distinct("product_id").alias("product_count"),
    )


def order_ledger(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Union all order charges and payments into a single ledger."""
    marketplace = Marketplace(spark, bronze_dir)
    sources = {
        "charge": (marketplace.items, "total_value"),
        "payment": (marketplace.payments, "payment_value"),
    }
    return union_by_name(
        df.select(
            "order_id", lit(entry_type).alias("entry"), col(amount_col).alias("amount")
        )
        for entry_type, (df, amount_col) in sources.items()
    )


def payments_by_value(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Return all payments sorted by descending value, nulls first."""
    payments_df = Marketplace(spark, bronze_dir).payments
    # Also sort by file row index so duplicate payments can span partitions, which avoids skew.
    return payments_df.orderBy(
        desc_nulls_first("payment_value"), "order_id", "_metadata.row_index"
    )


def installment_amounts(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Compute each payment's amount per installment, or null if it has no installments."""
    payments_df = Marketplace(spark, bronze_dir).payments
    installment_value = rounded_ratio(
        amount("payment_value"), payments_df.payment_installments
    )
    return payments_df.select(
        "order_id", "payment_sequential", installment_value.alias("installment_value")
    )


def order_scores(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Count reviews by order and score, with nulls for orders that have no reviews."""
    marketplace = Marketplace(spark, bronze_dir)
    by_order_score = marketplace.reviews.groupBy("order_id", "review_score")
    counts_df = by_order_score.agg(count("*").alias("review_count"))
    return marketplace.orders.select("order_id").join(counts_df, "order_id", "left")


def monthly_review_scores(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Compute the average review score by review creation month."""
    reviews_df = Marketplace(spark, bronze_dir).reviews
    by_month = reviews_df.groupBy(
        month_start("review_creation_ts").alias("review_month")
    )
    avg_score = rounded_ratio(exact_sum("review_score"), count("review_score"))
    return by_month.agg(avg_score.alias("avg_review_score"))
