"""Order, payment and delivery analytics."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    col,
    count,
    count_distinct,
    count_if,
    floor,
    greatest,
    isnotnull,
    isnull,
    to_date,
    try_divide,
    when,
)

from tallyhouse.functions.money import exact_sum, sum_amounts, amount_to_double
from tallyhouse.functions.times import (
    SECONDS_PER_DAY,
    days_between,
    month_start,
    seconds_between,
)
from tallyhouse.operators.calendar import daily_series, trailing_days_window
from tallyhouse.operators.history import START, Scd2Dimension
from tallyhouse.operators.joins import join_null_safe, lookup
from tallyhouse.operators.quantiles import nearest_rank, order_statistics
from tallyhouse.plans import silver
from tallyhouse.plans.marketplace import Marketplace
from tallyhouse.schemas import LOAD_TS
from tallyhouse.sources.scratch import materialize

_UNFULFILLABLE_STATUSES = ("canceled", "unavailable")
_STATUS_HISTORY = Scd2Dimension(key="order_id", tracked=("order_status",))


def order_summary(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Return one wide row per order, aggregating items, payments and reviews before joining."""
    marketplace = Marketplace(spark, bronze_dir)
    items = marketplace.items.groupBy("order_id").agg(
        count("*").alias("item_count"),
        count_distinct("seller_id").alias("seller_count"),
        F.sum("total_value").alias("items_value"),
    )
    payments = marketplace.payments.groupBy("order_id").agg(
        count("*").alias("payment_count"), F.sum("payment_value").alias("paid_value")
    )
    reviews = marketplace.reviews.groupBy("order_id").agg(
        count("*").alias("review_count"), avg("review_score").alias("avg_review_score")
    )
    order_cols = ["order_id", "customer_id", "order_status", "purchase_ts", "is_late"]
    return (
        marketplace.orders.select(*order_cols)
        .join(items, "order_id", "left")
        .join(payments, "order_id", "left")
        .join(reviews, "order_id", "left")
        .fillna(0, ["item_count", "seller_count", "payment_count", "review_count"])
    )


def daily_order_kpis(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Compute daily revenue, mean and exact median order value, and late rate of delivered orders.

    Each order counts once, whereas the daily gold report weights the same metrics by line item.
    """
    marketplace = Marketplace(spark, bronze_dir)
    order_values = marketplace.items.groupBy("order_id").agg(
        F.sum("total_value").alias("value")
    )
    counts = materialize(
        marketplace.delivered_orders.join(order_values, "order_id")
        .groupBy(to_date("purchase_ts").alias("order_date"), "value")
        .agg(count("*").alias("orders"), count_if("is_late").alias("late"))
    )
    median_ranks = {
        "lower": nearest_rank(50),
        "upper": lambda size: floor(size / 2) + 1,
    }
    medians = order_statistics(counts, ["order_date"], "value", "orders", median_ranks)
    daily_totals = counts.groupBy("order_date").agg(
        F.sum("orders").alias("total_orders"),
        F.sum(counts.value * counts.orders).alias("gross_revenue"),
        F.sum(when(isnotnull("value"), counts.orders)).alias("valued_orders"),
        F.sum("late").alias("late_orders"),
    )
    return join_null_safe(daily_totals, medians, ["order_date"], "left").select(
        "order_date",
        "total_orders",
        "gross_revenue",
        (col("gross_revenue") / col("valued_orders")).alias("avg_order_value"),
        ((col("lower") + col("upper")) / 2).alias("median_order_value"),
        (100 * col("late_orders") / col("total_orders")).alias("late_order_pct"),
    )


def open_orders_daily(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Count orders placed each day and orders still open or overdue at end of day.

    The late flag covers only delivered orders. An order enters and leaves the open and overdue
    counts at most once, so both are running sums of daily deltas. This avoids exploding each order
    into one row per open day.
    """
    orders = Marketplace(spark, bronze_dir).orders
    is_fulfillable = isnull("order_status") | ~col("order_status").isin(
        *_UNFULFILLABLE_STATUSES
    )
    placed_date = to_date("purchase_ts")
    delivered_date = to_date("delivered_ts")
    due_date = _latest_date_or_null(placed_date, to_date("estimated_delivery_ts"))
    dates = orders.filter(isnotnull("purchase_ts") & is_fulfillable).select(
        placed_date.alias("placed"),
        _latest_date_or_null(placed_date, delivered_date).alias("closed"),
        due_date.alias("due"),
        _latest_date_or_null(due_date, delivered_date).alias("cleared"),
    )
    events = dates.unpivot([], dates.columns, "event", "report_date").dropna(
        subset="report_date"
    )
    deltas = events.select(
        "report_date",
        *(when(events.event == name, 1).alias(name) for name in dates.columns),
    )
    cumulative_window = trailing_days_window("report_date")
    return daily_series(deltas, "report_date", span="placed").select(
        "report_date",
        col("placed").alias("placed_orders"),
        F.sum(col("placed") - col("closed"))
        .over(cumulative_window)
        .alias("open_orders"),
        F.sum(col("due") - col("cleared"))
        .over(cumulative_window)
        .alias("overdue_orders"),
    )


def payment_mix_monthly(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Summarize orders, split payments, value and installments by purchase month and method."""
    marketplace = Marketplace(spark, bronze_dir)
    by_method = marketplace.payments.groupBy("order_id", "payment_type").agg(
        exact_sum("payment_value").alias("value"),
        F.sum(col("payment_installments").cast("double")).alias("installments"),
        count("payment_installments").alias("plans"),
    )
    method_counts = by_method.groupBy("order_id").agg(count("*").alias("methods"))
    month = month_start("purchase_ts").alias("order_month")
    order_months = marketplace.placed_orders.select("order_id", month)
    mix = (
        lookup(
            by_method, method_counts.join(order_months, "order_id", "left"), "order_id"
        )
        .groupBy("order_month", "payment_type")
        .agg(
            count("*").alias("order_count"),
            count_if(col("methods") > 1).alias("mixed_order_count"),
            sum_amounts(col("value")).alias("total_value"),
            try_divide(F.sum("installments"), F.sum("plans")).alias("avg_installments"),
        )
    )
    value = amount_to_double(mix.total_value)
    month_total = amount_to_double(
        sum_amounts(mix.total_value, Window.partitionBy("order_month"))
    )
    return mix.withColumns(
        {"total_value": value, "value_share": try_divide(value, month_total)}
    )


def review_score_by_delay(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Summarize review scores and comments by days of delay (rounded up, negative if early)."""
    marketplace = Marketplace(spark, bronze_dir)
    return (
        marketplace.order_reviews.join(marketplace.orders, "order_id")
        .groupBy(ceil("delivery_delay_days").alias("delay_days"))
        .agg(
            F.sum("reviews").alias("review_count"),
            count("*").alias("order_count"),
            F.sum("comments").alias("comment_count"),
            try_divide(F.sum("score"), F.sum("scores")).alias("avg_review_score"),
        )
    )


def delivery_lane_performance(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Summarize orders, late orders and delivery times per lane (seller state to customer state).

    Each order counts once per lane. The median and 90th percentile are exact.
    """
    marketplace = Marketplace(spark, bronze_dir)
    days = seconds_between("purchase_ts", "delivered_ts") / SECONDS_PER_DAY
    orders_with_duration = marketplace.delivered_orders.withColumn("days", days).dropna(
        subset="days"
    )
    destinations = marketplace.customer_locations.withColumnRenamed(
        "state", "customer_state"
    )
    deliveries = lookup(orders_with_duration, destinations, "customer_id", "left")
    origins = lookup(marketplace.items, marketplace.sellers, "seller_id", "left")

    keys = ["seller_state", "customer_state"]
    counts = materialize(
        lookup(
            origins.select("order_id", "seller_state").distinct(),
            deliveries,
            "order_id",
        )
        .groupBy(*keys, "days")
        .agg(count("*").alias("orders"), count_if("is_late").alias("late"))
    )
    lane_stats = counts.groupBy(*keys).agg(
        F.sum("orders").alias("order_count"),
        F.sum("late").alias("late_orders"),
        (F.sum(counts.days * counts.orders) / F.sum("orders")).alias("avg_days"),
    )
    ranks = {"median_days": nearest_rank(50), "p90_days": nearest_rank(90)}
    return join_null_safe(
        lane_stats, order_statistics(counts, keys, "days", "orders", ranks), keys
    )


def order_status_transitions(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Count status transitions between order versions and compute their average duration in days.

    A transition out of ``delivered`` indicates revenue that the gold reports still include.
    """
    orders = silver.clean_orders(Marketplace(spark, bronze_dir).raw("raw_orders"))
    updates = _STATUS_HISTORY.sightings(
        orders.select("order_id", "order_status", LOAD_TS), LOAD_TS
    )
    transitions = _STATUS_HISTORY.changes(materialize(_STATUS_HISTORY.build(updates)))
    status_cols = [
        col(f"{side}.order_status").alias(f"{side}_status") for side in ("from", "to")
    ]
    return transitions.groupBy(*status_cols).agg(
        count("*").alias("transition_count"),
        avg(days_between(f"from.{START}", "changed_at")).alias("avg_days"),
    )


def _latest_date_or_null(left: Column, right: Column) -> Column:
    """Return the later of two dates, or null if either is null."""
    return when(left.isNotNull() & right.isNotNull(), greatest(left, right))
