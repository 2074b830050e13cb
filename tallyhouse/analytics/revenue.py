"""Revenue analytics by time, category and location."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    col,
    count,
    count_if,
    date_add,
    grouping,
    inline,
    isnotnull,
    lag,
    lead,
    least,
    lit,
    struct,
    to_date,
    when,
)

from tallyhouse.functions import money
from tallyhouse.functions.times import month_start
from tallyhouse.operators.calendar import daily_series, trailing_days_window
from tallyhouse.operators.joins import lookup
from tallyhouse.plans import gold
from tallyhouse.plans.marketplace import Marketplace

_ACTIVE_WINDOW_DAYS = 28


def revenue_rolling_trend(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Return the daily report's revenue, gap-filled, with rolling sums and active customer counts.

    A customer is active from a purchase for 28 days or until their next purchase. These intervals
    never overlap, so a running sum of start (+1) and end (-1) events is the exact distinct count.
    Purchases are pre-aggregated to one row per customer and day to bound window partition sizes.
    """
    marketplace = Marketplace(spark, bronze_dir)
    orders = gold.delivered(marketplace.order_rows).dropna(subset="purchase_ts")
    daily_purchases = (
        gold.purchases(orders, marketplace.items)
        .groupBy("customer_id", to_date("purchase_ts").alias("order_date"))
        .agg(money.sum_amounts(col("value")).alias("value"))
    )
    window = Window.partitionBy("customer_id").orderBy("order_date")
    expiry = least(
        lead("order_date").over(window), date_add("order_date", _ACTIVE_WINDOW_DAYS)
    )
    has_customer = isnotnull("customer_id").cast("int")
    start = struct(
        "order_date", has_customer.alias("active"), "value", lit(1).alias("visits")
    )
    null_cols = [lit(None).alias(name) for name in ("value", "visits")]
    end = struct(
        col("lapses").alias("order_date"), (-has_customer).alias("active"), *null_cols
    )
    deltas = daily_purchases.withColumn("lapses", expiry).select(
        inline(array(start, end))
    )
    series = daily_series(
        deltas.select("*", "value.*").drop("value"), "order_date", span="visits"
    )
    series = series.withColumn("revenue", money.round_amount(struct(*money.FIELDS)))

    def sum_revenue(num_days: int | None) -> Column:
        trailing_window = trailing_days_window("order_date", num_days)
        return money.amount_to_double(
            money.sum_amounts(money.amount("revenue"), trailing_window)
        )

    window_sizes = {"revenue_7d": 7, "revenue_28d": 28, "revenue_to_date": None}
    return series.select(
        "order_date",
        "revenue",
        *(sum_revenue(num_days).alias(name) for name, num_days in window_sizes.items()),
        F.sum("active").over(trailing_days_window("order_date")).alias("customers_28d"),
    )


def category_sales(marketplace: Marketplace) -> DataFrame:
    """Return ``purchase_ts`` and ``revenue`` excluding freight per delivered order and category."""
    grouped_items = marketplace.categorized_items.groupBy("order_id", "category")
    orders = (
        gold.delivered(marketplace.placed_orders)
        .select("order_id", "purchase_ts")
        .dropna()
    )
    return lookup(
        grouped_items.agg(F.sum("price").alias("revenue")), orders, "order_id"
    )


def category_monthly_revenue(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Compute monthly orders, revenue, revenue share and month-over-month ratio per category."""
    monthly = (
        category_sales(Marketplace(spark, bronze_dir))
        .groupBy(month_start("purchase_ts").alias("order_month"), "category")
        .agg(count("*").alias("total_orders"), F.sum("revenue").alias("revenue"))
    )
    category_window = Window.partitionBy("category").orderBy("order_month")
    is_consecutive = lag("order_month").over(category_window) == add_months(
        "order_month", -1
    )
    share = monthly.revenue / F.sum("revenue").over(Window.partitionBy("order_month"))
    growth = when(
        is_consecutive, monthly.revenue / lag("revenue").over(category_window)
    )
    return monthly.withColumns({"month_share": share, "growth": growth})


def revenue_cube(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Build a cube of items, distinct orders and revenue by month, customer state and category.

    ``rollup_level`` is a bitmask of the rolled-up dimensions: month = 4, state = 2, category = 1.

    An order has one month and one state but can span several categories. Pre-aggregating to one row
    per order and category, plus one total row per order, makes order counts additive. The cube then
    expands a few aggregated rows instead of making eight copies of every line item.
    """
    marketplace = Marketplace(spark, bronze_dir)
    delivered = gold.delivered(marketplace.placed_orders)
    orders = lookup(delivered, marketplace.customer_locations, "customer_id", "left")
    order_subtotals = marketplace.categorized_items.groupingSets(
        [["order_id", "category"], ["order_id"]], "order_id", "category"
    ).agg(
        grouping("category").alias("all_categories"),
        count("*").alias("item_count"),
        lit(1).alias("total_orders"),
        F.sum("total_value").alias("revenue"),
    )
    measures = ["item_count", "total_orders", "revenue"]
    sum_exprs = [F.sum(name).alias(name) for name in measures]
    category_cols = ["category", "all_categories"]
    base_cells = (
        lookup(order_subtotals, orders, "order_id")
        .groupBy(
            month_start("purchase_ts").alias("order_month"), "state", *category_cols
        )
        .agg(*sum_exprs)
    )
    dimension_sets = (["order_month", "state"], ["order_month"], ["state"], [])
    grouping_sets = [[*dimensions, *category_cols] for dimensions in dimension_sets]
    level = 4 * grouping("order_month") + 2 * grouping("state") + col("all_categories")
    return (
        base_cells.groupingSets(grouping_sets, *grouping_sets[0])
        .agg(level.cast("bigint").alias("rollup_level"), *sum_exprs)
        .select("rollup_level", "order_month", "state", "category", *measures)
    )


def revenue_by_location_at_purchase(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Aggregate delivered orders and revenue by the customer's location at purchase time.

    ``moved_orders`` counts orders whose customer has moved since the purchase.
    """
    marketplace = Marketplace(spark, bronze_dir)
    order_values = marketplace.items.groupBy("order_id").agg(
        F.sum("total_value").alias("value")
    )
    sales = gold.delivered(marketplace.placed_orders).join(order_values, "order_id")
    return (
        marketplace.with_home_at_purchase(sales)
        .groupBy("state", "city")
        .agg(
            count("*").alias("total_orders"),
            count_if(~col("is_current_home")).alias("moved_orders"),
            F.sum("value").alias("revenue"),
        )
    )
