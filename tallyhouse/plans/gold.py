"""Aggregation logic for the five gold reports.

The reports are defined over plain joins of silver tables with no uniqueness constraints, so a
duplicated order counts its line items twice, as does an order with two reviews. Running those joins
directly would cause unbounded fan-out. Instead, each side is pre-aggregated by join key and the
duplicate counts become multipliers. This gives the same results without many-to-many joins.

Each report is built in three steps: per-order *contributions*, their aggregated *totals*, and the
final rounded metrics (*figures*). ``plans.reports`` composes the steps.
"""

from dataclasses import replace
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    datediff,
    explode,
    isnotnull,
    isnull,
    lit,
    when,
)

from tallyhouse.functions.money import (
    amount,
    exact_sum,
    round_amount,
    rounded_ratio,
    times,
    sum_integers,
)
from tallyhouse.functions.times import day_start, resolve_reporting_date
from tallyhouse.operators.gathering import Join
from tallyhouse.operators.joins import lookup
from tallyhouse.operators.totals import AggregateSpec

# RFM segmentation thresholds: days since the last purchase, spend, and order count.
RECENT_DAYS = 90
LOYAL_DAYS = 180
CHURN_DAYS = 365
CHAMPION_SPEND = 500
LOYAL_ORDERS = 2

# Each customer has a row per day holding only their order count, so they are counted once even if
# their orders span batches. The daily measures are stored in the row with a null customer_id.
DAILY_TOTALS = AggregateSpec(
    keys=("order_date", "customer_id"),
    sums=("lines", "late_lines", "valued_lines"),
    amounts=("value",),
    distinct={"total_orders": "order_id"},
)
PAYMENT_TOTALS = AggregateSpec(
    keys=("payment_type",),
    sums=("orders", "valued_payments", "installments", "payments_with_installments"),
    amounts=("value",),
)
CUSTOMER_TOTALS = AggregateSpec(
    keys=("customer_id",),
    amounts=("value",),
    distinct={"frequency": "order_id"},
    maxima=("purchase_ts",),
)
_SALES_SUMS = (
    "orders",
    "lines",
    "late_lines",
    "reviewed_lines",
    "scored_lines",
    "score",
)
PRODUCT_TOTALS = AggregateSpec(
    keys=("product_id",), sums=_SALES_SUMS, amounts=("value",)
)
SELLER_TOTALS = AggregateSpec(keys=("seller_id",), sums=_SALES_SUMS, amounts=("value",))


def delivered(orders: DataFrame) -> DataFrame:
    """Filter orders to rows with status ``delivered``."""
    return orders.filter(col("order_status") == "delivered")


def purchases(orders: DataFrame, items: DataFrame, join: Join = lookup) -> DataFrame:
    """Inner-join order rows to their line item count and exact ``value``, including freight."""
    return join(orders, _line_totals(items), "order_id")


def daily_contributions(
    orders: DataFrame, items: DataFrame, join: Join = lookup
) -> DataFrame:
    """Compute each delivered order row's contribution to ``DAILY_TOTALS``."""
    late_lines = when(col("is_late"), col("lines")).otherwise(0)
    sales = purchases(delivered(orders), items, join).select(
        "*",
        day_start("purchase_ts").alias("order_date"),
        late_lines.alias("late_lines"),
        explode(lit([True, False])).alias("for_the_day"),
    )
    measure_cols = (*DAILY_TOTALS.sums, "value")
    return sales.withColumns(
        {name: when(sales.for_the_day, sales[name]) for name in measure_cols}
        | {"customer_id": when(~sales.for_the_day, sales.customer_id)}
    )


def daily_figures(per_customer: DataFrame) -> DataFrame:
    """Compute order count, unique customers and revenue per purchase date.

    ``aov`` and ``late_delivery_pct`` are calculated over line items, not orders.
    """
    daily_spec = replace(DAILY_TOTALS, sums=(*DAILY_TOTALS.sums, "unique_customers"))
    rollup_input = per_customer.withColumns(
        {
            "unique_customers": isnotnull("customer_id").cast("int"),
            "total_orders": when(isnull("customer_id"), col("total_orders")),
        }
    )
    totals = daily_spec.combine(rollup_input, keys=("order_date",))
    return totals.select(
        "order_date",
        "total_orders",
        "unique_customers",
        round_amount(totals.value).alias("gross_revenue"),
        rounded_ratio(totals.value, totals.valued_lines).alias("aov"),
        rounded_ratio(amount("late_lines * 100"), totals.lines).alias(
            "late_delivery_pct"
        ),
    )


def payment_contributions(payments: DataFrame) -> DataFrame:
    """Compute contributions to ``PAYMENT_TOTALS`` per order and payment type."""
    return payments.groupBy("payment_type", "order_id").agg(
        lit(1).alias("orders"),
        exact_sum("payment_value").alias("value"),
        count("payment_value").alias("valued_payments"),
        sum_integers("payment_installments").alias("installments"),
        count("payment_installments").alias("payments_with_installments"),
    )


def payment_figures(totals: DataFrame) -> DataFrame:
    """Compute order count, total value and averages per payment type.

    An order with multiple payment types is counted under each.
    """
    avg_installments = rounded_ratio(
        amount("installments"), totals.payments_with_installments, 1
    )
    return totals.select(
        "payment_type",
        totals.orders.alias("order_count"),
        round_amount(totals.value).alias("total_value"),
        avg_installments.alias("avg_installments"),
        rounded_ratio(totals.value, totals.valued_payments).alias("avg_payment"),
    )


def with_segment(totals: DataFrame, as_of: Column) -> DataFrame:
    """Derive spend, recency and the first matching RFM segment from ``CUSTOMER_TOTALS``."""
    recency = col("recency_days")
    segment = (
        when(
            (recency <= RECENT_DAYS) & (col("monetary") >= CHAMPION_SPEND), "Champions"
        )
        .when((recency <= LOYAL_DAYS) & (col("frequency") >= LOYAL_ORDERS), "Loyal")
        .when(recency <= RECENT_DAYS, "Recent")
        .when(recency > CHURN_DAYS, "Churned")
        .otherwise("At Risk")
    )
    measures = {
        "monetary": round_amount(totals.value),
        "recency_days": datediff(as_of, "purchase_ts").cast("bigint"),
    }
    return (
        totals.withColumns(measures)
        .withColumn("segment", segment)
        .drop("value", "purchase_ts")
    )


def customer_figures(
    totals: DataFrame, customers: DataFrame, as_of: date | None = None
) -> DataFrame:
    """Compute each customer's RFM metrics and segment on ``as_of`` (default: today).

    ``customers`` must have one row per ``customer_id``.
    """
    segments = with_segment(totals, lit(resolve_reporting_date(as_of)))
    return customers.select("customer_id", "city", "state").join(
        segments, "customer_id"
    )


def product_contributions(
    orders: DataFrame, items: DataFrame, reviews: DataFrame, join: Join = lookup
) -> DataFrame:
    """Compute each delivered order's contribution to ``PRODUCT_TOTALS``, excluding freight."""
    return _join_sales(
        _line_totals(items, "product_id", money="price"),
        delivered(orders),
        reviews,
        join,
    )


def product_figures(totals: DataFrame, products: DataFrame) -> DataFrame:
    """Compute order count, revenue, average price and review metrics per product.

    ``review_count`` counts reviewed line items, not distinct reviews.
    """
    dim_counts = products.groupBy("product_id", "category_name_en").agg(
        count("*").alias("listed")
    )
    sales = dim_counts.join(totals, "product_id")
    return sales.select(
        "product_id",
        "category_name_en",
        sales.orders.alias("total_orders"),
        round_amount(times(sales.value, sales.listed)).alias("total_revenue"),
        rounded_ratio(sales.value, sales.lines).alias("avg_price"),
        rounded_ratio(amount("score"), sales.scored_lines).alias("avg_review_score"),
        (sales.reviewed_lines * sales.listed).alias("review_count"),
    )


def seller_contributions(
    orders: DataFrame, items: DataFrame, reviews: DataFrame, join: Join = lookup
) -> DataFrame:
    """Compute contributions to ``SELLER_TOTALS`` for orders of any status, including freight."""
    return _join_sales(_line_totals(items, "seller_id"), orders, reviews, join)


def seller_figures(totals: DataFrame, raw_sellers: DataFrame) -> DataFrame:
    """Compute order count, revenue, average review score and late line items per seller.

    Sellers are read directly from bronze: each spelling of a seller's location produces a separate
    row, and a seller loaded twice is counted twice.
    """
    group_cols = ["seller_id", "seller_city", "seller_state"]
    dim_counts = raw_sellers.groupBy(*group_cols).agg(count("*").alias("listed"))
    sales = dim_counts.join(totals, "seller_id")
    return sales.select(
        *group_cols,
        sales.orders.alias("orders_fulfilled"),
        round_amount(times(sales.value, sales.listed)).alias("total_revenue"),
        rounded_ratio(amount("score"), sales.scored_lines).alias("avg_review"),
        (sales.late_lines * sales.listed).alias("late_deliveries"),
    )


def _line_totals(items: DataFrame, *keys: str, money: str = "total_value") -> DataFrame:
    """Aggregate line count, non-null amount count and exact ``value`` by order and ``keys``."""
    return items.groupBy("order_id", *keys).agg(
        count("*").alias("lines"),
        count(money).alias("valued_lines"),
        exact_sum(money).alias("value"),
    )


def _join_sales(
    lines: DataFrame, orders: DataFrame, reviews: DataFrame, join: Join
) -> DataFrame:
    """Weight ``_line_totals`` by each order's row and review counts to reproduce join fan-out."""
    order_counts = orders.groupBy("order_id").agg(
        count("*").alias("copies"), count_if("is_late").alias("late_copies")
    )
    review_totals = reviews.groupBy("order_id").agg(
        count("*").alias("reviews"),
        count("review_score").alias("scores"),
        sum_integers("review_score").alias("score"),
    )
    weighted = join(
        lines, order_counts.join(review_totals, "order_id", "left"), "order_id"
    )
    review_factor = coalesce("reviews", lit(1))
    line_count = weighted.lines * weighted.copies
    return weighted.withColumns(
        {
            "orders": lit(1),
            "lines": line_count * review_factor,
            "late_lines": weighted.lines * weighted.late_copies * review_factor,
            "reviewed_lines": line_count * coalesce("reviews", lit(0)),
            "scored_lines": line_count * coalesce("scores", lit(0)),
            "score": line_count * weighted.score,
            "value": times(weighted.value, weighted.copies * review_factor),
        }
    )
