"""Test that sketch estimates stay within their error bounds relative to exact results."""

from collections import Counter, defaultdict
from datetime import date

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_add, length, lit

from tallyhouse.analytics import sketches
from tallyhouse.definitions import inline_dependencies
from tests.compare import collect_rows, run_sql


@pytest.fixture(params=["large", "awkward", "empty"])
def folder(request, samples, awkward_dir, empty_dir):
    return {**samples, "awkward": awkward_dir, "empty": empty_dir}[request.param]


def run_reference_sql(sql, bronze_dir):
    return run_sql(inline_dependencies(sql), bronze_dir)[1]


def test_approx_distinct_counts_per_period_are_within_tolerance(spark, folder):
    sql = """SELECT purchase_ts::DATE, order_id, customer_id
        FROM fact_orders SEMI JOIN fact_order_items USING (order_id)
        WHERE order_status = 'delivered' AND purchase_ts IS NOT NULL"""
    orders = defaultdict(set)
    customers = defaultdict(set)
    for day, order_id, customer_id in run_reference_sql(sql, folder):
        for period in [("day", day), ("month", day.replace(day=1)), ("all", None)]:
            orders[period].add(order_id)
            customers[period].add(customer_id)
    estimates = sketches.approx_unique_customers(spark, folder).collect()
    assert {row[:2]: row[2:] for row in estimates} == {
        period: pytest.approx(
            (len(orders[period]), len(customers[period] - {None})), 0.05, abs=2
        )
        for period in orders
    }


def test_daily_sketches_have_bounded_size_and_merge_without_double_counting(spark):
    orders_df = spark.range(600_000).select(
        col("id").cast("string").alias("order_id"),
        (col("id") % 200_000).cast("string").alias("customer_id"),
        lit("delivered").alias("order_status"),
        date_add(lit(date(2024, 1, 1)), (col("id") % 3).cast("int")).alias(
            "purchase_ts"
        ),
    )
    daily_df = sketches.daily_sketches(orders_df, orders_df)
    assert daily_df.agg(F.max(length("orders"))).first()[0] < 300_000
    overall = (
        sketches.estimate_distinct_per_period(daily_df)
        .filter("period_type = 'all'")
        .first()
    )
    assert overall[2:] == pytest.approx((600_000, 200_000), rel=0.05)


def test_approx_delay_percentiles_are_within_rank_error(spark, folder):
    sql = """SELECT date_trunc('month', purchase_ts)::DATE, list(delivery_delay_days)
        FROM fact_orders WHERE order_status = 'delivered' AND delivery_delay_days IS NOT NULL
        GROUP BY ALL"""
    delays = dict(run_reference_sql(sql, folder))
    estimates = collect_rows(sketches.approx_delay_percentiles(spark, folder))
    assert {row[0]: row[1] for row in estimates} == {
        month: len(delays[month]) for month in delays
    }
    for month, count, *values in estimates:
        for quantile, value in zip((0.5, 0.9, 0.99), values):
            assert (
                sum(delay < value for delay in delays[month])
                <= (quantile + 0.005) * count + 1
            )
            assert (
                sum(delay <= value for delay in delays[month])
                >= (quantile - 0.005) * count - 1
            )


def test_approx_top_products_finds_heavy_hitters_within_tolerance(spark, folder):
    items = run_reference_sql(
        "SELECT product_id FROM fact_order_items WHERE product_id IS NOT NULL", folder
    )
    exact_units = Counter(product for (product,) in items)
    total = len(items)
    estimates = {
        row[0]: row for row in sketches.approx_top_products(spark, folder).collect()
    }
    assert {
        product for product in exact_units if exact_units[product] >= 0.002 * total
    } <= estimates.keys()
    for product, estimate, total_units in estimates.values():
        assert (
            exact_units[product]
            >= 0.001 * total
            >= abs(estimate - exact_units[product])
        )
        assert total_units == total
