"""Reconciliation checks for row counts across layers, order payments and seller revenue."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    lit,
    when,
    zeroifnull,
)

from tallyhouse.functions.money import (
    add_as_decimals,
    exact_sum,
    round_amount,
    sum_amounts,
    times,
)
from tallyhouse.functions.times import timestamp_literal
from tallyhouse.jobs.run_log import FAILED, SUCCEEDED
from tallyhouse.jobs.silver_loads import DAILY_LOADS, SilverLoad
from tallyhouse.operators.joins import lookup
from tallyhouse.operators.rows import union_by_name
from tallyhouse.plans import silver
from tallyhouse.plans.marketplace import Marketplace
from tallyhouse.schemas import LOAD_TS
from tallyhouse.sources.bronze import read_table


def layer_reconciliation(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Break down each table's bronze row count into filtered, deduplicated and silver rows."""
    marketplace = Marketplace(spark, bronze_dir)
    sources = {load.table: marketplace.raw(load.source) for load in DAILY_LOADS}
    accepted = {
        "fact_orders": marketplace.order_rows,
        "fact_order_items": marketplace.items,
        "fact_payments": marketplace.payments,
        "fact_reviews": silver.clean_reviews(sources["fact_reviews"]),
    }
    deduplicated = {
        "fact_reviews": marketplace.reviews,
        "dim_customers": marketplace.customer_history,
        "dim_products": marketplace.products,
    }
    stages = {"bronze_rows": sources, "accepted": accepted, "left": deduplicated}
    counts = union_by_name(
        df.agg(lit(name).alias("table_name"), count("*").alias(stage))
        for stage, tables in stages.items()
        for name, df in tables.items()
    )
    after_filter = coalesce("accepted", "bronze_rows")
    after_dedup = coalesce("left", after_filter)
    return (
        counts.groupBy("table_name")
        .agg(*(F.max(stage).alias(stage) for stage in stages))
        .select(
            "table_name",
            "bronze_rows",
            (col("bronze_rows") - after_filter).alias("filtered_rows"),
            (after_filter - after_dedup).alias("collapsed_rows"),
            after_dedup.alias("silver_rows"),
        )
    )


def pending_rows_backlog(
    spark: SparkSession, bronze_dir: str, task_runs: DataFrame | None = None
) -> DataFrame:
    """Count pending bronze rows and failed runs since each silver load's last successful run.

    ``task_runs`` is a run log and defaults to the scheduler's export in the bronze directory. The
    six last-success timestamps are collected first so that each scan can push down its filter and
    skip rows in older files.
    """
    if task_runs is None:
        task_runs = read_table(spark, bronze_dir, "task_runs")
    runs = task_runs.filter(col("name").isin([load.task for load in DAILY_LOADS]))
    successes = runs.filter(col("state") == SUCCEEDED).groupBy("name")
    last_success = successes.agg(F.max("scheduled_time").alias("last_success"))
    after_last_success = isnull("last_success") | (
        col("scheduled_time") > col("last_success")
    )
    per_task = (
        lookup(runs, last_success, "name", "left")
        .groupBy("name", "last_success")
        .agg(count_if((col("state") == FAILED) & after_last_success))
    )
    status_by_task = {
        name: (watermark, failures) for name, watermark, failures in per_task.collect()
    }

    def compute_backlog(load: SilverLoad) -> DataFrame:
        watermark, failures = status_by_task.get(load.task, (None, 0))
        pending = read_table(spark, bronze_dir, load.source)
        if watermark:
            pending = pending.filter(col(LOAD_TS) > timestamp_literal(watermark))
        return pending.agg(
            lit(load.task).alias("task_name"),
            lit(load.source).alias("table_name"),
            timestamp_literal(watermark).alias("last_success"),
            count("*").alias("pending_rows"),
            F.min(LOAD_TS).alias("oldest_pending"),
            lit(failures).cast("bigint").alias("failed_runs"),
        )

    return union_by_name(map(compute_backlog, DAILY_LOADS))


def order_payment_reconciliation(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Compare each order's line item total with its payment total, rounded to cents."""
    marketplace = Marketplace(spark, bronze_dir)
    entries = union_by_name(
        [
            marketplace.items.select(
                "order_id", "total_value", lit(True).alias("is_line")
            ),
            marketplace.payments.select(
                "order_id", "payment_value", lit(False).alias("is_line")
            ),
        ]
    )

    def sum_and_round(column: str) -> Column:
        return zeroifnull(round_amount(exact_sum(column)))

    orders = (
        entries.filter(isnotnull("order_id"))
        .groupBy("order_id")
        .agg(
            sum_and_round("total_value").alias("billed"),
            sum_and_round("payment_value").alias("paid"),
            bool_or("is_line").alias("has_lines"),
            bool_and("is_line").alias("only_lines"),
        )
    )
    status = (
        when(~orders.has_lines, "no_items")
        .when(orders.only_lines, "no_payment")
        .when(orders.paid == orders.billed, "matched")
        .when(orders.paid > orders.billed, "overpaid")
        .otherwise("underpaid")
    )
    difference = add_as_decimals("paid", "(-billed)").alias("difference")
    return orders.select(
        "order_id", "billed", "paid", difference, status.alias("status")
    )


def revenue_double_counting(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Break down each seller's revenue in the gold report into actual sales and join fan-out.

    The seller report repeats a line item for each matching order row, then for each review of that
    order, then for each matching seller row. Each ``from_`` column is the revenue added by one join.
    """
    marketplace = Marketplace(spark, bronze_dir)

    def count_by(key: str, df: DataFrame, alias: str) -> DataFrame:
        return df.groupBy(key).agg(count("*").alias(alias))

    grouped_items = marketplace.items.groupBy("order_id", "seller_id")
    order_counts = count_by("order_id", marketplace.order_rows, "copies")
    fanout = order_counts.join(
        count_by("order_id", marketplace.reviews, "reviews"), "order_id", "left"
    )
    n_copies = col("copies")
    n_joined = col("copies") * coalesce("reviews", lit(1))
    factors = {
        "once": lit(1),
        "all": n_joined,
        "resent": n_copies - 1,
        "extra": n_joined - n_copies,
    }
    sales = (
        lookup(
            grouped_items.agg(exact_sum("total_value").alias("value")),
            fanout,
            "order_id",
        )
        .groupBy("seller_id")
        .agg(
            *(
                sum_amounts(times(col("value"), n)).alias(name)
                for name, n in factors.items()
            )
        )
        .join(
            count_by("seller_id", marketplace.raw("raw_sellers"), "listed"), "seller_id"
        )
    )
    return sales.select(
        "seller_id",
        round_amount(times(sales.all, sales.listed)).alias("reported_revenue"),
        round_amount(sales.once).alias("counted_once"),
        round_amount(sales.resent).alias("from_resent_orders"),
        round_amount(sales.extra).alias("from_extra_reviews"),
        round_amount(times(sales.all, sales.listed - 1)).alias("from_repeated_sellers"),
    )
