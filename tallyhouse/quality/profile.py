"""Data profiling for bronze feeds: row counts, column statistics and ingestion lag."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    coalesce,
    col,
    count,
    datediff,
    desc,
    isnotnull,
    length,
    lit,
    struct,
    to_date,
    trim,
    when,
)

from tallyhouse.operators.rows import row_counts, union_by_name
from tallyhouse.plans.marketplace import Marketplace
from tallyhouse.schemas import BRONZE, LOAD_TS
from tallyhouse.sources.bronze import read_table

_ORDER_FEEDS = ("raw_orders", "raw_order_items", "raw_payments", "raw_reviews")


def bronze_row_counts(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Return the row count of each bronze table except category translations, largest first."""
    names = [name for name in BRONZE if name != "raw_category_translation"]
    counts = row_counts({name: read_table(spark, bronze_dir, name) for name in names})
    return counts.orderBy(desc("row_count"), "table_name")


def bronze_column_profile(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Compute null, blank and distinct counts, mode and maximum length for each string column.

    Each table is scanned once, and value counts are partially aggregated before the shuffle.
    """

    def unpivot_table(name: str) -> DataFrame:
        df = (
            read_table(spark, bronze_dir, name)
            .drop(LOAD_TS)
            .withColumn("weight", lit(1))
        )
        # A zero-weight placeholder row keeps an empty table's columns in the profile.
        placeholder = spark.range(1, numPartitions=1).select(lit(0).alias("weight"))
        values = union_by_name([df, placeholder]).unpivot(
            "weight", None, "column_name", "value"
        )
        return values.withColumn("table_name", lit(name))

    def count_rows_where(condition: Column) -> Column:
        return F.sum(when(condition, col("rows")).otherwise(0))

    is_not_null = isnotnull("value")
    mode = F.min(when(is_not_null, struct((-col("rows")).alias("rarity"), "value")))
    return (
        union_by_name(map(unpivot_table, BRONZE))
        .groupBy("table_name", "column_name", "value")
        .agg(F.sum("weight").alias("rows"))
        .groupBy("table_name", "column_name")
        .agg(
            F.sum("rows").alias("row_count"),
            count_rows_where(~is_not_null).alias("null_count"),
            count_rows_where(trim("value") == "").alias("blank_count"),
            count("value").alias("distinct_count"),
            mode["value"].alias("top_value"),
            coalesce(-mode["rarity"], lit(0)).alias("top_count"),
            F.max(length("value")).cast("bigint").alias("max_length"),
        )
    )


def late_arrival_profile(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Compute each feed's distribution of lag, in days, between purchase and load.

    ``cumulative_share`` shows how complete a day's data is after a given lag. Rows with an unknown
    order or purchase date have a null lag. Rows are pre-aggregated by feed, order and load date,
    so bulk orders do not skew the join.
    """
    marketplace = Marketplace(spark, bronze_dir)
    min_purchase_ts = F.min("purchase_ts").alias("purchase_ts")
    purchase_times = marketplace.order_rows.groupBy("order_id").agg(min_purchase_ts)
    arrivals = union_by_name(
        marketplace.raw(name).select(
            lit(name).alias("table_name"),
            "order_id",
            to_date(LOAD_TS).alias("loaded_on"),
        )
        for name in _ORDER_FEEDS
    )
    lag_days = datediff("loaded_on", "purchase_ts").cast("bigint").alias("lag_days")
    lag_counts = (
        arrivals.groupBy(*arrivals.columns)
        .count()
        .join(purchase_times, "order_id", "left")
        .groupBy("table_name", lag_days)
        .agg(F.sum("count").alias("row_count"))
    )
    window = Window.partitionBy("table_name")
    known_lag_count = F.sum(when(isnotnull("lag_days"), col("row_count")))
    running_total = known_lag_count.over(window.orderBy(asc_nulls_first("lag_days")))
    return lag_counts.withColumn(
        "cumulative_share", running_total / known_lag_count.over(window)
    )
