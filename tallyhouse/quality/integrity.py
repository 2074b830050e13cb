"""Checks for primary key, foreign key and event ordering constraints not enforced upstream."""

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    inline,
    isnotnull,
    lit,
    struct,
)

from tallyhouse.functions.parsing import parse_time
from tallyhouse.functions.times import seconds_between
from tallyhouse.operators.joins import filter_by_keys
from tallyhouse.operators.rows import union_by_name
from tallyhouse.schemas import LOAD_TS
from tallyhouse.sources.bronze import read_table
from tallyhouse.sources.scratch import materialize

KEYS = {
    "raw_orders": ("order_id",),
    "raw_order_items": ("order_id", "order_item_id"),
    "raw_payments": ("order_id", "payment_sequential"),
    "raw_reviews": ("review_id",),
    "raw_products": ("product_id",),
    "raw_sellers": ("seller_id",),
}

# Each entry is (child table, foreign key column, parent table).
FOREIGN_KEYS = (
    ("raw_order_items", "order_id", "raw_orders"),
    ("raw_payments", "order_id", "raw_orders"),
    ("raw_reviews", "order_id", "raw_orders"),
    ("raw_order_items", "product_id", "raw_products"),
    ("raw_order_items", "seller_id", "raw_sellers"),
    ("raw_orders", "customer_id", "raw_customers"),
)

# Order lifecycle steps in their expected sequence, mapped to their timestamp columns.
LIFECYCLE = {
    "purchase": "order_purchase_timestamp",
    "approval": "order_approved_at",
    "carrier": "order_delivered_carrier_date",
    "delivery": "order_delivered_customer_date",
}


def primary_key_violations(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Find duplicate primary keys in bronze, comparing them as raw strings.

    A ``version_count`` of 1 means exact duplicates; more means conflicting rows. Duplicate keys are
    identified first, so that the full content is shuffled only for their rows.
    """

    def read_keyed_rows(name: str) -> DataFrame:
        df = read_table(spark, bronze_dir, name)
        primary_key = KEYS[name]
        value_cols = [
            column for column in df.columns if column not in (*primary_key, LOAD_TS)
        ]
        return df.dropna(subset=list(primary_key)).select(
            lit(name).alias("table_name"),
            *(
                col(column).alias(part)
                for column, part in zip(primary_key, ("key_id", "key_no"))
            ),
            array(*value_cols).alias("content"),
            LOAD_TS,
        )

    df = union_by_name(map(read_keyed_rows, KEYS))
    key_cols = ["table_name", "key_id", "key_no"]
    duplicate_keys = df.groupBy(*key_cols).count().filter(col("count") > 1)
    return (
        filter_by_keys(df, materialize(duplicate_keys), key_cols)
        .groupBy(*key_cols)
        .agg(
            count("*").alias("row_count"),
            count_distinct("content").alias("version_count"),
            count_distinct(LOAD_TS).alias("load_count"),
        )
    )


def orphan_references(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Find foreign key values, including null, with no parent row. Reports drop such rows."""

    def find_orphans(child: str, column: str, parent: str) -> DataFrame:
        grouped = read_table(spark, bronze_dir, child).groupBy(column)
        counts = grouped.agg(
            count("*").alias("row_count"), F.min(LOAD_TS).alias("first_load_ts")
        )
        parent_keys = read_table(spark, bronze_dir, parent).select(column).distinct()
        return counts.join(parent_keys, column, "anti").select(
            lit(child).alias("table_name"),
            lit(column).alias("column_name"),
            col(column).alias("missing_id"),
            "row_count",
            "first_load_ts",
        )

    return union_by_name(find_orphans(*foreign_key) for foreign_key in FOREIGN_KEYS)


def order_timeline_violations(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Find each order's out-of-sequence lifecycle step pairs and their maximum gap in seconds."""
    orders = read_table(spark, bronze_dir, "raw_orders").filter(isnotnull("order_id"))
    step_timestamps = [
        parse_time(column).alias(step) for step, column in LIFECYCLE.items()
    ]
    gaps = [
        struct(
            lit(earlier).alias("earlier_step"),
            lit(later).alias("later_step"),
            seconds_between(later, earlier).alias("seconds_backwards"),
        )
        for earlier, later in combinations(LIFECYCLE, 2)
    ]
    return (
        orders.select("order_id", *step_timestamps)
        .select("order_id", inline(array(*gaps)))
        .filter(col("seconds_backwards") > 0)
        .groupBy("order_id", "earlier_step", "later_step")
        .agg(F.max("seconds_backwards").alias("seconds_backwards"))
    )
