"""Drill-down queries showing how the silver cleaning rules transform raw values."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    lit,
    struct,
    translate,
    trim,
)

from tallyhouse.operators.rows import union_by_name
from tallyhouse.plans import silver
from tallyhouse.plans.marketplace import Marketplace
from tallyhouse.sources.bronze import read_table

_TRIMMED_COLUMNS = {
    "order_status": "raw_orders",
    "customer_city": "raw_customers",
    "customer_state": "raw_customers",
    "review_comment_message": "raw_reviews",
}


def padded_values(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Count the space-padded and blank values in each column that silver trims."""
    return union_by_name(
        read_table(spark, bronze_dir, table).agg(
            lit(column).alias("column_name"),
            count_if(trim(column) != col(column)).alias("padded_count"),
            count_if(trim(column) == "").alias("blank_count"),
        )
        for column, table in _TRIMMED_COLUMNS.items()
    )


def status_spellings(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Count rows by raw order status and its normalized value."""
    orders_df = read_table(spark, bronze_dir, "raw_orders")
    return _count_by_keys(
        orders_df, spelling=col("order_status"), order_status=silver.order_status()
    )


def place_spellings(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Count the distinct raw spellings of each normalized customer location."""
    customers_df = read_table(spark, bronze_dir, "raw_customers")
    location_cols = [
        silver.normalize_place_name(f"customer_{field}").alias(field)
        for field in ("state", "city")
    ]
    spelling_count = count_distinct(struct("customer_state", "customer_city"))
    return customers_df.groupBy(*location_cols).agg(
        spelling_count.alias("spelling_count")
    )


def installment_readings(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Count rows by raw installment string and its parsed value."""
    payments_df = read_table(spark, bronze_dir, "raw_payments")
    column = "payment_installments"
    return _count_by_keys(
        payments_df, spelling=col(column), installments=silver.cast_to_silver(column)
    )


def purchase_time_formats(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Profile the raw purchase timestamp formats and their parsed values."""
    return _profile_formats(
        read_table(spark, bronze_dir, "raw_orders"), "order_purchase_timestamp"
    )


def price_formats(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Profile the raw price formats and their parsed values."""
    return _profile_formats(read_table(spark, bronze_dir, "raw_order_items"), "price")


def cleaned_customers(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Return the cleaned rows that feed the customer history, before deduplication."""
    return silver.clean_customers(read_table(spark, bronze_dir, "raw_customers"))


def cleaned_reviews(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Return the cleaned review rows that have an ID, before deduplication."""
    return silver.clean_reviews(read_table(spark, bronze_dir, "raw_reviews"))


def listed_sellers(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Return the raw seller rows that the seller report reads, including duplicates."""
    return read_table(spark, bronze_dir, "raw_sellers")


def current_sellers(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Return the deduplicated sellers used by the analyses, one row per seller."""
    return Marketplace(spark, bronze_dir).sellers


def product_categories(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Return the sales reporting category of each product."""
    return Marketplace(spark, bronze_dir).product_categories


def untranslated_categories(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Count the products in each category that falls back to its Portuguese name."""
    marketplace = Marketplace(spark, bronze_dir)
    categories_df = _count_by_keys(
        marketplace.product_categories, category=col("category_name_pt")
    ).dropna()
    translations_df = marketplace.raw("raw_category_translation").dropna()
    return categories_df.join(
        translations_df,
        categories_df.category == translations_df.product_category_name,
        "anti",
    )


def product_volumes(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Return each product's dimensions and rounded volume."""
    products_df = Marketplace(spark, bronze_dir).products
    return products_df.select(
        "product_id", "length_cm", "height_cm", "width_cm", "volume_cm3"
    )


def _count_by_keys(df: DataFrame, **keys: Column) -> DataFrame:
    grouped = df.groupBy(*(key.alias(name) for name, key in keys.items()))
    return grouped.agg(count("*").alias("row_count"))


def _profile_formats(raw_df: DataFrame, column: str) -> DataFrame:
    format_mask = translate(column, "012345678", "999999999").alias("format")
    return (
        raw_df.select(format_mask, silver.cast_to_silver(column, "value"))
        .groupBy("format")
        .agg(
            count("*").alias("row_count"),
            count("value").alias("readable_count"),
            F.min("value").alias("lowest"),
            F.max("value").alias("highest"),
        )
    )
