"""Transformations from raw bronze strings to typed silver rows.

Shared by the incremental loads, streaming jobs and ad hoc views. Unparseable values become null;
``find_unparseable_values`` reports them for strict loads and the quarantine.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    isnotnull,
    isnull,
    lit,
    lower,
    trim,
    upper,
    when,
)

from tallyhouse.functions.money import add_as_decimals, rounded_volume
from tallyhouse.functions.parsing import parse_number, parse_time, parse_whole_number
from tallyhouse.functions.times import SECONDS_PER_DAY, seconds_between
from tallyhouse.operators.dedup import one_per_key
from tallyhouse.operators.history import Scd2Dimension
from tallyhouse.operators.joins import lookup
from tallyhouse.schemas import BRONZE, LOAD_TS

CUSTOMER_HISTORY = Scd2Dimension(key="customer_id", tracked=("city", "state"))
PRODUCT_MEASURES = ("weight_g", "length_cm", "height_cm", "width_cm")

# Parser for each bronze column that has a non-string type in silver.
PARSERS = {
    "order_purchase_timestamp": parse_time,
    "order_approved_at": parse_time,
    "order_delivered_customer_date": parse_time,
    "order_estimated_delivery_date": parse_time,
    "order_item_id": parse_whole_number,
    "price": parse_number,
    "freight_value": parse_number,
    "payment_sequential": parse_whole_number,
    "payment_installments": parse_whole_number,
    "payment_value": parse_number,
    "review_score": parse_whole_number,
    "review_creation_date": parse_time,
    "product_weight_g": parse_number,
    "product_length_cm": parse_number,
    "product_height_cm": parse_number,
    "product_width_cm": parse_number,
}
TYPED_TABLES = tuple(
    name for name, schema in BRONZE.items() if PARSERS.keys() & schema.names
)


def cast_to_silver(column: str, alias: str | None = None) -> Column:
    """Cast a bronze column to its silver type, optionally renaming it."""
    return PARSERS[column](column).alias(alias or column)


def order_status() -> Column:
    """Trim and lowercase the bronze order status for comparison in reports."""
    return lower(trim("order_status"))


def normalize_place_name(column: str) -> Column:
    """Trim and uppercase a city or state name for comparison in silver."""
    return upper(trim(column))


def has_comment() -> Column:
    """Return whether a bronze review's message has a non-space character. The title is ignored."""
    return coalesce(trim("review_comment_message") != "", lit(False))


def find_unparseable_values(raw_df: DataFrame) -> DataFrame:
    """Return one row per non-null value that fails to parse in one of the ``TYPED_TABLES``."""
    unparseable_cols = [
        when(isnull(cast_to_silver(name)), col(name)).alias(name)
        for name in raw_df.columns
        if name in PARSERS
    ]
    return (
        raw_df.select(
            col(raw_df.columns[0]).alias("row_id"), LOAD_TS, *unparseable_cols
        )
        .unpivot(["row_id", LOAD_TS], None, "column_name", "raw_value")
        .dropna(subset="raw_value")
        .select("column_name", "row_id", "raw_value", col(LOAD_TS).alias("load_ts"))
    )


def clean_orders(raw_orders: DataFrame) -> DataFrame:
    """Cast orders to silver types and drop null IDs, keeping the load timestamp."""
    return raw_orders.filter(isnotnull("order_id")).select(
        "order_id",
        "customer_id",
        order_status().alias("order_status"),
        cast_to_silver("order_purchase_timestamp", "purchase_ts"),
        cast_to_silver("order_approved_at", "approved_ts"),
        cast_to_silver("order_delivered_customer_date", "delivered_ts"),
        cast_to_silver("order_estimated_delivery_date", "estimated_delivery_ts"),
        LOAD_TS,
    )


def with_lateness(orders: DataFrame) -> DataFrame:
    """Add ``delivery_delay_days`` and ``is_late``, relative to the estimated delivery timestamp.

    A delay of even one second counts as late. Undelivered orders are never late.
    """
    delay_days = (
        seconds_between("estimated_delivery_ts", "delivered_ts") / SECONDS_PER_DAY
    )
    is_late = coalesce(col("delivery_delay_days") > 0, lit(False))
    return orders.withColumn("delivery_delay_days", delay_days).withColumn(
        "is_late", is_late
    )


def order_facts(raw_orders: DataFrame) -> DataFrame:
    """Build order facts from bronze rows with a non-null ID, without deduplicating."""
    return with_lateness(clean_orders(raw_orders)).drop(LOAD_TS)


def latest_orders(orders: DataFrame) -> DataFrame:
    """Deduplicate ``clean_orders`` output, keeping the entire latest record for each order."""
    return with_lateness(one_per_key(orders, ["order_id"], newest=LOAD_TS))


def item_facts(raw_items: DataFrame) -> DataFrame:
    """Return typed line items with a positive price. ``total_value`` is null if freight is null."""
    items = raw_items.filter(cast_to_silver("price") > 0).select(
        "order_id",
        cast_to_silver("order_item_id"),
        "product_id",
        "seller_id",
        # The filter above has already validated the string, so a plain cast is enough.
        col("price").try_cast("double").alias("price"),
        cast_to_silver("freight_value"),
    )
    return items.withColumn("total_value", add_as_decimals("price", "freight_value"))


def payment_facts(raw_payments: DataFrame) -> DataFrame:
    """Return typed payments with a non-null ``order_id``.

    ``payment_type`` is not normalized, and rows are not filtered by amount.
    """
    return raw_payments.filter(isnotnull("order_id")).select(
        "order_id",
        cast_to_silver("payment_sequential"),
        "payment_type",
        cast_to_silver("payment_installments"),
        cast_to_silver("payment_value"),
    )


def clean_reviews(raw_reviews: DataFrame) -> DataFrame:
    """Cast reviews to silver types and drop null IDs, keeping the load timestamp."""
    return raw_reviews.filter(isnotnull("review_id")).select(
        "review_id",
        "order_id",
        cast_to_silver("review_score"),
        has_comment().alias("has_comment"),
        cast_to_silver("review_creation_date", "review_creation_ts"),
        LOAD_TS,
    )


def review_facts(raw_reviews: DataFrame) -> DataFrame:
    """Return the latest record for each review in the batch. An order may have several reviews."""
    return one_per_key(clean_reviews(raw_reviews), ["review_id"], newest=LOAD_TS).drop(
        LOAD_TS
    )


def clean_customers(raw_customers: DataFrame) -> DataFrame:
    """Normalize customer city and state, keeping the load timestamp."""
    return raw_customers.select(
        "customer_id",
        "customer_unique_id",
        col("customer_zip_code_prefix").alias("zip_code_prefix"),
        normalize_place_name("customer_city").alias("city"),
        normalize_place_name("customer_state").alias("state"),
        LOAD_TS,
    )


def latest_customers(raw_customers: DataFrame) -> DataFrame:
    """Return the latest record for each customer in the batch."""
    customers = clean_customers(raw_customers)
    return one_per_key(customers, ["customer_id"], newest=LOAD_TS).drop(LOAD_TS)


def customer_observations(raw_customers: DataFrame) -> DataFrame:
    """Return one row per customer and load, effective from the load timestamp."""
    return CUSTOMER_HISTORY.sightings(clean_customers(raw_customers), LOAD_TS)


def clean_products(raw_products: DataFrame) -> DataFrame:
    """Return products with their Portuguese category, typed measurements and load timestamp."""
    return raw_products.select(
        "product_id",
        col("product_category_name").alias("category_name_pt"),
        *(cast_to_silver(f"product_{name}", name) for name in PRODUCT_MEASURES),
        LOAD_TS,
    )


def latest_products(products: DataFrame, raw_translations: DataFrame) -> DataFrame:
    """Return the latest ``clean_products`` record for each product, with its English category.

    Untranslated categories fall back to the Portuguese name. If there are several translations,
    the first in code point order is used. The English name therefore depends only on the
    Portuguese name, so both sides can be deduplicated before the join.
    """
    name_pt = col("product_category_name")
    name_en = F.min(coalesce("product_category_name_english", name_pt)).alias("english")
    translations = raw_translations.groupBy(name_pt.alias("category_name_pt")).agg(
        name_en
    )
    latest = one_per_key(products, ["product_id"], newest=LOAD_TS)
    return (
        lookup(latest, translations, "category_name_pt", "left")
        .withColumn("category_name_en", coalesce("english", "category_name_pt"))
        .drop("english", LOAD_TS)
    )


def product_dimension(
    raw_products: DataFrame, raw_translations: DataFrame
) -> DataFrame:
    """Return the latest record for each product in the batch, with English category and volume."""
    return latest_products(clean_products(raw_products), raw_translations).select(
        "product_id",
        "category_name_pt",
        "category_name_en",
        *PRODUCT_MEASURES,
        rounded_volume("length_cm", "height_cm", "width_cm").alias("volume_cm3"),
    )


def clean_sellers(raw_sellers: DataFrame) -> DataFrame:
    """Normalize seller city and state, keeping the load timestamp."""
    return raw_sellers.select(
        "seller_id",
        normalize_place_name("seller_state").alias("seller_state"),
        normalize_place_name("seller_city").alias("seller_city"),
        "seller_zip_code_prefix",
        LOAD_TS,
    )
