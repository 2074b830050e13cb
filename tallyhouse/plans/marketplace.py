"""Cleaned, lazily evaluated views of the marketplace data in a bronze directory."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnotnull

from tallyhouse.operators.dedup import one_per_key
from tallyhouse.operators.history import CURRENT
from tallyhouse.operators.joins import lookup
from tallyhouse.plans import gold, silver
from tallyhouse.schemas import BRONZE, LOAD_TS
from tallyhouse.sources.bronze import read_table
from tallyhouse.sources.scratch import materialize

_SILVER_TABLE_ATTRS = {
    "fact_orders": "order_rows",
    "fact_order_items": "items",
    "fact_payments": "payments",
    "fact_reviews": "reviews",
    "dim_customers": "customer_locations",
    "dim_products": "product_categories",
}


@dataclass(frozen=True)
class Marketplace:
    """Silver views equivalent to loading all bronze data in a single batch.

    Analyses use these views instead of the persisted silver tables, whose duplicates depend on
    batch boundaries. The views are evaluated lazily.

    Deduplication compares every column, which prevents column pruning. The narrow views
    ``placed_orders`` and ``product_categories`` compare only the leading columns, which selects
    the same values with much less parsing and shuffling.

    Attributes:
        narrowed: DataFrames that override the full bronze tables, keyed by table name.
    """

    spark: SparkSession
    bronze_dir: str
    narrowed: Mapping[str, DataFrame] = field(default_factory=dict)

    def raw(self, table: str) -> DataFrame:
        """Return a raw bronze table, or its override from ``narrowed``."""
        if table in self.narrowed:
            return self.narrowed[table]
        return read_table(self.spark, self.bronze_dir, table)

    def table(self, name: str) -> DataFrame:
        """Return the view corresponding to a source table of the gold reports."""
        return (
            self.raw(name)
            if name in BRONZE
            else getattr(self, _SILVER_TABLE_ATTRS[name])
        )

    @cached_property
    def order_rows(self) -> DataFrame:
        """All order rows with a non-null ID, including duplicates."""
        return silver.order_facts(self.raw("raw_orders"))

    @cached_property
    def orders(self) -> DataFrame:
        """The latest record for each order."""
        return silver.latest_orders(silver.clean_orders(self.raw("raw_orders"))).drop(
            LOAD_TS
        )

    @cached_property
    def placed_orders(self) -> DataFrame:
        """``orders`` projected to ID, customer, status and purchase timestamp."""
        cleaned = silver.clean_orders(self.raw("raw_orders"))
        pruned = cleaned.select(
            "order_id", "customer_id", "order_status", "purchase_ts", LOAD_TS
        )
        return one_per_key(pruned, ["order_id"], newest=LOAD_TS).drop(LOAD_TS)

    @cached_property
    def delivered_orders(self) -> DataFrame:
        """The ``orders`` whose latest status is ``delivered``."""
        return gold.delivered(self.orders)

    @cached_property
    def items(self) -> DataFrame:
        """All line items with a positive price."""
        return silver.item_facts(self.raw("raw_order_items"))

    @cached_property
    def categorized_items(self) -> DataFrame:
        """``items`` enriched with the English product ``category``, or null if there is none."""
        category = col("category_name_en").alias("category")
        categories = self.product_categories.select("product_id", category)
        return lookup(self.items, categories, "product_id", "left")

    @cached_property
    def payments(self) -> DataFrame:
        """All payments with a non-null ``order_id``."""
        return silver.payment_facts(self.raw("raw_payments"))

    @cached_property
    def reviews(self) -> DataFrame:
        """The latest record for each review."""
        return silver.review_facts(self.raw("raw_reviews"))

    @cached_property
    def order_reviews(self) -> DataFrame:
        """Per-order counts of ``reviews``, ``comments`` and ``scores``, and the total ``score``."""
        return self.reviews.groupBy("order_id").agg(
            count("*").alias("reviews"),
            count_if("has_comment").alias("comments"),
            count("review_score").alias("scores"),
            F.sum(col("review_score").cast("double")).alias("score"),
        )

    @cached_property
    def products(self) -> DataFrame:
        """The latest record for each product."""
        translations = self.raw("raw_category_translation")
        return silver.product_dimension(self.raw("raw_products"), translations)

    @cached_property
    def product_categories(self) -> DataFrame:
        """``products`` projected to ID and the Portuguese and English category names."""
        cleaned = silver.clean_products(self.raw("raw_products"))
        pruned = cleaned.select("product_id", "category_name_pt", LOAD_TS)
        return silver.latest_products(pruned, self.raw("raw_category_translation"))

    @cached_property
    def sellers(self) -> DataFrame:
        """The latest record for each seller."""
        cleaned = silver.clean_sellers(self.raw("raw_sellers"))
        return one_per_key(cleaned, ["seller_id"], newest=LOAD_TS).drop(LOAD_TS)

    @cached_property
    def customer_history(self) -> DataFrame:
        """SCD Type 2 customer history, tracking changes to city and state."""
        return silver.CUSTOMER_HISTORY.build(
            silver.customer_observations(self.raw("raw_customers"))
        )

    @cached_property
    def customer_locations(self) -> DataFrame:
        """Each customer's city and state from their latest record, without building the history."""
        customers = silver.latest_customers(self.raw("raw_customers"))
        return customers.select("customer_id", "city", "state")

    @cached_property
    def people(self) -> DataFrame:
        """Each ``customer_id`` with its current version's ``customer_unique_id``, if non-null."""
        current = self.customer_history.filter(
            col(CURRENT) & isnotnull("customer_unique_id")
        )
        return current.select("customer_id", "customer_unique_id")

    def with_home_at_purchase(self, orders: DataFrame) -> DataFrame:
        """Add the customer's ``state`` and ``city`` via a point-in-time join on ``purchase_ts``."""
        history = materialize(
            self.customer_history.drop("customer_unique_id", "zip_code_prefix")
        )
        joined = silver.CUSTOMER_HISTORY.version_at(orders, history, "purchase_ts")
        is_current_home = col(f"version.{CURRENT}").alias("is_current_home")
        return joined.select(
            *orders.columns, "version.state", "version.city", is_current_home
        )
