"""Product rankings and market basket analysis."""

import math

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_set,
    desc,
    row_number,
    size,
    sort_array,
    try_divide,
)

from tallyhouse.operators.baskets import Baskets
from tallyhouse.operators.centrality import page_rank
from tallyhouse.operators.joins import join_null_safe
from tallyhouse.plans.marketplace import Marketplace
from tallyhouse.plans.reports import PRODUCT_PERFORMANCE
from tallyhouse.sources.scratch import materialize


def top_products_per_category(
    spark: SparkSession, bronze_dir: str, top: int = 10
) -> DataFrame:
    """Return each category's top products by revenue, with their share of category revenue.

    Builds on the gold product report. Spark applies the rank limit before the shuffle, so no single
    task receives all rows of a large category.
    """
    report = materialize(
        PRODUCT_PERFORMANCE.build(Marketplace(spark, bronze_dir).table)
    )
    category_col = "category_name_en"
    window = Window.partitionBy(category_col).orderBy(
        desc("total_revenue"), "product_id"
    )
    ranked = report.withColumn("rank", row_number().over(window)).filter(
        col("rank") <= top
    )
    totals = report.groupBy(category_col).agg(
        F.sum("total_revenue").alias("category_revenue")
    )
    return join_null_safe(ranked, totals, [category_col]).select(
        category_col,
        col("rank").cast("bigint").alias("product_rank"),
        "product_id",
        "total_revenue",
        "total_orders",
        "avg_review_score",
        try_divide("total_revenue", "category_revenue").alias("category_share"),
    )


def products_bought_together(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Return product pairs in at least two orders, with lift and confidence in both directions."""
    baskets = Baskets(Marketplace(spark, bronze_dir).items, "order_id", "product_id")
    pair_count = col("shared")
    count_a = col("baskets_a")
    count_b = col("baskets_b")
    return baskets.repeated_pairs().select(
        col("item_a").alias("product_a"),
        col("item_b").alias("product_b"),
        pair_count.alias("pair_orders"),
        count_a.alias("orders_a"),
        count_b.alias("orders_b"),
        (pair_count / count_a).alias("confidence_ab"),
        (pair_count / count_b).alias("confidence_ba"),
        (pair_count * baskets.count() / (count_a.cast("double") * count_b)).alias(
            "lift"
        ),
    )


def product_copurchase_rank(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Compute each product's PageRank in the co-purchase graph, accurate to within 1%."""
    items = Marketplace(spark, bronze_dir).items
    baskets, id_map = Baskets(items, "order_id", "product_id").numbered()
    ranked = (
        page_rank(baskets).join(baskets.neighbour_counts(), "item").join(id_map, "item")
    )
    return ranked.select(
        col("name").alias("product_id"),
        col("neighbours").alias("neighbour_count"),
        col("weight").alias("total_weight"),
        "score",
    )


def frequent_category_sets(
    spark: SparkSession, bronze_dir: str, min_orders: int = 3, one_order_in: int = 1000
) -> DataFrame:
    """Mine frequent category itemsets with FP-growth.

    An itemset needs at least ``min_orders`` orders and support of at least ``1 / one_order_in``.
    Categories are deduplicated per order, so basket size is bounded by the number of categories,
    even for bulk orders.
    """
    items = Marketplace(spark, bronze_dir).categorized_items.dropna(
        subset=["order_id", "category"]
    )
    order_categories = items.groupBy("order_id").agg(
        collect_set("category").alias("items")
    )
    baskets = materialize(order_categories.select("items"))
    basket_count = baskets.count()
    min_count = max(min_orders, math.ceil(basket_count / one_order_in))
    # FP-growth rounds its count threshold up, so subtract 0.5 to absorb floating-point error.
    min_support = (min_count - 0.5) / max(basket_count, min_count)
    itemsets = FPGrowth(minSupport=min_support).fit(baskets).freqItemsets
    return itemsets.filter(itemsets.freq >= min_count).select(
        array_join(sort_array("items"), "|").alias("categories"),
        size("items").cast("bigint").alias("set_size"),
        itemsets.freq.alias("order_count"),
    )
