"""Product recommendations based on category affinity and popularity.

Most customers have only one or two purchases, too few to learn product-level preferences, so the
model learns category preferences instead. A product's probability is the probability that the
customer picks its category, times the product's share of that category's buyers. The category
probability smooths the customer's own history with a marketplace-wide prior.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    asc,
    bit_or,
    col,
    collect_list,
    concat_ws,
    count,
    desc,
    explode,
    expr,
    flatten,
    floor,
    get,
    getbit,
    lit,
    posexplode,
    row_number,
    sequence,
    sort_array,
    struct,
    transform,
    when,
)

from tallyhouse.functions.times import timestamp_literal
from tallyhouse.operators.joins import lookup, salted_lookup
from tallyhouse.operators.ranking import rank_with_running_total
from tallyhouse.operators.rows import union_by_name
from tallyhouse.periods import TRAINING_CUTOFF
from tallyhouse.plans.marketplace import Marketplace
from tallyhouse.sources.scratch import materialize

# Each popularity ranking (``chart``) is split into pages of this many products to bound row size.
_PAGE_SIZE = 16
# Candidate lists repeat a few bestsellers, so shuffle size is a poor estimate of their memory use.
_LISTS_PER_TASK = 100_000


def recommend_products(
    purchases: DataFrame, top: int = 10, prior_weight: float = 12.0
) -> DataFrame:
    """Return each customer's ``top`` highest-scoring products, excluding past purchases.

    Args:
        purchases: Rows of ``customer_id``, ``product_id`` and the product's ``category``.
        prior_weight: Strength of the marketplace-wide prior, as a pseudo-count of purchases.

    Within a category, score is proportional to popularity. The best products are therefore among
    the first ``top`` unpurchased ones in the overall ranking or in the ranking of a category the
    customer has bought from. Scoring only those candidates is equivalent to scoring the whole
    catalogue.
    """
    history = materialize(purchases.distinct())
    ranking_keys = array(lit("overall"), concat_ws(" ", lit("category"), "category"))
    exploded = history.select(
        "customer_id", "product_id", explode(ranking_keys).alias("chart")
    )
    rankings = _rank_products(exploded)
    entries = sort_array(collect_list(struct("slot", "buyers", "product_id")))
    pages = rankings.groupBy("page", "chart", "chart_buyers").agg(
        entries.alias("entries")
    )
    requests = materialize(
        _pages_to_read(exploded, lookup(history, rankings, "product_id"), top)
    )
    parallelism = purchases.sparkSession.sparkContext.defaultParallelism
    n_partitions = max(parallelism, requests.count() // _LISTS_PER_TASK + 1)

    preference = when(col("chart") == "overall", 0).otherwise(
        col("owned") / col("chart_buyers")
    )
    affinity = preference + prior_weight / max(history.count(), 1)
    joined = salted_lookup(requests, pages, "page", by="customer_id").withColumn(
        "affinity", affinity
    )
    return _merge_top_candidates(
        joined.select("customer_id", _offers(top)).repartition(
            n_partitions, "customer_id"
        ),
        top,
    )


def product_recommendations(
    spark: SparkSession, bronze_dir: str, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Recommend ten new products per customer, based on purchases made before ``cutoff``."""
    marketplace = Marketplace(spark, bronze_dir)
    past_orders = marketplace.placed_orders.filter(
        col("purchase_ts") < timestamp_literal(cutoff)
    )
    order_lines = lookup(marketplace.categorized_items, past_orders, "order_id")
    purchases = order_lines.select("customer_id", "product_id", "category")
    return recommend_products(purchases.dropna(subset=["customer_id", "product_id"]))


def _rank_products(purchases: DataFrame) -> DataFrame:
    """Rank products by ``buyers`` within each ``chart`` and assign their ``page`` and ``slot``."""
    counts = purchases.groupBy("chart", "product_id").agg(count("*").alias("buyers"))
    sort_keys = [asc("chart"), desc("buyers"), asc("product_id")]
    ranked = rank_with_running_total(counts, sort_keys, "buyers")
    ranking_stats = ranked.groupBy("chart").agg(
        F.min("rank").alias("first_rank"), F.sum("buyers").alias("chart_buyers")
    )
    index = col("rank") - col("first_rank")
    page_cols = [
        _page_key(floor(index / _PAGE_SIZE)),
        (index % _PAGE_SIZE).cast("int").alias("slot"),
    ]
    joined = lookup(ranked, ranking_stats, "chart")
    return materialize(joined.select(*counts.columns, "chart_buyers", *page_cols))


def _page_key(page_number: Column | str) -> Column:
    return concat_ws(" of ", page_number, "chart").alias("page")


def _pages_to_read(purchases: DataFrame, bought: DataFrame, top: int) -> DataFrame:
    """Return the pages that cover each customer's first ``top`` unpurchased products per ranking.

    ``owned`` counts the customer's purchased products in the ranking, and ``bought_slots`` is a
    bitmask of those on the page.
    """
    last_page = floor((col("owned") + top - 1) / _PAGE_SIZE)
    required_pages = (
        purchases.groupBy("customer_id", "chart")
        .agg(count("*").alias("owned"))
        .withColumn("number", explode(sequence(lit(0), last_page)))
        .select("customer_id", _page_key("number"), "owned", lit(0).alias("bit"))
    )
    bought_bits = bought.select(
        "customer_id", "page", expr("shiftleft(1, slot)").alias("bit")
    )
    return (
        union_by_name([required_pages, bought_bits])
        .groupBy("customer_id", "page")
        .agg(F.max("owned").alias("owned"), bit_or("bit").alias("bought_slots"))
        .dropna(subset="owned")
    )


def _offers(top: int) -> Column:
    """Score a page's first ``top`` unpurchased products. Scores are negated to sort best first."""

    def score_entry(entry: Column) -> Column:
        score = col("affinity") * entry.buyers
        return struct((-score).alias("score"), entry.product_id.alias("product_id"))

    unpurchased = F.filter(
        "entries", lambda entry: getbit("bought_slots", entry.slot) == 0
    )
    return transform(F.slice(unpurchased, 1, top), score_entry).alias("offers")


def _merge_top_candidates(candidates: DataFrame, top: int) -> DataFrame:
    """Merge each customer's sorted candidate lists (``offers``) into ``top`` distinct products.

    A product appears in at most two lists, so only the ``2 * top`` lists with the best first
    entries need to be merged.
    """
    window = Window.partitionBy("customer_id").orderBy(
        get("offers", 0).asc_nulls_last()
    )
    merged = sort_array(flatten(collect_list("offers")))
    return (
        candidates.withColumn("place", row_number().over(window))
        .filter(col("place") <= 2 * top)
        .groupBy("customer_id")
        .agg(F.slice(array_distinct(merged.product_id), 1, top).alias("products"))
        .select(
            "customer_id", posexplode("products").alias("product_rank", "product_id")
        )
        .withColumn("product_rank", (col("product_rank") + 1).cast("bigint"))
    )
