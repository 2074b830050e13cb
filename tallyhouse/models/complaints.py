"""Complaint themes in negative reviews, broken down by seller.

Review messages are only a sentence or two, too short for topic modelling. Themes are instead
extracted as collocations: sequences of words that are overrepresented in negative reviews and
usually occur together. A review can match several themes.
"""

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    coalesce,
    col,
    collect_list,
    count_distinct,
    count_if,
    desc,
    explode,
    get,
    lit,
    posexplode,
    sort_array,
    struct,
    when,
)

from tallyhouse.models.reviews import commented_reviews
from tallyhouse.operators.components import component_roots
from tallyhouse.operators.joins import lookup, filter_by_keys
from tallyhouse.operators.rows import union_by_name
from tallyhouse.plans.marketplace import Marketplace
from tallyhouse.sources.scratch import materialize

# Sentinel theme assigned to every complaint, which provides the denominators for share and lift.
_ANY_THEME = ""


def discover_themes(reviews: DataFrame, min_support: float) -> DataFrame:
    """Extract complaint keywords from ``commented_reviews``, mapping each ``word`` to a ``theme``.

    A keyword appears in at least a ``min_support`` fraction of negative reviews, and at least twice
    as frequently as in other reviews. Two keywords share a theme if one follows the other in most
    of the negative reviews that contain each.
    """
    negative = col("is_negative")
    total_negative, total_other = reviews.agg(
        count_if(negative), count_if(~negative)
    ).first()
    stop_words = StopWordsRemover.loadDefaultStopWords("portuguese")
    remover = StopWordsRemover(
        inputCol="all", outputCol="words", stopWords=stop_words, locale="pt_BR"
    )
    bigrams = materialize(
        remover.transform(
            reviews.select(negative, array_distinct("words").alias("all"))
        )
        .select("*", posexplode("words").alias("place", "word"))
        .groupBy("word", get("words", col("place") + 1).alias("next_word"))
        .agg(
            count_if(negative).alias("unhappy"),
            count_if(~negative).alias("other"),
            F.sum(when(negative, col("place"))).alias("places"),
        )
    )
    n_negative = col("unhappy")
    is_frequent = n_negative >= max(2, min_support * total_negative)
    is_distinctive = n_negative * float(total_other) >= 2 * col("other") * float(
        total_negative
    )
    keywords = materialize(
        bigrams.groupBy("word")
        .agg(*(F.sum(name).alias(name) for name in ("unhappy", "other", "places")))
        .filter(is_frequent & is_distinctive & col("word").rlike(r"^\p{L}"))
    )

    roots = component_roots(_find_collocations(bigrams, keywords)).withColumnRenamed(
        "node", "word"
    )
    by_mean_position = sort_array(
        collect_list(struct(col("places") / n_negative, "word"))
    )
    return (
        keywords.join(roots, "word", "left")
        .groupBy(coalesce("root", "word"))
        .agg(by_mean_position.word.alias("words"))
        .select(explode("words").alias("word"), array_join("words", " ").alias("theme"))
    )


def review_complaint_topics(
    spark: SparkSession, bronze_dir: str, min_support: float = 0.01
) -> DataFrame:
    """Return the recurring themes of negative reviews, with one row per theme and affected seller.

    A complaint is attributed to every seller in its order, or to a null seller if there is none.
    ``share_of_seller`` is the fraction of the seller's complaints that mention the theme. ``lift``
    divides that by the theme's share of all complaints, so a value above 1 means the theme is
    overrepresented for the seller.
    """
    marketplace = Marketplace(spark, bronze_dir)
    reviews = materialize(commented_reviews(marketplace.raw("raw_reviews")))
    complaints = reviews.filter("is_negative")
    words = complaints.withColumn("word", explode("words"))
    mentions = lookup(words, discover_themes(reviews, min_support), "word")
    per_order = materialize(
        union_by_name([mentions, complaints.withColumn("theme", lit(_ANY_THEME))])
        .groupBy("order_id", "theme")
        .agg(count_distinct("review_id").alias("complaints"))
    )
    per_theme = per_order.groupBy("theme").agg(
        F.sum("complaints").alias("theme_complaints")
    )
    counts = lookup(
        _count_complaints_per_seller(per_order, marketplace.items), per_theme, "theme"
    )

    seller_window = Window.partitionBy("seller_id")
    seller_share = counts.complaint_count / F.max("complaint_count").over(seller_window)
    baseline_share = counts.theme_complaints / F.max("theme_complaints").over(
        seller_window
    )
    return (
        counts.withColumns(
            {"share_of_seller": seller_share, "lift": seller_share / baseline_share}
        )
        .filter(col("theme") != _ANY_THEME)
        .orderBy(
            desc("theme_complaints"), "theme", desc("complaint_count"), "seller_id"
        )
    )


def _find_collocations(bigrams: DataFrame, keywords: DataFrame) -> DataFrame:
    """Return the keyword bigrams that make up over half of each word's negative review count."""
    for key in ("word", "next_word"):
        totals = keywords.select(col("word").alias(key), col("unhappy").alias("total"))
        bigrams = (
            lookup(bigrams, totals, key)
            .filter(2 * col("unhappy") > col("total"))
            .drop("total")
        )
    return bigrams.select("word", "next_word")


def _count_complaints_per_seller(per_order: DataFrame, items: DataFrame) -> DataFrame:
    order_lines = items.select("order_id", "seller_id").dropna()
    order_sellers = materialize(
        filter_by_keys(order_lines, per_order, ["order_id"]).distinct()
    )
    unmatched = per_order.join(
        order_sellers.select("order_id").distinct(), "order_id", "anti"
    )
    return (
        union_by_name([lookup(order_sellers, per_order, "order_id"), unmatched])
        .groupBy("theme", "seller_id")
        .agg(F.sum("complaints").alias("complaint_count"))
    )
