"""Late delivery prediction."""

from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, isnull, month, struct

from tallyhouse.functions.times import days_between, timestamp_literal
from tallyhouse.models.scoring import log_scale, with_probability
from tallyhouse.operators.joins import lookup
from tallyhouse.periods import TRAINING_CUTOFF
from tallyhouse.plans.marketplace import Marketplace
from tallyhouse.sources.scratch import materialize

FEATURES = [
    "promised_days",
    "month",
    "destination",
    "origin",
    "same_state",
    "lines",
    "weight",
]


def build_delivery_examples(marketplace: Marketplace) -> DataFrame:
    """Return orders with a known ``is_late`` label and ``FEATURES`` available at purchase time."""
    order_lines = lookup(marketplace.items, marketplace.sellers, "seller_id", "left")
    by_order = lookup(order_lines, marketplace.products, "product_id", "left").groupBy(
        "order_id"
    )
    line_sort_key = struct(isnull("order_item_id"), "order_item_id", "seller_state")
    item_stats = by_order.agg(
        F.min(line_sort_key)["seller_state"].alias("origin"),
        count("*").alias("lines"),
        F.max("weight_g").alias("weight"),
    )
    delivered = marketplace.orders.dropna(subset=["purchase_ts", "delivery_delay_days"])
    return marketplace.with_home_at_purchase(
        delivered.join(item_stats, "order_id", "left")
    ).select(
        "order_id",
        "purchase_ts",
        "delivered_ts",
        "is_late",
        log_scale(days_between("purchase_ts", "estimated_delivery_ts")).alias(
            "promised_days"
        ),
        month("purchase_ts").cast("string").alias("month"),
        col("state").alias("destination"),
        "origin",
        (col("origin") == col("state")).alias("same_state"),
        log_scale("lines").alias("lines"),
        log_scale("weight").alias("weight"),
    )


def fit_late_delivery(training: DataFrame) -> PipelineModel:
    """Fit a logistic regression of ``label`` on the hashed ``FEATURES``."""
    hasher = FeatureHasher(
        inputCols=FEATURES, outputCol="features", numFeatures=1 << 12
    )
    return Pipeline(stages=[hasher, LogisticRegression(regParam=0.002, tol=1e-4)]).fit(
        training
    )


def late_delivery_model(
    spark: SparkSession,
    bronze_dir: str,
    cutoff: date = TRAINING_CUTOFF,
    model_dir: str | None = None,
) -> DataFrame:
    """Predict the probability of late delivery for orders placed on or after ``cutoff``.

    The model is trained on orders delivered before ``cutoff``.
    """
    examples = materialize(build_delivery_examples(Marketplace(spark, bronze_dir)))
    training = examples.filter(
        greatest("purchase_ts", "delivered_ts") < timestamp_literal(cutoff)
    )
    holdout = examples.filter(col("purchase_ts") >= timestamp_literal(cutoff))
    scored = with_probability(
        fit_late_delivery, training, "is_late", holdout, model_dir
    )
    return scored.select(
        "order_id", "is_late", scored.probability.alias("late_probability")
    )
