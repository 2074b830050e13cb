"""Repeat purchase prediction from customer order history."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    datediff,
    exp,
    explode,
    lit,
    log,
    when,
)

from tallyhouse.models.scoring import log_scale, with_probability
from tallyhouse.periods import REPEAT_PURCHASE_CUTOFF
from tallyhouse.plans.marketplace import Marketplace
from tallyhouse.sources.scratch import materialize

_LOOKBACK_DAYS = (30, 90, 270)
FEATURES = ["frequency", "one_off", "idle", "log_idle", "tenure", "missed_orders"]
FEATURES += [f"momentum_{days}" for days in _LOOKBACK_DAYS]


def customer_snapshots(
    orders: DataFrame, snapshot_dates: Sequence[date], horizon_days: int
) -> DataFrame:
    """Build point-in-time ``FEATURES`` and a ``bought_again`` label per customer and ``as_of``."""
    purchases = orders.select("customer_id", "purchase_ts").dropna()
    age_days = datediff("as_of", "purchase_ts")
    past_age_days = when(age_days > 0, age_days)
    momentum_features = [
        log_scale(F.sum(exp(-past_age_days / days))).alias(f"momentum_{days}")
        for days in _LOOKBACK_DAYS
    ]
    history = (
        purchases.withColumn("as_of", explode(lit(list(snapshot_dates))))
        .groupBy("customer_id", "as_of")
        .agg(
            count(past_age_days).alias("past_orders"),
            bool_or(age_days.between(1 - horizon_days, 0)).alias("bought_again"),
            F.min(past_age_days).alias("idle"),
            F.max(past_age_days).alias("first_age"),
            *momentum_features,
        )
        .filter(col("past_orders") > 0)
    )
    # Use the customer's historical order rate to estimate the orders missed since their last one.
    order_rate = (history.past_orders - 1) / (
        history.first_age - history.idle + horizon_days
    )
    return history.withColumns(
        {
            "frequency": log("past_orders"),
            "one_off": (history.past_orders == 1).cast("double"),
            "log_idle": log_scale("idle"),
            "tenure": log_scale("first_age"),
            "missed_orders": log_scale(order_rate * history.idle),
        }
    )


def fit_repeat_purchase(training: DataFrame) -> PipelineModel:
    """Fit a logistic regression that predicts ``label`` from ``FEATURES``."""
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="features")
    return Pipeline(
        stages=[assembler, LogisticRegression(regParam=0.002, tol=1e-4)]
    ).fit(training)


def repeat_purchase_model(
    spark: SparkSession,
    bronze_dir: str,
    cutoff: date = REPEAT_PURCHASE_CUTOFF,
    horizon_days: int = 90,
    model_dir: str | None = None,
) -> DataFrame:
    """Predict each customer's probability of buying again within ``horizon_days`` of ``cutoff``.

    The model is trained on snapshots taken one and two horizons earlier, whose labels are fully
    observed by the cutoff.
    """
    snapshot_dates = [cutoff - timedelta(days=lag * horizon_days) for lag in range(3)]
    orders = Marketplace(spark, bronze_dir).placed_orders
    snapshots = materialize(customer_snapshots(orders, snapshot_dates, horizon_days))
    training_df = snapshots.filter(snapshots.as_of < cutoff)
    scoring_df = snapshots.filter(snapshots.as_of == cutoff)
    scored = with_probability(
        fit_repeat_purchase, training_df, "bought_again", scoring_df, model_dir
    )
    probability = scored.probability.alias("repeat_probability")
    return scored.select("customer_id", "past_orders", "bought_again", probability)
