"""Daily revenue forecasts by category.

Daily revenue for a single category is too noisy to estimate a trend or weekly seasonality, so the
forecast is top-down: total marketplace revenue is projected for each weekday, then allocated to
categories by their recent revenue shares.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_add,
    datediff,
    explode,
    greatest,
    lit,
    sequence,
    to_date,
    try_divide,
    weekday,
)

from tallyhouse.analytics.revenue import category_sales
from tallyhouse.functions.regression import WeightedLinearFit
from tallyhouse.operators.calendar import daily_series
from tallyhouse.operators.joins import join_null_safe
from tallyhouse.periods import FORECAST_START
from tallyhouse.plans.marketplace import Marketplace
from tallyhouse.sources.scratch import materialize

_TREND_HALF_LIFE_DAYS = 182
# With this many weeks of history the slope is shrunk by half; with fewer, the mean dominates.
_MIN_HISTORY_WEEKS = 8
_SHARE_HALF_LIFE_DAYS = 120


def forecast_revenue(daily: DataFrame, start: date, days: int) -> DataFrame:
    """Compute ``forecast_revenue`` per ``category`` and ``forecast_date`` from daily ``revenue``.

    Every ``day`` before ``start`` is used, with exponentially decaying weights. Rows on or after
    ``start`` are ignored.
    """
    offset = datediff("day", lit(start))
    history = daily.filter(offset < 0)
    fit = WeightedLinearFit(
        offset, col("revenue"), 2 ** (offset / _TREND_HALF_LIFE_DAYS)
    )
    shrinkage_factor = count("*") ** 2 / (count("*") ** 2 + _MIN_HISTORY_WEEKS**2)
    trends = (
        daily_series(history.select("day", "revenue"), "day", span="revenue")
        .groupBy(weekday("day").alias("weekday"))
        .agg(
            fit.mean(fit.y).alias("level"),
            fit.mean(offset).alias("centre"),
            coalesce(shrinkage_factor * fit.slope, lit(0.0)).alias("slope"),
        )
    )

    weighted_revenue = F.sum(col("revenue") * 2 ** (offset / _SHARE_HALF_LIFE_DAYS))
    weights = history.groupBy("category").agg(weighted_revenue.alias("weight"))
    horizon = weights.withColumn("ahead", explode(sequence(lit(0), lit(days - 1))))
    date_spine = horizon.withColumn("forecast_date", date_add(lit(start), col("ahead")))
    total = col("level") + col("slope") * (col("ahead") - col("centre"))
    share = try_divide("weight", history.agg(weighted_revenue).scalar())
    return date_spine.join(
        trends, weekday("forecast_date") == trends.weekday, "left"
    ).select(
        "category",
        "forecast_date",
        greatest(share * total, lit(0.0)).alias("forecast_revenue"),
    )


def category_revenue_forecast(
    spark: SparkSession, bronze_dir: str, start: date = FORECAST_START, days: int = 28
) -> DataFrame:
    """Return forecast and actual daily revenue for each category, beginning at ``start``."""
    sales = category_sales(Marketplace(spark, bronze_dir))
    by_day = sales.groupBy("category", to_date("purchase_ts").alias("day"))
    daily = materialize(by_day.agg(F.sum("revenue").alias("revenue")))
    actuals = daily.withColumnRenamed("day", "forecast_date")
    join_keys = ["category", "forecast_date"]
    return join_null_safe(
        forecast_revenue(daily, start, days), actuals, join_keys, "left"
    ).select(
        *join_keys,
        coalesce("revenue", lit(0.0)).alias("actual_revenue"),
        "forecast_revenue"
    )
