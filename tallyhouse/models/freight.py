"""Freight cost prediction for shipments."""

import sys
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    avg,
    coalesce,
    col,
    greatest,
    least,
    lit,
    sort_array,
    try_divide,
    when,
    zeroifnull,
)

from tallyhouse.functions.regression import WeightedLinearFit
from tallyhouse.functions.times import timestamp_literal
from tallyhouse.operators.joins import lookup
from tallyhouse.periods import TRAINING_CUTOFF
from tallyhouse.plans.marketplace import Marketplace
from tallyhouse.sources.scratch import materialize

# Standard volumetric weight divisor, which carriers use to bill bulky parcels.
_CM3_PER_KG = 6000
# The sample weight is 0.5 at this limit and decays beyond it: most heavier values are typos.
_MAX_PLAUSIBLE_KG = 300


@dataclass(frozen=True)
class Tariff:
    """A linear freight model: a price per lane at the mean weight, plus a rate per extra kilogram.

    Attributes:
        lanes: The ``lane_price`` of each ``lane`` seen in training.
        usual_price: The overall mean price, used as the fallback for unseen lanes.
    """

    lanes: DataFrame
    usual_price: float
    usual_kg: float
    rate_per_kg: float

    @classmethod
    def fit(cls, shipments: DataFrame) -> "Tariff":
        """Fit weighted least squares with one intercept per lane, in a single aggregation pass.

        Each lane gets one pseudo-observation at the mean price to regularize low-volume lanes.
        """
        training = shipments.dropna(subset="actual_freight")
        kg = col("billable_kg")
        freight = col("actual_freight")
        robust_weight = 1 / (1 + (kg / _MAX_PLAUSIBLE_KG) ** 4)
        sample_weight = coalesce(robust_weight, lit(1.0))
        wls = WeightedLinearFit(kg, freight, robust_weight)
        sums = materialize(
            training.groupBy("lane").agg(
                F.sum(sample_weight).alias("shipments"),
                F.sum(sample_weight * freight).alias("freight"),
                zeroifnull(F.sum(robust_weight)).alias("weighed"),
                zeroifnull(F.sum(robust_weight * kg)).alias("kg"),
                wls.covariation.alias("covariation"),
                wls.variation.alias("variation"),
            )
        )
        ratios = [
            ("freight", "shipments"),
            ("kg", "weighed"),
            ("covariation", "variation"),
        ]
        ratio_exprs = (zeroifnull(try_divide(*map(F.sum, ratio))) for ratio in ratios)
        mean_price, kg, rate = sums.agg(*ratio_exprs).first()
        freight_at_mean_kg = sums.freight - rate * (sums.kg - sums.weighed * kg)
        lane_price = (freight_at_mean_kg + mean_price) / (sums.shipments + 1)
        return cls(
            sums.select("lane", lane_price.alias("lane_price")), mean_price, kg, rate
        )

    def quote(self, shipments: DataFrame) -> DataFrame:
        """Add ``predicted_freight``, assuming the mean weight where ``billable_kg`` is null."""
        price = coalesce("lane_price", lit(self.usual_price))
        surcharge = self.rate_per_kg * zeroifnull(col("billable_kg") - self.usual_kg)
        freight = greatest(_clamp_to_finite(price + surcharge), lit(0.0)).alias(
            "predicted_freight"
        )
        return lookup(shipments, self.lanes, "lane", "left").select(
            *shipments.columns, freight
        )


def build_shipments(marketplace: Marketplace) -> DataFrame:
    """Return mean ``actual_freight``, ``billable_kg`` and ``lane`` by order, product and seller."""
    keys = ["order_id", "product_id", "seller_id"]
    by_shipment = marketplace.items.dropna(subset=keys).groupBy(*keys)
    orders = marketplace.placed_orders.dropna(subset="purchase_ts")
    df = by_shipment.agg(avg("freight_value").alias("actual_freight"))
    df = lookup(df, marketplace.with_home_at_purchase(orders), "order_id")
    df = lookup(df, marketplace.products, "product_id", "left")
    df = lookup(df, marketplace.sellers, "seller_id", "left")

    billable_kg = greatest(
        *map(_measured, (df.weight_g / 1000, df.volume_cm3 / _CM3_PER_KG))
    )
    sorted_states = sort_array(array("seller_state", "state"))
    return df.select(
        *keys,
        "purchase_ts",
        "actual_freight",
        billable_kg.alias("billable_kg"),
        array_join(sorted_states, "-", null_replacement="?").alias("lane"),
    )


def freight_cost_model(
    spark: SparkSession, bronze_dir: str, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Predict freight for shipments ordered on or after ``cutoff``, even those without actuals."""
    shipments = materialize(build_shipments(Marketplace(spark, bronze_dir)))
    before_cutoff = col("purchase_ts") < timestamp_literal(cutoff)
    predictions = Tariff.fit(shipments.filter(before_cutoff)).quote(
        shipments.filter(~before_cutoff)
    )
    return predictions.drop("purchase_ts", "billable_kg", "lane")


def _measured(kilograms: Column) -> Column:
    return when(kilograms > 0, _clamp_to_finite(kilograms))


def _clamp_to_finite(value: Column) -> Column:
    return least(value, lit(sys.float_info.max))
