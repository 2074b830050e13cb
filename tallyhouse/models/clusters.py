"""Customer clustering on recency, frequency and monetary value (RFM)."""

import logging
from datetime import date

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_position, col, isnotnull, lit, log

from tallyhouse.plans.marketplace import Marketplace
from tallyhouse.plans.reports import CUSTOMER_SEGMENTS
from tallyhouse.session import run_concurrently
from tallyhouse.sources.scratch import materialize

logger = logging.getLogger(__name__)


def fit_best_kmeans(
    df: DataFrame, n_clusters: int, n_init: int = 3, max_iter: int = 50
) -> KMeansModel:
    """Fit k-means with several seeds, since a single run can get stuck in a local optimum.

    Return the model with the most non-empty clusters, breaking ties by lowest training cost.
    """

    def fit(seed: int) -> KMeansModel:
        return KMeans(k=n_clusters, seed=seed, maxIter=max_iter, tol=0.01).fit(df)

    def selection_key(model: KMeansModel) -> tuple[int, float]:
        return (
            -sum(size > 0 for size in model.summary.clusterSizes),
            model.summary.trainingCost,
        )

    best_model = min(
        run_concurrently(df.sparkSession, fit, range(n_init)), key=selection_key
    )
    if best_model.summary.numIter >= max_iter:
        logger.warning(
            "K-means was stopped after %d steps and may not have settled.", max_iter
        )
    return best_model


def customer_rfm_clusters(
    spark: SparkSession, bronze_dir: str, as_of: date | None = None, n_clusters: int = 5
) -> DataFrame:
    """Return each customer's k-means cluster alongside their rule-based gold segment.

    Frequency and spend are log-transformed, and all three features are standardized. Cluster ids
    are assigned in ascending order of spend, so they are comparable across runs.
    """
    segments = CUSTOMER_SEGMENTS.build(Marketplace(spark, bronze_dir).table, as_of)
    valid_rfm = segments.filter(isnotnull("recency_days") & (col("monetary") > 0))
    features = array("recency_days", log("frequency"), log("monetary")).alias("point")
    customers = materialize(valid_rfm.select("customer_id", "segment", features))
    if not customers.agg(F.min("point") < F.max("point")).first()[0]:
        # Spark's k-means needs at least two distinct points.
        return customers.drop("point").withColumn("cluster_id", lit(0).cast("bigint"))

    vectors = customers.withColumn("point", array_to_vector("point"))
    scaler = StandardScaler(inputCol="point", outputCol="features", withMean=True).fit(
        vectors
    )
    scaled = scaler.transform(vectors)
    model = fit_best_kmeans(scaled, n_clusters)
    centroid_spend = [centroid[-1] for centroid in model.clusterCenters()]
    ids_by_spend = lit(
        sorted(range(len(centroid_spend)), key=centroid_spend.__getitem__)
    )
    cluster_id = array_position(ids_by_spend, col("prediction")) - 1
    return model.transform(scaled).select(
        "customer_id", "segment", cluster_id.alias("cluster_id")
    )
