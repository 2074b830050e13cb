"""SparkSession setup for the CLI and helpers for running concurrent jobs in one session."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

# Performance tuning only; these settings never affect results.
RECOMMENDED_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Prefer shuffled hash joins to sort-merge joins when runtime partition sizes fit this limit.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Filter the history scan by a batch's join keys even when they are too large to broadcast.
    "spark.sql.optimizer.runtime.bloomFilter.creationSideThreshold": "1g",
    "spark.sql.optimizer.runtime.bloomFilter.expectedNumItems": "4000000",
    "spark.sql.optimizer.runtime.bloomFilter.numBits": "67108864",
}
STARTUP_SETTINGS = {
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.ui.explainMode": "simple",
    "spark.ui.enabled": "false",
}


def build_session() -> SparkSession:
    """Return the active session, or create one with the recommended settings.

    Values from ``spark-submit`` or ``spark-defaults.conf`` override the recommended settings.
    """
    if active := SparkSession.getActiveSession():
        return active
    builder = SparkSession.builder.appName("tallyhouse").config(map=STARTUP_SETTINGS)
    spark = builder.getOrCreate()
    for name, value in RECOMMENDED_SETTINGS.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)
    return spark


def run_concurrently(
    spark: SparkSession, func: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Submit independent Spark jobs concurrently so that large jobs do not block small ones."""
    items = list(items)
    with ThreadPoolExecutor(max(len(items), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
        return [future.result() for future in futures]
