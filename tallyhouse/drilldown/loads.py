"""Read-only queries for inspecting bronze loads and previewing the next customer merge."""

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit

from tallyhouse.functions.times import (
    batch_timestamp,
    days_between,
    timestamp_literal,
    utc_now,
)
from tallyhouse.operators.history import CURRENT
from tallyhouse.periods import PREVIOUS_REPORTING_DATE
from tallyhouse.plans import silver
from tallyhouse.schemas import SILVER
from tallyhouse.sources.bronze import load_times, read_table, split_by_load


def rows_per_load(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Count the rows in each load of each bronze table."""
    by_load = load_times(spark, bronze_dir).groupBy("table_name", "load_ts")
    return by_load.agg(count("*").alias("row_count"))


def last_day_arrivals(
    spark: SparkSession, bronze_dir: str, now: datetime | None = None
) -> DataFrame:
    """Count the rows loaded into each bronze table in the 24 hours up to ``now``."""
    window_end = timestamp_literal(now or utc_now())
    is_recent = col("load_ts").between(
        window_end - lit(timedelta(hours=24)), window_end
    )
    by_table = load_times(spark, bronze_dir).groupBy("table_name")
    return by_table.agg(count_if(is_recent).alias("row_count"))


def bronze_freshness(
    spark: SparkSession, bronze_dir: str, now: datetime | None = None
) -> DataFrame:
    """Return each bronze table's latest load timestamp and its age in days."""
    checked_at = timestamp_literal(now) if now else batch_timestamp()
    by_table = load_times(spark, bronze_dir).groupBy("table_name")
    latest_df = by_table.agg(F.max("load_ts").alias("last_load_ts"))
    age_days = days_between("last_load_ts", "checked_at")
    return latest_df.withColumn("checked_at", checked_at).withColumn(
        "age_days", age_days
    )


def pending_moves(
    spark: SparkSession, bronze_dir: str, since: date = PREVIOUS_REPORTING_DATE
) -> DataFrame:
    """Return the customer versions current at ``since`` that have a pending location change."""
    comparison_df = silver.CUSTOMER_HISTORY.compare(
        *_get_history_and_batch(spark, bronze_dir, since)
    )
    return comparison_df.filter(col("action") == "changed").select("old.*")


def versions_to_end(
    spark: SparkSession,
    bronze_dir: str,
    since: date = PREVIOUS_REPORTING_DATE,
    run_time: datetime | None = None,
) -> DataFrame:
    """Preview the expired SCD2 rows produced by merging customers loaded from ``since`` onward."""
    history_df, batch_df = _get_history_and_batch(spark, bronze_dir, since)
    changes_df = silver.CUSTOMER_HISTORY.merge(
        history_df, batch_df, run_time or utc_now()
    )
    return changes_df.filter(~col(CURRENT)).select(*SILVER["dim_customers"].names)


def versions_to_add(
    spark: SparkSession,
    bronze_dir: str,
    since: date = PREVIOUS_REPORTING_DATE,
    run_time: datetime | None = None,
) -> DataFrame:
    """Preview the SCD2 rows inserted by merging customers loaded from ``since`` onward.

    The new versions are current, open-ended and effective from ``run_time``.
    """
    history_df, batch_df = _get_history_and_batch(spark, bronze_dir, since)
    changes_df = silver.CUSTOMER_HISTORY.merge(
        history_df, batch_df, run_time or utc_now()
    )
    return changes_df.filter(CURRENT).select(*SILVER["dim_customers"].names)


def _get_history_and_batch(
    spark: SparkSession, bronze_dir: str, since: date
) -> tuple[DataFrame, DataFrame]:
    existing_df, incoming_df = split_by_load(
        read_table(spark, bronze_dir, "raw_customers"), since
    )
    history_df = silver.CUSTOMER_HISTORY.build(
        silver.customer_observations(existing_df)
    )
    return history_df, silver.latest_customers(incoming_df)
