"""Global ranks and running totals without shuffling the table to a single partition."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, row_number, spark_partition_id

from tallyhouse.sources.scratch import materialize


def rank_with_running_total(
    df: DataFrame, order_by: Sequence[Column], amount_col: str
) -> DataFrame:
    """Add a 1-based ``rank``, and the ``running_total`` and ``grand_total`` of ``amount_col``.

    ``order_by`` must not produce ties. Rows are range-partitioned, ranked within each partition,
    and then offset by the totals of the preceding partitions, which take one summary row each.
    The partitioned data is materialized first because Spark samples the range boundaries, making
    them non-deterministic.
    """
    repartitioned = df.repartitionByRange(*order_by)
    partitioned_df = materialize(
        repartitioned.withColumn("_range", spark_partition_id())
    )
    partition_totals = partitioned_df.groupBy("_range").agg(
        count("*").alias("_rows"), F.sum(amount_col).alias("_amount")
    )
    cumulative_window = Window.orderBy("_range")
    offsets = partition_totals.select(
        "_range",
        (F.sum("_rows").over(cumulative_window) - col("_rows")).alias("_rows_before"),
        (F.sum("_amount").over(cumulative_window) - col("_amount")).alias(
            "_amount_before"
        ),
        F.sum("_amount").over(Window.partitionBy()).alias("grand_total"),
    )
    partition_window = Window.partitionBy("_range").orderBy(*order_by)
    return partitioned_df.join(offsets, "_range").select(
        *df.columns,
        (col("_rows_before") + row_number().over(partition_window)).alias("rank"),
        (col("_amount_before") + F.sum(amount_col).over(partition_window)).alias(
            "running_total"
        ),
        "grand_total",
    )
