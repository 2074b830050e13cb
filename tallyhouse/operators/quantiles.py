"""Exact medians and percentiles of groups that are too large for one task."""

from collections.abc import Callable, Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, floor, log1p, signum, when

from tallyhouse.operators.joins import join_null_safe

# Histogram bins per factor of e. Even the full range of doubles needs fewer than 400,000 bins.
_BINS_PER_LOG_UNIT = 256


def order_statistics(
    value_counts: DataFrame,
    keys: Sequence[str],
    value_col: str,
    weight_col: str,
    rank_fns: Mapping[str, Callable[[Column], Column]],
) -> DataFrame:
    """Return the values at the given ranks within each group, ignoring nulls.

    Args:
        value_counts: One row per group and distinct ``value_col``, with its frequency in
            ``weight_col``. It is read twice, so materialize it first if it is expensive.
        rank_fns: Maps each output column name to a function from group size to a 1-based rank.

    Spark's ``percentile`` buffers an entire group in one task's memory. This instead uses a
    histogram to find the narrow bin containing each rank, and sorts only those bins.
    """
    signed_log = signum(value_col) * log1p(F.abs(value_col))
    binned = value_counts.dropna(subset=value_col).withColumn(
        "_bin", floor(signed_log * _BINS_PER_LOG_UNIT)
    )
    group_window = Window.partitionBy(*keys)
    histogram = binned.groupBy(*keys, "_bin").agg(F.sum(weight_col).alias("_rows"))
    histogram = histogram.withColumns(
        {
            "_size": F.sum("_rows").over(group_window),
            "_before": F.sum("_rows").over(group_window.orderBy("_bin")) - col("_rows"),
        }
    )
    ranks_in_bin = {
        name: rank_fn(col("_size")) - col("_before")
        for name, rank_fn in rank_fns.items()
    }
    target_bins = histogram.filter(
        reduce(or_, (rank.between(1, col("_rows")) for rank in ranks_in_bin.values()))
    )

    last_rank = F.sum(weight_col).over(
        Window.partitionBy(*keys, "_bin").orderBy(value_col)
    )
    ranked = join_null_safe(binned, target_bins, [*keys, "_bin"]).withColumn(
        "_last", last_rank
    )
    first_rank = col("_last") - col(weight_col) + 1
    return ranked.groupBy(*keys).agg(
        *(
            F.min(when(rank.between(first_rank, col("_last")), col(value_col))).alias(
                name
            )
            for name, rank in ranks_in_bin.items()
        )
    )


def nearest_rank(percentile: int) -> Callable[[Column], Column]:
    """Return a function that maps a group size to the rank of ``percentile``, rounded up."""
    return lambda group_size: ceil(group_size * percentile / 100)
