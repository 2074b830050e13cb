"""Gap-filled daily time series from sparse dated changes."""

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_add,
    datediff,
    desc,
    explode,
    isnotnull,
    lead,
    lit,
    sequence,
    when,
)


def daily_series(changes: DataFrame, date_col: str, span: str) -> DataFrame:
    """Sum all other columns by ``date_col``, filling missing dates with zeros.

    The series runs from the first to the last date on which the ``span`` column is not null.
    It has one row per calendar day regardless of input size, so windows over it stay small.
    """
    measures = [name for name in changes.columns if name != date_col]
    daily_totals = changes.groupBy(date_col).agg(
        *(F.sum(name).alias(name) for name in measures)
    )
    span_date = when(isnotnull(span), col(date_col))
    start_date = F.min(span_date).over(trailing_days_window(date_col))
    end_date = F.max(span_date).over(Window.orderBy(desc(date_col)))
    in_range = daily_totals.withColumn(
        "_inside", col(date_col).between(start_date, end_date)
    ).filter("_inside")

    gap_days = coalesce(
        datediff(lead(date_col).over(Window.orderBy(date_col)), date_col), lit(1)
    )
    exploded = in_range.withColumn("_gap", gap_days).withColumn(
        "_offset", explode(sequence(lit(0), col("_gap") - 1))
    )
    is_source_date = col("_offset") == 0
    filled_measures = [
        coalesce(when(is_source_date, col(name)), lit(0)).alias(name)
        for name in measures
    ]
    return exploded.select(
        date_add(date_col, col("_offset")).alias(date_col), *filled_measures
    )


def trailing_days_window(date_col: str, num_days: int | None = None) -> WindowSpec:
    """Return a trailing window of ``num_days`` over a ``daily_series``, including the current day.

    The window is cumulative if ``num_days`` is omitted.
    """
    return Window.orderBy(date_col).rowsBetween(
        1 - num_days if num_days else Window.unboundedPreceding, 0
    )
