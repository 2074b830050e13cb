"""Grouped aggregates that can be updated incrementally when source rows change."""

from collections.abc import Mapping
from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, expr

from tallyhouse.functions.money import sum_amounts, times


@dataclass(frozen=True)
class AggregateSpec:
    """An aggregate definition shared by full builds and incremental updates.

    Attributes:
        keys: The grouping columns.
        sums: Numeric columns to sum, keeping their names.
        amounts: Exact monetary columns to sum, keeping their names.
        distinct: Maps each output name to the column whose distinct non-null values it counts.
        maxima: Columns to take the maximum of, keeping their names.
    """

    keys: tuple[str, ...]
    sums: tuple[str, ...] = ()
    amounts: tuple[str, ...] = ()
    distinct: Mapping[str, str] = field(default_factory=dict)
    maxima: tuple[str, ...] = ()

    def of(self, df: DataFrame) -> DataFrame:
        """Aggregate ``df`` according to this spec."""
        return df.groupBy(*self.keys).agg(
            *(F.sum(name).alias(name) for name in self.sums),
            *(
                count_distinct(column).alias(name)
                for name, column in self.distinct.items()
            ),
            *(sum_amounts(col(name)).alias(name) for name in self.amounts),
            *(F.max(name).alias(name) for name in self.maxima),
        )

    def changes(self, df: DataFrame, sign: Column) -> DataFrame:
        """Compute deltas for ``combine`` that retract rows with ``sign`` -1 and add the rest.

        The changed rows must not share distinct-counted values with the other rows of their group,
        and the update must not lower a maximum.
        """
        totals_by_sign = replace(self, keys=(*self.keys, "_sign")).of(
            df.withColumn("_sign", sign)
        )
        signed_cols = {
            name: expr(f"{name} * _sign") for name in (*self.sums, *self.distinct)
        }
        signed_cols |= {name: times(col(name), col("_sign")) for name in self.amounts}
        return totals_by_sign.withColumns(signed_cols).drop("_sign")

    def combine(
        self, partial_totals: DataFrame, keys: tuple[str, ...] | None = None
    ) -> DataFrame:
        """Merge partial aggregates, optionally rolling them up to a subset of the keys."""
        additive_cols = (*self.sums, *self.distinct)
        return replace(
            self, keys=keys or self.keys, sums=additive_cols, distinct={}
        ).of(partial_totals)
