"""Deterministic deduplication by key, independent of input order and partitioning."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, struct

from tallyhouse.functions.times import EPOCH, timestamp_literal


def one_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    newest: str | None = None,
    summed: Sequence[str] = (),
) -> DataFrame:
    """Deduplicate ``rows`` by ``keys``, treating null as a regular key value.

    Keeps the row with the latest timestamp in the ``newest`` column, if given. Ties are broken by
    the remaining columns from left to right, ascending with nulls last. The ``summed`` columns are
    excluded from this ordering and are summed over all rows of the key.

    Uses an aggregate instead of a window: partial aggregation shuffles one candidate per key from
    each input partition, so heavily duplicated keys do not cause skew.
    """
    unranked_cols = [*keys, *summed]
    sort_keys = [timestamp_literal(EPOCH) - col(newest), newest] if newest else []
    for name in rows.columns:
        if name not in unranked_cols and name != newest:
            sort_keys += [isnull(name), name]
    sum_exprs = [F.sum(name).alias(name) for name in summed]
    deduplicated = rows.groupBy(*keys).agg(
        F.min(struct(*sort_keys)).alias("_winner"), *sum_exprs
    )
    return deduplicated.select(
        *(name if name in unranked_cols else f"_winner.{name}" for name in rows.columns)
    )
