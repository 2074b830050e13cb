"""Equi-join helpers for skewed keys, null-safe matching and semi-joins against large tables."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from tallyhouse.sources.scratch import materialized

_ROWS_PER_SALT = 5_000


def lookup(
    rows: DataFrame, table: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join ``rows``, which may be skewed on ``key``, to a lookup table with few rows per key.

    Adaptive query execution (AQE) splits a skewed join partition across tasks, but only if both
    sides come directly from a shuffle and nothing downstream relies on the join's partitioning.
    A side that was just aggregated by the key violates the first condition, and grouping the result
    by the key violates the second. Casting the join key to binary stops the planner from reusing
    the partitioning in either case, so the join can always be split.

    If both sides have few rows per key, a plain join is cheaper. To look up several tables by the
    same key, join those tables to each other first.
    """
    table = table.withColumnRenamed(key, "_lookup_key")
    left_key, right_key = (
        col(name).cast("string").cast("binary") for name in (key, "_lookup_key")
    )
    return rows.join(table, left_key == right_key, how).drop("_lookup_key")


def salted_lookup(rows: DataFrame, table: DataFrame, key: str, by: str) -> DataFrame:
    """Inner join ``rows`` to a lookup table, salting hot keys with a hash of the ``by`` column.

    Use this when joining narrow rows to wide ones: AQE only considers a join's input size and
    would not split those partitions. Each lookup row is replicated once per ``_ROWS_PER_SALT``
    matching rows. ``rows`` is read twice, so it should be materialized.
    """
    salt_counts = rows.groupBy(key).agg(
        ceil(count("*") / _ROWS_PER_SALT).alias("_copies")
    )
    hot_keys = broadcast(salt_counts.filter(col("_copies") > 1))
    num_salts = coalesce("_copies", lit(1))
    all_salts = explode(sequence(lit(0), num_salts - 1))
    salted = rows.join(hot_keys, key, "left").withColumn(
        "_copy", pmod(xxhash64(by), num_salts)
    )
    replicated = table.join(hot_keys, key, "left").withColumn("_copy", all_salts)
    return salted.join(replicated.hint("merge"), [key, "_copy"]).drop(
        "_copies", "_copy"
    )


def join_null_safe(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    condition: Column | None = None,
) -> DataFrame:
    """Join on ``keys`` using null-safe equality, keeping the left side's key columns."""
    right_keys = {key: f"_right_{key}" for key in keys}
    conditions = [
        col(key).eqNullSafe(col(right_key)) for key, right_key in right_keys.items()
    ]
    if condition is not None:
        conditions.append(condition)
    return left.join(right.withColumnsRenamed(right_keys), conditions, how).drop(
        *right_keys.values()
    )


def filter_by_keys(df: DataFrame, keys_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Filter a large table to rows whose ``keys`` occur in ``keys_df`` with a null-safe semi-join.

    ``keys_df`` should have few rows per key, like the output of ``stored_keys``.
    """
    return join_null_safe(df, keys_df.select(*keys), keys, "semi")


@contextmanager
def stored_keys(batch: DataFrame, keys: Sequence[str]) -> Iterator[DataFrame]:
    """Materialize a batch's distinct ``keys`` for filtering large tables within a ``with`` block.

    With size statistics available, Spark broadcasts a small key set. For a larger one it builds a
    runtime Bloom filter that drops most non-matching rows during the scan.
    """
    with materialized(batch.groupBy(*keys).count(), compact=True) as key_counts:
        # Spark only builds the Bloom filter from a join side that has a predicate.
        yield key_counts.filter(col("count") > 0).select(*keys)
