"""Skew-resistant joins and running totals that stay distributed when one key has most rows."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    lit,
    octet_length,
    pmod,
    spark_partition_id,
    struct,
    to_json,
    xxhash64,
)

from tallyhouse.operators.joins import join_null_safe
from tallyhouse.sources.scratch import materialize

# Broadcast thresholds: a row limit for narrow numeric tables and a byte limit for all others.
BROADCAST_ROWS = 500_000
BROADCAST_BYTES = 32 << 20


def row_key(*columns: Column | str) -> Column:
    """Build a composite key that distinguishes documents even with null or duplicate ids.

    The key is a struct of the id and a hash of ``columns``, so an equi-join on it is null-safe.
    """
    return struct("doc_id", xxhash64(*columns).alias("content"))


def compact_partitions(rows: DataFrame) -> DataFrame:
    """Rebalance a narrow projection of a text scan to avoid one tiny partition per input split."""
    return rows.hint("rebalance")


def join_decisions(
    docs: DataFrame, key: Column, decisions: DataFrame, how: str
) -> DataFrame:
    """Join documents to a narrow table, matching the ``key`` expression to its ``key`` column.

    The table is materialized and, up to ``BROADCAST_ROWS`` rows, broadcast to avoid shuffling text.
    Otherwise both sides are shuffled. Its non-key columns are appended to those of ``docs``.
    """
    decisions = materialize(decisions)
    if decisions.count() <= BROADCAST_ROWS:
        decisions = broadcast(decisions)
    joined = docs.select(key.alias("key"), struct("*").alias("doc")).join(
        decisions, "key", how
    )
    return joined.select("doc.*", *joined.columns[2:])


def salted_join(
    rows: DataFrame, lookup: DataFrame, key: str, salt_by: str
) -> DataFrame:
    """Left-join ``rows`` to a lookup table with one row per ``key``, salting to mitigate skew.

    The salt is a hash of ``salt_by``. Each lookup row is replicated only for the salts that occur
    with its key, so rare keys add no overhead. ``rows`` is read twice.
    """
    n_salts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salted = rows.withColumn("_salt", pmod(xxhash64(salt_by), lit(n_salts)))
    salted_lookup = salted.select(key, "_salt").distinct().join(lookup, key)
    return salted.join(salted_lookup, [key, "_salt"], "left").drop("_salt")


def make_group_joiner(
    lookup: DataFrame, key: str
) -> Callable[[DataFrame, str], DataFrame]:
    """Return a function that left-joins rows to a materialized lookup with one row per ``key``.

    The join is null-safe. Lookups of up to ``BROADCAST_BYTES`` are broadcast. Larger ones use a
    join salted by the column passed to the returned function.
    """
    size_bytes = lookup.agg(F.sum(octet_length(to_json(struct("*"))))).first()[0] or 0
    null_safe_key = struct(key)
    lookup = lookup.withColumn("_group", null_safe_key).drop(key)

    def join(rows: DataFrame, salt_by: str) -> DataFrame:
        rows = rows.withColumn("_group", null_safe_key)
        if size_bytes <= BROADCAST_BYTES:
            return rows.join(broadcast(lookup), "_group", "left").drop("_group")
        return salted_join(rows, lookup, "_group", salt_by).drop("_group")

    return join


def with_running_totals(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    amounts: Sequence[str],
) -> DataFrame:
    """Add a per-group exclusive running sum (``_before``) and total (``_total``) for each amount.

    Rows are range-partitioned into roughly equal partitions, so a large group spans many tasks.
    Each partition's running sums are computed locally and offset by the totals of the preceding
    partitions, which need only one row each per group. The partitions are materialized first
    because Spark samples range boundaries, so recomputing them is not deterministic.
    """
    partitioned = rows.repartitionByRange(*keys, *order_by)
    ranges = materialize(partitioned.withColumn("_range", spark_partition_id()))
    range_keys = [*keys, "_range"]
    group_window = Window.partitionBy(*keys)

    def sum_before(col: str, window: Window) -> Column:
        preceding = window.rowsBetween(Window.unboundedPreceding, -1)
        return coalesce(F.sum(col).over(preceding), lit(0))

    range_totals = ranges.groupBy(*range_keys).agg(
        *(F.sum(c).alias(c) for c in amounts)
    )
    offsets = range_totals.select(
        *range_keys,
        *(
            sum_before(c, group_window.orderBy("_range")).alias(f"{c}_before")
            for c in amounts
        ),
        *(F.sum(c).over(group_window).alias(f"{c}_total") for c in amounts),
    )
    range_window = Window.partitionBy(*range_keys).orderBy(*order_by)
    cumsums = {
        f"{c}_before": F.col(f"{c}_before") + sum_before(c, range_window)
        for c in amounts
    }
    return (
        join_null_safe(ranges, offsets, range_keys).withColumns(cumsums).drop("_range")
    )
