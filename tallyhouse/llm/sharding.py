"""Shard a corpus by proportional stratified interleaving, preserving its source distribution.

The rows of each source are shuffled by a seeded hash and spaced evenly over the interval from 0 to
1. Sorting all rows by that fractional rank interleaves sources proportionally, so any contiguous
range, and therefore every shard, matches the distribution to within a few rows per source.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit, struct, to_json, xxhash64

from tallyhouse.llm.columns import uniform
from tallyhouse.llm.spread import row_key, with_running_totals
from tallyhouse.sources.scratch import materialized


def assign_shards(df: DataFrame, n_shards: int, seed: int = 0) -> DataFrame:
    """Add ``shard`` and ``slot`` (zero-based position in the shard), overwriting them if present.

    Shard row counts differ by at most one. The result is deterministic for a given seed, regardless
    of row order or partitioning. A null ``source`` is treated as its own source, and duplicate rows
    each get a slot. All columns go through the sort, so drop text columns or use ``write_shards``.
    """
    if n_shards < 1:
        raise ValueError("There must be at least one shard.")
    keyed = df.drop("shard", "slot").select(
        struct("*").alias("row"),
        "source",
        xxhash64(lit(seed), "doc_id").alias("shuffled"),
        xxhash64(to_json(struct("*"))).alias("tie"),
        lit(1).alias("rows"),
    )
    with materialized(keyed) as materialized_df:
        ranked = with_running_totals(
            materialized_df, ["source"], ["shuffled", "tie"], ["rows"]
        )
    # Use a random offset per source so that small sources don't cluster in the middle shards.
    fraction = (col("rows_before") + uniform(seed, "source")) / col("rows_total")
    fractional_ranks = ranked.select("row", fraction.alias("fraction"), "tie", "rows")
    ordered = with_running_totals(fractional_ranks, [], ["fraction", "tie"], ["rows"])
    sharded = ordered.withColumn(
        "shard", expr(f"rows_before * {n_shards} div rows_total")
    )
    shard_start = expr(f"(shard * rows_total + {n_shards - 1}) div {n_shards}")
    slot = (col("rows_before") - shard_start).alias("slot")
    return sharded.select("row.*", col("shard").cast("int"), slot)


def write_shards(docs: DataFrame, path: str, n_shards: int, seed: int = 0) -> None:
    """Write full documents to a new directory, one Parquet file per ``shard`` in ``slot`` order."""
    row_json = to_json(struct("*"))
    keyed = docs.drop("shard", "slot").select(
        row_key(row_json).alias("key"), struct("*").alias("doc")
    )
    assignments = assign_shards(
        keyed.select("key", "doc.doc_id", "doc.source"), n_shards, seed
    )
    sharded = (
        keyed.dropDuplicates(["key"])
        .join(assignments, "key")
        .select("doc.*", "shard", "slot")
    )
    sorted_docs = sharded.repartitionById(n_shards, "shard").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_docs.write.partitionBy("shard").parquet(path)
