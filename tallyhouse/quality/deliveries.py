"""Feed delivery checks for volume anomalies, duplicate files and header mismatches."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    avg,
    bit_xor,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    greatest,
    lit,
    nullif,
    replace,
    struct,
    to_date,
    var_samp,
    when,
    xxhash64,
)

from tallyhouse.operators.calendar import daily_series
from tallyhouse.operators.joins import lookup
from tallyhouse.schemas import BRONZE
from tallyhouse.sources.bronze import load_times, read_table
from tallyhouse.sources.landing import expected_columns
from tallyhouse.sources.scratch import materialize


def landing_file_audit(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Audit each file in ``landing_records`` for two problems that ingestion cannot detect.

    Fields are mapped by position, so a file that fails ``header_ok`` may load into the wrong
    columns. Files are tracked by path, so a duplicate of an earlier file (``copy_of``) loads twice.

    Files are compared by a 128-bit digest that XORs per-record hashes, so the aggregation order
    does not matter.
    """
    header = F.max(when(col("record_no") == 1, replace("record_text", lit('"'))))
    digests = [
        bit_xor(xxhash64(lit(seed), "record_no", "record_text")) for seed in (1, 2)
    ]
    file_stats = materialize(
        read_table(spark, bronze_dir, "landing_records")
        .groupBy("file_path")
        .agg(
            F.min("landed_at").alias("landed_at"),
            count_if(col("record_no") > 1).alias("record_count"),
            header.alias("header"),
            concat_ws(":", *digests).alias("content"),
        )
    )
    earliest_path = F.min(struct("landed_at", "file_path"))["file_path"].alias(
        "original"
    )
    originals = (
        file_stats.filter(col("record_count") > 0).groupBy("content").agg(earliest_path)
    )
    header_ok = col("header") == array_join(expected_columns("file_path"), ",")
    return lookup(file_stats, originals, "content", "left").select(
        "file_path",
        "landed_at",
        "record_count",
        coalesce(header_ok, lit(False)).alias("header_ok"),
        nullif("original", "file_path").alias("copy_of"),
    )


def load_volume_anomalies(
    spark: SparkSession, bronze_dir: str, days: int = 28, deviations: float = 4.0
) -> DataFrame:
    """Find anomalous daily row counts per bronze table, using a trailing window of ``days`` days.

    Days without a load count as zero rows. A day is flagged if its absolute z-score exceeds
    ``deviations``. The standard deviation is floored at that of Poisson arrivals, and at one row,
    to avoid false positives on low-volume feeds.
    """
    loads = load_times(spark, bronze_dir)
    daily_counts = loads.groupBy(to_date("load_ts").alias("load_date")).agg(
        count("*").alias("all_tables"),
        *(count_if(loads.table_name == name).alias(name) for name in BRONZE),
    )
    series = daily_series(daily_counts, "load_date", span="all_tables")
    counts = series.unpivot("load_date", list(BRONZE), "table_name", "row_count")

    window = (
        Window.partitionBy("table_name").orderBy("load_date").rowsBetween(-days, -1)
    )
    mean = avg("row_count").over(window)
    variance = greatest(var_samp("row_count").over(window), mean, lit(1.0))
    z_score = when(
        count("*").over(window) == days, (counts.row_count - mean) / variance**0.5
    )
    return counts.select(
        "table_name",
        "load_date",
        "row_count",
        mean.alias("expected_rows"),
        z_score.alias("z_score"),
    ).filter(F.abs("z_score") > deviations)
