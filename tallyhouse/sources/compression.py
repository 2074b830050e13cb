"""Compression settings for the warehouse's Parquet files."""

from pyspark.sql import DataFrame, DataFrameWriter


def compressed_writer(df: DataFrame) -> DataFrameWriter:
    """Return a writer that uses Zstandard unless the session configures a Parquet codec.

    Random hexadecimal IDs account for most of a table's size. Zstandard compresses them by half,
    while Spark's default, Snappy, does not compress them at all.
    """
    codec = df.sparkSession.conf.get("spark.sql.parquet.compression.codec", None)
    return df.write.option("compression", codec or "zstd")
