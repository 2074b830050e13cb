"""Streaming discovery of new files in a directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, unix_millis

_BINARY_FILES = "path string, modificationTime timestamp, length long, content binary"


def file_stream_options(files_per_batch: int | None = None) -> dict:
    """Return the reader options shared by all file streams.

    By default, Spark skips files more than a week older than the newest it has seen. Backfills and
    copies preserve old modification times, so ``maxFileAge`` is effectively disabled.
    """
    rate_limit = {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}
    return {"maxFileAge": "36500d", "recursiveFileLookup": True, **rate_limit}


def stream_new_files(
    spark: SparkSession, location: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the ``uri`` and ``modified`` time of new files without opening them."""
    reader = spark.readStream.options(**file_stream_options(files_per_batch))
    listing = reader.load(location, format="binaryFile", schema=_BINARY_FILES)
    return listing.select(
        col("_metadata.file_path").alias("uri"),
        unix_millis("modificationTime").alias("modified"),
    )
