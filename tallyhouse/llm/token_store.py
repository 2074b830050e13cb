"""Token ids stored as Parquet list columns, laid out for predicate pushdown and column pruning.

A store holds two Parquet tables:

``tokens``
    Range-partitioned and sorted by ``doc_id``, with one file per partition: ``doc_id``, ``part``,
    ``offset`` (the token offset within the partition), ``n_tokens``, ``token_ids`` and optional
    ``metadata``. Row groups and pages are small and indexed, so a filter on ``doc_id`` or
    ``offset`` skips the non-matching ones, and reading lengths or metadata scans no token pages.
``parts``
    One row per partition: ``part``, ``part_start`` (the token count of all earlier partitions),
    ``part_tokens`` and ``part_docs``. It is written last, so it also marks the store as complete.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    greatest,
    least,
    lit,
    spark_partition_id,
    struct,
    xxhash64,
)

from tallyhouse.llm.encoding import Encoder
from tallyhouse.llm.tasks import CHUNK_BYTES, Batches, map_batches, chunk_text_batches
from tallyhouse.sources import files


@dataclass(frozen=True)
class Layout:
    """Parquet encoding and sizing options for the token files.

    Attributes:
        encoding: ``dictionary`` bit-packs each id to the width a row group's vocabulary needs;
            ``delta`` packs differences between adjacent ids, so reads need no dictionary page.
        part_docs: Target number of documents per file. Files grow beyond this if the file count
            would otherwise exceed the session's number of shuffle partitions.
        row_group_bytes: Target row group size.
        page_bytes: Target page size. A page is the smallest unit of a selective read.
        page_rows: Maximum number of documents per page, in every column.
        compression: Page compression codec.
    """

    encoding: Literal["dictionary", "delta"] = "dictionary"
    part_docs: int = 16_000
    row_group_bytes: int = 32 << 20
    page_bytes: int = 512 << 10
    page_rows: int = 128
    compression: str = "zstd"

    def writer_options(self) -> dict:
        """Return the Parquet writer options. Column and offset indexes are always written."""
        use_dictionary = {"dictionary": True, "delta": False}[self.encoding]
        return {
            "compression": self.compression,
            "parquet.writer.version": "v2",
            "parquet.enable.dictionary": use_dictionary,
            "parquet.dictionary.page.size": 4 << 20,
            "parquet.block.size": self.row_group_bytes,
            "parquet.page.size": self.page_bytes,
            "parquet.page.row.count.limit": self.page_rows,
            # A single document can exceed the page size, so check the size frequently.
            "parquet.page.size.row.check.min": 1,
            "parquet.page.size.row.check.max": self.page_rows,
        }


@dataclass(frozen=True)
class TokenStore:
    """A tokenized corpus stored in the directory ``path``."""

    spark: SparkSession
    path: str

    @classmethod
    def write(
        cls,
        docs: DataFrame,
        path: str,
        encoder: Encoder,
        eos_id: int,
        metadata: Sequence[str] = (),
        layout: Layout = Layout(),
    ) -> "TokenStore":
        """Tokenize each document, append ``eos_id`` and write a new store. Fails if one exists.

        A null or empty text is encoded as just ``eos_id``. Rows with a duplicate ``doc_id`` are all
        written, ordered by text hash, and null ids sort last. The ``metadata`` columns are stored
        in a struct.
        """
        store = cls(docs.sparkSession, path)
        columns = [
            "doc_id",
            *([struct(*metadata).alias("metadata")] if metadata else []),
        ]
        sort_keys = [asc_nulls_last("doc_id"), xxhash64("text")]
        max_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        n_partitions = min(
            max(round(docs.count() / layout.part_docs), 1), max_partitions
        )
        sorted_df = docs.select(*columns, "text").repartitionByRange(
            n_partitions, *sort_keys
        )
        sorted_df = sorted_df.sortWithinPartitions(*sort_keys)

        def encode_partition(batches: Batches) -> Batches:
            tokens_written = 0
            for batch in chunk_text_batches(batches, 4 * CHUNK_BYTES):
                ids, offsets = encoder.encode(batch["text"])
                ids = np.insert(ids, offsets[1:], eos_id)
                offsets = offsets + np.arange(len(offsets))
                id_lists = pa.ListArray.from_arrays(offsets, ids)
                doc_info = batch.drop_columns("text")
                yield pa.record_batch(
                    [
                        *doc_info.columns,
                        tokens_written + offsets[:-1],
                        np.diff(offsets),
                        id_lists,
                    ],
                    [*doc_info.column_names, "offset", "n_tokens", "token_ids"],
                )
                tokens_written += len(ids)

        schema = f"{sorted_df.drop('text').schema.toNullable().toDDL()}, offset long, n_tokens long"
        encoded = map_batches(
            sorted_df, encode_partition, f"{schema}, token_ids array<int>"
        )
        writer = encoded.withColumn("part", spark_partition_id()).write
        writer.options(**layout.writer_options()).parquet(
            files.join_path(path, "tokens")
        )

        sizes = store._table("tokens").groupBy("part")
        sizes = sizes.agg(
            F.sum("n_tokens").alias("part_tokens"), count("*").alias("part_docs")
        )
        part_start = F.sum("part_tokens").over(Window.orderBy("part")) - col(
            "part_tokens"
        )
        sizes.withColumn("part_start", part_start).write.parquet(
            files.join_path(path, "parts")
        )
        return store

    def documents(self) -> DataFrame:
        """Return one row per document, with its token offset in the corpus as ``start``.

        The other columns are ``doc_id``, optional ``metadata``, ``n_tokens`` and ``token_ids``.
        Filters and column pruning are pushed down to the Parquet scan.
        """
        part_starts = self._table("parts").select("part", "part_start")
        docs = self._table("tokens").join(part_starts, "part")
        start = col("part_start") + col("offset")
        return docs.withColumn("start", start).drop("part", "part_start", "offset")

    def token_range(self, start: int, stop: int) -> DataFrame:
        """Return ``doc_id``, ``start`` and ``token_ids`` for corpus offsets ``[start, stop)``.

        There is one row per overlapping document, sliced to the range. Token counts are read first
        to locate the pages that hold the range.
        """
        base = col("part_start")
        parts = self._table("parts").filter(
            (base < stop) & (base + col("part_tokens") > start)
        )
        docs = (
            self._table("tokens")
            .filter(_min_max_filter(parts, "part"))
            .join(parts, "part")
        )
        base += col("offset")
        slice_start = greatest(base, lit(start))
        length = least(base + col("n_tokens"), lit(stop)) - slice_start
        docs = docs.filter(length > 0)
        ids = F.slice(
            "token_ids", (slice_start - base + 1).cast("int"), length.cast("int")
        )
        docs = docs.filter(_min_max_filter(docs, "offset"))
        return docs.select("doc_id", slice_start.alias("start"), ids.alias("token_ids"))

    def _table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(files.join_path(self.path, name))


def _min_max_filter(df: DataFrame, col_name: str) -> Column:
    """Build a literal min/max predicate covering ``df``, which Parquet can use to skip pages."""
    return col(col_name).between(*df.agg(F.min(col_name), F.max(col_name)).first())
