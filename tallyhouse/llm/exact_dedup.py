"""Exact deduplication that compares full texts only for candidate duplicates.

Each partition inserts its text fingerprints into counting quotient filters, one per fingerprint
range, and the filters for each range are merged losslessly. A fingerprint with a count of one
guarantees that its text is unique. All remaining texts are compared byte for byte.
"""

import hashlib
from collections.abc import Iterable
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    conv,
    count,
    desc,
    isnotnull,
    isnull,
    lit,
    pmod,
    rank,
    row_number,
    sha2,
    shiftright,
    struct,
    substring,
    when,
    xxhash64,
)

from tallyhouse.llm.columns import ascii_lower
from tallyhouse.llm.quotient_filter import QuotientFilter
from tallyhouse.llm.spread import (
    compact_partitions,
    join_decisions,
    row_key,
    salted_join,
)
from tallyhouse.llm.tasks import Batches, map_batches, make_text_udf
from tallyhouse.sources.scratch import materialize

# Approximate limits on fingerprints per filter and on duplicates compared per task.
_FILTER_SIZE = 1 << 20
_ROWS_PER_CHUNK = 128


def find_exact_duplicates(docs: DataFrame, fingerprint_bits: int = 48) -> DataFrame:
    """Group rows whose texts are equal after ASCII lowercasing, treating null text as empty.

    Returns each row's ``doc_id``, ``keep_id`` (the largest id in its group), ``group_size``, a
    ``kept`` flag, and ``text_sha256`` of the lowercased text. Exactly one row per group is kept,
    even among identical rows; a null id is kept only if the group has no non-null id.

    Lowering ``fingerprint_bits`` (at most 60) shrinks the filters but causes more collisions, so
    more unique texts are compared. It does not affect the result.
    """
    sha256_udf = make_text_udf(docs.sparkSession, _hash_texts, "string")
    hashed = docs.select(
        row_key("text").alias("key"), sha256_udf("text").alias("text_sha256")
    )
    leading_bits = conv(substring("text_sha256", 1, 15), 16, 10).cast("long")
    fingerprint = shiftright(leading_bits, 60 - fingerprint_bits)
    fingerprinted = materialize(
        compact_partitions(hashed).withColumn("fingerprint", fingerprint)
    )
    duplicate_counts = find_duplicate_fingerprints(fingerprinted, fingerprint_bits)
    with_counts = materialize(
        salted_join(fingerprinted, duplicate_counts, "fingerprint", "key")
    )

    unique_docs = with_counts.filter(isnull("count")).select(
        "key.doc_id",
        col("key.doc_id").alias("keep_id"),
        lit(1).cast("long").alias("group_size"),
        lit(True).alias("kept"),
        "text_sha256",
    )
    n_buckets = ceil(col("count") / _ROWS_PER_CHUNK)
    salt = when(n_buckets > 1, pmod(xxhash64("key"), n_buckets)).alias("piece")
    candidates = (
        with_counts.filter(isnotnull("count"))
        .select("key", "fingerprint", salt)
        .distinct()
    )
    texts = join_decisions(
        docs.select("doc_id", "text"), row_key("text"), candidates, "inner"
    )
    return unique_docs.unionByName(
        _group_candidates_by_text(texts.withColumn("text", ascii_lower("text")))
    )


def find_duplicate_fingerprints(
    df: DataFrame, bits: int, filter_size: int = _FILTER_SIZE
) -> DataFrame:
    """Return each ``fingerprint`` that occurs more than once, with its ``count``."""
    low_bits = max(bits - (df.count() // filter_size).bit_length(), 1)

    def build_filters(batches: Batches) -> Batches:
        for fingerprints in _rebatch_column(batches, filter_size):
            sorted_fingerprints = np.sort(fingerprints).view(np.uint64)
            spans, starts = np.unique(
                sorted_fingerprints >> low_bits, return_index=True
            )
            span_values = np.split(
                sorted_fingerprints & (1 << low_bits) - 1, starts[1:]
            )
            filters = [
                QuotientFilter.of(values, low_bits).to_bytes() for values in span_values
            ]
            yield pa.record_batch({"span": spans.view(np.int64), "filter": filters})

    def count_duplicates(batches: Batches) -> Batches:
        rows = (row for batch in batches for row in batch.to_pylist())
        for span, group in groupby(rows, itemgetter("span")):
            merged = _merge_filters(
                QuotientFilter.from_bytes(row["filter"]) for row in group
            )
            is_duplicate = merged.counts > 1
            fingerprints = (
                merged.fingerprints()[is_duplicate].view(np.int64) | span << low_bits
            )
            yield pa.record_batch(
                {"fingerprint": fingerprints, "count": merged.counts[is_duplicate]}
            )

    filters = map_batches(
        df.select("fingerprint"), build_filters, "span long, filter binary"
    )
    filters_by_span = filters.repartition("span").sortWithinPartitions("span")
    return map_batches(
        filters_by_span, count_duplicates, "fingerprint long, count long"
    )


def _hash_texts(texts: pa.Array) -> pa.Array:
    lowercased = pc.ascii_lower(texts.fill_null(""))
    return pa.array(
        [hashlib.sha256(text.as_buffer()).hexdigest() for text in lowercased],
        pa.string(),
    )


def _rebatch_column(batches: Batches, size: int) -> Iterable[np.ndarray]:
    """Yield a single-column partition as arrays of roughly ``size`` values."""
    buffer, n_buffered = [], 0
    for batch in batches:
        buffer.append(batch.column(0).to_numpy())
        n_buffered += len(batch)
        if n_buffered >= size:
            yield np.concatenate(buffer)
            buffer, n_buffered = [], 0
    if n_buffered:
        yield np.concatenate(buffer)


def _merge_filters(filters: Iterable[QuotientFilter]) -> QuotientFilter:
    """Merge a stream of filters, buffering at most twice as many slots as the result has."""
    buffer, n_slots = [], 0
    for quotient_filter in filters:
        buffer.append(quotient_filter)
        n_slots += len(quotient_filter.counts)
        if n_slots > 2 * len(buffer[0].counts):
            buffer = [QuotientFilter.merge(buffer)]
            n_slots = len(buffer[0].counts)
    return QuotientFilter.merge(buffer)


def _group_candidates_by_text(candidates: DataFrame) -> DataFrame:
    """Group candidate duplicates by text within each fingerprint.

    Skewed fingerprints are salted into several buckets (``piece``). Each bucket is grouped
    separately, then one representative of each distinct text is compared across buckets.
    """
    bucket_window = Window.partitionBy("fingerprint", "piece").orderBy("text")
    same_text_window = bucket_window.rangeBetween(Window.currentRow, Window.currentRow)
    tiebreak_window = Window.partitionBy("fingerprint", "piece").orderBy(
        "text", desc("doc_id")
    )
    is_representative = row_number().over(tiebreak_window) == rank().over(bucket_window)
    grouped = candidates.select(
        "doc_id",
        F.max("doc_id").over(same_text_window).alias("keep_id"),
        count("*").over(same_text_window).alias("group_size"),
        is_representative.alias("kept"),
        sha2("text", 256).alias("text_sha256"),
        struct("fingerprint", "piece", rank().over(bucket_window).alias("rank")).alias(
            "variant"
        ),
        when(is_representative & isnotnull("piece"), col("text")).alias("text"),
    )
    grouped = materialize(grouped)
    merge_window = Window.partitionBy("variant.fingerprint", "text")
    merged_stats = struct(
        F.max("keep_id").over(merge_window).alias("keep_id"),
        F.sum("group_size").over(merge_window).alias("group_size"),
        (
            row_number().over(merge_window.orderBy(desc("keep_id"), "variant")) == 1
        ).alias("kept"),
    )
    totals = grouped.filter(isnotnull("text")).select(
        "variant", merged_stats.alias("whole")
    )
    return grouped.join(totals, "variant", "left").select(
        "doc_id",
        coalesce("whole.keep_id", "keep_id").alias("keep_id"),
        coalesce("whole.group_size", "group_size").alias("group_size"),
        (col("kept") & coalesce("whole.kept", lit(True))).alias("kept"),
        "text_sha256",
    )
