"""Detect benchmark items in training documents using SimHash over sliding windows.

For each distinct item length, every window of that many words is fingerprinted. Multi-index hashing
over the item fingerprints finds all candidates within the Hamming radius, which are then verified
by the exact weighted Jaccard similarity of their word shingles. The search runs map-side, without
shuffling the documents.
"""

import math
import unicodedata
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    isnotnull,
    log,
    map_from_entries,
    struct,
)

from tallyhouse.llm.simhash import majority_bits
from tallyhouse.llm.spread import compact_partitions, join_decisions, row_key
from tallyhouse.llm.tasks import Batches, map_batches, chunk_text_batches
from tallyhouse.llm.words import ALPHANUMERIC, Words, group_offsets, concat_ranges
from tallyhouse.operators.rows import union_by_name
from tallyhouse.sources.scratch import materialize

_MATCH_ARROW_TYPES = {
    "item_id": pa.int64(),
    "first_word": pa.int64(),
    "n_words": pa.int64(),
    "similarity": pa.float64(),
}
_MATCH_COLUMNS = "item_id long, first_word long, n_words long, similarity double"

# Number of windows fingerprinted at a time, sized to keep their counters in the CPU cache.
_STRIDE = 12_288


@dataclass(frozen=True)
class Decontaminator:
    """Detects and removes documents that contain benchmark items.

    Words are runs of letters and digits; matching ignores case, punctuation and spacing. An item
    shorter than a shingle must appear in full, and an item with no words never matches. A document
    shorter than an item is compared with it as a single window.

    Attributes:
        shingle_words: The number of words per shingle.
        min_similarity: The minimum weighted Jaccard similarity between a window and an item.
            Shingles are weighted by count and down-weighted the more items share them, as with
            instructions and templates.
        radius: The maximum Hamming distance of a candidate. A verbatim copy has distance 0, and
            90% of windows with a similarity of 0.8 are within 13.
        pass_chars: The maximum characters of benchmark text broadcast per pass, unless a single
            item exceeds it.
        pass_lengths: The maximum number of distinct item lengths indexed per pass. A benchmark
            exceeding either limit takes multiple passes over the documents, with the same result.
    """

    shingle_words: int = 5
    min_similarity: float = 0.8
    radius: int = 13
    pass_chars: int = 1 << 20
    pass_lengths: int = 128

    def matches(self, docs_df: DataFrame, benchmark_df: DataFrame) -> DataFrame:
        """Return the best matching window per document and item, taking the earliest on ties.

        ``benchmark_df`` has ``item_id`` and ``text``. The result has ``doc_id``, ``item_id``, the
        window's ``first_word`` and ``n_words``, and its ``similarity``. Duplicate rows count once.
        """
        return self._search(docs_df, benchmark_df).select(
            "key.doc_id", *_MATCH_ARROW_TYPES
        )

    def report(self, docs_df: DataFrame, benchmark_df: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``contaminated``, ``n_items`` and max ``similarity`` for each row."""
        stats = self._search(docs_df, benchmark_df).groupBy("key")
        stats = stats.agg(
            F.count("*").alias("n_items"), F.max("similarity").alias("similarity")
        )
        joined_df = docs_df.select(row_key("text").alias("key")).join(
            stats, "key", "left"
        )
        return joined_df.select(
            "key.doc_id",
            isnotnull("n_items").alias("contaminated"),
            "n_items",
            "similarity",
        ).fillna(0, ["n_items", "similarity"])

    def clean(self, docs_df: DataFrame, benchmark_df: DataFrame) -> DataFrame:
        """Drop the rows that contain a benchmark item, preserving all columns."""
        contaminated_keys_df = (
            self._search(docs_df, benchmark_df).select("key").distinct()
        )
        return join_decisions(docs_df, row_key("text"), contaminated_keys_df, "anti")

    def _search(self, docs_df: DataFrame, benchmark_df: DataFrame) -> DataFrame:
        texts_df = docs_df.select(row_key("text").alias("key"), "text")
        return union_by_name(
            self._one_pass(texts_df, items) for items in self._passes(benchmark_df)
        ).distinct()

    def _one_pass(self, texts_df: DataFrame, items: list[tuple]) -> DataFrame:
        search_broadcast = texts_df.sparkSession.sparkContext.broadcast(
            _ItemSearch(self, items)
        )
        schema = (
            f"key {texts_df.schema['key'].dataType.simpleString()}, {_MATCH_COLUMNS}"
        )
        matches_df = map_batches(
            texts_df, lambda batches: search_broadcast.value.search(batches), schema
        )
        matches_df = materialize(compact_partitions(matches_df))
        search_broadcast.destroy()
        return matches_df

    def _passes(self, benchmark_df: DataFrame) -> Iterator[list[tuple]]:
        """Yield the items for each pass as (item ID, words, shared shingle weights) tuples."""
        items, lengths, n_chars = [], set(), 0
        for item in (
            self._weighted_items(benchmark_df).orderBy("n_words").toLocalIterator()
        ):
            lengths.add(item.n_words)
            n_chars += len(item.words) + _ItemSearch.ITEM_OVERHEAD
            if items and (
                n_chars > self.pass_chars or len(lengths) > self.pass_lengths
            ):
                yield items
                items = []
                lengths = {item.n_words}
                n_chars = len(item.words)
            items.append((item.item_id, item.words, item.weights))
        yield items

    def _weighted_items(self, benchmark_df: DataFrame) -> DataFrame:
        """Return each item's normalized ``words`` and the ``weights`` of its shared shingles."""

        def normalize(batches: Batches) -> Batches:
            for batch in chunk_text_batches(batches):
                words = _normalize_words(batch["text"])
                spans = list(map(words.span, words.bounds, words.counts))
                shingles = [list(_shingles(span, self.shingle_words)) for span in spans]
                yield pa.record_batch(
                    {
                        "item_id": batch["item_id"],
                        "words": pa.array(map(b" ".join, spans), pa.string()),
                        "n_words": words.counts,
                        "shingles": pa.array(shingles, pa.list_(pa.string())),
                    }
                )

        input_df = benchmark_df.select(col("item_id").cast("long"), "text")
        schema = "item_id long, words string, n_words long, shingles array<string>"
        items_df = materialize(
            map_batches(input_df, normalize, schema).filter("n_words > 0")
        )
        item_shingles_df = items_df.select(
            "words", explode("shingles").alias("shingle")
        ).distinct()
        shared_shingles_df = materialize(
            item_shingles_df.groupBy("shingle").count().filter("count > 1")
        )
        weight_entries = collect_list(struct("shingle", 1 / (1 + log("count"))))
        weights = item_shingles_df.join(shared_shingles_df, "shingle").groupBy("words")
        weights = weights.agg(map_from_entries(weight_entries).alias("weights"))
        return items_df.drop("shingles").join(weights, "words", "left")


class HammingIndex:
    """Finds all indexed fingerprints within a Hamming radius of a query by multi-index hashing.

    The radius is split across four 16-bit blocks, so any match must be within the per-block radius
    in at least one block. Each fingerprint is indexed under all block values within that radius.
    """

    _BLOCKS = 4
    _VALUES = 1 << 16
    # Bitmask with one byte per block, where byte i has only bit i set.
    _OWN_BITS = np.array([1, 2, 4, 8], np.uint8).view(np.uint32)

    def __init__(self, fingerprints: np.ndarray, radius: int):
        self._fingerprints = fingerprints
        self._radius = radius
        self._filled = np.zeros(self._VALUES, np.uint8)
        popcounts = np.bitwise_count(np.arange(self._VALUES, dtype=np.uint16))
        keys, members = [], []
        for block, values in enumerate(
            fingerprints.view(np.uint16).reshape(-1, self._BLOCKS).T
        ):
            neighbors = values[:, None] ^ np.flatnonzero(
                popcounts <= (radius - block) // self._BLOCKS
            )
            self._filled[neighbors] |= 1 << block
            keys.append(neighbors.ravel() * self._BLOCKS + block)
            members.append(
                np.repeat(np.arange(len(values), dtype=np.int32), neighbors.shape[1])
            )
        keys = np.concatenate(keys)
        order = np.argsort(keys)
        keys = keys[order]
        self._members = np.concatenate(members)[order]
        # A key's members are contiguous: start at _first[key] and advance while _has_more is set.
        self._has_more = np.append(keys[1:] == keys[:-1], False)
        self._first = np.zeros(
            self._BLOCKS * self._VALUES, np.min_scalar_type(len(keys))
        )
        unique_keys, start_offsets = np.unique(keys, return_index=True)
        self._first[unique_keys] = start_offsets

    def within_radius(self, queries: np.ndarray) -> np.ndarray:
        """Return a 2 x N array of matching query and fingerprint indices. Pairs may repeat."""
        occupancy = self._filled.take(queries.view(np.uint16), mode="wrap").view(
            np.uint32
        )
        occupancy &= self._OWN_BITS
        (query_positions,) = (occupancy != 0).nonzero()
        queries, (hits,) = (
            queries[query_positions],
            (occupancy[query_positions].view(np.uint8) != 0).nonzero(),
        )
        keys = queries.view(np.uint16)[hits].astype(np.intp) << 2 | hits & 3
        query_idx = hits >> 2
        entry_idx = self._first[keys].astype(np.intp)
        matches = np.empty((2, 0), int)
        while len(query_idx):
            member_idx = self._members[entry_idx]
            distances = np.bitwise_count(
                queries[query_idx] ^ self._fingerprints.take(member_idx)
            )
            (in_radius,) = (distances <= self._radius).nonzero()
            if len(in_radius):
                matches = np.hstack(
                    [
                        matches,
                        [query_positions[query_idx[in_radius]], member_idx[in_radius]],
                    ]
                )
            (remaining,) = self._has_more[entry_idx].nonzero()
            query_idx = query_idx[remaining]
            entry_idx = entry_idx[remaining] + 1
        return matches


def window_fingerprints(
    hashes: np.ndarray, n_windows: int, window_sizes: Sequence[int]
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each window size with the SimHashes of the first ``n_windows`` sliding windows.

    All windows grow by one hash at a time. Their 64 vote counters are stored as bit planes, so each
    step takes a few bitwise operations per window. A counter holds the number of ones minus half
    the window size, biased so that the top plane is the fingerprint. The yielded array is
    overwritten on the next iteration.
    """
    max_size = max(window_sizes)
    padded = np.zeros(n_windows + max_size, np.uint64)
    padded[: len(hashes)] = hashes[: len(padded)]
    planes = np.zeros((max_size.bit_length(), n_windows), np.uint64)
    planes[:-1] = ~planes[:-1]
    *lower_planes, top_plane = planes
    carry, next_carry = np.empty((2, n_windows), np.uint64)
    for size in range(1, max_size + 1):
        votes = padded[size - 1 : size - 1 + n_windows]
        if size % 2:
            carry[:] = votes
            for plane in lower_planes:
                np.bitwise_and(plane, carry, out=next_carry)
                plane ^= carry
                carry, next_carry = next_carry, carry
        else:
            np.invert(votes, out=carry)
            for plane in lower_planes:
                plane ^= carry
                carry &= plane
        top_plane ^= carry
        if size in window_sizes:
            yield size, top_plane


class _ItemSearch:
    """Searches documents for one pass's benchmark items. Indexes are built once per worker."""

    # Memory overhead of an item's index entries, in equivalent characters of text.
    ITEM_OVERHEAD = 200

    def __init__(self, config: Decontaminator, items: list[tuple]):
        self._rules = config
        self._ids = [item_id for item_id, _, _ in items]
        self._texts = [words for _, words, _ in items]
        self._lengths = np.array(
            [words.count(" ") + 1 for words in self._texts], np.int64
        )
        self._weights = [
            {shingle.encode(): weight for shingle, weight in (weights or {}).items()}
            for _, _, weights in items
        ]

    def search(self, batches: Batches) -> Batches:
        for batch in chunk_text_batches(batches):
            words, best_matches = _normalize_words(batch["text"]), {}
            word_counts = words.counts
            for doc_idx, first_word, item_idx in sorted(set(self._candidates(words))):
                n_words = min(self._lengths[item_idx], word_counts[doc_idx])
                similarity = self._similarity(
                    words.span(words.bounds[doc_idx] + first_word, n_words), item_idx
                )
                best_similarity = best_matches.get((doc_idx, item_idx), [0])[-1]
                if (
                    similarity >= self._rules.min_similarity
                    and similarity > best_similarity
                ):
                    best_matches[doc_idx, item_idx] = (
                        self._ids[item_idx],
                        first_word,
                        n_words,
                        similarity,
                    )
            if best_matches:
                keys = batch["key"].take([doc_idx for doc_idx, _ in best_matches])
                columns = map(
                    pa.array, zip(*best_matches.values()), _MATCH_ARROW_TYPES.values()
                )
                yield pa.record_batch([keys, *columns], ["key", *_MATCH_ARROW_TYPES])

    @cached_property
    def _indexes(self) -> dict[int, dict[int, tuple[np.ndarray, HammingIndex]]]:
        """Item positions and their Hamming index, by shingle width and then shingles per window."""
        indexes = {}
        for length in np.unique(self._lengths).tolist():
            item_positions = np.flatnonzero(self._lengths == length)
            width = min(length, self._rules.shingle_words)
            words = Words.of(
                pa.array([self._texts[item_idx] for item_idx in item_positions]),
                ALPHANUMERIC,
            )
            fingerprints = majority_bits(*words.rolling_hashes(width))
            index = HammingIndex(fingerprints, self._rules.radius)
            indexes.setdefault(width, {})[length - width + 1] = item_positions, index
        return indexes

    @cached_property
    def _shingles(self) -> list[Counter]:
        width = self._rules.shingle_words
        return [_shingles(text.encode().split(b" "), width) for text in self._texts]

    def _candidates(self, words: Words) -> Iterator[tuple[int, int, int]]:
        """Yield (document index, first word, item index) for windows within an item's radius."""
        for width, indexes in self._indexes.items():
            hashes, counts = words.rolling_hashes(width)
            offsets = group_offsets(counts)
            candidates = [np.empty((3, 0), np.int64)]
            for start in range(0, len(hashes), _STRIDE):
                n_windows = min(_STRIDE, len(hashes) - start)
                for size, fingerprints in window_fingerprints(
                    hashes[start:], n_windows, indexes
                ):
                    item_positions, index = indexes[size]
                    window_idx, member_idx = index.within_radius(fingerprints)
                    if len(window_idx):
                        candidates.append(
                            [
                                start + window_idx,
                                start + window_idx + size,
                                item_positions[member_idx],
                            ]
                        )
            window_starts, window_ends, item_idx = np.hstack(candidates)
            doc_idx = np.searchsorted(offsets, window_starts, "right") - 1
            within_doc = window_ends <= offsets[doc_idx + 1]
            yield from zip(
                *np.stack([doc_idx, window_starts - offsets[doc_idx], item_idx])[
                    :, within_doc
                ].tolist()
            )

            short_docs = np.flatnonzero((counts > 0) & (counts < max(indexes)))
            doc_fingerprints = majority_bits(
                hashes[concat_ranges(offsets[short_docs], counts[short_docs])],
                counts[short_docs],
            )
            for size, (item_positions, index) in indexes.items():
                query_idx, member_idx = index.within_radius(doc_fingerprints)
                pairs = zip(
                    short_docs[query_idx].tolist(), item_positions[member_idx].tolist()
                )
                yield from (
                    (doc_idx, 0, item_idx)
                    for doc_idx, item_idx in pairs
                    if counts[doc_idx] < size
                )

    def _similarity(self, window: list[bytes], item_idx: int) -> float:
        window_shingles = _shingles(window, self._rules.shingle_words)
        item_shingles = self._shingles[item_idx]
        if window_shingles.keys().isdisjoint(item_shingles):
            return 0.0

        def sum_weights(shingles: Counter) -> float:
            weights = self._weights[item_idx]
            return math.fsum(
                count * weights.get(shingle, 1) for shingle, count in shingles.items()
            )

        return sum_weights(window_shingles & item_shingles) / sum_weights(
            window_shingles | item_shingles
        )


def _normalize_words(texts: pa.Array) -> Words:
    casefolded = [
        unicodedata.normalize("NFKC", text or "").casefold()
        for text in texts.to_pylist()
    ]
    non_ascii_separators = r"[^\x00-\x7F\pL\pM\pN]"
    normalized = pc.replace_substring_regex(
        pa.array(casefolded, pa.string()), non_ascii_separators, " "
    )
    return Words.of(normalized, ALPHANUMERIC)


def _shingles(words: list[bytes], width: int) -> Counter:
    shifted = (words[shift:] for shift in range(min(width, len(words))))
    return Counter(map(b" ".join, zip(*shifted)))
