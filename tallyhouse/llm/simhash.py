"""Near-duplicate detection using SimHash fingerprints and an exact, tiled Hamming distance search.

The difference in population counts is a lower bound on the Hamming distance between fingerprints,
and the same holds for each bit segment. Distinct fingerprints are therefore grouped into tiles by
their per-segment population counts. Only tiles whose counts differ by at most the radius in total
are compared, using XOR and popcount; no other tile pairs are generated. Larger corpora use more
segments, which keeps the work per fingerprint nearly constant without missing any matches.
"""

import math
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    first,
    isnull,
    lit,
    pmod,
    shiftleft,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from tallyhouse.llm.spread import (
    compact_partitions,
    join_decisions,
    row_key,
    salted_join,
)
from tallyhouse.llm.tasks import Batches, map_batches, make_text_udf
from tallyhouse.llm.words import LOWER_CASE, Words, group_indices
from tallyhouse.operators.components import component_roots
from tallyhouse.sources.scratch import materialize

BITS = 64
HASH_SEED = 42

# With more segments, the population counts would overflow a 64-bit cell id.
_MAX_SEGMENTS = 21
_BITS_OF_BYTE = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
)


@dataclass(frozen=True)
class SimHash:
    """A SimHash near-duplicate detector.

    Attributes:
        shingle_words: Number of words per shingle. ASCII letters are lowercased before hashing.
        radius: Maximum Hamming distance between two matching fingerprints.
        tile_size: Approximate maximum number of fingerprints per tile. Does not affect the result.
    """

    shingle_words: int = 3
    radius: int = 2
    tile_size: int = 1024

    def clusters(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``doc_id``, 64-bit ``fingerprint`` and ``component_id``.

        ``component_id`` is the smallest id in the connected component, with nulls last. Texts
        without words have a zero fingerprint and are matched normally. Duplicate rows are kept.
        """
        component_id = col("leader.doc_id").alias("component_id")
        return self._with_leaders(docs).select(
            "key.doc_id", "fingerprint", component_id
        )

    def deduplicate(self, docs: DataFrame) -> DataFrame:
        """Keep the row with the smallest id in each cluster, preserving all columns.

        If several rows share that id and text, only one is kept.
        """
        key_counts = self._with_leaders(docs).groupBy("key", "leader").count()
        is_leader = col("key") == col("leader")
        duplicate_keys = materialize(
            key_counts.filter(~is_leader | (col("count") > 1)).select(
                "key", is_leader.alias("leads")
            )
        )
        key = row_key("text")
        unique = join_decisions(docs, key, duplicate_keys.select("key"), "anti")
        duplicates = join_decisions(
            docs, key, duplicate_keys.filter("leads").select("key"), "semi"
        )
        deduped = (
            duplicates.groupBy(key).agg(first(struct("*")).alias("doc")).select("doc.*")
        )
        return unique.union(deduped)

    def links(self, fingerprints: DataFrame) -> DataFrame:
        """Return ``fingerprint`` edges that preserve the match graph's connected components."""
        distinct = materialize(fingerprints.select("fingerprint").distinct())
        widths = _choose_segment_widths(distinct.count(), self.tile_size)
        tiles = materialize(_build_tiles(distinct, widths, self.tile_size))
        offsets = lit(_neighbor_cell_offsets(widths, self.radius)).cast("array<long>")
        left_tiles = tiles.withColumn("step", explode(offsets)).alias("ours")
        tile_pairs = left_tiles.join(
            tiles.alias("theirs"),
            expr(
                "ours.cell + step = theirs.cell AND (step > 0 OR ours.part <= theirs.part)"
            ),
        ).select(
            col("ours.members").alias("ours"), col("theirs.members").alias("theirs")
        )
        return map_batches(tile_pairs, self._compare, "one long, other long")

    def _with_leaders(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``key``, ``fingerprint`` and cluster representative (``leader``)."""
        simhash_udf = make_text_udf(docs.sparkSession, self._fingerprints, "long")
        keyed = docs.select(
            row_key("text").alias("key"), simhash_udf("text").alias("fingerprint")
        )
        keyed = materialize(compact_partitions(keyed))
        roots = component_roots(materialize(compact_partitions(self.links(keyed))))
        roots = roots.toDF("fingerprint", "root")
        min_key = F.min(struct(isnull("key.doc_id").alias("unnamed"), "key")).alias(
            "first"
        )
        min_keys = (
            keyed.groupBy("fingerprint").agg(min_key).join(roots, "fingerprint", "left")
        )
        nodes = materialize(
            min_keys.withColumn("root", coalesce("root", "fingerprint"))
        )
        leaders = nodes.groupBy("root").agg(F.min("first")["key"].alias("leader"))
        lookup = salted_join(nodes, leaders, "root", "fingerprint").select(
            "fingerprint", "leader"
        )
        return salted_join(keyed, lookup, "fingerprint", "key")

    def _fingerprints(self, texts: pa.Array) -> pa.Array:
        hashes, counts = Words.of(texts, LOWER_CASE).shingle_hashes(
            self.shingle_words, HASH_SEED
        )
        return pa.array(majority_bits(hashes, counts).view(np.int64))

    def _compare(self, batches: Batches) -> Batches:
        for batch in batches:
            edges = [np.empty((2, 0), np.uint64)]
            for left, right in zip(
                _to_numpy_arrays(batch["ours"]), _to_numpy_arrays(batch["theirs"])
            ):
                matches = np.flatnonzero(
                    np.bitwise_count(left[:, None] ^ right) <= self.radius
                )
                if len(matches):
                    row, column = np.divmod(matches, len(right))
                    edges.append(
                        _link_to_component_roots(np.stack([left[row], right[column]]))
                    )
            src, dst = _link_to_component_roots(np.hstack(edges)).view(np.int64)
            yield pa.record_batch({"one": src, "other": dst})


def majority_bits(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Return the bitwise strict majority of each consecutive group of 64-bit hashes."""
    offsets = group_indices(counts) * 256
    bit_counts = [
        np.bincount(offsets + byte, minlength=256 * len(counts)).reshape(-1, 256)
        @ _BITS_OF_BYTE
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    majority = 2 * np.hstack(bit_counts) > counts[:, None]
    return np.packbits(majority, axis=1, bitorder="little").view(np.uint64).ravel()


def _choose_segment_widths(n_fingerprints: int, tile_size: int) -> list[int]:
    """Return bit widths for the fewest segments at which the expected cell size fits one tile."""
    for n_segments in range(1, _MAX_SEGMENTS + 1):
        widths = [(BITS + index) // n_segments for index in range(n_segments)]
        collision_prob = math.prod(
            math.comb(2 * width, width) / 4**width for width in widths
        )
        if n_fingerprints * collision_prob <= tile_size:
            break
    return widths


def _place_values(widths: list[int]) -> list[int]:
    """Return the place values of a cell id, whose digits are the per-segment population counts."""
    return [(max(widths) + 3) ** index for index in range(len(widths))]


def _neighbor_cell_offsets(widths: list[int], radius: int) -> list[int]:
    """Return the non-negative id offsets from a cell to cells within ``radius``, including zero."""
    deltas = [0, *(sign * value for value in _place_values(widths) for sign in (1, -1))]
    offsets = {0}
    for _ in range(radius):
        offsets = {offset + delta for offset in offsets for delta in deltas}
    return sorted(offset for offset in offsets if offset >= 0)


def _build_tiles(
    fingerprints: DataFrame, widths: list[int], tile_size: int
) -> DataFrame:
    """Collect distinct fingerprints as ``members`` per ``cell``, split by ``part`` if oversized."""
    cell, shift = lit(0), 0
    for width, place_value in zip(widths, _place_values(widths)):
        segment = shiftrightunsigned(shiftleft("fingerprint", shift), BITS - width)
        cell = cell + bit_count(segment).cast("long") * place_value
        shift = shift + width
    bucketed = fingerprints.withColumn("cell", cell)
    tile_counts = bucketed.groupBy("cell").agg(
        ceil(count("*") / tile_size).alias("parts")
    )
    joined = bucketed.join(materialize(tile_counts.filter("parts > 1")), "cell", "left")
    part = pmod(xxhash64("fingerprint"), coalesce("parts", lit(1))).alias("part")
    return joined.groupBy("cell", part).agg(
        collect_list("fingerprint").alias("members")
    )


def _to_numpy_arrays(lists: pa.ListArray) -> list[np.ndarray]:
    values = lists.values.to_numpy().view(np.uint64)
    return [values[start:end] for start, end in pairwise(lists.offsets.to_pylist())]


def _link_to_component_roots(edges: np.ndarray) -> np.ndarray:
    """Reduce a 2 x N edge array to one edge from each non-root node to its component's minimum."""
    nodes, endpoints = np.unique(edges, return_inverse=True)
    endpoints = endpoints.reshape(edges.shape)
    root = np.arange(len(nodes))
    while (endpoints[0] != endpoints[1]).any():
        np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
        while (root != root[root]).any():
            root = root[root]
        endpoints = root[endpoints]
    non_root_mask = root != np.arange(len(nodes))
    return np.stack([nodes[non_root_mask], nodes[root[non_root_mask]]])
