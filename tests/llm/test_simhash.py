"""Tests for SimHash clustering against brute-force pairwise comparison."""

import random
from functools import cache
from itertools import combinations

import pytest
from xxhash import xxh64_intdigest

from tallyhouse.llm import queries
from tallyhouse.llm.simhash import SimHash, _choose_segment_widths
from tests.compare import in_order, collect_rows
from tests.llm.corpora import (
    make_corpus,
    ascii_lower,
    edge_case_rows,
    sample_rows,
    split_words,
)


@cache
def fingerprint(text):
    words = split_words(ascii_lower(text))
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    bits = [f"{xxh64_intdigest(shingle.encode(), 42):064b}" for shingle in shingles]
    return int(
        "0" + "".join("01"[2 * votes.count("1") > len(bits)] for votes in zip(*bits)), 2
    )


def components(nodes, edges):
    """Map each node to the set of nodes in its connected component."""
    component_by_node = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        if dst not in component_by_node[src]:
            merged = component_by_node[src] | component_by_node[dst]
            component_by_node.update(dict.fromkeys(merged, merged))
    return component_by_node


def near(values, radius):
    return [
        (a, b)
        for a, b in combinations(values, 2)
        if ((a ^ b) % 2**64).bit_count() <= radius
    ]


def brute_force(rows):
    fingerprints = [(doc_id, fingerprint(text)) for doc_id, text, _ in rows]
    values = {value for _, value in fingerprints}
    component_by_value = components(values, near(values, 2))

    def get_min_doc_id(component):
        return min(
            (i for i, value in fingerprints if value in component and i is not None),
            default=None,
        )

    return [
        (doc_id, value, get_min_doc_id(component_by_value[value]))
        for doc_id, value in fingerprints
    ]


def test_sample_corpus_clusters_match_brute_force(spark, samples):
    clusters = brute_force(sample_rows(samples["small"]))
    expected = [
        (doc_id, f"{value:016x}", component) for doc_id, value, component in clusters
    ]
    assert collect_rows(queries.simhash_clusters(spark, samples["small"])) == expected
    assert len({component for _, _, component in expected}) < len(expected)


def test_edge_case_clusters_match_brute_force(spark):
    clusters = SimHash().clusters(make_corpus(spark, edge_case_rows())).collect()
    unsigned = [
        (doc_id, value % 2**64, component) for doc_id, value, component in clusters
    ]
    assert in_order(unsigned) == in_order(brute_force(edge_case_rows()))
    assert {(5, 0, 5), (6, 0, 5), (7, 0, 5)} < set(unsigned)


@pytest.mark.parametrize(
    ("radius", "tile_size"), [(0, 1024), (2, 1024), (2, 2), (3, 16)]
)
def test_tiling_preserves_connected_components(spark, radius, tile_size):
    rng = random.Random(radius)
    values = [0, 2**64 - 1, 2**63, *(rng.getrandbits(64) for _ in range(60))]
    for _ in range(700):
        flip_mask = sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, 4)))
        values.append(rng.choice(values) ^ flip_mask)
    signed = [value - 2**64 * (value >= 2**63) for value in values]
    fingerprints_df = spark.createDataFrame(
        [(value,) for value in signed], "fingerprint long"
    )
    edges = SimHash(radius=radius, tile_size=tile_size).links(fingerprints_df).collect()
    assert components(signed, edges) == components(signed, near(signed, radius))


def test_segment_count_grows_with_corpus_size():
    width_lists = [_choose_segment_widths(10**power, 1024) for power in (3, 6, 9, 11)]
    assert [len(widths) for widths in width_lists] == sorted(
        {len(widths) for widths in width_lists}
    )
    assert {sum(widths) for widths in width_lists} == {64}


def test_deduplicate_keeps_one_complete_row_per_cluster(spark):
    docs = make_corpus(spark, edge_case_rows())
    deduplicated_df = SimHash().deduplicate(docs)
    assert deduplicated_df.columns == docs.columns
    expected_ids = [-(2**63), 1, 4, 4, 5, 8, 9, 10, 2**63 - 1, None, None]
    rows = collect_rows(deduplicated_df)
    assert [row[0] for row in rows] == expected_ids and set(rows) <= set(
        collect_rows(docs)
    )


def test_empty_corpus_returns_no_clusters(spark):
    assert SimHash().clusters(make_corpus(spark, [])).count() == 0
