"""Tests for benchmark decontamination, using brute-force references and injected passages."""

import math
import re

import numpy as np
import pyarrow.parquet as pq
import pytest

from tallyhouse.llm import queries
from tallyhouse.llm.decontamination import (
    Decontaminator,
    HammingIndex,
    window_fingerprints,
)
from tallyhouse.llm.simhash import majority_bits
from tests.compare import assert_same_rows, collect_rows
from tests.llm.corpora import make_corpus, edge_case_rows, generate_text, sample_rows


def make_benchmark(spark, *items):
    return spark.createDataFrame(list(items), "item_id long, text string")


def test_window_fingerprints_match_direct_computation():
    hashes = np.random.default_rng(0).integers(0, 2**64, 150, np.uint64)
    hashes[20:90], hashes[90:] = 2**64 - 1, hashes[90:] & np.uint64(0xFFFF)
    for sizes in ([1], [2], [1, 2, 3, 4, 7, 8, 31, 32, 63], [64, 65]):
        seen_sizes = []
        for size, fingerprints in window_fingerprints(hashes, 80, sizes):
            windows = np.concatenate(
                [hashes[start : start + size] for start in range(80)]
            )
            assert np.array_equal(
                fingerprints, majority_bits(windows, np.full(80, size))
            )
            seen_sizes.append(size)
        assert seen_sizes == sizes


@pytest.mark.parametrize("radius", [0, 2, 3, 8, 13])
def test_hamming_index_radius_search_matches_brute_force(radius):
    rng = np.random.default_rng(radius)
    indexed = rng.integers(0, 2**64, 40, np.uint64).repeat(2)
    distances = rng.integers(max(radius - 1, 0), radius + 2, 3000)
    flip_masks = [
        sum(1 << int(bit) for bit in rng.permutation(64)[:n]) for n in distances
    ]
    probes = rng.choice(indexed, len(flip_masks)) ^ np.array(flip_masks, np.uint64)
    expected = np.nonzero(np.bitwise_count(probes[:, None] ^ indexed) <= radius)
    assert set(zip(*HammingIndex(indexed, radius).within_radius(probes))) == set(
        zip(*expected)
    )


def test_flags_sample_documents_containing_benchmark_items(spark, samples):
    def normalize(text):
        return " " + " ".join(re.findall(r"[^\W_]+", text.casefold())) + " "

    data_dir = samples["medium"]
    items = list(
        map(
            normalize,
            pq.read_table(f"{data_dir}/benchmark.parquet")["text"].to_pylist(),
        )
    )
    texts = {doc_id: normalize(text) for doc_id, text, _ in sample_rows(data_dir)}
    match_counts = {
        doc_id: sum(item in text for item in items) for doc_id, text in texts.items()
    }
    expected = [(doc_id, n > 0, n, float(n > 0)) for doc_id, n in match_counts.items()]
    assert collect_rows(queries.benchmark_leaks(spark, data_dir)) == expected
    assert sum(match_counts.values()) > 10


@pytest.mark.parametrize("rules", [Decontaminator(), Decontaminator(pass_lengths=1)])
def test_finds_injected_passages_despite_position_formatting_and_edits(spark, rules):
    short_item = generate_text("short", 18)
    long_item = generate_text("long", 144)
    edited = long_item.split()
    edited[70] = "changed"
    reformatted = short_item.upper().replace(".", " —").replace(" ", "\u00a0\n")
    rows = [
        (1, f"{short_item} {generate_text(1)}"),
        (2, f"{generate_text(2, 9000)} “{reformatted}”"),
        (
            3,
            f"{generate_text(3)} {' '.join(edited)} {generate_text(4)} {short_item} {short_item}",
        ),
        (4, " ".join(long_item.split()[:137])),
        (5, f"{generate_text(5)} Three, Word: item"),
        (6, " ".join(short_item.split()[:9])),
        (7, " ".join(short_item.split()[9:])),
        (8, " ".join(sorted(long_item.split())) + " three word"),
    ]
    edge_case_items = [(None, "three word item"), (4, "?"), (5, None)]
    items = make_benchmark(spark, (1, short_item), (2, long_item), *edge_case_items)
    assert_same_rows(
        rules.matches(make_corpus(spark, rows, partitions=1), items).collect(),
        [
            (1, 1, 0, 18, 1.0),
            (2, 1, 9000, 18, 1.0),
            (3, 1, 384, 18, 1.0),
            (3, 2, 120, 144, 135 / 145),
            (4, 2, 0, 137, 133 / 140),
            (5, None, 120, 3, 1.0),
        ],
    )


def test_downweights_shingles_shared_by_many_items(spark):
    preamble = generate_text("preamble", 90)
    items = make_benchmark(
        spark, *((n, f"{preamble} {'q%d ' % n * 4}") for n in range(30))
    )
    docs = make_corpus(spark, [(1, f"{preamble} an innocent other text")])
    shared_weight = 86 / (1 + math.log(30))
    lenient_report = Decontaminator(min_similarity=0.5).report(docs, items)
    assert_same_rows(
        lenient_report.select("doc_id", "similarity").collect(),
        [(1, shared_weight / (shared_weight + 8))],
    )
    assert (
        shared_weight / (shared_weight + 8) < Decontaminator().min_similarity < 86 / 94
    )


def test_edge_case_rows_are_flagged_independently(spark):
    docs = make_corpus(spark, edge_case_rows())
    items = make_benchmark(
        spark,
        *[(1, generate_text(1, 27))] * 2,
        (2, generate_text(5, 36)),
        (3, generate_text(7, 18)),
    )
    report = Decontaminator().report(docs, items).collect()
    contaminated = sorted(
        (row.doc_id or 0, row.n_items) for row in report if row.contaminated
    )
    assert len(report) == len(edge_case_rows())
    assert contaminated == [(0, 1), (1, 1), (1, 1), (2, 1), (3, 1), (4, 1)]
    clean_df = Decontaminator().clean(docs, items)
    assert clean_df.columns == docs.columns and clean_df.count() == len(report) - len(
        contaminated
    )


def test_empty_inputs_report_no_contamination(spark):
    docs = make_corpus(spark, [(1, "text")])
    assert collect_rows(Decontaminator().report(docs, make_benchmark(spark))) == [
        (1, False, 0, 0.0)
    ]
    assert (
        Decontaminator()
        .report(make_corpus(spark, []), make_benchmark(spark, (1, "a")))
        .count()
        == 0
    )
