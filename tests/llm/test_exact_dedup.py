"""Tests for counting quotient filters, and for exact deduplication against the reference SQL."""

from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.definitions import definition
from tallyhouse.llm import queries
from tallyhouse.llm.exact_dedup import (
    find_exact_duplicates,
    find_duplicate_fingerprints,
)
from tallyhouse.llm.quotient_filter import QuotientFilter
from tests.compare import assert_matches_sql, collect_rows
from tests.llm.corpora import make_corpus, edge_case_rows, write_corpus


@given(
    st.sampled_from([1, 7, 60]),
    st.lists(st.lists(st.integers(0, 2**60 - 1)), min_size=1),
)
@settings(deadline=None, database=None)
def test_filter_serialization_and_merge_are_lossless(bits, partitions):
    partitions = [[value % 2**bits for value in values] for values in partitions]
    serialized = [
        QuotientFilter.of(np.array(values, np.uint64), bits).to_bytes()
        for values in partitions
    ]
    merged = QuotientFilter.merge(
        [QuotientFilter.from_bytes(data) for data in serialized]
    )
    counts = list(zip(merged.fingerprints().tolist(), merged.counts.tolist()))
    assert counts == sorted(Counter(sum(partitions, [])).items())


def test_serialized_filter_omits_quotient_bits():
    fingerprints = np.random.default_rng(0).integers(0, 2**40, 2**16, np.uint64)
    assert (
        len(QuotientFilter.of(fingerprints, 40).to_bytes()) * 8 < (40 - 16 + 4) * 2**16
    )


def test_counts_are_summed_across_partitions_and_ranges(spark):
    values = np.random.default_rng(1).integers(0, 2**10, 900).tolist()
    df = spark.createDataFrame(
        [(value,) for value in values], "fingerprint long"
    ).repartition(4)
    expected = sorted(
        (value, count) for value, count in Counter(values).items() if count > 1
    )
    assert (
        collect_rows(find_duplicate_fingerprints(df, bits=10, filter_size=100))
        == expected
    )


def test_sample_corpus_matches_sql(spark, samples):
    duplicates_df = queries.exact_copies(spark, samples["medium"])
    assert_matches_sql(duplicates_df, definition("exact_copies"), samples["medium"])


@pytest.mark.parametrize("fingerprint_bits", [2, 48])
def test_edge_cases_skew_and_hash_collisions_match_sql(
    spark, tmp_path, fingerprint_bits
):
    skewed_rows = [(100 + i % 500, ["Café", "CAFé", "cafÉ"][i % 3]) for i in range(900)]
    rows = [
        *edge_case_rows(),
        *skewed_rows,
        *[(None, "café"), (None, "nameless"), (None, "NAMELESS")] * 90,
    ]
    result = find_exact_duplicates(make_corpus(spark, rows), fingerprint_bits)
    assert_matches_sql(result, definition("exact_copies"), write_corpus(tmp_path, rows))


def test_empty_corpus_returns_no_duplicate_groups(spark):
    assert find_exact_duplicates(make_corpus(spark, [])).count() == 0
