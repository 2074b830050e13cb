"""Tests for source mixing: targets against iterative redistribution, and sampling probabilities."""

from collections import Counter, defaultdict
from itertools import cycle

import pytest
from pyspark.sql.functions import get, lit, pmod

from tallyhouse.llm import queries, spread
from tallyhouse.llm.columns import uniform
from tallyhouse.llm.mixing import Mixture, named_weights
from tests.compare import in_order, collect_rows
from tests.llm.corpora import (
    make_corpus,
    edge_case_rows,
    sample_rows,
    split_words,
    write_corpus,
)


def redistribute_targets(sizes):
    names = sorted(sizes, key=lambda name: (name is None, name))
    weights, capped = dict(zip(names, cycle([5, 2, 1]))), {}
    while True:
        uncapped = [name for name in names if name not in capped]
        scale = (sum(sizes.values()) - sum(capped.values())) / sum(
            map(weights.get, uncapped)
        )
        newly_capped = {
            name: 3 * sizes[name]
            for name in uncapped
            if scale * weights[name] > 3 * sizes[name]
        }
        if not newly_capped:
            return capped | {name: scale * weights[name] for name in uncapped}
        capped |= newly_capped


def assert_meets_targets(result, rows):
    sizes = [(doc_id, len(split_words(text)), source) for doc_id, text, source in rows]
    assert in_order((row.doc_id, row.size, row.source) for row in result) == in_order(
        sizes
    )
    by_source = defaultdict(list)
    for row in result:
        by_source[row.source].append(row)
    totals = {
        source: sum(row.size for row in group) for source, group in by_source.items()
    }
    for source, target in redistribute_targets(totals).items():
        group = by_source[source]
        assert all(row.source_size == totals[source] for row in group)
        assert all(row.target == pytest.approx(target) for row in group)
        assert all(
            row.taken == row.copies * row.size and 0 <= row.copies <= 3 for row in group
        )
        assert max(row.copies for row in group) - min(row.copies for row in group) <= 1
        assert (
            abs(sum(row.taken for row in group) - target)
            <= max(row.size for row in group) / 2
        )


def test_sample_corpus_meets_source_targets(spark, samples):
    result = queries.source_mixture(spark, samples["medium"]).collect()
    assert_meets_targets(result, sample_rows(samples["medium"]))


def test_applied_mixture_matches_plan_for_edge_case_rows(
    spark, configure, monkeypatch, tmp_path
):
    rows = edge_case_rows() + [
        (100 + n, "word " * (n % 40), f"site{n % 3}") for n in range(600)
    ]
    result = queries.source_mixture(spark, write_corpus(tmp_path, rows)).collect()
    assert_meets_targets(result, rows)

    configure({"spark.sql.adaptive.coalescePartitions.enabled": False})
    monkeypatch.setattr(spread, "BROADCAST_BYTES", 0)
    docs = make_corpus(spark, rows[::-1], partitions=5)
    mixed_df = queries.MIXTURE.apply(docs)
    assert mixed_df.columns == docs.columns
    expected = [(row.doc_id, row.source) for row in result for _ in range(row.copies)]
    assert collect_rows(mixed_df, "doc_id", "source") == in_order(expected)


def test_pareto_sampling_selects_fixed_number_of_rows_by_rank(spark):
    docs = make_corpus(
        spark, [(n, "", "kept") for n in range(3000)] + [(-1, "", "unnamed")]
    )
    priority = get(lit([1, 3, 50]), pmod("doc_id", lit(3)).cast("int"))
    mixture = Mixture(
        named_weights({"kept": 1}), 4800 / 3001, size=lit(1), priority=priority
    )
    draws = dict(collect_rows(docs.select("doc_id", uniform(0, "doc_id", "text"))))
    unweighted_row, *plan = sorted(mixture.plan(docs).collect())
    assert (unweighted_row.target, unweighted_row.copies) == (0, 0)
    assert [row.inclusion for row in plan[:3]] == pytest.approx([0.2, 0.6, 1.0])

    def odds_ratio(row):
        return (
            draws[row.doc_id]
            / (1 - draws[row.doc_id])
            * (1 - row.inclusion)
            / row.inclusion
        )

    assert [row.copies for row in sorted(plan, key=odds_ratio)] == [2] * 1800 + [
        1
    ] * 1200
    sample_counts = Counter(row.doc_id % 3 for row in plan if row.copies == 2)
    assert [sample_counts[tier] for tier in range(3)] == pytest.approx(
        [200, 600, 1000], abs=35
    )


@pytest.mark.parametrize("rows", [[], [(1, None, "web"), (2, " ", None)]])
def test_corpus_without_words_produces_empty_mixture(spark, rows):
    plan = queries.MIXTURE.plan(make_corpus(spark, rows))
    assert collect_rows(plan, "target", "copies") == [(0.0, 0)] * len(rows)
