"""Tests for the language model: counts against SQL, normalization and held-out likelihood."""

import random
import zlib
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from tallyhouse.definitions import definition
from tallyhouse.llm import queries
from tallyhouse.llm.language_model import (
    LanguageModel,
    TrainingConfig,
    _count_features,
    _score_texts,
)
from tests.compare import assert_matches_sql, collect_rows
from tests.llm.corpora import make_corpus, edge_case_rows, sample_rows, write_corpus

FAST_TRAINING = TrainingConfig(table_bits=12, steps=2, min_count=2)
COUNT_COLUMNS = ("doc_id", "n_tokens", "n_known", "train_tokens", "base_score")


def assert_counts_match_sql(scores, data_dir, rows, held_out_ids):
    write_corpus(data_dir, rows)
    ids = pa.table({"doc_id": pa.array(held_out_ids, pa.int64())})
    pq.write_table(ids, data_dir / "held_out_ids.parquet")
    assert_matches_sql(
        scores.select(*COUNT_COLUMNS), definition("unigram_scores"), str(data_dir)
    )


@pytest.fixture(scope="module")
def patterned():
    """Return synthetic texts where every third word is determined by the word two positions back."""
    randrange = random.Random(0).randrange
    doc_patterns = (
        [(randrange(8), randrange(200)) for _ in range(20)] for _ in range(200)
    )
    return list(
        enumerate(
            " ".join(f"a{n} x{x} b{n}" for n, x in pairs) for pairs in doc_patterns
        )
    )


@pytest.fixture(scope="module")
def model(spark, patterned):
    return LanguageModel.fit(
        make_corpus(spark, patterned), replace(FAST_TRAINING, epochs=3)
    )


def test_sample_counts_match_sql_and_held_out_scores_beat_unigram_baseline(
    spark, samples, tmp_path
):
    rows = sample_rows(samples["small"])
    held_out_ids = [row[0] for row in rows if zlib.crc32(str(row[0]).encode()) % 5 == 1]
    scores = queries.language_model_scores(spark, samples["small"])
    assert_counts_match_sql(scores, tmp_path, rows, held_out_ids)
    held_out_scores = collect_rows(
        scores.filter("held_out"), "doc_id", "base_score", "score"
    )
    assert [doc_id for doc_id, _, _ in held_out_scores] == held_out_ids
    assert (
        np.mean([baseline < score < 0 for _, baseline, score in held_out_scores]) > 0.9
    )


def test_edge_case_counts_match_sql_when_vocabulary_exceeds_broadcast_limit(
    spark, tmp_path
):
    docs = make_corpus(spark, edge_case_rows())
    train_df = docs.filter("doc_id IS NULL OR doc_id NOT IN (8, 10)")
    model = LanguageModel.fit(
        train_df, replace(FAST_TRAINING, own_outcomes=10, head_words=40)
    )
    assert 10 < len(model.lexicon.value.words) <= 40 < model.tail.count()
    scores = model.score(docs).withColumn("train_tokens", lit(model.n_tokens))
    assert_counts_match_sql(scores, tmp_path, edge_case_rows(), [8, 10])
    assert all(-np.inf < score < 0 for (score,) in collect_rows(scores, "score"))


def test_outcome_probabilities_sum_to_one(model):
    lexicon = model.lexicon.value
    n_outcomes = len(lexicon.masses)
    context = np.full((n_outcomes, 2), [n_outcomes - 1, n_outcomes - 200])
    outcomes = np.column_stack([context, np.arange(n_outcomes)]).ravel()
    probs = np.ones(len(outcomes))
    lengths = np.full(n_outcomes, 3)
    for token, _, chosen, odds in lexicon.choices(model.weights, outcomes, lengths):
        np.multiply.at(
            probs, token, odds[np.arange(len(chosen)), chosen] / odds.sum(axis=1)
        )
    assert probs[2::3].sum() == pytest.approx(1, abs=1e-5)


def test_log_likelihood_gradient_matches_finite_difference(model):
    texts = pa.array(["a1 x5 b1 a2 unseen b3", ""])
    lexicon = model.lexicon.value
    observed, expected = _count_features(
        [pa.record_batch({"text": texts})], lexicon, model.weights
    )
    delta = (
        np.random.default_rng(0).normal(0, 0.01, model.weights.shape).astype(np.float32)
    )
    perturbed = (model.weights + delta, model.weights - delta)
    ll_plus, ll_minus = (
        _score_texts(texts, lexicon, weights)["log_rest"] for weights in perturbed
    )
    slope = (ll_plus - ll_minus).sum() * np.log(10) / 2
    assert slope == pytest.approx((observed - expected) @ delta.ravel(), rel=0.01)


def test_skip_features_learn_non_adjacent_dependencies(spark, model):
    texts = [
        " ".join(f"a{n} new b{(n + shift) % 8}" for n in range(8)) for shift in (0, 3)
    ]
    correct, shifted = collect_rows(
        model.score(make_corpus(spark, list(enumerate(texts))))
    )
    assert correct[1:4] == pytest.approx(shifted[1:4]) and correct[4] > shifted[4] + 4


def test_model_is_independent_of_partitioning(spark, patterned):
    config = replace(FAST_TRAINING, table_bits=6)
    model_a, model_b = (
        LanguageModel.fit(make_corpus(spark, patterned, n), config) for n in (1, 4)
    )
    assert model_a.weights.any() and model_a.weights == pytest.approx(
        model_b.weights, abs=1e-4
    )


def test_model_trained_on_empty_corpus_treats_all_tokens_as_unknown(spark):
    model = LanguageModel.fit(make_corpus(spark, []), FAST_TRAINING)
    ((*counts, score),) = collect_rows(
        model.score(make_corpus(spark, [(1, "two words")]))
    )
    assert counts == [1, 3, 0, pytest.approx(0)] and score < 0
    assert model.score(make_corpus(spark, [])).count() == 0
