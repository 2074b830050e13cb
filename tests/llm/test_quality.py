"""Tests for the quality classifier: components against closed forms, and held-out accuracy."""

import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit, sign

from tallyhouse.llm import queries
from tallyhouse.llm.quality import (
    STATISTICS,
    FourierFeatures,
    QualityModel,
    fit_isotonic,
    compute_text_statistics,
)
from tallyhouse.sources.scratch import materialize
from tests.compare import get_physical_plan, collect_rows
from tests.llm.corpora import (
    make_corpus,
    edge_case_rows,
    generate_text,
    sample_rows,
    write_corpus,
)


def test_text_statistics_match_hand_computed_values():
    texts = pa.array(["before", "Go go go go 42 #unquestionably.\n", None])
    actual = dict(zip(STATISTICS, compute_text_statistics(texts)[1], strict=True))
    byte_counts = {
        "lower_case": 21,
        "upper_case": 1,
        "digits": 2,
        "punctuation": 1,
        "spaces": 5,
    }
    word_counts = {
        "short_words": 5,
        "long_words": 1,
        "sentence_ends": 1,
        "distinct_words": 3,
    }
    word_counts |= {"commonest_word": 3, "doubled_words": 3, "repeated_trigrams": 1}
    byte_counts |= {"line_breaks": 1, "symbols": 1}
    expected = {name: (n / 32) ** 0.5 for name, n in byte_counts.items()}
    expected |= {name: (n / 6) ** 0.5 for name, n in word_counts.items()}
    expected |= {"log_words": np.log(7), "log_word_length": np.log1p(26 / 6)}
    assert actual == pytest.approx(expected)
    assert not compute_text_statistics(texts)[2].any()


def test_fourier_features_approximate_gaussian_kernel():
    rng = np.random.default_rng(0)
    points = rng.normal(size=(20, 3))
    features = FourierFeatures(np.zeros(3), rng.normal(size=(3, 8000)))(points)[:, :-1]
    kernel = np.exp(-((points[:, None] - points) ** 2).sum(axis=2) / 2)
    assert features @ features.T == pytest.approx(kernel, abs=0.04)


def test_isotonic_regression_pools_adjacent_violators():
    bins = np.array([[2, 0.2, 0], [1, 0.3, 1], [0, 0, 0], [3, 1.7, 1], [1, 0.9, 1]])
    scores, probs = fit_isotonic(bins)
    assert (scores.tolist(), probs.tolist()) == ([0.1, 0.5, 0.9], [0, 0.5, 1])


def test_distributed_fit_matches_closed_form_ridge_solution(spark):
    texts = [
        generate_text(n, 20 + n) if n % 3 else "spam! " * (n + 1) for n in range(60)
    ]
    train_df = make_corpus(spark, list(enumerate(texts)), partitions=4)
    model = QualityModel.fit(train_df.withColumn("label", sign(col("doc_id") % 3)), 16)
    design = model.features(compute_text_statistics(pa.array(texts)))
    rhs = design.T @ (np.arange(60) % 3 > 0)
    solution = np.linalg.solve(design.T @ design + 0.1 * np.eye(33), rhs)
    assert model.weights == pytest.approx(solution)

    docs = materialize(
        make_corpus(spark, [(1, generate_text("new", 50)), (2, "buy! " * 30)])
    )
    accepted_df = model.accepted(docs)
    assert "Exchange" not in get_physical_plan(accepted_df)
    assert accepted_df.columns == docs.columns and collect_rows(
        accepted_df, "doc_id"
    ) == [(1,)]


def test_predicts_held_out_labels_without_leakage(spark, samples, tmp_path):
    data_dir = samples["medium"]
    labels = pq.read_table(f"{data_dir}/labels.parquet").to_pydict()
    labels = dict(zip(labels["doc_id"], labels["quality"]))
    result = queries.quality_scores(spark, data_dir)
    assert get_physical_plan(result).count("ArrowEvalPython") == 1
    scores = collect_rows(result)
    assert [row[:2] for row in scores] == [
        (doc_id, zlib.crc32(str(doc_id).encode()) % 3 == 1)
        for doc_id, _, _ in sample_rows(data_dir)
    ]
    assert all(
        0 <= score <= 1 and predicted == (score >= 0.5)
        for *_, score, predicted in scores
    )
    held_out_preds = {
        doc_id: predicted for doc_id, held_out, _, predicted in scores if held_out
    }
    for label in (0, 1):
        assert (
            np.mean(
                [
                    held_out_preds[i] == label
                    for i in held_out_preds
                    if labels.get(i) == label
                ]
            )
            > 0.9
        )

    flipped_labels = [
        (i, 1 - label if i in held_out_preds else label) for i, label in labels.items()
    ]
    rows_without_source = [row[:2] for row in sample_rows(data_dir)]
    flipped_dir = write_corpus(tmp_path, rows_without_source, flipped_labels)
    assert collect_rows(queries.quality_scores(spark, flipped_dir)) == scores


def test_scoring_handles_edge_case_rows_and_labels(spark, tmp_path):
    labels = [
        (1, 1),
        (1, 1),
        (4, 1),
        (4, 0),
        (5, 0),
        (6, 0),
        (7, 0),
        (8, None),
        (None, 1),
        (99, 1),
    ]
    scored = queries.quality_scores(
        spark, write_corpus(tmp_path, edge_case_rows(), labels)
    ).collect()
    score_by_id = {row.doc_id: row.score for row in scored}
    assert len(scored) == len(edge_case_rows()) and all(
        0 <= row.score <= 1 for row in scored
    )
    assert score_by_id[1] == score_by_id[2] and score_by_id[5] == score_by_id[6]


def test_score_defaults_to_half_without_training_data(spark):
    model = QualityModel.fit(make_corpus(spark, []).withColumn("label", lit(1)))
    assert (
        collect_rows(
            make_corpus(spark, [(1, "a"), (2, None)]).select(model.score(spark))
        )
        == [(0.5,)] * 2
    )
    assert model.accepted(make_corpus(spark, [])).count() == 0
