"""End-to-end tests for the chained pipeline stages, from raw documents to token files."""

from collections import Counter
from itertools import accumulate

import corpus_pipeline
from tallyhouse.llm.token_store import TokenStore
from tallyhouse.sources.scratch import materialize
from tests.compare import collect_rows
from tests.llm.corpora import make_corpus, edge_case_rows, generate_text, write_corpus


def stage_results(spark, docs, data_dir):
    """Return the doc_id counts after each stage. All but the last must preserve the columns."""
    results, columns = [], docs.columns
    for _, stage in corpus_pipeline.STAGES:
        assert docs.columns == columns
        docs = materialize(stage(spark, docs, data_dir))
        results.append(Counter(doc_id for (doc_id,) in collect_rows(docs, "doc_id")))
    return results


def test_each_stage_removes_only_its_target_documents(spark, tmp_path):
    item = generate_text("item", 27)
    clean = {doc_id: generate_text(doc_id, 100 + 5 * doc_id) for doc_id in range(60)}
    clean[60] = generate_text(60, 3000)
    # Synthetic spam, duplicates and benchmark contamination.
    spam = {doc_id: "BUY!!! $$$ " * doc_id for doc_id in range(100, 120)}
    duplicates = {
        200: clean[3],
        201: clean[4].replace(" ", "  ", 3),
        202: f"{clean[60]} Sabako.",
    }
    contaminated = {
        300: f"{generate_text(300)} {item}",
        301: f"{item} {generate_text(301)}",
    }
    texts = clean | spam | duplicates | contaminated
    rows = [(doc_id, text, f"site{doc_id % 3}") for doc_id, text in texts.items()]
    labels = [(doc_id, int(doc_id in clean)) for doc_id in clean | spam]
    data_dir = write_corpus(tmp_path, rows, labels, [item])

    filtered, deduplicated, decontaminated, mixed, written = stage_results(
        spark, make_corpus(spark, rows), data_dir
    )
    assert filtered == Counter([*clean, *duplicates, *contaminated])
    assert deduplicated == Counter([*clean, *contaminated])
    assert decontaminated == Counter([*clean])
    assert set(mixed) < set(clean) and max(mixed.values()) == 2
    assert written == mixed

    result = collect_rows(
        corpus_pipeline.run(spark, data_dir, str(tmp_path / "tokens"))
    )
    assert Counter(doc_id for doc_id, *_ in result) == mixed
    assert [row[1] for row in result] == [0, *accumulate(row[2] for row in result[:-1])]
    assert TokenStore(spark, str(tmp_path / "tokens")).documents().count() == len(
        result
    )


def test_pipeline_handles_edge_case_rows(spark, tmp_path):
    data_dir = write_corpus(
        tmp_path, edge_case_rows(), benchmark=[generate_text(6, 18), None, ""]
    )
    results = stage_results(spark, make_corpus(spark, edge_case_rows()), data_dir)
    assert [result.total() for result in results[:3]] == [17, 11, 10]
    assert results[3] == results[4] and results[3]


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path, [])).count() == 0
