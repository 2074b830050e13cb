"""Tests for license scanning: names against SQL, reworded notices against hand-computed spans."""

from tallyhouse.definitions import definition
from tallyhouse.llm import queries
from tallyhouse.llm.licenses import NOTICE_TEMPLATES, LicenseScanner, LicenseTemplate
from tests.compare import assert_matches_sql, assert_same_rows, collect_rows
from tests.llm.corpora import make_corpus, edge_case_rows, generate_text, write_corpus

BSD = next(notice.text for notice in NOTICE_TEMPLATES if notice.label == "bsd")


def test_sample_corpus_matches_sql(spark, samples):
    result = queries.license_scan(spark, samples["medium"])
    names_df = result.drop("labels", "score")
    assert_matches_sql(names_df, definition("license_names"), samples["medium"])
    assert result.filter("labels = 'cc-by,cc-by-nc' AND score = 1").count() > 0


def test_edge_case_rows_and_phrases_match_sql(spark, tmp_path):
    # Synthetic license mentions: adjacent, overlapping, truncated, or joined to other characters.
    texts = [
        "cc by cc by CC\n--by",
        "cc cc by by",
        "MIT_License, apache license" * 2,
        "mit",
    ]
    texts += [
        "gnu general public",
        "gnu general GNU General Public License",
        "submit license",
    ]
    texts += [
        "cc\u00a0by",
        "MİT license",
        "écc by",
        f"{generate_text(1, 9000)} cc by",
        "cc by " * 2000,
    ]
    rows = [*edge_case_rows(), *enumerate(texts, 100), *[(None, "mit license")] * 2]
    result = LicenseScanner().summary(make_corpus(spark, rows)).drop("labels", "score")
    assert_matches_sql(
        result, definition("license_names"), write_corpus(tmp_path, rows)
    )


def test_merges_adjacent_diagonals_and_verifies_spans(spark):
    words = BSD.split()
    # The notice has 21 words and is intentionally reworded.
    texts = {
        1: f"{generate_text(1, 9)} {BSD} {BSD.upper()}",
        2: BSD.replace("forms,", "forms, of course,"),
        3: BSD.replace("and binary ", "").replace("permitted", "allowed")
        + " more words",
        4: " ".join(words[:12]),
        5: " ".join(words[10:] + words[:10]),
        6: " ".join([*words[:10], generate_text(2, 30), *words[10:]]),
    }
    docs = make_corpus(spark, list(texts.items()))
    assert_same_rows(
        LicenseScanner().spans(docs).collect(),
        [
            (1, "bsd", 9, 21, 1.0),
            (1, "bsd", 30, 21, 1.0),
            (2, "bsd", 0, 23, 19 / 21),
            (3, "bsd", 0, 19, 18 / 21),
        ],
    )
    summary = collect_rows(
        LicenseScanner().summary(docs), "doc_id", "n_base", "labels", "score"
    )
    assert summary[2:4] == [(3, 0, "bsd", 18 / 21), (4, 0, "", 0.0)]


def test_supports_single_word_and_empty_custom_templates(spark):
    docs = make_corpus(spark, [(1, "Strictly CONFIDENTIAL."), (2, None)])
    scanner = LicenseScanner(
        [
            LicenseTemplate("secret", "confidential", base=True),
            LicenseTemplate("void", "!"),
        ]
    )
    assert collect_rows(scanner.summary(docs)) == [
        (1, 2, 1, 1, 1, "secret", "secret", 1.0),
        (2, 0, 0, None, None, "", "", 0.0),
    ]
    assert collect_rows(LicenseScanner([]).summary(docs), "labels") == [("",), ("",)]


def test_empty_corpus_returns_no_rows(spark):
    assert LicenseScanner().summary(make_corpus(spark, [])).count() == 0
