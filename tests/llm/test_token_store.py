"""Tests for the token store: exact round trips against the tokenizer, and Parquet file layout."""

import os
import struct
import zlib
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from tallyhouse.llm import encoding, queries
from tallyhouse.llm.encoding import Encoder
from tallyhouse.llm.token_store import Layout, TokenStore
from tests.compare import in_order, get_physical_plan, collect_rows
from tests.llm.corpora import make_corpus, edge_case_rows, generate_text, sample_rows

MANY_PARTS = Layout(part_docs=6)
PIECES = [
    " ",
    "\n",
    "\u00a0",
    "\u0301",
    "'s",
    "Σ",
    "ß",
    "7",
    ".",
    "<|endoftext|>",
    "word",
]
TEXTS = st.lists(st.sampled_from(PIECES) | st.characters(codec="utf-8")).map("".join)


@pytest.fixture(scope="module")
def encoder():
    return queries.load_default_encoder()


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_file(
        f"{os.environ['TOKENIZER_DIR']}/{queries.TOKENIZER_FILE}"
    )
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]


@given(st.lists(st.none() | TEXTS))
@example(["J\u030c W\u030a I\u0307 x=\u0338", "DON'T"])
@example(["<|ENDOFTEXT|> a<|endoftext|>b"])
@settings(deadline=None, database=None)
def test_per_word_encoding_matches_tokenizer(encoder, ids_of, texts):
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    assert [[*token_ids, 2] for token_ids in np.split(ids, offsets)[1:-1]] == list(
        map(ids_of, texts)
    )


def test_full_word_cache_does_not_change_token_ids(encoder, ids_of, monkeypatch):
    monkeypatch.setattr(encoding, "_CACHE_BYTES", 100)
    for text in (generate_text(1), generate_text(2), generate_text(1)):
        assert [*encoder.encode(pa.array([text]))[0], 2] == ids_of(text)


def test_whitespace_preserving_tokenizer_encodes_whole_texts():
    with pytest.raises(ValueError, match="word by word"):
        Encoder.from_file("byte_bpe_50k.json", by_word=True)
    text_encoder = Encoder.from_file("byte_bpe_50k.json")
    ids, offsets = text_encoder.encode(pa.array([" Two  words\n", None]))
    assert (
        Tokenizer.from_str(text_encoder.definition).decode(ids.tolist())
        == " Two  words\n"
    )
    assert offsets.tolist() == [0, len(ids), len(ids)]


def test_sample_corpus_tokens_round_trip(spark, samples, ids_of):
    encoded = {
        doc_id: ids_of(text)
        for doc_id, text, _ in sorted(sample_rows(samples["small"]))
    }
    starts = accumulate(map(len, encoded.values()), initial=0)
    assert collect_rows(queries.token_files(spark, samples["small"])) == [
        (doc_id, start, len(ids), zlib.crc32(struct.pack(f"<{len(ids)}I", *ids)))
        for (doc_id, ids), start in zip(encoded.items(), starts)
    ]


def test_writes_all_edge_case_rows_in_order(spark, tmp_path, encoder, ids_of):
    docs = make_corpus(spark, edge_case_rows())
    store = TokenStore.write(
        docs, str(tmp_path), encoder, 2, ["source", "offset"], MANY_PARTS
    )
    rows = store.documents().orderBy("start").collect()
    assert in_order(
        (row.doc_id, row.token_ids, *row.metadata) for row in rows
    ) == in_order(
        (doc_id, ids_of(text), source, "offset")
        for doc_id, text, source in edge_case_rows()
    )
    assert [(row.doc_id,) for row in rows] == in_order(
        row[:1] for row in edge_case_rows()
    )
    assert [row.start for row in rows] == [
        0,
        *accumulate(row.n_tokens for row in rows[:-1]),
    ]
    with pytest.raises(AnalysisException, match="already exists"):
        TokenStore.write(docs, str(tmp_path), encoder, 2)


@pytest.mark.parametrize(
    ("kind", "expected"),
    [("dictionary", "RLE_DICTIONARY"), ("delta", "DELTA_BINARY_PACKED")],
)
def test_parquet_files_use_configured_layout(spark, tmp_path, encoder, kind, expected):
    docs = make_corpus(
        spark, [(doc_id, generate_text(doc_id)) for doc_id in range(300)]
    )
    layout = Layout(kind, row_group_bytes=20_000, page_bytes=4000)
    TokenStore.write(docs, str(tmp_path), encoder, 2, layout=layout)
    (footer,) = map(pq.read_metadata, Path(tmp_path, "tokens").glob("*.parquet"))
    row_groups = footer.to_dict()["row_groups"]
    paths = [column["path_in_schema"] for column in row_groups[0]["columns"]]
    token_col_idx = paths.index("token_ids.list.element")
    chunks = [footer.row_group(i).column(token_col_idx) for i in range(len(row_groups))]
    assert len(chunks) > 2
    assert all(chunk.has_offset_index and chunk.has_column_index for chunk in chunks)
    assert all(expected in chunk.encodings for chunk in chunks)
    stats = [row_group["columns"][0]["statistics"] for row_group in row_groups]
    assert all(prev["max"] < curr["min"] for prev, curr in zip(stats, stats[1:]))


def test_reads_use_column_pruning_and_predicate_pushdown(
    spark, configure, tmp_path, encoder, ids_of
):
    configure({"spark.sql.maxMetadataStringLength": 1000})
    texts = [generate_text(doc_id, 10) for doc_id in range(30)]
    docs = make_corpus(spark, list(enumerate(texts)))
    store = TokenStore.write(docs, str(tmp_path), encoder, 2, layout=MANY_PARTS)
    assert len(list(tmp_path.glob("tokens/*.parquet"))) == 3
    assert "token_ids" not in get_physical_plan(
        store.documents().select("doc_id", "start", "n_tokens")
    )
    assert "EqualTo(doc_id,7)" in get_physical_plan(
        store.documents().filter("doc_id = 7")
    )

    stream = [token for text in texts for token in ids_of(text)]
    for start, stop in [(3, 5), (40, len(stream) - 40), (len(stream), len(stream) + 9)]:
        range_df = store.token_range(start, stop).orderBy("start")
        assert [
            token for row in range_df.collect() for token in row.token_ids
        ] == stream[start:stop]
    assert "GreaterThanOrEqual(offset," in get_physical_plan(
        store.token_range(100, 110)
    )


def test_lookup_by_id_decodes_only_matching_page(
    spark, configure, tmp_path, encoder, ids_of
):
    configure({"spark.sql.adaptive.enabled": False})
    docs = make_corpus(
        spark, [(doc_id, generate_text(doc_id, 20)) for doc_id in range(400)]
    )
    store = TokenStore.write(
        docs, str(tmp_path), encoder, 2, layout=Layout(page_rows=10)
    )
    matched_df = store.documents().filter("doc_id = 234")
    assert [row.token_ids for row in matched_df.collect()] == [
        ids_of(generate_text(234, 20))
    ]
    scan = matched_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numOutputRows").value() == 10


def test_empty_corpus_produces_empty_store(spark):
    assert (
        queries.compute_token_digests(
            queries.write_tokens(make_corpus(spark, []))
        ).count()
        == 0
    )
