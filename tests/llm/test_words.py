"""Tests for vectorized word splitting and hashing against a pure Python reference."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from xxhash import xxh64_intdigest

from tallyhouse.llm.tasks import chunk_text_batches
from tallyhouse.llm.words import LOWER_CASE, Words
from tests.llm.corpora import ascii_lower, split_words

TEXTS = st.lists(
    st.none() | st.text("aB é\n\t\x00\x85\U0001f600", max_size=24), max_size=8
)


@given(TEXTS)
@settings(deadline=None, database=None)
def test_words_and_shingles_match_python_reference(texts):
    words = Words.of(pa.array(["cut off", *texts], pa.string())[1:], LOWER_CASE)
    expected = [split_words(ascii_lower(text)) for text in texts]
    vocabulary, codes = words.distinct()
    assert words.counts.tolist() == list(map(len, expected))
    assert vocabulary.take(codes).to_pylist() == sum(expected, [])

    shingles = [
        tokens[i : i + 3]
        for tokens in expected
        if tokens
        for i in range(max(len(tokens) - 2, 1))
    ]
    hashes, _ = words.shingle_hashes(3, seed=42)
    assert hashes.tolist() == [
        xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]

    trigrams = [tuple(shingle) for shingle in shingles if len(shingle) == 3]
    rolling = words.rolling_hashes(3)[0].tolist()
    assert (
        len(set(zip(trigrams, rolling, strict=True)))
        == len(set(trigrams))
        == len(set(rolling))
    )


def test_chunking_preserves_rows_and_limits_chunk_size():
    texts = [None, "", "x" * 5000, *["y" * 100] * 50]
    chunks = list(chunk_text_batches([pa.record_batch({"text": texts})], size=1000))
    assert [text for chunk in chunks for text in chunk["text"].to_pylist()] == texts
    assert np.max([len(chunk) for chunk in chunks]) <= 4
