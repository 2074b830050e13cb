"""Batch encoding of texts into token ids with a trained tokenizer."""

import os
import string
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tallyhouse.llm.words import PRESERVE_CASE, SPACE, Words, flat_bytes, group_offsets

_TOKEN_IDS_TYPE = pa.large_list(pa.int32())
_CACHE_BYTES = 32 << 20
_WORDS_PER_CALL = 256
_PROBE_TEXT = " It's ONE,  Two\tunheardofs\r\n3 4\v. .\fend" + "a".join(
    string.punctuation
)
_FIRST_ACCENT_BYTE = "\N{COMBINING GRAVE ACCENT}".encode()[0]
_IS_PUNCTUATION = bytes(chr(byte) in string.punctuation for byte in range(256))


@dataclass(frozen=True)
class Encoder:
    """Wrapper around a ``tokenizers`` tokenizer that encodes without adding special tokens.

    Attributes:
        definition: The serialized tokenizer JSON, so executors do not need access to the file.
        by_word: Encode each distinct word once and cache its ids, which is several times faster.
            The ids are identical provided the tokenizer is case-insensitive, drops whitespace, and
            splits words on whitespace and punctuation.
    """

    definition: str
    by_word: bool = False

    @classmethod
    def from_file(
        cls, name: str, folder: str | None = None, by_word: bool = False
    ) -> "Encoder":
        """Load a tokenizer from ``folder``, which defaults to ``$TOKENIZER_DIR``."""
        tokenizer = Tokenizer.from_file(
            os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
        )
        tokenizer.no_truncation()
        tokenizer.no_padding()
        encoder = cls(tokenizer.to_str(), by_word)
        added_tokens = (
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        )
        for probe in (_PROBE_TEXT, " a".join(added_tokens)) if by_word else ():
            if encoder.encode(pa.array([probe]))[0].tolist() != _ids(tokenizer, probe):
                raise ValueError(
                    f"{name} gives other ids when it is applied word by word."
                )
        return encoder

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids of all texts and the offsets delimiting each text."""
        cache = _get_word_cache(self.definition)
        if self.by_word:
            words = _pretokenize(texts, cache.tokenizer)
            vocabulary, codes = words.distinct()
            id_lists = cache.ids_of(vocabulary).take(codes)
            return id_lists.values.to_numpy(), id_lists.offsets.to_numpy()[words.bounds]
        id_lists = pa.array(
            [_ids(cache.tokenizer, text or "") for text in texts.to_pylist()],
            _TOKEN_IDS_TYPE,
        )
        return id_lists.values.to_numpy(), id_lists.offsets.to_numpy()


class _WordCache:
    """Cache of token ids by word. When full, it evicts every word not in the latest batch."""

    def __init__(self, tokenizer: Tokenizer):
        self.tokenizer = tokenizer
        self._seen = self._encode(pa.array([], pa.string()))

    def ids_of(self, vocabulary: pa.Array) -> pa.Array:
        hits = self._seen.filter(pc.is_in(self._seen["word"], vocabulary))
        misses = self._encode(
            vocabulary.filter(pc.invert(pc.is_in(vocabulary, hits["word"])))
        )
        entries = pa.concat_tables([hits, misses])
        has_capacity = self._seen.nbytes < _CACHE_BYTES
        self._seen = pa.concat_tables([self._seen, misses]) if has_capacity else entries
        return (
            entries["ids"]
            .combine_chunks()
            .take(pc.index_in(vocabulary, entries["word"]))
        )

    def _encode(self, words: pa.Array) -> pa.Table:
        is_ascii_lower = pc.match_substring_regex(words, "^[a-z]+$")
        groups = (words.filter(is_ascii_lower), words.filter(pc.invert(is_ascii_lower)))
        ids = [self._by_model(groups[0]), self._by_all_steps(groups[1])]
        return pa.table(
            {"word": pa.concat_arrays(groups), "ids": pa.concat_arrays(ids)}
        )

    def _by_model(self, words: pa.Array) -> pa.Array:
        """Encode lowercase ASCII words, which need no costly normalization or pre-tokenization."""
        token_lists = map(
            self.tokenizer.model.tokenize, words.to_numpy(zero_copy_only=False)
        )
        return pa.array(
            ([token.id for token in tokens] for tokens in token_lists),
            _TOKEN_IDS_TYPE,
            size=len(words),
        )

    def _by_all_steps(self, words: pa.Array) -> pa.Array:
        ids, counts = [], np.zeros(len(words), np.int64)
        word_list = words.to_numpy(zero_copy_only=False).tolist()
        for start in range(0, len(words), _WORDS_PER_CALL):
            batch = word_list[start : start + _WORDS_PER_CALL]
            encoded = self.tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            ids += encoded.ids
            np.add.at(counts[start:], np.array(encoded.word_ids, np.intp), 1)
        return pa.LargeListArray.from_arrays(
            group_offsets(counts), pa.array(ids, pa.int32())
        )


@lru_cache(maxsize=1)
def _get_word_cache(definition: str) -> _WordCache:
    """Return the worker's single word cache, which is reused across tasks."""
    return _WordCache(Tokenizer.from_str(definition))


def _ids(tokenizer: Tokenizer, text: str) -> list[int]:
    return tokenizer.encode(text, add_special_tokens=False).ids


def _pretokenize(texts: pa.Array, tokenizer: Tokenizer) -> Words:
    """Split texts into lowercase words, separating punctuation to get far fewer distinct words.

    This could create or break one of the tokenizer's added tokens, so a batch that contains any is
    split with its case and punctuation unchanged.
    """
    raw_bytes, offsets = flat_bytes(texts.fill_null(""))
    lowercased = bytearray(raw_bytes).lower()
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    if any(token.content.encode().lower() in lowercased for token in added_tokens):
        return Words.of(texts, PRESERVE_CASE)
    data = np.frombuffer(lowercased, np.uint8)
    # Some combining accents only compose with lowercase letters, so preserve case before an accent.
    before_accent = np.flatnonzero(raw_bytes[1:] >= _FIRST_ACCENT_BYTE)
    data[before_accent] = raw_bytes[before_accent]
    is_letter = (data >= ord("a")) & (data <= ord("z"))
    is_punctuation = np.frombuffer(lowercased.translate(_IS_PUNCTUATION), bool)
    split_at = np.flatnonzero(is_letter[:-1] & is_punctuation[1:]) + 1
    buffers = [
        offsets + np.searchsorted(split_at, offsets),
        np.insert(data, split_at, SPACE),
    ]
    spaced_texts = pa.LargeStringArray.from_buffers(
        len(texts), *map(pa.py_buffer, buffers)
    )
    return Words.of(spaced_texts, PRESERVE_CASE)
