"""The words of a batch of texts as flat arrays, so that tasks never loop over them in Python."""

import string
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh64_intdigest

SPACE = ord(" ")
# 2**64 divided by the golden ratio: an odd number whose bits show no pattern.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

# Byte translations that say what a word is: whatever they turn into a space separates words.
PRESERVE_CASE = bytes.maketrans(b"\t\n\v\f\r", b"     ")
LOWER_CASE = PRESERVE_CASE.lower()
ALPHANUMERIC = bytes(
    (
        byte
        if byte >= 0x80 or chr(byte) in string.ascii_lowercase + string.digits
        else SPACE
    )
    for byte in LOWER_CASE
)


@dataclass(frozen=True)
class Words:
    """The words of several texts, laid end to end.

    Attributes:
        data: The words in UTF-8, each followed by one space.
        starts: Where each word begins in ``data``, and where the last one's space ends.
        bounds: The number of each text's first word, and the number of all words.
    """

    data: bytes
    starts: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, translation: bytes) -> "Words":
        """Split ``texts`` by one of the translations above. A null text has no words."""
        ended = pc.binary_join_element_wise(
            texts.cast(pa.string()).fill_null(""), "", " "
        )
        raw, offsets = flat_bytes(ended)
        translated = np.frombuffer(raw.tobytes().translate(translation), np.uint8)
        kept = translated != SPACE
        ends = np.flatnonzero(kept[:-1] & ~kept[1:]) + 1
        kept[ends] = True
        data = translated[kept]
        starts = np.append(0, np.flatnonzero(data == SPACE) + 1)
        return cls(data.tobytes(), starts, np.searchsorted(ends, offsets))

    @property
    def counts(self) -> np.ndarray:
        """The number of words of each text."""
        return np.diff(self.bounds)

    def distinct(self) -> tuple[pa.Array, np.ndarray]:
        """The different words, and for every word its place among them."""
        buffers = [None, pa.py_buffer(self.starts), pa.py_buffer(self.data)]
        spaced = pa.Array.from_buffers(pa.large_string(), len(self.starts) - 1, buffers)
        encoded = spaced.dictionary_encode()
        vocabulary = pc.ascii_rtrim(encoded.dictionary, " ").cast(pa.string())
        return vocabulary, encoded.indices.to_numpy()

    def span(self, first: int, length: int) -> list[bytes]:
        """``length`` consecutive words, from the word numbered ``first``."""
        return self.data[self.starts[first] : self.starts[first + length]].split(b" ")[
            :-1
        ]

    def shingle_hashes(self, length: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
        """The XXH64 of every run of ``length`` space-joined words, and their number per text.

        A text with fewer words has one shingle, unless it has no words at all.
        """
        counts = np.maximum(self.counts - length + 1, self.counts > 0)
        first = concat_ranges(self.bounds[:-1], counts)
        after = first + np.repeat(np.minimum(self.counts, length), counts)
        spans = zip(memoryview(self.starts[first]), memoryview(self.starts[after] - 1))
        data = self.data
        hashes = map(
            xxh64_intdigest, (data[start:end] for start, end in spans), repeat(seed)
        )
        return np.fromiter(hashes, np.uint64, len(first)), counts

    def rolling_hashes(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """A cheaper hash of every run of exactly ``length`` words, and their number per text."""
        vocabulary, codes = self.distinct()
        spelled = vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False)
        of_word = np.fromiter(map(xxh64_intdigest, spelled), np.uint64, len(spelled))[
            codes
        ]
        hashes = of_word
        for shift in range(1, length):
            hashes = hashes[:-1] * _HASH_MULTIPLIER + of_word[shift:]
        counts = np.maximum(self.counts - length + 1, 0)
        return mix_bits(hashes[concat_ranges(self.bounds[:-1], counts)]), counts


def mix_bits(values: np.ndarray) -> np.ndarray:
    """Unsigned 64-bit values, scrambled so that every bit depends on all the others."""
    for _ in range(2):
        values = (values ^ values >> 32) * _HASH_MULTIPLIER
    return values ^ values >> 32


def flat_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string or binary array without nulls, and the offsets of its values."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def group_offsets(counts: np.ndarray) -> np.ndarray:
    """Where consecutive groups of the given sizes begin, and where the last one ends."""
    return np.append(0, np.cumsum(counts, dtype=np.int64))


def group_indices(counts: np.ndarray) -> np.ndarray:
    """For each member of consecutive groups of the given sizes, the number of its group."""
    return np.repeat(np.arange(len(counts)), counts)


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """``range(start, start + count)`` for every pair, end to end."""
    offsets = group_offsets(counts)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], counts)
