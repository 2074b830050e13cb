"""A hashed maximum-entropy language model with distributed training and scoring.

Each text is tokenized into ASCII-lowercased words plus one end token. Each decision on a token's
path through the class tree is a softmax over its unigram prior plus the weights of the context's
n-gram and skip-gram features, which are hashed into one table (Goodman, "Classes for Fast Maximum
Entropy Training", 2001; Mikolov et al., "Strategies for Training Large Scale Neural Network
Language Models", 2011). Each training step sums the per-partition gradients for one mini-batch of
the corpus before updating the table, so the model does not depend on the partitioning.

Word counts are exact for the whole vocabulary: a bounded head is broadcast, and the tail is joined.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    floor,
    inline,
    lit,
    log10,
    log2,
    monotonically_increasing_id,
    octet_length,
    pmod,
    xxhash64,
)

from tallyhouse.llm.spread import compact_partitions
from tallyhouse.llm.tasks import (
    CHUNK_BYTES,
    Batches,
    map_batches,
    sum_over_partitions,
    chunk_text_batches,
)
from tallyhouse.llm.word_classes import (
    BRANCHES,
    POOLS,
    POOLS_PER_SHAPE,
    ClassTree,
    assign_pools,
)
from tallyhouse.llm.words import (
    LOWER_CASE,
    Words,
    mix_bits,
    group_offsets,
    group_indices,
    concat_ranges,
)
from tallyhouse.sources.scratch import materialize

# The end token is the empty string, which cannot collide with a real word.
END_TOKEN = ""
# Additive smoothing constant, and therefore the pseudocount of an unseen word.
SMOOTHING = 0.5

# Each feature lists the preceding tokens it uses, by distance from the current token.
WORD_FEATURES = ((1,), (1, 2), (2,), (3,))
SHAPE_FEATURES = ((1, 2, 3),)

_CHUNK_BYTES = 2 * CHUNK_BYTES
_TOKENS_PER_BATCH = 2048
_MAX_BUFFERED_COUNTS = 1 << 20
_MAX_WEIGHT = 8.0
_START_SYMBOL = -1
# Multiplying by a matrix of ones is the fastest way to sum short rows.
_ONES = np.ones((BRANCHES, BRANCHES), np.float32)


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters. The full corpus is always used, regardless of its size.

    Attributes:
        table_bits: The weight table has ``2 ** table_bits`` rows, each with one weight per branch.
        steps: Number of mini-batches the corpus is split into, with one update per mini-batch.
        epochs: Number of passes over the corpus.
        learning_rate: Fraction of its individually optimal step that each weight takes. All of a
            token's features are updated at once, so this must be well below one.
        damping: Added to each weight's curvature to keep updates to rarely used weights small.
        own_outcomes: Maximum number of words that get a dedicated outcome instead of being pooled.
        min_count: Minimum count for a word to get a dedicated outcome.
        head_words: Maximum number of words whose counts are broadcast; at least ``own_outcomes``.
        head_word_bytes: Maximum length of a broadcast word, in bytes.
    """

    table_bits: int = 17
    steps: int = 6
    epochs: int = 1
    learning_rate: float = 0.35
    damping: float = 10.0
    own_outcomes: int = 1 << 16
    min_count: int = 5
    head_words: int = 1 << 19
    head_word_bytes: int = 48


@dataclass(frozen=True)
class _Tokens:
    """Dictionary-encoded tokens of a chunk: ``codes`` index ``words``; ``counts`` are per text."""

    words: pa.Array
    codes: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "_Tokens":
        words = Words.of(texts, LOWER_CASE)
        vocabulary, codes = words.distinct()
        codes_with_end = np.insert(codes, words.bounds[1:], len(vocabulary))
        return cls(
            pa.concat_arrays([vocabulary, pa.array([END_TOKEN])]),
            codes_with_end,
            words.counts + 1,
        )


@dataclass(frozen=True)
class _Lexicon:
    """The bounded head of the vocabulary, broadcast to every task.

    Outcome ids are assigned to the pools first, then to the most frequent ``words``.
    """

    words: pa.Array
    counts: np.ndarray
    masses: np.ndarray
    shapes: np.ndarray
    tree: ClassTree

    def places(self, words: pa.Array, limit: int | None = None) -> np.ndarray:
        """Map distinct ``words`` to indices in the first ``limit`` entries, or -1 if absent."""
        matches = (
            pc.index_in(self.words[:limit], words).fill_null(len(words)).to_numpy()
        )
        indices = np.full(len(words) + 1, -1)
        indices[matches] = np.arange(len(matches))
        return indices[:-1]

    def outcomes(self, tokens: _Tokens) -> np.ndarray:
        """Return each token's outcome id: its word's dedicated outcome if any, else its pool."""
        outcomes = POOLS + self.places(tokens.words, len(self.masses) - POOLS)
        is_pooled = outcomes < POOLS
        outcomes[is_pooled] = assign_pools(tokens.words.filter(is_pooled))
        return outcomes[tokens.codes]

    def choices(
        self, weights: np.ndarray, outcomes: np.ndarray, counts: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
        """Yield batched tree decisions: token indices, weight rows, target branches, exp(logits)."""
        features = np.stack(
            [
                *_hash_contexts(outcomes, counts, WORD_FEATURES, seed=1),
                *_hash_contexts(self.shapes[outcomes], counts, SHAPE_FEATURES, seed=2),
            ]
        )
        path_starts = self.tree.paths[outcomes]
        depths = np.diff(self.tree.paths)[outcomes]
        for start in range(0, len(outcomes), _TOKENS_PER_BATCH):
            batch = slice(start, start + _TOKENS_PER_BATCH)
            token_idx = start + group_indices(depths[batch])
            path_idx = concat_ranges(path_starts[batch], depths[batch])
            nodes = self.tree.nodes.take(path_idx)
            rows = features.take(token_idx, axis=1)
            rows += nodes
            rows &= len(weights) - 1
            logits = self.tree.priors.take(nodes, axis=0)
            for feature_rows in rows:
                logits += weights.take(feature_rows, axis=0)
            yield token_idx, rows, self.tree.branches.take(path_idx), np.exp(
                logits, out=logits
            )


@dataclass(frozen=True)
class LanguageModel:
    """A trained language model.

    Attributes:
        n_tokens: Number of training tokens.
        n_words: Number of distinct training tokens.
        tail: The ``word`` and ``count`` of each word that is not in the lexicon.
        lexicon: The broadcast head of the vocabulary, with the class tree.
        weights: The hashed weight table.
    """

    n_tokens: int
    n_words: int
    tail: DataFrame
    lexicon: Broadcast
    weights: np.ndarray

    @classmethod
    def fit(
        cls, docs: DataFrame, config: TrainingConfig = TrainingConfig()
    ) -> "LanguageModel":
        """Train on all rows, including duplicates. Empty input gives every pool equal mass."""
        texts = docs.select("doc_id", "text")
        partial_counts = map_batches(
            texts.select("text"), _count_words, "word string, count long"
        )
        vocabulary = materialize(
            partial_counts.groupBy("word").agg(F.sum("count").alias("count"))
        )
        n_tokens, n_words = vocabulary.agg(F.sum("count"), count("*")).first()
        head, tail = _split_vocabulary(vocabulary, config)
        lexicon = docs.sparkSession.sparkContext.broadcast(
            _build_lexicon(head, tail, config)
        )
        weights = _train(texts, n_tokens or 0, lexicon, config)
        return cls(n_tokens or 0, n_words, tail, lexicon, weights)

    def score(self, docs: DataFrame) -> DataFrame:
        """Score every input row, including duplicate rows and rows with null ids.

        Returns ``doc_id``, ``n_tokens``, ``n_known`` (tokens seen in training), ``base_score``
        (log10 probability under the smoothed unigram counts) and ``score`` (log10 probability
        under the full model). A null or empty text is scored as a single end token.
        """
        lexicon = self.lexicon
        weights_bc = docs.sparkSession.sparkContext.broadcast(self.weights)

        def score_chunks(batches: Batches) -> Batches:
            weights = _align_to_cache_line(weights_bc.value)
            for batch in chunk_text_batches(batches, _CHUNK_BYTES):
                columns = _score_texts(batch["text"], lexicon.value, weights)
                yield pa.record_batch({"doc_id": batch["doc_id"], **columns})

        schema = (
            f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_tokens long, n_known long, "
            "log_counts double, log_rest double, rare array<struct<word: string, times: long>>"
        )
        scored = map_batches(docs.select("doc_id", "text"), score_chunks, schema)
        scored = materialize(
            compact_partitions(scored).withColumn("row", monotonically_increasing_id())
        )
        weights_bc.destroy()

        # Words outside the head were scored as unseen; correct for those found in the tail.
        gain = col("times") * log10(col("count") / SMOOTHING + 1)
        corrections = (
            scored.select("row", inline("rare")).join(self.tail, "word").groupBy("row")
        )
        corrections = corrections.agg(
            F.sum("times").alias("n_rare"), F.sum(gain).alias("gain")
        )
        log_counts = col("log_counts") + coalesce("gain", lit(0.0))
        log_total = math.log10(self.n_tokens + SMOOTHING * (self.n_words + 1))
        return scored.join(corrections, "row", "left").select(
            "doc_id",
            "n_tokens",
            (col("n_known") + coalesce("n_rare", lit(0))).alias("n_known"),
            (log_counts - col("n_tokens") * log_total).alias("base_score"),
            (log_counts + col("log_rest")).alias("score"),
        )


def _count_words(batches: Batches) -> Batches:
    """Count a partition's words, pre-aggregating in a bounded buffer before the shuffle."""

    def sum_counts(tables: list[pa.Table]) -> Batches:
        groups = pa.concat_tables(tables).group_by("word", use_threads=False)
        sums = groups.aggregate([("times", "sum")]).select(["word", "times_sum"])
        return sums.rename_columns(["word", "count"]).to_batches()

    buffer = []
    for batch in chunk_text_batches(batches, _CHUNK_BYTES):
        tokens = _Tokens.of(batch["text"])
        buffer.append(
            pa.table({"word": tokens.words, "times": np.bincount(tokens.codes)})
        )
        if sum(map(len, buffer)) > _MAX_BUFFERED_COUNTS:
            yield from sum_counts(buffer)
            buffer = []
    if buffer:
        yield from sum_counts(buffer)


def _split_vocabulary(
    vocabulary: DataFrame, config: TrainingConfig
) -> tuple[pa.Table, DataFrame]:
    """Split at a log-count bucket boundary into a collected head, sorted by count, and a tail."""
    bucket = floor(16 * log2("count"))
    is_short = octet_length("word") <= config.head_word_bytes
    histogram = sorted(
        vocabulary.filter(is_short).groupBy(bucket).count().collect(), reverse=True
    )
    n_head_buckets = np.searchsorted(
        np.cumsum([size for _, size in histogram]), config.head_words, "right"
    )
    in_head = (
        is_short & (bucket >= histogram[n_head_buckets - 1][0])
        if n_head_buckets
        else lit(False)
    )
    head = vocabulary.filter(in_head).toArrow()
    sort_keys = [("count", "descending"), ("word", "ascending")]
    return head.sort_by(sort_keys), vocabulary.filter(~in_head)


def _build_lexicon(head: pa.Table, tail: DataFrame, config: TrainingConfig) -> _Lexicon:
    def sum_pool_masses(batches: Batches) -> np.ndarray:
        masses = np.zeros(POOLS)
        for batch in batches:
            np.add.at(
                masses,
                assign_pools(batch["word"]),
                batch["count"].to_numpy() + SMOOTHING,
            )
        return masses

    words = head["word"].combine_chunks()
    counts = head["count"].to_numpy()
    n_dedicated = min(config.own_outcomes, np.count_nonzero(counts >= config.min_count))
    # Each pool also reserves mass for one unseen word.
    pool_masses = SMOOTHING + sum_pool_masses(head.slice(n_dedicated).to_batches())
    pool_masses += sum_over_partitions(tail, sum_pool_masses, (POOLS,))
    masses = np.append(pool_masses, counts[:n_dedicated] + SMOOTHING)
    shapes = (
        np.append(np.arange(POOLS), assign_pools(words[:n_dedicated]))
        // POOLS_PER_SHAPE
    )
    return _Lexicon(words, counts, masses, shapes, ClassTree.of(masses, shapes))


def _train(
    texts: DataFrame, n_tokens: int, lexicon: Broadcast, config: TrainingConfig
) -> np.ndarray:
    """Run gradient ascent on the log-likelihood, scaling each weight's step by its curvature."""
    weights = np.zeros((1 << config.table_bits, BRANCHES), np.float32)
    # A task's gradient is as large as the weight table, so give each task more tokens than weights.
    n_partitions = max(math.ceil(n_tokens / config.steps / (1.5 * weights.size)), 1)
    minibatch_id = pmod(xxhash64("doc_id", "text"), lit(config.steps))
    for step in range(config.epochs * config.steps if n_tokens else 0):
        weights_bc = texts.sparkSession.sparkContext.broadcast(weights)
        minibatch = (
            texts.filter(minibatch_id == step % config.steps)
            .select("text")
            .coalesce(n_partitions)
        )
        observed, expected = sum_over_partitions(
            minibatch,
            lambda batches: _count_features(batches, lexicon.value, weights_bc.value),
            (2, *weights.shape),
            np.float32,
        )
        weights_bc.destroy()
        weights = _update_weights(weights, observed, expected, config)
    return weights


def _update_weights(
    weights: np.ndarray,
    observed: np.ndarray,
    expected: np.ndarray,
    config: TrainingConfig,
) -> np.ndarray:
    gradient = observed - expected
    curvature = (observed + expected) / 2
    updated = weights + config.learning_rate * gradient / (curvature + config.damping)
    return updated.clip(-_MAX_WEIGHT, _MAX_WEIGHT).astype(np.float32)


def _count_features(
    batches: Batches, lexicon: _Lexicon, weights: np.ndarray
) -> np.ndarray:
    """Return the observed and model-expected feature counts for each weight."""
    weights, counts = _align_to_cache_line(weights), np.zeros((2, weights.size))
    # Accumulate each chunk in float32. A complex64 view adds two probabilities per operation.
    observed, expected = chunk_counts = _align_to_cache_line(
        np.zeros(counts.shape, np.float32)
    )
    expected_pairs = expected.view(np.complex64)
    for batch in chunk_text_batches(batches, _CHUNK_BYTES):
        tokens = _Tokens.of(batch["text"])
        outcomes = lexicon.outcomes(tokens)
        for _, rows, targets, exp_logits in lexicon.choices(
            weights, outcomes, tokens.counts
        ):
            probs = np.divide(exp_logits, exp_logits @ _ONES, out=exp_logits)
            np.add.at(observed, (rows * BRANCHES + targets).ravel(), np.float32(1))
            columns = probs.view(np.complex64).T.copy()
            for row_starts in rows * len(columns):
                for offset, column in enumerate(columns):
                    np.add.at(expected_pairs[offset:], row_starts, column)
        counts += chunk_counts
        chunk_counts.fill(0)
    return counts


def _align_to_cache_line(table: np.ndarray) -> np.ndarray:
    """Return a copy aligned so each weight table row fills one cache line instead of spanning two."""
    buffer = np.empty(table.size + BRANCHES, np.float32)
    start = -buffer.ctypes.data % (BRANCHES * buffer.itemsize) // buffer.itemsize
    aligned = buffer[start : start + table.size].reshape(table.shape)
    aligned[:] = table
    return aligned


def _hash_contexts(
    symbols: np.ndarray,
    counts: np.ndarray,
    features: tuple[tuple[int, ...], ...],
    seed: int,
) -> Iterator[np.ndarray]:
    """For each feature, yield a multiply-shift hash of every token's preceding symbols."""
    position = concat_ranges(np.zeros_like(counts), counts)
    lagged = {}
    for distance in set().union(*features):
        lagged[distance] = np.roll(symbols, distance)
        lagged[distance][position < distance] = _START_SYMBOL
    for feature_idx, distances in enumerate(features):
        hash_seeds = np.arange(len(distances) + 1, dtype=np.uint64) + (
            seed << 16 | feature_idx << 8
        )
        hashes, *multipliers = mix_bits(hash_seeds).view(np.int64)
        for distance, multiplier in zip(distances, multipliers):
            hashes = hashes + lagged[distance] * multiplier
        yield hashes >> 32


def _score_texts(texts: pa.Array, lexicon: _Lexicon, weights: np.ndarray) -> dict:
    """Compute score components. A text's score is its summed log smoothed counts plus ``log_rest``."""
    tokens = _Tokens.of(texts)
    outcomes = lexicon.outcomes(tokens)
    text_starts = group_offsets(tokens.counts)[:-1]
    log_rest = -np.log10(lexicon.masses)[outcomes]
    for token_idx, _, targets, exp_logits in lexicon.choices(
        weights, outcomes, tokens.counts
    ):
        probs = exp_logits.ravel().take(
            np.arange(len(targets)) * BRANCHES + targets
        ) / (exp_logits @ _ONES[0])
        np.add.at(log_rest, token_idx, np.log10(probs, dtype=np.float64))

    counts = np.append(lexicon.counts, 0)[lexicon.places(tokens.words)]
    in_head = (counts > 0)[tokens.codes]
    text_word_keys = group_indices(tokens.counts) << 32 | tokens.codes
    rare_keys, rare_counts = np.unique(text_word_keys[~in_head], return_counts=True)
    rare_words = tokens.words.take(rare_keys & 0xFFFFFFFF)
    rare_entries = pa.StructArray.from_arrays(
        [rare_words, rare_counts], ["word", "times"]
    )
    rare_offsets = np.searchsorted(rare_keys >> 32, np.arange(len(texts) + 1))
    return {
        "n_tokens": tokens.counts,
        "n_known": np.add.reduceat(in_head, text_starts, dtype=np.int64),
        "log_counts": np.add.reduceat(
            np.log10(counts + SMOOTHING)[tokens.codes], text_starts
        ),
        "log_rest": np.add.reduceat(log_rest, text_starts),
        "rare": pa.ListArray.from_arrays(rare_offsets, rare_entries),
    }
