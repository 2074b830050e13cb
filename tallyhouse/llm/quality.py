"""A quality classifier: kernel ridge regression on text statistics, calibrated to probabilities.

Random Fourier features (Rahimi and Recht, 2007) approximate a Gaussian kernel over the
standardized statistics. The normal equations are accumulated per partition, summed and solved once.
Isotonic regression on out-of-fold scores then maps ridge scores to probabilities. Training uses
every labelled row, without sampling.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, pmod, xxhash64

from tallyhouse.llm.spread import compact_partitions
from tallyhouse.llm.tasks import Batches, sum_over_partitions, make_text_udf
from tallyhouse.llm.words import LOWER_CASE, Words, flat_bytes, mix_bits, group_indices
from tallyhouse.sources.scratch import materialized

# Character classes used for the ratio statistics. Other ASCII characters count as symbols.
_CHARACTER_KINDS = {
    "lower_case": b"abcdefghijklmnopqrstuvwxyz" + bytes(range(0x80, 0x100)),
    "upper_case": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "digits": b"0123456789",
    "punctuation": b".,;:?'\"()-",
    "spaces": b" \t\v\f\r",
    "line_breaks": b"\n",
}
_KIND_OF_BYTE = np.full(256, len(_CHARACTER_KINDS), np.uint8)
for _kind, _members in enumerate(_CHARACTER_KINDS.values()):
    _KIND_OF_BYTE[list(_members)] = _kind

STATISTICS = (
    *_CHARACTER_KINDS,
    "symbols",
    "short_words",
    "long_words",
    "sentence_ends",
    "distinct_words",
    "commonest_word",
    "doubled_words",
    "repeated_trigrams",
    "log_words",
    "log_word_length",
)

_CALIBRATION_BINS = 512
_SCORE_RANGE = (-0.5, 1.5)
_ROWS_PER_BATCH = 2048


@dataclass(frozen=True)
class FourierFeatures:
    """A feature map whose dot products approximate a Gaussian kernel on standardized statistics."""

    center: np.ndarray
    frequencies: np.ndarray

    def __call__(self, statistics: np.ndarray) -> np.ndarray:
        """Return the cosine and sine features, followed by an intercept column of ones."""
        angles = (statistics - self.center) @ self.frequencies
        features = np.hstack([np.cos(angles), np.sin(angles)]) / np.sqrt(
            angles.shape[1]
        )
        return np.column_stack([features, np.ones(len(features))])


@dataclass(frozen=True)
class QualityModel:
    """A fitted quality classifier. Scores depend only on the text."""

    features: FourierFeatures
    weights: np.ndarray
    calibration: tuple[np.ndarray, np.ndarray]

    @classmethod
    def fit(
        cls,
        examples: DataFrame,
        n_frequencies: int = 192,
        bandwidth: float = 6.0,
        penalty: float = 0.1,
        folds: int = 4,
        seed: int = 0,
    ) -> "QualityModel":
        """Train on rows with a ``text`` and a ``label`` of 0 or 1; other labels are ignored.

        ``bandwidth`` is the kernel width in standard deviations. Rows are not deduplicated, but
        identical texts are assigned to the same fold. With no examples, every text scores 0.5.
        """
        statistics_udf = make_text_udf(
            examples.sparkSession, _pack_statistics, "binary"
        )
        statistics_df = examples.filter(col("label").isin(0, 1)).select(
            statistics_udf("text").alias("statistics"),
            col("label").cast("double"),
            pmod(xxhash64("text", lit(seed)), lit(folds)).alias("fold"),
        )
        with materialized(compact_partitions(statistics_df)) as df:
            mean, std = _compute_mean_and_std(df)
            projection = np.random.default_rng(seed).standard_normal(
                (len(mean), n_frequencies)
            )
            features = FourierFeatures(mean, projection / (bandwidth * std[:, None]))
            equations = _build_normal_equations(df, features, folds)
            total = equations.sum(axis=0)
            oof_weights = np.stack(
                [_solve_ridge(total - fold, penalty) for fold in equations]
            )
            return cls(
                features,
                _solve_ridge(total, penalty),
                _calibrate(df, features, oof_weights),
            )

    def score(self, spark: SparkSession, text: Column | str = "text") -> Column:
        """Return the probability that a text is high quality. Null text is treated as empty."""

        def predict_proba(texts: pa.Array) -> pa.Array:
            raw_scores = self.features(compute_text_statistics(texts)) @ self.weights
            # Round off floating-point noise, which varies with a row's position in its batch.
            return pa.array(np.interp(raw_scores, *self.calibration).round(9))

        return make_text_udf(spark, predict_proba, "double")(text)

    def accepted(self, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Filter to rows scoring at least ``threshold``. Keeps all columns and does not shuffle."""
        return docs.filter(self.score(docs.sparkSession) >= threshold)


def compute_text_statistics(texts: pa.Array) -> np.ndarray:
    """Return one row of ``STATISTICS`` per text. Ratios are square-rooted to stabilize variance."""
    n_texts = len(texts)
    n_classes = len(_CHARACTER_KINDS) + 1
    raw_bytes, offsets = flat_bytes(texts.fill_null(""))
    n_bytes = np.diff(offsets)
    bin_ids = group_indices(n_bytes) * n_classes + _KIND_OF_BYTE[raw_bytes]
    class_counts = np.bincount(bin_ids, minlength=n_texts * n_classes).reshape(
        n_texts, n_classes
    )

    words = Words.of(texts, LOWER_CASE)
    codes = words.distinct()[1].astype(np.int64)
    text_ids = group_indices(words.counts)
    lengths = np.diff(words.starts) - 1
    last_bytes = np.frombuffer(words.data, np.uint8)[words.starts[1:] - 2]
    text_word_keys, term_counts = np.unique(text_ids << 32 | codes, return_counts=True)
    max_repeats = np.zeros(n_texts, np.int64)
    np.maximum.at(max_repeats, text_word_keys >> 32, term_counts - 1)
    trigrams = (
        mix_bits((codes[:-2] << 42 ^ codes[1:-1] << 21 ^ codes[2:]).view(np.uint64))
        >> 16
    )
    trigrams = np.sort(
        (text_ids[2:] << 48 | trigrams.view(np.int64))[text_ids[:-2] == text_ids[2:]]
    )

    def sum_per_text(
        text_indices: np.ndarray, weights: np.ndarray | None = None
    ) -> np.ndarray:
        return np.bincount(text_indices, weights, n_texts)

    counts = [
        sum_per_text(text_ids, lengths <= 3),
        sum_per_text(text_ids, lengths >= 15),
        sum_per_text(text_ids, np.isin(last_bytes, list(b".!?"))),
        sum_per_text(text_word_keys >> 32),
        max_repeats,
        sum_per_text(
            text_ids[1:], (codes[1:] == codes[:-1]) & (text_ids[1:] == text_ids[:-1])
        ),
        sum_per_text(trigrams[1:] >> 48, trigrams[1:] == trigrams[:-1]),
    ]
    n_words = np.maximum(words.counts, 1)
    return np.column_stack(
        [
            np.sqrt(class_counts / np.maximum(n_bytes, 1)[:, None]),
            *(np.sqrt(count / n_words) for count in counts),
            np.log1p(words.counts),
            np.log1p(sum_per_text(text_ids, lengths) / n_words),
        ]
    )


def fit_isotonic(bins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return isotonic regression knots for ordered bins of (count, score sum, label sum).

    Uses the pool adjacent violators algorithm on the mean labels; each pool yields one knot.
    """
    pools: list[np.ndarray] = []
    for pool in bins[bins[:, 0] > 0]:
        while pools and pools[-1][2] * pool[0] >= pool[2] * pools[-1][0]:
            pool = pool + pools.pop()
        pools.append(pool)
    counts, score_sums, label_sums = np.array(pools or [[1, 0.5, 0.5]]).T
    return score_sums / counts, label_sums / counts


def _pack_statistics(texts: pa.Array) -> pa.Array:
    return pa.array(
        [row.tobytes() for row in compute_text_statistics(texts)], pa.binary()
    )


def _iter_example_batches(
    batches: Batches,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield statistics, labels and fold ids in batches of at most ``_ROWS_PER_BATCH`` rows."""
    for batch in batches:
        for start in range(0, len(batch), _ROWS_PER_BATCH):
            packed, labels, fold_ids = batch.slice(start, _ROWS_PER_BATCH).columns
            statistics = (
                flat_bytes(packed)[0].view(np.float64).reshape(-1, len(STATISTICS))
            )
            yield statistics, labels.to_numpy(), fold_ids.to_numpy()


def _compute_mean_and_std(df: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Return each statistic's mean and standard deviation, smoothing the latter to avoid zero."""

    def sum_powers(batches: Batches) -> np.ndarray:
        sums = np.zeros((3, len(STATISTICS)))
        for statistics, _, _ in _iter_example_batches(batches):
            sums += [(statistics**power).sum(axis=0) for power in range(3)]
        return sums

    sums = sum_over_partitions(df, sum_powers, (3, len(STATISTICS)))
    mean, mean_square = sums[1:] / np.maximum(sums[0], 1)
    return mean, np.sqrt(np.maximum(mean_square - mean**2, 0) + 1e-3)


def _build_normal_equations(
    df: DataFrame, features: FourierFeatures, folds: int
) -> np.ndarray:
    """Return each fold's Gram matrix ``X.T @ X``, with ``X.T @ y`` appended as the last column."""
    n_features = 2 * features.frequencies.shape[1] + 1
    shape = (folds, n_features, n_features + 1)

    def sum_products(batches: Batches) -> np.ndarray:
        sums = np.zeros(shape)
        for statistics, labels, fold_ids in _iter_example_batches(batches):
            design = np.column_stack([features(statistics), labels])
            for fold in range(folds):
                fold_design = design[fold_ids == fold]
                sums[fold] += fold_design[:, :-1].T @ fold_design
        return sums

    return sum_over_partitions(df, sum_products, shape)


def _solve_ridge(equations: np.ndarray, penalty: float) -> np.ndarray:
    return np.linalg.solve(
        equations[:, :-1] + penalty * np.eye(len(equations)), equations[:, -1]
    )


def _calibrate(
    df: DataFrame, features: FourierFeatures, oof_weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Fit an isotonic calibration curve from out-of-fold scores to labels."""
    edges = np.linspace(*_SCORE_RANGE, _CALIBRATION_BINS - 1)

    def build_histogram(batches: Batches) -> np.ndarray:
        bins = np.zeros((_CALIBRATION_BINS, 3))
        for statistics, labels, fold_ids in _iter_example_batches(batches):
            scores = (features(statistics) * oof_weights[fold_ids]).sum(axis=1)
            increments = np.column_stack([np.ones(len(scores)), scores, labels])
            np.add.at(bins, np.searchsorted(edges, scores), increments)
        return bins

    return fit_isotonic(
        sum_over_partitions(df, build_histogram, (_CALIBRATION_BINS, 3))
    )
