"""Sentiment classification of review text to detect negative reviews."""

from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    isnotnull,
    lit,
    lower,
    regexp_extract_all,
    size,
    zip_with,
)

from tallyhouse.models.scoring import with_probability
from tallyhouse.operators.dedup import one_per_key
from tallyhouse.periods import TRAINING_CUTOFF
from tallyhouse.plans import silver
from tallyhouse.schemas import LOAD_TS
from tallyhouse.sources.bronze import read_table, split_by_load
from tallyhouse.sources.scratch import materialize

_MAX_NEGATIVE_SCORE = 2


def commented_reviews(raw_reviews: DataFrame) -> DataFrame:
    """Deduplicate reviews with a comment and a 1-5 score, adding ``words`` and ``is_negative``."""
    comments = raw_reviews.filter(isnotnull("review_id") & silver.has_comment()).select(
        "review_id",
        silver.cast_to_silver("review_score"),
        "review_comment_message",
        "order_id",
        LOAD_TS,
    )
    valid_reviews = comments.filter(col("review_score").between(1, 5))
    return one_per_key(valid_reviews, ["review_id"], newest=LOAD_TS).select(
        "review_id",
        "order_id",
        (col("review_score") <= _MAX_NEGATIVE_SCORE).alias("is_negative"),
        words("review_comment_message").alias("words"),
        LOAD_TS,
    )


def words(text_col: str) -> Column:
    """Tokenize a text column into lowercase words, numbers and emoji."""
    return regexp_extract_all(lower(text_col), lit(r"[\p{L}\p{M}\p{N}]+|\p{So}"), 0)


def with_terms(reviews: DataFrame) -> DataFrame:
    """Add ``terms``, the unigrams and bigrams of ``words``. Bigrams capture negation."""
    next_words = F.slice("words", 2, size("words"))
    bigrams = zip_with(
        "words", next_words, lambda word, next_word: concat_ws(" ", word, next_word)
    )
    return reviews.withColumn("terms", concat("words", bigrams))


def fit_sentiment(training: DataFrame) -> PipelineModel:
    """Fit a logistic regression that predicts ``label`` from hashed, binary ``terms`` features."""
    hashing_tf = HashingTF(
        inputCol="terms", outputCol="features", numFeatures=1 << 15, binary=True
    )
    return Pipeline(
        stages=[hashing_tf, LogisticRegression(regParam=0.1, tol=1e-4)]
    ).fit(training)


def review_text_model(
    spark: SparkSession,
    bronze_dir: str,
    cutoff: date = TRAINING_CUTOFF,
    model_dir: str | None = None,
) -> DataFrame:
    """Predict the probability of a 1 or 2 score from the review text alone.

    Only reviews loaded on or after ``cutoff`` are scored.
    """
    reviews = materialize(
        commented_reviews(read_table(spark, bronze_dir, "raw_reviews"))
    )
    training_df, scoring_df = split_by_load(with_terms(reviews), cutoff)
    scored = with_probability(
        fit_sentiment, training_df, "is_negative", scoring_df, model_dir
    )
    probability = scored.probability.alias("negative_probability")
    return scored.select("review_id", "is_negative", probability)
