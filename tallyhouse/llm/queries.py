"""Queries that run each operator with its default settings over a full corpus directory.

The directory contains ``documents`` (``doc_id``, ``text``, ``source``), ``labels`` (``doc_id``,
``quality``) and ``benchmark`` (``item_id``, ``text``), each stored as ``<table>.parquet``.
"""

import zlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, lit, lower, lpad, octet_length

from tallyhouse.llm.columns import null_to_empty
from tallyhouse.llm.decontamination import Decontaminator
from tallyhouse.llm.encoding import Encoder
from tallyhouse.llm.exact_dedup import find_exact_duplicates
from tallyhouse.llm.language_model import LanguageModel
from tallyhouse.llm.licenses import LicenseScanner
from tallyhouse.llm.mixing import Mixture, cyclic_weights
from tallyhouse.llm.quality import QualityModel
from tallyhouse.llm.sharding import assign_shards
from tallyhouse.llm.simhash import SimHash
from tallyhouse.llm.spread import compact_partitions, join_decisions
from tallyhouse.llm.tasks import make_column_udf
from tallyhouse.llm.token_store import TokenStore
from tallyhouse.sources.bronze import table_path
from tallyhouse.sources.scratch import scratch_folder

N_SHARDS = 40
RECORD_OVERHEAD_BYTES = 16
TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT = 2
NEAR_DUPLICATE_DETECTOR = SimHash(shingle_words=3, radius=2)
DECONTAMINATOR = Decontaminator(shingle_words=5, min_similarity=0.8)
MIXTURE = Mixture(cyclic_weights([5, 2, 1]), scale=1.0, max_copies=3)


def read_corpus(
    spark: SparkSession, corpus_dir: str, table: str = "documents"
) -> DataFrame:
    """Read a table from the corpus directory."""
    return spark.read.parquet(table_path(corpus_dir, table))


def held_out(n_buckets: int) -> Column:
    """Flag rows held out from training by hashing ``doc_id``. Null ids are never held out."""
    return (
        (crc32(col("doc_id").cast("string")) % n_buckets)
        .eqNullSafe(1)
        .alias("held_out")
    )


def load_default_encoder(tokenizer_dir: str | None = None) -> Encoder:
    """Load the default tokenizer for the corpus."""
    return Encoder.from_file(TOKENIZER_FILE, tokenizer_dir, by_word=True)


def fit_quality(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Train the quality classifier on two thirds of the labels."""
    train = labels.filter(~held_out(3))
    train = train.select(
        col("doc_id").alias("key"), col("quality").alias("label")
    ).distinct()
    examples = join_decisions(
        docs.select("doc_id", "text"), col("doc_id"), train, "inner"
    )
    return QualityModel.fit(examples)


def write_tokens(docs: DataFrame, path: str | None = None) -> TokenStore:
    """Tokenize documents into a new store, by default in the shared scratch folder."""
    path = path or scratch_folder(docs.sparkSession, "tokens")
    return TokenStore.write(docs, path, load_default_encoder(), END_OF_DOCUMENT)


def compute_token_digests(store: TokenStore) -> DataFrame:
    """Return each stored document's offset, token count and the CRC-32 of its 32-bit token ids."""

    def compute_checksums(token_lists: pa.Array) -> pa.Array:
        crcs = [zlib.crc32(ids.values.to_numpy().astype("<u4")) for ids in token_lists]
        return pa.array(crcs, pa.int64())

    ids_crc32 = make_column_udf(store.spark, compute_checksums, "long")(
        "token_ids"
    ).alias("ids_crc32")
    return compact_partitions(
        store.documents().select("doc_id", "start", "n_tokens", ids_crc32)
    )


def interleaved_shards(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Assign each document a shard and slot, balancing row counts and stratifying by source."""
    text = null_to_empty("text")
    size = (octet_length(text).cast("long") + RECORD_OVERHEAD_BYTES).alias("size")
    docs = read_corpus(spark, corpus_dir)
    records = docs.select("doc_id", "source", size, crc32(text).alias("text_crc32"))
    return assign_shards(records, N_SHARDS).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
        "source",
    )


def quality_scores(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's quality probability, predicted label and holdout flag."""
    docs = read_corpus(spark, corpus_dir)
    model = fit_quality(docs, read_corpus(spark, corpus_dir, "labels"))
    scored = compact_partitions(
        docs.select("doc_id", held_out(3), model.score(spark).alias("score"))
    )
    return scored.withColumn("predicted", (col("score") >= 0.5).cast("int"))


def simhash_clusters(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and the smallest id in its near-duplicate cluster."""
    clusters = NEAR_DUPLICATE_DETECTOR.clusters(read_corpus(spark, corpus_dir))
    return clusters.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


def token_files(
    spark: SparkSession, corpus_dir: str, path: str | None = None
) -> DataFrame:
    """Write the corpus's token ids and return per-document digests of the written files."""
    return compute_token_digests(write_tokens(read_corpus(spark, corpus_dir), path))


def exact_copies(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group, in which the largest id is the one to keep."""
    return find_exact_duplicates(read_corpus(spark, corpus_dir))


def benchmark_leaks(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Report each document's benchmark contamination flag, match count and similarity."""
    return DECONTAMINATOR.report(
        read_corpus(spark, corpus_dir), read_corpus(spark, corpus_dir, "benchmark")
    )


def language_model_scores(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's log10 probability under a model trained on 80% of the corpus."""
    docs = read_corpus(spark, corpus_dir)
    model = LanguageModel.fit(docs.filter(~held_out(5)))
    train_tokens = lit(model.n_tokens).cast("long").alias("train_tokens")
    return model.score(docs).select(
        "doc_id",
        held_out(5),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
    )


def source_mixture(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return the word count each document adds to the mixture, and its source's size and target."""
    sampled_words = (col("copies") * col("size")).alias("taken")
    return MIXTURE.plan(read_corpus(spark, corpus_dir)).select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def license_scan(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return the licenses referenced or quoted in each document."""
    return LicenseScanner().summary(read_corpus(spark, corpus_dir))
