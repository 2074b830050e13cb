"""Corpus preprocessing pipeline: filter, deduplicate, decontaminate, mix and tokenize.

Each stage consumes the previous stage's output. ``corpus_dir`` contains ``documents``, ``labels``
and ``benchmark``; see ``tallyhouse.llm.queries``. All stages except the last preserve their input
columns. Null text is treated as an empty string, and empty input produces empty output.
"""

import argparse
from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.llm import queries
from tallyhouse.session import build_session
from tallyhouse.sources.scratch import materialized


def filter_quality(spark: SparkSession, docs: DataFrame, corpus_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier. If none are labeled, keep them all."""
    labels = queries.read_corpus(spark, corpus_dir, "labels")
    return queries.fit_quality(docs, labels).accepted(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, corpus_dir: str
) -> DataFrame:
    """Drop near duplicates, exact duplicates and repeated rows, keeping each group's lowest id."""
    return queries.NEAR_DUPLICATE_DETECTOR.deduplicate(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, corpus_dir: str) -> DataFrame:
    """Drop rows whose text contains a benchmark item."""
    return queries.DECONTAMINATOR.clean(
        docs, queries.read_corpus(spark, corpus_dir, "benchmark")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, corpus_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target weight. Copies keep the original id."""
    return queries.MIXTURE.apply(docs)


def write_token_ids(
    spark: SparkSession, docs: DataFrame, corpus_dir: str, path: str | None = None
) -> DataFrame:
    """Write token ids to a store at ``path`` and return per-row digests computed from its files."""
    return queries.compute_token_digests(queries.write_tokens(docs, path))


STAGES = [
    ("quality_classifier", filter_quality),
    ("simhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", decontaminate),
    ("source_mixing", mix_sources),
    ("token_output", write_token_ids),
]


def run(
    spark: SparkSession, corpus_dir: str, token_dir: str | None = None
) -> DataFrame:
    """Run all stages on the documents in ``corpus_dir`` and return the final stage's output.

    Token files are written to ``token_dir``, by default under the shared checkpoint directory.
    Intermediate results are materialized as Parquet in the checkpoint directory and removed when
    the run ends.
    """
    docs = queries.read_corpus(spark, corpus_dir)
    with ExitStack() as stack:
        for _, stage in STAGES[:-1]:
            docs = stack.enter_context(materialized(stage(spark, docs, corpus_dir)))
        return write_token_ids(spark, docs, corpus_dir, token_dir)


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.partition("\n")[0])
    parser.add_argument(
        "corpus_dir", help="the folder with documents, labels and benchmark"
    )
    parser.add_argument("token_dir", help="a new folder for the token files")
    run(build_session(), **vars(parser.parse_args())).show()
