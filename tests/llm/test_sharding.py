"""Tests for interleaved sharding: balanced sizes, contiguous slots and stratification by source."""

import zlib
from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tallyhouse.llm import queries
from tallyhouse.llm.sharding import assign_shards, write_shards
from tests.compare import in_order, collect_rows
from tests.llm.corpora import make_corpus, edge_case_rows, write_corpus


def assert_balanced_and_contiguous(assignments, n_shards):
    counts = Counter(shard for shard, _ in assignments)
    sizes = [counts[shard] for shard in range(n_shards)]
    assert max(sizes) - min(sizes) <= 1
    assert sorted(assignments) == [
        (shard, slot) for shard, n in enumerate(sizes) for slot in range(n)
    ]


def test_shards_are_stratified_by_source_regardless_of_partitioning(spark, configure):
    sizes = {"hot": 1500, "books": 610, None: 97, "rare": 12}
    rows = [(i, "", source) for i, source in enumerate(Counter(sizes).elements())]

    def collect_assignments(docs, seed=0):
        return collect_rows(
            assign_shards(docs, 12, seed), "doc_id", "source", "shard", "slot"
        )

    baseline = collect_assignments(make_corpus(spark, rows))
    assert_balanced_and_contiguous([row[2:] for row in baseline], 12)
    counts = Counter(row[1:3] for row in baseline)
    assert all(
        abs(counts[s, shard] - n / 12) < 2
        for s, n in sizes.items()
        for shard in range(12)
    )
    assert len({shard for _, _, shard, _ in baseline[:60]}) > 9

    configure({"spark.sql.adaptive.coalescePartitions.enabled": False})
    assert collect_assignments(make_corpus(spark, rows[::-1], partitions=5)) == baseline
    assert collect_assignments(make_corpus(spark, rows), seed=1) != baseline


def test_single_row_sources_are_distributed_across_all_shards(spark):
    rows = [(i, "", f"site{i}" if i % 2 else "hot") for i in range(800)]
    counts_df = (
        assign_shards(make_corpus(spark, rows), 4)
        .filter("source != 'hot'")
        .groupBy("shard")
        .count()
    )
    assert [85 < count < 115 for _, count in collect_rows(counts_df)] == [True] * 4


def test_edge_case_rows_get_slot_size_and_checksum(spark, tmp_path):
    result = queries.interleaved_shards(
        spark, write_corpus(tmp_path, edge_case_rows())
    ).collect()
    encoded = [(doc_id, (text or "").encode()) for doc_id, text, _ in edge_case_rows()]
    expected = [
        (doc_id, len(data) + 16, zlib.crc32(data), "rows") for doc_id, data in encoded
    ]
    assert in_order(row[:4] for row in result) == in_order(expected)
    assert_balanced_and_contiguous(
        [(row.shard, row.slot) for row in result], queries.N_SHARDS
    )


def test_written_shards_contain_all_rows_in_slot_order(spark, tmp_path):
    write_shards(make_corpus(spark, edge_case_rows()), str(tmp_path / "shards"), 4)
    paths = Path(tmp_path).glob("shards/shard=*/*.parquet")
    shards = [pq.ParquetFile(path).read() for path in paths]
    assert sorted(map(len, shards)) == [4, 4, 4, 5]
    assert all(shard["slot"].to_pylist() == list(range(len(shard))) for shard in shards)
    written = [tuple(row.values())[:3] for shard in shards for row in shard.to_pylist()]
    assert in_order(written) == in_order(edge_case_rows())


def test_accepts_empty_corpus_and_rejects_zero_shards(spark):
    assert assign_shards(make_corpus(spark, []), 3).count() == 0
    with pytest.raises(ValueError, match="at least one shard"):
        assign_shards(make_corpus(spark, []), 0)
