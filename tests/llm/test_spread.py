"""Tests for the data skew helpers that distribute hot keys across tasks."""

from itertools import accumulate

import numpy as np
import pytest
from pyspark.sql.functions import col, desc, spark_partition_id, when

from tallyhouse.llm import spread
from tallyhouse.llm.tasks import sum_over_partitions
from tests.compare import get_physical_plan, collect_rows

FORCE_SHUFFLE_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.enabled": False,
    "spark.sql.shuffle.partitions": 16,
}


def test_salted_join_distributes_hot_key_without_aqe(spark, configure):
    configure(FORCE_SHUFFLE_SETTINGS)
    skewed_df = spark.range(8000).withColumn(
        "group", when(col("id") > 0, col("id") * 0)
    )
    lookup_df = spark.createDataFrame(
        [(0, "hot"), (1, "unused")], "group long, name string"
    )
    joined_df = spread.salted_join(skewed_df, lookup_df, "group", "id")
    rows = collect_rows(joined_df.select("name", spark_partition_id()))
    assert [name for name, _ in rows] == ["hot"] * 7999 + [None]
    assert np.bincount([partition_id for _, partition_id in rows]).max() < 8000 / 3


def test_running_totals_accumulate_across_range_partitions(spark, configure):
    configure(FORCE_SHUFFLE_SETTINGS)
    df = spark.range(300).withColumn("group", when(col("id") % 3 > 0, "hot"))
    totals_df = spread.with_running_totals(df, ["group"], [desc("id")], ["id"])
    expected = []
    for ids in (range(297, -1, -3), [i for i in range(299, 0, -1) if i % 3]):
        expected += [
            (i, cumsum - i, sum(ids)) for i, cumsum in zip(ids, accumulate(ids))
        ]
    assert collect_rows(totals_df, "id", "id_before", "id_total") == sorted(expected)


@pytest.mark.parametrize(("bound", "broadcast"), [(5, True), (4, False)])
def test_join_decisions_broadcasts_only_within_row_limit(
    spark, configure, monkeypatch, bound, broadcast
):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    monkeypatch.setattr(spread, "BROADCAST_ROWS", bound)
    unmatched_df = spread.join_decisions(
        spark.range(8), col("id"), spark.range(5).toDF("key"), "anti"
    )
    assert collect_rows(unmatched_df) == [(5,), (6,), (7,)]
    assert ("Broadcast" in get_physical_plan(unmatched_df)) == broadcast


def test_arrays_are_summed_over_all_partitions(spark):
    pattern = np.arange(3000.0).reshape(2, -1) * (np.arange(1500) > 700)

    def scale_by_id_sum(batches):
        return pattern * sum(batch["id"].to_numpy().sum() for batch in batches)

    total = sum_over_partitions(
        spark.range(4, numPartitions=6), scale_by_id_sum, pattern.shape
    )
    assert np.array_equal(total, 6 * pattern)
