"""Test the relational operators against plain Python reference results."""

import math
import random
from collections import Counter
from datetime import date, datetime
from itertools import accumulate

import pytest
from pyspark.sql.functions import asc, col, desc, lit

from tallyhouse.operators import joins
from tallyhouse.operators.calendar import daily_series
from tallyhouse.operators.dedup import one_per_key
from tallyhouse.operators.quantiles import nearest_rank, order_statistics
from tallyhouse.operators.ranking import rank_with_running_total
from tallyhouse.operators.totals import AggregateSpec
from tallyhouse.sources.scratch import materialize
from tests.compare import in_order, get_physical_plan, collect_rows


@pytest.mark.parametrize("partitions", [1, 5])
def test_dedup_keeps_latest_row_and_breaks_ties_by_smallest_value(spark, partitions):
    old_ts = datetime(2024, 1, 1)
    new_ts = datetime(2024, 1, 1, microsecond=1)
    rows = [
        ("newer", "a", old_ts),
        ("newer", None, new_ts),
        ("tied", None, new_ts),
        ("tied", "\U0001f600", new_ts),
        ("tied", "～", new_ts),
        (None, "b", old_ts),
        (None, "b", old_ts),
    ]
    input_df = spark.createDataFrame(rows, "key string, value string, at timestamp_ntz")
    counted_df = input_df.withColumn("copies", lit(1)).repartition(partitions)
    deduped_df = one_per_key(counted_df, ["key"], newest="at", summed=["copies"])
    assert collect_rows(deduped_df) == [
        ("newer", None, new_ts, 2),
        ("tied", "～", new_ts, 3),
        (None, "b", old_ts, 2),
    ]


def test_null_keys_match_only_in_null_safe_join(spark):
    df = spark.createDataFrame([("a", 1), ("", 2), (None, 3)], "key string, ours int")
    lookup_df = spark.createDataFrame([("a", 10), (None, 30)], "key string, theirs int")
    assert collect_rows(joins.lookup(df, lookup_df, "key")) == [("a", 1, 10)]
    assert collect_rows(joins.lookup(df, lookup_df, "key", "left"), "theirs") == [
        (10,),
        (None,),
        (None,),
    ]
    assert collect_rows(joins.join_null_safe(df, lookup_df, ["key"])) == [
        ("a", 1, 10),
        (None, 3, 30),
    ]


def test_filter_by_keys_is_exact_and_applies_bloom_filter_to_scan(spark, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.optimizer.runtime.bloomFilter.applicationSideScanSizeThreshold": 0,
        }
    )
    history_rows = [(key, copy) for key in [None, *range(3000)] for copy in range(2)]
    batch_keys = [None, -1, *range(0, 3000, 7)]
    history_df = materialize(spark.createDataFrame(history_rows, "key int, copy int"))
    batch_df = spark.createDataFrame([(key,) for key in batch_keys * 2], "key int")
    with joins.stored_keys(batch_df, ["key"]) as keys_df:
        matched_df = joins.filter_by_keys(history_df, keys_df, ["key"])
        assert collect_rows(matched_df) == in_order(
            row for row in history_rows if row[0] in batch_keys
        )
        assert "might_contain" in get_physical_plan(matched_df)


def test_order_statistics_match_sorted_lists(spark):
    rng = random.Random(1)
    groups = {
        "wide": [rng.lognormvariate(0, 9) * rng.choice([-1, 1]) for _ in range(500)],
        "narrow": [100 + rng.random() / 1000 for _ in range(300)],
        "repeats": [float(rng.randrange(-1, 2)) for _ in range(200)],
        None: [4.0],
    }
    counts = Counter(
        (name, value) for name, values in groups.items() for value in [*values, None]
    )
    rows = [(*key, count) for key, count in counts.items()]
    percentiles = (1, 50, 90, 100)
    result_df = order_statistics(
        spark.createDataFrame(rows, "name string, value double, copies bigint"),
        ["name"],
        "value",
        "copies",
        {f"p{percentile}": nearest_rank(percentile) for percentile in percentiles},
    )
    assert collect_rows(result_df) == in_order(
        (
            name,
            *(
                sorted(values)[math.ceil(len(values) * p / 100) - 1]
                for p in percentiles
            ),
        )
        for name, values in groups.items()
    )


def test_ranks_and_running_totals_continue_across_range_partitions(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": False})
    df = spark.range(1000).withColumn("amount", col("id") * 37 % 101)
    ranked_df = rank_with_running_total(df, [desc("amount"), asc("id")], "amount")
    ids, amounts = zip(*sorted(df.collect(), key=lambda row: (-row.amount, row.id)))
    expected = zip(range(1, 1001), ids, accumulate(amounts), [sum(amounts)] * 1000)
    assert collect_rows(
        ranked_df, "rank", "id", "running_total", "grand_total"
    ) == list(expected)


def test_daily_series_fills_gaps_and_is_bounded_by_span_column(spark):
    changes = [
        (date(2024, 2, 28), 1, None),
        (date(2024, 2, 28), 2, 5),
        (date(2024, 3, 1), 4, None),
        (date(2024, 3, 9), None, 7),
    ]
    df = spark.createDataFrame(changes, "day date, placed int, closed int")
    assert collect_rows(daily_series(df, "day", span="placed")) == [
        (date(2024, 2, 28), 3, 5),
        (date(2024, 2, 29), 0, 0),
        (date(2024, 3, 1), 4, 0),
    ]


def test_incremental_aggregates_match_full_recompute(spark):
    spec = AggregateSpec(
        ("key",), sums=("amount",), distinct={"orders": "id"}, maxima=("day",)
    )

    def make_df(rows, sign=1):
        schema = "key string, id string, amount int, day int"
        return spark.createDataFrame(rows, schema).withColumn("sign", lit(sign))

    unchanged = [("a", "o1", 1, 9), ("b", "o1", None, 1)]
    before = [("a", "o2", 5, 2)]
    after = [("a", "o2", 10, 2), ("a", "o2", 1, 3), (None, "o3", 2, 4)]
    changelog_df = make_df(before, sign=-1).union(make_df(after))
    deltas_df = spec.changes(changelog_df, col("sign"))
    updated_df = spec.combine(spec.of(make_df(unchanged + before)).union(deltas_df))
    assert collect_rows(updated_df) == collect_rows(spec.of(make_df(unchanged + after)))
