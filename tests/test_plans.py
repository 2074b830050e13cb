"""Test the physical plan properties needed to scale to large inputs."""

import re

from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, sha1, when

from tallyhouse.analytics.products import top_products_per_category
from tallyhouse.jobs.run_log import run_history
from tallyhouse.operators.joins import lookup, filter_by_keys
from tallyhouse.plans.marketplace import Marketplace
from tallyhouse.plans.reports import DAILY_REVENUE, REPORTS, SELLER_PERFORMANCE
from tallyhouse.sources.bronze import stream_table
from tallyhouse.streaming.batches import process_pending_batches
from tests.compare import get_physical_plan

NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": -1}
SMALL_PARTITIONS = {
    "spark.sql.shuffle.partitions": 32,
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
}


def make_skewed_df(spark):
    key = when(col("id") % 3 == 0, "hot").otherwise(col("id").cast("string"))
    payload = sha1(col("id").cast("string"))
    return spark.range(60_000, numPartitions=8).select(
        key.alias("key"), payload.alias("payload")
    )


def test_lookup_between_aggregations_uses_skew_join(spark, configure):
    configure(NO_BROADCAST | SMALL_PARTITIONS)
    skewed_df = make_skewed_df(spark)
    joined_df = lookup(skewed_df, skewed_df.groupBy("key").count(), "key")
    result_df = joined_df.groupBy("key").agg(F.max("count"), F.max("payload"))
    assert len(result_df.collect()) == 40_001
    assert "skew=true" in get_physical_plan(result_df)


def test_filter_by_keys_uses_skew_join(spark, configure):
    configure(NO_BROADCAST | SMALL_PARTITIONS)
    skewed_df = make_skewed_df(spark)
    result_df = filter_by_keys(skewed_df, skewed_df, ["key"])
    assert len(result_df.collect()) == 60_000
    assert "skew=true" in get_physical_plan(result_df)


def test_duplicate_keys_scale_metrics_without_join_fanout(spark):
    def make_duplicates(**values):
        return spark.range(20_000).withColumns(
            {name: lit(values[name]) for name in values}
        )

    tables = {
        "fact_orders": make_duplicates(order_id="o1", is_late=True),
        "fact_order_items": make_duplicates(
            order_id="o1", seller_id="s1", total_value=0.01
        ),
        "fact_reviews": make_duplicates(order_id="o1", review_score=4),
        "raw_sellers": make_duplicates(
            seller_id="s1", seller_city="santos", seller_state="sp"
        ),
    }
    joined_count = 20_000**4
    report_df = SELLER_PERFORMANCE.build(tables.get)
    assert report_df.collect() == [
        ("s1", "santos", "sp", 1, joined_count / 100, 4.0, joined_count)
    ]


def test_silver_micro_batches_use_adaptive_query_execution(spark, samples, tmp_path):
    plans = []
    orders_df = stream_table(spark, samples["small"], "raw_orders")
    process_pending_batches(
        orders_df,
        str(tmp_path),
        lambda df, _: plans.append(get_physical_plan(df.distinct())),
    )
    assert [plan.split()[0] for plan in plans] == ["AdaptiveSparkPlan"]


def test_reports_do_not_force_broadcast_or_single_partition(spark, configure, samples):
    configure(NO_BROADCAST)
    for report in REPORTS:
        plan = get_physical_plan(
            report.build(Marketplace(spark, samples["small"]).table)
        )
        assert not re.search("Broadcast|SinglePartition|Window|Python", plan)


def test_reports_prune_unused_columns(spark, configure, samples):
    configure({"spark.sql.maxMetadataStringLength": 1000})
    plan = get_physical_plan(
        DAILY_REVENUE.build(Marketplace(spark, samples["small"]).table)
    )
    assert (
        "ReadSchema: struct<order_id:string,price:string,freight_value:string>" in plan
    )
    assert "order_approved_at" not in plan


def test_time_filters_are_pushed_down(spark, samples):
    assert "GreaterThanOrEqual(scheduled_time" in get_physical_plan(
        run_history(spark, samples["small"])
    )


def test_dedup_uses_partial_aggregation_before_shuffle(spark, samples):
    plan = get_physical_plan(Marketplace(spark, samples["small"]).orders)
    assert plan.count("Exchange") == 1
    assert plan.index("Exchange") < plan.index("partial_min")


def test_top_products_apply_window_group_limit_before_shuffle(spark, samples):
    plan = get_physical_plan(top_products_per_category(spark, samples["small"]))
    assert re.search(r"WindowGroupLimit .* 10, Partial", plan)
