"""Tests that operations on the same key share one shuffle and hot keys stay distributed."""

from datetime import date

from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import (
    count,
    count_distinct,
    expr,
    spark_partition_id,
    to_date,
)

from tallyhouse.jobs.silver_loads import CUSTOMER_BACKFILL
from tallyhouse.operators.gathering import copartition
from tests.compare import get_physical_plan, collect_rows
from tests.shops import customer, write_bronze


def test_only_hot_keys_span_multiple_partitions(spark):
    key = expr(
        "CASE WHEN id < 2 THEN NULL WHEN id < 100 THEN string(id % 7) ELSE 'common' END"
    )
    df = spark.range(150_100).select(key.alias("key"), "id").repartition(4)
    partition_count = count_distinct("task")
    regular_groups, hot_groups = (
        split.tables[0].withColumn("task", spark_partition_id()).groupBy("key")
        for split in copartition([df], "key")
    )
    expected_regular = [*((str(i), 14, 1) for i in range(7)), (None, 2, 1)]
    assert (
        collect_rows(regular_groups.agg(count("id"), partition_count))
        == expected_regular
    )
    assert collect_rows(hot_groups.agg(count("id"), partition_count)) == [
        ("common", 150_000, 4)
    ]


def test_backfill_shuffles_customers_once(warehouse, monkeypatch):
    def capture_plan_and_write(writer, path):
        plans.append(get_physical_plan(writer._df))
        original_write(writer, path)

    rows = [
        customer("c1", city, day=day)
        for day, city in enumerate(["natal", "natal", "belem"])
    ]
    write_bronze(warehouse.bronze_dir, raw_customers=rows)
    plans = []
    original_write = DataFrameWriter.parquet
    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    CUSTOMER_BACKFILL.run(warehouse)
    assert "".join(plans).count("Exchange hashpartitioning(customer_id") == 1
    versions_df = warehouse.read("dim_customers").select("city", to_date("dw_end_ts"))
    assert collect_rows(versions_df) == [("BELEM", None), ("NATAL", date(2024, 1, 3))]
