"""Tests for incremental bronze-to-silver loads."""

import os
from dataclasses import replace
from datetime import datetime
from pathlib import Path

import pytest

from tallyhouse.definitions import definition
from tallyhouse.jobs import merges, silver_loads
from tallyhouse.jobs.gold_refresh import refresh_gold
from tallyhouse.jobs.recovery import silver_failed_batch_recovery
from tallyhouse.jobs.run_log import get_recent_runs
from tallyhouse.jobs.silver_loads import ITEMS, ValueParseError, refresh_silver
from tallyhouse.schemas import BRONZE
from tests.compare import assert_matches_sql, collect_rows
from tests.shops import (
    generate_edge_case_shop,
    customer,
    line,
    order,
    review,
    row,
    write_bronze,
)


def day(day_of_month, hour=2):
    return datetime(2024, 1, day_of_month, hour)


def test_incremental_load_processes_only_new_rows(warehouse):
    write_bronze(
        warehouse.bronze_dir, raw_order_items=[line("o1"), line("o1", price="0")]
    )
    assert ITEMS.run(warehouse, run_time=day(1)) == 1
    assert ITEMS.run(warehouse, run_time=day(2)) == 0

    write_bronze(warehouse.bronze_dir, raw_order_items=[line("o2", day=-90)])
    assert collect_rows(ITEMS.pending_rows(warehouse), "order_id") == [("o2",)]
    assert ITEMS.run(warehouse, run_time=day(3)) == 1
    assert ITEMS.pending_rows(warehouse).count() == 0
    stored_rows = collect_rows(warehouse.read(ITEMS.table), "order_id", "dw_load_ts")
    assert stored_rows == [("o1", day(1)), ("o2", day(3))]


def test_crash_between_write_and_checkpoint_does_not_duplicate_rows(warehouse):
    def store_then_fail(*args):
        ITEMS.store(*args)
        raise InterruptedError

    write_bronze(warehouse.bronze_dir, raw_order_items=[line("o1")])
    with pytest.raises(InterruptedError):
        replace(ITEMS, store=store_then_fail).run(warehouse)
    write_bronze(warehouse.bronze_dir, raw_order_items=[line("o2")])
    assert ITEMS.run(warehouse) == 1
    assert collect_rows(warehouse.read(ITEMS.table), "order_id") == [("o1",), ("o2",)]


def test_failed_strict_load_writes_nothing_and_leaves_batch_pending(warehouse):
    write_bronze(warehouse.bronze_dir, raw_order_items=[line("o1")])
    assert ITEMS.run(warehouse, strict=True) == 1
    write_bronze(
        warehouse.bronze_dir, raw_order_items=[line("o2"), line("o3", freight="1,5")]
    )
    with pytest.raises(ValueParseError, match="freight_value holds '1,5' in row o3"):
        ITEMS.run(warehouse, strict=True)
    assert (
        warehouse.read(ITEMS.table).count(),
        ITEMS.pending_rows(warehouse).count(),
    ) == (1, 2)

    assert ITEMS.run(warehouse) == 2
    stored_rows = collect_rows(warehouse.read(ITEMS.table), "order_id", "total_value")
    assert stored_rows == [("o1", 10.0), ("o2", 10.0), ("o3", None)]


def test_failed_load_is_logged_and_does_not_block_other_loads(warehouse):
    write_bronze(
        warehouse.bronze_dir,
        raw_orders=[order("o1")],
        raw_order_items=[line("o1", "x")],
    )
    runs = refresh_silver(warehouse, strict=True)
    assert runs["fact_orders"].rows_loaded == 1
    log_df = get_recent_runs(warehouse.run_log.read())
    assert log_df.count() == 6
    ((name, state, error),) = collect_rows(
        log_df.dropna(), "name", "state", "error_message"
    )
    assert (name, state) == ("t_fact_items", "FAILED") and "price" in error


def test_recovery_loads_failed_batches_exactly_once(spark, tmp_path):
    items = [line("o1"), line("o1", "NaN"), line("o2", freight="")]
    bronze_dir = write_bronze(tmp_path, raw_orders=[order("o1")], raw_order_items=items)
    outcomes = silver_failed_batch_recovery(spark, bronze_dir).collect()
    assert len(outcomes) == 18
    assert all((row.state == "FAILED") == bool(row.error_message) for row in outcomes)
    assert [row[:5] for row in outcomes if row.rows_loaded or row.rows_pending] == [
        (1, "fact_orders", "SUCCEEDED", 1, 0),
        (1, "fact_order_items", "FAILED", 0, 3),
        (2, "fact_order_items", "SUCCEEDED", 2, 0),
    ]


def test_retry_combines_failed_and_new_rows_in_one_batch(warehouse):
    def write_batch(score, weight, day):
        products = [row(day, product_id="p1", product_weight_g=weight)]
        reviews = [review("r1", "o1", score, day=day)]
        write_bronze(warehouse.bronze_dir, raw_reviews=reviews, raw_products=products)

    write_bronze(
        warehouse.bronze_dir, raw_orders=[order("o1")], raw_order_items=[line("o1")]
    )
    write_batch("five", "heavy", day=0)
    runs = refresh_silver(warehouse, strict=True)
    failed_tables = {name for name, run in runs.items() if run.error_message}
    assert failed_tables == {"fact_reviews", "dim_products"}
    write_batch(5, "900", day=1)
    refresh_silver(warehouse)
    refresh_gold(warehouse)
    assert collect_rows(warehouse.read("fact_reviews"), "review_score") == [(5,)]
    assert collect_rows(warehouse.read("dim_products"), "weight_g") == [(900.0,)]
    assert collect_rows(warehouse.read("rpt_product_performance"), "total_revenue") == [
        (10.0,)
    ]


def test_load_skips_processed_files_and_ingests_backdated_files(warehouse):
    def load_file_with_mtime(order_id, mtime):
        table_dir = Path(warehouse.bronze_dir, "raw_order_items.parquet")
        existing_files = set(table_dir.iterdir())
        write_bronze(warehouse.bronze_dir, raw_order_items=[line(order_id)])
        (new_file,) = set(table_dir.iterdir()) - existing_files
        os.utime(new_file, (mtime, mtime))
        assert ITEMS.run(warehouse) == 1
        return new_file

    load_file_with_mtime("o1", 2000)
    backdated_file = load_file_with_mtime("o2", 1000)
    # Corrupt the processed file so that any attempt to reread it fails.
    backdated_file.write_bytes(b"not Parquet")
    os.utime(backdated_file, (1000, 1000))
    load_file_with_mtime("o3", 3000)


def test_backfill_result_is_independent_of_batch_boundaries(warehouse):
    records = [customer("late", "santos", day=5), customer("late", "recife", day=1)]
    records += generate_edge_case_shop()["raw_customers"]
    for batch_index in range(3):
        write_bronze(warehouse.bronze_dir, raw_customers=records[batch_index::3])
        silver_loads.CUSTOMER_BACKFILL.run(warehouse)
    history_df = warehouse.read("dim_customers")
    assert_matches_sql(history_df, definition("dim_customers"), warehouse.bronze_dir)
    late_history = collect_rows(
        history_df.filter("customer_id = 'late'"), "city", "is_current"
    )
    assert late_history == [("RECIFE", False), ("SANTOS", True)]


def test_reviews_are_deduplicated_within_but_not_across_runs(warehouse):
    for batch in [
        [review("r1", "o1", 1), review("r1", "o1", 2, day=1)],
        [review("r1", "o1", 3)],
    ]:
        write_bronze(warehouse.bronze_dir, raw_reviews=batch)
        assert silver_loads.REVIEWS.run(warehouse) == 1
    assert collect_rows(warehouse.read("fact_reviews"), "review_score") == [(2,), (3,)]


def test_daily_scd2_load_tracks_address_changes_and_ignores_formatting(warehouse):
    records = [
        customer("c1", "santos"),
        customer("c1", " Santos ", "SP", customer_zip_code_prefix="11000"),
        customer("c1", None),
        customer("c1", "santos"),
    ]
    insert_counts = []
    for day_of_month, record in enumerate(records, start=1):
        write_bronze(warehouse.bronze_dir, raw_customers=[record])
        insert_counts.append(
            silver_loads.CUSTOMERS.run(warehouse, run_time=day(day_of_month))
        )
    assert insert_counts == [1, 0, 1, 1]
    history_df = warehouse.read("dim_customers")
    assert collect_rows(
        history_df, "dw_start_ts", "dw_end_ts", "city", "is_current"
    ) == [
        (day(1), day(3), "SANTOS", False),
        (day(3), day(4), None, False),
        (day(4), None, "SANTOS", True),
    ]


def test_backfill_preserves_intermediate_address_changes(warehouse):
    records = [customer("c1", city, day=offset) for offset, city in enumerate("aabca")]
    insert_counts = []
    for batch in (records[:1], records[1:]):
        write_bronze(warehouse.bronze_dir, raw_customers=batch)
        insert_counts.append(silver_loads.CUSTOMER_BACKFILL.run(warehouse))
    assert insert_counts == [1, 3]
    assert collect_rows(
        warehouse.read("dim_customers"), "dw_start_ts", "dw_end_ts", "city"
    ) == [
        (day(1, 1), day(3, 1), "A"),
        (day(3, 1), day(4, 1), "B"),
        (day(4, 1), day(5, 1), "C"),
        (day(5, 1), None, "A"),
    ]


def test_merge_orders_handles_out_of_order_and_replayed_batches(spark, warehouse):
    table = merges.current_orders_table(warehouse)
    newer_batch = [order("o1", None, status="canceled", day=5), order(None)]
    older_batch = [order("o1", status="shipped"), order("o2")]
    for batch in (newer_batch, older_batch, older_batch):
        merges.merge_orders(table, spark.createDataFrame(batch, BRONZE["raw_orders"]))
    stored_rows = collect_rows(table.read(), "order_id", "customer_id", "order_status")
    assert stored_rows == [("o1", None, "canceled"), ("o2", "c1", "delivered")]


def test_merge_customers_is_idempotent(spark, warehouse):
    table = warehouse.silver("dim_customers")

    def merge(city, run_time):
        batch_df = spark.createDataFrame(
            [customer(None, city)], BRONZE["raw_customers"]
        )
        return collect_rows(
            merges.merge_customers(table, batch_df, run_time), "action", "versions"
        )

    assert merge("santos", day(1)) == [("new", 1)]
    assert merge("recife", day(2)) == [("moved", 2)]
    stored_rows = collect_rows(table.read())
    assert merge("recife", day(3)) == [("unchanged", 2)]
    assert collect_rows(table.read()) == stored_rows and len(stored_rows) == 2


def test_merge_customers_rejects_stream_managed_table(warehouse):
    write_bronze(warehouse.bronze_dir, raw_customers=[customer("c1", "santos")])
    silver_loads.CUSTOMERS.run(warehouse)
    table = warehouse.silver("dim_customers")
    source_df = warehouse.read("raw_customers")
    with pytest.raises(RuntimeError, match="fed by a stream"):
        merges.merge_customers(table, source_df, day(2))
