"""Tests for refreshing the gold reports from silver."""

from datetime import date, datetime

import pytest
from pyspark.sql import DataFrameWriter

from tallyhouse.jobs import gold_refresh
from tallyhouse.jobs.gold_refresh import refresh_gold
from tallyhouse.jobs.run_log import TasksFailed, require_success
from tallyhouse.jobs.silver_loads import refresh_silver
from tallyhouse.operators import gathering
from tallyhouse.plans.reports import REPORTS, Report
from tests.compare import get_physical_plan, collect_rows
from tests.shops import (
    generate_edge_case_shop,
    customer,
    line,
    order,
    row,
    write_bronze,
)

TODAY = date(2024, 2, 1)


def load_and_refresh(warehouse, **tables):
    write_bronze(warehouse.bronze_dir, **tables)
    require_success(refresh_silver(warehouse).values())
    return refresh_gold(warehouse, TODAY)


def write_counts(warehouse):
    return {
        report.name: warehouse.gold(report.name).next_version() for report in REPORTS
    }


def test_incremental_refresh_matches_full_rebuild(warehouse):
    for batch in range(3):
        load_and_refresh(
            warehouse,
            **{
                name: rows[batch::3] for name, rows in generate_edge_case_shop().items()
            },
        )
    incremental_results = [
        collect_rows(warehouse.read(report.name)) for report in REPORTS
    ]
    refresh_gold(warehouse, TODAY, rebuild=True)
    assert set(write_counts(warehouse).values()) == {4}
    assert [
        collect_rows(warehouse.read(report.name)) for report in REPORTS
    ] == incremental_results
    assert all(incremental_results)


def test_late_arriving_items_update_past_day_without_double_counting_customer(
    warehouse,
):
    orders = [order("o1"), order("o2"), order("o3", bought="2024-01-20")]
    load_and_refresh(warehouse, raw_orders=orders, raw_order_items=[line("o1")])
    diff_df = load_and_refresh(
        warehouse, raw_order_items=[line("o2", "5.00"), line("o3", "1.00")]
    )
    assert collect_rows(warehouse.read("rpt_daily_revenue")) == [
        (datetime(2024, 1, 1), 2, 1, 15.0, 7.5, 0.0),
        (datetime(2024, 1, 20), 1, 1, 1.0, 1.0, 0.0),
    ]
    assert collect_rows(diff_df.filter("rows_after > 0")) == [
        ("rpt_daily_revenue", 1, 2, 1, 1, 16.0)
    ]


def test_writes_only_reports_with_changed_inputs(warehouse):
    sales = {"raw_orders": [order("o1")], "raw_order_items": [line("o1")]}
    load_and_refresh(warehouse, raw_customers=[customer("c1", "santos")], **sales)
    initial_counts = write_counts(warehouse)
    refresh_gold(warehouse, TODAY)
    assert write_counts(warehouse) == initial_counts

    refresh_gold(warehouse)
    assert write_counts(warehouse) == initial_counts | {"rpt_customer_segments": 2}
    assert collect_rows(warehouse.read("rpt_customer_segments"), "segment") == [
        ("Churned",)
    ]


def test_incremental_refresh_scans_each_fact_once_and_writes_only_affected_keys(
    warehouse, configure, monkeypatch
):
    def make_sale(key):
        return {
            "raw_orders": order(key, key, bought=f"2024-01-{key}"),
            "raw_order_items": line(key, product_id=key, seller_id=key),
            "raw_payments": row(order_id=key, payment_type=key),
            "raw_reviews": row(order_id=key, review_id=key),
            "raw_customers": customer(key, "santos"),
            "raw_products": row(product_id=key),
            "raw_sellers": row(seller_id=key),
        }

    def capture_plan_and_write(writer, path):
        plans.append(get_physical_plan(writer._df))
        original_write(writer, path)

    sales = [make_sale(str(day)) for day in range(10, 30)]
    load_and_refresh(
        warehouse, **{table: [sale[table] for sale in sales] for table in sales[0]}
    )
    write_bronze(
        warehouse.bronze_dir, **{table: [sales[0][table]] for table in [*sales[0]][:4]}
    )
    require_success(refresh_silver(warehouse).values())

    plans = []
    original_write = DataFrameWriter.parquet
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    configure({"spark.sql.maxMetadataStringLength": 9999})
    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    runs = gold_refresh.run_gold_tasks(warehouse, TODAY)
    assert [(run.state, run.rows_loaded) for run in runs] == [("SUCCEEDED", 1)] * 5
    for fact in ("fact_orders", "fact_order_items", "fact_payments", "fact_reviews"):
        assert "".join(plans).count(f"/{fact}/v00000000") == 1
    totals_tables = [
        warehouse.gold(report.name).companion("totals") for report in REPORTS
    ]
    # The daily totals have one row for the day and one for its customer.
    assert [table.read_added([1]).count() for table in totals_tables] == [2, 1, 1, 1, 1]


def test_interrupted_refresh_keeps_old_report_and_retry_is_idempotent(
    warehouse, monkeypatch
):
    def raise_interrupted(*args):
        raise InterruptedError

    load_and_refresh(warehouse, raw_orders=[order("o1")], raw_order_items=[line("o1")])
    with monkeypatch.context() as patch, pytest.raises(TasksFailed):
        patch.setattr(Report, "from_totals", raise_interrupted)
        load_and_refresh(warehouse, raw_order_items=[line("o1", "1")])
    assert collect_rows(warehouse.read("rpt_daily_revenue"), "gross_revenue") == [
        (10.0,)
    ]
    refresh_gold(warehouse, TODAY)
    assert collect_rows(warehouse.read("rpt_daily_revenue"), "gross_revenue") == [
        (11.0,)
    ]


def test_initial_build_shuffles_each_joined_fact_once(warehouse, monkeypatch):
    def capture_plan_and_write(writer, path):
        writer._df.collect()
        plans.append(get_physical_plan(writer._df).partition("== Initial Plan ==")[0])
        original_write(writer, path)

    write_bronze(warehouse.bronze_dir, **generate_edge_case_shop())
    require_success(refresh_silver(warehouse).values())
    plans = []
    original_write = DataFrameWriter.parquet
    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    refresh_gold(warehouse, TODAY)
    assert "".join(plans).count("- Exchange hashpartitioning(order_id") == 3


def test_isolating_hot_order_keys_does_not_change_reports(warehouse, monkeypatch):
    monkeypatch.setattr(gathering, "_FEW_ROWS", 500)
    tables = generate_edge_case_shop()
    tables["raw_orders"] += [
        record | {"order_id": "bulk"} for record in tables["raw_orders"][:9]
    ]
    tables["raw_order_items"] += [
        record | {"order_id": "bulk"} for record in tables["raw_order_items"][:40] * 50
    ]
    load_and_refresh(warehouse, **tables)
    assert (
        len(gathering.copartition([warehouse.read("fact_order_items")], "order_id"))
        == 2
    )

    def read_table(name):
        df = warehouse.read(name)
        return df.filter("is_current") if name == "dim_customers" else df

    for report in REPORTS:
        gold_df = warehouse.read(report.name)
        assert collect_rows(gold_df) == collect_rows(
            report.build(read_table, TODAY), *gold_df.columns
        )
