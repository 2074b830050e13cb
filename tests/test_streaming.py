"""Tests that live tables converge to the same result regardless of arrival order or interruptions."""

import random
from datetime import date
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException

from tallyhouse.definitions import definition
from tallyhouse.plans.reports import CUSTOMER_SEGMENTS, REPORTS, SELLER_PERFORMANCE
from tallyhouse.streaming.alerts import UnpaidOrders
from tallyhouse.streaming.reports import LiveReport
from tallyhouse.streaming.upserts import CurrentReviews, CustomerHistory
from tests.compare import assert_matches_sql, collect_rows
from tests.shops import (
    LAST_RUN,
    generate_edge_case_shop,
    customer,
    line,
    order,
    review,
    row,
    write_bronze,
)

TODAY = LAST_RUN.date()
LIVE_TABLES = {
    **{
        report.name: partial(LiveReport, report=report, as_of=TODAY)
        for report in REPORTS
    },
    **{table.name: table for table in (CustomerHistory, CurrentReviews, UnpaidOrders)},
}


def stop_at_final_write(live_table, *, after):
    """Run the stream and fail it just before, or ``after``, a batch's write to the published table."""
    original_write = live_table.table._write

    def failing_write(*args, **kwargs):
        if after:
            original_write(*args, **kwargs)
        raise RuntimeError("stopped by the test")

    live_table.table._write = failing_write
    with pytest.raises(StreamingQueryException, match="stopped by the test"):
        live_table.catch_up()


@pytest.mark.parametrize("name", LIVE_TABLES)
def test_stream_matches_batch_result_with_out_of_order_rows_and_restarts(
    warehouse, name
):
    tables = generate_edge_case_shop()
    open_table = partial(LIVE_TABLES[name], warehouse)
    for rows in tables.values():
        random.Random(name).shuffle(rows)

    def write_input_batch(index):
        write_bronze(
            warehouse.bronze_dir, **{table: tables[table][index::3] for table in tables}
        )

    write_input_batch(0)
    stop_at_final_write(open_table(), after=True)
    write_input_batch(1)
    stop_at_final_write(open_table(), after=False)
    write_input_batch(2)
    open_table().catch_up()
    assert_matches_sql(open_table().read(), definition(name), warehouse.bronze_dir)


def test_review_upserts_update_seller_metrics(warehouse):
    live_table = LiveReport(warehouse, SELLER_PERFORMANCE)

    def get_metrics_after(**tables):
        write_bronze(warehouse.bronze_dir, **tables)
        live_table.catch_up()
        return collect_rows(live_table.read(), "total_revenue", "avg_review")

    assert (
        get_metrics_after(
            raw_sellers=[row(seller_id="s1")], raw_order_items=[line("o1")]
        )
        == []
    )
    assert get_metrics_after(
        raw_orders=[order("o1")], raw_reviews=[review("r1", "o1", 4)]
    ) == [(10.0, 4.0)]
    assert get_metrics_after(raw_reviews=[review("r2", "o1", 1)]) == [(20.0, 2.5)]
    assert get_metrics_after(raw_reviews=[review("r1", "another", 5, day=1)]) == [
        (10.0, 1.0)
    ]


@pytest.mark.parametrize(
    "name", [report.name for report in REPORTS if report.dimensions]
)
def test_dimension_only_batch_updates_report(warehouse, name):
    def make_product(category, day):
        return row(day, product_id="p1", product_category_name=category)

    def make_dimensions(city, category, day):
        return {
            "raw_customers": [customer("c1", city, day=day)],
            "raw_products": [make_product(category, day)],
            "raw_sellers": [row(day, seller_id="s1", seller_city=city)],
        }

    translation = row(
        product_category_name="casa", product_category_name_english="home"
    )
    for tables in (
        {"raw_orders": [order("o1")], "raw_order_items": [line("o1")]},
        make_dimensions("santos", "livros", day=1),
        make_dimensions("recife", "casa", day=2),
        {"raw_category_translation": [translation]},
    ):
        write_bronze(warehouse.bronze_dir, **tables)
        live_table = LIVE_TABLES[name](warehouse)
        live_table.catch_up()
        assert_matches_sql(live_table.read(), definition(name), warehouse.bronze_dir)
    assert live_table.read().count() > 0


def test_new_as_of_date_updates_segments_without_new_data(warehouse):
    def get_recency_and_version(day):
        live_table = LiveReport(warehouse, CUSTOMER_SEGMENTS, as_of=date(2024, 1, day))
        live_table.catch_up()
        return live_table.read().first().recency_days, live_table.table.next_version()

    sales = {"raw_orders": [order("o1")], "raw_order_items": [line("o1")]}
    write_bronze(
        warehouse.bronze_dir, raw_customers=[customer("c1", "santos")], **sales
    )
    assert [
        get_recency_and_version(2),
        get_recency_and_version(2),
        get_recency_and_version(9),
    ] == [(1, 1), (1, 1), (8, 2)]


def test_late_record_turns_ignored_duplicate_into_new_customer_version(warehouse):
    for city, day in [("santos", 0), ("santos", 2), ("recife", 1)]:
        write_bronze(
            warehouse.bronze_dir, raw_customers=[customer("c1", city, day=day)]
        )
    live_table = CustomerHistory(warehouse, files_per_batch=1)
    live_table.catch_up()
    versions_df = live_table.read().orderBy("dw_start_ts").select("city", "is_current")
    assert versions_df.collect() == [
        ("SANTOS", False),
        ("RECIFE", False),
        ("SANTOS", True),
    ]


def test_unpaid_order_is_flagged_at_deadline_and_cleared_by_on_time_payment(warehouse):
    live_table = UnpaidOrders(warehouse)

    def get_alerts_after(**tables):
        write_bronze(warehouse.bronze_dir, **tables)
        live_table.catch_up()
        return collect_rows(live_table.read(), "order_id")

    deadline = 7 + 9 / 24
    assert get_alerts_after() == []
    assert get_alerts_after(raw_orders=[order("o1", day=7)]) == []
    assert get_alerts_after(raw_payments=[row(deadline, order_id=None)]) == [("o1",)]
    assert get_alerts_after(raw_payments=[row(deadline, order_id="o1")]) == []
