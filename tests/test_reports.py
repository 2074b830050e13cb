"""Test report metrics and sort order against manually calculated results."""

from datetime import date, datetime

from tallyhouse.drilldown import cleaning, sales
from tallyhouse.functions.times import utc_now
from tallyhouse.jobs import gold_tables
from tallyhouse.jobs.run_log import run_history
from tallyhouse.quality.profile import bronze_row_counts
from tallyhouse.quality.reconciliation import order_payment_reconciliation
from tests.compare import collect_rows
from tests.shops import customer, line, order, row, write_bronze


def column(df, name):
    return [record[name] for record in df.collect()]


def test_reports_handle_high_precision_and_very_large_amounts(spark, tmp_path):
    bronze_dir = write_bronze(
        tmp_path,
        raw_orders=[order("o1"), order("o2", bought="2024-01-02")],
        raw_order_items=[
            line("o1", "0.1", freight="0.705"),
            line("o2", "1e40"),
            line("n", "1e40"),
        ],
        raw_payments=[row(order_id="o1", payment_value="1.0049996")],
    )
    assert column(gold_tables.rpt_daily_revenue(spark, bronze_dir), "aov") == [
        0.81,
        1e40,
    ]
    assert column(
        gold_tables.rpt_payment_analysis(spark, bronze_dir), "total_value"
    ) == [1.0]
    assert collect_rows(order_payment_reconciliation(spark, bronze_dir))[1:] == [
        ("o1", 0.81, 1.0, 0.19, "overpaid"),
        ("o2", 1e40, 0.0, -1e40, "no_payment"),
    ]


def test_recency_is_days_since_latest_order_with_items(spark, tmp_path):
    bronze_dir = write_bronze(
        tmp_path,
        raw_customers=[customer("c1", "santos")],
        raw_orders=[
            order("o1"),
            order("no lines", bought="2024-05-01"),
            order("o3", "c2"),
        ],
        raw_order_items=[line("o1")],
    )
    assert collect_rows(sales.last_purchases(spark, bronze_dir)) == [
        ("c1", datetime(2024, 1, 1, 10))
    ]
    expected_days = (utc_now().date() - date(2024, 1, 1)).days
    (recency,) = column(
        gold_tables.rpt_customer_segments(spark, bronze_dir), "recency_days"
    )
    assert recency in (expected_days, expected_days + 1)


def test_category_with_identical_translation_counts_as_translated(spark, tmp_path):
    translations = {"audio": "audio", "casa": None}
    categories = ["audio", "casa", "jardim", "jardim", None]
    bronze_dir = write_bronze(
        tmp_path,
        raw_products=[
            row(product_id=str(i), product_category_name=name)
            for i, name in enumerate(categories)
        ],
        raw_category_translation=[
            row(product_category_name=name, product_category_name_english=english_name)
            for name, english_name in translations.items()
        ],
    )
    untranslated = collect_rows(cleaning.untranslated_categories(spark, bronze_dir))
    assert untranslated == [("casa", 1), ("jardim", 2)]


def test_results_have_expected_sort_order(spark, tmp_path):
    purchase_dates = {
        "o1": "2024-02-01",
        "o2": "never",
        "o3": "2024-03-01",
        "o4": "2024-01-01",
    }
    scheduled_hours = {"b": 5, "c": 9, "too old": 1, "a": 7}
    bronze_dir = write_bronze(
        tmp_path,
        raw_orders=[
            order(order_id, bought=day) for order_id, day in purchase_dates.items()
        ],
        raw_order_items=[line("o1")],
        raw_payments=[
            row(order_id="o1", payment_value=value) for value in "5 x 70 -1 9".split()
        ],
        task_runs=[
            {"name": name, "scheduled_time": datetime(2024, 1, 1, hour)}
            for name, hour in scheduled_hours.items()
        ],
    )
    assert column(sales.purchase_log(spark, bronze_dir), "order_id") == [
        "o4",
        "o1",
        "o3",
        "o2",
    ]
    payments_df = sales.payments_by_value(spark, bronze_dir)
    assert column(payments_df, "payment_value") == [None, 70, 9, 5, -1]
    assert column(bronze_row_counts(spark, bronze_dir), "row_count") == [
        5,
        4,
        1,
        0,
        0,
        0,
        0,
    ]
    history_df = run_history(spark, bronze_dir, now=datetime(2024, 1, 2, 2))
    assert column(history_df, "name") == ["c", "a", "b"]
