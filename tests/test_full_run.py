"""End-to-end tests from landing files to gold reports, checked against hand-calculated values."""

from datetime import date, datetime

import pytest

from tallyhouse.jobs.full_run import run_warehouse
from tallyhouse.jobs.run_log import TasksFailed
from tallyhouse.plans import reports
from tallyhouse.sources.warehouse import Warehouse
from tests.compare import collect_rows
from tests.shops import write_landing_file, write_sample_shop

AS_OF = date(2018, 7, 1)
REPORT_ROWS = {
    # The last day's average is over three line items, not two orders.
    "rpt_daily_revenue": [
        (datetime(2017, 7, 1), 1, 1, None, None, 100.0),
        (datetime(2018, 4, 2), 1, 1, 44.0, 44.0, 0.0),
        (datetime(2018, 6, 1), 2, 2, 610.0, 203.33, 66.67),
    ],
    # Order o1 has two reviews, so it counts twice here and in the seller report.
    "rpt_product_performance": [
        ("p1", "beauty", 2, 700.0, 233.33, 3.67, 3),
        ("p2", "sem_traducao", 2, 400.0, 133.33, 3.5, 2),
        ("p3", None, 1, 40.0, 40.0, None, 0),
    ],
    "rpt_customer_segments": [
        ("c1", "SÃO PAULO", "SP", 1, 500.0, 30, "Champions"),
        ("c2", "RIO DE JANEIRO", "RJ", 2, 165.0, 30, "Loyal"),
        ("c4", "SALVADOR", "BA", 1, 88.0, 366, "Churned"),
        ("c3", "BELO HORIZONTE", "MG", 1, 44.0, 90, "Recent"),
        ("c5", "CURITIBA", "PR", 1, None, 365, "At Risk"),
    ],
    "rpt_payment_analysis": [
        ("credit_card", 2, 560.0, 2.5, 280.0),
        ("boleto", 1, 55.0, 1.0, 55.0),
        ("voucher", 1, 50.0, 1.0, 25.0),
    ],
    "rpt_seller_performance": [
        ("s1", "campinas", "SP", 2, 1000.0, 3.5, 5),
        ("s2", "florianopolis", "SC", 3, 209.0, 4.0, 0),
    ],
}


@pytest.fixture(scope="module")
def folders(tmp_path_factory):
    root = tmp_path_factory.mktemp("corner_shop")
    return write_sample_shop(root / "landing"), str(root / "warehouse")


@pytest.fixture(scope="module")
def summary(spark, folders):
    return collect_rows(run_warehouse(spark, *folders, as_of=AS_OF))


@pytest.fixture(scope="module")
def loaded(spark, folders, summary):
    return Warehouse.existing(spark, folders[1])


def test_summary_covers_all_three_layers(summary):
    assert summary == [
        ("dim_customers", "silver", 5, None),
        ("dim_products", "silver", 3, None),
        ("fact_order_items", "silver", 7, 797.0),
        ("fact_orders", "silver", 6, None),
        ("fact_payments", "silver", 5, 665.0),
        ("fact_reviews", "silver", 3, None),
        ("raw_category_translation", "bronze", 1, None),
        ("raw_customers", "bronze", 6, None),
        ("raw_order_items", "bronze", 8, None),
        ("raw_orders", "bronze", 7, None),
        ("raw_payments", "bronze", 6, None),
        ("raw_products", "bronze", 3, None),
        ("raw_reviews", "bronze", 5, None),
        ("raw_sellers", "bronze", 2, None),
        ("rpt_customer_segments", "gold", 5, 797.0),
        ("rpt_daily_revenue", "gold", 3, 654.0),
        ("rpt_payment_analysis", "gold", 3, 665.0),
        ("rpt_product_performance", "gold", 3, 1140.0),
        ("rpt_seller_performance", "gold", 2, 1209.0),
    ]


def test_silver_derives_delays_comment_flags_categories_and_volumes(loaded):
    assert collect_rows(
        loaded.read("fact_orders"), "order_id", "delivery_delay_days", "is_late"
    ) == [
        ("o1", 1.5, True),
        ("o2", -2.0, False),
        ("o3", None, False),
        ("o4", 0.0, False),
        ("o5", None, False),
        ("o6", 0.25, True),
    ]
    comment_flags = collect_rows(
        loaded.read("fact_reviews"), "review_id", "has_comment"
    )
    assert comment_flags == [("r1", True), ("r2", False), ("r3", False)]
    products = collect_rows(
        loaded.read("dim_products"), "category_name_en", "volume_cm3"
    )
    assert products == [("beauty", 6000.0), ("sem_traducao", 13.13), (None, None)]


@pytest.mark.parametrize("report", reports.REPORTS, ids=lambda report: report.name)
def test_reports_contain_expected_rows_in_order(loaded, report):
    assert (
        report.in_order(loaded.read(report.name)).collect() == REPORT_ROWS[report.name]
    )


def test_rerun_is_idempotent_except_for_run_log(spark, folders, summary, loaded):
    initial_log_count = loaded.run_log.read().count()
    assert collect_rows(run_warehouse(spark, *folders, as_of=AS_OF)) == summary
    assert (
        loaded.run_log.read().filter("state = 'SUCCEEDED'").count()
        == initial_log_count + 19
    )


def test_failed_run_resumes_and_reset_triggers_full_reload(spark, tmp_path):
    def run_and_get_payment_totals(**options):
        summary = run_warehouse(spark, landing_dir, root, **options)
        return collect_rows(
            summary.filter("table_name LIKE '%payment%'"), "row_count", "control_total"
        )

    root = str(tmp_path / "warehouse")
    landing_dir = write_landing_file(
        tmp_path / "landing", "payments/a.csv", "o1,1,card,1,5", "o2,1,card,3x,7"
    )
    with pytest.raises(TasksFailed, match="t_fact_payments"):
        run_warehouse(spark, landing_dir, root, strict=True)
    assert not Warehouse.existing(spark, root).gold("rpt_payment_analysis").versions()
    assert run_and_get_payment_totals() == [(1, 12.0), (2, 12.0), (2, None)]

    write_landing_file(tmp_path / "landing", "payments/a.csv", "o1,1,card,1,6")
    assert run_and_get_payment_totals(reset=True) == [(1, 6.0), (1, 6.0), (1, None)]
