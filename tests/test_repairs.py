"""Test nightly failure handling, published views, and rollback of bad loads."""

from datetime import date, datetime

import pytest

from tallyhouse.jobs import rollback
from tallyhouse.jobs.nightly import get_nightly_history, run_nightly
from tallyhouse.jobs.run_log import require_success, run_history
from tallyhouse.jobs.silver_loads import ITEMS, ORDERS
from tallyhouse.schemas import BRONZE, GOLD, SILVER
from tallyhouse.sources.published import publish, published_name, republish
from tallyhouse.sources.warehouse import Warehouse
from tests.compare import get_physical_plan, collect_rows
from tests.shops import write_landing_file, write_sample_shop, line, order, write_bronze

FIRST, SECOND, THIRD = (datetime(2024, 1, day, 2) for day in (1, 2, 3))


@pytest.fixture(scope="module")
def folders(spark, tmp_path_factory):
    """Publish a warehouse and run two nightly loads, the second in strict mode with a bad payment."""
    root = tmp_path_factory.mktemp("night shop")
    warehouse = Warehouse.open(spark, str(root / "warehouse"))
    landing_dir = root / "landing"
    publish(warehouse, "shop")
    assert spark.newSession().table("shop_gold.rpt_daily_revenue").count() == 0
    require_success(
        run_nightly(warehouse, write_sample_shop(landing_dir), run_time=FIRST)
    )
    write_landing_file(landing_dir, "payments/second.csv", "o4,1,boleto,3x,44.00")
    write_landing_file(landing_dir, "customers/second.csv", "c1,u1,50000,recife,pe")
    write_landing_file(landing_dir, "order_items/second.csv", "o4,3,p3,s2,,6.00,0.00")
    run_nightly(
        warehouse, str(landing_dir), run_time=SECOND, strict=True, as_of=FIRST.date()
    )
    return str(landing_dir), warehouse.root


def test_failed_load_is_logged_and_does_not_block_other_tasks(spark, folders):
    warehouse = Warehouse.existing(spark, folders[1])
    history = get_nightly_history(warehouse, now=SECOND).collect()
    assert [run.scheduled_time for run in history] == [SECOND] * 19 + [FIRST] * 19
    latest_runs = {
        run.name: (run.state, run.row_count, run.control_total) for run in history[:19]
    }
    assert latest_runs["raw_payments"] == ("SUCCEEDED", 7, None)
    assert latest_runs["t_fact_payments"] == ("FAILED", 5, 665.0)
    assert latest_runs["rpt_daily_revenue"] == ("SUCCEEDED", 3, 660.0)
    assert [run.name for run in history if run.error_message] == ["t_fact_payments"]
    assert (
        run_history(spark, warehouse.bronze_dir, warehouse.root, now=THIRD).count()
        == 19
    )


def test_published_tables_return_current_rows_in_new_session(spark, folders):
    warehouse = Warehouse.existing(spark, folders[1])
    new_session = spark.newSession()
    spark.sql("DROP VIEW shop_silver.fact_orders")
    assert len(warehouse.silver("dim_customers").live_versions()) == 2
    assert collect_rows(new_session.table("shop_gold.rpt_customer_segments"), "city")[
        2
    ] == ("RECIFE",)
    republish(warehouse)
    for name, schema in (BRONZE | SILVER | GOLD).items():
        published_df = new_session.table(published_name("shop", name))
        assert published_df.schema == schema and collect_rows(
            published_df
        ) == collect_rows(warehouse.read(name))


def test_rolled_back_loads_are_removed_and_not_reingested(spark, folders, monkeypatch):
    def run_rollback():
        warehouse = Warehouse.existing(spark, root)
        changes_df = rollback.roll_back_loads(
            warehouse, date(2024, 1, 2), THIRD, FIRST.date()
        )
        return {name: tuple(metrics) for name, *metrics in changes_df.collect()}

    def get_published_revenue():
        return spark.sql(
            "SELECT sum(gross_revenue) FROM shop_gold.rpt_daily_revenue"
        ).first()[0]

    def raise_interrupted(*args):
        raise InterruptedError

    landing_dir, root = folders
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(rollback, "run_gold_tasks", raise_interrupted)
        run_rollback()
    assert Warehouse.existing(spark, root).read("raw_order_items").count() == 9
    assert get_published_revenue() == 660.0

    changes = run_rollback()
    assert changes["raw_order_items"] == (9, 8, 1, 0, None)
    assert changes["rpt_daily_revenue"] == (3, 3, 1, 1, 654.0)
    assert changes["dim_customers"] == (6, 5, 2, 1, None)
    assert get_published_revenue() == 654.0
    assert {metrics[2:4] for metrics in run_rollback().values()} == {(0, 0)}

    runs = run_nightly(Warehouse.existing(spark, root), landing_dir, as_of=FIRST.date())
    assert {(run.state, run.rows_loaded) for run in runs} == {("SUCCEEDED", 0)}


def test_row_level_diff_runs_only_on_tables_that_may_have_new_rows(spark, tmp_path):
    warehouse = Warehouse.open(spark, str(tmp_path / "warehouse"))
    bronze_dir = warehouse.bronze_dir
    orders = [order("o1"), order("o1"), order("o1", day=1)]
    write_bronze(
        bronze_dir,
        raw_orders=orders,
        raw_order_items=[line("o1", "1", "x", None, day=1)],
    )
    ORDERS.run(warehouse)
    ITEMS.run(warehouse)
    # Not yet loaded into silver; differs from the rolled-back item only in which column is null.
    write_bronze(bronze_dir, raw_order_items=[line("o1", "1", None, "x", day=2)])

    changes_df = rollback.roll_back_loads(
        warehouse, SECOND.date(), THIRD.date(), FIRST.date()
    )
    row_counts = {name: tuple(counts) for name, *counts, _ in changes_df.collect()}
    assert row_counts["raw_orders"] == row_counts["fact_orders"] == (3, 2, 1, 0)
    assert row_counts["fact_order_items"] == (1, 1, 1, 1)
    plan = get_physical_plan(changes_df)
    assert "order_approved_at" not in plan and "approved_ts" not in plan
