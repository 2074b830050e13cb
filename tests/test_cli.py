"""Tests for the CLI, covering scheduler and analyst workflows."""

import pytest

from tallyhouse.cli import main
from tests.compare import collect_rows
from tests.shops import write_landing_file, write_sample_shop


@pytest.fixture
def run(spark, capsys):
    """Provide a helper that runs a CLI command, asserts success and returns its stdout."""

    def run_command(*args):
        assert main([str(arg) for arg in args]) == 0
        return capsys.readouterr().out

    return run_command


def test_layers_can_be_run_and_queried_individually(spark, tmp_path, run):
    landing_dir = write_sample_shop(tmp_path / "landing")
    root = tmp_path / "warehouse"
    assert "o7,c1" in run("check", landing_dir)
    run("ingest", landing_dir, root)
    assert "dim_customers" in run("silver", root)
    assert "1209.0" in run("gold", root)
    assert "t_fact_orders" in run("status", root)
    assert "560.0" in run("live", root, "rpt_payment_analysis", "current_reviews")
    assert "654.0" in run(
        "sql", root, "SELECT sum(gross_revenue) FROM rpt_daily_revenue"
    )

    output_dir = tmp_path / "segments"
    run(
        "query",
        root,
        "person_segments",
        "--set",
        "as_of=2018-07-01",
        "--output",
        output_dir,
    )
    champions_df = spark.read.parquet(str(output_dir)).filter("segment = 'Champions'")
    assert collect_rows(champions_df, "customer_unique_id") == [("u1",)]
    assert "t_fact_orders" in run("query", root, "run_history")
    run("query", root, "silver_cast_rejects")
    assert list(root.glob("*/quarantine/silver_cast_rejects"))


def test_failures_print_error_and_return_nonzero_exit_code(spark, tmp_path, capsys):
    landing_dir = write_landing_file(
        tmp_path / "landing", "payments/a.csv", "o1,1,card,3x,7"
    )
    args_by_error = {
        "payment_installments holds '3x'": [
            "run",
            landing_dir,
            f"{tmp_path}/warehouse",
            "--strict",
        ],
        "no warehouse at": ["gold", f"{tmp_path}/mistyped"],
        "parameters of customer_rfm": [
            "query",
            landing_dir,
            "customer_rfm",
            "--set",
            "day=1",
        ],
    }
    for message, args in args_by_error.items():
        assert main(args) == 1
        assert message in capsys.readouterr().err
