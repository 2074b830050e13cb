"""Shared fixtures for the Spark session and test data directories."""

import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tallyhouse.session import STARTUP_SETTINGS
from tallyhouse.sources.warehouse import Warehouse
from tests.shops import generate_edge_case_shop, write_bronze

pytest.register_assert_rewrite("tests.compare")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a Spark session in a time zone with DST, which must not affect any result."""
    base_dir = tmp_path_factory.mktemp("spark")
    settings = {
        **STARTUP_SETTINGS,
        "spark.checkpoint.dir": str(base_dir / "checkpoints"),
        "spark.sql.warehouse.dir": str(base_dir / "catalog"),
        "spark.sql.session.timeZone": "America/New_York",
        "spark.sql.shuffle.partitions": 3,
        "spark.driver.memory": "4g",
        # Disabling the optimizing JIT compiler speeds up the suite's thousands of tiny jobs.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.ui.showConsoleProgress": False,
    }
    session = SparkSession.builder.master("local[3]").config(map=settings).getOrCreate()
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def configure(spark):
    """Override Spark session settings for one test and restore them afterwards."""
    original_settings = {}

    def override_settings(settings):
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name))
            spark.conf.set(name, value)

    yield override_settings
    for name, value in original_settings.items():
        spark.conf.set(name, value)


@pytest.fixture(scope="session")
def samples():
    """Return paths to the generated marketplace dataset at three scale factors."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            False,
        )
    root = Path(os.environ["TEST_DATA_DIR"])
    sizes = {"small": "sf0.001", "medium": "sf0.01", "large": "sf0.1"}
    return {size: str(root / folder) for size, folder in sizes.items()}


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_bronze(tmp_path_factory.mktemp("awkward"), **generate_edge_case_shop())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_bronze(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def warehouse(spark, tmp_path):
    """Create an empty warehouse. Tests append to its bronze directory with ``write_bronze``."""
    bronze_dir = write_bronze(tmp_path / "bronze tables")
    return Warehouse.open(spark, str(tmp_path / "warehouse"), bronze_dir=bronze_dir)
