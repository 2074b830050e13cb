"""Tests that stored tables compress to near the entropy of their IDs."""

import pytest
from pyspark.sql.functions import col, md5

from tallyhouse.sources import bronze
from tallyhouse.sources.tables import Table

ROWS = 20_000


@pytest.fixture
def ids(spark):
    return spark.range(ROWS).select(md5(col("id").cast("string")).alias("order_id"))


def test_hex_ids_compress_to_well_under_one_byte_per_digit(spark, ids, tmp_path):
    Table(spark, str(tmp_path / "silver")).append(ids)
    (tmp_path / "bronze" / "raw_orders.parquet").mkdir(parents=True)
    bronze.append_load(
        str(tmp_path / "bronze"), "raw_orders", ids, bronze.path_table(spark, [])
    )
    for layer in ("bronze", "silver"):
        size_bytes = sum(
            path.stat().st_size for path in (tmp_path / layer).rglob("part-*.parquet")
        )
        assert 16 * ROWS < size_bytes < 20 * ROWS


def test_respects_session_compression_codec(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.parquet.compression.codec", "gzip")
    Table(session, str(tmp_path)).append(session.range(3, numPartitions=1))
    assert len(list(tmp_path.rglob("part-*.gz.parquet"))) == 1
