"""Tests for versioned tables and materialized intermediate results."""

from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit, raise_error, when

from tallyhouse.operators.rows import literal_table
from tallyhouse.schemas import STRING, LONG, table_schema
from tallyhouse.sources import scratch
from tallyhouse.sources.tables import KeyedTable, Table
from tests.compare import in_order, collect_rows

SCHEMA = table_schema(key=STRING, value=LONG)


@pytest.fixture
def rows(spark):
    return lambda *values: literal_table(spark, values, SCHEMA)


def test_append_is_idempotent_per_version(spark, tmp_path, rows):
    table = Table(spark, str(tmp_path), SCHEMA)
    assert collect_rows(table.read()) == []
    table.append(rows(("a", 1)), version=0)
    table.append(rows(("a", 1)), version=0)
    table.append(rows(("b", 2)))
    assert collect_rows(table.read()) == [("a", 1), ("b", 2)]
    assert collect_rows(table.read(before=1)) == [("a", 1)]
    assert collect_rows(table.read_added([1])) == [("b", 2)]


def test_holds_batch_raises_when_table_is_ahead_of_checkpoint(spark, tmp_path, rows):
    table = Table(spark, str(tmp_path), SCHEMA)
    table.append(rows(("a", 1)), version=4)
    assert (table.holds_batch(4), table.holds_batch(5)) == (True, False)
    with pytest.raises(RuntimeError, match="ahead of its checkpoint"):
        table.holds_batch(0)


def test_replace_preserves_snapshot_for_existing_readers(spark, tmp_path, rows):
    table = Table(spark, str(tmp_path), SCHEMA)
    table.append(rows(("a", 1)))
    snapshot_df = table.read()
    table.replace(rows(("b", 2)), label="second")
    assert collect_rows(snapshot_df) == [("a", 1)]
    assert collect_rows(Table(spark, str(tmp_path)).read()) == [("b", 2)]
    assert table.label() == "second"
    assert table.superseded() == [table.versions()[0].path]


def test_partial_write_failure_leaves_table_unchanged(spark, tmp_path, rows):
    table = Table(spark, str(tmp_path), SCHEMA)
    table.append(rows(("a", 1)))
    value = (
        when(col("id") == 99, raise_error("lost")).otherwise(col("id")).alias("value")
    )
    with pytest.raises(PySparkException, match="lost"):
        table.replace(
            spark.range(100, numPartitions=20).select(lit("b").alias("key"), value)
        )
    assert collect_rows(table.read()) == [("a", 1)]
    table.replace(rows(("c", 3)))
    assert collect_rows(table.read()) == [("c", 3)]


def test_appends_beyond_max_parts_trigger_compaction(spark, tmp_path, rows):
    table = Table(spark, str(tmp_path), SCHEMA, max_parts=2)
    for value in range(3):
        table.append(rows(("a", value)))
    assert (
        len(table.live_versions()),
        len(table.superseded()),
        table.next_version(),
    ) == (1, 3, 3)
    assert collect_rows(table.read()) == [("a", 0), ("a", 1), ("a", 2)]
    assert collect_rows(table.read_added([2])) == [("a", 2)]


def test_upserts_replace_rows_by_key_before_and_after_compaction(spark, tmp_path, rows):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, key=["key"], max_parts=2)
    expected = {}
    for batch in [
        {"a": 1, "b": 1, None: 1},
        {"a": 2},
        {None: 3, "c": 3},
        {},
        {"a": 5},
        {"b": 6},
    ]:
        table.upsert(rows(*batch.items()))
        expected |= batch
        assert collect_rows(table.read()) == in_order(expected.items())
        assert len(table.live_versions()) <= 2
    assert collect_rows(table.read(before=2)) == [("a", 2), ("b", 1), (None, 1)]
    lookup_df = rows(("b", 0), (None, 0), ("z", 0))
    assert collect_rows(table.read_matching(lookup_df, ["key"])) == [
        ("b", 6),
        (None, 3),
    ]


def test_materialized_writes_to_checkpoint_dir_and_cleans_up_on_exit(spark):
    with scratch.materialized(spark.range(3)) as materialized_df:
        path = Path(urlparse(materialized_df.inputFiles()[0]).path)
        assert path.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
        assert materialized_df.count() == 3
    assert not path.parent.exists()


def test_iterate_raises_if_not_converged_within_max_steps(spark):
    with pytest.raises(RuntimeError, match="not settled"):
        scratch.iterate(
            spark.range(1), lambda state: state, lambda state: False, max_steps=2
        )
