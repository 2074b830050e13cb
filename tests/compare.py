"""Compare Spark results with SQL run by DuckDB over the same Parquet files."""

import math
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame


def run_sql(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    """Query the tables in ``data_dir`` with DuckDB and return the column names and rows."""
    with duckdb.connect() as conn:
        for path in Path(data_dir).glob("*.parquet"):
            source = path / "*.parquet" if path.is_dir() else path
            conn.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{source}'")
        result = conn.sql(sql)
        return list(result.columns), result.fetchall()


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, optionally selecting only ``columns``."""
    return in_order((df.select(*columns) if columns else df).collect())


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan, which is the final executed plan once ``df`` has been collected."""
    return df._jdf.queryExecution().executedPlan().toString()


def in_order(rows) -> list[tuple]:
    """Sort rows with nulls last, ignoring small floating-point differences."""

    def sort_key(value):
        return (
            value is None,
            float(f"{value:.9g}") if isinstance(value, float) else value,
        )

    return sorted(map(tuple, rows), key=lambda row: [sort_key(value) for value in row])


def assert_same_rows(actual, expected) -> None:
    """Assert that both inputs contain the same rows, ignoring order."""
    actual = in_order(actual)
    expected = in_order(expected)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(
            map(_values_match, got, wanted)
        ), f"{got} != {wanted}"


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that the DataFrame has the same columns and rows as the SQL query result."""
    columns, expected = run_sql(sql, data_dir)
    assert df.columns == columns
    assert_same_rows(df.collect(), expected)


def _values_match(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-11, abs_tol=1e-11)
    return got == wanted
