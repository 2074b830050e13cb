"""Reference SQL definitions of the tables and reports, in the DuckDB dialect.

Each definition is in the ``sql`` folder next to its Spark implementation. They are written for
clarity rather than optimized for scale, and the tests validate the Spark jobs against them.
"""

import re
from collections.abc import Collection
from functools import cache
from pathlib import Path

# SQL macros shared across definitions; {0} is the column or table argument.
_SQL_MACROS = {
    "read_time": (
        r"CASE WHEN regexp_full_match({0}, '\d\d\d\d-\d\d-\d\d \d\d:\d\d:\d\d') AND {0} >= '0001' "
        r"THEN try_strptime({0}, '%Y-%m-%d %H:%M:%S') END"
    ),
    "read_whole": (
        r"CASE WHEN regexp_full_match({0}, ' *[+-]?\d+ *') THEN try_cast({0} AS BIGINT) END"
    ),
    "read_number": (
        r"CASE WHEN regexp_full_match({0}, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *') "
        r"AND isfinite(try_cast({0} AS DOUBLE)) THEN try_cast({0} AS DOUBLE) END"
    ),
    "exact_sum": "sum({0}::DECIMAL(28, 6))",
    "exact_mean": "(sum({0}::DECIMAL(28, 6)) / count({0}))::DECIMAL(38, 9)",
    "segment_of": (
        "CASE WHEN {0}.recency_days <= 90 AND {0}.monetary >= 500 THEN 'Champions' "
        "WHEN {0}.recency_days <= 180 AND {0}.frequency >= 2 THEN 'Loyal' "
        "WHEN {0}.recency_days <= 90 THEN 'Recent' "
        "WHEN {0}.recency_days > 365 THEN 'Churned' ELSE 'At Risk' END"
    ),
}


@cache
def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def list_definition_names() -> list[str]:
    """Return the names of the tables and reports that have a SQL definition."""
    return sorted(_find_sql_files())


def definition(name: str) -> str:
    """One self-contained statement over the bronze tables that gives the rows of ``name``."""
    return inline_dependencies(f"SELECT * FROM {_find_sql_files()[name].stem}")


def inline_dependencies(sql: str, existing_tables: Collection[str] = ()) -> str:
    """Inline the dependencies of ``sql`` as CTEs, except ``existing_tables``, and expand macros."""
    ctes: dict[str, str] = {}

    def collect_dependencies(query: str) -> None:
        for name in re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", query):
            if (
                name in _find_sql_files()
                and name not in ctes
                and name not in existing_tables
            ):
                body = _find_sql_files()[name].read_text(encoding="utf-8")
                collect_dependencies(body)
                ctes[name] = body

    collect_dependencies(sql)
    cte_sql = ",\n".join(f"{name} AS (\n{body})" for name, body in ctes.items())
    statement = f"WITH {cte_sql}\nSELECT * FROM ({sql}\n)" if ctes else sql
    macro_pattern = rf"\b({'|'.join(_SQL_MACROS)})\(([\w.]+)\)"
    return re.sub(
        macro_pattern, lambda match: _SQL_MACROS[match[1]].format(match[2]), statement
    )
