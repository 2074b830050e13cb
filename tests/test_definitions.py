"""Tests that every query with a SQL definition returns exactly the same rows as that SQL."""

import pytest

from tallyhouse.catalog import discover_queries, parameters
from tallyhouse.definitions import list_definition_names, definition
from tallyhouse.session import run_concurrently
from tests.compare import assert_matches_sql, get_physical_plan
from tests.shops import CURRENT_TIME_ARGS

QUERIES = discover_queries()
UNSCALABLE_STEPS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "EvalPython",
    "CollectLimit",
)


@pytest.mark.parametrize("name", sorted(QUERIES.keys() & list_definition_names()))
def test_query_matches_sql_definition(spark, samples, awkward_dir, empty_dir, name):
    time_args = {
        key: value
        for key, value in CURRENT_TIME_ARGS.items()
        if key in parameters(QUERIES[name])
    }

    def check_query(bronze_dir):
        result_df = QUERIES[name](spark, bronze_dir, **time_args)
        assert [
            step for step in UNSCALABLE_STEPS if step in get_physical_plan(result_df)
        ] == []
        assert_matches_sql(result_df, definition(name), bronze_dir)

    run_concurrently(spark, check_query, [samples["small"], awkward_dir, empty_dir])
