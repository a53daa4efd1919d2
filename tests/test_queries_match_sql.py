"""Check every query that has a SQL equivalent against DuckDB on typical, edge-case and empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.comparing import QUERIES, SQL_STATEMENTS, assert_same_rows, run_sql

_UNWANTED_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "EvalPython",
    "InPandas",
)


@pytest.fixture(scope="module")
def results(request, spark, spread_spark, data_dir, awkward_dir, empty_dir):
    """Submit the selected queries to a thread pool up front, since a single query leaves most cores idle."""
    scenarios = {
        "ordinary": (spark, data_dir),
        "awkward": (spread_spark, awkward_dir),
        "empty": (spark, empty_dir),
    }

    def run_query(tables: str, name: str):
        session, input_dir = scenarios[tables]
        result_df = QUERIES[name](session, input_dir)
        plan = result_df._jdf.queryExecution().executedPlan().toString()
        return result_df.toArrow(), run_sql(SQL_STATEMENTS[name], input_dir), plan

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(5)
    yield {
        (case["tables"], case["name"]): pool.submit(run_query, **case) for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", SQL_STATEMENTS)
@pytest.mark.parametrize("tables", ["ordinary", "awkward", "empty"])
def test_query_matches_reference_sql(results, tables, name):
    actual, expected, plan = results[tables, name].result()
    assert_same_rows(actual, expected)
    assert not [operator for operator in _UNWANTED_OPERATORS if operator in plan]
    assert actual.num_rows or tables == "empty"
