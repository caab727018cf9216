"""Check that every query with an exact result matches its SQL specification."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from blocktally.catalogue import discover_queries
from blocktally.specs import get_specification
from tests.comparison import assert_same_table, run_sql

QUERIES = {
    name: query
    for name, query in discover_queries().items()
    if get_specification(query)
}

# Maps each data directory fixture to the Spark session fixture that reads it.
SESSIONS = {"sample_dir": "spark", "awkward_dir": "large_spark", "empty_dir": "spark"}

EXPENSIVE_OPERATORS = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython")


def run(query, spark, data_dir):
    result_df = query(spark, data_dir)
    plan = result_df._jdf.queryExecution().sparkPlan().toString()
    return result_df.toArrow(), run_sql(get_specification(query), data_dir), plan


@pytest.fixture(scope="module")
def outcomes(request):
    """Yield a future per selected case, run concurrently as queries on tiny tables mostly wait."""
    cases = [
        item.callspec.params
        for item in request.session.items
        if "outcomes" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(max_workers=6)
    yield {
        (case["name"], case["tables"]): pool.submit(
            run,
            QUERIES[case["name"]],
            request.getfixturevalue(SESSIONS[case["tables"]]),
            request.getfixturevalue(case["tables"]),
        )
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", SESSIONS)
@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_sql_specification(outcomes, name, tables):
    result, expected, plan = outcomes[name, tables].result()
    assert_same_table(result, expected)
    assert not [operator for operator in EXPENSIVE_OPERATORS if operator in plan]
