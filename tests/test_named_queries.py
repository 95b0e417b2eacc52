"""Test that every named query runs and matches its reference SQL, if it has any."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from ordertrail.plans.expected import expected_sql, list_sql_queries
from ordertrail.plans.registry import named_queries
from tests.support import assert_matches_sql

QUERIES = named_queries()
QUERIES_WITH_REFERENCE_SQL = set(list_sql_queries())


@pytest.fixture(scope="module", params=["sample_dir", "awkward_dir", "empty_dir"])
def comparisons(request, spark):
    """Yield a future per selected query, running the checks concurrently to keep all cores busy."""
    data_dir = request.getfixturevalue(request.param)

    def check_query(name: str) -> None:
        result_df = QUERIES[name](spark, data_dir)
        if name in QUERIES_WITH_REFERENCE_SQL:
            assert_matches_sql(result_df, expected_sql(name), data_dir)
        else:
            result_df.collect()

    tests = [test for test in request.session.items if test.module is request.module]
    selected_queries = dict.fromkeys(test.callspec.params["name"] for test in tests)
    with ThreadPoolExecutor(4) as pool:
        yield {name: pool.submit(check_query, name) for name in selected_queries}
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES)
def test_query_runs_and_matches_reference_sql(comparisons, name):
    comparisons[name].result()
