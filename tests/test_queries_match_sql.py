"""Check each query that has reference SQL against it on sample, edge-case and empty tables."""

from concurrent.futures import ThreadPoolExecutor
from importlib import import_module

import pytest

from assayframe.queries.catalog import discover_queries
from tests.compare import assert_same_table, run_sql

QUERIES = discover_queries()
SQL = {
    name: statement
    for name, query in QUERIES.items()
    if (
        statement := getattr(
            import_module(f"{query.__module__}_sql"), name.upper(), None
        )
    )
}


@pytest.fixture(scope="module")
def results(spark, request):
    """Run the selected cases in a thread pool, since one small query leaves most cores idle."""

    def run_query_and_sql(name, data_dir):
        return QUERIES[name](spark, data_dir).toArrow(), run_sql(data_dir, SQL[name])

    selected_cases = [
        (item.callspec.params["name"], item.callspec.params["folder"])
        for item in request.session.items
        if "results" in item.fixturenames and item.module is request.module
    ]
    pool = ThreadPoolExecutor(5)
    yield {
        (name, folder): pool.submit(
            run_query_and_sql, name, request.getfixturevalue(folder)
        )
        for name, folder in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir", "empty_dir"])
@pytest.mark.parametrize("name", sorted(SQL))
def test_query_matches_reference_sql(results, name, folder):
    assert_same_table(*results[name, folder].result())
