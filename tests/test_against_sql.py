"""Test that each query with a reference SQL statement returns the same rows as that statement."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from heatledger.plans.catalog import named_queries
from heatledger.plans.statements import has_statement, statement
from tests.support.awkward import NO_COALESCE_SETTINGS
from tests.support.tables import assert_same_rows, collect_rows, run_sql

QUERIES_WITH_SQL = [name for name in named_queries() if has_statement(name)]


@pytest.fixture(scope="module")
def results(request, spark, sample_dir, awkward_dir):
    """Yield a future per selected case. Cases run concurrently, as tiny jobs leave most cores idle."""
    data_dirs = {"sample": sample_dir, "awkward": awkward_dir}
    sessions = {"sample": spark, "awkward": spark.newSession()}
    for key, value in NO_COALESCE_SETTINGS.items():
        sessions["awkward"].conf.set(key, value)

    def run_query(dataset, query_name):
        return collect_rows(
            named_queries()[query_name](sessions[dataset], data_dirs[dataset])
        )

    selected = (item for item in request.session.items if item.module is request.module)
    cases = [
        (item.callspec.params["tables"], item.callspec.params["name"])
        for item in selected
    ]
    pool = ThreadPoolExecutor(4)
    yield {case: pool.submit(run_query, *case) for case in cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
@pytest.mark.parametrize("tables", ["sample", "awkward"])
def test_query_matches_reference_sql(request, results, tables, name):
    expected = run_sql(request.getfixturevalue(f"{tables}_dir"), statement(name))
    assert expected, "the data should exercise this query"
    assert_same_rows(results[tables, name].result(), expected, tolerance=1e-9)
