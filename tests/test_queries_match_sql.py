"""Check that every query with reference SQL returns the same result as that SQL in DuckDB."""

import pytest

from slatehouse.catalog import discover_queries, get_expected_sql
from tests.support import assert_matches_sql, run_cases_concurrently

QUERIES_WITH_SQL = {
    name: query for name, query in discover_queries().items() if get_expected_sql(query)
}


@pytest.fixture(scope="module")
def comparisons(request, spark, sample_dir, messy_dir, sparse_dir, empty_dir):
    data_dirs = dict(
        sample=sample_dir, messy=messy_dir, sparse=sparse_dir, empty=empty_dir
    )

    def compare(name, tables):
        query = QUERIES_WITH_SQL[name]
        data_dir = data_dirs[tables]
        assert_matches_sql(query(spark, data_dir), get_expected_sql(query), data_dir)

    return run_cases_concurrently(request, compare)


@pytest.mark.parametrize("tables", ["sample", "messy", "sparse", "empty"])
@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_sql(request, comparisons, name, tables):
    comparisons[request.node.nodeid].result()
