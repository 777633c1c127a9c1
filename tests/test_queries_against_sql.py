"""Check that every query with reference SQL exactly matches the DuckDB result."""

import pytest

from tests.support import assert_results_equal, run_sql
from tidehouse.plans.catalogue import expected_sql, discover_queries

QUERIES_WITH_SQL = {
    name: query for name, query in discover_queries().items() if expected_sql(query)
}


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(spark, archive, name):
    expected = run_sql(expected_sql(QUERIES_WITH_SQL[name]), archive)
    assert expected.num_rows > 0
    assert_results_equal(QUERIES_WITH_SQL[name](spark, archive), expected)
