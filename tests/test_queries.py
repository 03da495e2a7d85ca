"""Test each query against its SQL equivalent on the sample, messy and empty catalogues."""

import pytest

from linkloom.queries.equivalents import load_equivalent_sql
from linkloom.queries.listing import discover_queries
from tests.support.compare import assert_same_rows, run_sql

QUERIES = discover_queries()
STATEMENTS = load_equivalent_sql(QUERIES)


@pytest.mark.parametrize("name", STATEMENTS)
def test_query_matches_equivalent_sql(spark, data_dir, name):
    expected = run_sql(data_dir, STATEMENTS[name])
    assert expected, "the catalogue gives this query nothing to show"
    assert_same_rows(QUERIES[name](spark, data_dir), expected)
