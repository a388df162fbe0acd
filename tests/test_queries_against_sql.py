"""Tests that each named query with reference SQL exactly matches the DuckDB result."""

from collections import Counter

import pytest

from shelfwatch.plans.catalog import named_queries
from tests.support import collect_multiset, run_sql

QUERIES = {name: query for name, query in named_queries().items() if query.sql}


@pytest.mark.parametrize("tables", ["small_dir", "odd_dir"])
@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_reference_sql(spark, request, name, tables):
    data_dir = request.getfixturevalue(tables)
    columns, expected = run_sql(QUERIES[name].sql, data_dir)
    result_df = QUERIES[name].run(spark, data_dir)
    assert result_df.columns == columns
    assert collect_multiset(result_df) == Counter(expected)
    assert (
        expected or tables != "odd_dir"
    ), "the odd tables must give every query something to do"
