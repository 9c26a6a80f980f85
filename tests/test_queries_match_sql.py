"""Tests that each query with a reference SQL statement returns the same result as that statement."""

import importlib

import pytest

from barloom.plans.catalog import available_queries
from tests.compare import assert_results_equal, run_sql


def get_reference_sql(query) -> str | None:
    return getattr(
        importlib.import_module(f"{query.__module__}_sql"), query.__name__.upper(), None
    )


QUERIES_WITH_SQL = {
    name: query
    for name, query in available_queries().items()
    if get_reference_sql(query)
}


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(spark, market, name):
    expected = run_sql(get_reference_sql(QUERIES_WITH_SQL[name]), market)
    assert expected.num_rows > 0
    assert_results_equal(QUERIES_WITH_SQL[name](spark, market), expected)
