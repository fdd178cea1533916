"""Tests that every deterministic query returns the same rows as its DuckDB reference SQL."""

import importlib

import pytest

from streetgauge.queries import list_queries
from tests.support import assert_same_rows


def get_reference_sql(query) -> str | None:
    return getattr(
        importlib.import_module(f"{query.__module__}_sql"), query.__name__.upper(), None
    )


@pytest.mark.parametrize(
    "query",
    [q for q in list_queries() if get_reference_sql(q)],
    ids=lambda q: q.__name__,
)
def test_query_matches_reference_sql(spark, tables, sql, query):
    expected = sql(get_reference_sql(query))
    assert expected
    assert_same_rows(query(spark, tables), expected)
