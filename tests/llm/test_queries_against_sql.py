"""Check that each corpus query with a fixed expected result returns the same columns and rows as its DuckDB SQL."""

import pytest

from streetgauge.llm import queries, queries_sql
from tests.support import assert_same_rows, connect_duckdb

SQL_BY_QUERY = {
    queries.repeated_passages: queries_sql.REPEATED_PASSAGES,
    queries.similar_documents: queries_sql.SIMILAR_DOCUMENTS,
    queries.similar_embeddings: queries_sql.SIMILAR_EMBEDDINGS,
}


@pytest.mark.parametrize("query", SQL_BY_QUERY, ids=lambda query: query.__name__)
def test_query_matches_duckdb_sql(spark, tables, query):
    expected = connect_duckdb(tables, ("documents", "embeddings")).execute(
        SQL_BY_QUERY[query]
    )
    result = query(spark, tables)
    assert result.columns == [column[0] for column in expected.description]
    assert_same_rows(result, expected.fetchall())
