"""Every query with an SQL statement returns the same rows as DuckDB running it."""

import pytest

from clickgraph.plans import graph_queries as gq
from clickgraph.plans import graph_sql, pageview_sql
from clickgraph.plans import pageview_queries as pq

from .compare import assert_same_rows, duckdb_rows

PAGEVIEW_CASES = [
    pytest.param(name, getattr(pq, name), sql, id=name) for name, sql in pageview_sql.SQL_BY_QUERY.items()
]
GRAPH_CASES = [
    pytest.param(name, getattr(gq, name), sql, id=name) for name, sql in graph_sql.SQL_BY_QUERY.items()
]


@pytest.mark.parametrize("folder_key", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,query,sql", PAGEVIEW_CASES + GRAPH_CASES)
def test_matches_sql_statement(spark, tables, folder_key, name, query, sql):
    folder = tables[folder_key]
    actual = query(spark, folder).collect()
    expected = duckdb_rows(folder, sql)
    assert_same_rows(actual, expected, label=f"{name}@{folder_key}")
