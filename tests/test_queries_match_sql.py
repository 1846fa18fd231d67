"""Compare each deterministic query with its reference SQL on typical, edge-case and empty tables."""

import pytest

from routetally.plans import (
    file_jobs_sql,
    named_queries,
    network_sql,
    routes_sql,
    streams_sql,
    traffic_sql,
)
from tests.support import assert_matches_sql

QUERIES = named_queries()

SQL = {
    name: getattr(module, name.upper())
    for module in (file_jobs_sql, streams_sql, routes_sql, traffic_sql, network_sql)
    for name in QUERIES
    if hasattr(module, name.upper())
}


@pytest.mark.parametrize("tables", ["small_tables", "odd_tables", "empty_tables"])
@pytest.mark.parametrize("name", SQL)
def test_query_matches_reference_sql(spark, request, name, tables):
    data_dir = request.getfixturevalue(tables)
    assert_matches_sql(QUERIES[name](spark, data_dir), data_dir, SQL[name])


@pytest.mark.parametrize("name", sorted(QUERIES.keys() - SQL.keys()))
def test_query_without_sql_is_empty_on_empty_tables(spark, empty_tables, name):
    assert QUERIES[name](spark, empty_tables).collect() == []
