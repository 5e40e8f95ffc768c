"""Test that every query with a SQL definition matches that definition on edge-case data."""

from __future__ import annotations

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from loanlake.cli import find_queries
from loanlake.sql_definitions import has_sql, load_sql
from tests.compare import assert_tables_equal, connect_duckdb

QUERIES = {name: query for name, query in find_queries().items() if has_sql(name)}


@pytest.fixture(scope="module")
def results(request, spark, odd_dir) -> Iterator[dict[str, Future]]:
    """Run the selected queries concurrently, since Spark query planning dominates runtime on small tables."""
    selected_names = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
    ]
    with ThreadPoolExecutor(6) as pool:
        yield {
            name: pool.submit(
                lambda query: query(spark, odd_dir).toArrow(), QUERIES[name]
            )
            for name in selected_names
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_sql_definition(name, results, odd_dir):
    expected = connect_duckdb(odd_dir).sql(load_sql(name)).to_arrow_table()
    assert expected.num_rows > 0
    assert_tables_equal(results[name].result(), expected)
