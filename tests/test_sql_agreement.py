"""Test that each query with a SQL definition matches the result of running that SQL in DuckDB."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from rxtally.catalog import catalog
from rxtally.sql import definitions
from tests.support.tables import Checker, assert_same_rows

QUERIES = catalog()
QUERIES_WITH_SQL = sorted(QUERIES.keys() & definitions().keys())
QUERIES_WITHOUT_SQL = sorted(QUERIES.keys() - definitions().keys())

# Expected row counts for queries that return rows even on empty input.
FIXED_ROW_COUNTS = {
    "daily_reconciliation_run": 2,
    "workbooks_to_reports_run": 2,
    "profile_feed_columns": 15,
}


@pytest.fixture(scope="module")
def results(spark, request) -> Iterator[dict[tuple[str, str], Future]]:
    """Run the selected tests' queries concurrently, since a single query leaves most cores idle."""
    items = request.session.items
    selected_params = [
        item.callspec.params for item in items if item.parent is request.node
    ]
    with ThreadPoolExecutor(max_workers=4) as pool:
        yield {
            (params["name"], params["tables"]): pool.submit(
                lambda query, data_dir: query(spark, data_dir).toArrow(),
                QUERIES[params["name"]],
                request.getfixturevalue(params["tables"]),
            )
            for params in selected_params
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
@pytest.mark.parametrize("tables", ["hospital", "messy", "empty"])
def test_query_matches_reference_sql(results, request, name, tables):
    expected = Checker(request.getfixturevalue(tables)).result(name)
    assert tables == "empty" or expected.num_rows > 0
    assert_same_rows(results[name, tables].result(), expected)


@pytest.mark.parametrize("name", QUERIES_WITHOUT_SQL)
@pytest.mark.parametrize("tables", ["empty"])
def test_query_without_sql_handles_empty_input(results, name, tables):
    assert results[name, tables].result().num_rows == FIXED_ROW_COUNTS.get(name, 0)
