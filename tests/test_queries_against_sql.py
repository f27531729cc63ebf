"""Tests that every query with an exact result matches its DuckDB reference SQL."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.support import assert_matches_sql, sorted_rows
from tillwise.queries import discover_queries, layers
from tillwise.queries.sql import load_expected_sql, list_sql_queries

# These queries return one row per column or check even on empty input; their reference SQL does not.
FIXED_ROW_COUNTS = {"bronze_load": 25, "quality_report": 9}

# These queries overwrite tables and views in the session's shared lakehouse, so they must run serially.
PUBLISHERS = {
    *vars(layers),
    "addon_recommendations",
    "quarantine_receipt_lines",
    "stream_addon_offers",
}

CASES = [
    (name, dir_fixture)
    for name in list_sql_queries()
    for dir_fixture in ("small_dir", "odd_dir", "empty_dir")
    if dir_fixture != "empty_dir" or name not in FIXED_ROW_COUNTS
]


@pytest.fixture(scope="module")
def comparisons(spark, request):
    """Submit all selected cases to thread pools, since one small query leaves most cores idle."""

    def assert_query_matches_sql(name, data_dir):
        assert_matches_sql(
            discover_queries()[name](spark, data_dir), data_dir, load_expected_sql(name)
        )

    reader_pool = ThreadPoolExecutor(5)
    publisher_pool = ThreadPoolExecutor(1)
    futures = {}
    for item in request.session.items:
        if "comparisons" in item.fixturenames:
            name, folder = item.callspec.params["name"], item.callspec.params["folder"]
            pool = publisher_pool if name in PUBLISHERS else reader_pool
            futures[name, folder] = pool.submit(
                assert_query_matches_sql, name, request.getfixturevalue(folder)
            )
    yield futures
    for pool in (reader_pool, publisher_pool):
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name, folder", CASES)
def test_query_matches_reference_sql(comparisons, name, folder):
    comparisons[name, folder].result()


@pytest.mark.parametrize("name", FIXED_ROW_COUNTS)
def test_reports_return_zero_counts_for_empty_tables(spark, empty_dir, name):
    report_df = discover_queries()[name](spark, empty_dir)
    counts = sorted_rows(
        report_df.select(
            [column for column, dtype in report_df.dtypes if dtype == "bigint"]
        )
    )
    assert len(counts) == FIXED_ROW_COUNTS[name]
    assert not any(map(any, counts))
