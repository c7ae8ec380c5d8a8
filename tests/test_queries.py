"""Test the built-in queries against their reference SQL and on empty tables."""

import re
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import pytest

from tests.support import assert_matches_sql, assert_same_rows, run_sql
from tillhouse.queries import all_queries, get_reference_sql
from tillhouse.queries.shared_sql import BUYER_TOTALS_SQL, LOADED_ITEMS_SQL

QUERIES = all_queries()
WITH_SQL = [name for name, query in QUERIES.items() if get_reference_sql(query)]
# These queries choose between a broadcast join and a shuffle join based on input size.
SIZE_DEPENDENT_QUERIES = [
    "brand_monthly_sales",
    "build_warehouse",
    "duplicate_bursts",
    "link_users_by_session",
    "merge_delivery_into_warehouse",
    "products_bought_together",
    "reenrich_with_updates",
    "refresh_user_summary",
    "stream_cart_to_purchase",
    "stream_enrich_events",
    "stream_user_visits",
    "top_products_per_category",
]
EMPTY_INPUT_ROW_COUNTS = {
    "box_stats": 1,
    "describe_prices": 1,
    "files_to_reports": 12,
    "price_distribution_report": 2,
    "recommendation_hits": 2,
    "resume_warehouse_build": 3,
    "user_price_box": 1,
}


def checked_rows(spark, name: str, data_dir: str) -> int:
    """Run a query, assert that it matches its reference SQL (if any), and return the row count."""
    result_df = QUERIES[name](spark, data_dir)
    reference_sql = get_reference_sql(QUERIES[name])
    return (
        assert_matches_sql(result_df, data_dir, reference_sql)
        if reference_sql
        else len(result_df.collect())
    )


def run_selected_cases(request, test_func, spark, data_dir: str) -> dict[str, Future]:
    """Run the selected cases of `test_func` concurrently; run serially, these small jobs leave most cores idle."""
    query_names = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.function is test_func
    ]
    with ThreadPoolExecutor(4) as pool:
        return {
            name: pool.submit(checked_rows, spark, name, data_dir)
            for name in query_names
        }


@pytest.fixture(scope="module")
def on_awkward_rows(request, spark, awkward_shop):
    return run_selected_cases(
        request, test_matches_sql_on_awkward_rows, spark, awkward_shop
    )


@pytest.fixture(scope="module")
def on_empty_tables(request, spark, empty_shop):
    return run_selected_cases(request, test_copes_with_empty_tables, spark, empty_shop)


@pytest.mark.parametrize("name", WITH_SQL)
def test_matches_sql_on_awkward_rows(on_awkward_rows, name):
    assert on_awkward_rows[name].result() > 0


@pytest.mark.parametrize("name", SIZE_DEPENDENT_QUERIES)
def test_matches_sql_with_broadcast_disabled(spark, small_shop, no_broadcasts, name):
    assert checked_rows(spark, name, small_shop) > 0


@pytest.mark.parametrize("name", QUERIES)
def test_copes_with_empty_tables(on_empty_tables, name):
    assert on_empty_tables[name].result() == EMPTY_INPUT_ROW_COUNTS.get(name, 0)


def test_purchase_extract_is_sorted_by_event_time(spark, small_shop):
    event_times = [
        row.event_time
        for row in QUERIES["purchase_extract"](spark, small_shop).collect()
    ]
    assert event_times and event_times == sorted(event_times)


def test_stored_analyses_match_warehouse_sql(spark, awkward_shop):
    result_df = QUERIES["analyse_stored_warehouse"](spark, awkward_shop)
    warehouse_sql = get_reference_sql(QUERIES["build_warehouse"])
    warehouse_ctes = f"WITH shop_events AS MATERIALIZED ({warehouse_sql}), product_catalog AS {LOADED_ITEMS_SQL}"
    for name in ("purchase_extract", "price_outliers"):
        expected = run_sql(
            awkward_shop, f"{warehouse_ctes} FROM ({get_reference_sql(QUERIES[name])})"
        )
        assert_same_rows(
            result_df.where(result_df.analysis == name).select(expected.column_names),
            expected,
        )
    expected_buyer_count = run_sql(
        awkward_shop, f"{warehouse_ctes} SELECT count(*) FROM {BUYER_TOTALS_SQL}"
    )
    assert_same_rows(result_df.groupBy().sum("buyers"), expected_buyer_count)


def test_docs_list_all_queries():
    docs_text = (Path(__file__).parents[1] / "docs" / "queries.md").read_text()
    assert set(re.findall(r"^\| `(\w+)`", docs_text, re.MULTILINE)) == set(QUERIES)
