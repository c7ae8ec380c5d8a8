"""Tests for physical plan properties whose impact is only visible at scale."""

import re

import pytest

from tests.support import get_executed_plan
from tillhouse.queries import all_queries

QUERIES = all_queries()


def get_query_plan(spark, data_dir: str, name: str) -> str:
    return get_executed_plan(QUERIES[name](spark, data_dir))


@pytest.mark.parametrize(
    ("name", "columns"),
    [
        ("sales_trend_report", {"event_time", "event_type", "price", "user_id"}),
        ("frequency_spend_report", {"event_type", "price", "user_id"}),
        ("spend_deciles", {"event_type", "price", "user_id"}),
    ],
)
def test_purchase_reports_scan_once_with_predicate_pushdown(
    spark, small_shop, settings, name, columns
):
    settings({"spark.sql.maxMetadataStringLength": 1000})
    [scan] = re.findall(r"FileScan.*", get_query_plan(spark, small_shop, name))
    assert "EqualTo(event_type,purchase)" in scan
    assert set(re.findall(r"(\w+):", scan.partition("ReadSchema: ")[2])) == columns


@pytest.mark.parametrize(
    "name",
    [
        "classify_customers",
        "price_outliers",
        "rfm_scores",
        "products_bought_together",
        "validate_csv_files",
    ],
)
def test_plans_avoid_nested_loop_joins_and_python_udfs(
    spark, small_shop, no_broadcasts, name
):
    assert not re.search(
        "Cartesian|NestedLoop|Python|InArrow|InPandas",
        get_query_plan(spark, small_shop, name),
    )
