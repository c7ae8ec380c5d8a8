"""Test approximate aggregations against exact results."""

from bisect import bisect_left, bisect_right
from decimal import Decimal

import pytest

from tests.support import event, make_events_df, collect_sorted_rows, run_sql
from tillhouse.operators.sketches import approx_price_quartiles
from tillhouse.queries import estimates
from tillhouse.queries import shared_sql as sql
from tillhouse.queries.prices import USER_MEAN_PRICE_SQL


@pytest.fixture(params=["awkward_shop", "medium_shop"])
def shop(request) -> str:
    return request.getfixturevalue(request.param)


def is_within_rank_error(
    value, sorted_values: list, quantile: float, relative_error: float
) -> bool:
    """Return whether `value` occurs in `sorted_values` at a relative rank within `relative_error` of `quantile`."""
    min_rank = bisect_left(sorted_values, value) + 1
    max_rank = bisect_right(sorted_values, value)
    tolerance = relative_error * len(sorted_values) + 1
    return (
        min_rank <= max_rank
        and min_rank - tolerance
        <= quantile * len(sorted_values)
        <= max_rank + tolerance
    )


def test_distinct_buyers(spark, shop):
    statement = f"""
        SELECT grain, period, count(*), count(DISTINCT user_id)
        FROM (SELECT *, unnest(['day', 'month', 'all']) AS grain, unnest([{sql.DAY}, {sql.MONTH}, NULL]) AS period
            FROM {sql.PURCHASE_EVENTS_SQL})
        GROUP BY ALL"""
    exact = {row[:3]: row[3] for row in collect_sorted_rows(run_sql(shop, statement))}
    estimated = {
        row[:3]: row[3]
        for row in collect_sorted_rows(estimates.approx_distinct_buyers(spark, shop))
    }
    assert estimated == pytest.approx(exact, rel=0.03, abs=1)


def test_price_quartiles(spark, shop):
    statement = f"SELECT {sql.MONTH}, event_type, list(price) FROM shop_events WHERE price IS NOT NULL GROUP BY ALL"
    groups = {
        (month, event_type): sorted(prices)
        for month, event_type, prices in collect_sorted_rows(run_sql(shop, statement))
    }
    for month, event_type, n, min_price, *quartiles, max_price in collect_sorted_rows(
        estimates.approx_price_quartiles(spark, shop)
    ):
        prices = groups.pop((month, event_type))
        assert (n, min_price, max_price) == (len(prices), prices[0], prices[-1])
        assert all(
            is_within_rank_error(value, prices, p, 0.002)
            for value, p in zip(quartiles, (0.25, 0.5, 0.75))
        )
    assert not groups


def test_quartiles_are_observed_prices_beyond_double_precision(spark):
    large_prices = [
        Decimal("9999999999999999.99") - Decimal(cents) / 100 for cents in range(40)
    ]
    groups = {
        "few": [Decimal("1.00"), Decimal("1234567890123456.78"), large_prices[0]],
        "alike": large_prices,
        "both signs": [
            *large_prices,
            *(-price for price in large_prices),
            *map(Decimal, range(20)),
        ],
    }
    events_df = make_events_df(
        spark,
        [
            event(kind=event_type, price=price)
            for event_type, prices in groups.items()
            for price in prices
        ],
    )
    estimated = {
        row.event_type: (row.q1, row.median, row.q3)
        for row in approx_price_quartiles(events_df).collect()
    }
    assert estimated["few"] == tuple(groups["few"])
    for event_type, prices in groups.items():
        assert all(
            is_within_rank_error(value, sorted(prices), p, 0)
            for value, p in zip(estimated[event_type], (0.25, 0.5, 0.75))
        )


def test_buyer_percentiles(spark, shop):
    users = [
        (purchases, float(spend))
        for _, purchases, spend, _ in collect_sorted_rows(
            run_sql(shop, USER_MEAN_PRICE_SQL)
        )
    ]
    exact = {
        "purchases": sorted(purchases for purchases, _ in users),
        "spend": sorted(spend for _, spend in users),
        "mean_price": sorted(spend / purchases for purchases, spend in users),
    }
    estimated = collect_sorted_rows(estimates.approx_buyer_percentiles(spark, shop))
    assert sorted(row[:3] for row in estimated) == [
        (m, p, len(users)) for m in sorted(exact) for p in range(1, 100)
    ]
    assert all(
        is_within_rank_error(value, exact[measure], percentile / 100, 0.001)
        for measure, percentile, _, value in estimated
    )


def test_hot_products(spark, shop):
    statement = f"""
        SELECT {sql.MONTH} AS month, product_id, sum(count(*)) OVER (PARTITION BY month)::bigint, count(*)
        FROM shop_events WHERE product_id IS NOT NULL GROUP BY 1, 2"""
    exact = {row[:3]: row[3] for row in collect_sorted_rows(run_sql(shop, statement))}
    estimated = {
        row[:3]: row[3]
        for row in collect_sorted_rows(estimates.approx_hot_products(spark, shop))
    }
    assert {
        key for key, row_count in exact.items() if row_count >= 0.01 * key[2]
    } <= estimated.keys()
    for key, row_count in estimated.items():
        assert (
            exact[key] >= 0.005 * key[2]
            and abs(row_count - exact[key]) <= 0.001 * key[2]
        )
