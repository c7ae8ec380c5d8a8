"""Test reports on a synthetic nine-event dataset against manually calculated results."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from tests.shops import write_shop_tables
from tests.support import assert_same_rows, event
from tillhouse.queries import all_queries

OCT = date(2022, 10, 1)
NOV = date(2022, 11, 1)
MAR = date(2023, 3, 1)
DAY_1 = date(2022, 10, 3)
DAY_2 = date(2022, 10, 4)
DAY_3 = date(2022, 11, 20)
DAY_4 = date(2023, 3, 2)
TIME_1, TIME_2, TIME_3, TIME_4 = (
    datetime(day.year, day.month, day.day, 12) for day in (DAY_1, DAY_2, DAY_3, DAY_4)
)

EVENTS = [
    (*event(TIME_1, "purchase", product=1, price=10, user=1, session="a"), "oct"),
    (*event(TIME_1, "purchase", product=1, price=10, user=1, session="a"), "oct"),
    (*event(TIME_1, "purchase", product=2, price=30, user=2, session="b"), "oct"),
    (
        *event(TIME_2, "purchase", product=None, price=None, user=None, session=None),
        "nov",
    ),
    (*event(TIME_3, "cart", product=1, price=12, user=1, session="c"), "nov"),
    (*event(TIME_3, "purchase", product=1, price=12, user=1, session="c"), "nov"),
    (*event(TIME_3, "cart", product=3, price=0, user=2, session="c"), "nov"),
    (*event(TIME_4, "view", product=3, price=0, user=2, session="d"), "mar"),
    (*event(TIME_4, "purchase", product=1, price=10, user=3, session="e"), "mar"),
]
ITEMS = [(1, 7, "home.care", "acme"), (1, 7, None, "Acme"), (2, 7, "home", None)]

NEW, GONE = "New customer", "Inactive customer"
ZERO, TEN, TWELVE, TWENTY, THIRTY, FIFTY = map(Decimal, (0, 10, 12, 20, 30, 50))

EXPECTED = {
    "purchases_between": [EVENTS[index][:6] for index in (0, 1, 2, 3, 5)],
    "calendar_columns": [
        (*row[:6], *calendar)
        for row, calendar in zip(
            EVENTS,
            [(DAY_1, OCT, "Oct")] * 3
            + [(DAY_2, OCT, "Oct")]
            + [(DAY_3, NOV, "Nov")] * 3
            + [(DAY_4, MAR, "Mar")] * 2,
        )
    ],
    "daily_purchase_count": [(DAY_1, 3), (DAY_2, 1), (DAY_3, 1)],
    "daily_distinct_customers": [
        (DAY_1, FIFTY, 2),
        (DAY_2, ZERO, 0),
        (DAY_3, TWELVE, 1),
    ],
    "daily_spend_per_customer": [(DAY_1, 25.0), (DAY_2, None), (DAY_3, 12.0)],
    "monthly_sales": [(OCT, "Oct", FIFTY, 50e-6), (NOV, "Nov", TWELVE, 12e-6)],
    "sales_trend_report": [
        ("day", DAY_1, "Oct", 3, FIFTY, 50e-6, 2, 25.0),
        ("day", DAY_2, "Oct", 1, ZERO, 0.0, 0, None),
        ("day", DAY_3, "Nov", 1, TWELVE, 12e-6, 1, 12.0),
        ("month", OCT, "Oct", 4, FIFTY, 50e-6, 2, 25.0),
        ("month", NOV, "Nov", 1, TWELVE, 12e-6, 1, 12.0),
    ],
    "brand_monthly_sales": [
        (OCT, "acme", 1, 1, TEN, 0.25),
        (OCT, None, 2, 1, THIRTY, 0.75),
        (NOV, "acme", 1, 1, TWELVE, 1.0),
    ],
    "top_products_per_category": [
        (7, 1, 1, "acme", 3, Decimal(32)),
        (7, 2, 2, None, 1, THIRTY),
    ],
    "category_sales_rollup": [
        (0, None, 6, 3, Decimal(72)),
        (1, None, 1, 0, ZERO),
        (1, "home", 5, 3, Decimal(72)),
        (2, "home.care", 4, 2, Decimal(42)),
    ],
    "product_price_history": [
        (1, DAY_1, DAY_1, 1, TEN, None),
        (1, DAY_3, DAY_3, 1, TWELVE, TEN),
        (1, DAY_4, DAY_4, 1, TEN, TWELVE),
        (2, DAY_1, DAY_1, 1, THIRTY, None),
        (3, DAY_3, DAY_4, 2, ZERO, None),
    ],
    "abandoned_carts": [(2, 3, TIME_3, ZERO, True, 102)],
    "session_summary": [
        ("a", TIME_1, TIME_1, 2, 1, 1, 0, 0, 2, TWENTY),
        ("b", TIME_1, TIME_1, 1, 1, 1, 0, 0, 1, THIRTY),
        ("c", TIME_3, TIME_3, 3, 2, 2, 0, 2, 1, TWELVE),
        ("d", TIME_4, TIME_4, 1, 1, 1, 1, 0, 0, ZERO),
        ("e", TIME_4, TIME_4, 1, 1, 1, 0, 0, 1, TEN),
    ],
    "status_transitions": [
        (OCT, None, NEW, 3),
        (NOV, NEW, "Platino", 2),
        (NOV, NEW, "Oro", 1),
        (MAR, "Platino", "Platino", 1),
        (MAR, "Platino", GONE, 1),
        (MAR, "Oro", GONE, 1),
        (MAR, None, NEW, 1),
    ],
    "segment_revenue": [
        (GONE, 2, 2, Decimal(22), 11.0),
        ("Platino", 1, 1, THIRTY, 30.0),
        (NEW, 1, 1, TEN, 10.0),
    ],
    "new_and_returning_buyers": [
        (DAY_1, 2, 0, FIFTY, ZERO, 2),
        (DAY_3, 0, 1, ZERO, TWELVE, 2),
        (DAY_4, 1, 0, TEN, ZERO, 3),
    ],
    "user_basket_value": [
        (1, 2, 3, Decimal(32), TWENTY, 16.0),
        (2, 1, 1, THIRTY, THIRTY, 30.0),
        (3, 1, 1, TEN, TEN, 10.0),
    ],
    "catalog_conflicts": [(1, "brand", 2, 2, 5)],
    "enrichment_coverage": [
        (OCT, "complete", 2, 1, TWENTY, 0.5),
        (OCT, "partial", 1, 1, THIRTY, 0.25),
        (OCT, "no_product", 1, 0, ZERO, 0.25),
        (NOV, "complete", 2, 1, TWELVE, 2 / 3),
        (NOV, "unlisted", 1, 1, ZERO, 1 / 3),
        (MAR, "complete", 1, 1, TEN, 0.5),
        (MAR, "unlisted", 1, 1, ZERO, 0.5),
    ],
    "source_table_profile": [
        ("oct", 3, 2, 0, 0, 0, 0, 0, 0, OCT, 0),
        ("nov", 4, 4, 0, 1, 1, 1, 1, 1, NOV, 1),
        ("mar", 2, 2, 0, 0, 0, 0, 0, 1, MAR, 0),
    ],
}


@pytest.fixture(scope="module")
def shop(tmp_path_factory) -> str:
    return write_shop_tables(
        tmp_path_factory.mktemp("example"), shop_events=EVENTS, product_catalog=ITEMS
    )


@pytest.mark.parametrize("name", EXPECTED)
def test_matches_manually_calculated_result(spark, shop, name):
    assert_same_rows(all_queries()[name](spark, shop), EXPECTED[name])
