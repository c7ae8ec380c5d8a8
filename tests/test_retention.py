from datetime import date, datetime
from decimal import Decimal

from tests.support import assert_same_rows, event, make_events_df, purchase
from tillhouse.operators import retention

SECONDS_PER_DAY = 86_400


def test_thirty_day_repurchase_threshold_is_inclusive(spark):
    rows = [
        purchase(user=user, at=day * SECONDS_PER_DAY)
        for user, gap in enumerate([30, 31])
        for day in (0, 0, gap)
    ]
    assert_same_rows(
        retention.repurchase_intervals(make_events_df(spark, rows)),
        [(2, 2, 30.5, 30.5, 1)],
    )


def test_users_expire_from_rolling_window_and_null_users_only_extend_date_range(spark):
    rows = [
        event(0),
        event(SECONDS_PER_DAY),
        event(SECONDS_PER_DAY, user=2),
        event(5 * SECONDS_PER_DAY, user=None),
    ]
    actual = sorted(
        retention.rolling_active_users(
            make_events_df(spark, rows), spans=(1, 3)
        ).collect()
    )
    assert [row[1:] for row in actual] == [
        (1, 1),
        (2, 2),
        (0, 2),
        (0, 2),
        (0, 0),
        (0, 0),
    ]


def test_cohort_retention_includes_months_without_purchases(spark):
    rows = [
        purchase(5, at=datetime(2022, 12, 31)),
        purchase(7, user=2, at=datetime(2023, 2, 1)),
    ]
    empty_months = [
        (date(2022, 12, 1), month_offset, 1, 0, Decimal(0), 0.0)
        for month_offset in (1, 2)
    ]
    expected = [
        (date(2022, 12, 1), 0, 1, 1, Decimal(5), 1.0),
        *empty_months,
        (date(2023, 2, 1), 0, 1, 1, Decimal(7), 1.0),
    ]
    assert_same_rows(retention.cohort_retention(make_events_df(spark, rows)), expected)
