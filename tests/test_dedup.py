from datetime import datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.sql.functions import lit

from tests.support import (
    START_TIME,
    assert_same_rows,
    event,
    make_events_df,
    get_executed_plan,
    largest_partition_share,
)
from tillhouse.operators.bursts import dedup_loss_report, duplicate_bursts
from tillhouse.operators.dedup import dedup_events
from tillhouse.operators.sequence import event_gaps
from tillhouse.sources.datasets import read_events

DEDUP_CASES = [
    ([0, 1, 2, 4], [0, 4]),
    ([0.5, 1.5], [0.5]),
    ([0.5, 1.500001], [0.5, 1.500001]),
    ([0, 0.9, 1.9], [0]),
    ([0.999999, 2], [0.999999, 2]),
]


def test_gap_is_measured_from_previous_event_even_if_dropped(spark):
    def make_rows(case_field: int) -> list[tuple]:
        return [
            event(offset, product=product_id)
            for product_id, case in enumerate(DEDUP_CASES)
            for offset in case[case_field]
        ]

    assert_same_rows(dedup_events(make_events_df(spark, make_rows(0))), make_rows(1))


def test_ties_break_by_lowest_price_then_user_then_session_with_nulls_last(spark):
    expected = event(price="2.00", user=5, session="b")
    duplicates = [
        event(price=None),
        event(price="2.00", user=None),
        event(price="2.00", user=5, session=None),
    ]
    assert_same_rows(
        dedup_events(make_events_df(spark, [*duplicates, expected])), [expected]
    )


@pytest.mark.parametrize("midnight", [datetime(2022, 11, 1), datetime(1970, 1, 1)])
def test_bursts_cross_midnight_and_null_keys_form_a_group(spark, midnight):
    rows = [
        event(midnight + timedelta(seconds=offset), kind=None, product=None)
        for offset in (-0.9, 0.1, 1.2)
    ]
    assert_same_rows(dedup_events(make_events_df(spark, rows)), [rows[0], rows[2]])


def test_dedup_supports_custom_keys_gap_and_extra_columns(spark):
    events = make_events_df(
        spark, [event(offset, product=offset) for offset in (0, 50, 110, 171)]
    ).withColumn("brand", lit("b"))
    deduplicated = dedup_events(events, ["user_id"], timedelta(minutes=1))
    assert_same_rows(deduplicated.select("product_id", "brand"), [(0, "b"), (171, "b")])
    with pytest.raises(ValueError, match="longer than zero"):
        dedup_events(events, gap=timedelta(0))


def test_microsecond_gap_at_max_timestamp(spark):
    microsecond = timedelta(microseconds=1)
    rows = [event(datetime.max - offset * microsecond) for offset in (3, 1, 0)]
    events = make_events_df(spark, rows)
    assert_same_rows(dedup_events(events, gap=microsecond), rows[:2])
    assert_same_rows(
        duplicate_bursts(events, gap=microsecond),
        [("view", 1, rows[1][0], datetime.max, 2, 1, 1)],
    )


def test_dedup_is_idempotent_and_independent_of_partitioning(spark, awkward_shop):
    events = read_events(spark, awkward_shop)
    assert_same_rows(
        dedup_events(dedup_events(events.repartition(7))), dedup_events(events)
    )


def test_dedup_uses_one_shuffle_with_partial_aggregation_and_no_window(
    spark, awkward_shop
):
    plan = get_executed_plan(dedup_events(read_events(spark, awkward_shop)))
    assert (
        plan.count("Exchange") == 1 and "partial_min" in plan and "Window" not in plan
    )


def test_multi_hour_burst_is_not_split_and_keeps_first_user(spark):
    start = datetime(2022, 10, 31, 23)
    length = 3 * 3600
    events = make_events_df(
        spark,
        [
            event(start + timedelta(seconds=offset), user=offset % 2)
            for offset in range(length)
        ],
    )
    end = start + timedelta(seconds=length - 1)
    assert_same_rows(duplicate_bursts(events), [("view", 1, start, end, length, 2, 1)])
    assert_same_rows(
        dedup_loss_report(events).drop("month", "event_type"),
        [(1, 1799, 1800, Decimal(3599)), (0, 3600, 3600, Decimal(7200))],
    )


def test_skewed_duplicates_are_numbered_consecutively_across_partitions(
    spark, settings
):
    settings({"spark.sql.shuffle.partitions": 8})
    rows = [event(-5)] + [event(0)] * 4000 + [event(2), event(0, product=2)]
    gaps = event_gaps(make_events_df(spark, rows).repartition(8))
    assert largest_partition_share(gaps) < 0.3

    last_event_time = START_TIME + timedelta(seconds=2)
    expected = [
        (1, 1, rows[0][0], None),
        (1, 2, START_TIME, 5_000_000),
        (1, 4002, last_event_time, 2_000_000),
        (2, 1, START_TIME, None),
    ]
    expected += [(1, seq, START_TIME, 0) for seq in range(3, 4002)]
    assert_same_rows(
        gaps.select("product_id", "seq", "event_time", "gap_micros"), expected
    )
