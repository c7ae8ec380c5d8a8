from tests.support import assert_same_rows, event, make_events_df
from tillhouse.operators import segments

SECONDS_PER_DAY = 86_400

# (first seen, last seen, expected status) per user, with times in seconds before the latest event.
CASES = [
    (30 * SECONDS_PER_DAY - 0.000001, 0, "New customer"),
    (30 * SECONDS_PER_DAY, 0, "Platino"),
    (200 * SECONDS_PER_DAY, 30 * SECONDS_PER_DAY - 0.000001, "Platino"),
    (200 * SECONDS_PER_DAY, 30 * SECONDS_PER_DAY, "Oro"),
    (200 * SECONDS_PER_DAY, 60 * SECONDS_PER_DAY, "Plata"),
    (200 * SECONDS_PER_DAY, 90 * SECONDS_PER_DAY, "Inactive customer"),
]


def classify_cases(spark, **options):
    rows = [
        event(-age, user=user or None)
        for user, (*ages, _) in enumerate(CASES)
        for age in ages
    ]
    return segments.classify_customers(make_events_df(spark, rows), **options)


def test_status_thresholds_are_exclusive(spark):
    expected = [(user or None, status) for user, (*_, status) in enumerate(CASES)]
    assert_same_rows(classify_cases(spark).select("user_id", "status"), expected)


def test_five_statuses_roll_up_into_three_segments(spark):
    counts_df = segments.status_counts(classify_cases(spark))
    assert counts_df.count() == 5
    expected = [("New customer", 1), ("Loyal customer", 4), ("Inactive customer", 1)]
    assert_same_rows(segments.segment_totals(counts_df), expected)


def test_status_thresholds_are_configurable(spark):
    counts_df = segments.status_counts(classify_cases(spark, days=(1, 2, 3))).select(
        "status", "users"
    )
    assert_same_rows(counts_df, [("Platino", 2), ("Inactive customer", 4)])
