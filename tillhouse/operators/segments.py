"""Recency-based segmentation of customers into new, loyal and inactive.

All event types count as activity, and events with a null user ID are grouped as one user. Recency is
measured from the latest event time in the data, never from wall-clock time.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    dense_rank,
    lag,
    least,
    lit,
    when,
)

from tillhouse.functions.money import total
from tillhouse.functions.times import month_of
from tillhouse.operators.distributions import quartiles
from tillhouse.operators.events import is_event_type, latest_time, purchase_price
from tillhouse.operators.months import MonthEnds
from tillhouse.schemas import PURCHASE
from tillhouse.sources.scratch import materialize

# Status labels. LOYAL_TIERS correspond to the thresholds in RECENCY_DAYS, most recent first.
NEW = "New customer"
LOYAL_TIERS = ("Platino", "Oro", "Plata")
INACTIVE = "Inactive customer"
LOYAL = "Loyal customer"
RECENCY_DAYS = (30, 60, 90)


def status_at(
    as_of: Column,
    first_time: Column,
    last_time: Column,
    days: Sequence[int] = RECENCY_DAYS,
) -> Column:
    """Return a user's status at `as_of`.

    Users first seen within the shortest threshold are new. Others get the first loyalty tier whose
    threshold covers their last event, or are inactive if none does.
    """
    status = when(as_of - first_time < lit(timedelta(days=days[0])), NEW)
    for tier, threshold in zip(LOYAL_TIERS, days, strict=True):
        status = status.when(as_of - last_time < lit(timedelta(days=threshold)), tier)
    return status.otherwise(INACTIVE)


def next_status_check(
    as_of: Column,
    first_time: Column,
    last_time: Column,
    days: Sequence[int] = RECENCY_DAYS,
) -> Column:
    """Return the earliest time after `as_of` when `status_at` can change without new activity, or null if none."""
    intervals = [lit(timedelta(days=threshold)) for threshold in days]
    expiry_times = [
        first_time + intervals[0],
        *(last_time + interval for interval in intervals),
    ]
    return least(*(when(expiry > as_of, expiry) for expiry in expiry_times))


def status_to_segment(status: Column) -> Column:
    """Map all loyalty tiers to the `LOYAL` segment, leaving other statuses unchanged."""
    return when(status.isin(*LOYAL_TIERS), LOYAL).otherwise(status)


def user_summary(events: DataFrame) -> DataFrame:
    """Return each user's `first_time` and `last_time` across all events, plus `purchases` and `spend`."""
    return events.groupBy("user_id").agg(
        F.min("event_time").alias("first_time"),
        F.max("event_time").alias("last_time"),
        count_if(is_event_type(PURCHASE)).alias("purchases"),
        total(purchase_price()).alias("spend"),
    )


def user_activity_span(events: DataFrame) -> DataFrame:
    """Return each user's first and last event time across all event types."""
    return user_summary(events).select("user_id", "first_time", "last_time")


def latest_activity(events: DataFrame) -> DataFrame:
    """Return `user_activity_span` with the global maximum event time added as `latest_time`."""
    return user_activity_span(events).withColumn("latest_time", latest_time(events))


def classify_customers(
    events: DataFrame, days: Sequence[int] = RECENCY_DAYS
) -> DataFrame:
    """Return `latest_activity` with each user's `status` and the coarser `segment`."""
    status = status_at(col("latest_time"), col("first_time"), col("last_time"), days)
    return (
        latest_activity(events)
        .withColumn("status", status)
        .withColumn("segment", status_to_segment(col("status")))
    )


def status_counts(classified: DataFrame) -> DataFrame:
    """Count users per `classify_customers` status. Loyalty tiers are counted separately but share a `segment`."""
    counts = classified.groupBy("status").agg(count("*").alias("users"))
    return counts.withColumn("segment", status_to_segment(col("status")))


def segment_totals(counts: DataFrame) -> DataFrame:
    """Roll up `status_counts` into new, loyal and inactive user totals."""
    return counts.groupBy("segment").agg(F.sum("users").alias("users"))


def segment_report(counts: DataFrame) -> DataFrame:
    """Add segment totals and `size_cluster`, the rank by user count, to `status_counts`.

    There are at most five counts, so clustering with k=5 would assign each distinct count its own
    cluster. A dense rank gives the same result.
    """
    return counts.select(
        "*",
        F.sum("users").over(Window.partitionBy("segment")).alias("segment_users"),
        dense_rank().over(Window.orderBy("users")).alias("size_cluster"),
    )


def segment_revenue(events: DataFrame, days: Sequence[int] = RECENCY_DAYS) -> DataFrame:
    """Return the user count, buyer count, revenue and exact median buyer spend per status."""
    users = materialize(user_summary(events))
    status = status_at(
        latest_time(users, "last_time"), col("first_time"), col("last_time"), days
    )
    user_spend = users.select(
        status.alias("status"), when(col("purchases") > 0, col("spend")).alias("spend")
    )
    totals = user_spend.groupBy("status").agg(
        count("*").alias("users"),
        count("spend").alias("buyers"),
        total("spend").alias("revenue"),
    )
    median = col("median").cast("double").alias("median_spend")
    return totals.join(
        quartiles(user_spend, "spend", ["status"]).select("status", median),
        "status",
        "left",
    )


def status_transitions(
    events: DataFrame, days: Sequence[int] = RECENCY_DAYS
) -> DataFrame:
    """Count users by month, month-end status and status at the end of the previous month with events."""
    calendar = MonthEnds.of(events)
    user_window = Window.partitionBy("user_id").orderBy("month")
    active_months = (
        events.groupBy("user_id", month_of("event_time").alias("month"))
        .agg(F.min("event_time").alias("first"), F.max("event_time").alias("last"))
        .withColumns(
            {
                "first": F.min("first").over(user_window),
                "last_before": lag("last").over(user_window),
            }
        )
    )
    index = col("step")
    first_time = col("first")
    last_time = col("last")
    prev_last_time = when(
        calendar.month(index) == col("month"), col("last_before")
    ).otherwise(last_time)
    prev_status = when(
        prev_last_time.isNotNull(),
        status_at(calendar.end(index - 1), first_time, prev_last_time, days),
    )
    return (
        calendar.carry_forward(active_months, "user_id")
        .groupBy(
            calendar.month(index).alias("month"),
            prev_status.alias("previous_status"),
            status_at(calendar.end(index), first_time, last_time, days).alias("status"),
        )
        .agg(count("*").alias("users"))
    )
