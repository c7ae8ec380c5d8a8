"""User retention and repeat purchase metrics.

Every job first aggregates events to one row per user and day or month. Per-user window partitions
are therefore bounded by the date range, even for a crawler with billions of events.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    count,
    count_if,
    date_add,
    datediff,
    explode,
    first,
    isnotnull,
    lag,
    lead,
    least,
    lit,
    row_number,
    sequence,
    when,
    zeroifnull,
)

from tillhouse.functions.money import zero_if_null, total
from tillhouse.functions.times import day_of, month_of, calendar_months_between
from tillhouse.operators.distributions import quartiles_from_counts, value_counts
from tillhouse.operators.events import latest_time
from tillhouse.operators.sales import buyer_days, aggregate_sales
from tillhouse.sources.scratch import materialize


def _drop_null_users(events: DataFrame) -> DataFrame:
    return events.where(isnotnull("user_id"))


def cohort_retention(purchases: DataFrame) -> DataFrame:
    """Return monthly buyers, revenue and retention for cohorts defined by first purchase month."""
    cohort = F.min("month").over(Window.partitionBy("user_id"))
    cohort_months = (
        aggregate_sales(
            _drop_null_users(purchases),
            "user_id",
            month_of("event_time").alias("month"),
        )
        .withColumn("cohort", cohort)
        .groupBy("cohort", "month")
        .agg(count("*").alias("buyers"), total("revenue").alias("revenue"))
    )
    # Explode each row to zero-fill missing months until the cohort's next active month or the end of the data.
    window = Window.partitionBy("cohort").orderBy("month")
    exclusive_end_month = add_months(F.max("month").over(Window.partitionBy()), 1)
    month_offset = calendar_months_between("cohort", "month")
    is_active_month = col("months_since") == month_offset
    return (
        cohort_months.withColumn(
            "until", coalesce(lead("month").over(window), exclusive_end_month)
        )
        .withColumn("cohort_size", first("buyers").over(window))
        .withColumn(
            "months_since",
            explode(
                sequence(month_offset, calendar_months_between("cohort", "until") - 1)
            ),
        )
        .select(
            "cohort",
            "months_since",
            "cohort_size",
            when(is_active_month, col("buyers")).otherwise(0).alias("buyers"),
            zero_if_null(when(is_active_month, col("revenue"))).alias("revenue"),
        )
        .withColumn("retention", col("buyers") / col("cohort_size"))
    )


def new_and_returning_buyers(purchases: DataFrame) -> DataFrame:
    """Split daily buyers and revenue into new (on their first purchase day) and returning."""
    is_new = col("is_new")
    return (
        buyer_days(_drop_null_users(purchases))
        .withColumn(
            "is_new", col("day") == F.min("day").over(Window.partitionBy("user_id"))
        )
        .groupBy("day")
        .agg(
            count_if(is_new).alias("new_buyers"),
            count_if(~is_new).alias("returning_buyers"),
            total(when(is_new, col("revenue"))).alias("new_revenue"),
            total(when(~is_new, col("revenue"))).alias("returning_revenue"),
        )
        .withColumn("buyers_to_date", F.sum("new_buyers").over(Window.orderBy("day")))
    )


def rolling_active_users(
    events: DataFrame, spans: Sequence[int] = (1, 30, 60, 90)
) -> DataFrame:
    """Return `active_N`, the exact distinct user count in the N-day window ending on each calendar day.

    Each active day contributes +1 on that day and -1 when it leaves the window or the user is next
    active, whichever comes first. A running sum of these deltas avoids a distinct count per window.
    """
    day, users = col("day"), col("users")
    next_active_day = lead(day).over(Window.partitionBy("user_id").orderBy(day))
    intervals = materialize(
        events.select("user_id", day_of("event_time").alias("day"))
        .distinct()
        .withColumn("pause", least(datediff(next_active_day, day), lit(max(spans))))
        .groupBy(day, "pause")
        .agg(count("user_id").alias("users"))
    )
    span_by_column = {f"active_{span}": span for span in spans}
    deltas = intervals.agg(sequence(F.min(day), F.max(day)).alias("days")).select(
        explode("days").alias("day")
    )
    for name, span in span_by_column.items():
        increments = intervals.select(day, users.alias(name))
        decrements = intervals.select(date_add(day, least("pause", lit(span))), -users)
        deltas = deltas.unionByName(
            increments.union(decrements), allowMissingColumns=True
        )
    daily_deltas = deltas.groupBy(day).agg(
        *(zeroifnull(F.sum(name)).alias(name) for name in span_by_column)
    )
    running_totals = {
        name: F.sum(name).over(Window.orderBy(day)) for name in span_by_column
    }
    return daily_deltas.where(day <= latest_time(intervals, "day")).withColumns(
        running_totals
    )


def repurchase_intervals(purchases: DataFrame, threshold_days: int = 30) -> DataFrame:
    """Summarize the gaps, in days, between buyers' consecutive purchase days by purchase number."""
    user_window = Window.partitionBy("user_id").orderBy("day")
    gaps = buyer_days(_drop_null_users(purchases)).select(
        row_number().over(user_window).alias("purchase_number"),
        datediff("day", lag("day").over(user_window)).alias("gap"),
    )
    gap_counts = value_counts(gaps, "gap", ["purchase_number"])
    gap, buyers = col("value"), col("count")
    extra_aggs = [
        F.sum(gap * buyers).alias("all_days"),
        F.sum(when(gap <= threshold_days, buyers).otherwise(0)).alias("soon"),
    ]
    return quartiles_from_counts(gap_counts, ["purchase_number"], extra_aggs).select(
        "purchase_number",
        col("n").alias("buyers"),
        (col("all_days") / col("n")).alias("mean_gap_days"),
        col("median").cast("double").alias("median_gap_days"),
        col("soon").alias(f"within_{threshold_days}_days"),
    )
