"""Filters, projections and counts on the event table."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    call_function,
    col,
    count,
    desc,
    desc_nulls_last,
    explode,
    lit,
    spark_partition_id,
    when,
)
from pyspark.sql.types import StructType

from tillhouse.functions.times import day_of, month_name, month_of, wall_time
from tillhouse.operators.joins import join_null_safe
from tillhouse.schemas import PURCHASE

# Inclusive bounds of the sales reporting period.
PERIOD_START = datetime(2022, 10, 1)
PERIOD_END = datetime(2023, 2, 28, 23, 59, 59)


def is_event_type(event_type: str) -> Column:
    return col("event_type") == event_type


def event_time_if_type(event_type: str) -> Column:
    """Return `event_time` for events of the given type, otherwise null."""
    return when(is_event_type(event_type), col("event_time"))


def purchase_price() -> Column:
    """Return `price` for purchase events, otherwise null."""
    return when(is_event_type(PURCHASE), col("price"))


def latest_time(df: DataFrame, time_col: str = "event_time") -> Column:
    """Return the latest timestamp in `df` as a scalar subquery, for use as the data's as-of time."""
    return df.agg(F.max(time_col)).scalar()


def collect_distinct_days(df: DataFrame, *time_cols: Column) -> set[str]:
    """Collect the distinct dates across all `time_cols` as ISO strings."""
    days = df.select(explode(array(*map(day_of, time_cols)))).dropna().distinct()
    return {day for (day,) in days.select(days[0].cast("string")).collect()}


def purchases(events: DataFrame) -> DataFrame:
    """Filter to purchase events. Each row represents one unit sold."""
    return events.where(is_event_type(PURCHASE))


def purchases_between(
    events: DataFrame, start: datetime = PERIOD_START, end: datetime = PERIOD_END
) -> DataFrame:
    """Return purchases between `start` and `end` inclusive, defaulting to the reporting period.

    If the input is a stored table with its period columns, partitions outside the range are pruned.
    """
    if {"period_start", "period_end"} <= set(events.columns):
        events = events.where(
            (col("period_end") >= start.date()) & (col("period_start") <= end.date())
        )
    return purchases(events).where(
        col("event_time").between(wall_time(start), wall_time(end))
    )


def add_columns_if_missing(df: DataFrame, schema: StructType) -> DataFrame:
    """Add a null column for each `schema` field missing from `df`. Existing columns are unchanged."""
    missing = [field for field in schema if field.name not in df.columns]
    return df.select(
        "*", *(lit(None).cast(field.dataType).alias(field.name) for field in missing)
    )


def calendar_columns(df: DataFrame, time_col: str = "event_time") -> DataFrame:
    """Add `day`, `month` (first day of the month) and `month_name`. `time_col` may also hold ISO strings."""
    timestamp = col(time_col).cast("timestamp_ntz")
    calendar_cols = {
        "day": day_of(timestamp),
        "month": month_of(timestamp),
        "month_name": month_name(timestamp),
    }
    return df.withColumns({time_col: timestamp, **calendar_cols})


def sort_nulls_last(
    df: DataFrame, keys: Sequence[str], descending: bool = False
) -> DataFrame:
    """Sort by `keys`, nulls last. Ties are broken by input partition id to spread hot keys across tasks."""
    direction = desc_nulls_last if descending else asc_nulls_last
    with_partition_id = df.withColumn("_origin", spark_partition_id())
    return with_partition_id.orderBy(*map(direction, keys), "_origin").drop("_origin")


def event_type_counts(events: DataFrame) -> DataFrame:
    """Count rows per event type. Null and the empty string are counted as separate types."""
    return events.groupBy("event_type").agg(count("*").alias("event_count"))


def event_type_shares(events: DataFrame) -> DataFrame:
    """Count rows per event type and add `share_pct`, the percentage of all rows to one decimal place."""
    counts = event_type_counts(events)
    total_count = counts.agg(F.sum("event_count")).scalar()
    # Use integer arithmetic to guarantee half-up rounding.
    pct_tenths = call_function(
        "div", col("event_count") * 2000 + total_count, total_count * 2
    )
    return counts.withColumn(
        "share_pct", (pct_tenths.cast("decimal(5,0)") / 10).cast("decimal(4,1)")
    )


def event_type_report(events: DataFrame) -> DataFrame:
    """Return `event_type_shares` with `count_rank`, sorted by descending count. Ties share a rank."""
    # Rank only the distinct counts to keep the window small: n rows produce at most sqrt(2n) of them.
    count_frequencies = (
        event_type_counts(events).groupBy("event_count").agg(count("*").alias("types"))
    )
    num_higher_ranked = F.sum("types").over(Window.orderBy(desc("event_count"))) - col(
        "types"
    )
    ranks = count_frequencies.select(
        "event_count", (num_higher_ranked + 1).cast("int").alias("count_rank")
    )
    ranked = join_null_safe(event_type_shares(events), ranks, ["event_count"])
    return ranked.orderBy(desc("event_count"), asc_nulls_last("event_type"))
