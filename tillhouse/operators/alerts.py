"""Anomaly detection on daily event volume per event type."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_sort,
    col,
    date_add,
    datediff,
    explode,
    get,
    greatest,
    lag,
    lit,
    sequence,
    shiftright,
    size,
    when,
    zeroifnull,
)

from tillhouse.functions.times import day_of
from tillhouse.operators.joins import join_null_safe, with_summary
from tillhouse.sources.scratch import materialize


def daily_volume_alerts(
    events: DataFrame,
    lookback_weeks: int = 8,
    min_weeks: int = 4,
    tolerance: float = 0.5,
    min_margin: int = 10,
) -> DataFrame:
    """Return `event_count`, `expected` and `alert` per event type and day in the data's range, including empty days.

    `expected` is the median count for the same weekday over the previous `lookback_weeks` weeks, or null with
    fewer than `min_weeks` of history. A day is "high" or "low" if its count deviates from `expected` by more
    than both `tolerance * expected` and `min_margin` events, and "normal" otherwise.
    """
    join_keys = ["event_type", "day"]
    counts = materialize(
        events.groupBy("event_type", day_of("event_time").alias("day")).count()
    )
    date_range = counts.agg(
        F.min("day").alias("first_day"), F.max("day").alias("last_day")
    )
    event_types = with_summary(counts.select("event_type").distinct(), date_range)
    offsets = event_types.withColumn(
        "offset", explode(sequence(lit(0), datediff("last_day", "first_day")))
    )
    date_spine = offsets.select(
        "event_type", date_add("first_day", "offset").alias("day")
    )
    daily_counts = join_null_safe(date_spine, counts, join_keys, "left").select(
        *join_keys, zeroifnull("count").alias("event_count")
    )

    count = col("event_count")
    history = col("usual")
    expected = col("expected")
    window = Window.partitionBy("event_type").orderBy("day")
    lagged_counts = array(
        *(lag(count, 7 * week).over(window) for week in range(1, lookback_weeks + 1))
    )
    median = (
        get(history, shiftright(size(history) - 1, 1))
        + get(history, shiftright(size(history), 1))
    ) / 2
    margin = greatest(expected * tolerance, lit(min_margin))
    alert = when(count > expected + margin, "high").when(
        count < expected - margin, "low"
    )
    return (
        daily_counts.withColumn("usual", array_sort(array_compact(lagged_counts)))
        .withColumn("expected", when(size(history) >= min_weeks, median))
        .select(
            *join_keys,
            count,
            expected,
            alert.when(expected.isNotNull(), "normal").alias("alert")
        )
    )
