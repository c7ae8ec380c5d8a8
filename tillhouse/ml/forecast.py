"""Revenue forecasting with a linear trend and day-of-week seasonality."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    date_add,
    datediff,
    explode,
    lit,
    sequence,
    when,
)

from tillhouse.functions.money import total
from tillhouse.functions.times import day_of
from tillhouse.operators.sales import aggregate_sales

DAYS_PER_WEEK = 7
_EPSILON = 1e-9


def forecast_revenue(
    purchases: DataFrame,
    key: str,
    start_date: date,
    end_date: date,
    horizon_days: int = 28,
) -> DataFrame:
    """Fit each key's daily revenue from `start_date` to `end_date`, and `forecast` the next `horizon_days` days.

    The model is a least-squares fit with one slope and one intercept per weekday; days without sales
    count as 0. All keys share the same date range, so the fit has a closed form in eight sums per key,
    and missing dates never need to be gap-filled.
    """
    num_days = (end_date - start_date).days + 1
    if num_days <= DAYS_PER_WEEK:
        raise ValueError(
            "a trend and a weekday pattern need more than a week of history"
        )
    days_by_weekday = [
        range(offset, num_days, DAYS_PER_WEEK) for offset in range(DAYS_PER_WEEK)
    ]
    # Double each weekday's mean day index so that it is an integer and the sums stay exact.
    doubled_means = [days[0] + days[-1] for days in days_by_weekday]
    sum_squares = sum(
        (2 * day - doubled_mean) ** 2
        for days, doubled_mean in zip(days_by_weekday, doubled_means)
        for day in days
    )

    day_index = col("number")
    revenue = col("revenue")
    weekday = day_index % DAYS_PER_WEEK
    centred_day = 2 * day_index - lit(doubled_means)[weekday]
    weekday_totals = [
        total(when(weekday == offset, revenue)).cast("double")
        for offset in range(DAYS_PER_WEEK)
    ]
    sums = (
        aggregate_sales(
            purchases,
            key,
            datediff(day_of("event_time"), lit(start_date)).alias("number"),
        )
        .where(day_index.between(0, num_days - 1))
        .groupBy(key)
        .agg(
            F.sum(revenue * centred_day).cast("double").alias("tilt"),
            array(*weekday_totals).alias("totals"),
        )
    )
    weekday_mean = (
        col("totals")[weekday] / lit([len(days) for days in days_by_weekday])[weekday]
    )
    prediction = weekday_mean + col("tilt") * centred_day / sum_squares
    return sums.withColumn(
        "number", explode(sequence(lit(num_days), lit(num_days + horizon_days - 1)))
    ).select(
        key,
        date_add(lit(start_date), day_index).alias("day"),
        when(F.abs(prediction) > _EPSILON, prediction).otherwise(0.0).alias("forecast"),
    )
