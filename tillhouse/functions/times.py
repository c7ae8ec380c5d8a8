"""Date and time arithmetic on wall-clock timestamps (`timestamp_ntz`).

Event times have no time zone. Functions such as `date_trunc` and `unix_micros` would convert them via
the session time zone and shift them at DST transitions, so these helpers use intervals instead.
"""

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    lit,
    month,
    monthname,
    to_date,
    trunc,
    year,
)

MICROSECOND = timedelta(microseconds=1)
SECOND = timedelta(seconds=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)


def wall_time(time: datetime | str) -> Column:
    """Return a `timestamp_ntz` literal."""
    return lit(str(time)).cast("timestamp_ntz")


def count_whole_intervals(elapsed: Column, unit: timedelta) -> Column:
    """Divide the interval `elapsed` by `unit` using integer division."""
    return call_function("div", elapsed, lit(unit))


def micros_between(start: Column, end: Column) -> Column:
    return count_whole_intervals(end - start, MICROSECOND)


def days_between(start: Column, end: Column) -> Column:
    """Return the elapsed time in fractional 24-hour days."""
    return micros_between(start, end) / (DAY / MICROSECOND)


def time_bucket_index(time: Column, width: timedelta) -> Column:
    """Return the index of the fixed-width time bucket that contains `time`."""
    if width <= timedelta(0):
        raise ValueError(f"a time slot must be longer than zero, got {width}")
    return count_whole_intervals(time - wall_time(datetime.min), width)


def time_bucket_start(time: Column, width: timedelta) -> Column:
    """Truncate `time` to the start of its bucket, such as the start of the hour."""
    return wall_time(datetime.min) + lit(width) * time_bucket_index(time, width)


def day_of(time: Column | str) -> Column:
    return to_date(time)


def month_of(time: Column | str) -> Column:
    """Return the first day of the month."""
    return trunc(day_of(time), "month")


def month_name(time: Column | str) -> Column:
    """Return the three-letter English month name, regardless of the system locale."""
    return monthname(day_of(time))


def calendar_months_between(start: Column | str, end: Column | str) -> Column:
    """Return the number of calendar months from `start` to `end`, ignoring the day of the month."""
    return (year(end) - year(start)) * 12 + month(end) - month(start)
