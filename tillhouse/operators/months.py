"""Helpers for month-end snapshots."""

from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    explode,
    get,
    lead,
    lit,
    sequence,
)

from tillhouse.functions.times import month_of, wall_time


@dataclass(frozen=True)
class MonthEnds:
    """The months that have events, and the latest event time in each. `step` is a month's zero-based index."""

    months: list[date]
    ends: list[datetime]

    @classmethod
    def of(cls, events: DataFrame) -> "MonthEnds":
        month_ends = sorted(
            events.groupBy(month_of("event_time")).agg(F.max("event_time")).collect()
        )
        return cls([month for month, _ in month_ends], [end for _, end in month_ends])

    def _month_array(self) -> Column:
        return lit(self.months).cast("array<date>")

    def month(self, step: Column) -> Column:
        """Return the first day of the month at index `step`."""
        return get(self._month_array(), step)

    def end(self, step: Column) -> Column:
        """Return the latest event time in the month at index `step`, or null before the first month."""
        return get(array(*map(wall_time, self.ends)).cast("array<timestamp_ntz>"), step)

    def carry_forward(self, df: DataFrame, key: str) -> DataFrame:
        """Forward-fill the row for each key and `month` across every `step` until that key's next row."""
        current_step = col("_own_step")
        next_step = lead(current_step, 1, len(self.months)).over(
            Window.partitionBy(key).orderBy("month")
        )
        return (
            df.withColumn(
                "_own_step",
                (array_position(self._month_array(), col("month")) - 1).cast("int"),
            )
            .withColumn("_next_step", next_step)
            .select(
                *df.columns,
                explode(sequence(current_step, col("_next_step") - 1)).alias("step")
            )
        )
