"""High-cardinality aggregations, with nearly as many groups as rows.

Spark runs a partial aggregation before the shuffle. With tiny groups this saves nothing, yet each task
sorts or hashes its entire input and spills it. Repartitioning into bounded-size tasks first avoids both.
"""

from collections.abc import Callable
from dataclasses import dataclass
from math import ceil

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, get, lit, when

TASK_ROWS_SETTING = "spark.tillhouse.rowsPerTask"
RANGE_ID = "_range"
_DEFAULT_TASK_ROWS = 500_000


def rows_per_task(spark: SparkSession) -> int:
    return int(spark.conf.get(TASK_ROWS_SETTING, str(_DEFAULT_TASK_ROWS)))


def estimate_task_count(spark: SparkSession, row_count: int) -> int:
    """Return a task count that uses every core and averages at most `spark.tillhouse.rowsPerTask` rows per task."""
    return max(
        spark.sparkContext.defaultParallelism, ceil(row_count / rows_per_task(spark))
    )


@dataclass(frozen=True)
class Ranges:
    """Range partitioning on `column`, with one range per task.

    `cuts` holds the range boundaries, and `crowded` the skewed values with too many rows for one task.
    Rows close in time are co-located, so they compress well and can be written by period without a shuffle.
    """

    column: str
    cuts: list[int]
    crowded: list[int]

    @classmethod
    def of(cls, df: DataFrame, column: str) -> "Ranges":
        """Compute the ranges from the row count per value of `column`.

        `column` is a time bucket index, so the number of collected counts grows only with the date range.
        """
        spark = df.sparkSession
        value_counts = df.groupBy(column).count().dropna().toArrow().sort_by(column)
        values = value_counts[column].to_numpy()
        counts = value_counts["count"].to_numpy()
        fits_task = counts <= rows_per_task(spark)
        total_rows = int(counts[fits_task].sum())
        row_offsets = counts[fits_task].cumsum() - counts[fits_task]
        task_ids = (
            row_offsets * estimate_task_count(spark, total_rows) // max(total_rows, 1)
        )
        return cls(
            column,
            values[fits_task][1:][np.diff(task_ids) > 0].tolist(),
            values[~fits_task].tolist(),
        )

    def number(self, df: DataFrame) -> DataFrame:
        """Assign each row a `RANGE_ID` by binary search over the boundaries. Nulls go to the first range."""
        boundaries = lit(self.cuts).cast("array<long>")
        range_id = col(RANGE_ID)
        df = df.withColumn(RANGE_ID, lit(0))
        for bit in reversed(range(len(self.cuts).bit_length())):
            in_upper_half = col(self.column) >= get(
                boundaries, range_id + ((1 << bit) - 1)
            )
            df = df.withColumn(
                RANGE_ID, range_id + when(in_upper_half, 1 << bit).otherwise(0)
            )
        return df

    def deal(self, df: DataFrame) -> DataFrame:
        """Repartition by `RANGE_ID`, so that grouping or joining on it needs no further shuffle."""
        return df.repartitionById(len(self.cuts) + 1, RANGE_ID)

    def aggregate(
        self, df: DataFrame, aggregation: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Apply `aggregation`, which must include `RANGE_ID` in its keys and have one `column` value per group.

        Skewed values bypass range partitioning: Spark aggregates them map-side and shuffles by all keys.
        """
        if not self.crowded:
            return aggregation(self.deal(self.number(df)))
        is_skewed = coalesce(col(self.column).isin(self.crowded), lit(False))
        non_skewed, skewed = (
            self.number(df.where(condition)) for condition in (~is_skewed, is_skewed)
        )
        return aggregation(self.deal(non_skewed)).unionByName(aggregation(skewed))
