"""Exact quartiles, box plots and histograms.

Spark's `percentile` collects all distinct values of a group in one task, and `summary` is only
approximate. Here values are counted first and ranked with a two-level running total, so the results
are exact at any scale. Fences and bin edges use decimal arithmetic, so floating-point error cannot
misclassify a value that lies exactly on a boundary.
"""

from collections.abc import Mapping, Sequence
from decimal import Decimal
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    call_function,
    col,
    explode,
    greatest,
    isnotnull,
    least,
    lit,
    sequence,
    sqrt,
    try_divide,
    when,
    zeroifnull,
)
from pyspark.sql.types import DataType, DecimalType, IntegralType

from tillhouse.functions.ordering import magnitude_bucket
from tillhouse.operators.joins import lookup_join, with_summary
from tillhouse.operators.running import running_total
from tillhouse.sources.scratch import materialize

QUARTILES = ("q1", "median", "q3")

# Box plot conventions: interquartile range (IQR) multipliers for the fences and the notch half-width.
WHISKER_IQR_FACTOR = 1.5
NOTCH_FACTOR = 1.57


def value_counts(df: DataFrame, column: str, keys: Sequence[str] = ()) -> DataFrame:
    """Return each non-null value of `column` as `value`, with its `count` per key."""
    return (
        df.where(isnotnull(column)).groupBy(*keys, col(column).alias("value")).count()
    )


def rank_values(counts: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Extend `value_counts` with the per-key count of smaller values (`before`) and total count (`overall`)."""
    return running_total(counts, keys, "value", magnitude_bucket(col("value")), "count")


def value_at(position: Column) -> Column:
    """Build an aggregate over `rank_values` that returns the value at a zero-based position in sort order."""
    return F.max(when(col("before") <= position, col("value")))


def _quartile_type(value_type: DataType) -> DataType:
    """Return a type that represents interpolated quartiles of `value_type` exactly."""
    if isinstance(value_type, IntegralType):
        return DecimalType(22, 2)
    if isinstance(value_type, DecimalType):
        return DecimalType(min(value_type.precision + 2, 38), value_type.scale + 2)
    return value_type


def quartiles_from_counts(
    counts: DataFrame, keys: Sequence[str], extra_aggs: Sequence[Column] = ()
) -> DataFrame:
    """Compute `quartiles` from `value_counts`, evaluating `extra_aggs` in the same aggregation."""
    result_type = _quartile_type(counts.schema["value"].dataType)
    bounds, interpolated = {}, {}
    for quartile, name in enumerate(QUARTILES, start=1):
        position = call_function("div", (col("overall") - 1) * quartile, lit(4))
        bounds |= {
            f"{name}_low": value_at(position),
            f"{name}_high": value_at(position + 1),
        }
        low = col(f"{name}_low")
        high = col(f"{name}_high")
        fraction = ((col("n") - 1) * quartile % 4 / 4).cast("decimal(2,2)")
        interpolated[name] = (low + (high - low) * fraction).cast(result_type)
    aggregates = [
        F.sum("count").alias("n"),
        *(value.alias(name) for name, value in bounds.items()),
        *extra_aggs,
    ]
    return (
        rank_values(counts, keys)
        .groupBy(*keys)
        .agg(*aggregates)
        .withColumns(interpolated)
        .drop(*bounds)
    )


def quartiles(df: DataFrame, column: str, keys: Sequence[str] = ()) -> DataFrame:
    """Compute `n`, `q1`, `median` and `q3` per key, interpolating linearly at position p * (n - 1)."""
    return quartiles_from_counts(value_counts(df, column, keys), keys)


def _fences(iqr_factor: float) -> tuple[Column, Column]:
    margin = (col("q3") - col("q1")) * lit(Decimal(str(iqr_factor)))
    return col("q1") - margin, col("q3") + margin


def box_stats(
    df: DataFrame,
    column: str,
    keys: Sequence[str] = (),
    iqr_factor: float = WHISKER_IQR_FACTOR,
    rounded: bool = False,
) -> DataFrame:
    """Compute summary and box plot statistics of `column` per key. Without keys, always return one row.

    `std` is the sample standard deviation. The whiskers end at the most extreme values within the
    fences, but never inside the box, and `outliers` counts the values outside the fences.

    Set `rounded` when the decimals approximate fractions such as 92/3. A value within rounding
    tolerance of a fence is then treated as lying on it.
    """
    counts = (
        materialize(value_counts(df, column, keys))
        if keys
        else value_counts(df, column)
    )
    value, count = col("value"), col("count")
    low, high = _fences(iqr_factor)
    if rounded:
        tolerance = lit(
            Decimal(ceil(1 + iqr_factor)).scaleb(-counts.schema["value"].dataType.scale)
        )
        low, high = low - tolerance, high + tolerance
    is_inlier = value.between(low, high)
    quartiles_df = quartiles_from_counts(counts, keys)
    joined = (
        lookup_join(counts, materialize(quartiles_df), keys, "inner")
        if keys
        else with_summary(counts, quartiles_df)
    )
    # Center the moments on the median to avoid catastrophic cancellation.
    deviation = (value - col("median")).cast("double")
    aggregated = joined.groupBy(*keys).agg(
        zeroifnull(F.sum(count)).alias("n"),
        F.sum(deviation * count).alias("offsets"),
        F.sum(deviation * deviation * count).alias("squares"),
        F.min(value).alias("least"),
        F.max(value).alias("greatest"),
        *(F.max(name).alias(name) for name in QUARTILES),
        F.min(when(is_inlier, value)).alias("least_inside"),
        F.max(when(is_inlier, value)).alias("greatest_inside"),
        zeroifnull(F.sum(when(~is_inlier, count))).alias("outliers"),
    )
    n, deviation_sum = col("n"), col("offsets")
    q1, median, q3 = map(col, QUARTILES)
    notch = try_divide((q3 - q1) * NOTCH_FACTOR, sqrt(n))
    statistics = {
        "mean": median + try_divide(deviation_sum, n),
        "std": when(
            n > 1, sqrt((col("squares") - deviation_sum * deviation_sum / n) / (n - 1))
        ),
        "min_value": col("least"),
        "q1": q1,
        "median": median,
        "q3": q3,
        "max_value": col("greatest"),
        "whisker_low": least(q1, "least_inside"),
        "whisker_high": greatest(q3, "greatest_inside"),
        "notch_low": median - notch,
        "notch_high": median + notch,
    }
    return aggregated.select(
        *keys,
        n,
        *(s.cast("double").alias(name) for name, s in statistics.items()),
        "outliers",
    )


def describe(df: DataFrame, column: str, keys: Sequence[str] = ()) -> DataFrame:
    """Compute the count, mean, sample standard deviation, min, max and exact quartiles."""
    return box_stats(df, column, keys).select(
        *keys, "n", "mean", "std", "min_value", *QUARTILES, "max_value"
    )


def box_outliers(
    df: DataFrame, column: str, iqr_factor: float = WHISKER_IQR_FACTOR
) -> DataFrame:
    """Return rows strictly outside a fence, with that fence's `side` (low or high) and value (`fence`)."""
    fences = quartiles(df, column).select(*_fences(iqr_factor)).toDF("_low", "_high")
    low, high = col("_low"), col("_high")
    is_low_outlier = col(column) < low
    return (
        with_summary(df, fences)
        .where(is_low_outlier | (col(column) > high))
        .select(
            *df.columns,
            when(is_low_outlier, "low").otherwise("high").alias("side"),
            when(is_low_outlier, low).otherwise(high).cast("double").alias("fence"),
        )
    )


def histograms(df: DataFrame, measures: Mapping[str, str], bins: int = 5) -> DataFrame:
    """Compute equal-width histograms: `measure`, `bin` (1-based), `lower_edge`, `upper_edge` and `count`.

    `measures` maps names to numeric columns, which are rounded to six decimal places. The bins span
    each measure's range, padded by 0.5 on each side if the measure is constant. Only the last bin
    includes its upper edge. Empty bins are included in the output.
    """
    if bins < 1:
        raise ValueError(f"a histogram needs at least one bin, got {bins}")
    decimals = df.select(
        *(
            col(column).cast("decimal(30,6)").alias(name)
            for name, column in measures.items()
        )
    )
    counts = value_counts(
        decimals.unpivot([], list(measures), "measure", "value"), "value", ["measure"]
    )
    margin = when(F.min("value") == F.max("value"), Decimal("0.5")).otherwise(
        Decimal("0.0")
    )
    ranges = counts.groupBy("measure").agg(
        (F.min("value") - margin).alias("start"),
        (F.max("value") - F.min("value") + margin * 2).alias("width"),
    )
    start, width = (col(name).cast("decimal(30,6)") for name in ("start", "width"))
    bin_number = least(
        call_function("div", (col("value") - start) * bins, width) + 1, lit(bins)
    )
    # Safe to broadcast: `ranges` has one row per measure.
    binned = (
        counts.join(broadcast(ranges), "measure")
        .withColumn("bin", bin_number.cast("int"))
        .drop("value")
    )
    empty_bins = ranges.withColumns(
        {"bin": explode(sequence(lit(1), lit(bins))), "count": lit(0)}
    )

    def get_bin_edge(index: Column) -> Column:
        return (start * bins + width * index.cast("decimal(6,0)")).cast("double") / bins

    return (
        binned.unionByName(empty_bins)
        .groupBy("measure", "bin", "start", "width")
        .agg(F.sum("count").alias("count"))
        .select(
            "measure",
            "bin",
            get_bin_edge(col("bin") - 1).alias("lower_edge"),
            get_bin_edge(col("bin")).alias("upper_edge"),
            "count",
        )
    )
