"""Sort keys and order-preserving buckets for use in aggregations."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import floor, isnull, log1p, signum

_BUCKETS_PER_LOG_UNIT = 512


def nulls_last_fields(columns: Iterable[str]) -> list[Column]:
    """Return struct fields that sort like `ORDER BY columns NULLS LAST`.

    `min` of such a struct selects a group's first row. Unlike a window function, it is partially
    aggregated before the shuffle, so group size does not matter.
    """
    return [
        field
        for name in columns
        for field in (isnull(name).alias(f"_no_{name}"), F.col(name))
    ]


def magnitude_bucket(col: Column) -> Column:
    """Return an order-preserving, log-scale bucket index. Each bucket has a relative width of 0.2%.

    Every decimal and 64-bit integer maps to one of fewer than 100,000 buckets, regardless of
    outliers, so no scan is needed to choose the boundaries. Intended for amounts and counts,
    which have few distinct values per bucket.
    """
    value = col.cast("double")
    return floor(signum(value) * log1p(F.abs(value)) * _BUCKETS_PER_LOG_UNIT)
