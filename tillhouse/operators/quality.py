"""Data quality reports on loaded events and items."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from tillhouse.functions.money import total
from tillhouse.functions.times import SECOND, month_of, time_bucket_index
from tillhouse.operators.catalog import count_non_null_attributes
from tillhouse.operators.events import purchase_price
from tillhouse.operators.grouping import RANGE_ID, Ranges
from tillhouse.schemas import ATTRIBUTES, EVENT_COLUMNS

VALID_STATUS = "good"

_SPAN = 300 * SECOND
_NULL_COUNTS = {
    "null_types": "event_type",
    "null_products": "product_id",
    "null_prices": "price",
    "null_users": "user_id",
    "null_sessions": "user_session",
}


def control_totals() -> list[Column]:
    """Return aggregate expressions for reconciling a stored event table with its source."""
    return [
        count("event_time").alias("row_count"),
        count_distinct("user_id").alias("users"),
        total("price").alias("price_total"),
        F.min("event_time").alias("first_time"),
        F.max("event_time").alias("last_time"),
    ]


def validation_status_counts(parsed_lines: DataFrame) -> DataFrame:
    """Return the line count and first line number for each file and validation status."""
    return parsed_lines.groupBy(
        "file_name", coalesce("problem", lit(VALID_STATUS)).alias("verdict")
    ).agg(count("*").alias("line_count"), F.min("line_no").alias("first_line_no"))


def source_table_profile(events: DataFrame) -> DataFrame:
    """Profile each `source_table` for duplicates, nulls, non-positive prices and rows before its most common month."""
    occurrences = col("count")
    metrics = {
        "row_count": occurrences,
        "distinct_rows": lit(1),
        **{
            name: occurrences * isnull(column).cast("int")
            for name, column in _NULL_COUNTS.items()
        },
        "nonpositive_prices": when(col("price") <= 0, occurrences).otherwise(0),
    }
    bucketed = events.withColumn("_span", time_bucket_index(col("event_time"), _SPAN))
    monthly_metrics = (
        Ranges.of(bucketed, "_span")
        .aggregate(
            bucketed,
            lambda df: df.groupBy(*EVENT_COLUMNS, "source_table", RANGE_ID).count(),
        )
        .groupBy("source_table", month_of("event_time").alias("month"))
        .agg(*(F.sum(metric).alias(name) for name, metric in metrics.items()))
    )
    main_month = F.max(struct("row_count", "month")).over(
        Window.partitionBy("source_table")
    )["month"]
    late_rows = when(col("month") < col("main_month"), col("row_count")).otherwise(0)
    return (
        monthly_metrics.withColumn("main_month", main_month)
        .groupBy("source_table")
        .agg(
            *(F.sum(name).alias(name) for name in metrics),
            F.max("main_month").alias("main_month"),
            F.sum(late_rows).alias("late_rows"),
        )
    )


def catalog_conflicts(items: DataFrame, events: DataFrame) -> DataFrame:
    """Return product attributes with conflicting catalog values and the number of affected events."""
    normalized = items.where(isnotnull("product_id")).withColumn(
        "category_id", col("category_id").cast("string")
    )
    conflicts = (
        normalized.unpivot("product_id", list(ATTRIBUTES), "attribute", "value")
        .groupBy("product_id", "attribute")
        .agg(
            count_distinct("value").alias("distinct_values"),
            count("*").alias("catalog_rows"),
        )
        .where(col("distinct_values") > 1)
    )
    event_counts = events.groupBy("product_id").agg(count("*").alias("event_rows"))
    return conflicts.join(event_counts, "product_id", "left").fillna({"event_rows": 0})


def enrichment_coverage(events: DataFrame, items: DataFrame) -> DataFrame:
    """Return monthly event counts, product counts and revenue by catalog attribute completeness."""
    # Pre-aggregate to one row per product and month so that hot products do not skew the join.
    product_months = events.groupBy(
        "product_id", month_of("event_time").alias("month")
    ).agg(count("*").alias("event_rows"), total(purchase_price()).alias("revenue"))
    completeness = items.groupBy("product_id").agg(
        F.max(count_non_null_attributes()).alias("filled")
    )
    outcome = (
        when(isnull("product_id"), "no_product")
        .when(isnull("filled"), "unlisted")
        .when(col("filled") == 0, "empty")
        .when(col("filled") < len(ATTRIBUTES), "partial")
        .otherwise("complete")
    )
    return (
        product_months.join(completeness, "product_id", "left")
        .groupBy("month", outcome.alias("outcome"))
        .agg(
            F.sum("event_rows").alias("event_rows"),
            count("product_id").alias("products"),
            total("revenue").alias("revenue"),
        )
        .withColumn(
            "row_share",
            col("event_rows") / F.sum("event_rows").over(Window.partitionBy("month")),
        )
    )
