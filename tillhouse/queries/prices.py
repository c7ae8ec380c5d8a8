"""Queries for purchase price distributions."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.operators import distributions, spending
from tillhouse.operators.catalog import enrich_events
from tillhouse.plans import analyses
from tillhouse.queries import shared_sql as sql
from tillhouse.queries.inputs import read_purchases
from tillhouse.sources.datasets import read_events, read_items


def _with_fences(relation: str, partition_clause: str = "") -> str:
    """Build a subquery that adds per-partition quartiles and IQR fences to rows with a non-null `value`."""
    return f"""(
    SELECT *, quantile_cont(value, 0.25) OVER box AS q1, quantile_cont(value, 0.5) OVER box AS q2,
        quantile_cont(value, 0.75) OVER box AS q3, q1 - 1.5 * (q3 - q1) AS low, q3 + 1.5 * (q3 - q1) AS high,
        value BETWEEN low - 0.000000000001 AND high + 0.000000000001 AS inside
    FROM (SELECT * REPLACE (value::decimal(32,14) AS value) FROM {relation} WHERE value IS NOT NULL)
    WINDOW box AS ({partition_clause}))"""


_BOX_AGGREGATES = """count(*) AS n, avg(value) AS mean, stddev_samp(value) AS std, min(value)::double AS min_value,
    min(q1)::double AS q1, min(q2)::double AS median, min(q3)::double AS q3, max(value)::double AS max_value,
    least(min(q1), min(value) FILTER (inside))::double AS whisker_low,
    greatest(min(q3), max(value) FILTER (inside))::double AS whisker_high,
    min(q2) - 1.57 / sqrt(n) * min(q3 - q1) AS notch_low, min(q2) + 1.57 / sqrt(n) * min(q3 - q1) AS notch_high,
    count(*) FILTER (NOT inside) AS outliers"""
_FENCED_PRICES_SQL = _with_fences(
    f"(SELECT *, price AS value FROM {sql.PURCHASE_EVENTS_SQL})"
)


def box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics for purchase prices."""
    return distributions.box_stats(read_purchases(spark, data_dir), "price")


BOX_STATS_SQL = f"SELECT {_BOX_AGGREGATES} FROM {_FENCED_PRICES_SQL}"


def describe_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, mean, standard deviation, min, max and exact quartiles of purchase prices."""
    return distributions.describe(read_purchases(spark, data_dir), "price")


DESCRIBE_PRICES_SQL = (
    f"SELECT n, mean, std, min_value, q1, median, q3, max_value FROM ({BOX_STATS_SQL})"
)


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return purchases whose price falls outside the IQR fences."""
    return analyses.price_outliers(read_events(spark, data_dir))


PRICE_OUTLIERS_SQL = f"""
SELECT event_time, product_id, user_id, price, if(value < low, 'low', 'high') AS side,
    if(value < low, low, high)::double AS fence
FROM {_FENCED_PRICES_SQL} WHERE NOT inside
"""


def category_price_boxes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics for purchase prices per category."""
    purchases = read_purchases(spark, data_dir).select("product_id", "price")
    stats = distributions.box_stats(
        enrich_events(purchases, read_items(spark, data_dir)), "price", ["category_id"]
    )
    return stats.select(
        "category_id",
        "n",
        "q1",
        "median",
        "q3",
        "whisker_low",
        "whisker_high",
        "outliers",
    )


_CATEGORY_PRICES_SQL = (
    f"(SELECT category_id, price AS value FROM {sql.enriched(sql.PURCHASE_EVENTS_SQL)})"
)
CATEGORY_PRICE_BOXES_SQL = f"""
SELECT category_id, n, q1, median, q3, whisker_low, whisker_high, outliers
FROM (SELECT category_id, {_BOX_AGGREGATES} FROM {_with_fences(_CATEGORY_PRICES_SQL, "PARTITION BY category_id")} GROUP BY 1)
"""


def user_mean_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each buyer's mean price per purchased item."""
    return spending.user_mean_price(read_purchases(spark, data_dir))


USER_MEAN_PRICE_SQL = f"""
SELECT user_id, count(*) AS priced_purchases, {sql.REVENUE} AS spend, avg(price) AS mean_price
FROM {sql.KNOWN_PURCHASES_SQL} WHERE price IS NOT NULL GROUP BY 1
"""


def users_in_price_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return buyers whose mean price is between 28 and 43, inclusive."""
    return spending.users_in_price_band(user_mean_price(spark, data_dir))


USERS_IN_PRICE_BAND_SQL = f"""
SELECT * FROM ({USER_MEAN_PRICE_SQL}) WHERE spend BETWEEN 28 * priced_purchases AND 43 * priced_purchases
"""


def user_price_box(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics for per-buyer mean prices between 28 and 43, inclusive."""
    return spending.user_price_box(read_purchases(spark, data_dir))


USER_PRICE_BOX_SQL = f"""
SELECT {_BOX_AGGREGATES} FROM {_with_fences(f"(SELECT mean_price AS value FROM ({USERS_IN_PRICE_BAND_SQL}))")}
"""


def price_distribution_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report box plot and summary statistics for both purchase prices and per-buyer mean prices."""
    return spending.price_distribution_report(read_purchases(spark, data_dir))


PRICE_DISTRIBUTION_REPORT_SQL = f"""
SELECT 'price' AS subject, * FROM ({BOX_STATS_SQL}) UNION ALL SELECT 'user_mean', * FROM ({USER_PRICE_BOX_SQL})
"""
