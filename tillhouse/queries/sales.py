"""Queries for sales over time, by brand and by category."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.ml.forecast import forecast_revenue
from tillhouse.operators import events, sales
from tillhouse.operators.catalog import enrich_events
from tillhouse.operators.dedup import dedup_events
from tillhouse.queries import shared_sql as sql
from tillhouse.queries.events import purchases_between
from tillhouse.queries.inputs import read_purchases
from tillhouse.sources.datasets import read_events, read_items

_PERIOD_DAYS_SQL = sql.daily_sales(sql.PERIOD_PURCHASES_SQL)


def daily_purchase_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count purchase events per day in the reporting period."""
    return sales.daily_purchase_count(purchases_between(spark, data_dir))


DAILY_PURCHASE_COUNT_SQL = f"SELECT day, purchase_rows FROM {_PERIOD_DAYS_SQL}"


def daily_distinct_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily revenue and distinct buyer counts for the reporting period."""
    return sales.daily_distinct_customers(purchases_between(spark, data_dir))


DAILY_DISTINCT_CUSTOMERS_SQL = f"SELECT day, revenue, buyers FROM {_PERIOD_DAYS_SQL}"


def daily_spend_per_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily revenue per buyer for the reporting period."""
    return sales.daily_spend_per_customer(purchases_between(spark, data_dir))


DAILY_SPEND_PER_CUSTOMER_SQL = f"SELECT day, spend_per_buyer FROM {_PERIOD_DAYS_SQL}"


def monthly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly revenue for the reporting period, both unscaled and in millions."""
    return sales.monthly_sales(purchases_between(spark, data_dir))


MONTHLY_SALES_SQL = f"""
SELECT {sql.MONTH} AS month, strftime(month, '%b') AS month_name, {sql.REVENUE} AS revenue,
    revenue::double / 1e6 AS revenue_millions
FROM {sql.PERIOD_PURCHASES_SQL} GROUP BY 1
"""


def sales_trend_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report purchases, revenue, buyers and spend per buyer at daily and monthly grain for the reporting period."""
    return sales.sales_trend(purchases_between(spark, data_dir))


SALES_TREND_REPORT_SQL = f"""
SELECT grain, period, strftime(period, '%b') AS month_name, count(*) AS purchase_rows, {sql.REVENUE} AS revenue,
    revenue::double / 1e6 AS revenue_millions, count(DISTINCT user_id) AS buyers,
    revenue::double / nullif(buyers, 0) AS spend_per_buyer
FROM (
    SELECT *, unnest(['day', 'month']) AS grain, unnest([{sql.DAY}, {sql.MONTH}]) AS period
    FROM {sql.PERIOD_PURCHASES_SQL})
GROUP BY 1, 2
"""


def purchase_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reporting period's purchases with category, brand and calendar columns, sorted by event time."""
    return sales.purchase_extract(
        purchases_between(spark, data_dir), read_items(spark, data_dir)
    )


PURCHASE_EXTRACT_SQL = f"""
SELECT event_time, price, category_code, brand, user_id, {sql.DAY} AS day, {sql.MONTH} AS month,
    strftime(event_time, '%b') AS month_name
FROM {sql.enriched(sql.PERIOD_PURCHASES_SQL)} ORDER BY event_time
"""

_CLEAN_PURCHASES_SQL = f"""(
    SELECT * FROM {sql.enriched(sql.deduplicated(sql.EVENTS_SQL))} WHERE event_type = 'purchase')"""


def brand_monthly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each brand's monthly revenue, buyer count and market share from deduplicated purchases."""
    # Bursts never mix event types but can span period boundaries, so filter by type before dedup and by date after.
    purchases = read_purchases(spark, data_dir)
    period_purchases = events.purchases_between(
        dedup_events(purchases.drop("user_session"))
    )
    return sales.brand_monthly_sales(
        period_purchases, read_items(spark, data_dir), skew_like=purchases
    )


BRAND_MONTHLY_SALES_SQL = f"""
SELECT {sql.MONTH} AS month, brand, count(*) AS purchase_rows, count(DISTINCT user_id) AS buyers,
    {sql.REVENUE} AS revenue,
    revenue::double / nullif(sum(revenue) OVER (PARTITION BY month), 0)::double AS revenue_share
FROM {_CLEAN_PURCHASES_SQL} WHERE {sql.IN_PERIOD} GROUP BY 1, 2
"""


def top_products_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten products by revenue in each category, from deduplicated purchases."""
    purchases = read_purchases(spark, data_dir).drop("user_id", "user_session")
    return sales.top_products_per_category(
        dedup_events(purchases), read_items(spark, data_dir), skew_like=purchases
    )


TOP_PRODUCTS_PER_CATEGORY_SQL = f"""
SELECT category_id, row_number() OVER (PARTITION BY category_id ORDER BY revenue DESC, product_id)::int AS place,
    product_id, brand, purchase_rows, revenue
FROM (
    SELECT category_id, product_id, brand, count(*) AS purchase_rows, {sql.REVENUE} AS revenue
    FROM {_CLEAN_PURCHASES_SQL} WHERE product_id IS NOT NULL GROUP BY ALL)
QUALIFY place <= 10
"""


def category_sales_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up purchases, buyers and revenue at every level of the category hierarchy."""
    return sales.category_sales_rollup(
        read_purchases(spark, data_dir), read_items(spark, data_dir)
    )


CATEGORY_SALES_ROLLUP_SQL = f"""
SELECT depth::int AS depth, CASE WHEN depth > 0 THEN array_to_string(levels[1:depth], '.') END AS path,
    count(*) AS purchase_rows, count(DISTINCT user_id) AS buyers, {sql.REVENUE} AS revenue
FROM (
    SELECT *, string_split(category_code, '.') AS levels, unnest(range(coalesce(len(levels), 1) + 1)) AS depth
    FROM {sql.enriched(sql.PURCHASE_EVENTS_SQL)})
GROUP BY 1, 2
"""


def product_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct each product's price history from event prices, with one row per price period."""
    return sales.product_price_history(read_events(spark, data_dir))


PRODUCT_PRICE_HISTORY_SQL = f"""
WITH closing AS (
    SELECT product_id, {sql.DAY} AS day, last(price ORDER BY event_time, price) AS price
    FROM shop_events WHERE product_id IS NOT NULL AND price IS NOT NULL GROUP BY 1, 2),
runs AS (
    SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY day)
        - row_number() OVER (PARTITION BY product_id, price ORDER BY day) AS run
    FROM closing)
SELECT product_id, min(day) AS first_day, max(day) AS last_day, count(*) AS observed_days, price,
    lag(price) OVER (PARTITION BY product_id ORDER BY first_day) AS previous_price
FROM runs GROUP BY product_id, price, run
"""


def forecast_brand_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast brand revenue for the four weeks after the reporting period, using trend and weekly seasonality."""
    purchases = purchases_between(spark, data_dir).select(
        "event_time", "product_id", "price"
    )
    enriched_purchases = enrich_events(purchases, read_items(spark, data_dir))
    return forecast_revenue(
        enriched_purchases,
        "brand",
        events.PERIOD_START.date(),
        events.PERIOD_END.date(),
    )


FORECAST_BRAND_REVENUE_SQL = f"""
WITH sold AS (SELECT brand, {sql.DAY} - DATE '2022-10-01' AS x, price FROM {sql.enriched(sql.PERIOD_PURCHASES_SQL)}),
days AS (
    SELECT brand, x, sum(price)::double AS y
    FROM (FROM sold UNION ALL SELECT brand, unnest(range(151)), 0 FROM (SELECT DISTINCT brand FROM sold))
    GROUP BY 1, 2),
centred AS (
    SELECT *, avg(x) OVER weekday AS mean_x, avg(y) OVER weekday AS mean_y FROM days
    WINDOW weekday AS (PARTITION BY brand, x % 7)),
fitted AS (
    SELECT brand, x + 28 AS ahead,
        mean_y + regr_slope(y - mean_y, x - mean_x) OVER (PARTITION BY brand) * (ahead - mean_x) AS value
    FROM centred)
SELECT brand, DATE '2022-10-01' + ahead::int AS day, if(abs(value) > 1e-9, value, 0) AS forecast
FROM fitted WHERE ahead >= 151
"""
