"""Queries for user retention and repeat purchases."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.operators import retention
from tillhouse.queries import shared_sql as sql
from tillhouse.queries.inputs import read_purchases
from tillhouse.sources.datasets import read_events


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly retention and revenue for buyer cohorts defined by first purchase month."""
    return retention.cohort_retention(read_purchases(spark, data_dir))


COHORT_RETENTION_SQL = f"""
WITH sold AS (
    SELECT *, min({sql.MONTH}) OVER (PARTITION BY user_id) AS cohort,
        date_diff('month', cohort, {sql.MONTH}) AS months_since
    FROM {sql.KNOWN_PURCHASES_SQL}),
grid AS (
    SELECT *, unnest(range(date_diff('month', cohort, (SELECT max({sql.MONTH}) FROM sold)) + 1))::int AS months_since
    FROM (SELECT cohort, count(DISTINCT user_id) AS cohort_size FROM sold GROUP BY 1))
SELECT cohort, grid.months_since, cohort_size, count(DISTINCT user_id) AS buyers, {sql.REVENUE} AS revenue,
    buyers / cohort_size AS retention
FROM grid LEFT JOIN sold USING (cohort, months_since) GROUP BY 1, 2, 3
"""


def new_and_returning_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily buyer counts and revenue, split into new and returning buyers."""
    return retention.new_and_returning_buyers(read_purchases(spark, data_dir))


NEW_AND_RETURNING_BUYERS_SQL = f"""
SELECT day, count(DISTINCT user_id) FILTER (is_new) AS new_buyers,
    count(DISTINCT user_id) FILTER (NOT is_new) AS returning_buyers,
    coalesce(sum(price) FILTER (is_new), 0)::decimal(29,2) AS new_revenue,
    coalesce(sum(price) FILTER (NOT is_new), 0)::decimal(29,2) AS returning_revenue,
    sum(new_buyers) OVER (ORDER BY day)::bigint AS buyers_to_date
FROM (
    SELECT *, {sql.DAY} AS day, day = min(day) OVER (PARTITION BY user_id) AS is_new FROM {sql.KNOWN_PURCHASES_SQL})
GROUP BY 1
"""


def rolling_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count active users per day and over the rolling 30-, 60- and 90-day windows ending on that day."""
    return retention.rolling_active_users(read_events(spark, data_dir))


ROLLING_ACTIVE_USERS_SQL = f"""
WITH active AS (SELECT DISTINCT user_id, {sql.DAY} AS seen FROM shop_events),
days AS (SELECT unnest(generate_series(min(seen), max(seen), INTERVAL 1 DAY))::date AS day FROM active)
SELECT day, count(DISTINCT user_id) FILTER (day = seen) AS active_1,
    count(DISTINCT user_id) FILTER (day - seen < 30) AS active_30,
    count(DISTINCT user_id) FILTER (day - seen < 60) AS active_60, count(DISTINCT user_id) AS active_90
FROM days LEFT JOIN active ON seen BETWEEN day - 89 AND day GROUP BY 1
"""


def repurchase_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the days between buyers' consecutive purchase dates, grouped by purchase number."""
    return retention.repurchase_intervals(read_purchases(spark, data_dir))


REPURCHASE_INTERVALS_SQL = f"""
SELECT purchase_number, count(*) AS buyers, avg(gap) AS mean_gap_days, median(gap) AS median_gap_days,
    count(*) FILTER (gap <= 30) AS within_30_days
FROM (
    SELECT row_number() OVER history::int AS purchase_number, day - lag(day) OVER history AS gap
    FROM (SELECT DISTINCT user_id, {sql.DAY} AS day FROM {sql.KNOWN_PURCHASES_SQL})
    WINDOW history AS (PARTITION BY user_id ORDER BY day))
WHERE purchase_number > 1 GROUP BY 1
"""
