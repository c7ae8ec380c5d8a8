"""Purchase frequency and spend queries."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.operators import baskets, spending
from tillhouse.queries import shared_sql as sql
from tillhouse.queries.inputs import read_purchases


def user_purchase_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the items purchased by each user."""
    return spending.user_purchase_counts(read_purchases(spark, data_dir))


USER_PURCHASE_COUNTS_SQL = (
    f"SELECT user_id, count(*) AS purchases FROM {sql.PURCHASE_EVENTS_SQL} GROUP BY 1"
)


def user_frequency_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return purchase count and total spend for users with spend below 225 and at most 40 purchases."""
    return spending.user_frequency_monetary(read_purchases(spark, data_dir))


USER_FREQUENCY_SPEND_SQL = f"""
SELECT user_id, count(*) AS purchase_count, sum(price)::decimal(29,2) AS total_spending
FROM {sql.PURCHASE_EVENTS_SQL} GROUP BY 1 HAVING total_spending < 225 AND purchase_count <= 40
"""


def frequency_spend_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute five-bin histograms of purchase count and spend for the users in `user_frequency_spend`."""
    return spending.frequency_spend_report(user_frequency_spend(spark, data_dir))


FREQUENCY_SPEND_REPORT_SQL = f"""
WITH hundredths AS (
    SELECT unnest(['frequency', 'spend']) AS measure,
        unnest([purchase_count * 100, (total_spending * 100)::hugeint]) AS value
    FROM ({USER_FREQUENCY_SPEND_SQL})),
bins AS (
    SELECT measure, if(low = high, low - 50, low) AS start, if(low = high, 100, high - low) AS width,
        unnest([1, 2, 3, 4, 5]) AS bin
    FROM (SELECT measure, min(value) AS low, max(value) AS high FROM hundredths GROUP BY 1))
SELECT measure, bin, (5 * start + width * (bin - 1)) / 500 AS lower_edge, (5 * start + width * bin) / 500 AS upper_edge,
    count(*) FILTER (5 * (value - start) >= width * (bin - 1) AND (5 * (value - start) < width * bin OR bin = 5))
        AS users
FROM bins JOIN hundredths USING (measure) GROUP BY ALL
"""


def frequency_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return only the purchase count histogram."""
    return spending.frequency_histogram(user_frequency_spend(spark, data_dir))


FREQUENCY_HISTOGRAM_SQL = f"""
SELECT * EXCLUDE (measure) FROM ({FREQUENCY_SPEND_REPORT_SQL}) WHERE measure = 'frequency'
"""


def monetary_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return only the spend histogram."""
    return spending.monetary_histogram(user_frequency_spend(spark, data_dir))


MONETARY_HISTOGRAM_SQL = f"SELECT * EXCLUDE (measure) FROM ({FREQUENCY_SPEND_REPORT_SQL}) WHERE measure = 'spend'"


def rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each buyer from 1 to 5 on recency, frequency and monetary value, ranked against all buyers."""
    return spending.rfm_scores(spending.buyer_totals(read_purchases(spark, data_dir)))


RFM_SCORES_SQL = f"""
SELECT *,
    (1 + 5 * (rank() OVER (ORDER BY last_purchase) - 1) // count(*) OVER ())::int AS r_score,
    (1 + 5 * (rank() OVER (ORDER BY purchases) - 1) // count(*) OVER ())::int AS f_score,
    (1 + 5 * (rank() OVER (ORDER BY spend) - 1) // count(*) OVER ())::int AS m_score
FROM {sql.BUYER_TOTALS_SQL}
"""


def spend_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute revenue and cumulative revenue share by buyer spend decile, starting with the top spenders."""
    return spending.spend_deciles(
        spending.buyer_totals(read_purchases(spark, data_dir))
    )


SPEND_DECILES_SQL = f"""
SELECT decile, count(*) AS buyers, min(spend) AS min_spend, max(spend) AS max_spend,
    sum(spend)::decimal(29,2) AS revenue,
    sum(revenue) OVER (ORDER BY decile)::double / nullif(sum(revenue) OVER (), 0)::double AS cumulative_share
FROM (
    SELECT spend, (1 + 10 * (row_number() OVER (ORDER BY spend DESC) - 1) // count(*) OVER ())::int AS decile
    FROM {sql.BUYER_TOTALS_SQL})
GROUP BY 1
"""


def user_basket_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each buyer's mean and maximum basket value, treating a session's purchases as one basket."""
    return baskets.user_basket_value(read_purchases(spark, data_dir))


USER_BASKET_VALUE_SQL = f"""
SELECT user_id, count(*) AS baskets, sum(pieces)::bigint AS purchase_rows, sum(value)::decimal(29,2) AS spend,
    max(value) AS largest_basket, avg(value) AS mean_basket
FROM (
    SELECT user_id, count(*) AS pieces, {sql.REVENUE} AS value FROM {sql.KNOWN_PURCHASES_SQL}
    WHERE user_session IS NOT NULL GROUP BY user_id, user_session)
GROUP BY 1
"""


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return product pairs that co-occur in at least two baskets, with their lift."""
    return baskets.products_bought_together(read_purchases(spark, data_dir))


PRODUCTS_BOUGHT_TOGETHER_SQL = f"""
WITH contents AS (
    SELECT *, count(*) OVER (PARTITION BY product_id) AS baskets
    FROM (
        SELECT DISTINCT user_id, user_session, product_id FROM {sql.KNOWN_PURCHASES_SQL}
        WHERE user_session IS NOT NULL AND product_id IS NOT NULL))
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS baskets_both,
    a.baskets AS baskets_a, b.baskets AS baskets_b,
    count(*) * (SELECT count(DISTINCT (user_id, user_session)) FROM contents) / (a.baskets * b.baskets) AS lift
FROM contents a JOIN contents b USING (user_id, user_session)
WHERE a.product_id < b.product_id GROUP BY 1, 2, 4, 5 HAVING count(*) >= 2
"""
