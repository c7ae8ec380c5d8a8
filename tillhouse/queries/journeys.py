"""Queries for sessions, cart abandonment, conversion funnels and identity resolution."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.operators import identity, journeys
from tillhouse.queries import shared_sql as sql
from tillhouse.sources.datasets import read_events, read_items


def session_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each session's time range, user and product counts, event counts by type and revenue."""
    return journeys.session_summary(read_events(spark, data_dir))


SESSION_SUMMARY_SQL = f"""
SELECT user_session, min(event_time) AS start_time, max(event_time) AS end_time, count(*) AS event_rows,
    count(DISTINCT user_id) AS users, count(DISTINCT product_id) AS products,
    count(*) FILTER (event_type = 'view') AS views, count(*) FILTER (event_type = 'cart') AS carts,
    count(*) FILTER (event_type = 'purchase') AS purchases, {sql.PURCHASE_REVENUE} AS revenue
FROM shop_events WHERE user_session IS NOT NULL GROUP BY 1
"""


def abandoned_carts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return products that users added to their cart and then neither purchased nor removed."""
    return journeys.abandoned_carts(read_events(spark, data_dir))


ABANDONED_CARTS_SQL = """
SELECT user_id, product_id, cart_time, max(price) FILTER (event_type = 'cart') AS price,
    count(*) FILTER (event_type = 'view' AND event_time > cart_time) > 0 AS viewed_again,
    (((SELECT epoch_us(max(event_time)) FROM shop_events) - epoch_us(cart_time)) // 86400000000)::int AS idle_days
FROM (
    SELECT *, max(event_time) FILTER (event_type = 'cart') OVER (PARTITION BY user_id, product_id) AS cart_time
    FROM shop_events WHERE user_id IS NOT NULL AND product_id IS NOT NULL)
WHERE event_time >= cart_time
GROUP BY 1, 2, 3 HAVING count(*) FILTER (event_type IN ('purchase', 'remove_from_cart')) = 0
"""


def brand_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute same-session view-to-cart and cart-to-purchase conversion rates per brand."""
    return journeys.brand_funnel(
        read_events(spark, data_dir), read_items(spark, data_dir)
    )


BRAND_FUNNEL_SQL = f"""
WITH viewed AS (
    SELECT *, min(event_time) FILTER (event_type = 'view') OVER (PARTITION BY user_session, product_id) AS first_view
    FROM shop_events WHERE user_session IS NOT NULL AND product_id IS NOT NULL),
steps AS (
    SELECT product_id, min(event_time) FILTER (event_type = 'cart') AS first_cart,
        max(event_time) FILTER (event_type = 'purchase') AS last_purchase
    FROM viewed WHERE event_time >= first_view GROUP BY user_session, product_id)
SELECT brand, count(*) AS journeys, count(first_cart) AS carted,
    count(*) FILTER (last_purchase >= first_cart) AS purchased,
    carted / journeys AS cart_rate, purchased / nullif(carted, 0) AS purchase_rate
FROM {sql.enriched("steps")} GROUP BY 1
"""


def link_users_by_session(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of user IDs linked by shared sessions, such as households."""
    return identity.link_users_by_session(read_events(spark, data_dir))


LINK_USERS_BY_SESSION_SQL = """
WITH RECURSIVE members AS (SELECT DISTINCT user_id, user_session FROM shop_events WHERE user_id IS NOT NULL),
links AS (SELECT DISTINCT a.user_id AS here, b.user_id AS there FROM members a JOIN members b USING (user_session)),
reach AS (
    SELECT user_id, user_id AS here FROM members
    UNION SELECT user_id, there FROM reach JOIN links USING (here))
SELECT user_id, min(here) AS group_id, count(DISTINCT here) AS group_size FROM reach GROUP BY 1
"""
