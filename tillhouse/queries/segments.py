"""Queries for recency-based customer statuses and segments."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.operators import segments
from tillhouse.operators.dedup import dedup_events
from tillhouse.queries import shared_sql as sql
from tillhouse.sources.datasets import read_events


def classify_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's first and last event times and their status as of the latest event in the dataset."""
    return segments.classify_customers(read_events(spark, data_dir))


CLASSIFY_CUSTOMERS_SQL = (
    f"SELECT * EXCLUDE (purchases, spend) FROM {sql.classified('shop_events')}"
)


def user_activity_span(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's first and last event times across all event types."""
    return segments.user_activity_span(read_events(spark, data_dir))


USER_ACTIVITY_SPAN_SQL = (
    f"SELECT user_id, first_time, last_time FROM ({CLASSIFY_CUSTOMERS_SQL})"
)


def latest_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's activity span along with the latest event time in the dataset."""
    return segments.latest_activity(read_events(spark, data_dir))


LATEST_ACTIVITY_SQL = f"SELECT user_id, first_time, last_time, latest_time FROM ({CLASSIFY_CUSTOMERS_SQL})"


def status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the user count and segment for each status."""
    return segments.status_counts(classify_customers(spark, data_dir))


STATUS_COUNTS_SQL = f"SELECT status, count(*) AS users, segment FROM ({CLASSIFY_CUSTOMERS_SQL}) GROUP BY ALL"


def segment_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count users in the new, loyal and inactive segments."""
    return segments.segment_totals(status_counts(spark, data_dir))


SEGMENT_TOTALS_SQL = (
    f"SELECT segment, count(*) AS users FROM ({CLASSIFY_CUSTOMERS_SQL}) GROUP BY 1"
)


def customer_segment_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report user counts per status and segment, with statuses ranked by user count."""
    return segments.segment_report(status_counts(spark, data_dir))


CUSTOMER_SEGMENT_REPORT_SQL = f"""
SELECT *, sum(users) OVER (PARTITION BY segment)::bigint AS segment_users,
    dense_rank() OVER (ORDER BY users)::int AS size_cluster
FROM ({STATUS_COUNTS_SQL})
"""


def segment_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute user and buyer counts, revenue and median spend per status from deduplicated events."""
    return segments.segment_revenue(
        dedup_events(read_events(spark, data_dir).drop("user_session"))
    )


SEGMENT_REVENUE_SQL = f"""
SELECT status, count(*) AS users, count(*) FILTER (purchases > 0) AS buyers, sum(spend)::decimal(29,2) AS revenue,
    median(spend::double) FILTER (purchases > 0) AS median_spend
FROM {sql.classified(sql.deduplicated(sql.EVENTS_SQL))} GROUP BY 1
"""


def status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count user status transitions between consecutive month ends."""
    return segments.status_transitions(read_events(spark, data_dir))


STATUS_TRANSITIONS_SQL = f"""
WITH ends AS (SELECT {sql.MONTH} AS month, max(event_time) AS latest_time FROM shop_events GROUP BY 1),
spans AS (
    SELECT month, latest_time, user_id, min(event_time) AS first_time, max(event_time) AS last_time
    FROM ends JOIN shop_events ON event_time <= latest_time GROUP BY ALL)
SELECT month, previous_status, status, count(*) AS users
FROM (
    SELECT month, {sql.STATUS} AS status, lag(status) OVER (PARTITION BY user_id ORDER BY month) AS previous_status
    FROM spans)
GROUP BY ALL
"""
