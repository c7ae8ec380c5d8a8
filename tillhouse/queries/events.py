"""Queries for selecting events and summarizing the event type distribution."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.operators import alerts, events
from tillhouse.operators.dedup import BURST_KEYS, dedup_events
from tillhouse.queries import shared_sql as sql
from tillhouse.queries.inputs import read_purchases
from tillhouse.schemas import ATTRIBUTE_SCHEMA
from tillhouse.sources.datasets import read_events


def purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the user ID and price of each purchase event."""
    return read_purchases(spark, data_dir).select("user_id", "price")


PURCHASES_SQL = f"SELECT user_id, price FROM {sql.PURCHASE_EVENTS_SQL}"


def purchases_between(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return purchases in the reporting period, October 2022 to February 2023."""
    return events.purchases_between(read_events(spark, data_dir))


PURCHASES_BETWEEN_SQL = f"SELECT * FROM {sql.PERIOD_PURCHASES_SQL}"


def add_columns_if_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align events with the warehouse schema by adding missing product attributes as null columns."""
    return events.add_columns_if_missing(read_events(spark, data_dir), ATTRIBUTE_SCHEMA)


ADD_COLUMNS_IF_MISSING_SQL = f"""
SELECT *, NULL::bigint AS category_id, NULL::text AS category_code, NULL::text AS brand FROM {sql.EVENTS_SQL}
"""


def calendar_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return events with day, month and month name columns added."""
    return events.calendar_columns(read_events(spark, data_dir))


CALENDAR_COLUMNS_SQL = f"""
SELECT *, {sql.DAY} AS day, {sql.MONTH} AS month, strftime(event_time, '%b') AS month_name FROM {sql.EVENTS_SQL}
"""


def ordered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all events sorted by event time, with nulls last."""
    return events.sort_nulls_last(read_events(spark, data_dir), ["event_time"])


ORDERED_SQL = f"SELECT * FROM {sql.EVENTS_SQL} ORDER BY event_time"


def event_type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per event type."""
    return events.event_type_counts(read_events(spark, data_dir))


EVENT_TYPE_COUNTS_SQL = (
    "SELECT event_type, count(*) AS event_count FROM shop_events GROUP BY 1"
)


def event_type_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each event type's row count and percentage of all rows."""
    return events.event_type_shares(read_events(spark, data_dir))


EVENT_TYPE_SHARES_SQL = f"""
SELECT *, ((event_count * 10000 // sum(event_count) OVER () + 5) // 10 * 0.1)::decimal(4,1) AS share_pct
FROM ({EVENT_TYPE_COUNTS_SQL})
"""


def event_type_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each event type's count, percentage and rank for the pie chart, sorted by descending count."""
    return events.event_type_report(read_events(spark, data_dir))


EVENT_TYPE_REPORT_SQL = f"""
SELECT *, rank() OVER (ORDER BY event_count DESC)::int AS count_rank FROM ({EVENT_TYPE_SHARES_SQL})
ORDER BY event_count DESC
"""


def daily_volume_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count deduplicated events per type and day, flagging anomalies against the day-of-week baseline."""
    return alerts.daily_volume_alerts(
        dedup_events(read_events(spark, data_dir).select("event_time", *BURST_KEYS))
    )


DAILY_VOLUME_ALERTS_SQL = f"""
WITH kept AS (SELECT event_type, {sql.DAY} AS day FROM {sql.deduplicated(sql.EVENTS_SQL)}),
calendar AS (SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::date AS day FROM kept),
counts AS (
    SELECT event_type, day, count(*) - 1 AS event_count
    FROM (FROM kept UNION ALL FROM (SELECT DISTINCT event_type FROM kept), calendar) GROUP BY ALL)
SELECT *, CASE WHEN count(*) OVER earlier >= 4 THEN median(event_count) OVER earlier END AS expected,
    CASE WHEN abs(event_count - expected) <= greatest(10, expected / 2) THEN 'normal'
        WHEN event_count > expected THEN 'high' WHEN event_count < expected THEN 'low' END AS alert
FROM counts
WINDOW earlier AS (PARTITION BY event_type, dayofweek(day) ORDER BY day ROWS BETWEEN 8 PRECEDING AND 1 PRECEDING)
"""
