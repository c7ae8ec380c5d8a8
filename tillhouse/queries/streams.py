"""Backfill streaming jobs by replaying a table as out-of-order micro-batches, with restarts in between."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from tillhouse.ml.online import CLUSTER_HISTORY
from tillhouse.plans import summaries
from tillhouse.plans.loading import LOADED_LINES
from tillhouse.queries import shared_sql as sql
from tillhouse.sources.datasets import (
    read_delivery,
    read_events,
    read_items,
    read_table,
)
from tillhouse.sources.store import TableStore
from tillhouse.streaming import jobs
from tillhouse.streaming.replay import replay


def _backfill(
    df: DataFrame, job: Callable[..., DataStreamWriter], output_table: str, **options
) -> DataFrame:
    store = TableStore.temporary(df.sparkSession)
    replay(df, lambda stream: job(stream, store, **options))
    return store.read(output_table)


def _read_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_events(spark, data_dir).select(*jobs.ACTIVITY_COLUMNS)


def stream_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest monthly CSV lines as a stream, returning valid rows and quarantining invalid ones."""
    return _backfill(
        read_table(spark, data_dir, "event_csv_lines"), jobs.csv_ingest, LOADED_LINES
    )


STREAM_CSV_INGEST_SQL = f"""
SELECT * EXCLUDE (problem) FROM {sql.JUDGED_EVENT_LINES_SQL} WHERE file_name LIKE 'data_202%.csv' AND problem IS NULL
"""


def stream_remove_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the event stream, correcting the output when late events change a group of duplicates."""
    return _backfill(
        read_events(spark, data_dir), jobs.remove_duplicates, jobs.UNIQUE_EVENTS
    )


STREAM_REMOVE_DUPLICATES_SQL = f"SELECT * FROM {sql.deduplicated(sql.EVENTS_SQL)}"


def stream_enrich_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich the delivery's events with category and brand as they arrive."""
    items = read_items(spark, data_dir)
    return _backfill(
        read_delivery(spark, data_dir), jobs.enrich, jobs.ENRICHED_EVENTS, items=items
    )


STREAM_ENRICH_EVENTS_SQL = (
    f"SELECT * EXCLUDE (source_table) FROM {sql.enriched('new_events')}"
)


def stream_hourly_event_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally compute the hourly count and share of each event type."""
    events = read_events(spark, data_dir).select("event_time", "event_type")
    return _backfill(events, jobs.hourly_event_mix, jobs.HOURLY_MIX)


STREAM_HOURLY_EVENT_MIX_SQL = """
SELECT date_trunc('hour', event_time) AS hour_start, event_type, count(*) AS event_count,
    event_count / sum(event_count) OVER (PARTITION BY hour_start) AS share
FROM shop_events GROUP BY 1, 2
"""


def stream_daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally compute daily purchases, revenue, exact distinct buyer count and spend per buyer."""
    return _backfill(
        _read_activity(spark, data_dir), jobs.daily_sales, summaries.DAILY_SALES
    ).drop("version")


STREAM_DAILY_SALES_SQL = f"SELECT * FROM {sql.daily_sales('shop_events')}"


def stream_customer_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally compute each user's recency status."""
    users = _backfill(
        _read_activity(spark, data_dir), jobs.customer_status, summaries.USER_SUMMARY
    )
    return users.select("user_id", "first_time", "last_time", "status")


STREAM_CUSTOMER_STATUS_SQL = f"SELECT user_id, first_time, last_time, status FROM {sql.classified('shop_events')}"


def stream_user_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each user's event stream into visits, splitting on inactivity gaps longer than 30 minutes."""
    return _backfill(
        _read_activity(spark, data_dir), jobs.user_visits, summaries.VISITS
    )


STREAM_USER_VISITS_SQL = f"""
WITH marked AS (
    SELECT *, event_time - lag(event_time) OVER (PARTITION BY user_id ORDER BY event_time) AS pause
    FROM shop_events WHERE user_id IS NOT NULL),
numbered AS (
    SELECT *, count(*) FILTER (pause > INTERVAL 30 MINUTE) OVER (PARTITION BY user_id ORDER BY event_time) AS visit
    FROM marked)
SELECT user_id, min(event_time) AS start_time, max(event_time) AS end_time, count(*) AS event_rows,
    count(*) FILTER (event_type = 'purchase') AS purchases, {sql.PURCHASE_REVENUE} AS revenue
FROM numbered GROUP BY user_id, visit
"""


def stream_cart_to_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each purchase to its latest cart event in the preceding 24 hours, regardless of arrival order."""
    events = read_events(spark, data_dir).drop("price", "user_session")
    return _backfill(events, jobs.cart_to_purchase, summaries.CART_MATCHES)


STREAM_CART_TO_PURCHASE_SQL = f"""
SELECT p.user_id, p.product_id, p.event_time AS purchase_time, max(c.event_time) AS cart_time,
    epoch_us(purchase_time) - epoch_us(cart_time) AS wait_micros
FROM {sql.KNOWN_PURCHASES_SQL} p
LEFT JOIN shop_events c ON c.event_type = 'cart' AND c.user_id = p.user_id AND c.product_id = p.product_id
    AND c.event_time BETWEEN p.event_time - INTERVAL 24 HOUR AND p.event_time
WHERE p.product_id IS NOT NULL GROUP BY 1, 2, 3
"""


def stream_cluster_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sizes, centroids and feature scaling of five buyer clusters after each training batch."""
    return _backfill(
        _read_activity(spark, data_dir), jobs.buyer_clusters, CLUSTER_HISTORY
    )
