"""Queries for detecting, analyzing and removing duplicate events."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.operators import bursts, dedup, quality, sequence
from tillhouse.queries import shared_sql as sql
from tillhouse.queries.inputs import EVENTS, create_event_store
from tillhouse.sources.datasets import read_events, read_table
from tillhouse.sources.tables import rewrite_table


def dedup_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate events, keeping the first of each one-second burst per event type and product."""
    return dedup.dedup_events(read_events(spark, data_dir))


DEDUP_EVENTS_SQL = f"SELECT * FROM {sql.deduplicated(sql.EVENTS_SQL)}"


def remove_duplicate_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the stored event table in place and return it."""
    store = create_event_store(spark, data_dir)
    rewrite_table(store, EVENTS, dedup.dedup_events)
    return store.read(EVENTS)


REMOVE_DUPLICATE_EVENTS_SQL = DEDUP_EVENTS_SQL


def dedup_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove double clicks and retries per user and session; events from different users are never duplicates."""
    return dedup.dedup_events(read_events(spark, data_dir), dedup.SESSION_BURST_KEYS)


DEDUP_PER_USER_SQL = f"""
SELECT * FROM {sql.deduplicated(sql.EVENTS_SQL, "event_type, product_id, user_id, user_session")}
"""


def _read_event_times(
    spark: SparkSession, data_dir: str, *extra_columns: str
) -> DataFrame:
    return read_events(spark, data_dir).select(
        *dedup.BURST_KEYS, "event_time", *extra_columns
    )


def event_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each event's sequence number and time since the previous event, per event type and product."""
    gaps = sequence.event_gaps(_read_event_times(spark, data_dir, "user_id"))
    return gaps.select(
        *dedup.BURST_KEYS, "seq", "event_time", "user_id", "previous_time", "gap_micros"
    )


EVENT_GAPS_SQL = """
SELECT event_type, product_id, row_number() OVER history AS seq, event_time, user_id,
    lag(event_time) OVER history AS previous_time, epoch_us(event_time) - epoch_us(previous_time) AS gap_micros
FROM shop_events
WINDOW history AS (PARTITION BY event_type, product_id ORDER BY event_time, user_id NULLS FIRST)
"""


def event_sequence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each event's sequence number within its event type and product."""
    return sequence.event_sequence(_read_event_times(spark, data_dir))


EVENT_SEQUENCE_SQL = (
    f"SELECT event_type, product_id, event_time, seq FROM ({EVENT_GAPS_SQL})"
)


def previous_event_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the previous event's timestamp and the time elapsed since it, per event type and product."""
    return sequence.previous_event_gap(_read_event_times(spark, data_dir))


PREVIOUS_EVENT_GAP_SQL = f"SELECT * EXCLUDE (seq, user_id) FROM ({EVENT_GAPS_SQL})"

_EVENTS_BY_BURST_SQL = f"""(
    SELECT *, sum(kept::int) OVER (PARTITION BY event_type, product_id ORDER BY seq) AS burst
    FROM {sql.with_dedup_flag(sql.EVENTS_SQL)})"""


def duplicate_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the time range and the row, user and session counts of each burst that contains duplicates."""
    return bursts.duplicate_bursts(read_events(spark, data_dir))


DUPLICATE_BURSTS_SQL = f"""
SELECT event_type, product_id, min(event_time) AS start_time, max(event_time) AS end_time, count(*) AS row_count,
    count(DISTINCT user_id) AS users, count(DISTINCT user_session) AS sessions
FROM {_EVENTS_BY_BURST_SQL} GROUP BY event_type, product_id, burst HAVING count(*) > 1
"""


def dedup_loss_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the same-user and cross-user duplicates dropped per month and event type."""
    return bursts.dedup_loss_report(read_events(spark, data_dir))


DEDUP_LOSS_REPORT_SQL = f"""
SELECT {sql.MONTH} AS month, event_type, count(*) FILTER (kept) AS kept_rows,
    count(*) FILTER (NOT kept AND user_id IS NOT DISTINCT FROM keeper) AS dropped_same_user,
    count(*) FILTER (user_id IS DISTINCT FROM keeper) AS dropped_other_user,
    coalesce(sum(price) FILTER (NOT kept), 0)::decimal(29,2) AS dropped_price
FROM (
    SELECT *, first_value(user_id) OVER (PARTITION BY event_type, product_id, burst ORDER BY seq) AS keeper
    FROM {_EVENTS_BY_BURST_SQL})
GROUP BY 1, 2
"""


def source_table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each source table for duplicates, nulls, non-positive prices and late rows as a pre-merge check."""
    return quality.source_table_profile(read_table(spark, data_dir, "shop_events"))


SOURCE_TABLE_PROFILE_SQL = f"""
WITH main AS (
    SELECT source_table, {sql.MONTH} AS main_month FROM shop_events GROUP BY 1, 2
    QUALIFY row_number() OVER (PARTITION BY source_table ORDER BY count(*) DESC, main_month DESC) = 1)
SELECT source_table, count(*) AS row_count, count(DISTINCT ({sql.EVENT})) AS distinct_rows,
    row_count - count(event_type) AS null_types, row_count - count(product_id) AS null_products,
    row_count - count(price) AS null_prices, row_count - count(user_id) AS null_users,
    row_count - count(user_session) AS null_sessions, count(*) FILTER (price <= 0) AS nonpositive_prices,
    main_month, count(*) FILTER (event_time < main_month) AS late_rows
FROM shop_events JOIN main USING (source_table) GROUP BY source_table, main_month
"""
