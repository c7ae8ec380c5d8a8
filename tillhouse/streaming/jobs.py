"""Streaming jobs. Each takes a streaming DataFrame and a store, and returns an unstarted writer.

Shop events can arrive months late and must not be dropped, which rules out watermarks. State that
grows with event volume is therefore kept in time-partitioned tables, not in the stream's state store.
"""

from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count
from pyspark.sql.streaming import DataStreamWriter

from tillhouse.functions.times import HOUR, time_bucket_start
from tillhouse.ml.online import fold_buyer_clusters
from tillhouse.operators.catalog import apply_catalog, resolve_catalog
from tillhouse.operators.events import collect_distinct_days, purchases
from tillhouse.operators.joins import fits_broadcast, join_null_safe, prefilter_by_keys
from tillhouse.plans import summaries
from tillhouse.plans.late_events import merge_events
from tillhouse.plans.loading import load_with_quarantine
from tillhouse.schemas import CART, PURCHASE
from tillhouse.sources.csv_files import CSV_SUFFIX
from tillhouse.sources.line_archive import get_data_lines
from tillhouse.sources.scratch import materialize, create_scratch_folder
from tillhouse.sources.store import TableStore, Transaction
from tillhouse.sources.tables import MONTH_TABLES
from tillhouse.streaming.sink import create_transactional_writer

UNIQUE_EVENTS = "unique_events"
ENRICHED_EVENTS = "enriched_events"
HOURLY_MIX = "hourly_event_mix"

# Spark cannot push filters or projections from inside `foreachBatch` down to the source, so the jobs
# apply them to the stream itself.
ACTIVITY_COLUMNS = ("event_time", "event_type", "price", "user_id")


def csv_ingest(lines: DataFrame, store: TableStore) -> DataStreamWriter:
    """Append valid lines from the monthly files to `LOADED_LINES`, and invalid ones to `QUARANTINE`."""
    file_name = col("file_name")
    monthly_lines_df = get_data_lines(lines).where(
        file_name.like(MONTH_TABLES) & file_name.endswith(CSV_SUFFIX)
    )
    return create_transactional_writer(
        store,
        "csv_ingest",
        monthly_lines_df,
        partial(load_with_quarantine, append=True),
    )


def remove_duplicates(events: DataFrame, store: TableStore) -> DataStreamWriter:
    """Deduplicate events into `UNIQUE_EVENTS`, retracting rows superseded by late-arriving events."""
    return create_transactional_writer(
        store,
        "remove_duplicates",
        events,
        lambda tx, batch_df: merge_events(tx, UNIQUE_EVENTS, batch_df),
    )


def enrich(events: DataFrame, store: TableStore, items: DataFrame) -> DataStreamWriter:
    """Enrich events with the attributes in `items` as of job creation, and append them to `ENRICHED_EVENTS`."""
    catalog_df = materialize(resolve_catalog(items))
    exceeds_broadcast_limit = not fits_broadcast(catalog_df)

    def enrich_batch(tx: Transaction, batch_df: DataFrame) -> None:
        lookup_df = (
            prefilter_by_keys(catalog_df, batch_df.select("product_id"))
            if exceeds_broadcast_limit
            else catalog_df
        )
        tx.append(ENRICHED_EVENTS, apply_catalog(batch_df, lookup_df), "event_time")

    return create_transactional_writer(store, "enrich", events, enrich_batch)


def hourly_event_mix(events: DataFrame, store: TableStore) -> DataStreamWriter:
    """Maintain the count and share of each event type per hour in `HOURLY_MIX`.

    State grows with time rather than event volume, so the counts live in Spark's state store and only
    changed ones are emitted. Spark keeps one state store per shuffle partition, so start with few partitions.
    """
    keys = ["hour_start", "event_type"]
    bucketed_df = events.withColumn(
        "hour_start", time_bucket_start(col("event_time"), HOUR)
    )
    counts_df = bucketed_df.groupBy(*keys).agg(count("*").alias("event_count"))
    share = col("event_count") / F.sum("event_count").over(
        Window.partitionBy("hour_start")
    )

    def upsert_counts(tx: Transaction, batch_df: DataFrame) -> None:
        with create_scratch_folder(tx.spark) as scratch:
            updates_df = materialize(batch_df, scratch)
            tx.ensure(
                HOURLY_MIX, updates_df.withColumn("share", share).schema, "hour_start"
            )
            periods = collect_distinct_days(updates_df, col("hour_start"))
            unchanged_df = join_null_safe(
                tx.read(HOURLY_MIX, periods), updates_df, keys, "left_anti"
            )
            tx.rewrite(
                HOURLY_MIX,
                unchanged_df.drop("share")
                .unionByName(updates_df)
                .withColumn("share", share),
                periods,
            )

    return create_transactional_writer(
        store, "hourly_event_mix", counts_df, upsert_counts
    ).outputMode("update")


def daily_sales(events: DataFrame, store: TableStore) -> DataStreamWriter:
    """Maintain daily purchases, revenue and exact distinct buyer counts in `DAILY_SALES`."""
    return create_transactional_writer(
        store,
        "daily_sales",
        purchases(events).select(*ACTIVITY_COLUMNS),
        summaries.fold_daily_sales,
    )


def customer_status(events: DataFrame, store: TableStore) -> DataStreamWriter:
    """Maintain each user's recency status in `USER_SUMMARY`, including users with no new activity."""
    return create_transactional_writer(
        store,
        "customer_status",
        events.select(*ACTIVITY_COLUMNS),
        summaries.fold_user_summary,
    )


def user_visits(events: DataFrame, store: TableStore) -> DataStreamWriter:
    """Maintain each user's visits, including open ones, in `VISITS`."""
    return create_transactional_writer(
        store, "user_visits", events.select(*ACTIVITY_COLUMNS), summaries.fold_visits
    )


def cart_to_purchase(events: DataFrame, store: TableStore) -> DataStreamWriter:
    """Record each purchase in `CART_MATCHES`, with the cart event that led to it, if any."""
    funnel_events_df = events.where(col("event_type").isin(CART, PURCHASE)).drop(
        "price", "user_session"
    )
    return create_transactional_writer(
        store, "cart_to_purchase", funnel_events_df, summaries.fold_cart_matches
    )


def buyer_clusters(events: DataFrame, store: TableStore) -> DataStreamWriter:
    """Update the buyer clusters incrementally; see `tillhouse.ml.online`."""
    return create_transactional_writer(
        store, "buyer_clusters", events.select(*ACTIVITY_COLUMNS), fold_buyer_clusters
    )


# Jobs that take only an event stream and a store.
EVENT_JOBS = {
    "remove_duplicates": remove_duplicates,
    "hourly_event_mix": hourly_event_mix,
    "daily_sales": daily_sales,
    "customer_status": customer_status,
    "user_visits": user_visits,
    "cart_to_purchase": cart_to_purchase,
    "buyer_clusters": buyer_clusters,
}
