"""Ingest incremental deliveries of events or items. Every job is one transaction and safe to retry."""

from pyspark.sql import DataFrame

from tillhouse.operators.catalog import merge_catalogs, resolve_catalog
from tillhouse.plans.late_events import (
    merge_events,
    record_traces,
    tombstone_table_name,
)
from tillhouse.plans.loading import add_control_totals
from tillhouse.plans.summaries import (
    DAILY_SALES,
    USER_SUMMARY,
    fold_daily_sales,
    fold_user_summary,
)
from tillhouse.plans.warehouse import WAREHOUSE, WAREHOUSE_SOURCE
from tillhouse.sources.store import TableStore
from tillhouse.sources.tables import replace_tables_by

CATALOG = "catalog"
CATALOG_ACTIONS = "catalog_actions"


def merge_delivery(
    store: TableStore, delivery: DataFrame, items: DataFrame
) -> DataFrame:
    """Merge events into the warehouse with the same result as a full rebuild, and return the changed rows."""
    with store.transaction() as tx:
        if WAREHOUSE in tx and tombstone_table_name(WAREHOUSE) not in tx:
            record_traces(tx, WAREHOUSE, tx.read(WAREHOUSE_SOURCE))
        return merge_events(tx, WAREHOUSE, delivery, items)


def replace_delivered_tables(store: TableStore, delivery: DataFrame) -> DataFrame:
    """Create or replace each `source_table` in a delivery, and report on all tables with the same schema."""
    existing_names = set(store.snapshot().names())
    delivered_names = set(replace_tables_by(store, delivery, "source_table"))
    snapshot = store.snapshot()
    schema = delivery.drop("source_table").schema
    actions = {
        **{
            name: "kept"
            for name in existing_names
            if snapshot.schema(name).simpleString() == schema.simpleString()
        },
        **{
            name: "replaced" if name in existing_names else "created"
            for name in delivered_names
        },
    }
    return add_control_totals(
        snapshot, schema, sorted(actions.items()), "source_table string, action string"
    )


def refresh_daily_sales(
    store: TableStore, delivery: DataFrame, delivery_id: str
) -> None:
    """Update the daily sales table for the days affected by a delivery, once per `delivery_id`."""
    with store.transaction() as tx:
        if tx.accept_delivery(DAILY_SALES, delivery_id):
            fold_daily_sales(tx, delivery)


def refresh_user_summary(
    store: TableStore, delivery: DataFrame, delivery_id: str
) -> None:
    """Incrementally update the user summary table from a delivery, once per `delivery_id`."""
    with store.transaction() as tx:
        if tx.accept_delivery(USER_SUMMARY, delivery_id):
            fold_user_summary(tx, delivery)


def upsert_catalog(store: TableStore, items: DataFrame) -> DataFrame:
    """Upsert an item file into `CATALOG`, and return the new catalog with the `action` taken on each row."""
    updates = resolve_catalog(items).drop("candidates")
    with store.transaction() as tx:
        tx.ensure(CATALOG, updates.schema)
        tx.replace(CATALOG_ACTIONS, merge_catalogs(tx.read(CATALOG), updates))
        tx.define(
            CATALOG,
            tx.read(CATALOG_ACTIONS).drop("action").schema,
            tx.folders(CATALOG_ACTIONS),
        )
        return tx.read(CATALOG_ACTIONS)
