"""Queries that write, overwrite, append to and union event tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, lit, when

from tillhouse.functions.money import total
from tillhouse.functions.times import month_of
from tillhouse.operators.dedup import SESSION_BURST_KEYS, dedup_events
from tillhouse.plans import deliveries
from tillhouse.queries import shared_sql as sql
from tillhouse.queries.inputs import EVENTS, create_event_store
from tillhouse.sources import tables
from tillhouse.sources.datasets import read_delivery, read_events, read_table
from tillhouse.sources.store import TableStore


def _store_source_tables(spark: SparkSession, data_dir: str) -> TableStore:
    store = TableStore.temporary(spark)
    tables.replace_tables_by(
        store, read_table(spark, data_dir, "shop_events"), "source_table"
    )
    return store


def scan_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read `user_id` and `price` from the stored event table."""
    return tables.scan_table(
        create_event_store(spark, data_dir), EVENTS, ["user_id", "price"]
    )


SCAN_TABLE_SQL = "SELECT user_id, price FROM shop_events"


def replace_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the stored event table with the delivery and return the result."""
    store = create_event_store(spark, data_dir)
    tables.replace_table(store, EVENTS, read_delivery(spark, data_dir))
    return store.read(EVENTS)


REPLACE_TABLE_SQL = f"SELECT {sql.EVENT} FROM new_events"


def append_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the delivery to the stored event table and return the result."""
    store = create_event_store(spark, data_dir)
    tables.append_table(store, EVENTS, read_delivery(spark, data_dir))
    return store.read(EVENTS)


APPEND_TABLE_SQL = f"SELECT * FROM {sql.EVENTS_WITH_DELIVERY_SQL}"


def rewrite_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite the stored event table in place, deduplicating within each session, and return the result."""
    store = create_event_store(spark, data_dir)
    tables.rewrite_table(
        store, EVENTS, lambda events: dedup_events(events, SESSION_BURST_KEYS)
    )
    return store.read(EVENTS)


REWRITE_TABLE_SQL = (
    f"SELECT * FROM {sql.deduplicated(sql.EVENTS_SQL, ', '.join(SESSION_BURST_KEYS))}"
)


def union_month_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one table per source, then find the monthly tables by name and union them."""
    store = _store_source_tables(spark, data_dir)
    return tables.union_tables(store.snapshot(), read_events(spark, data_dir).schema)


UNION_MONTH_TABLES_SQL = f"SELECT {sql.EVENT}, source_table FROM shop_events WHERE source_table LIKE 'data_202%'"


def append_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Submit the delivery twice to simulate a retry, and report monthly row counts before and after."""
    store = create_event_store(spark, data_dir)
    delivery = read_delivery(spark, data_dir)
    before_df = store.read(EVENTS)
    for _attempt in range(2):
        tables.append_table(store, EVENTS, delivery, delivery_id="new_events")

    side = col("side")
    tagged_df = (
        before_df.withColumn("side", lit("before"))
        .unionByName(delivery.withColumn("side", lit("added")))
        .unionByName(store.read(EVENTS).withColumn("side", lit("after")))
    )
    return tagged_df.groupBy(month_of("event_time").alias("month")).agg(
        *(
            count_if(side == name).alias(f"rows_{name}")
            for name in ("before", "added", "after")
        ),
        total(when(side == "after", col("price"))).alias("price_total"),
    )


APPEND_DELIVERY_SQL = f"""
SELECT {sql.MONTH} AS month, count(*) FILTER (NOT added) AS rows_before, count(*) FILTER (added) AS rows_added,
    count(*) AS rows_after, {sql.REVENUE} AS price_total
FROM (SELECT *, false AS added FROM shop_events UNION ALL SELECT *, true FROM new_events) GROUP BY 1
"""


def replace_delivered_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace or create each table in the delivery, and report the action and control totals for all tables."""
    store = _store_source_tables(spark, data_dir)
    return deliveries.replace_delivered_tables(
        store, read_table(spark, data_dir, "new_events")
    )


REPLACE_DELIVERED_TABLES_SQL = f"""
SELECT source_table, action, {sql.CONTROL_TOTALS}
FROM (
    SELECT *, 'kept' AS action FROM shop_events ANTI JOIN new_events USING (source_table)
    UNION ALL
    SELECT *, if(source_table IN (SELECT source_table FROM shop_events), 'replaced', 'created') FROM new_events)
GROUP BY ALL
"""
