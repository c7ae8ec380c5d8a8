"""Product catalog and event enrichment queries."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.operators import catalog, quality
from tillhouse.plans import deliveries
from tillhouse.queries import shared_sql as sql
from tillhouse.queries.inputs import EVENTS, create_event_store
from tillhouse.sources.datasets import read_events, read_items, read_table
from tillhouse.sources.store import TableStore
from tillhouse.sources.tables import replace_table, rewrite_table


def informative_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the item rows with at least one non-null attribute."""
    return catalog.drop_empty_items(read_items(spark, data_dir))


INFORMATIVE_ITEMS_SQL = """
SELECT * FROM product_catalog WHERE coalesce(category_id::text, category_code, brand) IS NOT NULL
"""


def resolve_product_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the catalog to the one row per product used for enrichment."""
    return catalog.resolve_catalog(read_items(spark, data_dir))


RESOLVE_PRODUCT_CATALOG_SQL = f"SELECT * FROM {sql.resolve_catalog('product_catalog')}"


def enrich_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich every event with its product's category and brand."""
    return catalog.enrich_events(
        read_events(spark, data_dir), read_items(spark, data_dir)
    )


ENRICH_EVENTS_SQL = f"SELECT * FROM {sql.enriched(sql.EVENTS_SQL)}"


def enrich_event_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add category and brand to the stored event table in place, and return the result."""
    store = create_event_store(spark, data_dir)
    rewrite_table(
        store,
        EVENTS,
        lambda events: catalog.enrich_events(events, read_items(spark, data_dir)),
    )
    return store.read(EVENTS)


ENRICH_EVENT_TABLE_SQL = ENRICH_EVENTS_SQL


def reenrich_with_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Re-enrich stored events with catalog updates. Only non-null values overwrite existing attributes."""
    store = TableStore.temporary(spark)
    updates = read_table(spark, data_dir, "product_updates")
    replace_table(store, EVENTS, enrich_events(spark, data_dir))
    rewrite_table(store, EVENTS, lambda events: catalog.enrich_events(events, updates))
    return store.read(EVENTS)


_COALESCED_ATTRIBUTES = """coalesce(later.category_id, stored.category_id) AS category_id,
    coalesce(later.category_code, stored.category_code) AS category_code,
    coalesce(later.brand, stored.brand) AS brand"""

REENRICH_WITH_UPDATES_SQL = f"""
SELECT {sql.EVENT}, {_COALESCED_ATTRIBUTES}
FROM ({ENRICH_EVENTS_SQL}) stored LEFT JOIN {sql.resolve_catalog("product_updates")} later USING (product_id)
"""


def upsert_product_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert product updates into the deduplicated catalog, and return it with the action taken on each row."""
    store = TableStore.temporary(spark)
    deliveries.upsert_catalog(store, read_items(spark, data_dir))
    return deliveries.upsert_catalog(
        store, read_table(spark, data_dir, "product_updates")
    )


UPSERT_PRODUCT_CATALOG_SQL = f"""
SELECT * EXCLUDE (was),
    CASE WHEN was IS NULL THEN 'inserted' WHEN was IS DISTINCT FROM ({sql.ATTRIBUTE_COLUMNS}) THEN 'updated'
        ELSE 'unchanged' END AS action
FROM (
    SELECT product_id, {_COALESCED_ATTRIBUTES},
        CASE WHEN stored.candidates > 0 THEN (stored.category_id, stored.category_code, stored.brand) END AS was
    FROM {sql.resolve_catalog("product_catalog")} stored FULL JOIN {sql.resolve_catalog("product_updates")} later USING (product_id))
"""


def catalog_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return products with conflicting catalog rows and the number of events affected."""
    return quality.catalog_conflicts(
        read_items(spark, data_dir), read_events(spark, data_dir)
    )


CATALOG_CONFLICTS_SQL = """
SELECT product_id, attribute, count(DISTINCT value) AS distinct_values, count(*) AS catalog_rows,
    (SELECT count(*) FROM shop_events e WHERE e.product_id = item.product_id) AS event_rows
FROM (
    SELECT product_id, unnest(['category_id', 'category_code', 'brand']) AS attribute,
        unnest([category_id::text, category_code, brand]) AS value
    FROM product_catalog WHERE product_id IS NOT NULL) item
GROUP BY 1, 2 HAVING distinct_values > 1
"""


def enrichment_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly event counts and revenue with full, partial or no catalog coverage."""
    return quality.enrichment_coverage(
        read_events(spark, data_dir), read_items(spark, data_dir)
    )


ENRICHMENT_COVERAGE_SQL = f"""
SELECT {sql.MONTH} AS month,
    CASE WHEN product_id IS NULL THEN 'no_product'
        WHEN category_id::text || category_code || brand IS NOT NULL THEN 'complete'
        WHEN coalesce(category_id::text, category_code, brand) IS NOT NULL THEN 'partial'
        WHEN listed THEN 'empty' ELSE 'unlisted' END AS outcome,
    count(*) AS event_rows, count(DISTINCT product_id) AS products, {sql.PURCHASE_REVENUE} AS revenue,
    event_rows / sum(event_rows) OVER (PARTITION BY month) AS row_share
FROM ({ENRICH_EVENTS_SQL})
LEFT JOIN (SELECT DISTINCT product_id, true AS listed FROM product_catalog) USING (product_id)
GROUP BY 1, 2
"""
