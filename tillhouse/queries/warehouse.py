"""Queries that build the warehouse from CSV files and incrementally update it and its summary tables."""

from collections.abc import Iterator
from contextlib import contextmanager, suppress
from dataclasses import replace
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tillhouse.operators.joins import join_null_safe
from tillhouse.plans import analyses, audit, deliveries, reports, warehouse
from tillhouse.plans.summaries import DAILY_SALES, USER_SUMMARY
from tillhouse.queries import shared_sql as sql
from tillhouse.queries.events import EVENT_TYPE_COUNTS_SQL
from tillhouse.queries.inputs import unpack_event_folder, unpack_item_file
from tillhouse.queries.prices import PRICE_DISTRIBUTION_REPORT_SQL
from tillhouse.queries.sales import SALES_TREND_REPORT_SQL
from tillhouse.queries.segments import STATUS_COUNTS_SQL
from tillhouse.queries.spending import FREQUENCY_SPEND_REPORT_SQL
from tillhouse.schemas import EVENT_COLUMNS
from tillhouse.session import run_concurrently
from tillhouse.sources.datasets import (
    read_delivery,
    read_events,
    read_items,
    read_table,
)
from tillhouse.sources.line_archive import get_data_lines
from tillhouse.sources.scratch import create_scratch_folder
from tillhouse.sources.store import Snapshot, TableStore


@contextmanager
def _unpack_exports(spark: SparkSession, data_dir: str) -> Iterator[list[str]]:
    """Unpack the event folder and item file into a temporary directory and yield their paths."""
    with create_scratch_folder(spark) as scratch_dir:
        steps = (
            partial(step, spark, data_dir, scratch_dir)
            for step in (unpack_event_folder, unpack_item_file)
        )
        yield run_concurrently(spark, *steps)


def merge_month_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all files and return the merged table of monthly events."""
    store = TableStore.temporary(spark)
    with _unpack_exports(spark, data_dir) as (
        event_folder,
        item_file,
    ), store.transaction() as tx:
        warehouse.load_and_merge(tx, event_folder, item_file)
    return store.read(warehouse.MERGED)


MERGE_MONTH_FILES_SQL = (
    f"SELECT {sql.EVENT} FROM {sql.LOADED_EVENTS_SQL} WHERE table_name LIKE 'data_202%'"
)


def _build_warehouse_store(spark: SparkSession, data_dir: str) -> TableStore:
    store = TableStore.temporary(spark)
    with _unpack_exports(spark, data_dir) as (event_folder, item_file):
        warehouse.build_warehouse(store, event_folder, item_file)
    return store


def build_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load, merge, deduplicate and enrich the CSV data, and return the warehouse table."""
    return _build_warehouse_store(spark, data_dir).read(warehouse.WAREHOUSE)


BUILD_WAREHOUSE_SQL = f"""
SELECT * FROM {sql.enriched(sql.deduplicated(f"({MERGE_MONTH_FILES_SQL})"), sql.LOADED_ITEMS_SQL)}
"""


def analyse_stored_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the warehouse, store its purchase extract, price outliers and cluster ranking, and return their union."""
    store = _build_warehouse_store(spark, data_dir)
    results = []
    for name in analyses.ANALYSES:
        analyses.run_analysis(store, name)
        results.append(store.read(name).withColumn("analysis", lit(name)))
    df = reduce(partial(DataFrame.unionByName, allowMissingColumns=True), results)
    df = df.withColumn("product_id", col("product_id").cast("long"))
    return df.select(
        *dict.fromkeys(["analysis", "event_time", "product_id", "user_id", *df.columns])
    )


def trace_lines_to_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return lineage for each CSV line: whether it was stored, why it was dropped, and which duplicate was kept."""
    store = _build_warehouse_store(spark, data_dir)
    audit.audit_warehouse(
        store, get_data_lines(read_table(spark, data_dir, "event_csv_lines"))
    )
    return store.read(audit.LINE_TRACE).drop(*EVENT_COLUMNS)


TRACE_LINES_TO_WAREHOUSE_SQL = f"""
WITH judged AS (
    SELECT *, CASE WHEN file_name NOT LIKE '%.csv' THEN 'ignored' WHEN problem IS NOT NULL THEN 'bad'
        WHEN count(problem) OVER (PARTITION BY file_name) > 0 THEN 'file_failed'
        WHEN file_name NOT LIKE 'data_202%' THEN 'not_merged' END AS fate
    FROM {sql.JUDGED_EVENT_LINES_SQL}),
marked AS (
    SELECT *, row_number() OVER history AS seq,
        coalesce(event_time - lag(event_time) OVER history > INTERVAL 1 SECOND, true) AS kept
    FROM judged WHERE fate IS NULL
    WINDOW history AS (
        PARTITION BY event_type, product_id ORDER BY event_time, price, user_id, user_session, file_name, line_no))
SELECT file_name, line_no, if(kept, 'stored', 'duplicate') AS fate,
    last_value(if(kept, file_name, NULL) IGNORE NULLS) OVER so_far AS kept_file_name,
    last_value(if(kept, line_no, NULL) IGNORE NULLS) OVER so_far AS kept_line_no
FROM marked WINDOW so_far AS (PARTITION BY event_type, product_id ORDER BY seq)
UNION ALL SELECT file_name, line_no, fate, NULL, NULL FROM judged WHERE fate IS NOT NULL
"""


def _run_until(build: warehouse.StagedBuild, last_step: str) -> None:
    """Run the build and interrupt it after `last_step` executes but before its output is published."""

    def interrupt_build(step: str, _snapshot: Snapshot) -> None:
        if step == last_step:
            raise InterruptedError(step)

    with suppress(InterruptedError):
        replace(build, audit=interrupt_build).run()


def resume_warehouse_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate failure recovery: interrupt the staged build twice, resume it, and return each stage's totals."""
    store = TableStore.temporary(spark)
    with _unpack_exports(spark, data_dir) as (event_folder, item_file):
        build = warehouse.StagedBuild(store, event_folder, item_file, "drill")
        _run_until(build, "merge")
        _run_until(build, "enrich")
        build.run()
    return warehouse.stage_report(store.snapshot())


_STAGE_TOTALS = f"count(*) AS row_count, count(DISTINCT user_id) AS users, {sql.REVENUE} AS price_total"
RESUME_WAREHOUSE_BUILD_SQL = f"""
WITH built AS ({BUILD_WAREHOUSE_SQL})
SELECT 'merged' AS stage, {_STAGE_TOTALS}, 0::bigint AS branded_rows FROM ({MERGE_MONTH_FILES_SQL})
UNION ALL SELECT 'deduplicated', {_STAGE_TOTALS}, 0 FROM built
UNION ALL SELECT 'enriched', {_STAGE_TOTALS}, count(brand) FROM built
"""


def files_to_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the end-to-end pipeline from CSV files to stored reports and return their key metrics."""
    store = TableStore.temporary(spark)
    with _unpack_exports(spark, data_dir) as (event_folder, item_file):
        reports.files_to_reports(store, event_folder, item_file)
    return reports.key_metrics(store.snapshot())


FILES_TO_REPORTS_SQL = f"""
WITH shop_events AS MATERIALIZED ({BUILD_WAREHOUSE_SQL}), trend AS ({SALES_TREND_REPORT_SQL})
SELECT 'event_type' AS report, event_type AS label, event_count::double AS value FROM ({EVENT_TYPE_COUNTS_SQL})
UNION ALL SELECT 'daily_purchases', period::text, purchase_rows FROM trend WHERE grain = 'day'
UNION ALL SELECT 'daily_spend', period::text, spend_per_buyer FROM trend WHERE grain = 'day'
UNION ALL SELECT 'monthly_revenue', strftime(period, '%Y-%m'), revenue FROM trend WHERE grain = 'month'
UNION ALL
SELECT subject, unnest(['n', 'mean', 'std', 'q1', 'median', 'q3']), unnest([n, mean, std, q1, median, q3])
FROM ({PRICE_DISTRIBUTION_REPORT_SQL})
UNION ALL SELECT measure, bin::text, users FROM ({FREQUENCY_SPEND_REPORT_SQL})
UNION ALL SELECT 'status', status, users FROM ({STATUS_COUNTS_SQL})
"""


def merge_delivery_into_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge a delivery with late events into the warehouse and return the inserts, updates and deletes."""
    store = TableStore.temporary(spark)
    items = read_items(spark, data_dir)
    deliveries.merge_delivery(store, read_events(spark, data_dir), items)
    return deliveries.merge_delivery(store, read_delivery(spark, data_dir), items)


_WAREHOUSE_CHANGES_SQL = f"""(
    WITH earlier AS {sql.deduplicated(sql.EVENTS_SQL)}, later AS {sql.deduplicated(sql.EVENTS_WITH_DELIVERY_SQL)}
    SELECT if(count(*) OVER same_key = 2, 'update', side) AS change, {sql.EVENT}
    FROM (
        SELECT 'insert' AS side, * FROM (FROM later EXCEPT FROM earlier)
        UNION ALL SELECT 'delete', * FROM (FROM earlier EXCEPT FROM later))
    WINDOW same_key AS (PARTITION BY event_type, product_id, event_time)
    QUALIFY side = 'insert' OR change = 'delete')"""
MERGE_DELIVERY_INTO_WAREHOUSE_SQL = (
    f"SELECT * FROM {sql.enriched(_WAREHOUSE_CHANGES_SQL)}"
)


def refresh_daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Submit the delivery twice to simulate a retry, and return daily sales with the affected days flagged."""
    store = TableStore.temporary(spark)
    deliveries.refresh_daily_sales(store, read_events(spark, data_dir), "shop_events")
    base_version = store.snapshot().version
    for _attempt in range(2):
        deliveries.refresh_daily_sales(
            store, read_delivery(spark, data_dir), "new_events"
        )
    return (
        store.read(DAILY_SALES)
        .withColumn("touched", col("version") > base_version)
        .drop("version")
    )


REFRESH_DAILY_SALES_SQL = f"""
SELECT *, day IN (SELECT day FROM {sql.daily_sales("new_events")}) AS touched
FROM {sql.daily_sales(sql.EVENTS_WITH_DELIVERY_SQL)}
"""


def refresh_user_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Submit the delivery twice to simulate a retry, and return the refreshed per-user summary."""
    store = TableStore.temporary(spark)
    deliveries.refresh_user_summary(store, read_events(spark, data_dir), "shop_events")
    old_statuses = store.read(USER_SUMMARY).select(
        "user_id", col("status").alias("old_status")
    )
    for _attempt in range(2):
        deliveries.refresh_user_summary(
            store, read_delivery(spark, data_dir), "new_events"
        )
    users = join_null_safe(store.read(USER_SUMMARY), old_statuses, ["user_id"], "left")
    return users.select(
        "user_id",
        "first_time",
        "last_time",
        "purchases",
        "spend",
        "old_status",
        "status",
    )


REFRESH_USER_SUMMARY_SQL = f"""
SELECT later.user_id, later.first_time, later.last_time, later.purchases, later.spend,
    earlier.status AS old_status, later.status
FROM {sql.classified(sql.EVENTS_WITH_DELIVERY_SQL)} later
LEFT JOIN {sql.classified("shop_events")} earlier ON later.user_id IS NOT DISTINCT FROM earlier.user_id
"""
