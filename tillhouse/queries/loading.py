"""Queries for loading and validating the CSV exports stored in the event and item line archives."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, get, lit

from tillhouse.functions import money
from tillhouse.functions.csv_fields import split_fields, unquote
from tillhouse.operators.quality import validation_status_counts
from tillhouse.plans import loading
from tillhouse.queries import shared_sql as sql
from tillhouse.queries.inputs import unpack_event_folder, unpack_item_file
from tillhouse.schemas import EVENT_COLUMNS, EVENT_SCHEMA, ITEM_SCHEMA
from tillhouse.sources.csv_files import CSV_SUFFIX, parse_lines
from tillhouse.sources.datasets import read_table
from tillhouse.sources.line_archive import get_data_lines, unpack_file
from tillhouse.sources.scratch import create_scratch_folder
from tillhouse.sources.store import TableStore
from tillhouse.sources.tables import read_tables_by_name

FIRST_MONTH = "data_2022_oct"


def _read_event_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_data_lines(read_table(spark, data_dir, "event_csv_lines"))


def load_month_file(
    spark: SparkSession, data_dir: str, table: str = FIRST_MONTH
) -> DataFrame:
    """Load one month's event file and return its table. A malformed line is logged and leaves the table empty."""
    store = TableStore.temporary(spark)
    archive = read_table(spark, data_dir, "event_csv_lines")
    with create_scratch_folder(spark) as scratch, store.transaction() as tx:
        path = unpack_file(archive, table + CSV_SUFFIX, f"{scratch.path}/events")
        loading.load_csv_file(tx, path, EVENT_SCHEMA, table)
    return store.read(table)


LOAD_MONTH_FILE_SQL = f"SELECT {sql.EVENT} FROM {sql.LOADED_EVENTS_SQL} WHERE table_name = '{FIRST_MONTH}'"


def load_item_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the item file and return its table. A malformed line is logged and leaves the table empty."""
    store = TableStore.temporary(spark)
    with create_scratch_folder(spark) as scratch, store.transaction() as tx:
        loading.load_item_file(tx, unpack_item_file(spark, data_dir, scratch))
    return store.read(loading.ITEM_TABLE)


LOAD_ITEM_FILE_SQL = f"SELECT * FROM {sql.LOADED_ITEMS_SQL}"


def load_event_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each event file into its own table and report the load status and control totals per table."""
    store = TableStore.temporary(spark)
    with create_scratch_folder(spark) as scratch, store.transaction() as tx:
        results = loading.load_csv_directory(
            tx, unpack_event_folder(spark, data_dir, scratch)
        )
    return loading.load_report(store.snapshot(), results)


LOAD_EVENT_FOLDER_SQL = f"""
WITH files AS (
    SELECT file_name[:-5] AS table_name, count(line_no) AS data_lines, count(problem) = 0 AS loaded
    FROM (SELECT DISTINCT file_name FROM event_csv_lines WHERE file_name LIKE '%.csv')
    LEFT JOIN {sql.JUDGED_EVENT_LINES_SQL} USING (file_name) GROUP BY file_name)
SELECT table_name, data_lines, loaded, {sql.CONTROL_TOTALS}
FROM files LEFT JOIN {sql.LOADED_EVENTS_SQL} USING (table_name) GROUP BY ALL
"""


def load_csv_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each event file into its own table and return all loaded rows with their table name."""
    store = TableStore.temporary(spark)
    with create_scratch_folder(spark) as scratch, store.transaction() as tx:
        loading.load_csv_directory(tx, unpack_event_folder(spark, data_dir, scratch))
    snapshot = store.snapshot()
    return read_tables_by_name(snapshot, snapshot.names(), EVENT_SCHEMA, "table_name")


LOAD_CSV_DIRECTORY_SQL = f"SELECT {sql.EVENT}, table_name FROM {sql.LOADED_EVENTS_SQL}"


def load_events_with_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load valid lines from all event files, quarantine invalid lines and return each line's outcome."""
    store = TableStore.temporary(spark)
    with store.transaction() as tx:
        lines = _read_event_lines(spark, data_dir).where(
            col("file_name").endswith(CSV_SUFFIX)
        )
        loading.load_with_quarantine(tx, lines)
    return loading.line_outcomes(store.snapshot())


LOAD_EVENTS_WITH_QUARANTINE_SQL = f"""
WITH judged AS (SELECT * FROM {sql.JUDGED_EVENT_LINES_SQL} WHERE file_name LIKE '%.csv')
SELECT * FROM judged WHERE problem IS NULL
UNION ALL BY NAME
SELECT file_name, line_no, problem FROM judged WHERE problem IS NOT NULL
"""


def validate_csv_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the event and item files and return the line count and first line number per file and status."""
    item_lines = get_data_lines(read_table(spark, data_dir, "item_csv_lines"))
    event_counts = validation_status_counts(
        parse_lines(_read_event_lines(spark, data_dir), EVENT_SCHEMA)
    )
    item_counts = validation_status_counts(parse_lines(item_lines, ITEM_SCHEMA))
    return event_counts.select(lit("event").alias("kind"), "*").unionByName(
        item_counts.withColumn("kind", lit("item"))
    )


VALIDATE_CSV_FILES_SQL = f"""
SELECT kind, file_name, coalesce(problem, 'good') AS verdict, count(*) AS line_count, min(line_no) AS first_line_no
FROM (
    SELECT 'event' AS kind, file_name, line_no, problem FROM {sql.JUDGED_EVENT_LINES_SQL}
    UNION ALL SELECT 'item', file_name, line_no, problem FROM {sql.JUDGED_ITEM_LINES_SQL})
GROUP BY ALL
"""


def money_to_decimal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each event line's price string and its exact decimal value, or null if it cannot be parsed."""
    price_text = unquote(
        get(split_fields(col("line_text")), EVENT_COLUMNS.index("price"))
    )
    raw_prices = _read_event_lines(spark, data_dir).select(
        "file_name", "line_no", price_text.alias("price_text")
    )
    return raw_prices.withColumn("price", money.money_to_decimal(col("price_text")))


MONEY_TO_DECIMAL_SQL = f"""
SELECT file_name, line_no, CASE WHEN well_quoted THEN f[4] END AS price_text, {sql.money("price_text")} AS price
FROM {sql.split_lines("event_csv_lines")}
"""
