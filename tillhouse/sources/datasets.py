"""Readers for the Parquet tables stored at `<data_dir>/<name>.parquet`."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.schemas import EVENT_COLUMNS

STORED_EVENT_COLUMNS = (
    "event_time timestamp_ntz, event_type string, product_id bigint, price decimal(19,2), "
    "user_id bigint, user_session string"
)
_EVENTS_DDL = f"{STORED_EVENT_COLUMNS}, source_table string"
_ITEMS_DDL = "product_id bigint, category_id bigint, category_code string, brand string"
LINE_COLUMNS = "file_name string, line_no bigint, line_text string"

# Explicit schemas avoid a schema inference job for every query.
SCHEMAS = {
    "shop_events": _EVENTS_DDL,
    "new_events": _EVENTS_DDL,
    "product_catalog": _ITEMS_DDL,
    "product_updates": _ITEMS_DDL,
    "event_csv_lines": LINE_COLUMNS,
    "item_csv_lines": LINE_COLUMNS,
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table using its schema from `SCHEMAS`."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the six event columns from the shop's event history, including duplicates."""
    return read_table(spark, data_dir, "shop_events").select(*EVENT_COLUMNS)


def read_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the six event columns from the incoming delivery."""
    return read_table(spark, data_dir, "new_events").select(*EVENT_COLUMNS)


def read_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw product catalog, which may contain multiple rows per product."""
    return read_table(spark, data_dir, "product_catalog")
