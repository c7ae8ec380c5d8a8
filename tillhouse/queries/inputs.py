"""Input helpers shared across queries."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.operators.events import purchases
from tillhouse.sources.datasets import read_events, read_table
from tillhouse.sources.files import TemporaryFolder
from tillhouse.sources.line_archive import unpack, unpack_file
from tillhouse.sources.store import TableStore
from tillhouse.sources.tables import replace_table

EVENTS = "events"
ITEM_FILE = "item.csv"


def read_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    return purchases(read_events(spark, data_dir))


def create_event_store(spark: SparkSession, data_dir: str) -> TableStore:
    """Create a temporary store with the event history loaded into the `EVENTS` table."""
    store = TableStore.temporary(spark)
    replace_table(store, EVENTS, read_events(spark, data_dir))
    return store


def unpack_event_folder(
    spark: SparkSession, data_dir: str, scratch: TemporaryFolder
) -> str:
    """Extract the archived event files into `scratch` and return their folder path."""
    folder = f"{scratch.path}/events"
    unpack(read_table(spark, data_dir, "event_csv_lines"), folder)
    return folder


def unpack_item_file(
    spark: SparkSession, data_dir: str, scratch: TemporaryFolder
) -> str:
    """Extract the archived item file into `scratch` and return its path."""
    return unpack_file(
        read_table(spark, data_dir, "item_csv_lines"),
        ITEM_FILE,
        f"{scratch.path}/items",
    )
