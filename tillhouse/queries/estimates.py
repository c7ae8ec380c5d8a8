"""Approximate aggregations using sketches."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.operators import sketches
from tillhouse.queries.inputs import read_purchases
from tillhouse.sources.datasets import read_events
from tillhouse.sources.store import TableStore
from tillhouse.sources.tables import replace_table

BUYER_SKETCHES = "daily_buyer_sketches"


def approx_distinct_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct buyers per day, per month and overall from stored daily sketches."""
    store = TableStore.temporary(spark)
    replace_table(
        store,
        BUYER_SKETCHES,
        sketches.daily_buyer_sketches(read_purchases(spark, data_dir)),
    )
    return sketches.estimate_buyers_from_sketches(store.read(BUYER_SKETCHES))


def approx_price_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate price quartiles per month and event type, for box plots over all events."""
    return sketches.approx_price_quartiles(read_events(spark, data_dir))


def approx_buyer_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of buyers' purchase count, spend and mean price, for choosing bands and thresholds."""
    return sketches.approx_buyer_percentiles(read_purchases(spark, data_dir))


def approx_hot_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter products (about 1% or more of a month's events) without counting every product."""
    return sketches.approx_hot_products(read_events(spark, data_dir))
