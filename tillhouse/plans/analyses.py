"""On-demand analyses that read the warehouse table without modifying it."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame

from tillhouse.ml.clustering import profile_clusters, assign_clusters
from tillhouse.ml.features import (
    BUYER_FEATURES,
    BUYER_Z_SCORE_COLUMNS,
    build_standardized_buyer_features,
)
from tillhouse.operators.distributions import box_outliers
from tillhouse.operators.events import (
    calendar_columns,
    sort_nulls_last,
    purchases,
    purchases_between,
)
from tillhouse.operators.sales import EXTRACT_COLUMNS
from tillhouse.plans.warehouse import WAREHOUSE
from tillhouse.sources.store import TableStore


class Analysis(NamedTuple):
    """A transformation of warehouse events and the column to sort its result by."""

    compute: Callable[[DataFrame], DataFrame]
    order: str


def _extract_purchases(events: DataFrame) -> DataFrame:
    return calendar_columns(purchases_between(events).select(*EXTRACT_COLUMNS))


def price_outliers(events: DataFrame) -> DataFrame:
    """Return purchases whose price lies outside the box plot fences."""
    return box_outliers(
        purchases(events).select("event_time", "product_id", "user_id", "price"),
        "price",
    )


def customer_cluster_profile(events: DataFrame) -> DataFrame:
    """Profile five buyer clusters based on recency, frequency and spend, labeled and ranked by mean spend."""
    return profile_clusters(
        assign_clusters(
            build_standardized_buyer_features(events), BUYER_Z_SCORE_COLUMNS
        ),
        list(BUYER_FEATURES),
        "spend",
    )


ANALYSES = {
    "purchase_extract": Analysis(_extract_purchases, "event_time"),
    "price_outliers": Analysis(price_outliers, "price"),
    "customer_cluster_profile": Analysis(customer_cluster_profile, "cluster_rank"),
}


def run_analysis(store: TableStore, name: str) -> DataFrame:
    """Run one of the `ANALYSES`, overwrite the table `name` with the full result, and return it sorted."""
    analysis = ANALYSES[name]
    with store.transaction() as tx:
        tx.replace(name, analysis.compute(tx.scan(WAREHOUSE)))
    return sort_nulls_last(store.read(name), [analysis.order])
