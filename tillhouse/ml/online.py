"""Incremental buyer clustering, updated with each batch of events.

A buyer's features change with every purchase and with elapsed time, so averaging new points into the
centroids would include stale values. Instead, each batch updates the per-buyer totals, refits the
scaler, and runs k-means to convergence from the previous centroids. This takes a few passes over the
buyers, never rescans old events, and keeps cluster IDs stable.
"""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.money import total
from tillhouse.functions.times import wall_time
from tillhouse.ml.features import BUYER_FEATURES, features_from_totals
from tillhouse.ml.model import MODEL_TABLE, BuyerModel
from tillhouse.operators.events import purchases
from tillhouse.operators.spending import buyer_totals
from tillhouse.sources.literals import create_literal_df
from tillhouse.sources.store import Snapshot, Transaction

BUYER_TOTALS = "buyer_totals"
CLUSTER_HISTORY = "cluster_history"

_PROGRESS_KEY = "buyer_clusters"
_HISTORY_SCHEMA = ", ".join(
    [
        "update_number int, cluster int, buyers bigint",
        *(
            f"{stat}_{feature} double"
            for stat in ("centre", "mean", "deviation")
            for feature in BUYER_FEATURES
        ),
        "shift double",
    ]
)


def get_current_features(snapshot: Snapshot) -> DataFrame:
    """Return the features of all known buyers as of the latest event time processed."""
    return features_from_totals(
        snapshot.read(BUYER_TOTALS), wall_time(snapshot.marks[_PROGRESS_KEY]["now"])
    )


def _merge_buyer_totals(tx: Transaction, events: DataFrame) -> None:
    batch_totals = buyer_totals(purchases(events))
    tx.ensure(BUYER_TOTALS, batch_totals.schema)
    merged = (
        tx.read(BUYER_TOTALS)
        .unionByName(batch_totals)
        .groupBy("user_id")
        .agg(
            F.max("last_purchase").alias("last_purchase"),
            F.sum("purchases").alias("purchases"),
            total("spend").alias("spend"),
        )
    )
    tx.rewrite(BUYER_TOTALS, merged)


def _build_history_rows(
    update_number: int, model: BuyerModel, prev_model: BuyerModel | None
) -> list[tuple]:
    scaler, rows = model.scaler, []
    prev_centroids = prev_model.centres_under(scaler) if prev_model else []
    for cluster, (centroid, size) in enumerate(zip(model.centres, model.sizes)):
        shift = (
            np.linalg.norm(centroid - prev_centroids[cluster])
            if cluster < len(prev_centroids)
            else None
        )
        rows.append(
            (
                update_number,
                cluster,
                int(size),
                *scaler.unscale(centroid),
                *scaler.means,
                *scaler.deviations,
                shift,
            )
        )
    return rows


def fold_buyer_clusters(tx: Transaction, events: DataFrame) -> None:
    """Update the stored `BuyerModel` with one batch and append the result to `CLUSTER_HISTORY`.

    The history has one row per update and cluster: its size, its centroid in original units (days,
    purchase count, spend), the scaler parameters, and the centroid's `shift` in standard deviations.
    """
    tx.ensure(CLUSTER_HISTORY, create_literal_df(tx.spark, [], _HISTORY_SCHEMA).schema)
    [max_event_time] = events.agg(F.max("event_time")).first()
    if max_event_time is None:
        return
    progress = tx.marks.setdefault(_PROGRESS_KEY, {"now": "", "updates": 0})
    progress.update(
        now=max(progress["now"], str(max_event_time)), updates=progress["updates"] + 1
    )
    _merge_buyer_totals(tx, events)

    prev_model = BuyerModel.load(tx) if MODEL_TABLE in tx else None
    features = get_current_features(tx)
    model = prev_model.adapted(features) if prev_model else BuyerModel.fit(features)
    model.save(tx)
    rows = _build_history_rows(progress["updates"], model, prev_model)
    tx.append(
        CLUSTER_HISTORY, create_literal_df(tx.spark, rows, _HISTORY_SCHEMA).coalesce(1)
    )
