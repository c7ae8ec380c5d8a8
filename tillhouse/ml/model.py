"""A clustering model that can be saved, loaded and used to score unseen buyers."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from tillhouse.ml.clustering import CLUSTERS
from tillhouse.ml.features import (
    BUYER_FEATURES,
    BUYER_Z_SCORE_COLUMNS,
    Scaler,
    build_buyer_features,
)
from tillhouse.ml.geometry import as_points, nearest_centre, get_matrix_row
from tillhouse.ml.kmeans import run_lloyd, fit_kmeans
from tillhouse.operators.events import purchases
from tillhouse.sources.literals import create_literal_df
from tillhouse.sources.scratch import materialize
from tillhouse.sources.store import Snapshot, TableStore, Transaction

MODEL_TABLE = "buyer_model"
ASSIGNMENTS_TABLE = "buyer_assignments"

# Maps each z-score column to the column holding the matching centroid coordinate.
CENTROID_COLUMNS = {
    z_col: z_col.replace("z_", "centre_") for z_col in BUYER_Z_SCORE_COLUMNS
}


@dataclass(frozen=True)
class BuyerModel:
    """Cluster centroids in standardized feature space, with the scaler that defines that space."""

    scaler: Scaler
    centres: np.ndarray
    sizes: np.ndarray

    @classmethod
    def fit(cls, features: DataFrame, k: int = CLUSTERS) -> "BuyerModel":
        """Fit on materialized `build_buyer_features` output. Empty input gives a model with no centroids."""
        scaler = Scaler.fit(features, BUYER_FEATURES)
        clusters = fit_kmeans(
            scaler.transform(features), BUYER_Z_SCORE_COLUMNS, [k]
        ).get(k)
        return (
            cls(scaler, clusters.centres, clusters.sizes)
            if clusters
            else cls(scaler, np.empty(0), np.empty(0))
        )

    def adapted(self, features: DataFrame, k: int = CLUSTERS) -> "BuyerModel":
        """Refit the scaler and run k-means to convergence, warm-starting from the current centroids."""
        if not len(self.centres):
            return self.fit(features, k)
        scaler = Scaler.fit(features, BUYER_FEATURES)
        points = as_points(scaler.transform(features), BUYER_Z_SCORE_COLUMNS)
        clusters = run_lloyd(points, {(0, k): [self.centres_under(scaler)]})[0, k]
        return BuyerModel(scaler, clusters.centres, clusters.sizes)

    def centres_under(self, scaler: Scaler) -> np.ndarray:
        """Return the centroids converted to the standardized space of `scaler`."""
        return scaler.scale(
            self.scaler.unscale(self.centres.reshape(-1, len(BUYER_Z_SCORE_COLUMNS)))
        )

    @classmethod
    def load(cls, snapshot: Snapshot) -> "BuyerModel":
        """Load the model written by `save`."""
        means, stddevs, centroids, sizes = map(
            np.array, snapshot.read(MODEL_TABLE).first()
        )
        return cls(Scaler(BUYER_FEATURES, means, stddevs), centroids, sizes)

    def save(self, tx: Transaction) -> None:
        """Write the scaler and centroids as a single row, so they are always read together."""
        row = [
            array.tolist()
            for array in (
                self.scaler.means,
                self.scaler.deviations,
                self.centres,
                self.sizes,
            )
        ]
        schema = "means array<double>, deviations array<double>, centres array<array<double>>, sizes array<double>"
        tx.replace(MODEL_TABLE, create_literal_df(tx.spark, [row], schema))

    def assign(self, features: DataFrame) -> DataFrame:
        """Return each buyer's z-scores under the model's scaler, nearest `cluster` and its centroid."""
        cluster = nearest_centre(BUYER_Z_SCORE_COLUMNS, self.centres.tolist()).alias(
            "cluster"
        )
        centroid = get_matrix_row(self.centres, col("cluster"))
        scaled = self.scaler.transform(features).where(lit(len(self.centres) > 0))
        assigned = scaled.select("user_id", *BUYER_Z_SCORE_COLUMNS, cluster)
        return assigned.withColumns(
            {
                name: centroid[axis]
                for axis, name in enumerate(CENTROID_COLUMNS.values())
            }
        )


def train_buyer_model(store: TableStore, events: DataFrame) -> None:
    """Fit clusters to the buyers in `events` and replace the stored model."""
    with store.transaction() as tx:
        BuyerModel.fit(materialize(build_buyer_features(events))).save(tx)


def score_delivery_buyers(
    store: TableStore, history: DataFrame, delivery: DataFrame
) -> None:
    """Write the saved model's cluster assignments for the buyers in `delivery`, using their full purchase history."""
    buyers = purchases(delivery).select("user_id").distinct()
    features = build_buyer_features(history.unionByName(delivery)).join(
        buyers, "user_id"
    )
    with store.transaction() as tx:
        tx.replace(ASSIGNMENTS_TABLE, BuyerModel.load(tx).assign(features))
