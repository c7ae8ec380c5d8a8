"""Buyer feature engineering and standardization."""

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, lit, stddev_pop, when, zeroifnull

from tillhouse.functions.times import days_between
from tillhouse.operators.events import latest_time, purchases
from tillhouse.operators.spending import buyer_totals
from tillhouse.sources.scratch import materialize

# Maps each buyer feature column to its z-score column.
BUYER_FEATURES = {
    "recency_days": "z_recency",
    "purchases": "z_purchases",
    "spend": "z_spend",
}
BUYER_Z_SCORE_COLUMNS = tuple(BUYER_FEATURES.values())


def features_from_totals(buyers: DataFrame, as_of: Column) -> DataFrame:
    """Replace `last_purchase` in the output of `buyer_totals` with `recency_days`, relative to `as_of`."""
    recency = days_between(col("last_purchase"), as_of)
    return buyers.withColumn("last_purchase", recency).withColumnRenamed(
        "last_purchase", "recency_days"
    )


def build_buyer_features(events: DataFrame) -> DataFrame:
    """Return each known buyer's recency in days (as of the latest event), purchase count and spend."""
    return features_from_totals(buyer_totals(purchases(events)), latest_time(events))


@dataclass(frozen=True)
class Scaler:
    """Z-score scaler using the population standard deviation. Constant columns scale to 0.

    `columns` maps each input column to its z-score column. MLlib's `StandardScaler` would use the
    sample standard deviation.
    """

    columns: Mapping[str, str]
    means: np.ndarray
    deviations: np.ndarray

    @staticmethod
    def moments(columns: Mapping[str, str]) -> list[Column]:
        """Return aggregate expressions for the `means` and `deviations` arrays of the columns."""
        values = [col(name).cast("double") for name in columns]
        stddevs = (
            when(F.min(value) < F.max(value), stddev_pop(value)).otherwise(0.0)
            for value in values
        )
        means = (zeroifnull(avg(value)) for value in values)
        return [array(*means).alias("means"), array(*stddevs).alias("deviations")]

    @classmethod
    def fit(cls, df: DataFrame, columns: Mapping[str, str]) -> "Scaler":
        """Compute each column's mean and standard deviation in a single pass."""
        means, stddevs = df.agg(*cls.moments(columns)).first()
        return cls(columns, np.array(means), np.array(stddevs))

    def transform(self, df: DataFrame) -> DataFrame:
        """Add the z-score columns to `df`, which need not be the data the scaler was fitted on."""
        z_scores = {
            output_col: (
                (col(input_col).cast("double") - float(mean)) / float(stddev)
                if stddev
                else lit(0.0)
            )
            for (input_col, output_col), mean, stddev in zip(
                self.columns.items(), self.means, self.deviations
            )
        }
        return df.withColumns(z_scores)

    def scale(self, points: np.ndarray) -> np.ndarray:
        return (points - self.means) / np.where(
            self.deviations > 0, self.deviations, np.inf
        )

    def unscale(self, z_scores: np.ndarray) -> np.ndarray:
        return z_scores * self.deviations + self.means


def standardize(df: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    """Add the z-scores of `columns`. The input is materialized because models scan it repeatedly."""
    df = materialize(df)
    return Scaler.fit(df, columns).transform(df)


def build_standardized_buyer_features(events: DataFrame) -> DataFrame:
    """Return the output of `build_buyer_features` with z-score columns added."""
    return standardize(build_buyer_features(events), BUYER_FEATURES)
