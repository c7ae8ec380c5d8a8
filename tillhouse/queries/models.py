"""Queries for customer clustering and model predictions."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.ml import (
    categories,
    clustering,
    features,
    inactivity,
    model,
    recommend,
    tracking,
)
from tillhouse.ml.components import add_principal_components
from tillhouse.ml.features import BUYER_FEATURES, BUYER_Z_SCORE_COLUMNS
from tillhouse.plans import analyses
from tillhouse.queries import shared_sql as sql
from tillhouse.queries.inputs import read_purchases
from tillhouse.queries.spending import USER_PURCHASE_COUNTS_SQL, user_purchase_counts
from tillhouse.sources.datasets import (
    read_delivery,
    read_events,
    read_items,
    read_table,
)
from tillhouse.sources.store import TableStore


def _z_score_sql(column: str) -> str:
    return f"coalesce(({column} - avg({column}) OVER ()) / nullif(stddev_pop({column}) OVER (), 0), 0)"


def standardize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's purchase count and its z-score."""
    return features.standardize(
        user_purchase_counts(spark, data_dir), {"purchases": "z_purchases"}
    )


STANDARDIZE_SQL = f"SELECT *, {_z_score_sql('purchases')} AS z_purchases FROM ({USER_PURCHASE_COUNTS_SQL})"


def standardize_buyer_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the clustering features: each buyer's recency, purchase count and spend, with their z-scores."""
    return features.build_standardized_buyer_features(read_events(spark, data_dir))


STANDARDIZE_BUYER_FEATURES_SQL = f"""
SELECT *, {_z_score_sql("recency_days")} AS z_recency, {_z_score_sql("purchases")} AS z_purchases,
    {_z_score_sql("spend")} AS z_spend
FROM (
    SELECT user_id,
        ((SELECT epoch_us(max(event_time)) FROM shop_events) - epoch_us(last_purchase)) / 86400e6 AS recency_days,
        purchases, spend
    FROM {sql.BUYER_TOTALS_SQL})
"""


def purchase_count_elbow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the elbow curve (k-means cost for k = 1 to 10) on users' standardized purchase counts."""
    return clustering.purchase_count_elbow(read_purchases(spark, data_dir))


def kmeans_elbow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the elbow curve on buyers' standardized recency, purchase count and spend."""
    return clustering.compute_elbow_curve(
        standardize_buyer_features(spark, data_dir), BUYER_Z_SCORE_COLUMNS
    )


def kmeans_assign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each user to one of five clusters by purchase count alone."""
    return clustering.assign_clusters(standardize(spark, data_dir), ["z_purchases"])


def cluster_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile and label the five purchase count clusters, ranked by mean purchase count."""
    return clustering.profile_clusters(
        kmeans_assign(spark, data_dir), ["purchases"], "purchases"
    )


def cluster_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each buyer to one of five clusters by standardized recency, purchase count and spend."""
    return clustering.assign_clusters(
        standardize_buyer_features(spark, data_dir), BUYER_Z_SCORE_COLUMNS
    ).drop(*BUYER_FEATURES)


def customer_cluster_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile and label the five buyer clusters by unscaled recency, purchase count and spend, ranked by mean spend."""
    return analyses.customer_cluster_profile(read_events(spark, data_dir))


def choose_cluster_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cost and silhouette score for 2 to 10 buyer clusters and select the count with the best silhouette."""
    return clustering.compare_cluster_counts(
        standardize_buyer_features(spark, data_dir), model.CENTROID_COLUMNS
    )


def kmeans_from_spend_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster buyers with k-means, initialized from five equal-sized spend tiers for deterministic results."""
    buyer_features = standardize_buyer_features(spark, data_dir)
    assignments = clustering.kmeans_from_tiers(
        buyer_features, BUYER_Z_SCORE_COLUMNS, ["spend", "user_id"]
    )
    return assignments.select("user_id", "start_cluster", "cluster")


def buyer_principal_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project buyer features onto the first two principal components, for plotting the clusters."""
    projected = add_principal_components(
        standardize_buyer_features(spark, data_dir), BUYER_Z_SCORE_COLUMNS
    )
    return projected.select("user_id", "pc1", "pc2")


def score_delivery_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a clustering model on the event history, then score the buyers in the delivery batch."""
    store = TableStore.temporary(spark)
    history = read_events(spark, data_dir)
    model.train_buyer_model(store, history)
    model.score_delivery_buyers(store, history, read_delivery(spark, data_dir))
    return store.read(model.ASSIGNMENTS_TABLE)


def track_clusters_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track month-end buyer clusters under stable labels, reporting drift, splits and merges."""
    return tracking.track_clusters_monthly(read_events(spark, data_dir))


def predict_inactivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's predicted four-week inactivity probability and the outcome observed in the delivery batch."""
    history = read_events(spark, data_dir)
    return inactivity.with_outcome(
        inactivity.predict_inactivity(history), history, read_delivery(spark, data_dir)
    )


def inactivity_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate calibration by comparing predicted and observed inactivity rates per score band."""
    return inactivity.compute_calibration(predict_inactivity(spark, data_dir))


def _build_recommendation_store(spark: SparkSession, data_dir: str) -> TableStore:
    store = TableStore.temporary(spark)
    recommend.publish_recommendations(
        store, read_events(spark, data_dir), read_delivery(spark, data_dir)
    )
    return store


def recommend_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten products each buyer has not purchased, and log the hits against the delivery batch."""
    return _build_recommendation_store(spark, data_dir).read(recommend.RECOMMENDATIONS)


def recommendation_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare recommendation hits with a bestseller baseline on first-time purchases in the delivery batch."""
    return _build_recommendation_store(spark, data_dir).read(recommend.HITS)


def infer_product_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer missing product categories from sessions and join the updated item file's categories for comparison."""
    predictions = categories.infer_categories(
        read_events(spark, data_dir), read_items(spark, data_dir)
    )
    updates = categories.get_known_categories(
        read_table(spark, data_dir, "product_updates")
    )
    return predictions.join(
        updates.withColumnRenamed("category_id", "later_category_id"),
        "product_id",
        "left",
    )
