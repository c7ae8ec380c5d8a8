"""Customer segmentation: selecting k, assigning clusters and profiling them."""

from collections.abc import Iterable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    desc,
    lit,
    row_number,
    try_element_at,
)

from tillhouse.functions.money import safe_divide
from tillhouse.ml.geometry import (
    as_points,
    squared_distance_matrix,
    nearest_centre,
    get_matrix_row,
    squared_distance,
)
from tillhouse.ml.kmeans import SEED, NUM_STARTS, Clusters, assign_points, fit_kmeans
from tillhouse.operators.running import with_position
from tillhouse.operators.spending import user_purchase_counts
from tillhouse.sources.literals import create_literal_df
from tillhouse.sources.scratch import materialize

# Names of the customer clusters, from the lowest mean to the highest.
CLUSTER_NAMES = ("inactive", "new customer", "silver", "gold", "platinum")
CLUSTERS = len(CLUSTER_NAMES)
MAX_CLUSTERS = 10


def compute_elbow_curve(
    df: DataFrame,
    features: Sequence[str],
    max_k: int = MAX_CLUSTERS,
    seed: int = SEED,
    weight: str | None = None,
) -> DataFrame:
    """Return the within-cluster sum of squares (`wcss`) and number of `users` for each k from 1 to `max_k`."""
    models = fit_kmeans(df, features, range(1, max_k + 1), seed=seed, weight=weight)
    curve = [
        (k, round(model.sizes.sum()), model.scatter.sum())
        for k, model in models.items()
    ]
    return create_literal_df(df.sparkSession, curve, "k int, users bigint, wcss double")


def purchase_count_elbow(
    purchases: DataFrame, max_k: int = MAX_CLUSTERS, seed: int = SEED
) -> DataFrame:
    """Run `compute_elbow_curve` on the standardized purchase counts of all users.

    Users with the same count are aggregated into one weighted point, which does not change the costs.
    """
    histogram = materialize(
        user_purchase_counts(purchases)
        .groupBy("purchases")
        .agg(F.count("*").alias("users"))
    )
    count = col("purchases").cast("decimal(18,0)")
    users = col("users")
    sums = histogram.agg(
        F.sum(users), F.sum(users * count), F.sum(users * count * count)
    ).first()
    n, sum_counts, sum_squares = (int(value or 0) for value in sums)
    scaled_stddev = (n * sum_squares - sum_counts**2) ** 0.5
    z_score = (count * n - sum_counts) / scaled_stddev if scaled_stddev else lit(0.0)
    return compute_elbow_curve(
        histogram.withColumn("score", z_score), ["score"], max_k, seed, weight="users"
    )


def assign_clusters(
    df: DataFrame,
    features: Sequence[str],
    k: int = CLUSTERS,
    num_starts: int = NUM_STARTS,
    seed: int = SEED,
) -> DataFrame:
    """Add each row's `cluster`, from the best of `num_starts` runs, and its `squared_distance` to the cluster mean."""
    model = fit_kmeans(df, features, [k], num_starts, seed).get(k)
    centres, means = (
        (model.centres, model.means) if model else np.empty((2, 0, len(features)))
    )
    assigned = df.withColumn("cluster", nearest_centre(features, centres.tolist()))
    return assigned.withColumn(
        "squared_distance",
        squared_distance(features, get_matrix_row(means, col("cluster"))),
    )


def profile_clusters(
    assigned: DataFrame,
    columns: Sequence[str],
    rank_by: str,
    names: Sequence[str] = CLUSTER_NAMES,
) -> DataFrame:
    """Return each cluster's size and unscaled means, ranked by the mean of `rank_by` and named by rank.

    Cluster ids are arbitrary, so naming by rank keeps the names consistent across runs.
    """
    means = [
        safe_divide(F.sum(name), F.count(name)).alias(f"mean_{name}")
        for name in columns
    ]
    rank = row_number().over(Window.orderBy(f"mean_{rank_by}", "cluster"))
    return (
        assigned.groupBy("cluster")
        .agg(F.count("*").alias("buyers"), *means)
        .select(
            rank.alias("cluster_rank"),
            try_element_at(lit(list(names)), rank).alias("name"),
            "*",
        )
        .drop("cluster")
    )


def compute_mean_silhouettes(
    df: DataFrame, features: Sequence[str], models: Mapping[int, Clusters]
) -> DataFrame:
    """Compute the mean `silhouette` for each `k` in a single pass, using squared Euclidean distance.

    A point's mean squared distance to a cluster's members is its squared distance to their mean
    plus their variance, so no pairwise distances are needed. Points in singleton clusters score 0.
    """
    params_by_k = {
        k: (model.centres, model.means, model.sizes, model.scatter / model.sizes)
        for k, model in models.items()
    }

    def sum_silhouettes(x, centres, means, sizes, variances) -> float:
        labels = squared_distance_matrix(x, centres).argmin(axis=0)
        mean_distances = squared_distance_matrix(x, means) + variances[:, None]
        assigned_idx = labels, np.arange(len(x))
        intra_dist = (
            mean_distances[assigned_idx]
            * sizes[labels]
            / np.maximum(sizes[labels] - 1, 1)
        )
        mean_distances[assigned_idx] = np.inf
        inter_dist = mean_distances.min(axis=0)
        return ((inter_dist - intra_dist) / np.maximum(inter_dist, intra_dist))[
            sizes[labels] > 1
        ].sum()

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = np.column_stack([column.to_numpy() for column in batch.columns])
            for k, params in params_by_k.items():
                yield pa.record_batch(
                    {
                        "k": [k],
                        "scores": [sum_silhouettes(x, *params)],
                        "points": [len(x)],
                    }
                )

    partial_sums = (
        as_points(df, features)
        .drop("group", "weight")
        .mapInArrow(score_batches, "k long, scores double, points long")
    )
    return partial_sums.groupBy("k").agg(
        (F.sum("scores") / F.sum("points")).alias("silhouette")
    )


def compare_cluster_counts(
    df: DataFrame,
    features: Mapping[str, str],
    k_values: Iterable[int] = range(2, MAX_CLUSTERS + 1),
    seed: int = SEED,
) -> DataFrame:
    """Return centres, sizes, cost and silhouette for each k that yields k non-empty clusters.

    `chosen` flags the k with the highest silhouette. `features` maps each standardized column to the
    output column for its centre coordinate.
    """
    models = {
        k: model
        for k, model in fit_kmeans(df, list(features), k_values, seed=seed).items()
        if len(model.sizes) == k
    }
    rows = [
        (k, cluster, *centre, int(size), model.cost)
        for k, model in models.items()
        for cluster, (centre, size) in enumerate(zip(model.centres, model.sizes))
    ]
    centre_schema = ", ".join(f"{name} double" for name in features.values())
    clusters = create_literal_df(
        df.sparkSession,
        rows,
        f"k int, cluster int, {centre_schema}, buyers bigint, wcss double",
    )
    is_best = row_number().over(Window.orderBy(desc("silhouette"), "k")) == 1
    return clusters.join(
        compute_mean_silhouettes(df, list(features), models).withColumn(
            "chosen", is_best
        ),
        "k",
    )


def kmeans_from_tiers(
    df: DataFrame,
    features: Sequence[str],
    order_by: Sequence[str],
    k: int = CLUSTERS,
    max_iterations: int = 20,
) -> DataFrame:
    """Run deterministic k-means, initialized from k equal-sized tiers sorted by `order_by`.

    Adds `start_cluster` and `cluster`. Rows are reassigned to the nearest mean, breaking ties by lowest
    cluster id, until convergence or `max_iterations`. Empty clusters are not reinitialized.
    """
    tier = call_function("div", col("position") * k, col("overall")).cast("int")
    tiered = with_position(df, order_by).select(
        *df.columns, tier.alias("start_cluster")
    )
    tier_means = np.array(
        sorted(tiered.groupBy("start_cluster").avg(*features).collect())
    ).reshape(-1, 1 + len(features))
    # Round to remove floating-point noise from nondeterministic summation order across tasks.
    cluster_ids = tier_means[:, 0].astype(int)
    centres = tier_means[:, 1:].round(12)
    points = as_points(df, features)
    for _ in range(max_iterations - 1 if len(tier_means) else 0):
        [result] = assign_points(points, [(0, centres)])
        cluster_ids = cluster_ids[result.sizes > 0]
        centres = result.means[result.sizes > 0].round(12)
        if np.array_equal(centres, result.centres):
            break
    cluster = lit(cluster_ids.tolist()).cast("array<int>")[
        nearest_centre(features, centres.tolist())
    ]
    return tiered.withColumn("cluster", cluster)
