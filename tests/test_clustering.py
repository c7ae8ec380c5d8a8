"""Compare clustering results with single-machine reference implementations."""

from datetime import datetime
from functools import cache

import numpy as np
import pytest

from tests.shops import write_shop_tables
from tests.support import assert_same_rows, event, make_events_df, purchase, run_sql
from tillhouse.ml import clustering, tracking
from tillhouse.ml.features import (
    BUYER_FEATURES,
    BUYER_Z_SCORE_COLUMNS,
    standardize,
    build_standardized_buyer_features,
)
from tillhouse.ml.geometry import as_points
from tillhouse.ml.kmeans import run_lloyd, fit_kmeans
from tillhouse.ml.model import (
    ASSIGNMENTS_TABLE,
    CENTROID_COLUMNS,
    score_delivery_buyers,
    train_buyer_model,
)
from tillhouse.queries import models, streams
from tillhouse.queries.spending import USER_PURCHASE_COUNTS_SQL
from tillhouse.sources.literals import create_literal_df

SCORE_COLUMNS = list(BUYER_Z_SCORE_COLUMNS)


@pytest.fixture(params=["awkward_shop", "medium_shop"])
def shop(request) -> str:
    return request.getfixturevalue(request.param)


@cache
def buyers_of(shop: str, with_delivery: bool = False):
    union_cte = (
        "WITH shop_events AS (FROM main.shop_events UNION ALL FROM new_events)"
        if with_delivery
        else ""
    )
    table = run_sql(shop, union_cte + models.STANDARDIZE_BUYER_FEATURES_SQL)
    return table.to_pandas().set_index("user_id").sort_index().astype(float)


def to_pandas_by_user(df):
    return df.toPandas().set_index("user_id").sort_index()


def distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return ((points[:, None] - centroids[None]) ** 2).sum(axis=2)


def run_reference_lloyd(
    points: np.ndarray, labels: np.ndarray, iterations: int
) -> np.ndarray:
    for _ in range(iterations):
        cluster_ids = np.unique(labels)
        labels = cluster_ids[
            distances(
                points,
                np.array([points[labels == c].mean(axis=0) for c in cluster_ids]),
            ).argmin(axis=1)
        ]
    return labels


def compute_min_cost(points: np.ndarray, k: int) -> float:
    rng, costs = np.random.default_rng(0), []
    for _ in range(10):
        centroids = rng.choice(points, 1)
        while len(centroids) < k:
            min_distances = distances(points, centroids).min(axis=1)
            centroids = np.vstack(
                [centroids, rng.choice(points, p=min_distances / min_distances.sum())]
            )
        labels = run_reference_lloyd(
            points, distances(points, centroids).argmin(axis=1), 40
        )
        costs.append(
            sum(
                points[labels == c].var(axis=0).sum() * (labels == c).sum()
                for c in set(labels)
            )
        )
    return min(costs)


def test_elbow_curve_is_close_to_exact_optimum(spark, shop):
    counts = np.sort(run_sql(shop, USER_PURCHASE_COUNTS_SQL)["purchases"].to_numpy())
    z_scores = (counts - counts.mean()) / counts.std()
    boundaries = [*np.unique(z_scores, return_index=True)[1], len(z_scores)]
    interval_costs = np.array(
        [
            [z_scores[a:b].var() * (b - a) if a < b else np.inf for b in boundaries]
            for a in boundaries
        ]
    )
    np.fill_diagonal(interval_costs, 0)

    curve = sorted(models.purchase_count_elbow(spark, shop).collect())
    optimum = interval_costs[0]
    assert [row[:2] for row in curve] == [(k, len(counts)) for k in range(1, 11)]
    assert curve[0].wcss == pytest.approx(len(counts))
    for row in curve:
        assert optimum[-1] - 1e-6 <= row.wcss <= 1.15 * optimum[-1] + 1e-6
        optimum = (optimum[:, None] + interval_costs).min(axis=0)


def test_five_clusters_converge_near_best_of_ten_reference_runs(spark, shop):
    points = buyers_of(shop)[SCORE_COLUMNS].to_numpy()
    actual = to_pandas_by_user(models.cluster_customers(spark, shop))
    centroid_distances = distances(
        points, actual.groupby("cluster")[SCORE_COLUMNS].mean().to_numpy()
    )
    assert set(actual.cluster) == set(range(5))
    assert actual[SCORE_COLUMNS].to_numpy() == pytest.approx(points)
    assert actual.squared_distance.to_numpy() == pytest.approx(
        centroid_distances[np.arange(len(points)), actual.cluster]
    )
    assert (centroid_distances.argmin(axis=1) == actual.cluster).mean() >= 0.99
    assert actual.squared_distance.sum() <= 1.05 * compute_min_cost(points, 5)


def test_profile_names_clusters_by_rank_and_covers_all_buyers(spark, awkward_shop):
    buyers = buyers_of(awkward_shop)
    profile = models.customer_cluster_profile(spark, awkward_shop).toPandas()
    profile = profile.sort_values("mean_spend")
    assert list(zip(profile.cluster_rank, profile.name)) == list(
        enumerate(clustering.CLUSTER_NAMES, start=1)
    )
    assert profile.buyers.sum() == len(buyers)
    for feature in BUYER_FEATURES:
        assert profile[f"mean_{feature}"] @ profile.buyers == pytest.approx(
            buyers[feature].sum()
        )


def test_wcss_and_silhouette_match_pairwise_reference(spark, shop):
    points = buyers_of(shop)[SCORE_COLUMNS].to_numpy()
    actual = models.choose_cluster_count(spark, shop).toPandas()
    pairwise_distances = distances(points, points)
    assert set(actual.k) == set(range(2, 11))
    assert set(actual[actual.chosen].k) == {actual.k[actual.silhouette.idxmax()]}
    for k, clusters in actual.sort_values("cluster").groupby("k"):
        centroid_distances = distances(
            points, clusters[list(CENTROID_COLUMNS.values())].to_numpy()
        )
        membership = np.eye(k, dtype=bool)[centroid_distances.argmin(axis=1)]
        sizes = membership.sum(axis=0)
        distance_sums = pairwise_distances @ membership
        intra_cluster = distance_sums[membership] / np.maximum(
            membership @ sizes - 1, 1
        )
        inter_cluster = np.where(membership, np.inf, distance_sums / sizes).min(axis=1)
        silhouettes = np.where(
            membership @ sizes > 1,
            (inter_cluster - intra_cluster) / np.maximum(inter_cluster, intra_cluster),
            0,
        )
        assert list(clusters.buyers) == list(sizes) and sizes.all()
        assert list(clusters.silhouette) == pytest.approx([silhouettes.mean()] * k)
        assert list(clusters.wcss) == pytest.approx(
            [centroid_distances.min(axis=1).sum()] * k
        )
        assert clusters.wcss.max() <= 1.1 * compute_min_cost(points, k)


def test_kmeans_from_spend_tiers_matches_reference_lloyd(spark, shop):
    buyers = buyers_of(shop).sort_values(["spend", "user_id"])
    tiers = np.arange(len(buyers)) * 5 // len(buyers)
    expected = zip(
        buyers.index.tolist(),
        tiers.tolist(),
        run_reference_lloyd(buyers[SCORE_COLUMNS].to_numpy(), tiers, 20).tolist(),
    )
    assert_same_rows(models.kmeans_from_spend_tiers(spark, shop), expected)


def test_principal_components_match_svd(spark, shop):
    points = buyers_of(shop)[SCORE_COLUMNS].to_numpy()
    axes = np.array(
        [
            axis * np.sign(max(axis, key=abs))
            for axis in np.linalg.svd(points, full_matrices=False)[2][:2]
        ]
    )
    assert to_pandas_by_user(
        models.buyer_principal_components(spark, shop)
    ).to_numpy() == pytest.approx(points @ axes.T)


def test_delivery_scoring_uses_training_scaling_and_centroids(spark, awkward_shop):
    actual = to_pandas_by_user(models.score_delivery_buyers(spark, awkward_shop))
    delivery_buyers = run_sql(
        awkward_shop, "SELECT user_id FROM new_events WHERE event_type = 'purchase'"
    )
    assert list(actual.index) == sorted(
        set(delivery_buyers["user_id"].drop_null().to_pylist())
    )

    history, combined = (
        buyers_of(awkward_shop, with_delivery)[list(BUYER_FEATURES)]
        for with_delivery in (False, True)
    )
    points = (
        (combined.loc[actual.index] - history.mean()) / history.std(ddof=0)
    ).to_numpy()
    centroids = actual[list(CENTROID_COLUMNS.values())].to_numpy()
    trained_centroids = (
        to_pandas_by_user(models.cluster_customers(spark, awkward_shop))
        .groupby("cluster")[SCORE_COLUMNS]
        .mean()
        .to_numpy()
    )
    assert actual[SCORE_COLUMNS].to_numpy() == pytest.approx(points)
    assert centroids == pytest.approx(
        trained_centroids[distances(points, trained_centroids).argmin(axis=1)], abs=0.02
    )


def test_model_trained_without_buyers_produces_no_assignments(spark, store):
    history = make_events_df(spark, [event()])
    train_buyer_model(store, history)
    score_delivery_buyers(store, history, make_events_df(spark, [purchase()]))
    assert store.read(ASSIGNMENTS_TABLE).isEmpty()


@pytest.mark.parametrize("spends", [[5], [5, 5, 5], [1, 1, 2, 7, 7]])
def test_fewer_than_k_distinct_points_get_one_cluster_each(spark, spends):
    buyers = build_standardized_buyer_features(
        make_events_df(
            spark, [purchase(spend, user) for user, spend in enumerate(spends)]
        )
    )
    assignments = clustering.assign_clusters(buyers, SCORE_COLUMNS).collect()
    assert (
        len({(row.spend, row.cluster) for row in assignments})
        == len({row.cluster for row in assignments})
        == len(set(spends))
    )
    assert {row.z_recency for row in assignments} == {0.0} and max(
        row.squared_distance for row in assignments
    ) < 1e-20
    comparison = clustering.compare_cluster_counts(buyers, CENTROID_COLUMNS).collect()
    assert {row.k for row in comparison} == set(range(2, len(set(spends)) + 1))


def test_kmeans_recovers_clusters_when_outlier_collapses_them_into_one_seeding_cell(
    spark,
):
    values = [group * 100.0 + offset for group in range(4) for offset in range(5)] + [
        1e10
    ]
    df = standardize(
        create_literal_df(
            spark, [(value,) for value in values], "x double"
        ).repartition(6),
        {"x": "z"},
    )
    assert sorted(fit_kmeans(df, ["z"], [5])[5].sizes) == [1, 5, 5, 5, 5]


def test_kmeans_recovers_clusters_in_large_multidimensional_dataset(spark):
    rng = np.random.default_rng(1)
    points = np.repeat(np.eye(6)[:3] * 8, 5000, axis=0) + rng.normal(size=(15_000, 6))
    features = [f"x{axis}" for axis in range(6)]
    df = create_literal_df(
        spark, points.tolist(), ", ".join(f"{name} double" for name in features)
    )
    assert list(fit_kmeans(df, features, [3])[3].sizes) == [5000] * 3


def test_tracking_preserves_segment_names_and_reports_splits_and_merges(spark):
    spend_by_month = {
        10: [0, 100, 200, 300, 400, 400],
        11: [0] * 6,
        12: [100, 0, 0, 0, 0, 5000],
    }
    sizes = [4, 6, 10, 10, 6, 4]
    rows = [
        purchase(spend, user=group * 100 + member, at=datetime(2022, month, 20))
        for month, spends in spend_by_month.items()
        for group, spend in enumerate(spends)
        for member in range(sizes[group])
    ]
    actual = tracking.track_clusters_monthly(make_events_df(spark, rows)).collect()
    report = {(row.month.month, int(row.segment.split()[1])): row for row in actual}

    for segment_id in range(1, 6):
        october = report[10, segment_id]
        november = report[11, segment_id]
        assert (october.state, october.first_time_buyers) == ("born", october.buyers)
        assert (november.state, november.retained_share, november.drift) == (
            "continued",
            1,
            pytest.approx(0),
        )
        assert november.mean_spend == pytest.approx(100 * (segment_id - 1), abs=1e-9)
    assert (report[12, 1].state, report[12, 1].went_to) == ("ended", "segment 2")
    assert (report[12, 2].merged, report[12, 2].came_from) == (
        True,
        "segment 1, segment 2",
    )
    assert (report[12, 5].split, report[12, 5].went_to) == (
        True,
        "segment 5, segment 6",
    )
    assert (report[12, 6].state, report[12, 6].came_from, report[12, 6].buyers) == (
        "born",
        "segment 5",
        4,
    )


def test_lloyd_selects_initialization_by_final_cost_and_raises_if_not_converged(spark):
    points = as_points(
        create_literal_df(
            spark, [(0, 0), (0, 1), (4, 0), (4, 1)], "x double, y double"
        ),
        ["x", "y"],
    )
    initial_centroids = {
        (0, 2): [np.array([[2.0, 0], [2, 1]]), np.array([[-50.0, 0], [54, 0]])]
    }
    assert run_lloyd(points, initial_centroids)[0, 2].cost == pytest.approx(1)
    with pytest.raises(RuntimeError, match="not converged"):
        run_lloyd(points, initial_centroids, max_passes=1)


def test_final_streaming_update_converges_on_all_buyers(spark, small_shop):
    history = streams.stream_cluster_updates(spark, small_shop).toPandas()
    last_update = history[history.update_number == 3]
    points = buyers_of(small_shop)[SCORE_COLUMNS].to_numpy()
    centroids, mean, stddev = (
        last_update.filter(like=f"{prefix}_").to_numpy()
        for prefix in ("centre", "mean", "deviation")
    )
    centroid_distances = distances(points, (centroids - mean) / stddev)
    labels = centroid_distances.argmin(axis=1)
    next_iteration_cost = sum(
        points[labels == c].var(axis=0).sum() * (labels == c).sum() for c in range(5)
    )
    assert np.bincount(labels).tolist() == last_update.buyers.tolist()
    assert next_iteration_cost == pytest.approx(
        centroid_distances.min(axis=1).sum(), rel=1e-4
    )


def test_clustering_queries_on_five_pairs_of_identical_buyers(spark, tmp_path):
    """Purchase counts 1, 2, 4, 8 and 16 have mean 6.2 and variance 29.76; every purchase has price 1."""
    rows = [purchase(user=user) for user in range(10) for _ in range(2 ** (user // 2))]
    shop = write_shop_tables(tmp_path, shop_events=rows)
    counts = [1.0, 2.0, 4.0, 8.0, 16.0]
    sums_of_squares = [148.8, 28.75, 14 / 3, 0.5, *[0] * 6]
    assert_same_rows(
        models.kmeans_elbow(spark, shop),
        [(k, 10, 4 * s / 29.76) for k, s in enumerate(sums_of_squares, 1)],
    )

    assignments = to_pandas_by_user(models.kmeans_assign(spark, shop))
    assert sorted(assignments.groupby("cluster").purchases.agg(list)) == [
        [count, count] for count in counts
    ]
    expected = [
        (rank + 1, name, 2, counts[rank])
        for rank, name in enumerate(clustering.CLUSTER_NAMES)
    ]
    assert_same_rows(models.cluster_profile(spark, shop), expected)
    tracked = models.track_clusters_monthly(spark, shop).select(
        "segment", "state", "buyers", "mean_spend"
    )
    assert_same_rows(
        tracked,
        [(f"segment {rank}", "born", 2, count) for rank, count in enumerate(counts, 1)],
    )
