"""Evaluate forecasts, inactivity scores, recommendations and inferred categories on a later holdout period.

No model is trained on the holdout data. It was used to tune hyperparameters, however, so these tests guard
against regressions and are not an independent measure of accuracy.
"""

from collections import defaultdict
from datetime import date, datetime, timedelta

import numpy as np
import pytest

from tests.shops import generate_edge_case_tables, write_shop_tables
from tests.support import (
    assert_same_rows,
    event,
    make_events_df,
    purchase,
    collect_sorted_rows,
    run_sql,
)
from tillhouse.ml import inactivity, recommend
from tillhouse.ml.forecast import forecast_revenue
from tillhouse.queries import models
from tillhouse.queries import shared_sql as sql
from tillhouse.sources.datasets import read_delivery, read_events
from tillhouse.sources.literals import create_literal_df

SECONDS_PER_DAY = 86_400


def test_forecast_matches_least_squares_with_missing_days_as_zero(spark):
    rng = np.random.default_rng(2)
    revenue = rng.integers(-20, 200, 40) * rng.integers(0, 2, 40)
    days = np.arange(43)
    design_matrix = np.column_stack([days, np.eye(7)[days % 7]])
    expected = design_matrix[40:] @ np.linalg.lstsq(design_matrix[:40], revenue)[0]

    rows = [
        purchase(int(y), None, at=datetime(2022, 10, 1) + timedelta(days=x))
        for x, y in enumerate(revenue)
        if y
    ]
    actual = forecast_revenue(
        make_events_df(spark, rows), "user_id", date(2022, 10, 1), date(2022, 11, 9), 3
    )
    assert_same_rows(
        actual,
        [
            (None, date(2022, 11, 10 + offset), value)
            for offset, value in enumerate(expected)
        ],
    )


def compute_roc_auc(scores, labels) -> float:
    ranks, num_positives = scores.rank(), labels.sum()
    return (ranks[labels].sum() - num_positives * (num_positives + 1) / 2) / (
        num_positives * (len(labels) - num_positives)
    )


def test_inactivity_scores_are_calibrated_and_beat_recency_baseline(spark, medium_shop):
    predictions = models.predict_inactivity(spark, medium_shop).toPandas()
    query = "SELECT user_id, -epoch(max(event_time)) AS idle FROM shop_events WHERE user_id NOTNULL GROUP BY 1"
    users = (
        run_sql(medium_shop, query)
        .to_pandas()
        .merge(predictions, how="outer", validate="1:1")
    )
    assert users.notna().all(axis=None) and users.score.between(0, 1).all()
    assert abs(users.score.mean() - users.stayed_away.mean()) < 0.07
    assert compute_roc_auc(users.score, users.stayed_away) > compute_roc_auc(
        users.idle, users.stayed_away
    )


def test_short_history_scores_one_half_and_horizon_excludes_start_includes_end(spark):
    history = make_events_df(spark, [event(0, user=user) for user in (1, 2, 3, None)])
    holdout = make_events_df(
        spark,
        [
            event(0, user=1),
            event(28 * SECONDS_PER_DAY, user=2),
            event(28 * SECONDS_PER_DAY + 1, user=3),
        ],
    )
    actual = inactivity.with_outcome(
        inactivity.predict_inactivity(history), history, holdout
    )
    assert_same_rows(actual, [(1, 0.5, True), (2, 0.5, False), (3, 0.5, True)])
    assert_same_rows(inactivity.compute_calibration(actual), [(6, 3, 0.5, 2 / 3)])


@pytest.mark.parametrize("shop_name", ["awkward_shop", "medium_shop"])
def test_recommendations_are_complete_exclude_purchased_products_and_count_hits(
    spark, store, request, shop_name
):
    shop = request.getfixturevalue(shop_name)
    history = read_events(spark, shop)
    holdout = read_delivery(spark, shop)
    recommend.publish_recommendations(store, history, holdout)

    products = set()
    purchased_by_user = defaultdict(set)
    recommendations = defaultdict(list)
    for _, event_type, product, _, user, _ in collect_sorted_rows(
        history.dropna(subset=recommend.PAIR)
    ):
        products.add(product)
        if event_type == "purchase":
            purchased_by_user[user].add(product)
    for user, *entry in sorted(store.read(recommend.RECOMMENDATIONS).collect()):
        recommendations[user].append(entry)
    assert recommendations.keys() == purchased_by_user.keys()
    for user, entries in recommendations.items():
        ranks, recommended, scores = zip(*entries)
        assert ranks == tuple(
            range(1, 1 + min(10, len(products - purchased_by_user[user])))
        )
        assert len(set(recommended) & (products - purchased_by_user[user])) == len(
            ranks
        )
        assert list(scores) == sorted(scores, reverse=True)

    cutoff = max(row.event_time for row in history.select("event_time").collect())
    holdout_pairs = {
        (user, product)
        for event_time, event_type, product, _, user, _ in collect_sorted_rows(
            holdout.dropna(subset=recommend.PAIR)
        )
        if event_type == "purchase"
        and event_time > cutoff
        and user in purchased_by_user
        and product not in purchased_by_user[user]
    }
    by_popularity = sorted(
        products,
        key=lambda product: (
            -sum(product in purchased for purchased in purchased_by_user.values()),
            product,
        ),
    )
    baseline_hits = sum(
        product in [p for p in by_popularity if p not in purchased_by_user[user]][:10]
        for user, product in holdout_pairs
    )
    model_hits = sum(
        product in [entry[1] for entry in recommendations[user]]
        for user, product in holdout_pairs
    )
    assert_same_rows(
        store.read(recommend.HITS),
        [
            ("model", len(holdout_pairs), model_hits),
            ("most_bought", len(holdout_pairs), baseline_hits),
        ],
    )
    if shop_name == "medium_shop":
        assert model_hits > 1.2 * baseline_hits


def test_recommends_remaining_products_to_buyer_of_all_bestsellers(spark):
    rows = [
        purchase(product=product, at=product * SECONDS_PER_DAY)
        for product in range(100)
    ] + [event(user=2, product=500)]
    recommendations = recommend.Recommender.fit(make_events_df(spark, rows)).recommend()
    assert_same_rows(recommendations.drop("score"), [(1, 1, 500)])


def test_transitions_for_high_volume_user_match_global_sort(spark):
    products = np.random.default_rng(1).permutation(12_000).tolist()
    interactions = make_events_df(
        spark,
        [event(offset, product=product) for offset, product in enumerate(products)],
    )
    pairs = [*zip(products, products[1:]), *zip(products, products[2:])]
    expected = [(*transition, 1) for pair in pairs for transition in (pair, pair[::-1])]
    assert_same_rows(
        recommend.count_transitions(
            interactions.withColumnRenamed("event_time", "last_time")
        ),
        expected,
    )


def test_keeps_all_significant_association_rules_and_drops_those_explained_by_popularity(
    spark,
):
    pairs = [
        *((0, other, 10) for other in range(1, 201)),
        (-1, -2, 10**5),
        (0, -1, 500),
    ]
    symmetric_pairs = pairs + [(b, a, count) for a, b, count in pairs]
    rules = recommend.mine_association_rules(
        create_literal_df(
            spark, symmetric_pairs, "product_id long, suggested long, count long"
        )
    )
    assert_same_rows(
        rules.where("product_id = 0"),
        [(0, other, 10 / 2500) for other in range(1, 201)],
    )


def test_recommendation_queries_with_two_buyers(spark, tmp_path):
    history = [
        purchase(user=1, product=1),
        purchase(user=2, product=2),
        event(SECONDS_PER_DAY, "cart", product=3),
    ]
    holdout = [
        purchase(user=1, product=product, at=2 * SECONDS_PER_DAY)
        for product in (1, 3, 4)
    ]
    shop = write_shop_tables(tmp_path, shop_events=history, new_events=holdout)
    expected = [(1, 1, 2, 0.5), (1, 2, 3, 0.1), (2, 1, 1, 0.5), (2, 2, 3, 0.0)]
    assert_same_rows(models.recommend_products(spark, shop), expected)
    assert_same_rows(
        models.recommendation_hits(spark, shop),
        [("model", 2, 1), ("most_bought", 2, 1)],
    )


def test_delivery_changes_outcomes_but_not_inactivity_scores(
    spark, awkward_shop, tmp_path
):
    shop_without_delivery = write_shop_tables(
        tmp_path, shop_events=generate_edge_case_tables()["shop_events"]
    )
    predictions = models.predict_inactivity(spark, awkward_shop).toArrow()
    assert_same_rows(
        models.predict_inactivity(spark, shop_without_delivery),
        [(*row[:2], True) for row in collect_sorted_rows(predictions)],
    )

    users = predictions.to_pandas()
    score_bins = users.groupby((users.score * 10).astype(int).clip(upper=9) + 1)
    expected = [
        (bin_id, len(group), group.score.mean(), group.stayed_away.mean())
        for bin_id, group in score_bins
    ]
    assert not users.stayed_away.all()
    assert_same_rows(models.inactivity_calibration(spark, awkward_shop), expected)


def test_infers_categories_from_sessions_with_fallback_to_most_common(spark, tmp_path):
    products_by_session = {"a": [1, 10], "b": [1, 2, 3, 11, None], None: [1, 12]}
    shop = write_shop_tables(
        tmp_path,
        shop_events=[
            event(product=product, session=session)
            for session, products in products_by_session.items()
            for product in products
        ],
        product_catalog=[(1, 7), (2, 8), (3, 8), (10, None, "code")],
        product_updates=[(10, 9)],
    )
    assert_same_rows(
        models.infer_product_categories(spark, shop),
        [(10, 7, 9), (11, 8, None), (12, 8, None)],
    )


def test_inferred_category_accuracy_is_close_to_session_majority_vote(
    spark, medium_shop
):
    query = f"""
        WITH seen AS (SELECT DISTINCT user_session, product_id FROM shop_events)
        SELECT own.product_id, category_id
        FROM seen own JOIN seen other USING (user_session)
        JOIN {sql.resolve_catalog("product_catalog")} known ON known.product_id = other.product_id AND category_id NOTNULL
        GROUP BY 1, 2 QUALIFY row_number() OVER (PARTITION BY own.product_id ORDER BY count(*) DESC, category_id) = 1"""
    baseline_categories = dict(collect_sorted_rows(run_sql(medium_shop, query)))
    labeled_rows = (
        models.infer_product_categories(spark, medium_shop).dropna().collect()
    )
    num_correct = sum(prediction == label for _, prediction, label in labeled_rows)
    assert (
        num_correct
        >= 0.9
        * sum(
            baseline_categories.get(product) == label
            for product, _, label in labeled_rows
        )
        > 0
    )
