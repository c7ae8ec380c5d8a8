import random
from collections import Counter
from itertools import combinations

import pytest

from tests.support import assert_same_rows, make_events_df, purchase
from tillhouse.operators.baskets import products_bought_together


def make_purchases_df(spark, baskets):
    return make_events_df(
        spark,
        [
            purchase(user=user, product=p)
            for user, basket in enumerate(baskets)
            for p in basket
        ],
    )


@pytest.mark.parametrize("min_baskets", [2, 3])
def test_product_pairs_match_brute_force_counts(spark, min_baskets):
    rng = random.Random(min_baskets)
    baskets = [
        sorted(rng.sample(range(40), rng.choice([1, 2, 3, 3, 8, 8, 20])))
        for _ in range(30)
    ]
    product_counts = Counter(product for basket in baskets for product in basket)
    pair_counts = Counter(
        pair for basket in baskets for pair in combinations(basket, 2)
    )
    expected = [
        (
            a,
            b,
            pair_count,
            product_counts[a],
            product_counts[b],
            pair_count * len(baskets) / (product_counts[a] * product_counts[b]),
        )
        for (a, b), pair_count in pair_counts.items()
        if pair_count >= min_baskets
    ]
    assert_same_rows(
        products_bought_together(
            make_purchases_df(spark, baskets), min_baskets, tile_size=3
        ),
        expected,
    )


def test_bulk_order_is_counted_without_generating_all_pairs(spark):
    """The 100,000-product basket would generate five billion pairs, and nearly every product is also bought alone."""
    baskets = [range(100_000), [1, 2], *([product] for product in range(3, 100_000))]
    result_df = products_bought_together(make_purchases_df(spark, baskets))
    assert_same_rows(result_df, [(1, 2, 2, 2, 2, len(baskets) / 2)])


def test_skewed_basket_and_product_keys_are_salted(spark, salted_keys):
    baskets = [range(1000, 2000), *([0, product] for product in [*range(1, 200)] * 2)]
    result_df = products_bought_together(make_purchases_df(spark, baskets))
    assert_same_rows(
        result_df, [(0, product, 2, 398, 2, 399 / 398) for product in range(1, 200)]
    )
    assert {("user_id", "user_session"), ("product_a",)} <= salted_keys
