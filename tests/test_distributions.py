from decimal import Decimal

import numpy as np
import pytest

from tests.support import assert_same_rows, event, make_events_df, purchase
from tillhouse.operators import spending
from tillhouse.operators.distributions import (
    box_outliers,
    box_stats,
    describe,
    histograms,
    quartiles,
)
from tillhouse.operators.events import event_type_report
from tillhouse.sources.literals import create_literal_df


def make_purchases_df(spark, *amounts):
    return make_events_df(
        spark, [purchase(amount, user=user) for user, amount in enumerate(amounts)]
    )


def test_describe_uses_sample_stddev_and_interpolated_quartiles(spark):
    summary = describe(make_purchases_df(spark, 1, 2, 3, 4, None), "price")
    assert_same_rows(summary, [(4, 2.5, (5 / 3) ** 0.5, 1.0, 1.75, 2.5, 3.25, 4.0)])


@pytest.mark.parametrize("value_type", ["double", "bigint"])
def test_quartiles_match_numpy_across_magnitudes(spark, value_type):
    rng = np.random.default_rng(3)
    python_type = float if value_type == "double" else int
    groups = {
        size: [python_type(x) for x in rng.standard_cauchy(size) ** 3]
        for size in (1, 2, 3, 4, 5, 6, 501)
    }
    df = create_literal_df(
        spark,
        [(key, x) for key, xs in groups.items() for x in xs],
        f"key int, x {value_type}",
    )
    actual = {
        row.key: [float(value) for value in row[2:]]
        for row in quartiles(df, "x", ["key"]).collect()
    }
    assert actual == {
        key: pytest.approx(np.percentile(xs, [25, 50, 75]))
        for key, xs in groups.items()
    }


def test_whiskers_end_at_observed_values_but_never_inside_the_box(spark):
    columns = ["whisker_low", "whisker_high", "outliers"]
    assert_same_rows(
        box_stats(make_purchases_df(spark, 1, 2, 3, 4, 100), "price").select(columns),
        [(1.0, 4.0, 1)],
    )
    assert_same_rows(
        box_stats(make_purchases_df(spark, 1, 1, 1, 101), "price").select(columns),
        [(1.0, 26.0, 1)],
    )


def test_price_exactly_on_tukey_fence_is_not_an_outlier(spark):
    purchases = make_purchases_df(
        spark, "-0.21", "-0.20", "0.10", "0.10", "0.20", "0.30", "0.30", "0.60", "0.61"
    )
    actual = box_outliers(purchases, "price").select("price", "side", "fence")
    assert_same_rows(
        actual, [(Decimal("-0.21"), "low", -0.2), (Decimal("0.61"), "high", 0.6)]
    )


def test_equal_repeating_decimal_means_are_not_outliers(spark):
    purchases = make_events_df(
        spark, [purchase(price, user) for user in range(4) for price in (30, 30, 31)]
    )
    [stats] = spending.user_price_box(purchases).collect()
    assert (stats.n, stats.std, stats.outliers, stats.median) == (
        4,
        0.0,
        0,
        pytest.approx(91 / 3),
    )


@pytest.mark.parametrize("values", [range(11), [3, 3], [-4, 96]])
def test_histograms_match_numpy(spark, values):
    counts, edges = np.histogram(list(values), bins=5)
    expected = [
        ("m", i + 1, edges[i], edges[i + 1], int(n)) for i, n in enumerate(counts)
    ]
    assert_same_rows(
        histograms(make_purchases_df(spark, *values), {"m": "price"}), expected
    )


def test_spend_limit_is_exclusive_and_purchase_limit_is_inclusive(spark):
    rows = [
        purchase(225, 1),
        purchase(None, 2),
        *[purchase("2.50", 3)] * 40,
        *[purchase(1, 4)] * 41,
    ]
    assert_same_rows(
        spending.user_frequency_monetary(make_events_df(spark, rows)),
        [(3, 40, Decimal(100))],
    )


def test_price_band_filter_uses_unrounded_mean(spark):
    rows = [
        purchase("27.99", 1),
        purchase(28, 1),
        purchase("42.90", 2),
        purchase("43.10", 2),
        purchase(30, None),
    ]
    in_band = spending.users_in_price_band(
        spending.user_mean_price(make_events_df(spark, rows))
    )
    assert_same_rows(in_band, [(2, 2, Decimal(86), 43.0)])


def test_empty_deciles_are_omitted_with_fewer_than_ten_buyers(spark):
    deciles = spending.spend_deciles(
        spending.buyer_totals(make_purchases_df(spark, 5, 5, -10))
    )
    assert_same_rows(
        deciles.select("decile", "buyers", "cumulative_share"),
        [(d, 1, None) for d in (1, 4, 7)],
    )


def test_tied_values_get_same_rfm_score(spark):
    scores = spending.rfm_scores(
        spending.buyer_totals(make_purchases_df(spark, 1, 2, 2, 2, 9))
    )
    assert_same_rows(
        scores.select("r_score", "f_score", "m_score"),
        [(1, 1, m) for m in (1, 2, 2, 2, 5)],
    )


def test_event_type_shares_round_half_up_and_sort_descending(spark):
    rows = [event(kind=None), event(kind=""), *[event()] * 14]
    assert [
        tuple(row) for row in event_type_report(make_events_df(spark, rows)).collect()
    ] == [
        ("view", 14, Decimal("87.5"), 1),
        ("", 1, Decimal("6.3"), 2),
        (None, 1, Decimal("6.3"), 2),
    ]


@pytest.mark.parametrize(
    ("baskets", "expected"),
    [
        ([[30, 31, 31], [30, 31, 31], [31], [32], [34]], (92 / 3, 34.0, 0)),
        ([[33, 33, 34], [33, 33, 34], [33], [32], [30]], (30.0, 100 / 3, 0)),
        (
            [[30, 31, 31], [30, 31, 31], [31], [32], [34] * 999 + ["34.01"]],
            (92 / 3, 32.0, 1),
        ),
    ],
    ids=["on the upper fence", "on the lower fence", "just beyond"],
)
def test_mean_price_fences_use_unrounded_means(spark, baskets, expected):
    """The IQR is 4/3, so the Tukey fences are exactly Q1 - 2 and Q3 + 2."""
    purchases = make_events_df(
        spark,
        [
            purchase(price, user)
            for user, basket in enumerate(baskets)
            for price in basket
        ],
    )
    assert_same_rows(
        spending.user_price_box(purchases).select(
            "whisker_low", "whisker_high", "outliers"
        ),
        [expected],
    )
