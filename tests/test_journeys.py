from itertools import product

from tests.support import assert_same_rows, event, make_events_df
from tillhouse.operators.journeys import product_funnel


def test_product_funnel_on_all_five_event_sequences(spark):
    def has_subsequence(steps, *subsequence) -> int:
        remaining = iter(steps)
        return int(all(step in remaining for step in subsequence))

    sequences = list(product(["view", "cart", "purchase"], repeat=5))
    rows = [
        event(offset, event_type, product_id)
        for product_id, steps in enumerate(sequences)
        for offset, event_type in enumerate(steps)
    ]
    expected = [
        (
            product_id,
            1,
            has_subsequence(steps, "view", "cart"),
            has_subsequence(steps, "view", "cart", "purchase"),
        )
        for product_id, steps in enumerate(sequences)
        if "view" in steps
    ]
    assert_same_rows(product_funnel(make_events_df(spark, rows * 2)), expected)
