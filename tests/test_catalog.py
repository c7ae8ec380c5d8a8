from tests.support import assert_same_rows, event, make_events_df, make_items_df
from tillhouse.operators.catalog import enrich_events, resolve_catalog
from tillhouse.plans.deliveries import CATALOG, upsert_catalog


def test_resolve_catalog_selects_most_complete_row_without_merging_fields(spark):
    items = [
        (1, 5, None, None),
        (1, None, "b", "x"),
        (1, None, "a", "y"),
        (2, None, None, None),
        (None, 1, "a", "x"),
    ]
    assert_same_rows(
        resolve_catalog(make_items_df(spark, items)), [(1, None, "a", "y", 3)]
    )


def test_enrichment_preserves_rows_and_does_not_overwrite_with_nulls(spark):
    events_df = make_events_df(
        spark, [event(product=product) for product in (1, 1, 2, None)]
    )
    enriched_df = enrich_events(
        events_df,
        make_items_df(spark, [(1, 5, "a", "x"), (1, 5, "a", "x"), (None, 9, "n", "n")]),
    )
    reenriched_df = enrich_events(
        enriched_df, make_items_df(spark, [(1, None, "", None)])
    )
    assert reenriched_df.columns == enriched_df.columns
    assert_same_rows(
        reenriched_df.select("product_id", "category_id", "category_code", "brand"),
        [
            (1, 5, "", "x"),
            (1, 5, "", "x"),
            (2, None, None, None),
            (None, None, None, None),
        ],
    )


def test_upsert_catalog_is_idempotent(spark, store):
    upsert_catalog(
        store,
        make_items_df(spark, [(1, 5, None, "x"), (2, 6, "b", "y"), (3, 7, "c", "z")]),
    )
    updates_df = make_items_df(
        spark, [(1, None, "a", None), (2, 6, None, None), (4, 8, None, None)]
    )
    expected = [
        (1, 5, "a", "x"),
        (2, 6, "b", "y"),
        (3, 7, "c", "z"),
        (4, 8, None, None),
    ]
    for actions in (
        ["updated", "unchanged", "unchanged", "inserted"],
        ["unchanged"] * 4,
    ):
        assert_same_rows(
            upsert_catalog(store, updates_df),
            [(*row, action) for row, action in zip(expected, actions)],
        )
        assert_same_rows(store.read(CATALOG), expected)
