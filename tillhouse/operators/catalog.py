"""Deduplicate the product catalog and enrich events with product attributes."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnotnull, isnull, struct, when

from tillhouse.functions.ordering import nulls_last_fields
from tillhouse.operators.events import add_columns_if_missing
from tillhouse.operators.joins import lookup_join
from tillhouse.schemas import ATTRIBUTE_SCHEMA, ATTRIBUTES
from tillhouse.sources.scratch import materialize


def count_non_null_attributes() -> Column:
    """Count the non-null attributes in a row. Empty strings count as non-null."""
    return sum(isnotnull(name).cast("int") for name in ATTRIBUTES)


def drop_empty_items(items: DataFrame) -> DataFrame:
    """Drop rows whose attributes are all null."""
    return items.dropna(how="all", subset=list(ATTRIBUTES))


def resolve_catalog(items: DataFrame) -> DataFrame:
    """Deduplicate non-empty items to one row per product, with the source row count as `candidates`.

    Item files contain duplicate products, so joining them directly would fan out events. The most
    complete row is kept whole, with ties broken by the smallest values, so row order never matters.
    """
    sort_key = struct(-count_non_null_attributes(), *nulls_last_fields(ATTRIBUTES))
    return (
        drop_empty_items(items)
        .where(isnotnull("product_id"))
        .groupBy("product_id")
        .agg(F.min(sort_key).alias("best"), count("*").alias("candidates"))
        .select("product_id", *(f"best.{name}" for name in ATTRIBUTES), "candidates")
    )


def apply_catalog(
    df: DataFrame, catalog: DataFrame, skew_like: DataFrame | None = None
) -> DataFrame:
    """Add product attributes from an already resolved catalog. See `enrich_events`."""
    catalog_attributes = catalog.select(
        "product_id", *(col(name).alias(f"_listed_{name}") for name in ATTRIBUTES)
    )
    aligned = add_columns_if_missing(df, ATTRIBUTE_SCHEMA)
    joined = lookup_join(
        aligned, catalog_attributes, ["product_id"], skew_like=skew_like
    )
    coalesced_cols = {name: coalesce(f"_listed_{name}", name) for name in ATTRIBUTES}
    return joined.withColumns(coalesced_cols).select(*aligned.columns)


def enrich_events(
    events: DataFrame, items: DataFrame, skew_like: DataFrame | None = None
) -> DataFrame:
    """Add product attributes to each event, preserving the row count.

    Non-null catalog attributes overwrite existing values; nulls leave them unchanged. See
    `lookup_join` for `skew_like`.
    """
    return apply_catalog(
        events, materialize(resolve_catalog(items).drop("candidates")), skew_like
    )


def merge_catalogs(catalog: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert resolved `updates` into a resolved catalog; `action` is inserted, updated or unchanged."""
    old = catalog.select("product_id", struct(*ATTRIBUTES).alias("old"))
    new = updates.select("product_id", struct(*ATTRIBUTES).alias("new"))
    merged = struct(
        *(coalesce(f"new.{name}", f"old.{name}").alias(name) for name in ATTRIBUTES)
    )
    action = (
        when(isnull("old"), "inserted")
        .when(merged == col("old"), "unchanged")
        .otherwise("updated")
    )
    joined = old.join(new, "product_id", "full").withColumns(
        {"merged": merged, "action": action}
    )
    return joined.select("product_id", "merged.*", "action")
