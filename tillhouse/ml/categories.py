"""Infer missing product categories from session co-occurrence.

Shoppers tend to browse one category at a time. Each session is aggregated to its dominant category before
being joined to its uncategorized products, so the cost stays linear even for very long crawler sessions.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    isnotnull,
    isnull,
    struct,
    zeroifnull,
)

from tillhouse.operators.catalog import resolve_catalog
from tillhouse.operators.joins import lookup_join
from tillhouse.sources.scratch import materialize


def get_known_categories(items: DataFrame) -> DataFrame:
    """Return `product_id` and `category_id` for products that have a category in the resolved catalog."""
    return (
        resolve_catalog(items)
        .where(isnotnull("category_id"))
        .select("product_id", "category_id")
    )


def _top_category(votes_col: str) -> Column:
    """Return an aggregate expression for the category with the most votes, breaking ties by lowest id."""
    return F.min(struct(-col(votes_col), "category_id"))["category_id"].alias(
        "category_id"
    )


def infer_categories(events: DataFrame, items: DataFrame) -> DataFrame:
    """Infer a `category_id` for every `product_id` in `events` that has no category in `items`.

    Each session votes for its dominant category, weighted by that category's share of its categorized products.
    Products without votes fall back to the catalog's largest category, or null if there is none.
    """
    known_categories = materialize(get_known_categories(items))
    session_products = (
        events.where(isnotnull("product_id"))
        .select("user_session", "product_id")
        .distinct()
    )
    session_products = materialize(
        lookup_join(
            session_products, known_categories, ["product_id"], skew_like=events
        )
    )
    session_votes = (
        session_products.dropna()
        .groupBy("user_session", "category_id")
        .count()
        .groupBy("user_session")
    )
    # Use integer weights so that ties do not depend on summation order.
    vote_weight = ceil(1000 * F.max("count") / (F.sum("count") + 2))
    session_votes = materialize(
        session_votes.agg(_top_category("count"), vote_weight.alias("votes"))
    )

    uncategorized = session_products.where(isnull("category_id")).drop("category_id")
    votes = lookup_join(uncategorized, session_votes, ["user_session"]).groupBy(
        "product_id", "category_id"
    )
    inferred = (
        votes.agg(zeroifnull(F.sum("votes")).alias("votes"))
        .groupBy("product_id")
        .agg(_top_category("votes"))
    )
    fallback_category = (
        known_categories.groupBy("category_id")
        .count()
        .agg(_top_category("count"))
        .scalar()
    )
    return inferred.withColumn(
        "category_id", coalesce("category_id", fallback_category)
    )
