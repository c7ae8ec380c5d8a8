"""Market basket analysis. A basket is one user's purchases in one session."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    count_distinct,
    explode,
    isnotnull,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from tillhouse.functions.money import safe_divide, total
from tillhouse.operators.joins import (
    join_null_safe,
    lookup_join,
    get_shuffle_partitions,
)
from tillhouse.operators.sales import aggregate_sales
from tillhouse.sources.scratch import materialize

BASKET_KEYS = ("user_id", "user_session")


def _drop_null_basket_keys(purchases: DataFrame) -> DataFrame:
    return purchases.where(isnotnull("user_id") & isnotnull("user_session"))


def user_basket_value(purchases: DataFrame) -> DataFrame:
    """Return each buyer's basket count and their largest and mean basket value."""
    return (
        aggregate_sales(_drop_null_basket_keys(purchases), *BASKET_KEYS)
        .groupBy("user_id")
        .agg(
            count("*").alias("baskets"),
            F.sum("purchase_rows").alias("purchase_rows"),
            total("revenue").alias("spend"),
            F.max("revenue").alias("largest_basket"),
        )
        .withColumn("mean_basket", safe_divide("spend", "baskets"))
    )


def _count_cooccurrences(items: DataFrame, tile_size: int) -> DataFrame:
    """Count the baskets containing each product pair. Large baskets are salted into tiles for the self-join."""
    num_tiles = ceil(col("size") / tile_size)
    left = items.select(
        *BASKET_KEYS,
        explode(sequence(lit(0), num_tiles - 1)).alias("tile"),
        col("product_id").alias("product_a"),
    )
    right = items.select(
        *BASKET_KEYS,
        pmod(xxhash64("product_id"), num_tiles).alias("tile"),
        col("product_id").alias("product_b"),
    )
    # This join fans out, so repartition explicitly to stop Spark from coalescing its input into a few tasks.
    return (
        left.repartition(get_shuffle_partitions(items), *BASKET_KEYS, "tile")
        .join(right, [*BASKET_KEYS, "tile"])
        .where(col("product_a") < col("product_b"))
        .groupBy("product_a", "product_b")
        .agg(count("*").alias("meetings"))
    )


def products_bought_together(
    purchases: DataFrame, min_baskets: int = 2, tile_size: int = 256
) -> DataFrame:
    """Return all product pairs that co-occur in at least `min_baskets` baskets, with exact counts and lift.

    Enumerating all pairs is quadratic in basket size, and most pairs in a bulk order never recur. Each
    product is therefore excluded from its own largest basket. A pair that shares several baskets is still
    counted in all of them except possibly the largest, which is checked with one lookup per pair. A bulk
    order thus only generates pairs for products that also appear in an even larger one.
    """
    if min_baskets < 2:
        raise ValueError("pairs must share at least two baskets")
    distinct_items = (
        _drop_null_basket_keys(purchases)
        .where(isnotnull("product_id"))
        .select(*BASKET_KEYS, "product_id")
        .distinct()
    )
    basket_sizes = materialize(
        distinct_items.groupBy(*BASKET_KEYS).agg(count("*").alias("size"))
    )
    items = materialize(
        lookup_join(
            distinct_items,
            basket_sizes,
            BASKET_KEYS,
            "inner",
            skew_like=_drop_null_basket_keys(purchases),
        )
    )
    basket = struct("size", *BASKET_KEYS)
    frequent_products = materialize(
        items.groupBy("product_id")
        .agg(count("*").alias("baskets"), F.max(basket).alias("largest"))
        .where(col("baskets") >= min_baskets)
    )
    eligible_items = lookup_join(
        items, frequent_products, ["product_id"], "inner"
    ).where(basket != col("largest"))
    pairs = cooccurrences = materialize(_count_cooccurrences(eligible_items, tile_size))
    for side in "ab":
        renames = {
            "product_id": f"product_{side}",
            "baskets": f"baskets_{side}",
            "largest": f"largest_{side}",
        }
        pairs = lookup_join(
            pairs,
            frequent_products.withColumnsRenamed(renames),
            [f"product_{side}"],
            "inner",
            skew_like=cooccurrences,
        )

    # Only the smaller of the two excluded baskets can contain both products.
    excluded_basket = least("largest_a", "largest_b")
    other_product = when(
        excluded_basket == col("largest_a"), col("product_b")
    ).otherwise(col("product_a"))
    probes = pairs.withColumns(
        {
            "product_id": other_product,
            **{key: excluded_basket[key] for key in BASKET_KEYS},
        }
    )
    joined = join_null_safe(
        probes.drop("largest_a", "largest_b"),
        items,
        [*BASKET_KEYS, "product_id"],
        "left",
    )
    pair_count = col("meetings") + isnotnull("size").cast("long")
    num_baskets = items.agg(count_distinct(*BASKET_KEYS)).scalar()
    return joined.where(pair_count >= min_baskets).select(
        "product_a",
        "product_b",
        pair_count.alias("baskets_both"),
        "baskets_a",
        "baskets_b",
        (
            pair_count.cast("double")
            * num_baskets
            / (col("baskets_a").cast("double") * col("baskets_b"))
        ).alias("lift"),
    )
