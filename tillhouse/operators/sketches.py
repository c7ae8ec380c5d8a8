"""Approximate aggregations using bounded-size sketches, for when exact results do not justify the shuffle cost."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    expr,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    isnull,
    lit,
    percentile_approx,
    sequence,
    signum,
    spark_partition_id,
    struct,
    when,
)

from tillhouse.functions.times import day_of, month_of
from tillhouse.operators.distributions import QUARTILES, rank_values, value_counts
from tillhouse.operators.joins import frequent_items, join_null_safe, lookup_join
from tillhouse.operators.sales import day_and_month_periods
from tillhouse.operators.spending import user_mean_price
from tillhouse.schemas import PRICE_TYPE
from tillhouse.sources.scratch import materialize

# Prices of this magnitude or greater exceed the 15 significant digits that a double is guaranteed to preserve.
_DOUBLE_PRECISION_LIMIT = 10**13


def daily_buyer_sketches(purchases: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Return daily purchase counts and HyperLogLog buyer sketches (by default 8 KB, 0.8% standard error)."""
    return purchases.groupBy(day_of("event_time").alias("day")).agg(
        count("*").alias("purchase_rows"),
        hll_sketch_agg("user_id", lg_config_k).alias("sketch"),
    )


def estimate_buyers_from_sketches(sketches: DataFrame) -> DataFrame:
    """Merge `daily_buyer_sketches` into buyer estimates per day, per month and overall."""
    all_time_period = struct(
        lit("all").alias("grain"), lit(None).cast("date").alias("period")
    )
    return (
        sketches.select("*", inline(array(*day_and_month_periods(), all_time_period)))
        .groupBy("grain", "period")
        .agg(
            F.sum("purchase_rows").alias("purchase_rows"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("buyers"),
        )
    )


def approx_price_quartiles(events: DataFrame, rank_error: float = 0.001) -> DataFrame:
    """Estimate price quartiles per month and event type. Each is an observed price near the exact rank.

    The sketch stores doubles. The few prices large enough to lose precision are also ranked exactly,
    and any quartile in that range is taken from the exact ranking.
    """
    keys = ["month", "event_type"]
    prices = events.where(isnotnull("price")).withColumn(
        "month", month_of("event_time")
    )
    group_stats = prices.groupBy(*keys).agg(
        count("*").alias("n"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
        percentile_approx(
            col("price").cast("double"), [0.25, 0.5, 0.75], round(1 / rank_error)
        ).alias("estimates"),
    )

    def resolve_quartile(index: int) -> Column:
        estimate = col("estimates")[index]
        value = col("value")
        target_rank = col("n") * (index + 1) / 4
        rows_before = col("before") + when(
            value > 0, col("n") - col("overall")
        ).otherwise(0)
        rank_distance = greatest(
            rows_before - target_rank, target_rank - rows_before - col("count"), lit(0)
        )
        nearest = F.min(
            when(signum(value) == signum(estimate), struct(rank_distance, value))
        )["value"]
        return when(
            F.abs(estimate) < _DOUBLE_PRECISION_LIMIT, estimate.cast(PRICE_TYPE)
        ).otherwise(nearest)

    extremes = prices.where(
        (col("price") <= -_DOUBLE_PRECISION_LIMIT)
        | (col("price") >= _DOUBLE_PRECISION_LIMIT)
    )
    exact_ranks = rank_values(value_counts(extremes, "price", keys), keys)
    quartiles = (
        resolve_quartile(index).alias(name) for index, name in enumerate(QUARTILES)
    )
    resolved = (
        join_null_safe(group_stats, exact_ranks, keys, "left")
        .groupBy(*group_stats.columns)
        .agg(*quartiles)
    )
    return resolved.select(*keys, "n", "min_price", *QUARTILES, "max_price")


def approx_buyer_percentiles(purchases: DataFrame, resolution: int = 1000) -> DataFrame:
    """Estimate percentiles 1 to 99 of buyer purchase count, spend and mean price, within `1 / resolution` rank error.

    Each partition is summarized as `resolution` equally weighted quantiles. These are ranked globally,
    which avoids merging every partition's sketch in a single task.
    """
    measures = {
        "purchases": "priced_purchases",
        "spend": "spend",
        "mean_price": "mean_price",
    }
    probabilities = ", ".join(str((i + 0.5) / resolution) for i in range(resolution))
    quantiles = expr(
        f"percentile_approx(value, array({probabilities}), {5 * resolution})"
    )
    weighted_values = (
        user_mean_price(purchases)
        .select(
            *(
                col(column).cast("double").alias(name)
                for name, column in measures.items()
            )
        )
        .unpivot([], list(measures), "measure", "value")
        .groupBy(spark_partition_id(), "measure")
        .agg(count("*").alias("buyers"), quantiles.alias("values"))
        .withColumn("value", explode("values"))
        .groupBy("measure", "value")
        .agg(F.sum("buyers").alias("count"))
    )
    min_pct = expr("before * 100 div overall + 1")
    max_pct = expr("least((before + count) * 100 div overall, 99)")
    percentile_values = rank_values(weighted_values, ["measure"]).where(
        min_pct <= max_pct
    )
    return percentile_values.withColumn(
        "percentile", explode(sequence(min_pct, max_pct))
    ).selectExpr(
        "measure",
        "int(percentile) AS percentile",
        f"overall div {resolution} AS buyers",
        "value",
    )


def approx_hot_products(events: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Find monthly heavy hitters: all products with at least `min_share` of events, and none below half that."""
    product_events = events.where(isnotnull("product_id")).withColumn(
        "month", month_of("event_time")
    )
    counts = frequent_items(
        product_events, col("product_id"), round(12 / min_share), ["month"]
    )
    counts = materialize(counts.toDF("month", "product_id", "event_rows"))
    monthly_totals = counts.where(isnull("product_id")).select(
        "month", col("event_rows").alias("month_rows")
    )
    return (
        lookup_join(counts.where(isnotnull("product_id")), monthly_totals, ["month"])
        .where(col("event_rows") >= col("month_rows") * min_share * 0.75)
        .select("month", "product_id", "month_rows", "event_rows")
    )
