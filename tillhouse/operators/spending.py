"""Buyer spend metrics, distributions and RFM scores. `purchases` arguments must contain only purchase events."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    explode,
    greatest,
    isnotnull,
    least,
    lit,
    sequence,
    when,
)

from tillhouse.functions.money import safe_divide, total
from tillhouse.functions.times import MICROSECOND, time_bucket_index
from tillhouse.operators.distributions import (
    box_stats,
    histograms,
    rank_values,
    value_at,
    value_counts,
)
from tillhouse.operators.joins import with_summary
from tillhouse.operators.running import (
    CHUNK_ID,
    running_total,
    split_into_sorted_chunks,
)
from tillhouse.operators.sales import aggregate_sales
from tillhouse.sources.scratch import materialize

# Inclusive range of mean prices for the per-user box plot.
PRICE_BAND = (28, 43)
# The histograms exclude heavy buyers. The spend limit is exclusive and the purchase limit is inclusive.
SPEND_LIMIT = 225
PURCHASE_LIMIT = 40
HISTOGRAM_BINS = 5

Amount = int | Decimal


def buyer_totals(purchases: DataFrame, *keys: Column) -> DataFrame:
    """Aggregate `last_purchase`, `purchases` and `spend` by non-null user ID and any additional `keys`."""
    return (
        purchases.where(isnotnull("user_id"))
        .groupBy("user_id", *keys)
        .agg(
            F.max("event_time").alias("last_purchase"),
            count("*").alias("purchases"),
            total("price").alias("spend"),
        )
    )


def user_purchase_counts(purchases: DataFrame) -> DataFrame:
    """Count purchases per user. Null user IDs are grouped as one user."""
    return purchases.groupBy("user_id").agg(count("*").alias("purchases"))


def user_mean_price(purchases: DataFrame) -> DataFrame:
    """Return the mean unit price per non-null user ID. For the mean per basket, see `user_basket_value`."""
    return (
        aggregate_sales(purchases.dropna(subset=["user_id", "price"]), "user_id")
        .withColumnsRenamed({"purchase_rows": "priced_purchases", "revenue": "spend"})
        .withColumn("mean_price", safe_divide("spend", "priced_purchases"))
    )


def users_in_price_band(
    user_means: DataFrame, band: tuple[Amount, Amount] = PRICE_BAND
) -> DataFrame:
    """Filter the output of `user_mean_price` to users whose exact mean is within `band`, inclusive."""
    min_spend, max_spend = (col("priced_purchases") * lit(bound) for bound in band)
    return user_means.where(col("spend").between(min_spend, max_spend))


def user_price_box(
    purchases: DataFrame, band: tuple[Amount, Amount] = PRICE_BAND
) -> DataFrame:
    """Compute `box_stats` for user mean prices within `band`. A mean exactly on a fence is not an outlier.

    The band bounds the means, so they fit in a decimal with precision 28 and, by default, scale 26.
    """
    users = users_in_price_band(user_mean_price(purchases), band)
    scale = 28 - len(str(int(max(map(abs, band)))))
    mean = col("spend").cast(f"decimal(38,{scale})") / col("priced_purchases").cast(
        "decimal(10,0)"
    )
    return box_stats(
        users.select(mean.cast(f"decimal(28,{scale})").alias("mean_price")),
        "mean_price",
        rounded=True,
    )


def price_distribution_report(
    purchases: DataFrame, band: tuple[Amount, Amount] = PRICE_BAND
) -> DataFrame:
    """Return box plot statistics for all prices (`subject` "price") and user mean prices ("user_mean")."""
    price_stats = box_stats(purchases, "price").select(
        lit("price").alias("subject"), "*"
    )
    return price_stats.unionByName(
        user_price_box(purchases, band).withColumn("subject", lit("user_mean"))
    )


def user_frequency_monetary(
    purchases: DataFrame,
    spend_limit: Amount = SPEND_LIMIT,
    purchase_limit: int = PURCHASE_LIMIT,
) -> DataFrame:
    """Return purchase count and spend for users within the limits, excluding users with only null prices."""
    return (
        purchases.groupBy("user_id")
        .agg(count("*").alias("purchase_count"), F.sum("price").alias("total_spending"))
        .where(
            (col("total_spending") < spend_limit)
            & (col("purchase_count") <= purchase_limit)
        )
    )


def _user_histograms(users: DataFrame, num_bins: int, **measures: str) -> DataFrame:
    return histograms(users, measures, num_bins).withColumnRenamed("count", "users")


def frequency_histogram(users: DataFrame, num_bins: int = HISTOGRAM_BINS) -> DataFrame:
    """Build a histogram of purchase counts from the output of `user_frequency_monetary`."""
    return _user_histograms(users, num_bins, frequency="purchase_count").drop("measure")


def monetary_histogram(users: DataFrame, num_bins: int = HISTOGRAM_BINS) -> DataFrame:
    """Build a histogram of spend from the output of `user_frequency_monetary`."""
    return _user_histograms(users, num_bins, spend="total_spending").drop("measure")


def frequency_spend_report(
    users: DataFrame, num_bins: int = HISTOGRAM_BINS
) -> DataFrame:
    """Build the frequency and spend histograms in one pass, labeled by `measure`."""
    return _user_histograms(
        users, num_bins, frequency="purchase_count", spend="total_spending"
    )


def rfm_scores(buyers: DataFrame, num_levels: int = 5) -> DataFrame:
    """Score the rows of `buyer_totals` from 1 to `num_levels` on recency, frequency and spend.

    A score is 1 + floor(num_levels * b / n), where b of the n buyers have a strictly smaller value.
    To avoid joining ranks back to the buyers, the few score thresholds are computed first and each
    buyer is compared against them.
    """
    measures = {
        "r_score": time_bucket_index(col("last_purchase"), MICROSECOND),
        "f_score": col("purchases"),
        "m_score": col("spend"),
    }
    buyers = materialize(buyers)
    measure = col("measure")
    unpivoted = buyers.withColumns(measures).unpivot(
        [], list(measures), "measure", "value"
    )
    # Derive bucket boundaries from the data: unlike amounts, any number of distinct times can share a fixed-width bucket.
    chunks = split_into_sorted_chunks(
        value_counts(unpivoted, "value", ["measure"]), ["measure", "value"]
    )
    ranked = running_total(chunks, ["measure"], "value", col(CHUNK_ID), "count")

    thresholds = []
    scores = dict.fromkeys(measures, lit(1))
    for level in range(1, num_levels):
        threshold_position = call_function(
            "div", col("overall") * level - 1, lit(num_levels)
        )
        for name, buyer_value in measures.items():
            thresholds.append(
                value_at(when(measure == name, threshold_position)).alias(
                    f"{name}_{level}"
                )
            )
            scores[name] += (buyer_value > col(f"{name}_{level}")).cast("int")
    return (
        with_summary(buyers, ranked.agg(*thresholds))
        .withColumns(scores)
        .select(*buyers.columns, *scores)
    )


def spend_deciles(buyers: DataFrame, num_groups: int = 10) -> DataFrame:
    """Split the rows of `buyer_totals` into equal-sized groups by descending spend and aggregate each group.

    Operates on distinct spend values: buyers with the same spend occupy a known range of positions,
    which is split across the groups it overlaps.
    """
    num_buyers = col("overall")
    decile = col("decile")
    end = num_buyers - col("before")
    start = end - col("count")

    def get_group(position: Column) -> Column:
        return call_function("div", position * num_groups, num_buyers) + 1

    def get_group_end(group: Column) -> Column:
        return call_function(
            "div", group * num_buyers + num_groups - 1, lit(num_groups)
        )

    allocations = (
        rank_values(value_counts(buyers, "spend"))
        .withColumn("decile", explode(sequence(get_group(start), get_group(end - 1))))
        .withColumn(
            "buyers",
            least(end, get_group_end(decile))
            - greatest(start, get_group_end(decile - 1)),
        )
        .where(col("buyers") > 0)
    )
    totals = allocations.groupBy(decile.cast("int").alias("decile")).agg(
        F.sum("buyers").alias("buyers"),
        F.min("value").alias("min_spend"),
        F.max("value").alias("max_spend"),
        total(col("value") * col("buyers")).alias("revenue"),
    )
    running_sum, grand_total = (
        F.sum("revenue").over(w) for w in (Window.orderBy(decile), Window.partitionBy())
    )
    return totals.withColumn("cumulative_share", safe_divide(running_sum, grand_total))
