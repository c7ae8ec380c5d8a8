"""Sales aggregations by period and catalog attribute. `purchases` arguments must contain only purchase events."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    call_function,
    col,
    count,
    count_distinct,
    desc,
    explode,
    inline,
    isnotnull,
    lag,
    lit,
    regexp_count,
    row_number,
    sequence,
    struct,
    when,
    zeroifnull,
)

from tillhouse.functions.money import safe_divide, total
from tillhouse.functions.times import day_of, month_name, month_of
from tillhouse.operators.catalog import enrich_events
from tillhouse.operators.events import calendar_columns, sort_nulls_last
from tillhouse.sources.scratch import materialize

MILLION = 1_000_000
EXTRACT_COLUMNS = ("event_time", "price", "category_code", "brand", "user_id")


def aggregate_sales(purchases: DataFrame, *keys: Column | str) -> DataFrame:
    """Return `purchase_rows` and `revenue` per key. Include `user_id` to use the result in `roll_up_sales`."""
    return purchases.groupBy(*keys).agg(
        count("*").alias("purchase_rows"), total("price").alias("revenue")
    )


def roll_up_sales(user_sales: DataFrame, *keys: Column | str) -> DataFrame:
    """Roll up per-user sales to a coarser grain, with an exact distinct count of non-null users as `buyers`."""
    return user_sales.groupBy(*keys).agg(
        F.sum("purchase_rows").alias("purchase_rows"),
        total("revenue").alias("revenue"),
        count_distinct("user_id").alias("buyers"),
    )


def buyer_days(purchases: DataFrame) -> DataFrame:
    """Aggregate sales by day and user, the coarsest grain that still supports exact buyer counts."""
    return aggregate_sales(purchases, day_of("event_time").alias("day"), "user_id")


def daily_totals(daily_user_sales: DataFrame) -> DataFrame:
    """Roll up the output of `buyer_days` to daily purchases, revenue, buyers and spend per buyer."""
    return roll_up_sales(daily_user_sales, "day").withColumn(
        "spend_per_buyer", safe_divide("revenue", "buyers")
    )


def daily_purchase_count(purchases: DataFrame) -> DataFrame:
    """Count units sold per day. Days without purchases are omitted."""
    return aggregate_sales(purchases, day_of("event_time").alias("day")).select(
        "day", "purchase_rows"
    )


def daily_distinct_customers(purchases: DataFrame) -> DataFrame:
    """Return revenue and the exact count of distinct non-null buyers per day."""
    return daily_totals(buyer_days(purchases)).select("day", "revenue", "buyers")


def daily_spend_per_customer(purchases: DataFrame) -> DataFrame:
    """Return daily revenue per identified buyer, or null for days with no identified buyers."""
    return daily_totals(buyer_days(purchases)).select("day", "spend_per_buyer")


def monthly_sales(purchases: DataFrame) -> DataFrame:
    """Return revenue per calendar month, both unscaled and in millions."""
    return aggregate_sales(purchases, month_of("event_time").alias("month")).select(
        "month",
        month_name("month").alias("month_name"),
        "revenue",
        safe_divide("revenue", lit(MILLION)).alias("revenue_millions"),
    )


def day_and_month_periods(date_col: str = "day") -> list[Column]:
    """Return (`grain`, `period`) structs for the day and month of `date_col`."""
    period_starts = {"day": col(date_col), "month": month_of(date_col)}
    return [
        struct(lit(grain).alias("grain"), start.alias("period"))
        for grain, start in period_starts.items()
    ]


def sales_trend(purchases: DataFrame) -> DataFrame:
    """Compute daily and monthly purchases, revenue, buyers and spend per buyer in a single scan."""
    period_sales = buyer_days(purchases).select(
        "*", inline(array(*day_and_month_periods()))
    )
    return roll_up_sales(period_sales, "grain", "period").select(
        "grain",
        "period",
        month_name("period").alias("month_name"),
        "purchase_rows",
        "revenue",
        safe_divide("revenue", lit(MILLION)).alias("revenue_millions"),
        "buyers",
        safe_divide("revenue", "buyers").alias("spend_per_buyer"),
    )


def purchase_extract(purchases: DataFrame, items: DataFrame) -> DataFrame:
    """Return purchases for export, sorted by event time, with category, brand and calendar columns."""
    enriched = enrich_events(
        purchases.select("event_time", "product_id", "price", "user_id"), items
    )
    return calendar_columns(
        sort_nulls_last(enriched.select(*EXTRACT_COLUMNS), ["event_time"])
    )


def brand_monthly_sales(
    purchases: DataFrame, items: DataFrame, skew_like: DataFrame | None = None
) -> DataFrame:
    """Aggregate sales by month and brand, including each brand's share of monthly revenue."""
    projected = purchases.select(
        month_of("event_time").alias("month"), "product_id", "user_id", "price"
    )
    user_sales = aggregate_sales(
        enrich_events(projected, items, skew_like), "month", "brand", "user_id"
    )
    brand_sales = materialize(roll_up_sales(user_sales, "month", "brand"))
    # Broadcast the totals (one row per month); a window would shuffle all of a month's brands to one task.
    totals = broadcast(
        brand_sales.groupBy("month").agg(F.sum("revenue").alias("month_revenue"))
    )
    share = safe_divide("revenue", "month_revenue").alias("revenue_share")
    return brand_sales.join(totals, "month").select(
        "month", "brand", "purchase_rows", "buyers", "revenue", share
    )


def category_sales_rollup(purchases: DataFrame, items: DataFrame) -> DataFrame:
    """Roll up sales to every level of the dot-separated category hierarchy. Depth 0 is the grand total.

    Purchases without a category appear at depth 1 under a null path.
    """
    enriched = enrich_events(purchases.select("product_id", "user_id", "price"), items)
    code = col("category_code")
    depth = col("depth")
    max_depth = zeroifnull(regexp_count(code, lit(r"\."))) + 1
    path = when(depth > 0, call_function("substring_index", code, lit("."), depth))
    sales = aggregate_sales(enriched, code, "user_id").withColumn(
        "depth", explode(sequence(lit(0), max_depth))
    )
    return roll_up_sales(sales, depth, path.alias("path")).select(
        depth, "path", "purchase_rows", "buyers", "revenue"
    )


def top_products_per_category(
    purchases: DataFrame,
    items: DataFrame,
    top_n: int = 10,
    skew_like: DataFrame | None = None,
) -> DataFrame:
    """Return the `top_n` products by revenue in each category, breaking ties by lowest product ID.

    Spark applies the limit within each partition before the shuffle, so large categories do not cause skew.
    """
    product_sales = aggregate_sales(
        purchases.where(isnotnull("product_id")), "product_id"
    )
    rank_window = Window.partitionBy("category_id").orderBy(
        desc("revenue"), "product_id"
    )
    return (
        enrich_events(product_sales, items, skew_like)
        .withColumn("place", row_number().over(rank_window))
        .where(col("place") <= top_n)
        .select(
            "category_id", "place", "product_id", "brand", "purchase_rows", "revenue"
        )
    )


def product_price_history(events: DataFrame) -> DataFrame:
    """Return each product's runs of observed days with the same closing price, along with the previous price.

    Events are first aggregated to one closing price per day, so each product's window partition is
    bounded by the date range.
    """
    closing_prices = (
        events.dropna(subset=["product_id", "price"])
        .groupBy("product_id", day_of("event_time").alias("day"))
        .agg(F.max(struct("event_time", "price"))["price"].alias("price"))
    )
    product_window = Window.partitionBy("product_id").orderBy("day")
    price_changed = ~col("price").eqNullSafe(col("day_before"))
    return (
        closing_prices.withColumn("day_before", lag("price").over(product_window))
        .withColumn(
            "first_day", F.max(when(price_changed, col("day"))).over(product_window)
        )
        .groupBy("product_id", "first_day")
        .agg(
            F.max("day").alias("last_day"),
            count("*").alias("observed_days"),
            F.max("price").alias("price"),
            F.max(when(price_changed, col("day_before"))).alias("previous_price"),
        )
    )
