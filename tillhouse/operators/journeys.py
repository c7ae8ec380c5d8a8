"""User journey analytics: sessions, visits, carts and funnels."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from tillhouse.functions.money import safe_divide, total
from tillhouse.functions.times import (
    DAY,
    micros_between,
    time_bucket_index,
    count_whole_intervals,
)
from tillhouse.operators.catalog import enrich_events
from tillhouse.operators.events import (
    is_event_type,
    latest_time,
    purchase_price,
    event_time_if_type,
)
from tillhouse.operators.joins import lookup_join
from tillhouse.schemas import CART, PURCHASE, REMOVE_FROM_CART, VIEW
from tillhouse.sources.scratch import materialize

VISIT_TIMEOUT = timedelta(minutes=30)
CART_LIFETIME = DAY

_FUNNEL_STEPS = ("journeys", "carted", "purchased")


def session_summary(events: DataFrame) -> DataFrame:
    """Compute the time span, distinct users and products, event counts and revenue per session.

    Spark shuffles distinct aggregates by value before totalling them, so a very large session does
    not end up in a single task.
    """
    return (
        events.where(isnotnull("user_session"))
        .groupBy("user_session")
        .agg(
            F.min("event_time").alias("start_time"),
            F.max("event_time").alias("end_time"),
            count("*").alias("event_rows"),
            count_distinct("user_id").alias("users"),
            count_distinct("product_id").alias("products"),
            count_if(is_event_type(VIEW)).alias("views"),
            count_if(is_event_type(CART)).alias("carts"),
            count_if(is_event_type(PURCHASE)).alias("purchases"),
            total(purchase_price()).alias("revenue"),
        )
    )


def abandoned_carts(events: DataFrame) -> DataFrame:
    """Return user-product pairs with no purchase or removal since their latest cart event."""
    event_type = col("event_type")
    cart_time = col("cart.event_time")
    user_products = (
        events.where(isnotnull("user_id") & isnotnull("product_id"))
        .groupBy("user_id", "product_id")
        .agg(
            F.max(when(is_event_type(CART), struct("event_time", "price"))).alias(
                "cart"
            ),
            F.max(
                when(event_type.isin(PURCHASE, REMOVE_FROM_CART), col("event_time"))
            ).alias("closed"),
            F.max(event_time_if_type(VIEW)).alias("viewed"),
        )
    )
    return user_products.where(
        isnotnull("cart") & (isnull("closed") | (col("closed") < cart_time))
    ).select(
        "user_id",
        "product_id",
        cart_time.alias("cart_time"),
        "cart.price",
        coalesce(col("viewed") > cart_time, lit(False)).alias("viewed_again"),
        count_whole_intervals(latest_time(events) - cart_time, DAY)
        .cast("int")
        .alias("idle_days"),
    )


def product_funnel(events: DataFrame) -> DataFrame:
    """Count the sessions that viewed each product (`journeys`), then `carted` it, then `purchased` it.

    A journey converts if any cart event falls between its first view and last purchase. The first and
    last cart events usually decide this; the rest are checked only when those two straddle the interval.
    """
    journey_keys = ["user_session", "product_id"]
    valid_events = events.where(isnotnull("user_session") & isnotnull("product_id"))
    journey_times = valid_events.groupBy(*journey_keys).agg(
        F.min(event_time_if_type(VIEW)).alias("viewed"),
        F.min(event_time_if_type(CART)).alias("first_cart"),
        F.max(event_time_if_type(CART)).alias("last_cart"),
        F.max(event_time_if_type(PURCHASE)).alias("paid"),
    )
    first_view, first_cart, last_cart, last_purchase = map(
        col, ["viewed", "first_cart", "last_cart", "paid"]
    )
    is_converted = first_cart.between(first_view, last_purchase) | last_cart.between(
        first_view, last_purchase
    )
    is_ambiguous = (
        (first_cart < first_view)
        & (first_view <= last_purchase)
        & (last_purchase < last_cart)
    )
    partial_counts = materialize(
        journey_times.where(first_view.isNotNull())
        .groupBy(
            "product_id",
            *(
                when(is_ambiguous, col(n)).alias(n)
                for n in ("user_session", "viewed", "paid")
            ),
        )
        .agg(
            count("*").alias("journeys"),
            count_if(last_cart >= first_view).alias("carted"),
            count_if(is_converted).alias("purchased"),
        )
    )
    ambiguous = partial_counts.where(first_view.isNotNull()).select(
        *journey_keys, first_view, last_purchase
    )
    resolved_conversions = (
        lookup_join(
            valid_events.where(is_event_type(CART)).select(*journey_keys, "event_time"),
            ambiguous,
            journey_keys,
            "inner",
        )
        .where(col("event_time").between(first_view, last_purchase))
        .select(*journey_keys, lit(1).alias("purchased"))
        .distinct()
    )
    combined = partial_counts.unionByName(
        resolved_conversions, allowMissingColumns=True
    )
    return combined.groupBy("product_id").agg(
        *(F.sum(step).alias(step) for step in _FUNNEL_STEPS)
    )


def brand_funnel(events: DataFrame, items: DataFrame) -> DataFrame:
    """Aggregate `product_funnel` by brand and add step-to-step conversion rates."""
    return (
        enrich_events(product_funnel(events), items, skew_like=events)
        .groupBy("brand")
        .agg(*(F.sum(step).alias(step) for step in _FUNNEL_STEPS))
        .withColumns(
            {
                "cart_rate": safe_divide("carted", "journeys"),
                "purchase_rate": safe_divide("purchased", "carted"),
            }
        )
    )


def build_partial_visits(
    events: DataFrame, timeout: timedelta = VISIT_TIMEOUT
) -> DataFrame:
    """Pre-aggregate events into partial visits for `merge_visits`, per user and time slot of width `timeout`."""
    return (
        events.where(isnotnull("user_id"))
        .groupBy("user_id", time_bucket_index(col("event_time"), timeout).alias("slot"))
        .agg(
            F.min("event_time").alias("start_time"),
            F.max("event_time").alias("end_time"),
            count("*").alias("event_rows"),
            count_if(is_event_type(PURCHASE)).alias("purchases"),
            total(purchase_price()).alias("revenue"),
        )
        .drop("slot")
    )


def merge_visits(
    partial_visits: DataFrame, timeout: timedelta = VISIT_TIMEOUT
) -> DataFrame:
    """Merge each user's partial or previously merged visits that overlap or are at most `timeout` apart.

    A user has at most one partial and one merged visit per `timeout` interval, which bounds the window size.
    """
    user_window = Window.partitionBy("user_id").orderBy("start_time", "end_time")
    previous_end = F.max("end_time").over(
        user_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_visit_start = previous_end.isNull() | (
        col("start_time") - previous_end > lit(timeout)
    )
    return (
        partial_visits.withColumn("opened", when(is_visit_start, col("start_time")))
        .withColumn("start_time", F.max("opened").over(user_window))
        .groupBy("user_id", "start_time")
        .agg(
            F.max("end_time").alias("end_time"),
            F.sum("event_rows").alias("event_rows"),
            F.sum("purchases").alias("purchases"),
            total("revenue").alias("revenue"),
        )
    )


def user_visits(events: DataFrame, timeout: timedelta = VISIT_TIMEOUT) -> DataFrame:
    """Sessionize each user's events into visits, splitting on gaps longer than `timeout` and ignoring session ids."""
    return merge_visits(build_partial_visits(events, timeout), timeout)


def moments(events: DataFrame, event_type: str) -> DataFrame:
    """Select `user_id`, `product_id` and `event_time` for events of the given type with both ids non-null."""
    condition = (
        is_event_type(event_type) & isnotnull("user_id") & isnotnull("product_id")
    )
    return events.where(condition).select("user_id", "product_id", "event_time")


def match_carts(
    purchases: DataFrame, carts: DataFrame, lifetime: timedelta = CART_LIFETIME
) -> DataFrame:
    """As-of join each distinct purchase to the latest cart event at most `lifetime` earlier.

    Both inputs come from `moments` and are unioned into one timeline per user, product and time slot,
    with cart events replicated into the next slot. This avoids a pairwise join, so the cost stays
    linear however often a product is added to the cart.
    """
    keys = ["user_id", "product_id"]
    event_time = col("event_time")
    slot = time_bucket_index(event_time, lifetime)
    purchase_rows = purchases.select(
        *keys, event_time, slot.alias("slot"), lit(False).alias("is_cart")
    )
    cart_rows = carts.select(
        *keys,
        event_time,
        explode(array(slot, slot + 1)).alias("slot"),
        lit(True).alias("is_cart"),
    )
    timeline = (
        purchase_rows.unionByName(cart_rows)
        .groupBy(*keys, "slot", event_time)
        .agg(F.max("is_cart").alias("has_cart"), F.min("is_cart").alias("only_cart"))
    )
    last_cart = F.max(when(col("has_cart"), event_time)).over(
        Window.partitionBy(*keys, "slot").orderBy(event_time)
    )
    cart_time = when(event_time - col("last_cart") <= lit(lifetime), col("last_cart"))
    return (
        timeline.withColumn("last_cart", last_cart)
        .where(~col("only_cart"))
        .select(
            *keys,
            event_time.alias("purchase_time"),
            cart_time.alias("cart_time"),
            micros_between(cart_time, event_time).alias("wait_micros"),
        )
    )
