"""Reports on bursts of duplicate events and the rows that deduplication drops."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    explode,
    floor,
    isnotnull,
    lit,
    sequence,
    when,
    zeroifnull,
)

from tillhouse.functions.money import zero_if_null, total
from tillhouse.functions.times import month_of, time_bucket_index
from tillhouse.operators.dedup import (
    BURST_GAP,
    BURST_KEYS,
    SLOT,
    event_sort_key,
    is_burst_start,
    aggregate_slots,
)
from tillhouse.operators.joins import join_null_safe, lookup_join
from tillhouse.operators.running import running_max
from tillhouse.sources.scratch import materialize

_SLOTS_PER_BUCKET = 3600


def burst_members(
    events: DataFrame, keys: Sequence[str] = BURST_KEYS, gap: timedelta = BURST_GAP
) -> DataFrame:
    """Return the events in bursts of two or more, with a `burst` ID that is unique within each key.

    Bursts are identified over time slots rather than events, using a two-level running maximum,
    because the burst of a high-traffic product can be unbounded.
    """
    slot = col(SLOT)
    event_time = col("event_time")
    slots = aggregate_slots(
        events,
        keys,
        gap,
        {"_time": event_time},
        [F.min("_time").alias("_first"), count("_time").alias("_rows")],
    )
    continues_burst = isnotnull("_first") & ~is_burst_start(col("_first"), gap)
    # If a slot continues a burst, the preceding slot belongs to that burst too.
    burst_slots = (
        slots.where(continues_burst | (col("_rows") > 1))
        .select(*keys, SLOT, continues_burst.cast("int").alias("_reach"))
        .withColumn("_back", explode(sequence(lit(0), "_reach")))
        .groupBy((slot - col("_back")).alias(SLOT), *keys)
        .agg(F.max(col("_reach") > col("_back")).alias("_continues"))
    )
    burst_starts = burst_slots.select(
        *keys, SLOT, when(~col("_continues"), slot).alias("burst")
    )
    slot_to_burst = materialize(
        running_max(burst_starts, keys, SLOT, floor(slot / _SLOTS_PER_BUCKET), "burst")
    )
    events_with_slot = events.withColumn(SLOT, time_bucket_index(event_time, gap))
    return lookup_join(events_with_slot, slot_to_burst, [SLOT, *keys], "inner").drop(
        SLOT
    )


def duplicate_bursts(
    events: DataFrame, keys: Sequence[str] = BURST_KEYS, gap: timedelta = BURST_GAP
) -> DataFrame:
    """Summarize each burst of two or more events: time range, row count, and distinct users and sessions."""
    return (
        burst_members(events, keys, gap)
        .groupBy("burst", *keys)
        .agg(
            F.min("event_time").alias("start_time"),
            F.max("event_time").alias("end_time"),
            count("*").alias("row_count"),
            count_distinct("user_id").alias("users"),
            count_distinct("user_session").alias("sessions"),
        )
        .drop("burst")
    )


def dedup_loss_report(events: DataFrame, gap: timedelta = BURST_GAP) -> DataFrame:
    """Count kept and dropped rows per month and event type, splitting drops by whether the kept row's user matches."""
    burst_id_keys = ["burst", *BURST_KEYS]
    report_keys = ["month", "event_type"]
    events = events.select("event_time", *BURST_KEYS, "price", "user_id")
    burst_events = materialize(burst_members(events, BURST_KEYS, gap)).withColumn(
        "month", month_of("event_time")
    )
    retained_events = (
        burst_events.groupBy(*burst_id_keys)
        .agg(F.min(event_sort_key(events.columns, BURST_KEYS)).alias("keeper"))
        .select(*burst_id_keys, "keeper.user_id", "keeper")
    )
    # Including user_id in the join key avoids skew by spreading even an unbounded burst across all tasks.
    user_totals = burst_events.groupBy(*burst_id_keys, "user_id", "month").agg(
        count("*").alias("rows"), total("price").alias("price")
    )
    is_same_user = isnotnull("keeper")
    has_retained_event = is_same_user & (month_of("keeper.event_time") == col("month"))
    dropped_count = col("rows") - has_retained_event.cast("long")
    dropped_totals = (
        join_null_safe(
            user_totals, retained_events, [*burst_id_keys, "user_id"], "left"
        )
        .groupBy(*report_keys)
        .agg(
            F.sum(when(is_same_user, dropped_count)).alias("same"),
            F.sum(when(~is_same_user, dropped_count)).alias("other"),
            total(
                col("price")
                - zero_if_null(when(has_retained_event, col("keeper.price")))
            ).alias("price"),
        )
    )
    event_counts = events.groupBy(
        month_of("event_time").alias("month"), "event_type"
    ).count()
    dropped_same_user = zeroifnull("same")
    dropped_other_user = zeroifnull("other")
    return join_null_safe(event_counts, dropped_totals, report_keys, "left").select(
        *report_keys,
        (col("count") - dropped_same_user - dropped_other_user).alias("kept_rows"),
        dropped_same_user.alias("dropped_same_user"),
        dropped_other_user.alias("dropped_other_user"),
        zero_if_null("price").alias("dropped_price"),
    )
