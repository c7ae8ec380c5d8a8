"""Event deduplication.

A burst is a sequence of events with the same key, each at most `gap` after the previous one. Only
its first event is kept. The gap is measured from the previous event even if that event is dropped,
so given events at seconds 0, 1, 2 and 4, those at 0 and 4 are kept.

A `lag` window would sort each key in a single task. Instead, events are bucketed into time slots of
width `gap`. A key's events in one slot all belong to the same burst, so only the first is a
candidate, and it is kept unless the previous slot's last event is within `gap`. Each event therefore
also emits its timestamp to the next slot, which lets a single aggregation find the burst starts.

This takes one shuffle. It partitions by time blocks of consecutive slots, so events are exploded
into their two slots after the shuffle. A block too large for one task is aggregated map-side and
partitioned by slot and key, so neither a hot product nor many duplicates with the same timestamp
can overload a task.
"""

from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    explode,
    isnull,
    lit,
    pmod,
    sequence,
    shiftleft,
    shiftright,
    struct,
    when,
)

from tillhouse.functions.ordering import nulls_last_fields
from tillhouse.functions.times import SECOND, time_bucket_index
from tillhouse.operators.grouping import RANGE_ID, Ranges

# Events with the same type and product count as duplicates, regardless of user.
BURST_KEYS = ("event_type", "product_id")
# Stricter keys that only match double clicks and retries.
SESSION_BURST_KEYS = (*BURST_KEYS, "user_id", "user_session")
BURST_GAP = SECOND

SLOT = "_slot"
TIME_BLOCK = "_stretch"
_SLOTS_PER_BLOCK = 256
_MAX_HASH_BITS = 16
_TIE_BREAKERS = ("price", "user_id", "user_session")


def event_sort_key(columns: Sequence[str], keys: Sequence[str]) -> Column:
    """Build a struct of the non-key columns that sorts by time, then price, user, session and the rest."""
    preferred = [name for name in _TIE_BREAKERS if name in columns]
    tie_breakers = [
        name
        for name in dict.fromkeys([*preferred, *columns])
        if name not in (*keys, "event_time")
    ]
    return struct("event_time", *nulls_last_fields(tie_breakers))


def _slot_to_block(slot: Column, gap: timedelta) -> Column:
    """Map a slot to its time block. Blocks span minutes even for tiny gaps, so the date range bounds their count."""
    return call_function("div", slot, lit(_SLOTS_PER_BLOCK * max(1, SECOND // gap)))


def with_time_blocks(events: DataFrame, gap: timedelta) -> DataFrame:
    """Add `TIME_BLOCK`. Events in the last slot of a block are also replicated into the next block."""
    slot = time_bucket_index(col("event_time"), gap)
    return events.withColumn(
        TIME_BLOCK,
        explode(sequence(_slot_to_block(slot, gap), _slot_to_block(slot + 1, gap))),
    )


def aggregate_slots(
    events: DataFrame,
    keys: Sequence[str],
    gap: timedelta,
    values: Mapping[str, Column],
    aggregates: Sequence[Column],
    ranges: Ranges | None = None,
) -> DataFrame:
    """Group events by key and `SLOT`, and apply `aggregates` to the named `values`.

    The slot after a non-empty slot is always included, even if it has no events. Use `is_burst_start`
    on the result. Each slot gets a `RANGE_ID` from `ranges`, which partition the output of
    `with_time_blocks`. If omitted, they are computed with an extra pass over the timestamps.
    """
    event_time = col("event_time")
    slot_offset = col("_ahead")
    events_with_blocks = with_time_blocks(events, gap)
    # Spark sorts on the first grouping column and compares whole rows only on a tie. Appending a short
    # key hash to the slot keeps time-ordered input sorted and makes ties rare, even in high-volume slots.
    max_slot = (datetime.max - datetime.min) // gap + 1
    hash_bits = min(_MAX_HASH_BITS, 63 - max_slot.bit_length())
    slot_with_hash = shiftleft(SLOT, hash_bits) + pmod(
        F.hash(SLOT, *keys), 1 << hash_bits
    )

    def aggregate_by_slot(df: DataFrame) -> DataFrame:
        exploded = df.withColumn("_ahead", explode(lit([0, 1]))).select(
            (time_bucket_index(event_time, gap) + slot_offset).alias(SLOT),
            TIME_BLOCK,
            RANGE_ID,
            *keys,
            when(slot_offset == 1, event_time).alias("_previous"),
            *(
                when(slot_offset == 0, value).alias(name)
                for name, value in values.items()
            ),
        )
        return (
            exploded.where(_slot_to_block(col(SLOT), gap) == col(TIME_BLOCK))
            .groupBy(slot_with_hash.alias(SLOT), *keys, RANGE_ID)
            .agg(F.max("_previous").alias("_previous"), *aggregates)
        )

    slots = (ranges or Ranges.of(events_with_blocks, TIME_BLOCK)).aggregate(
        events_with_blocks, aggregate_by_slot
    )
    return slots.withColumn(SLOT, shiftright(SLOT, hash_bits))


def is_burst_start(first_time: Column, gap: timedelta) -> Column:
    """Return whether a slot from `aggregate_slots`, whose first event is at `first_time`, starts a burst."""
    return first_time.isNotNull() & (
        isnull("_previous") | (first_time - col("_previous") > lit(gap))
    )


def dedup_events(
    events: DataFrame, keys: Sequence[str] = BURST_KEYS, gap: timedelta = BURST_GAP
) -> DataFrame:
    """Keep the first event of each burst, with all its columns. Null keys are treated as equal."""
    values = {"_event": event_sort_key(events.columns, keys)}
    slots = aggregate_slots(
        events, keys, gap, values, [F.min("_event").alias("_first")]
    )
    first_event = col("_first")
    burst_starts = slots.where(is_burst_start(first_event["event_time"], gap))
    return burst_starts.select(
        *(
            name if name in keys else first_event[name].alias(name)
            for name in events.columns
        )
    )
