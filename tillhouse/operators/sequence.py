"""Per-key event sequence numbers and time gaps between consecutive events."""

from collections.abc import Sequence
from math import ceil

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    lag,
    row_number,
    xxhash64,
)

from tillhouse.functions.times import micros_between
from tillhouse.operators.dedup import BURST_KEYS
from tillhouse.operators.joins import hot_keys, join_null_safe, get_shuffle_partitions
from tillhouse.operators.running import CHUNK_ID, split_into_sorted_chunks

_CHUNKS_PER_PARTITION = 4


def _sequence_by_window(
    events: DataFrame, keys: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    # Putting the hash first lets Spark distinguish groups by their 8-byte sort prefix.
    window = Window.partitionBy("_group", *keys).orderBy(*order_cols)
    seq_cols = {
        "seq": row_number().over(window).cast("long"),
        "previous_time": lag("event_time").over(window),
    }
    return (
        events.withColumn("_group", xxhash64(*keys))
        .withColumns(seq_cols)
        .drop("_group")
    )


def _sequence_in_chunks(
    events: DataFrame, keys: Sequence[str], order_cols: Sequence[str], num_chunks: int
) -> DataFrame:
    """Number events within sorted chunks, then apply the row offset and last event time from preceding chunks."""
    chunks = split_into_sorted_chunks(events, [*keys, *order_cols], num_chunks)
    key_window = Window.partitionBy(*keys).orderBy(CHUNK_ID)
    offsets = (
        chunks.groupBy(*keys, CHUNK_ID)
        .agg(count("*").alias("_rows"), F.max("event_time").alias("_last"))
        .select(
            *keys,
            CHUNK_ID,
            (F.sum("_rows").over(key_window) - col("_rows")).alias("_rows_before"),
            lag("_last").over(key_window).alias("_time_before"),
        )
    )
    numbered = _sequence_by_window(
        chunks.repartitionById(num_chunks, CHUNK_ID), [CHUNK_ID, *keys], order_cols
    )
    # Safe to broadcast: at most one row per hot key plus one per shuffle partition.
    return join_null_safe(numbered, broadcast(offsets), [CHUNK_ID, *keys]).select(
        *events.columns,
        (col("seq") + col("_rows_before")).alias("seq"),
        coalesce("previous_time", "_time_before").alias("previous_time"),
    )


def event_gaps(events: DataFrame, keys: Sequence[str] = BURST_KEYS) -> DataFrame:
    """Add `seq` (one-based, ordered by event time within each key), `previous_time` and `gap_micros`.

    Hot keys too large for one task are split into chunks first; other keys use a single window.
    Timestamp ties within a key are broken by the remaining columns, so numbering is deterministic.
    """
    order_cols = [
        name
        for name in dict.fromkeys(["event_time", *events.columns])
        if name not in keys
    ]
    hot_key_shares = hot_keys(events, keys)
    is_hot = xxhash64(*keys).isin(list(hot_key_shares))
    numbered = _sequence_by_window(events.where(~is_hot), keys, order_cols)
    if hot_key_shares:
        num_chunks = ceil(
            sum(hot_key_shares.values())
            * get_shuffle_partitions(events)
            * _CHUNKS_PER_PARTITION
        )
        numbered = numbered.unionByName(
            _sequence_in_chunks(events.where(is_hot), keys, order_cols, num_chunks)
        )
    return numbered.withColumn(
        "gap_micros", micros_between(col("previous_time"), col("event_time"))
    )


def event_sequence(events: DataFrame, keys: Sequence[str] = BURST_KEYS) -> DataFrame:
    """Add only the `seq` column from `event_gaps`."""
    return event_gaps(events, keys).drop("previous_time", "gap_micros")


def previous_event_gap(
    events: DataFrame, keys: Sequence[str] = BURST_KEYS
) -> DataFrame:
    """Add only the `previous_time` and `gap_micros` columns from `event_gaps`."""
    return event_gaps(events, keys).drop("seq")
