"""Merge late and duplicate events into a deduplicated table, with the same result as a full rebuild.

A dropped event still suppresses events up to a second after it, so the retained rows alone are not
enough to deduplicate incoming events. A narrow companion table therefore holds tombstones: the first
and last timestamp of each time slot, unless a retained row already records it. New events can remove
retained rows but never restore dropped ones, so no other data about dropped rows is needed.
"""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    explode,
    inline,
    isnotnull,
    lit,
    sequence,
    struct,
    when,
)
from pyspark.sql.types import StructType

from tillhouse.functions.times import time_bucket_index
from tillhouse.operators.catalog import enrich_events
from tillhouse.operators.dedup import (
    BURST_GAP,
    BURST_KEYS,
    SLOT,
    TIME_BLOCK,
    event_sort_key,
    is_burst_start,
    aggregate_slots,
    with_time_blocks,
)
from tillhouse.operators.events import add_columns_if_missing, collect_distinct_days
from tillhouse.operators.grouping import RANGE_ID, Ranges, rows_per_task
from tillhouse.operators.joins import (
    plan_broadcast_batches,
    fits_broadcast,
    join_null_safe,
    prefilter_by_keys,
)
from tillhouse.schemas import ATTRIBUTE_SCHEMA, EVENT_COLUMNS
from tillhouse.sources.store import GRAINS, Transaction

ROW_KEY = ("event_time", *BURST_KEYS)
# Compact rewritten day partitions once they have more than this many times the files they need.
_MAX_SCATTER = 4


def tombstone_table_name(table: str) -> str:
    """Return the name of the tombstone table for `table`."""
    return f"traces_of_{table}"


def _read_neighbouring_rows(
    tx: Transaction, table: str, new_events: DataFrame
) -> DataFrame:
    """Read a superset of the retained rows and tombstones within the deduplication window of the new events."""
    event_time = col("event_time")
    gap = lit(BURST_GAP)
    periods = collect_distinct_days(new_events, event_time - gap, event_time + gap)
    retained = tx.read(table, periods).select(*EVENT_COLUMNS, lit(True).alias("kept"))
    tombstones = tx.read(tombstone_table_name(table), periods).withColumn(
        "kept", lit(False)
    )
    existing = retained.unionByName(tombstones, allowMissingColumns=True)

    slot = time_bucket_index(event_time, BURST_GAP)
    neighbour_keys = new_events.select(
        explode(sequence(slot - 1, slot + 1)).alias(SLOT), *BURST_KEYS
    )
    return prefilter_by_keys(existing.withColumn(SLOT, slot), neighbour_keys).drop(SLOT)


def _compute_changes(candidates: DataFrame, ranges: Ranges) -> DataFrame:
    """Compute the changes to write, given retained rows (`kept` is true), tombstones (false) and new events (null).

    A slot has at most one retained row, so it is enough to compare its old row (`had`) with its new
    row (`has`). Each output row is an event with its `effect` (added, removed or traced), the
    `change` it belongs to, and its `RANGE_ID`.
    """
    event_time = col("event_time")
    is_retained = col("kept")
    event = when(
        is_retained.isNull() | is_retained, event_sort_key(EVENT_COLUMNS, BURST_KEYS)
    )
    aggregates = [
        F.min("event").alias("best"),
        F.min(when(is_retained, col("event"))).alias("had"),
        F.min("time").alias("first_time"),
        F.max("time").alias("last_time"),
        F.min(when(~is_retained, col("time"))).alias("first_trace"),
        F.max(when(~is_retained, col("time"))).alias("last_trace"),
    ]
    values = {"event": event, "time": event_time, "kept": is_retained}
    slots = aggregate_slots(
        candidates, BURST_KEYS, BURST_GAP, values, aggregates, ranges
    )

    first_time, last_time, old_row, new_row = map(
        col, ["first_time", "last_time", "had", "has"]
    )
    survives_dedup = is_burst_start(first_time, BURST_GAP) & (
        col("best.event_time") == first_time
    )
    is_changed = ~old_row.eqNullSafe(new_row)
    update_case = when(old_row["event_time"] == new_row["event_time"], "update")

    def build_effect(
        name: str,
        condition: Column,
        timestamp: Column,
        change: Column | None = None,
        row: Column | None = None,
    ):
        fields = {
            "effect": name,
            "event_time": when(condition, timestamp),
            "change": change,
            "row": row,
        }
        return struct(*(lit(value).alias(field) for field, value in fields.items()))

    effects = array(
        build_effect(
            "added",
            is_changed,
            new_row["event_time"],
            update_case.otherwise("insert"),
            new_row,
        ),
        build_effect(
            "removed",
            is_changed,
            old_row["event_time"],
            update_case.otherwise("delete"),
            old_row,
        ),
        build_effect(
            "traced",
            new_row.isNull() & ~first_time.eqNullSafe(col("first_trace")),
            first_time,
        ),
        build_effect(
            "traced",
            (last_time > first_time) & ~last_time.eqNullSafe(col("last_trace")),
            last_time,
        ),
    )
    return (
        slots.where(first_time.isNotNull())
        .withColumn("has", when(survives_dedup, col("best")))
        .select(RANGE_ID, *BURST_KEYS, inline(effects))
        .where(event_time.isNotNull())
        .select(
            RANGE_ID,
            "effect",
            "change",
            *(name if name in ROW_KEY else f"row.{name}" for name in EVENT_COLUMNS),
        )
    )


def _enrich_changes(
    changes: DataFrame, new_events: DataFrame, items: DataFrame, ranges: Ranges
) -> DataFrame:
    """Enrich changes without shuffling them. If the catalog is too large to broadcast, look up products per range."""
    if fits_broadcast(items):
        return enrich_events(changes, items, skew_like=new_events)
    join_keys = [RANGE_ID, "product_id"]
    range_products = (
        ranges.number(with_time_blocks(new_events, BURST_GAP))
        .select(*join_keys)
        .distinct()
    )
    attributes = ranges.deal(enrich_events(range_products, items, skew_like=new_events))
    return changes.join(attributes.hint("shuffle_hash"), join_keys, "left").select(
        *changes.columns, *ATTRIBUTE_SCHEMA.names
    )


def _delete_rows(
    tx: Transaction, table: str, delete_folders: Mapping[str, str]
) -> None:
    """Rewrite day partitions without the rows in `delete_folders`, broadcasting where possible to avoid a shuffle."""
    key_schema = StructType([tx.schema(table)[name] for name in ROW_KEY])

    def read_deletes(days: Iterable[str]) -> DataFrame:
        return tx.read_folders([delete_folders[day] for day in days], key_schema)

    batches, oversized_days = plan_broadcast_batches(
        read_deletes(delete_folders),
        GRAINS[tx.grain_of(table)]("event_time").cast("string"),
    )
    for days in batches:
        existing = tx.read(table, days)
        files_needed = len(days) + existing.count() // rows_per_task(tx.spark)
        remaining = join_null_safe(
            existing, broadcast(read_deletes(days)), ROW_KEY, "left_anti"
        )
        tx.rewrite(
            table,
            remaining,
            days,
            gather=len(existing.inputFiles()) > _MAX_SCATTER * files_needed,
        )
    if oversized_days:
        tx.rewrite(
            table,
            join_null_safe(
                tx.read(table, oversized_days),
                read_deletes(oversized_days),
                ROW_KEY,
                "left_anti",
            ),
            oversized_days,
        )


def merge_events(
    tx: Transaction, table: str, new_events: DataFrame, items: DataFrame | None = None
) -> DataFrame:
    """Merge `new_events` into the deduplicated `table`, enriching them if `items` is given.

    The table is created if it is missing. Only rows close in time to the new events are deduplicated
    again, and only day partitions that lose a row are rewritten, so in-order events are appended.
    The merge is idempotent.

    Returns the changed rows, with `change` set to insert, update or delete.
    """
    tombstone_table = tombstone_table_name(table)
    if table in tx:
        if tombstone_table not in tx:
            raise ValueError(
                f"table {table!r} has no traces of its dropped rows; see record_traces"
            )
        new_events = new_events.to(
            StructType([tx.schema(table)[name] for name in EVENT_COLUMNS]).toNullable()
        )
        candidates = _read_neighbouring_rows(tx, table, new_events).unionByName(
            new_events, allowMissingColumns=True
        )
    else:
        new_events = new_events.select(*EVENT_COLUMNS)
        candidates = new_events.withColumn("kept", lit(None).cast("boolean"))
        schema_template = (
            new_events
            if items is None
            else add_columns_if_missing(new_events, ATTRIBUTE_SCHEMA)
        )
        tx.define(table, schema_template.schema, time_column="event_time", grain="day")
        tx.define(
            tombstone_table,
            new_events.select(*ROW_KEY).schema,
            time_column="event_time",
            grain="day",
        )

    ranges = Ranges.of(with_time_blocks(candidates, BURST_GAP), TIME_BLOCK)
    changes = _compute_changes(candidates, ranges)
    changes = (
        changes
        if items is None
        else _enrich_changes(changes, new_events, items, ranges)
    ).drop(RANGE_ID)
    folders = tx.write_periods(
        table, changes, col("effect"), gather=bool(ranges.crowded)
    )
    added, removed = (
        tx.read_folders(folders[effect].values(), changes.schema)
        for effect in ("added", "removed")
    )

    if folders["removed"]:
        _delete_rows(tx, table, folders["removed"])
    tx.attach(table, folders["added"])
    tx.attach(tombstone_table, folders["traced"])
    return added.unionByName(removed.where(col("change") == "delete")).drop("effect")


def record_traces(tx: Transaction, table: str, events: DataFrame) -> None:
    """Backfill the tombstones that `merge_events` needs for a table built by `dedup_events(events)`.

    The table is partitioned by day from then on, so merges read and rewrite only the affected days.
    """
    if tx.grain_of(table) != "day":
        tx.replace(table, tx.read(table), "event_time", "day")
    time_bounds = [F.min("time").alias("first"), F.max("time").alias("last")]
    slots = aggregate_slots(
        events, BURST_KEYS, BURST_GAP, {"time": col("event_time")}, time_bounds
    )
    first_time = col("first")
    last_time = col("last")
    dropped_times = array(
        when(~is_burst_start(first_time, BURST_GAP), first_time),
        when(last_time > first_time, last_time),
    )
    tombstones = slots.select(
        explode(dropped_times).alias("event_time"), *BURST_KEYS
    ).where(isnotnull("event_time"))
    tx.replace(tombstone_table_name(table), tombstones, "event_time", "day")
