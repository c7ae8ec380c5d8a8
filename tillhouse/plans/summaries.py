"""Summary tables that are updated incrementally, without rereading historical events.

Each function merges one batch of events into its tables, creating them if needed. The caller must
apply each batch exactly once, tracking deliveries by id and streams by batch number.

Tables that grow with event volume are partitioned by day and updated through row-level changes, so a
batch reads only the partitions it can affect and writes only the rows it changes.
"""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, exists, isnotnull, lit

from tillhouse.functions.money import total
from tillhouse.functions.times import day_of, wall_time
from tillhouse.operators import journeys
from tillhouse.operators.events import collect_distinct_days, purchases
from tillhouse.operators.joins import prefilter_by_keys
from tillhouse.operators.sales import buyer_days, daily_totals
from tillhouse.operators.segments import next_status_check, status_at, user_summary
from tillhouse.schemas import CART, PURCHASE
from tillhouse.session import run_concurrently
from tillhouse.sources.scratch import materialize, create_scratch_folder
from tillhouse.sources.store import Transaction
from tillhouse.sources.tables import amend_table

BUYER_DAYS = "buyer_days"
DAILY_SALES = "daily_sales"
USER_SUMMARY = "user_summary"
VISITS = "visits"
CARTS = "carts"
CART_MATCHES = "cart_matches"

_SUMMARY_TIME_KEY = "user_summary/now"
_END_OF_TIME = datetime(9999, 12, 31)


def fold_daily_sales(tx: Transaction, events: DataFrame) -> None:
    """Upsert the `DAILY_SALES` rows for the days on which `events` has purchases.

    Distinct buyer counts are not additive, so `BUYER_DAYS` tracks each day's buyers. Each daily row
    records the store `version` that last changed it.
    """
    new_buyer_days = buyer_days(purchases(events))
    is_affected = col("day").isin(
        [day for (day,) in new_buyer_days.select("day").distinct().collect()]
    )
    periods = tx.append(BUYER_DAYS, new_buyer_days, "day", "day")
    updates = daily_totals(tx.read(BUYER_DAYS, periods).where(is_affected)).withColumn(
        "version", lit(tx.version + 1)
    )
    tx.ensure(DAILY_SALES, updates.schema, "day")
    tx.rewrite(
        DAILY_SALES,
        tx.read(DAILY_SALES, periods).where(~is_affected).unionByName(updates),
        periods,
    )


def _users_to_update(tx: Transaction, user_ids: DataFrame, now: str) -> DataFrame:
    """Return a superset of the summary rows for `user_ids` and for users whose status check is due."""
    due_users = tx.read(
        USER_SUMMARY, {day for day in tx.periods(USER_SUMMARY) if day <= now}
    )
    return (
        prefilter_by_keys(tx.read(USER_SUMMARY), user_ids)
        .union(due_users.where(col("check_at") <= wall_time(now)))
        .distinct()
    )


def fold_user_summary(tx: Transaction, events: DataFrame) -> None:
    """Update each user's activity, spend and `status` from a batch of events.

    Status can also change over time without new events. The table is partitioned by `check_at`, the
    next time a row's status may change, so users who cross a threshold are found without a full scan.
    """
    [max_event_time] = events.agg(F.max("event_time")).first()
    now = tx.marks[_SUMMARY_TIME_KEY] = max(
        tx.marks.get(_SUMMARY_TIME_KEY, ""), str(max_event_time or datetime.min)
    )
    times = wall_time(now), col("first_time"), col("last_time")
    status_columns = {
        "status": status_at(*times),
        "check_at": coalesce(next_status_check(*times), wall_time(_END_OF_TIME)),
    }
    batch_summary = user_summary(events)
    tx.ensure(
        USER_SUMMARY,
        batch_summary.withColumns(status_columns).schema,
        "check_at",
        "day",
    )

    with create_scratch_folder(tx.spark) as scratch:
        existing = materialize(
            _users_to_update(tx, events.select("user_id"), now), scratch
        )
        by_user = (
            existing.drop(*status_columns).unionByName(batch_summary).groupBy("user_id")
        )
        merged = by_user.agg(
            F.min("first_time").alias("first_time"),
            F.max("last_time").alias("last_time"),
            F.sum("purchases").alias("purchases"),
            total("spend").alias("spend"),
        )
        amend_table(tx, USER_SUMMARY, existing, merged.withColumns(status_columns))


def _read_affected_visits(tx: Transaction, events: DataFrame) -> DataFrame:
    """Read stored visits of the batch's users that overlap any day within the visit timeout of a new event."""
    event_time = col("event_time")
    timeout = lit(journeys.VISIT_TIMEOUT)
    affected_days = sorted(
        collect_distinct_days(events, event_time - timeout, event_time + timeout)
    )
    candidates = tx.read(
        VISITS,
        {
            day
            for day in tx.periods(VISITS)
            if affected_days and day >= affected_days[0]
        }.union(affected_days),
    )
    days_array = lit(affected_days).cast("array<date>")
    overlaps = exists(
        days_array, lambda day: day.between(day_of("start_time"), day_of("end_time"))
    )
    return prefilter_by_keys(candidates.where(overlaps), events.select("user_id"))


def fold_visits(tx: Transaction, events: DataFrame) -> None:
    """Sessionize new events by extending, merging or inserting rows in `VISITS`.

    Visit length is unbounded, so the table is partitioned by end time. Partition pruning then skips
    visits that ended well before the earliest new event.
    """
    partial_visits = journeys.build_partial_visits(events)
    tx.ensure(VISITS, partial_visits.schema, "end_time", "day")
    affected = _read_affected_visits(tx, events)
    amend_table(
        tx,
        VISITS,
        affected,
        journeys.merge_visits(affected.unionByName(partial_visits)),
    )


def _recompute_cart_matches(
    tx: Transaction, new_purchases: DataFrame, new_carts: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the stored matches that new purchases and carts may affect, and their replacements."""
    join_keys = ["user_id", "product_id"]
    new_events = new_purchases.unionByName(new_carts)
    event_time = col("event_time")
    lifetime = lit(journeys.CART_LIFETIME)
    affected = prefilter_by_keys(
        tx.read(
            CART_MATCHES,
            collect_distinct_days(new_events, event_time, event_time + lifetime),
        ),
        new_events.select(*join_keys),
    )
    # Stored purchases only need their previous best match; only new purchases need a lookup in the stored carts.
    matched_carts = affected.where(isnotnull("cart_time")).select(
        *join_keys, col("cart_time").alias("event_time")
    )
    stored_carts = prefilter_by_keys(
        tx.read(
            CARTS,
            collect_distinct_days(new_purchases, event_time - lifetime, event_time),
        ),
        new_purchases.select(*join_keys),
    )
    return affected, journeys.match_carts(
        affected.select(
            *join_keys, col("purchase_time").alias("event_time")
        ).unionByName(new_purchases),
        matched_carts.unionByName(stored_carts).unionByName(new_carts),
    )


def fold_cart_matches(tx: Transaction, events: DataFrame) -> None:
    """Match new purchases to cart events, and rematch stored purchases that a late cart event may precede."""
    new_purchases = journeys.moments(events, PURCHASE)
    new_carts = journeys.moments(events, CART)
    tx.ensure(
        CART_MATCHES,
        journeys.match_carts(new_purchases, new_carts).schema,
        "purchase_time",
        "day",
    )
    tx.ensure(CARTS, new_carts.schema, "event_time", "day")
    old_matches, new_matches = _recompute_cart_matches(tx, new_purchases, new_carts)
    run_concurrently(
        tx.spark,
        lambda: amend_table(tx, CART_MATCHES, old_matches, new_matches),
        lambda: tx.append(CARTS, new_carts),
    )
