"""Test streaming jobs one micro-batch at a time, checking their tables between batches and after failures."""

from datetime import timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.support import (
    START_TIME,
    assert_same_rows,
    event,
    make_events_df,
    make_items_df,
    purchase,
)
from tillhouse.ml.model import BuyerModel
from tillhouse.ml.online import BUYER_TOTALS, CLUSTER_HISTORY, get_current_features
from tillhouse.plans import summaries
from tillhouse.plans.loading import LOADED_LINES, QUARANTINE
from tillhouse.sources.datasets import STORED_EVENT_COLUMNS
from tillhouse.sources.store import Snapshot, Transaction
from tillhouse.streaming import jobs
from tillhouse.streaming.replay import replay
from tillhouse.streaming.sink import create_transactional_writer

SECONDS_PER_DAY = 86_400


@pytest.fixture
def feed(spark, store, tmp_path):
    """Return a function that writes one batch and runs a job from its checkpoint over all available input."""
    input_dir = str(tmp_path / "inbox")

    def run_batch(job, *rows):
        if rows:
            make_events_df(spark, rows).write.mode("append").parquet(input_dir)
        stream_df = spark.readStream.schema(STORED_EVENT_COLUMNS).parquet(input_dir)
        job(stream_df, store).trigger(availableNow=True).start().awaitTermination()

    return run_batch


def enrich(events, store):
    return jobs.enrich(
        events, store, make_items_df(store.spark, [(1, 5, "home", "acme")])
    )


def csv_ingest(events, store):
    """Ingest events as lines of a monthly CSV file. User 0 is the header; a null price yields too few fields."""
    line_expr = "concat_ws(',', event_time, event_type, product_id, price, user_id, '') AS line_text"
    return jobs.csv_ingest(
        events.selectExpr(
            "'data_2022_nov.csv' AS file_name", "user_id + 1 AS line_no", line_expr
        ),
        store,
    )


@pytest.mark.parametrize("published", [False, True])
@pytest.mark.parametrize(
    ("job", "table", "events"),
    [
        (csv_ingest, LOADED_LINES, "count(*)"),
        (jobs.remove_duplicates, jobs.UNIQUE_EVENTS, "count(*)"),
        (enrich, jobs.ENRICHED_EVENTS, "count(brand)"),
        (jobs.hourly_event_mix, jobs.HOURLY_MIX, "event_count"),
        (jobs.daily_sales, summaries.DAILY_SALES, "purchase_rows"),
        (jobs.customer_status, summaries.USER_SUMMARY, "purchases"),
        (jobs.user_visits, summaries.VISITS, "event_rows"),
        (jobs.cart_to_purchase, summaries.CART_MATCHES, "count(*)"),
        (jobs.buyer_clusters, BUYER_TOTALS, "purchases"),
    ],
)
def test_writes_exactly_once_despite_crash_around_commit(
    feed, store, monkeypatch, job, table, events, published
):
    original_commit = Transaction.commit

    def crash_on_commit(tx):
        if published:
            original_commit(tx)
        raise OSError("machine lost")

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(Transaction, "commit", crash_on_commit)
        feed(job, purchase(at=0), purchase(at=10))
    feed(job, purchase(at=20))
    assert_same_rows(store.read(table).selectExpr(events), [(3,)])


def test_quarantines_malformed_lines_from_every_batch(feed, store):
    feed(csv_ingest, event(user=1), event(user=2, price=None))
    feed(csv_ingest, event(user=0, price=None), event(user=3, product=2**40))
    assert_same_rows(store.read(LOADED_LINES).select("line_no"), [(2,)])
    assert_same_rows(
        store.read(QUARANTINE).select("line_no", "problem"),
        [(3, "field_count"), (4, "product_id")],
    )


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (jobs.remove_duplicates, jobs.UNIQUE_EVENTS),
        (jobs.cart_to_purchase, summaries.CART_MATCHES),
    ],
)
def test_removes_exact_duplicates_across_batches(feed, store, job, table):
    feed(job, purchase())
    feed(job, purchase())
    assert store.read(table).count() == 1


def test_replay_distributes_exact_duplicates_across_batches(spark, store):
    batch_sizes = []
    duplicates_df = make_events_df(spark, [event()] * 60)
    replay(
        duplicates_df,
        lambda stream_df: create_transactional_writer(
            store,
            "sizes",
            stream_df,
            lambda _, batch_df: batch_sizes.append(batch_df.count()),
        ),
    )
    assert len(batch_sizes) == 3 and sum(batch_sizes) == 60


@pytest.mark.parametrize(
    ("job", "most_read", "written"),
    [
        (jobs.remove_duplicates, 20, 1),
        (jobs.user_visits, 10, 2),
        (jobs.cart_to_purchase, 30, 1),
        (jobs.customer_status, 80, 2),
    ],
)
def test_in_order_event_reads_adjacent_partitions_and_writes_only_affected_rows(
    spark, feed, store, monkeypatch, job, most_read, written
):
    """Seed eight days, each with ten users who add to cart and purchase. Only the status lookup scans all users."""
    event_specs = [
        (user, offset, event_type)
        for user in range(80)
        for offset, event_type in [(0, "cart"), (9, "purchase")]
    ]
    feed(
        job,
        *(
            event(
                user // 10 * SECONDS_PER_DAY + offset,
                event_type,
                product=user,
                user=user,
            )
            for user, offset, event_type in event_specs
        ),
    )
    scanned_files = set()
    original_read_folders = Snapshot.read_folders
    files_before = set(Path(store.root).rglob("*.parquet"))

    def track_reads(snapshot, folders, schema):
        scanned_files.update(
            file
            for folder in folders
            for file in Path(store.root, folder).glob("*.parquet")
        )
        return original_read_folders(snapshot, folders, schema)

    monkeypatch.setattr(Snapshot, "read_folders", track_reads)
    feed(job, purchase(at=7 * SECONDS_PER_DAY + 60, product=79, user=79))
    new_files = set(Path(store.root).rglob("*.parquet")) - files_before
    assert (
        sum(pq.read_metadata(file).num_rows for file in scanned_files & files_before)
        <= most_read
    )
    assert sum(pq.read_metadata(file).num_rows for file in new_files) == written


def test_job_fails_when_checkpoint_and_tables_are_out_of_sync(feed, store):
    with store.transaction() as tx:
        tx.marks["stream/daily_sales"] = 7
    with pytest.raises(
        StreamingQueryException, match="at batch 0, but its tables at 7"
    ):
        feed(jobs.daily_sales, purchase())


def test_late_event_merges_two_duplicate_bursts(feed, store):
    feed(jobs.remove_duplicates, event(0), event(2))
    assert_same_rows(store.read(jobs.UNIQUE_EVENTS), [event(0), event(2)])
    feed(jobs.remove_duplicates, event(1))
    assert_same_rows(store.read(jobs.UNIQUE_EVENTS), [event(0)])


def test_late_event_merges_visits_spanning_multiple_days(feed, store):
    feed(
        jobs.user_visits,
        event(0),
        *(event(offset) for offset in range(3600, 3 * SECONDS_PER_DAY + 1, 1800)),
    )
    assert store.read(summaries.VISITS).count() == 2
    feed(jobs.user_visits, purchase(7, at=1800))
    assert_same_rows(
        store.read(summaries.VISITS),
        [(1, START_TIME, START_TIME + timedelta(days=3), 145, 1, Decimal(7))],
    )


def test_late_event_amends_only_its_partition_without_rewrites(feed, store):
    feed(jobs.user_visits, *(event(day * SECONDS_PER_DAY) for day in range(4)))
    folders_before = set(store.snapshot().folders(summaries.VISITS))
    feed(jobs.user_visits, event(SECONDS_PER_DAY + 60))
    [added_folder] = folders_before ^ set(store.snapshot().folders(summaries.VISITS))
    assert (
        added_folder.endswith("2022-11-16")
        and store.read(summaries.VISITS).count() == 4
    )


def test_cart_event_matches_purchases_regardless_of_arrival_order(feed, store):
    feed(
        jobs.cart_to_purchase,
        purchase(at=SECONDS_PER_DAY),
        purchase(at=SECONDS_PER_DAY + 1),
    )
    feed(jobs.cart_to_purchase, event(0, "cart"))
    feed(
        jobs.cart_to_purchase,
        purchase(at=SECONDS_PER_DAY - 1),
        purchase(at=2 * SECONDS_PER_DAY),
    )
    matches = store.read(summaries.CART_MATCHES).orderBy("purchase_time").collect()
    assert [row.wait_micros for row in matches] == [
        (SECONDS_PER_DAY - 1) * 10**6,
        SECONDS_PER_DAY * 10**6,
        None,
        None,
    ]


def test_all_user_statuses_use_max_event_time_despite_late_batch(feed, store):
    feed(jobs.customer_status, event(0, user=1))
    feed(jobs.customer_status, event(90 * SECONDS_PER_DAY, user=2))
    feed(jobs.customer_status, event(SECONDS_PER_DAY, user=3))
    expected = [(1, "Inactive customer"), (2, "New customer"), (3, "Plata")]
    assert_same_rows(
        store.read(summaries.USER_SUMMARY).select("user_id", "status"), expected
    )


def test_cluster_ids_are_stable_across_rescaling_and_new_clusters(feed, store):
    def get_cluster_assignments() -> dict[int, int]:
        snapshot = store.snapshot()
        return {
            row.user_id: row.cluster
            for row in BuyerModel.load(snapshot)
            .assign(get_current_features(snapshot))
            .collect()
        }

    feed(jobs.buyer_clusters, event())
    feed(
        jobs.buyer_clusters, *(purchase(10 * (user // 10), user) for user in range(20))
    )
    initial = get_cluster_assignments()
    feed(
        jobs.buyer_clusters,
        *(purchase(10 ** (user // 10), user) for user in range(20, 50)),
    )
    final = get_cluster_assignments()

    assert initial.items() <= final.items()
    assert (
        len({(user // 10, cluster) for user, cluster in final.items()})
        == len(set(final.values()))
        == 5
    )
    latest_df = (
        store.read(CLUSTER_HISTORY)
        .where("update_number = 3")
        .select("buyers", "centre_spend", "mean_spend")
    )
    assert_same_rows(
        latest_df,
        [(10, spend, 2222.0) for spend in (0.0, 10.0, 100.0, 1000.0, 10000.0)],
    )
