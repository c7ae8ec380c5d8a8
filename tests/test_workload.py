"""Tests for the shuffle volume and per-task load of the event jobs. All events are synthetic."""

from dataclasses import replace
from datetime import timedelta

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    input_file_name,
    lit,
    sequence,
    when,
)

from tests.support import (
    START_TIME,
    assert_same_rows,
    event,
    make_events_df,
    make_items_df,
    measured,
    purchase,
)
from tillhouse.ml import recommend
from tillhouse.operators.dedup import SESSION_BURST_KEYS, dedup_events
from tillhouse.operators.grouping import TASK_ROWS_SETTING
from tillhouse.operators.joins import BROADCAST_LIMIT_SETTING, prefilter_by_keys
from tillhouse.operators.quality import source_table_profile
from tillhouse.plans import deliveries
from tillhouse.plans.late_events import merge_events
from tillhouse.plans.warehouse import WAREHOUSE
from tillhouse.sources import tables
from tillhouse.sources.scratch import materialize

EVENT_COUNT = 60_000
ROWS_PER_TASK = 2_000


@pytest.fixture(scope="module")
def events(spark):
    """Unique events at five-second intervals, materialized as a single file."""
    columns = [
        f"timestamp_ntz'{START_TIME}' + id * INTERVAL 5 SECONDS AS event_time",
        "'view' AS event_type",
        "id % 50 AS product_id",
        "CAST(1 AS decimal(19,2)) AS price",
        "id DIV 20 AS user_id",
        "repeat('s', 200) AS user_session",
    ]
    return materialize(spark.range(0, EVENT_COUNT, 1, 1).selectExpr(*columns))


@pytest.mark.parametrize("broadcast_limit", [1 << 20, 0])
def test_merge_shuffles_each_event_once_regardless_of_catalog_size(
    spark, store, settings, events, broadcast_limit
):
    settings(
        {
            BROADCAST_LIMIT_SETTING: broadcast_limit,
            "spark.sql.autoBroadcastJoinThreshold": -1,
        }
    )
    items_df = make_items_df(
        spark, [(product, product, "home", "acme") for product in range(40)]
    )
    with measured(spark) as metrics:
        deliveries.merge_delivery(store, events, items_df)
    assert metrics.shuffled_rows < 1.1 * EVENT_COUNT
    expected = [
        (product, product if product < 40 else None, EVENT_COUNT // 50)
        for product in range(50)
    ]
    assert_same_rows(
        store.read(WAREHOUSE).groupBy("product_id", "category_id").count(), expected
    )


def test_merge_deletes_rows_without_shuffle_when_deletes_exceed_broadcast_limit(
    spark, store, settings, events
):
    with store.transaction() as tx:
        merge_events(tx, "t", events)
    is_superseded = col("product_id") == 7
    late_df = events.where(is_superseded).withColumn(
        "event_time", col("event_time") - lit(timedelta(seconds=1))
    )
    settings(
        {BROADCAST_LIMIT_SETTING: 30_000, "spark.sql.autoBroadcastJoinThreshold": -1}
    )
    with measured(spark) as metrics, store.transaction() as tx:
        merge_events(tx, "t", late_df)
    assert metrics.shuffled_rows < 1.2 * EVENT_COUNT
    assert_same_rows(store.read("t"), events.where(~is_superseded).union(late_df))


def test_prefilter_skips_oversized_key_set_without_shuffling_it(
    spark, settings, events
):
    settings({BROADCAST_LIMIT_SETTING: 10_000})
    with measured(spark) as metrics:
        assert prefilter_by_keys(events, events.select("event_time")) is events
    assert metrics.shuffled_rows < 10
    assert (
        prefilter_by_keys(
            events, events.select("product_id").where("product_id < 25")
        ).count()
        == EVENT_COUNT // 2
    )


def test_dedup_rewrite_shuffles_each_event_once(spark, store, events):
    tables.replace_table(store, "t", events.union(events.where("product_id = 7")))
    with measured(spark) as metrics:
        tables.rewrite_table(
            store, "t", lambda df: dedup_events(df, SESSION_BURST_KEYS)
        )
    assert metrics.shuffled_rows < 1.1 * EVENT_COUNT
    assert store.read("t").count() == EVENT_COUNT


def test_count_transitions_shuffles_each_interaction_once(spark, no_broadcasts, events):
    with measured(spark) as metrics:
        transitions = recommend.count_transitions(
            events.withColumnRenamed("event_time", "last_time")
        ).collect()
    assert metrics.shuffled_rows < 1.1 * EVENT_COUNT
    assert sum(count for *_, count in transitions) == EVENT_COUNT // 20 * 2 * (19 + 18)


def test_low_score_rules_are_fully_counted_without_joining_to_every_buyer(
    spark, monkeypatch, events
):
    history_df = events.withColumn(
        "event_type", when(col("product_id") % 10 == 0, "purchase").otherwise("view")
    )
    purchases = [
        event(product=product, user=-1, kind="purchase") for product in range(50)
    ]
    fitted = recommend.Recommender.fit(
        history_df.where("user_id < 100").union(make_events_df(spark, purchases))
    )
    columns = [
        "id % 50 AS product_id",
        "id DIV 50 AS suggested",
        "(1 + pmod(hash(id), 90)) / 1e5 AS score",
    ]
    recommender = replace(fitted, rules=spark.range(50 * 500).selectExpr(*columns))
    results = []
    original = recommend.Recommender._follow
    monkeypatch.setattr(
        recommend.Recommender,
        "_follow",
        lambda *args: results.append(original(*args)) or results[-1],
    )
    actual = recommender.recommend().toArrow()
    assert sum(vote_count for _, vote_count in results) == 50 * 500
    monkeypatch.setattr(recommend, "_FAINT_SCORE", 0)
    assert_same_rows(actual, recommender.recommend())


def test_vote_aggregation_bounds_task_size_without_changing_recommendations(
    spark, settings, events
):
    history_df = events.withColumn(
        "event_type", when(col("product_id") % 10 == 0, "purchase").otherwise("view")
    )
    recommender = recommend.Recommender.fit(history_df)
    expected = recommender.recommend().toArrow()
    settings({TASK_ROWS_SETTING: ROWS_PER_TASK})
    with measured(spark) as metrics:
        actual = recommender.recommend().toArrow()
    assert metrics.most_rows_fetched < 4 * ROWS_PER_TASK
    assert_same_rows(actual, expected)


def test_non_buyers_are_shuffled_once_when_buyers_exceed_broadcast_limit(
    spark, settings, events
):
    recommender = recommend.Recommender.fit(
        events.union(make_events_df(spark, [purchase(user=1)]))
    )
    expected = recommender.recommend().toArrow()
    settings({BROADCAST_LIMIT_SETTING: 0, "spark.sql.autoBroadcastJoinThreshold": -1})
    with measured(spark) as metrics:
        actual = recommender.recommend().toArrow()
    assert metrics.shuffled_rows < 1.1 * EVENT_COUNT
    assert actual.num_rows == recommend.LIST_LENGTH
    assert_same_rows(actual, expected)


def test_bestsellers_are_shuffled_as_lists_and_hit_report_shuffles_only_evaluated_lists(
    spark, settings, events
):
    train_df = events.dropDuplicates(["user_id"]).withColumns(
        {"event_type": lit("purchase"), "product_id": lit(0)}
    )
    train_df = materialize(train_df.union(events))
    n_buyers = EVENT_COUNT // 20
    recommender = recommend.Recommender.fit(train_df)
    settings({"spark.sql.autoBroadcastJoinThreshold": -1})
    with measured(spark) as ranking_metrics:
        top_df = materialize(recommender.most_bought())
    assert_same_rows(
        top_df.groupBy("place", "product_id").count(),
        [(rank, rank, n_buyers) for rank in range(1, 11)],
    )

    holdout_df = make_events_df(
        spark,
        [purchase(product=product, at=5 * EVENT_COUNT) for product in (0, 10, 11)],
    )
    with measured(spark) as eval_metrics:
        assert_same_rows(
            recommend.hit_report({"most_bought": top_df}, train_df, holdout_df),
            [("most_bought", 2, 1)],
        )
    assert (
        ranking_metrics.shuffled_rows < 3 * n_buyers
        and eval_metrics.shuffled_rows < 4 * n_buyers
    )


def test_deduplicated_table_files_have_non_overlapping_time_ranges(store, events):
    tables.replace_table(store, "t", events)
    tables.rewrite_table(store, "t", dedup_events)
    ranges = (
        store.read("t")
        .groupBy(input_file_name())
        .agg(F.min("event_time"), F.max("event_time"))
        .collect()
    )
    bounds = [
        time for time_range in sorted(row[1:] for row in ranges) for time in time_range
    ]
    assert len(ranges) > 1 and bounds == sorted(bounds)


def test_replace_tables_by_writes_without_buffering_rows(spark, store, events):
    with measured(spark) as metrics:
        tables.replace_tables_by(
            store, events.withColumn("name", expr("string(user_id % 5)")), "name"
        )
    assert metrics.scan_memory == 0
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters", None) is None
    assert [store.read(name).count() for name in "01234"] == [EVENT_COUNT // 5] * 5


@pytest.mark.parametrize("months", [10, 50])
def test_monthly_tables_are_fully_written_without_sorting_all_rows(
    spark, store, events, months
):
    tagged_df = events.withColumn(
        "source_table", expr(f"concat('data_2022_', product_id % {months})")
    )
    with measured(spark) as metrics:
        tables.replace_tables_by(store, tagged_df, "source_table")
    assert metrics.scan_memory == 0
    assert_same_rows(tables.union_tables(store.snapshot(), events.schema), tagged_df)


def test_replace_tables_by_respects_session_limit_on_concurrent_writers(
    spark, store, settings, events
):
    tagged_df = events.withColumn("name", expr("string(user_id % 5)"))
    with measured(spark) as default_metrics:
        tables.replace_tables_by(store, tagged_df, "name")
    settings({"spark.sql.maxConcurrentOutputFileWriters": 0})
    with measured(spark) as single_writer_metrics:
        tables.replace_tables_by(store, tagged_df, "name")
    assert default_metrics.scan_memory < single_writer_metrics.scan_memory
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters", None) == "0"


def test_dedup_preaggregates_skewed_duplicates_and_shuffles_other_events_once(
    spark, settings, events
):
    settings({TASK_ROWS_SETTING: ROWS_PER_TASK})
    retries_df = events.where(f"event_time = '{START_TIME}'").withColumn(
        "copy", explode(sequence(lit(1), lit(EVENT_COUNT)))
    )
    with measured(spark) as metrics:
        assert (
            dedup_events(
                events.union(retries_df.drop("copy")), SESSION_BURST_KEYS
            ).count()
            == EVENT_COUNT
        )
    assert (
        metrics.shuffled_rows < 1.1 * EVENT_COUNT
        and metrics.most_rows_fetched < 2 * ROWS_PER_TASK
    )


def test_dedup_does_not_sort_in_scan_tasks(spark, settings, events):
    settings({TASK_ROWS_SETTING: ROWS_PER_TASK})
    deduped_df = dedup_events(events)
    with measured(spark) as metrics:
        assert deduped_df.count() == EVENT_COUNT
    assert metrics.scan_memory == 0 and metrics.most_rows_fetched < 1.1 * ROWS_PER_TASK


def test_dedup_collapses_burst_across_range_partitions_and_skewed_intervals(
    spark, settings
):
    settings({TASK_ROWS_SETTING: 300})
    rows = (
        [event(offset) for offset in range(2000)] + [event(1000)] * 400 + [event(2001)]
    )
    assert_same_rows(dedup_events(make_events_df(spark, rows)), [event(0), event(2001)])


def test_profile_detects_duplicates_with_bounded_task_size(spark, settings, events):
    settings({TASK_ROWS_SETTING: ROWS_PER_TASK})
    stats_df = source_table_profile(
        events.union(events.where("product_id = 7")).withColumn(
            "source_table", lit("t")
        )
    )
    with measured(spark) as metrics:
        assert_same_rows(
            stats_df.select("row_count", "distinct_rows"),
            [(EVENT_COUNT + EVENT_COUNT // 50, EVENT_COUNT)],
        )
    assert metrics.scan_memory == 0 and metrics.most_rows_fetched < 1.1 * ROWS_PER_TASK
