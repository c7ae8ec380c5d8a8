"""Test building the warehouse from files and merging incremental deliveries into it."""

import random
from dataclasses import replace
from datetime import datetime
from pathlib import Path

import pytest

from tests.support import assert_same_rows, event, make_events_df, get_executed_plan
from tillhouse.operators.dedup import dedup_events
from tillhouse.plans import audit, deliveries, reports, warehouse
from tillhouse.plans.late_events import (
    merge_events,
    record_traces,
    tombstone_table_name,
)
from tillhouse.plans.loading import load_csv_directory, load_report
from tillhouse.plans.summaries import DAILY_SALES
from tillhouse.plans.warehouse import WAREHOUSE, StagedBuild
from tillhouse.sources.csv_files import Exports
from tillhouse.sources.tables import replace_table, rewrite_table


def read_warehouse_rows(store):
    return store.read(WAREHOUSE).select("user_id", "brand")


def merge(spark, store, rows):
    with store.transaction() as tx:
        return merge_events(tx, "t", make_events_df(spark, rows))


def test_build_is_idempotent_and_produces_all_reports(store, exports):
    warehouse.build_warehouse(store, *exports)
    results = reports.files_to_reports(store, *exports)
    assert [result.table for result in results if not result.loaded] == [
        "exports/data_2022_dec"
    ]
    assert_same_rows(read_warehouse_rows(store), [(1, "acme"), (3, None)])
    assert (
        store.read("exports/staff").count()
        == store.read("exports/customers").count()
        == 1
    )
    assert all(
        store.read(name).count() for name in reports.standard_reports(store.snapshot())
    )


def test_every_file_is_loaded_or_reported_regardless_of_name(store, exports):
    valid_csv = "header\n2022-11-08 08:00:00,view,2,,7,\n"
    malformed_csv = "header\nbroken\n"
    for name, content in {
        "_late": valid_csv,
        ".old": valid_csv,
        "merged": valid_csv,
        "event_type_report": valid_csv,
        "item": malformed_csv,
    }.items():
        Path(exports[0], f"{name}.csv").write_text(content)
    results = reports.files_to_reports(store, *exports)
    assert {
        result.table: result.problems for result in results if not result.loaded
    } == {
        "exports/.old": {"hidden_file_name": 1},
        "exports/_late": {"hidden_file_name": 1},
        "exports/data_2022_dec": {"field_count": 1},
        "exports/item": {"field_count": 1},
    }
    assert (
        store.read("exports/merged").first().user_id
        == store.read("exports/event_type_report").first().user_id
        == 7
    )
    assert_same_rows(read_warehouse_rows(store), [(1, "acme"), (3, None)])


@pytest.mark.parametrize("staged", [False, True])
def test_rebuild_drops_month_when_export_is_deleted(store, exports, staged):
    warehouse.build_warehouse(store, *exports)
    Path(exports[0], "data_2022_oct.csv").unlink()
    if staged:
        StagedBuild(store, *exports, "monday").run()
    else:
        warehouse.build_warehouse(store, *exports)
    assert_same_rows(read_warehouse_rows(store), [(2, "acme"), (3, None)])


def test_audit_traces_every_line_and_detects_missing_event(spark, store, exports):
    warehouse.build_warehouse(store, *exports)
    rewrite_table(store, WAREHOUSE, lambda df: df.where("user_id = 1"))
    assert (
        audit.audit_warehouse(store, Exports.find(spark, exports[0]).numbered_lines())
        == 1
    )
    assert_same_rows(
        store.read(audit.TRACE_DIFFERENCES).select("user_id", "surplus"), [(3, -1)]
    )
    expected = [
        (1, "stored", "data_2022_oct.csv", 2),
        (2, "duplicate", "data_2022_oct.csv", 2),
        (3, "stored", "data_2022_nov.csv", 3),
        (4, "file_failed", None, None),
        (None, "bad", None, None),
        *((user, "not_merged", None, None) for user in (5, 6)),
    ]
    assert_same_rows(
        store.read(audit.LINE_TRACE).select(
            "user_id", "fate", "kept_file_name", "kept_line_no"
        ),
        expected,
    )


@pytest.mark.parametrize("stop_at", ["load", "merge", "deduplicate", "enrich"])
def test_interrupted_build_hides_partial_results_and_skips_completed_steps_on_resume(
    store, exports, stop_at
):
    executed_steps = []

    def interrupt_once(step, _tables):
        executed_steps.append(step)
        if step == stop_at and executed_steps.count(step) == 1:
            raise InterruptedError

    build = StagedBuild(store, *exports, "monday", audit=interrupt_once)
    with pytest.raises(InterruptedError):
        build.run()
    assert (
        WAREHOUSE not in store.snapshot()
        and store.snapshot().version == len(executed_steps) - 1
    )
    build.run()
    assert sorted(executed_steps) == sorted(
        ["load", "merge", "deduplicate", "enrich", stop_at]
    )
    assert_same_rows(read_warehouse_rows(store), [(1, "acme"), (3, None)])


def test_stage_requires_previous_stage_from_same_build(store, exports):
    build = StagedBuild(store, *exports, "monday")
    build.load_and_merge()
    with pytest.raises(RuntimeError, match="deduplicate before enrich"):
        build.enrich()
    with pytest.raises(RuntimeError, match="merge before deduplicate"):
        replace(build, build_id="tuesday").deduplicate()


def test_late_events_insert_update_and_delete(spark, store):
    merge(
        spark,
        store,
        [event(0), event(1), event(10), event(12), event(20, price=5), event(30)],
    )
    late_events = [
        event(2),
        event(11),
        event(20, price=4),
        event(29.5),
        event(40),
        event(0),
    ]
    changes = {
        "delete": [event(12), event(30)],
        "update": [event(20, price=4)],
        "insert": [event(29.5), event(40)],
    }
    assert_same_rows(
        merge(spark, store, late_events),
        [(change, *row) for change, rows in changes.items() for row in rows],
    )

    version = store.snapshot().version
    assert merge(spark, store, late_events).isEmpty()
    assert store.snapshot().version == version


@pytest.mark.parametrize("built_at_once", [False, True])
def test_out_of_order_merges_match_full_rebuild(spark, store, built_at_once):
    rng = random.Random(built_at_once)
    rows = [
        event(rng.randrange(600) / 4, price=rng.choice([1, 2, None]))
        for _ in range(200)
    ]
    if built_at_once:
        with store.transaction() as tx:
            tx.replace(
                "t", dedup_events(make_events_df(spark, rows[:120])), "event_time"
            )
            record_traces(tx, "t", make_events_df(spark, rows[:120]))
    for start in range(120 if built_at_once else 0, 200, 40):
        merge(spark, store, rows[start : start + 40])
    assert_same_rows(store.read("t"), dedup_events(make_events_df(spark, rows)))
    assert store.read(tombstone_table_name("t")).count() + store.read(
        "t"
    ).count() <= len(rows)


def test_merge_rewrites_only_partitions_with_deleted_rows(spark, store):
    merge(spark, store, [event(datetime(2022, month, 1)) for month in (10, 11, 12)])
    folders_before = set(store.snapshot().folders("t"))
    merge(
        spark,
        store,
        [event(datetime(2022, 10, 31, 23, 59, 59)), event(datetime(2022, 12, 9))],
    )
    [rewritten_folder] = folders_before - set(store.snapshot().folders("t"))
    assert rewritten_folder.endswith("2022-11-01")


def test_merge_rejects_table_without_tombstones(spark, store):
    replace_table(store, "t", make_events_df(spark, [event()]), "event_time")
    with pytest.raises(ValueError, match="no traces"):
        merge(spark, store, [event(1)])


def test_daily_sales_refresh_skips_unaffected_partitions(spark, store):
    october, november = (
        event(datetime(2022, month, 5), "purchase") for month in (10, 11)
    )
    deliveries.refresh_daily_sales(
        store, make_events_df(spark, [october, november]), "history"
    )
    files_before = store.snapshot().read(DAILY_SALES, ["2022-10-01"]).inputFiles()
    deliveries.refresh_daily_sales(store, make_events_df(spark, [november]), "late")
    assert (
        store.snapshot().read(DAILY_SALES, ["2022-10-01"]).inputFiles() == files_before
    )
    assert_same_rows(
        store.read(DAILY_SALES).select("purchase_rows", "buyers"), [(1, 1), (2, 1)]
    )


def test_delivery_preserves_files_of_unaffected_tables(spark, store):
    def apply_delivery(*table_names: str):
        delivery_df = make_events_df(
            spark, [event(session=name) for name in table_names]
        ).selectExpr("*", "user_session source_table")
        return deliveries.replace_delivered_tables(store, delivery_df).select(
            "source_table", "action", "row_count"
        )

    apply_delivery("oct", "nov")
    files_before = {name: store.read(name).inputFiles() for name in ("oct", "nov")}
    assert_same_rows(
        apply_delivery("nov", "nov", "dec"),
        [("oct", "kept", 1), ("nov", "replaced", 2), ("dec", "created", 1)],
    )
    assert [
        store.read(name).inputFiles() == files for name, files in files_before.items()
    ] == [True, False]


def test_load_report_uses_single_scan_for_many_files(store, tmp_path):
    for file_index in range(400):
        (tmp_path / f"{file_index}.csv").write_text(
            f"header\n2022-11-08 08:00:00,view,2,{file_index},7,\n"
        )
    with store.transaction() as tx:
        report_df = load_report(tx, load_csv_directory(tx, str(tmp_path)))
    assert get_executed_plan(report_df).count("FileScan") == 1
    assert {row.table_name: row.price_total for row in report_df.collect()} == {
        str(n): n for n in range(400)
    }
