from pathlib import Path

import pyarrow.parquet as pq

from tests.support import assert_same_rows, make_events_df, purchase
from tillhouse.cli import BAD_INPUT, OK, main
from tillhouse.ml.clustering import CLUSTER_NAMES
from tillhouse.plans.loading import LOADED_LINES, QUARANTINE
from tillhouse.plans.summaries import DAILY_SALES
from tillhouse.plans.warehouse import WAREHOUSE


def run(*args) -> int:
    return main([str(arg) for arg in args])


def test_validate_reports_malformed_line_and_salvage_loads_valid_lines(
    store, exports, tmp_path
):
    assert (
        run(
            "validate",
            "--events",
            exports[0],
            "--items",
            exports[1],
            "--out",
            tmp_path / "out",
        )
        == BAD_INPUT
    )
    validation_errors = [
        row
        for row in pq.read_table(tmp_path / "out").to_pylist()
        if row["verdict"] != "good"
    ]
    assert validation_errors == [
        {
            "file_name": "data_2022_dec.csv",
            "verdict": "field_count",
            "line_count": 1,
            "first_line_no": 3,
        }
    ]

    assert run("salvage", "--events", exports[0], "--store", store.root) == OK
    assert (store.read(LOADED_LINES).count(), store.read(QUARANTINE).count()) == (6, 1)


def test_late_export_is_merged_into_warehouse_and_queryable_with_sql(
    store, exports, tmp_path
):
    assert (
        run(
            "build",
            "--events",
            exports[0],
            "--items",
            exports[1],
            "--store",
            store.root,
        )
        == BAD_INPUT
    )
    # The first record follows an event that the build dropped, so it must be dropped too.
    late_csv = "header\n2022-11-01 00:00:01,purchase,1,30.00,8,\n2022-11-02 00:00:00,cart,1,30.00,9,\n"
    (tmp_path / "late.csv").write_text(late_csv)
    assert run("merge", "--file", tmp_path / "late.csv", "--store", store.root) == OK
    assert (
        run("merge", "--file", f"{exports[0]}/data_2022_dec.csv", "--store", store.root)
        == BAD_INPUT
    )
    assert (
        run(
            "sql",
            "SELECT user_id, brand FROM customers",
            "--store",
            store.root,
            "--out",
            tmp_path / "out",
        )
        == OK
    )
    assert_same_rows(
        pq.read_table(tmp_path / "out"), [(1, "acme"), (3, None), (9, "acme")]
    )


def test_stages_run_separately_and_reports_run_after_build(store, exports, capsys):
    stage_args = [
        "stage",
        "--events",
        exports[0],
        "--items",
        exports[1],
        "--store",
        store.root,
        "--build-id",
        "a",
    ]
    assert (
        run(*stage_args, "--only", "load_and_merge") == BAD_INPUT
        and WAREHOUSE not in store.snapshot()
    )
    assert run(*stage_args) == BAD_INPUT and run("report", "--store", store.root) == OK
    assert "monthly_revenue" in capsys.readouterr().out
    assert run("unused", "--store", store.root) == OK
    assert capsys.readouterr().out.strip().endswith("data_2022_dec.csv")


def test_analyses_read_stored_warehouse_without_modifying_it(store, exports, tmp_path):
    prices = [29, 31, 32, 500]
    lines = [
        f"2023-01-{9 - user:02d} 10:00:00,purchase,1,{price},1{user},"
        for user, price in enumerate(prices)
    ]
    Path(exports[0], "data_2023_jan.csv").write_text("\n".join(["header", *lines]))
    run("build", "--events", exports[0], "--items", exports[1], "--store", store.root)
    original_folders = store.snapshot().folders(WAREHOUSE)

    def run_analysis(name: str, *columns: str) -> list[tuple]:
        assert (
            run("analyse", name, "--store", store.root, "--out", tmp_path / name) == OK
        )
        assert_same_rows(pq.read_table(tmp_path / name), store.read(name))
        return [
            tuple(row.values())
            for row in pq.read_table(tmp_path / name, columns=list(columns)).to_pylist()
        ]

    assert run_analysis("purchase_extract", "price", "brand") == [
        (price, "acme") for price in (30, 500, 32, 31, 29)
    ]
    assert run_analysis("price_outliers", "price", "side", "fence") == [
        (500, "high", 35)
    ]
    assert run_analysis("customer_cluster_profile", "name", "mean_spend") == list(
        zip(CLUSTER_NAMES, (29, 30, 31, 32, 500))
    )
    assert store.snapshot().folders(WAREHOUSE) == original_folders


def test_file_ignored_by_spark_is_reported(store, exports, tmp_path, caplog):
    (tmp_path / "inbox").mkdir()
    (tmp_path / "inbox" / "_late.csv").write_text("header\n")
    assert (
        run("validate", "--events", tmp_path / "inbox", "--items", exports[1])
        == BAD_INPUT
    )
    assert (
        run("salvage", "--events", tmp_path / "inbox", "--store", store.root)
        == BAD_INPUT
    )
    assert caplog.text.count("rename _late.csv") == 2


def test_stream_processes_available_data_and_stops(spark, store, tmp_path):
    make_events_df(spark, [purchase()]).write.parquet(str(tmp_path / "inbox"))
    assert (
        run(
            "stream",
            "daily_sales",
            "--inbox",
            tmp_path / "inbox",
            "--store",
            store.root,
        )
        == OK
    )
    assert run("compact", DAILY_SALES, "--store", store.root) == OK
    assert store.read(DAILY_SALES).first().buyers == 1


def test_query_runs_by_name(spark, small_shop, capsys):
    assert run("query", "segment_totals", "--data", small_shop) == OK
    assert "Loyal customer" in capsys.readouterr().out


def test_missing_input_is_reported_and_leaves_store_unchanged(
    store, exports, tmp_path, caplog
):
    assert (
        run(
            "build",
            "--events",
            tmp_path / "gone",
            "--items",
            exports[1],
            "--store",
            store.root,
        )
        == BAD_INPUT
    )
    assert run("report", "--store", store.root) == BAD_INPUT
    assert (
        "no folder" in caplog.text
        and "no table" in caplog.text
        and store.snapshot().version == 0
    )
