from datetime import datetime
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import lit

from tests.support import (
    assert_same_rows,
    event,
    make_events_df,
    count_scanned_files,
    get_executed_plan,
    purchase,
)
from tillhouse.operators.events import purchases_between
from tillhouse.sources import tables
from tillhouse.sources.scratch import materialize, create_scratch_folder
from tillhouse.sources.store import NoSuchTableError, TableStore


def ids(store: TableStore, table_name: str = "t") -> list[int]:
    return sorted(row.id for row in store.read(table_name).collect())


def test_rewrite_from_same_table_preserves_snapshot_isolation(spark, store):
    tables.replace_table(store, "t", spark.range(4))
    snapshot_df = store.read("t")
    tables.rewrite_table(
        store, "t", lambda df: df.where("id > 1").withColumn("more", lit("x"))
    )
    assert_same_rows(store.read("t"), [(2, "x"), (3, "x")])
    assert snapshot_df.count() == 4


def test_write_failure_aborts_entire_transaction(spark, store):
    tables.replace_table(store, "t", spark.range(2))
    failing_df = spark.range(100).selectExpr(
        "if(id < 99, id, raise_error('lost')) AS id"
    )
    with pytest.raises(PySparkException), store.transaction() as tx:
        tx.replace("other", spark.range(1))
        tx.replace("t", failing_df)
    assert store.snapshot().names() == ["t"]
    assert ids(store) == [0, 1]


def test_append_is_idempotent_per_delivery_and_preserves_existing_files(spark, store):
    tables.replace_table(store, "t", spark.range(1))
    files_before = set(store.read("t").inputFiles())
    for delivery_id in ["monday", "monday", "tuesday"]:
        tables.append_table(store, "t", spark.range(5, 6), delivery_id)
    assert ids(store) == [0, 5, 5]
    assert files_before < set(store.read("t").inputFiles())
    assert store.snapshot().version == 3


def test_replace_table_resets_processed_delivery_ids(spark, store):
    for _ in range(2):
        tables.replace_table(store, "t", spark.range(1))
        tables.append_table(store, "t", spark.range(5, 6), "monday")
        assert ids(store) == [0, 5]


def test_rejects_schema_mismatch_and_unknown_table(spark, store):
    tables.replace_table(store, "t", spark.range(1))
    with pytest.raises(ValueError, match="has the columns"):
        tables.append_table(store, "t", spark.range(1).withColumn("extra", lit(1)))
    with pytest.raises(PySparkException):
        tables.append_table(store, "t", spark.range(1).select(lit("text").alias("id")))
    with pytest.raises(NoSuchTableError):
        store.read("T")


def test_concurrent_write_conflict_fails_later_commit(spark, store):
    with pytest.raises(FileExistsError), store.transaction() as stale_tx:
        stale_tx.replace("t", spark.range(1))
        tables.replace_table(store, "t", spark.range(7, 8))
    assert ids(store) == [7]


@pytest.mark.parametrize(
    ("grain", "period", "left"), [("month", "2022-10-01", 1), ("day", "2022-10-02", 2)]
)
def test_partitions_are_read_and_rewritten_independently(
    spark, tmp_path, grain, period, left
):
    event_times = [
        datetime(2022, 10, 2, 0, 30),
        datetime(2022, 10, 31, 23, 59, 59),
        datetime(2022, 11, 1),
    ]
    events_df = make_events_df(spark, map(event, event_times))
    tables.replace_table(
        TableStore(spark, str(tmp_path), grain), "t", events_df, "event_time"
    )

    reopened_store = TableStore(spark, str(tmp_path))
    with reopened_store.transaction() as tx:
        assert tx.read("t", [period]).count() == 3 - left
        assert tx.read("t", ["2022-10-02", "2022-10-30"]).count() == 3 - left
        tx.rewrite("t", make_events_df(spark, [event(event_times[0])] * 5), [period])
    assert reopened_store.read("t").count() == left + 5
    [unused_folder] = tables.find_unused_folders(reopened_store.snapshot())
    assert unused_folder.endswith(period) and Path(unused_folder).exists()


def test_period_filter_prunes_partitions(spark, store):
    for day in (1, 28):
        with store.transaction() as tx:
            rows = [purchase(at=datetime(2022, month, day)) for month in (10, 11, 12)]
            tx.append("sales", make_events_df(spark, rows), "event_time")
    tables.create_views(store)
    november_dfs = [
        tables.scan_table(store, "sales", ["price"]).where(
            "period_start = '2022-11-01'"
        ),
        purchases_between(
            tables.scan_table(store, "sales"),
            datetime(2022, 11, 1),
            datetime(2022, 11, 30),
        ),
        spark.sql(
            "SELECT * FROM sales WHERE '2022-11-15' BETWEEN period_start AND period_end"
        ),
    ]
    assert count_scanned_files(store.read("sales")) == 6
    assert [(count_scanned_files(df), df.count()) for df in november_dfs] == [
        (2, 2)
    ] * 3


def test_write_creates_one_file_per_month_regardless_of_task_count(spark, store):
    events_df = make_events_df(
        spark,
        [event(datetime(2022, 10 + user % 2, 1), user=user) for user in range(400)],
    )
    tables.replace_table(
        store, "t", events_df.repartition(16, "user_id").distinct(), "event_time"
    )
    assert len(store.read("t").inputFiles()) == 2


def test_amend_writes_only_deltas_and_compaction_merges_them(spark, store):
    unchanged = event(user=1)
    changed = event(user=2)
    other_month = event(datetime(2022, 10, 1))
    tables.replace_table(
        store,
        "t",
        make_events_df(spark, [unchanged, changed, changed, other_month]),
        "event_time",
    )
    files_before = set(store.read("t").inputFiles())
    with store.transaction() as tx:
        new_df = make_events_df(spark, [unchanged, event(user=3), event(user=3)])
        tables.amend_table(tx, "t", make_events_df(spark, [unchanged, changed]), new_df)
    assert (
        spark.read.parquet(*set(store.read("t").inputFiles()) - files_before).count()
        == 3
    )
    assert not tables.find_unused_folders(store.snapshot())
    with pytest.raises(ValueError, match="compact it first"):
        tables.union_tables(store.snapshot(), store.read("t").schema, "t")

    expected = [unchanged, changed, other_month, event(user=3), event(user=3)]
    assert_same_rows(store.read("t"), expected)
    tables.compact_table(store, "t")
    assert_same_rows(store.read("t"), expected)
    assert len(store.read("t").inputFiles()) == 2


def test_reads_tables_in_single_scan_even_with_shared_files(spark, store):
    names = tables.replace_tables_by(
        store, spark.range(5).selectExpr("id", "concat('é +%', id) AS name"), "name"
    )
    with store.transaction() as tx:
        tx.define("twin", tx.schema(names[0]), tx.folders(names[0]))
        tx.replace("plain", spark.range(1))
        result_df = tables.read_tables_by_name(
            tx, tx.names(), tx.schema("twin"), "name"
        )
    assert get_executed_plan(result_df).count("FileScan") == 1
    assert_same_rows(
        result_df,
        [
            (0, "twin"),
            (0, "plain"),
            *((number, f"é +%{number}") for number in range(5)),
        ],
    )


def test_null_partition_time_fails_write(spark, store):
    with pytest.raises(
        PySparkException, match="event_time partitions a table but is null"
    ):
        tables.replace_table(
            store,
            "t",
            make_events_df(spark, [event(), (None, *event()[1:])]),
            "event_time",
        )


@pytest.mark.parametrize(("time_column", "files_left"), [("event_time", 2), (None, 1)])
def test_compaction_preserves_rows_and_reduces_file_count(
    spark, store, time_column, files_left
):
    rows = [event(datetime(2022, month, 5)) for month in (10, 11, 11, 11)]
    with store.transaction() as tx:
        for row in rows:
            tx.append("t", make_events_df(spark, [row]), time_column)
    tables.compact_table(store, "t")
    assert_same_rows(store.read("t"), rows)
    assert len(store.read("t").inputFiles()) == files_left


def test_monthly_table_pattern_follows_sql_like_semantics():
    names = [
        "data_2022_oct",
        "datax2023",
        "data.202",
        "Data_2022",
        "data2022",
        "old_data_2022",
        "data_2019",
    ]
    assert tables.filter_names_like(names, tables.MONTH_TABLES) == names[:3]


def test_merge_tables_is_idempotent_and_ignores_views(spark, store):
    for name in ["data_2022_a", "data_2022_b", "other"]:
        tables.replace_table(store, name, spark.range(1))
    spark.range(1).createOrReplaceTempView("data_2022_view")
    for _ in range(2):
        with store.transaction() as tx:
            tables.merge_tables(tx, "data_2022_all", tx.schema("other"))
    assert ids(store, "data_2022_all") == [0, 0]


def test_scratch_folder_uses_checkpoint_dir_and_cleans_up_only_its_own_files(spark):
    materialized_df = materialize(spark.range(3))
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    with create_scratch_folder(spark) as folder:
        assert folder.path.startswith(checkpoint_dir)
        assert materialize(spark.range(2), folder).count() == 2
    assert not Path(folder.path.removeprefix("file:")).exists()
    assert materialized_df.count() == 3
