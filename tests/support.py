"""Helpers for building small tables and comparing results."""

import math
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tillhouse.sources.datasets import SCHEMAS, STORED_EVENT_COLUMNS
from tillhouse.sources.literals import create_literal_df

START_TIME = datetime(2022, 11, 15, 12)


def event(at=0, kind="view", product=1, price="1.00", user=1, session="s") -> tuple:
    """Build an event row. `at` is a datetime or an offset in seconds from `START_TIME`."""
    event_time = at if isinstance(at, datetime) else START_TIME + timedelta(seconds=at)
    return (
        event_time,
        kind,
        product,
        None if price is None else Decimal(price),
        user,
        session,
    )


def purchase(price="1.00", user=1, **fields) -> tuple:
    return event(kind="purchase", price=price, user=user, **fields)


def make_events_df(spark: SparkSession, rows) -> DataFrame:
    return create_literal_df(spark, rows, STORED_EVENT_COLUMNS)


def make_items_df(spark: SparkSession, rows) -> DataFrame:
    return create_literal_df(spark, rows, SCHEMAS["product_catalog"])


def run_sql(data_dir: str, statement: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            connection.execute(
                f"CREATE VIEW {table_path.stem} AS SELECT * FROM '{table_path}'"
            )
        return pa.table(connection.sql(statement))


def _sort_key(row: tuple) -> tuple:
    """Return a sort key with exact values first, so floating-point error cannot reorder rows."""
    exact_values = [
        repr(value) for value in row if not isinstance(value, float | Decimal)
    ]
    return exact_values, [
        float(value) for value in row if isinstance(value, float | Decimal)
    ]


def collect_sorted_rows(table) -> list[tuple]:
    """Return the rows of a DataFrame, Arrow table or list in a deterministic order."""
    if isinstance(table, DataFrame):
        table = table.toArrow()
    if isinstance(table, pa.Table):
        table = zip(*(column.to_pylist() for column in table.columns))
    return sorted(map(tuple, table), key=_sort_key)


def _values_match(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float | int):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected


def assert_same_rows(actual, expected) -> None:
    """Assert that the rows match in any order, comparing doubles with a tolerance of 1e-9."""
    actual = collect_sorted_rows(actual)
    expected = collect_sorted_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        rows_match = len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        )
        assert rows_match, f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(result_df: DataFrame, data_dir: str, statement: str) -> int:
    """Assert that column names, types and rows match the DuckDB query result, and return the row count."""
    actual = result_df.toArrow()
    expected = run_sql(data_dir, statement)
    schemas = [
        [(field.name, field.type) for field in table.schema]
        for table in (actual, expected)
    ]
    assert schemas[0] == schemas[1], f"{schemas[0]} != {schemas[1]}"
    assert_same_rows(actual, expected)
    return actual.num_rows


def get_executed_plan(df: DataFrame) -> str:
    """Run the query and return its final physical plan after adaptive query execution."""
    df.collect()
    return df._jdf.queryExecution().executedPlan().executedPlan().toString()


def largest_partition_share(df: DataFrame) -> float:
    """Return the fraction of rows in the largest partition.

    Rows are counted on the RDD because an aggregate would let the optimizer prune joins and windows.
    """
    partition_sizes = df.rdd.glom().map(len).collect()
    return max(partition_sizes) / sum(partition_sizes)


def count_scanned_files(df: DataFrame) -> int:
    """Run the query and return the number of files scanned. The plan must not contain shuffles."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .collectLeaves()
        .head()
        .metrics()
        .apply("numFiles")
        .value()
    )


@dataclass
class WorkloadMetrics:
    shuffled_rows: int = 0
    most_rows_fetched: int = 0
    # Highest peak execution memory (sorting or hashing) of any task that read files.
    scan_memory: int = 0


@contextmanager
def measured(spark: SparkSession) -> Iterator[WorkloadMetrics]:
    """Collect task metrics for the stages run inside the block. The yielded object is populated on exit."""
    sc = spark.sparkContext._jsc.sc()
    workload = WorkloadMetrics()
    first_stage_id = sc.dagScheduler().nextStageId()
    yield workload
    sc.listenerBus().waitUntilEmpty()
    for stage_id in range(first_stage_id, sc.dagScheduler().nextStageId()):
        tasks = sc.statusStore().taskList(stage_id, 0, 10_000)
        for metrics in (
            tasks.apply(index).taskMetrics().get() for index in range(tasks.size())
        ):
            workload.shuffled_rows += metrics.shuffleWriteMetrics().recordsWritten()
            workload.most_rows_fetched = max(
                workload.most_rows_fetched, metrics.shuffleReadMetrics().recordsRead()
            )
            if metrics.inputMetrics().recordsRead():
                workload.scan_memory = max(
                    workload.scan_memory, metrics.peakExecutionMemory()
                )
