"""Audit a warehouse build by tracking the lineage of every exported line."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnotnull, isnull, lit, when

from tillhouse.operators.bursts import burst_members
from tillhouse.operators.dedup import BURST_KEYS, event_sort_key
from tillhouse.operators.joins import SURPLUS, lookup_join, surplus
from tillhouse.plans.warehouse import WAREHOUSE
from tillhouse.schemas import EVENT_COLUMNS, EVENT_SCHEMA
from tillhouse.sources.csv_files import CSV_SUFFIX, parse_lines
from tillhouse.sources.scratch import materialize
from tillhouse.sources.store import TableStore
from tillhouse.sources.tables import MONTH_TABLES

LINE_TRACE = "line_trace"
TRACE_DIFFERENCES = "trace_differences"

_LINE_KEYS = ["file_name", "line_no"]

log = logging.getLogger(__name__)


def _find_surviving_lines(merged: DataFrame) -> DataFrame:
    """Map each line in a multi-event burst to the burst's first line, as `kept_file_name` and `kept_line_no`."""
    group_keys = ["burst", *BURST_KEYS]
    members = materialize(burst_members(merged))
    first_lines = members.groupBy(*group_keys).agg(
        F.min(event_sort_key(merged.columns, BURST_KEYS)).alias("first")
    )
    first_lines = first_lines.select(
        *group_keys, *(col(f"first.{key}").alias(f"kept_{key}") for key in _LINE_KEYS)
    )
    return lookup_join(
        members.select(*group_keys, *_LINE_KEYS), materialize(first_lines), group_keys
    ).drop(*group_keys)


def build_line_lineage(lines: DataFrame) -> DataFrame:
    """Return each numbered data line with its values, its outcome and the line retained for it, if any.

    The outcome column, `fate`, is the first match among: ignored (not in a CSV file), bad, file_failed
    (another line in the file is invalid), not_merged (not a monthly file), duplicate and stored.
    """
    parsed = materialize(parse_lines(lines, EVENT_SCHEMA).drop("line_text"))
    file_name = col("file_name")
    failed_files = (
        parsed.where(isnotnull("problem"))
        .select(file_name, lit(True).alias("failed"))
        .distinct()
    )
    exclusion_reason = (
        when(~file_name.endswith(CSV_SUFFIX), "ignored")
        .when(isnotnull("problem"), "bad")
        .when(col("failed"), "file_failed")
        .when(~file_name.like(MONTH_TABLES), "not_merged")
    )
    classified = lookup_join(
        parsed, materialize(failed_files), ["file_name"]
    ).withColumn("left_out", exclusion_reason)
    is_merged = isnull("left_out")
    lineage = classified.join(
        _find_surviving_lines(
            classified.where(is_merged).select(*EVENT_COLUMNS, *_LINE_KEYS)
        ),
        _LINE_KEYS,
        "left",
    )
    lineage = lineage.withColumns(
        {
            f"kept_{key}": when(is_merged, coalesce(f"kept_{key}", key))
            for key in _LINE_KEYS
        }
    )
    is_retained = (col("kept_file_name") == file_name) & (
        col("kept_line_no") == col("line_no")
    )
    outcome = coalesce("left_out", when(is_retained, "stored").otherwise("duplicate"))
    return lineage.select(
        *_LINE_KEYS,
        outcome.alias("fate"),
        "kept_file_name",
        "kept_line_no",
        *EVENT_COLUMNS,
    )


def audit_warehouse(store: TableStore, lines: DataFrame) -> int:
    """Write line-level lineage to `LINE_TRACE` and reconcile the lines marked as stored with the warehouse.

    Events whose counts differ are written to `TRACE_DIFFERENCES`, with the warehouse count minus the
    expected count as `surplus`. Returns the number of mismatches and logs an error if there are any.
    """
    with store.transaction() as tx:
        tx.replace(LINE_TRACE, build_line_lineage(lines))
        expected = tx.read(LINE_TRACE).where(col("fate") == "stored")
        count_diffs = surplus(
            tx.read(WAREHOUSE).select(*EVENT_COLUMNS), expected.select(*EVENT_COLUMNS)
        )
        tx.replace(
            TRACE_DIFFERENCES,
            count_diffs.where(col(SURPLUS) != 0).withColumnRenamed(SURPLUS, "surplus"),
        )
    if mismatch_count := store.read(TRACE_DIFFERENCES).count():
        log.error(
            "the warehouse and its exports differ in %d events; see the table %s",
            mismatch_count,
            TRACE_DIFFERENCES,
        )
    return mismatch_count
