"""Load CSV exports into tables, either all-or-nothing or with invalid lines quarantined."""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, when
from pyspark.sql.types import StructType

from tillhouse.operators.quality import control_totals
from tillhouse.schemas import EVENT_SCHEMA, ITEM_SCHEMA
from tillhouse.sources.csv_files import CSV_SUFFIX, Exports, parse_lines
from tillhouse.sources.literals import create_literal_df
from tillhouse.sources.store import Snapshot, Transaction
from tillhouse.sources.tables import read_tables_by_name

ITEM_TABLE = "item"
LOADED_LINES = "loaded_events"
QUARANTINE = "quarantine"
# Metadata key holding the error counts, by table, of files whose latest load failed.
FAILED_LOADS = "failed_loads"
# Error code for an export that Spark skips as a hidden file until it is renamed.
HIDDEN_NAME = "hidden_file_name"

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class LoadResult:
    """The result of loading one export. `problems` counts its invalid lines by error type."""

    table: str
    data_lines: int
    problems: dict[str, int]

    @property
    def loaded(self) -> bool:
        return not self.problems


def _load_exports(
    tx: Transaction,
    exports: Exports,
    schema: StructType,
    table_by_file: Mapping[str, str],
) -> list[LoadResult]:
    """Overwrite each export's table, leaving it empty if the file is hidden or has an invalid line.

    All exports are parsed and written in one pass without a shuffle. The validation results written
    alongside the values then determine which outputs are registered as tables.
    """
    if not table_by_file:
        return []
    parsed = parse_lines(exports.data_lines(), schema).drop("line_text")
    folders = tx.write_split(parsed, col("file_name"))
    validation_counts = (
        tx.read_folders(folders.values(), parsed.schema)
        .groupBy("file_name", "problem")
        .count()
    )
    counts_by_file = {file_name: {} for file_name in table_by_file}
    for file_name, problem, line_count in validation_counts.collect():
        counts_by_file[file_name][problem] = line_count

    results = []
    failures = tx.marks.setdefault(FAILED_LOADS, {})
    unreadable_files = set(exports.unreadable())
    for file_name, counts in counts_by_file.items():
        problems = {
            problem: line_count for problem, line_count in counts.items() if problem
        }
        if file_name in unreadable_files:
            problems[HIDDEN_NAME] = 1
        tx.define(
            table_by_file[file_name],
            schema,
            [folders[file_name]] if counts and not problems else [],
        )
        results.append(
            LoadResult(table_by_file[file_name], sum(counts.values()), problems)
        )
        failures.pop(table_by_file[file_name], None)
        if problems:
            failures[table_by_file[file_name]] = problems
            log.error(
                "%s was not loaded; problems: %s",
                file_name,
                dict(sorted(problems.items())),
            )
    return results


def load_csv_file(
    tx: Transaction, path: str, schema: StructType, table: str
) -> LoadResult:
    """Overwrite `table` with the rows of one export, leaving it empty if any line is invalid."""
    exports = Exports.at(tx.spark, path)
    return _load_exports(tx, exports, schema, dict.fromkeys(exports.entries, table))[0]


def load_item_file(tx: Transaction, path: str) -> LoadResult:
    """Overwrite the item table with the item export, leaving it empty if any line is invalid."""
    return load_csv_file(tx, path, ITEM_SCHEMA, ITEM_TABLE)


def load_csv_directory(
    tx: Transaction, folder: str, namespace: str = ""
) -> list[LoadResult]:
    """Load each `.csv` event export in `folder` into a table named after the file, prefixed with `namespace`."""
    exports = Exports.find(tx.spark, folder)
    table_by_file = {
        file_name: namespace + file_name.removesuffix(CSV_SUFFIX)
        for file_name in exports.entries
    }
    return _load_exports(tx, exports, EVENT_SCHEMA, table_by_file)


def add_control_totals(
    snapshot: Snapshot,
    schema: StructType,
    report_rows: Sequence[Sequence],
    report_schema: str,
) -> DataFrame:
    """Add control totals to `report_rows`: one row per event table, matching `report_schema`, table name first."""
    report = create_literal_df(snapshot.spark, report_rows, report_schema)
    key = report.columns[0]
    totals = (
        read_tables_by_name(snapshot, [row[0] for row in report_rows], schema, key)
        .groupBy(key)
        .agg(*control_totals())
    )
    return report.join(totals, key, "left").fillna(
        0, ["row_count", "users", "price_total"]
    )


def load_report(snapshot: Snapshot, results: Sequence[LoadResult]) -> DataFrame:
    """Return the result of each event load with the current control totals of its table."""
    report_rows = [
        (result.table, result.data_lines, result.loaded) for result in results
    ]
    return add_control_totals(
        snapshot,
        EVENT_SCHEMA,
        report_rows,
        "table_name string, data_lines bigint, loaded boolean",
    )


def load_with_quarantine(
    tx: Transaction, lines: DataFrame, append: bool = False
) -> None:
    """Load numbered event lines, quarantining invalid ones with their error type.

    Every line is parsed once and written to exactly one of `LOADED_LINES` and `QUARANTINE`.
    """
    is_invalid = isnotnull("problem")
    parsed = parse_lines(lines, EVENT_SCHEMA).withColumn(
        "line_text", when(is_invalid, col("line_text"))
    )
    new_folders = tx.write_split(
        parsed, when(is_invalid, QUARANTINE).otherwise(LOADED_LINES)
    )
    schemas = {
        LOADED_LINES: parsed.select("file_name", "line_no", *EVENT_SCHEMA.names).schema,
        QUARANTINE: parsed.select(
            "file_name", "line_no", "line_text", "problem"
        ).schema,
    }
    for table, schema in schemas.items():
        existing_folders = tx.folders(table) if append and table in tx else []
        tx.define(
            table,
            schema,
            (
                [*existing_folders, new_folders[table]]
                if table in new_folders
                else existing_folders
            ),
        )


def line_outcomes(snapshot: Snapshot) -> DataFrame:
    """Return every line processed by `load_with_quarantine` with its error type or parsed values."""
    lines = snapshot.read(LOADED_LINES).unionByName(
        snapshot.read(QUARANTINE), allowMissingColumns=True
    )
    return lines.select("file_name", "line_no", "problem", *EVENT_SCHEMA.names)
