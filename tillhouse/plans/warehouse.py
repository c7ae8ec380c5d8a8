"""Build the warehouse table from CSV exports: load, merge, deduplicate, enrich."""

import logging
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import count
from pyspark.sql.types import StructType

from tillhouse.operators.catalog import enrich_events
from tillhouse.operators.dedup import dedup_events
from tillhouse.operators.quality import control_totals
from tillhouse.plans.late_events import tombstone_table_name
from tillhouse.plans.loading import (
    FAILED_LOADS,
    ITEM_TABLE,
    LoadResult,
    load_csv_directory,
    load_item_file,
)
from tillhouse.schemas import ATTRIBUTE_SCHEMA, EVENT_SCHEMA
from tillhouse.session import run_concurrently
from tillhouse.sources.literals import create_literal_df
from tillhouse.sources.store import Snapshot, TableStore, Transaction
from tillhouse.sources.tables import (
    MONTH_TABLES,
    merge_tables,
    filter_names_like,
    read_tables_by_name,
)

# Prefix for per-file event tables, so that file names cannot collide with other table names.
EXPORTS = "exports/"
MERGED = "merged"
DEDUPLICATED = "deduplicated"
# Analysts know the table by this name, although its rows are events, not customers.
WAREHOUSE = "customers"
# Snapshot of the merged events the warehouse was built from, unaffected by later loads.
WAREHOUSE_SOURCE = "customers_source"
_PROGRESS_KEY = "build"

log = logging.getLogger(__name__)


def _load_exports(
    tx: Transaction, event_folder: str, item_file: str
) -> list[LoadResult]:
    """Clear the export tables and progress of any previous build, then load the current exports."""
    for name in filter_names_like(tx.names(), f"{EXPORTS}%"):
        tx.drop(name)
    tx.marks.update({FAILED_LOADS: {}, _PROGRESS_KEY: {}})
    item_result, event_results = run_concurrently(
        tx.spark,
        lambda: load_item_file(tx, item_file),
        lambda: load_csv_directory(tx, event_folder, EXPORTS),
    )
    return [item_result, *event_results]


def _merge_exports(tx: Transaction) -> None:
    merge_tables(tx, MERGED, EVENT_SCHEMA, EXPORTS + MONTH_TABLES)


def _replace_warehouse(tx: Transaction, deduplicated: DataFrame) -> None:
    enriched = enrich_events(
        deduplicated, tx.read(ITEM_TABLE), skew_like=tx.read(MERGED)
    )
    tx.replace(WAREHOUSE, enriched, "event_time")
    tx.define(WAREHOUSE_SOURCE, EVENT_SCHEMA, tx.folders(MERGED))
    tx.drop(tombstone_table_name(WAREHOUSE))


def load_and_merge(
    tx: Transaction, event_folder: str, item_file: str
) -> list[LoadResult]:
    """Overwrite the item table and one table per event file, then merge the monthly tables into `MERGED`."""
    results = _load_exports(tx, event_folder, item_file)
    _merge_exports(tx)
    return results


def build_warehouse(
    store: TableStore, event_folder: str, item_file: str
) -> list[LoadResult]:
    """Build `WAREHOUSE` in one transaction and return the load result for each file.

    Deduplication and enrichment run as one plan, so events are written only twice: on load and to
    the warehouse. `StagedBuild` is resumable at the cost of a third write.
    """
    with store.transaction() as tx:
        results = load_and_merge(tx, event_folder, item_file)
        _replace_warehouse(tx, dedup_events(tx.read(MERGED)))
    return results


@dataclass(frozen=True)
class StagedBuild:
    """A resumable warehouse build whose stages can be run separately.

    Each step's output and completion marker are committed atomically. Rerunning with the same
    `build_id` skips completed steps; a new id starts from scratch. The `audit` callback receives each
    step's name and uncommitted tables, and can raise to abort the commit.
    """

    store: TableStore
    event_folder: str
    item_file: str
    build_id: str
    audit: Callable[[str, Snapshot], None] | None = None

    def run(self) -> None:
        """Run every stage that has not completed."""
        self.load_and_merge()
        self.deduplicate()
        self.enrich()

    def load_and_merge(self) -> None:
        """Publish one table per export, and then `MERGED`."""
        self._step(
            "load",
            None,
            lambda tx: _load_exports(tx, self.event_folder, self.item_file),
        )
        self._step("merge", "load", _merge_exports)

    def deduplicate(self) -> None:
        """Deduplicate the merged events and publish `DEDUPLICATED`."""
        self._step(
            "deduplicate",
            "merge",
            lambda tx: tx.replace(DEDUPLICATED, dedup_events(tx.read(MERGED))),
        )

    def enrich(self) -> None:
        """Enrich the deduplicated events and publish `WAREHOUSE`."""
        self._step(
            "enrich",
            "deduplicate",
            lambda tx: _replace_warehouse(tx, tx.read(DEDUPLICATED)),
        )

    def _step(
        self,
        step: str,
        prerequisite: str | None,
        run_step: Callable[[Transaction], object],
    ) -> None:
        with self.store.transaction() as tx:
            completed_steps = tx.marks.get(_PROGRESS_KEY, {}).get(self.build_id, [])
            if step in completed_steps:
                log.info("build %s has already finished step %s", self.build_id, step)
                return
            if prerequisite and prerequisite not in completed_steps:
                raise RuntimeError(
                    f"build {self.build_id} must finish step {prerequisite} before {step}"
                )
            run_step(tx)
            if self.audit:
                self.audit(step, tx)
            tx.marks[_PROGRESS_KEY] = {self.build_id: [*completed_steps, step]}


def stage_report(snapshot: Snapshot) -> DataFrame:
    """Return control totals for the table published by each stage of a `StagedBuild`."""
    stage_by_table = {
        MERGED: "merged",
        DEDUPLICATED: "deduplicated",
        WAREHOUSE: "enriched",
    }
    events = read_tables_by_name(
        snapshot, stage_by_table, StructType([*EVENT_SCHEMA, *ATTRIBUTE_SCHEMA]), "name"
    )
    totals = events.groupBy("name").agg(
        *control_totals(), count("brand").alias("branded_rows")
    )
    return (
        create_literal_df(
            snapshot.spark, stage_by_table.items(), "name string, stage string"
        )
        .join(totals, "name", "left")
        .select("stage", "row_count", "users", "price_total", "branded_rows")
        .fillna(0)
    )
