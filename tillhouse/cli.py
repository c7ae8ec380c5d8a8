"""Run the warehouse jobs from a shell or a scheduler."""

import argparse
import inspect
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillhouse.operators.quality import VALID_STATUS, validation_status_counts
from tillhouse.plans import analyses, deliveries, loading, reports, warehouse
from tillhouse.queries import all_queries
from tillhouse.schemas import EVENT_SCHEMA, ITEM_SCHEMA
from tillhouse.session import get_session, local_session
from tillhouse.sources import datasets
from tillhouse.sources.csv_files import Exports, parse_lines
from tillhouse.sources.scratch import materialize
from tillhouse.sources.store import GRAINS, NoSuchTableError, TableStore
from tillhouse.sources.tables import compact_table, create_views, find_unused_folders
from tillhouse.streaming.jobs import EVENT_JOBS

# Exit codes; 1 is reserved for unhandled exceptions and 2 for usage errors.
OK, BAD_INPUT = 0, 3
_MAX_DISPLAY_ROWS = 50
_DELIVERY_TABLE = "last_delivery"
_STAGES = ("load_and_merge", "deduplicate", "enrich")

log = logging.getLogger("tillhouse")


def _create_store(spark: SparkSession, args: argparse.Namespace) -> TableStore:
    return TableStore(spark, args.store, args.grain)


def _output_result(df: DataFrame, output_path: str | None) -> int:
    if output_path:
        df.write.parquet(output_path)
    else:
        df.show(_MAX_DISPLAY_ROWS, truncate=False)
    return OK


def _get_exit_code(results: Sequence[loading.LoadResult]) -> int:
    return OK if all(result.loaded for result in results) else BAD_INPUT


def _all_readable(*exports: Exports) -> bool:
    unreadable_files = [name for group in exports for name in group.unreadable()]
    if unreadable_files:
        log.error(
            "Spark does not read files whose names start with _ or .; rename %s",
            ", ".join(unreadable_files),
        )
    return not unreadable_files


def validate(spark: SparkSession, args: argparse.Namespace) -> int:
    """Validate the exports without loading them; exits with 3 if a line is invalid or a file cannot be read."""
    event_files = Exports.find(spark, args.events)
    item_file = Exports.at(spark, args.items)
    event_status_df = validation_status_counts(
        parse_lines(event_files.numbered_lines(), EVENT_SCHEMA)
    )
    item_status_df = validation_status_counts(
        parse_lines(item_file.numbered_lines(), ITEM_SCHEMA)
    )
    status_df = materialize(event_status_df.unionByName(item_status_df))
    _output_result(
        status_df.orderBy(col("verdict") == VALID_STATUS, "file_name", "first_line_no"),
        args.out,
    )
    all_valid = status_df.where(col("verdict") != VALID_STATUS).isEmpty()
    return OK if _all_readable(event_files, item_file) and all_valid else BAD_INPUT


def salvage(spark: SparkSession, args: argparse.Namespace) -> int:
    """Load the valid lines of all event exports and write the invalid ones to a quarantine table."""
    exports = Exports.find(spark, args.events)
    with _create_store(spark, args).transaction() as tx:
        loading.load_with_quarantine(tx, exports.numbered_lines())
    return OK if _all_readable(exports) else BAD_INPUT


def build(spark: SparkSession, args: argparse.Namespace) -> int:
    """Build the warehouse in one transaction; exits with 3 if a file was skipped."""
    return _get_exit_code(
        warehouse.build_warehouse(_create_store(spark, args), args.events, args.items)
    )


def stage(spark: SparkSession, args: argparse.Namespace) -> int:
    """Run one stage of a resumable build, or all remaining stages."""
    staged_build = warehouse.StagedBuild(
        _create_store(spark, args), args.events, args.items, args.build_id
    )
    getattr(staged_build, args.only or "run")()
    return (
        BAD_INPUT if staged_build.store.snapshot().marks[loading.FAILED_LOADS] else OK
    )


def report(spark: SparkSession, args: argparse.Namespace) -> int:
    """Compute and store all reports from the warehouse, and output their key metrics."""
    store = _create_store(spark, args)
    reports.publish_reports(store)
    return _output_result(reports.key_metrics(store.snapshot()), args.out)


def analyse(spark: SparkSession, args: argparse.Namespace) -> int:
    """Run one analysis on the warehouse, save the result as a table of the same name, and output it."""
    return _output_result(
        analyses.run_analysis(_create_store(spark, args), args.analysis), args.out
    )


def merge(spark: SparkSession, args: argparse.Namespace) -> int:
    """Merge an event export into the warehouse and count the changes; rejects the file if any line is invalid."""
    store = _create_store(spark, args)
    with store.transaction() as tx:
        items_df = tx.read(loading.ITEM_TABLE)
        result = loading.load_csv_file(tx, args.file, EVENT_SCHEMA, _DELIVERY_TABLE)
    if not result.loaded:
        return BAD_INPUT
    changes_df = deliveries.merge_delivery(store, store.read(_DELIVERY_TABLE), items_df)
    return _output_result(changes_df.groupBy("change").count(), args.out)


def stream(spark: SparkSession, args: argparse.Namespace) -> int:
    """Run a streaming job on the Parquet event files that arrive in a folder."""
    events_df = spark.readStream.schema(datasets.STORED_EVENT_COLUMNS).parquet(
        args.inbox
    )
    trigger = {"processingTime": args.every} if args.every else {"availableNow": True}
    EVENT_JOBS[args.job](events_df, _create_store(spark, args)).trigger(
        **trigger
    ).start().awaitTermination()
    return OK


def sql(spark: SparkSession, args: argparse.Namespace) -> int:
    """Run a Spark SQL statement over the stored tables."""
    create_views(_create_store(spark, args))
    return _output_result(spark.sql(args.statement), args.out)


def compact(spark: SparkSession, args: argparse.Namespace) -> int:
    """Compact the small files left in a table by repeated appends."""
    compact_table(_create_store(spark, args), args.table)
    return OK


def unused(spark: SparkSession, args: argparse.Namespace) -> int:
    """List the data folders that the latest snapshot of the store no longer references."""
    print(*find_unused_folders(_create_store(spark, args).snapshot()), sep="\n")
    return OK


def query(spark: SparkSession, args: argparse.Namespace) -> int:
    """Run a predefined query over a folder of Parquet tables."""
    return _output_result(all_queries()[args.name](spark, args.data), args.out)


def _build_parser() -> argparse.ArgumentParser:
    options = {
        "--events": {"required": True, "help": "folder of event CSV exports"},
        "--items": {"required": True, "help": "the item CSV export"},
        "--file": {"required": True, "help": "an event CSV export"},
        "--store": {"required": True, "help": "folder of the stored tables"},
        "--grain": {
            "choices": GRAINS,
            "default": "month",
            "help": "partition period of a new store",
        },
        "--out": {
            "help": "new folder for the whole result as Parquet; by default its first rows are shown"
        },
        "--build-id": {
            "required": True,
            "help": "use the same id to resume, a new one to start afresh",
        },
        "--only": {"choices": _STAGES},
        "--inbox": {"required": True, "help": "folder in which event files arrive"},
        "--every": {
            "help": "keep running at this interval, such as '5 minutes'; by default stop when caught up"
        },
        "--data": {
            "required": True,
            "help": "folder with shop_events.parquet and the other tables",
        },
        "analysis": {"choices": analyses.ANALYSES},
        "job": {"choices": EVENT_JOBS},
        "name": {
            "choices": sorted(all_queries()),
            "metavar": "name",
            "help": "one of: %(choices)s",
        },
        "statement": {},
        "table": {},
    }
    commands = {
        validate: "--events --items --out",
        salvage: "--events --store --grain",
        build: "--events --items --store --grain",
        stage: "--events --items --store --grain --build-id --only",
        report: "--store --out",
        analyse: "analysis --store --out",
        merge: "--file --store --out",
        stream: "job --inbox --store --grain --every",
        sql: "statement --store --out",
        compact: "table --store",
        unused: "--store",
        query: "name --data --out",
    }
    parser = argparse.ArgumentParser(prog="tillhouse", description=__doc__)
    parser.add_argument(
        "--local",
        type=int,
        metavar="CORES",
        help="run on this machine, not under spark-submit",
    )
    parser.set_defaults(grain="month")
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for command, arg_names in commands.items():
        summary = inspect.getdoc(command)
        subparser = subparsers.add_parser(
            command.__name__, help=summary, description=summary
        )
        subparser.set_defaults(command=command)
        for name in arg_names.split():
            subparser.add_argument(name, **options[name])
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit code."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    try:
        return args.command(
            local_session(args.local) if args.local else get_session(), args
        )
    except (FileNotFoundError, NoSuchTableError) as exc:
        log.error("%s", exc)
        return BAD_INPUT
