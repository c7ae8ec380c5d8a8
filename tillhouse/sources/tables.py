"""Common operations on stored tables. Each runs in its own transaction or in the one passed to it."""

import re
from collections.abc import Callable, Iterable, Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    broadcast,
    col,
    explode,
    input_file_name,
    substring_index,
    when,
)
from pyspark.sql.types import StructType

from tillhouse.operators.joins import SURPLUS, surplus
from tillhouse.sources import files
from tillhouse.sources.literals import create_literal_df
from tillhouse.sources.store import ADDED, RETRACTED, Snapshot, TableStore, Transaction

# SQL LIKE pattern for the monthly event tables; "_" matches any single character.
MONTH_TABLES = "data_202%"


def replace_table(
    store: TableStore, name: str, df: DataFrame, time_column: str | None = None
) -> None:
    """Create the table from `df`, dropping any existing one. An empty `df` yields an empty table with its schema."""
    with store.transaction() as tx:
        tx.drop(name)
        tx.replace(name, df, time_column)


def append_table(
    store: TableStore, name: str, df: DataFrame, delivery_id: str | None = None
) -> None:
    """Append `df` without modifying existing rows. Skip the write if `delivery_id` was already applied."""
    with store.transaction() as tx:
        if delivery_id is None or tx.accept_delivery(name, delivery_id):
            tx.append(name, df)


def rewrite_table(
    store: TableStore, name: str, transform: Callable[[DataFrame], DataFrame]
) -> None:
    """Apply `transform` to a table and atomically overwrite the table with the result."""
    with store.transaction() as tx:
        tx.rewrite(name, transform(tx.read(name)))


def amend_table(
    tx: Transaction, name: str, old_df: DataFrame, new_df: DataFrame
) -> None:
    """Replace the existing rows `old_df` of a partitioned table with `new_df`, writing only the rows that differ.

    Removed rows are stored as retractions and subtracted on read until their partition is next rewritten.
    """
    schema = tx.schema(name).toNullable()
    count_diff = col(SURPLUS)
    exploded_diff = explode(array_repeat(count_diff, F.abs(count_diff).cast("int")))
    diff_df = surplus(new_df.to(schema), old_df.to(schema)).withColumn(
        SURPLUS, exploded_diff
    )
    for kind, folders in tx.write_periods(
        name, diff_df, when(count_diff > 0, ADDED).otherwise(RETRACTED)
    ).items():
        tx.attach(name, folders, kind)


def compact_table(store: TableStore, name: str) -> None:
    """Compact the small files and retractions left by frequent appends and amendments, such as streaming batches."""
    with store.transaction() as tx:
        if not tx.periods(name):
            tx.rewrite(name, tx.read(name).hint("rebalance"))
        fragmented_periods = {
            period for period in tx.periods(name) if len(tx.folders(name, [period])) > 1
        }
        if periods := fragmented_periods | tx.periods(name, RETRACTED):
            tx.rewrite(name, tx.read(name, periods), periods)


def find_unused_folders(snapshot: Snapshot) -> list[str]:
    """Return data folders that `snapshot` does not reference; safe to delete once no job or reader is active."""
    spark = snapshot.spark
    data_dir = f"{snapshot.root}/data"
    unused = []
    used = {
        path
        for name in snapshot.names()
        for kind in (ADDED, RETRACTED)
        for path in snapshot.folders(name, None, kind)
    }
    for write_id in (
        files.list_names(spark, data_dir) if files.exists(spark, data_dir) else []
    ):
        partitions = [
            name
            for name in files.list_names(spark, f"{data_dir}/{write_id}")
            if name.startswith(files.LABEL_COLUMN)
        ]
        paths = [f"data/{write_id}/{name}" for name in partitions] or [
            f"data/{write_id}"
        ]
        unused += [f"{snapshot.root}/{path}" for path in paths if path not in used]
    return unused


def scan_table(
    store: TableStore, name: str, columns: Sequence[str] = ("*",)
) -> DataFrame:
    """Read the given columns of a table (all by default).

    A partitioned table also has `period_start` and `period_end`. Filtering on them enables partition
    pruning, even if they are not selected.
    """
    return store.snapshot().scan(name).select(*columns)


def replace_tables_by(store: TableStore, df: DataFrame, name_column: str) -> list[str]:
    """Replace one table per value of `name_column` in a single pass, and return their names."""
    with store.transaction() as tx:
        folders_by_table = tx.write_split(df, col(name_column))
        schema = df.drop(name_column).schema
        for name, folder in folders_by_table.items():
            tx.define(name, schema, [folder])
    return sorted(folders_by_table)


def filter_names_like(names: Iterable[str], pattern: str) -> list[str]:
    """Return the names that match a case-sensitive SQL LIKE pattern."""
    regex = re.escape(pattern).replace("_", ".").replace("%", ".*")
    return [name for name in names if re.fullmatch(regex, name, re.DOTALL)]


def _get_table_folders(snapshot: Snapshot, name: str) -> list[str]:
    if snapshot.periods(name, RETRACTED):
        raise ValueError(f"table {name!r} has retracted rows; compact it first")
    return snapshot.folders(name)


def _get_path_suffix(path: str, num_components: int) -> str:
    return "/".join(path.split("/")[-num_components:])


def read_tables_by_name(
    snapshot: Snapshot, names: Iterable[str], schema: StructType, name_column: str
) -> DataFrame:
    """Read the `schema` columns of the given tables in one scan, adding each row's source table as `name_column`."""
    folder_table_pairs = [
        (folder, name)
        for name in names
        for folder in _get_table_folders(snapshot, name)
    ]
    df = snapshot.read_folders({folder for folder, _ in folder_table_pairs}, schema)
    # The join key is the last two components of the folder path, which Spark reports URL-encoded.
    encoded_keys = {
        unquote(key): key
        for key in (
            _get_path_suffix(file, 3).rpartition("/")[0] for file in df.inputFiles()
        )
    }
    lookup = [
        (encoded_keys.get(_get_path_suffix(folder, 2)), name)
        for folder, name in folder_table_pairs
    ]
    lookup = create_literal_df(
        snapshot.spark, lookup, f"_folder string, {name_column} string"
    )
    folder = substring_index(substring_index(input_file_name(), "/", -3), "/", 2)
    # The lookup table is safe to broadcast: it comes from the manifest, which is already in memory.
    return (
        df.withColumn("_folder", folder)
        .join(broadcast(lookup), "_folder")
        .drop("_folder")
    )


def union_tables(
    snapshot: Snapshot, schema: StructType, pattern: str = MONTH_TABLES
) -> DataFrame:
    """Union the stored tables matching `pattern`, keeping duplicates and adding a `source_table` column.

    Views are not stored tables and are never included.
    """
    return read_tables_by_name(
        snapshot, filter_names_like(snapshot.names(), pattern), schema, "source_table"
    )


def merge_tables(
    tx: Transaction, name: str, schema: StructType, pattern: str = MONTH_TABLES
) -> None:
    """Replace table `name` with the union of the other tables matching `pattern`, keeping duplicates.

    Data files are immutable, so the merged table references them without copying any rows.
    """
    source_tables = [
        source for source in filter_names_like(tx.names(), pattern) if source != name
    ]
    tx.define(
        name,
        schema,
        [
            folder
            for source in source_tables
            for folder in _get_table_folders(tx, source)
        ],
    )


def create_views(store: TableStore) -> None:
    """Register one snapshot's tables as temp views for `spark.sql`, skipping names that are not valid identifiers.

    A namespaced table, such as `exports/data_2022_oct`, uses its unqualified name unless another table has it.
    """
    snapshot = store.snapshot()
    for name in sorted(snapshot.names(), key=lambda name: "/" not in name):
        if (view_name := _get_path_suffix(name, 1)).isidentifier():
            snapshot.scan(name).createOrReplaceTempView(f"`{view_name}`")
