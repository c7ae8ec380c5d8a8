"""Discover CSV exports, read them in parallel and validate each line independently.

An export is a single file or a Spark-style directory of part files. The first line of each
physical file is always skipped as a header; columns are mapped by position.
"""

from collections.abc import Iterable
from dataclasses import dataclass
from urllib.parse import unquote as unquote_url

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    assert_true,
    broadcast,
    col,
    count,
    format_string,
    get,
    inline,
    input_file_block_start,
    input_file_name,
    isnotnull,
    isnull,
    lit,
    monotonically_increasing_id,
    size,
    struct,
    substring_index,
    when,
)
from pyspark.sql.types import StructType

from tillhouse.functions.csv_fields import (
    split_fields,
    to_declared_type,
    unquote,
    strip_carriage_return,
)
from tillhouse.operators.joins import lookup_join
from tillhouse.schemas import EVENT_SCHEMA, ITEM_SCHEMA
from tillhouse.sources import files
from tillhouse.sources.literals import create_literal_df
from tillhouse.sources.scratch import materialize

CSV_SUFFIX = ".csv"

# Export names are broadcast, so cap the number of exports per folder. Part files do not count.
MAX_EXPORTS = 100_000
# `monotonically_increasing_id` stores the row index within a partition in its lower 33 bits.
_IDS_PER_TASK = 1 << 33


@dataclass(frozen=True)
class Exports:
    """A set of exports in one folder; `entries` maps each export name to its directory entry."""

    spark: SparkSession
    folder: str
    entries: dict[str, str]

    @classmethod
    def find(
        cls, spark: SparkSession, folder: str, suffix: str = CSV_SUFFIX
    ) -> "Exports":
        """Find all exports in `folder` whose names end with `suffix` (case-sensitive)."""
        if not files.exists(spark, folder):
            raise FileNotFoundError(f"no folder {folder}")
        all_entries = {
            files.decode_label(entry): entry
            for entry in files.list_names(spark, folder, hidden=True)
        }
        entries = {
            name: entry for name, entry in all_entries.items() if name.endswith(suffix)
        }
        if len(entries) > MAX_EXPORTS:
            raise ValueError(
                f"{folder} holds more than {MAX_EXPORTS} exports; load it in parts"
            )
        return cls(spark, folder, entries)

    @classmethod
    def at(cls, spark: SparkSession, path: str) -> "Exports":
        """Return the single export at `path`."""
        folder, separator, name = path.rstrip("/").rpartition("/")
        if files.exists(spark, path):
            return cls(spark, folder + separator or ".", {name: name})
        unpacked = cls.find(spark, folder + separator or ".", name).only([name])
        if not unpacked.entries:
            raise FileNotFoundError(f"no export {path}")
        return unpacked

    def only(self, names: Iterable[str]) -> "Exports":
        return Exports(
            self.spark,
            self.folder,
            {n: self.entries[n] for n in names if n in self.entries},
        )

    def unreadable(self) -> list[str]:
        """List exports that Spark skips because their names start with `_` or `.`; callers must report them."""
        return [name for name, entry in self.entries.items() if files.is_hidden(entry)]

    def data_lines(self) -> DataFrame:
        """Read `file_name` and `line_text` for all non-header lines in a single pass."""
        return self._scan().select("file_name", "line_text")

    def numbered_lines(self) -> DataFrame:
        """Return `data_lines` with `line_no`, where the header is line 1. Numbering requires an extra pass."""
        lines = self._scan()
        split_keys = ["file_name", "_path", "_offset"]
        export_window = Window.partitionBy("file_name").orderBy("_path", "_offset")
        lines_before = F.sum("_lines").over(export_window) - col("_lines")
        line_offsets = (
            lines.groupBy(*split_keys)
            .agg(count("*").alias("_lines"), F.min("_index").alias("_first"))
            .select(*split_keys, (lines_before - col("_first") + 2).alias("_shift"))
        )
        return lookup_join(lines, materialize(line_offsets), split_keys).select(
            "file_name", (col("_index") + col("_shift")).alias("line_no"), "line_text"
        )

    def _scan(self) -> DataFrame:
        """Scan all exports once, returning data lines with their split (`_path`, `_offset`) and `_index` within it."""
        readable_entries = (
            entry for entry in self.entries.values() if not files.is_hidden(entry)
        )
        paths = [
            files.escape_glob(f"{self.folder}/{entry}") for entry in readable_entries
        ]
        raw_df = _create_single_split_session(self.spark).read.text(
            paths, lineSep="\n", recursiveFileLookup=True
        )
        lines = raw_df.select(
            input_file_name().alias("_path"),
            input_file_block_start().alias("_offset"),
            (monotonically_increasing_id() % _IDS_PER_TASK).alias("_index"),
            strip_carriage_return(col("value")).alias("line_text"),
        ).where((col("_offset") > 0) | (col("_index") > 0))

        # Number of slashes before the export's directory entry in scheme://host/folder/entry/part.
        entry_depth = files.depth(self.spark, self.folder) + 3
        entry = substring_index(substring_index("_path", "/", entry_depth + 1), "/", -1)
        url_entries = {url.split("/")[entry_depth] for url in raw_df.inputFiles()}
        names = [
            (url_entry, files.decode_label(unquote_url(url_entry)))
            for url_entry in url_entries
        ]
        name_lookup = create_literal_df(
            self.spark, names, "_entry string, file_name string"
        )
        # Keep the lookup table on the left so the result uses the caller's session rather than the scan session.
        return broadcast(name_lookup).join(lines.withColumn("_entry", entry), "_entry")


def _create_single_split_session(spark: SparkSession) -> SparkSession:
    """Create a copy of `spark` whose scans read at most one file split per task.

    A header is then the first row of a task that starts at byte 0, so no second pass is needed to
    find it. Setting the file open cost to the maximum partition size stops Spark from combining splits.
    """
    scan_session = spark.newSession()
    for key, value in spark.conf.getAll.items() - scan_session.conf.getAll.items():
        scan_session.conf.set(key, value)
    scan_session.conf.set(
        "spark.sql.files.openCostInBytes",
        spark.conf.get("spark.sql.files.maxPartitionBytes"),
    )
    scan_session.conf.unset("spark.sql.files.maxPartitionNum")
    return scan_session


def parse_lines(lines: DataFrame, schema: StructType) -> DataFrame:
    """Parse `line_text` into the columns of `schema` and record validation errors in `problem`.

    Valid lines have a null `problem`. Invalid lines have null values, and `problem` names the first
    failed check: `quoting`, `field_count` or the leftmost invalid column.
    """
    fields = col("_fields")
    raw_columns = {
        f"_text_{name}": unquote(get(fields, index))
        for index, name in enumerate(schema.names)
    }
    typed_columns = {
        field.name: to_declared_type(col(f"_text_{field.name}"), field)
        for field in schema
    }
    problem = when(fields.isNull(), "quoting").when(
        size(fields) != len(schema), "field_count"
    )
    for field in schema:
        expects_value = (
            isnotnull(f"_text_{field.name}") if field.nullable else lit(True)
        )
        problem = problem.when(expects_value & isnull(field.name), field.name)
    parse_result = struct(
        "problem", *(when(isnull("problem"), col(n)).alias(n) for n in schema.names)
    )
    # Pass the result through a generator to block predicate pushdown. A pushed-down filter
    # would repeat the whole parse for every column it references.
    return (
        lines.withColumn("_fields", split_fields(col("line_text")))
        .withColumns(raw_columns)
        .withColumns(typed_columns)
        .withColumn("problem", problem)
        .select(*lines.columns, inline(array(parse_result)))
    )


def read_strict(exports: Exports, schema: StructType) -> DataFrame:
    """Read the exports as typed rows. Any job that evaluates them fails on the first invalid line."""
    if exports.unreadable():
        raise ValueError(
            f"Spark does not read files with names like {exports.unreadable()[0]}"
        )
    message = format_string(
        "bad line in %s (%s): %s", "file_name", "problem", "line_text"
    )
    parsed_df = parse_lines(exports.data_lines(), schema)
    return parsed_df.where(isnull(assert_true(isnull("problem"), message))).select(
        *schema.names
    )


def load_events_csv(spark: SparkSession, path: str) -> DataFrame:
    """Load one CSV export using `EVENT_SCHEMA`; see `read_strict`."""
    return read_strict(Exports.at(spark, path), EVENT_SCHEMA)


def load_items_csv(spark: SparkSession, path: str) -> DataFrame:
    """Load one CSV export using `ITEM_SCHEMA`; see `read_strict`."""
    return read_strict(Exports.at(spark, path), ITEM_SCHEMA)
