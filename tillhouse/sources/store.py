"""A versioned store of named Parquet tables with atomic multi-table commits.

Spark cannot overwrite the Parquet files it is reading, and `saveAsTable` drops the old table before
it writes the new one. Data is therefore always written to new folders, and a small versioned JSON
manifest maps each table to its folders. Writing the next manifest commits a change.

A store expects one writer at a time. Readers stay pinned to the version they opened.
"""

import json
from collections import defaultdict
from collections.abc import Collection, Iterator, Mapping, Sequence
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    concat_ws,
    last_day,
    lit,
    raise_error,
    substring_index,
)
from pyspark.sql.types import StructType

from tillhouse.functions.times import day_of, month_of
from tillhouse.operators.joins import subtract
from tillhouse.session import repartition_for_write, write_partitioned
from tillhouse.sources import files
from tillhouse.sources.literals import create_literal_df
from tillhouse.sources.scratch import create_scratch_folder

GRAINS = {"month": month_of, "day": day_of}
# The first and last day of the period that a row's partition covers.
PERIOD_COLUMNS = ("period_start", "period_end")
# Manifest keys for the two kinds of folder. A table contains its added rows minus its retracted rows.
ADDED, RETRACTED = "folders", "retracted"


class NoSuchTableError(LookupError):
    """Raised when a table does not exist in the store."""


def _format_version_filename(version: int) -> str:
    return f"{version:012d}.json"


class TableStore:
    """A table store at `root`. `grain` sets a new store's default partition grain; an existing one keeps its own."""

    def __init__(self, spark: SparkSession, root: str, grain: str = "month"):
        if grain not in GRAINS:
            raise ValueError(f"grain must be one of {sorted(GRAINS)}, got {grain!r}")
        self.spark = spark
        self.root = root.rstrip("/")
        self.grain = grain
        self.versions = f"{self.root}/versions"
        self._last_seen = 0

    @classmethod
    def temporary(cls, spark: SparkSession) -> "TableStore":
        """Create an empty store in a scratch folder that is deleted at application shutdown."""
        return cls(spark, create_scratch_folder(spark).path)

    def newest_version(self) -> int:
        """Return the latest version, or 0 if empty. Manifests are listed only once, as streams add one per batch."""
        if not self._last_seen and files.exists(self.spark, self.versions):
            manifest_names = files.list_names(self.spark, self.versions)
            self._last_seen = max(
                (int(name.removesuffix(".json")) for name in manifest_names), default=0
            )
        version = self._last_seen
        while files.exists(
            self.spark, f"{self.versions}/{_format_version_filename(version + 1)}"
        ):
            version += 1
        self._last_seen = version
        return version

    def snapshot(self) -> "Snapshot":
        """Open a snapshot of the latest version, for consistent reads across tables."""
        return Snapshot(self)

    def read(self, name: str) -> DataFrame:
        """Read the latest version of a table."""
        return self.snapshot().read(name)

    @contextmanager
    def transaction(self) -> Iterator["Transaction"]:
        """Yield a transaction that is committed when the block exits, or discarded if it raises."""
        transaction = Transaction(self)
        yield transaction
        transaction.commit()


class Snapshot:
    """A view of a store, pinned to the latest version at the time of opening.

    `marks` holds small metadata entries that are committed with the data, such as the IDs of
    deliveries already applied. This makes job retries idempotent.

    A table with a time column is partitioned by period, each identified by its ISO start date.
    `periods` arguments accept any date within a period.
    """

    def __init__(self, store: TableStore):
        self.spark = store.spark
        self.root = store.root
        self.version = store.newest_version()
        self._versions = store.versions
        if self.version:
            self._published = files.read_text(
                self.spark, f"{store.versions}/{_format_version_filename(self.version)}"
            )
        else:
            self._published = json.dumps(
                {"grain": store.grain, "tables": {}, "marks": {}}
            )
        self._content = json.loads(self._published)
        self._tables = self._content["tables"]
        self.marks = self._content["marks"]
        self.grain = self._content["grain"]

    def __contains__(self, name: str) -> bool:
        return name in self._tables

    def names(self) -> list[str]:
        return sorted(self._tables)

    def schema(self, name: str) -> StructType:
        return StructType.fromJson(self._table(name)["schema"])

    def grain_of(self, name: str) -> str:
        return self._table(name).get("grain") or self.grain

    def folders(
        self, name: str, periods: Collection[str] | None = None, kind: str = ADDED
    ) -> list[str]:
        """Return a table's folders relative to the store root, optionally limited to `periods`."""
        table = self._table(name)
        if periods is not None and not table["time_column"]:
            raise ValueError(f"table {name!r} is not partitioned by time")
        if periods and self.grain_of(name) == "month":
            periods = {f"{day[:-2]}01" for day in periods}
        return [
            path
            for path, period in table.get(kind, {}).items()
            if periods is None or period in periods
        ]

    def periods(self, name: str, kind: str = ADDED) -> set[str]:
        """Return the periods in which a table has rows of the given `kind`."""
        return {period for period in self._table(name).get(kind, {}).values() if period}

    def read(self, name: str, periods: Collection[str] | None = None) -> DataFrame:
        """Read a table, or only the given `periods` of a partitioned table."""
        df = self.scan(name, periods)
        return df.drop(*PERIOD_COLUMNS) if self._table(name)["time_column"] else df

    def scan(self, name: str, periods: Collection[str] | None = None) -> DataFrame:
        """Like `read`, plus `PERIOD_COLUMNS` if the table is partitioned. Filters on these enable partition pruning."""
        folders = self.folders(name, periods)
        retracted_folders = self.folders(name, periods, RETRACTED)
        if not self._table(name)["time_column"]:
            return self.read_folders(folders, self.schema(name))
        if not retracted_folders:
            return self._with_periods(name, folders)
        amended_folders = set(folders).intersection(
            self.folders(name, self.periods(name, RETRACTED))
        )
        amended_df = subtract(
            self._with_periods(name, amended_folders),
            self._with_periods(name, retracted_folders),
        )
        return amended_df.union(
            self._with_periods(name, set(folders) - amended_folders)
        )

    def read_folders(self, folders: Collection[str], schema: StructType) -> DataFrame:
        """Read the `schema` columns from `folders` in one scan. `files.LABEL_COLUMN` is their partition column."""
        if not folders:
            return create_literal_df(self.spark, [], schema.toNullable())
        reader = self.spark.read.schema(schema)
        if files.LABEL_COLUMN in schema.names:
            reader = reader.options(
                basePath=f"{self.root}/data", ignoreInvalidPartitionPaths=True
            )
        return reader.parquet(
            *(files.escape_glob(f"{self.root}/{folder}") for folder in folders)
        )

    def _with_periods(self, name: str, folders: Collection[str]) -> DataFrame:
        period_start = substring_index(files.LABEL_COLUMN, "_", -1).cast("date")
        period_end = (
            last_day(period_start) if self.grain_of(name) == "month" else period_start
        )
        df = self.read_folders(
            folders, self.schema(name).add(files.LABEL_COLUMN, "string")
        )
        return df.withColumns(
            dict(zip(PERIOD_COLUMNS, (period_start, period_end)))
        ).drop(files.LABEL_COLUMN)

    def _table(self, name: str) -> dict:
        if name not in self._tables:
            raise NoSuchTableError(f"no table {name!r} in {self.root}")
        return self._tables[name]


class Transaction(Snapshot):
    """A writable snapshot. It reads its own writes, which are invisible to other readers until `commit`."""

    def replace(
        self,
        name: str,
        df: DataFrame,
        time_column: str | None = None,
        grain: str | None = None,
    ) -> None:
        """Create or replace a table with `df`, partitioned by `time_column` if one is given."""
        self.define(name, df.schema, time_column=time_column, grain=grain)
        self.append(name, df)

    def rewrite(
        self,
        name: str,
        df: DataFrame,
        periods: Collection[str] | None = None,
        gather: bool = True,
    ) -> None:
        """Overwrite a table, or only the given `periods`, with `df`, which may be derived from the same table."""
        table = self._table(name)
        if periods is None:
            self.define(
                name,
                df.schema,
                time_column=table["time_column"],
                grain=table.get("grain"),
            )
        else:
            for kind in (ADDED, RETRACTED):
                for path in self.folders(name, periods, kind):
                    del table[kind][path]
        self.append(name, df, gather=gather)

    def append(
        self,
        name: str,
        df: DataFrame,
        time_column: str | None = None,
        grain: str | None = None,
        gather: bool = True,
    ) -> set[str]:
        """Append `df` and return the periods written. `time_column` and `grain` only apply to a new table."""
        self.ensure(name, df.schema, time_column, grain)
        table = self._table(name)
        schema = self.schema(name)
        if set(df.columns) != set(schema.names):
            raise ValueError(
                f"table {name!r} has the columns {schema.names}, not {df.columns}"
            )
        df = df.to(schema.toNullable())
        if table["time_column"]:
            folders_by_period = self.write_periods(name, df, gather=gather)["rows"]
            self.attach(name, folders_by_period)
            return set(folders_by_period)
        path = f"data/{uuid4().hex}"
        df.write.parquet(f"{self.root}/{path}")
        table[ADDED][path] = None
        return set()

    def write_split(
        self, df: DataFrame, label: Column, gather: bool = False
    ) -> dict[str, str]:
        """Write `df` partitioned by `label` in a single pass and return each label's folder, for use with `define`.

        Each task writes one file per label it holds. `gather` adds a shuffle to produce fewer, larger files.
        """
        path = f"data/{uuid4().hex}"
        labeled_df = df.withColumn(files.LABEL_COLUMN, files.encode_label(label))
        if gather:
            repartition_for_write(labeled_df, files.LABEL_COLUMN).write.partitionBy(
                files.LABEL_COLUMN
            ).parquet(f"{self.root}/{path}")
        else:
            write_partitioned(labeled_df, files.LABEL_COLUMN, f"{self.root}/{path}")
        folder_names = files.list_names(self.spark, f"{self.root}/{path}")
        return {files.decode_label(name): f"{path}/{name}" for name in folder_names}

    def write_periods(
        self, name: str, df: DataFrame, kind: Column | str = "rows", gather: bool = True
    ) -> dict[str, dict[str, str]]:
        """Write one folder per `kind` and period of table `name`, and return `{kind: {period: folder}}` for `attach`.

        `gather` is unnecessary if each task already holds only a few periods; see `write_split`.
        """
        time_column = self._table(name)["time_column"]
        period = GRAINS[self.grain_of(name)](time_column)
        period = coalesce(
            period, raise_error(f"{time_column} partitions a table but is null")
        )
        folders_by_kind = defaultdict(dict)
        for label, folder in self.write_split(
            df, concat_ws("_", lit(kind), period), gather
        ).items():
            folder_kind, _, period_start = label.rpartition("_")
            folders_by_kind[folder_kind][period_start] = folder
        return folders_by_kind

    def attach(self, name: str, folders: Mapping[str, str], kind: str = ADDED) -> None:
        """Register existing folders, keyed by period, with a partitioned table. Column types must match."""
        self._table(name).setdefault(kind, {}).update(
            {path: period for period, path in folders.items()}
        )

    def define(
        self,
        name: str,
        schema: StructType,
        folders: Sequence[str] = (),
        time_column: str | None = None,
        grain: str | None = None,
    ) -> None:
        """Create or replace a table, either empty or backed by the `schema` columns of existing `folders`."""
        layout = {
            "time_column": time_column,
            "grain": grain,
            ADDED: dict.fromkeys(folders),
        }
        self._tables[name] = {"schema": schema.jsonValue(), **layout}

    def ensure(
        self,
        name: str,
        schema: StructType,
        time_column: str | None = None,
        grain: str | None = None,
    ) -> None:
        """Create an empty table if it does not exist."""
        if name not in self:
            self.define(name, schema, time_column=time_column, grain=grain)

    def drop(self, name: str) -> None:
        """Drop a table and its delivery IDs, if it exists. Data files are retained for readers of earlier versions."""
        self._tables.pop(name, None)
        self.marks.pop(f"deliveries/{name}", None)

    def accept_delivery(self, name: str, delivery_id: str) -> bool:
        """Record `delivery_id` as applied to table `name`. Return False if it was already recorded."""
        applied_ids = self.marks.setdefault(f"deliveries/{name}", [])
        if delivery_id in applied_ids:
            return False
        applied_ids.append(delivery_id)
        return True

    def commit(self) -> None:
        """Commit any changes as a new version. Raises `FileExistsError` if a concurrent writer committed first."""
        manifest_json = json.dumps(self._content)
        if manifest_json != self._published:
            files.write_text_atomic(
                self.spark,
                self._versions,
                _format_version_filename(self.version + 1),
                manifest_json,
            )
