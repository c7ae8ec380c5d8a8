"""Line archives: a folder of CSV files stored as one table of `file_name`, `line_no`, `line_text`."""

import logging
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    broadcast,
    col,
    explode,
    lit,
    pmod,
    sequence,
)

from tillhouse.sources import files
from tillhouse.sources.csv_files import MAX_EXPORTS
from tillhouse.sources.literals import create_literal_df

HEADER_LINE = 1
_MAX_PART_LINES = 5_000_000

log = logging.getLogger(__name__)


def get_data_lines(archive_df: DataFrame) -> DataFrame:
    """Return all lines except the headers."""
    return archive_df.where(col("line_no") != HEADER_LINE)


def _plan_part_files(
    archive_df: DataFrame, min_part_lines: int
) -> tuple[DataFrame, int]:
    """Return each file's `header`, `first_part` index and number of `parts`, plus the total part count."""
    headers_df = (
        archive_df.where(col("line_no") == HEADER_LINE)
        .groupBy("file_name")
        .agg(F.max("line_text"))
    )
    file_stats = (
        archive_df.groupBy("file_name")
        .count()
        .join(headers_df, "file_name", "left")
        .take(MAX_EXPORTS + 1)
    )
    if len(file_stats) > MAX_EXPORTS:
        raise ValueError(
            f"the archive holds more than {MAX_EXPORTS} files; unpack it in parts"
        )

    spark = archive_df.sparkSession
    lines_per_task = (
        sum(line_count for _, line_count, _ in file_stats)
        / spark.sparkContext.defaultParallelism
    )
    lines_per_part = min(max(lines_per_task, min_part_lines), _MAX_PART_LINES)
    plan, total_parts = [], 0
    for file_name, line_count, header in file_stats:
        num_parts = ceil(line_count / lines_per_part)
        plan.append((file_name, header or "", total_parts, num_parts))
        total_parts += num_parts
    return (
        create_literal_df(
            spark, plan, "file_name string, header string, first_part int, parts int"
        ),
        total_parts,
    )


def unpack(archive_df: DataFrame, folder: str, min_part_lines: int = 20_000) -> None:
    """Write an archive's files to a new folder, for `Exports` to read.

    Large files are split into part files, each starting with the header, so that no single task has
    to write a whole file.
    """
    plan_df, total_parts = _plan_part_files(archive_df, min_part_lines)
    first_part = col("first_part")
    num_parts = col("parts")
    headers_df = plan_df.select(
        "file_name",
        explode(sequence(first_part, first_part + num_parts - 1)).alias("part"),
        lit(None).cast("long").alias("line_no"),
        col("header").alias("line_text"),
    )
    part_id = (first_part + pmod(F.hash("line_no"), num_parts)).alias("part")
    data_lines_df = get_data_lines(archive_df).join(
        broadcast(plan_df.drop("header")), "file_name"
    )
    (
        data_lines_df.select("file_name", part_id, "line_no", "line_text")
        .unionByName(headers_df)
        .repartitionById(max(total_parts, 1), "part")
        .withColumn(files.LABEL_COLUMN, files.encode_label(col("file_name")))
        .sortWithinPartitions(files.LABEL_COLUMN, asc_nulls_first("line_no"))
        .select(files.LABEL_COLUMN, "line_text")
        .write.partitionBy(files.LABEL_COLUMN)
        .option("maxRecordsPerFile", 0)
        .text(folder, lineSep="\r\n")
    )


def unpack_file(archive_df: DataFrame, file_name: str, folder: str) -> str:
    """Unpack one file and return its path. If it is not in the archive, log a warning and write an empty file."""
    unpack(archive_df.where(col("file_name") == file_name), folder)
    if not files.list_names(archive_df.sparkSession, folder):
        log.warning("%s is not in the archive", file_name)
        files.write_text_atomic(archive_df.sparkSession, folder, file_name, "")
    return f"{folder}/{file_name}"
