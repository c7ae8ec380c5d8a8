"""Running aggregates and row positions that avoid processing an entire group in a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    greatest,
    monotonically_increasing_id,
    spark_partition_id,
)

from tillhouse.operators.joins import join_null_safe
from tillhouse.sources.scratch import materialize

CHUNK_ID = "_chunk"
ROW_INDEX = "_index"


def running_total(
    df: DataFrame, keys: Sequence[str], order_col: str, bucket: Column, value_col: str
) -> DataFrame:
    """Add the exclusive running sum (`before`) and total (`overall`) of `value_col` per key.

    `order_col` must be unique within a key, and `bucket` must be an order-preserving bucketing of it.
    One window runs within each bucket and a second runs over the bucket subtotals.
    """
    df = df.withColumn("_bucket", bucket)
    running_window = Window.partitionBy(*keys).orderBy("_bucket")
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    subtotals = df.groupBy(*keys, "_bucket").agg(F.sum(value_col).alias("_subtotal"))
    offsets = subtotals.select(
        *keys,
        "_bucket",
        (F.sum("_subtotal").over(running_window) - col("_subtotal")).alias("_carried"),
        F.sum("_subtotal").over(full_window).alias("overall"),
    )
    local_sum = F.sum(value_col).over(
        Window.partitionBy("_bucket", *keys).orderBy(order_col)
    ) - col(value_col)
    joined = join_null_safe(
        df.withColumn("before", local_sum), offsets, ["_bucket", *keys]
    )
    return joined.withColumn("before", col("before") + col("_carried")).drop(
        "_bucket", "_carried"
    )


def running_max(
    df: DataFrame, keys: Sequence[str], order_col: str, bucket: Column, value_col: str
) -> DataFrame:
    """Replace `value_col` with its running maximum per key, computed in two stages like `running_total`."""
    df = df.withColumn("_bucket", bucket)
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy("_bucket")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    bucket_maxima = df.groupBy(*keys, "_bucket").agg(F.max(value_col).alias("_peak"))
    preceding_maxima = bucket_maxima.select(
        *keys, "_bucket", F.max("_peak").over(preceding_window).alias("_carried")
    )
    local_max = F.max(value_col).over(
        Window.partitionBy("_bucket", *keys).orderBy(order_col)
    )
    joined = join_null_safe(
        df.withColumn(value_col, local_max), preceding_maxima, ["_bucket", *keys]
    )
    return joined.withColumn(value_col, greatest(value_col, "_carried")).drop(
        "_bucket", "_carried"
    )


def split_into_sorted_chunks(
    df: DataFrame, order_cols: Sequence[str], num_chunks: int | None = None
) -> DataFrame:
    """Range-partition rows into sorted chunks of similar size, adding `CHUNK_ID` and `ROW_INDEX`.

    `ROW_INDEX` is consecutive within a chunk, and tied rows may span adjacent chunks. Spark samples
    the range boundaries, so the result is materialized to keep them stable for downstream steps.
    Without `num_chunks`, Spark sizes chunks by compressed bytes, so repetitive rows can unbalance them.
    """
    tagged = df.withColumn("_origin", spark_partition_id())
    range_cols = [*order_cols, "_origin"]
    chunks = (
        tagged.repartitionByRange(num_chunks, *range_cols)
        if num_chunks
        else tagged.repartitionByRange(*range_cols)
    )
    sorted_chunks = chunks.drop("_origin").sortWithinPartitions(*order_cols)
    id_cols = {CHUNK_ID: spark_partition_id(), ROW_INDEX: monotonically_increasing_id()}
    return materialize(sorted_chunks.withColumns(id_cols))


def with_position(df: DataFrame, order_cols: Sequence[str]) -> DataFrame:
    """Add each row's zero-based `position` when sorted by `order_cols`, and the total row count as `overall`."""
    chunks = split_into_sorted_chunks(df, order_cols)
    chunk_stats = chunks.groupBy(CHUNK_ID).agg(
        count("*").alias("_rows"), F.min(ROW_INDEX).alias("_first")
    )
    rows_before = F.sum("_rows").over(Window.orderBy(CHUNK_ID)) - col("_rows")
    offsets = chunk_stats.select(
        CHUNK_ID,
        (rows_before - col("_first")).alias("_shift"),
        F.sum("_rows").over(Window.partitionBy()).alias("overall"),
    )
    # Safe to broadcast: one row per shuffle partition.
    joined = chunks.join(broadcast(offsets), CHUNK_ID)
    return joined.select(
        *df.columns, (col(ROW_INDEX) + col("_shift")).alias("position"), "overall"
    )
