"""Helpers for running NumPy code on executors over size-bounded batches of text."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path
from threading import Lock
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col

from tillhouse.session import underutilizes_cores
from tillhouse.sources.files import qualify_path, write_bytes
from tillhouse.sources.scratch import create_scratch_folder

Batches = Iterable[pa.RecordBatch]

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
# Small enough that the arrays derived from one slice of text fit in the CPU cache.
_SLICE_BYTES = 256 << 10

_shipping, _supplied_contexts = Lock(), WeakSet()


def _ship_sources(spark: SparkSession) -> None:
    package_dir = Path(__file__).parents[1]
    buffer = io.BytesIO()
    if not package_dir.is_dir():
        return
    with zipfile.ZipFile(buffer, "w") as archive:
        for source_file in package_dir.rglob("*.py"):
            archive.writestr(
                source_file.relative_to(package_dir.parent).as_posix(),
                source_file.read_bytes(),
            )
    path = f"{create_scratch_folder(spark).path}/tillhouse-sources.zip"
    write_bytes(spark, path, buffer.getvalue())
    spark.sparkContext.addPyFile(qualify_path(spark, path))


def _configure_session(spark: SparkSession) -> None:
    """Make this package importable on executors and cap the Arrow batch size for long texts, unless already set."""
    with _shipping:
        if spark.sparkContext not in _supplied_contexts:
            _ship_sources(spark)
            _supplied_contexts.add(spark.sparkContext)
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, "8m")


def repartition_if_small(rows: DataFrame) -> DataFrame:
    """Repartition to the default parallelism if the input is too small to use every core; otherwise return it as is."""
    return (
        rows.repartition(rows.sparkSession.sparkContext.defaultParallelism)
        if underutilizes_cores(rows)
        else rows
    )


def _slice_by_bytes(values: pa.Array, target_bytes: int) -> list[slice]:
    """Split an array of texts or hash lists into slices, each ending with the element that reaches `target_bytes`."""
    is_list = pa.types.is_nested(values.type)
    lengths = pc.list_value_length(values) if is_list else pc.binary_length(values)
    sizes = (lengths.fill_null(0).to_numpy().astype(np.int64) + 1) * (
        8 if is_list else 1
    )
    starts = np.unique((sizes.cumsum() - sizes) // target_bytes, return_index=True)[
        1
    ].tolist()
    return list(map(slice, starts, [*starts[1:], len(values)]))


def iter_text_slices(texts: pa.Array) -> Iterator[pa.Array]:
    """Yield size-bounded slices of `texts` in order. Individual texts are never split."""
    return (texts[row_slice] for row_slice in _slice_by_bytes(texts, _SLICE_BYTES))


def iter_batch_slices(
    batches: Batches, column: str = "text", target_bytes: int = _SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield slices of `batches` in order, each holding about `target_bytes` of `column`."""
    return (
        batch[row_slice]
        for batch in batches
        for row_slice in _slice_by_bytes(batch[column], target_bytes)
    )


def map_batches(
    rows: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Call `mapInArrow` with this package available on the executors."""
    _configure_session(rows.sparkSession)
    return rows.mapInArrow(func, schema)


def map_groups(
    rows: DataFrame, keys: list[str], func: Callable[[pa.Table], pa.Table], schema
) -> DataFrame:
    """Call `applyInArrow` with this package available on the executors. The caller must keep groups small."""
    _configure_session(rows.sparkSession)
    return rows.groupBy(*keys).applyInArrow(lambda group: func(group), schema)


def apply_text_udf(
    spark: SparkSession, func: Callable[[pa.Array], pa.Array], return_type: str
) -> Column:
    """Apply `func` to the `text` column as an Arrow UDF that returns one value per row."""
    _configure_session(spark)

    @arrow_udf(return_type)
    def apply_in_slices(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([func(chunk) for chunk in iter_text_slices(texts)])

    return apply_in_slices(col("text").cast("string"))


def sum_over_partitions(
    rows: DataFrame, func: Callable[[Batches], np.ndarray], length: int
) -> np.ndarray:
    """Sum the vectors that `func` returns per partition, aggregating by index so no single task receives them all."""

    def emit_nonzero_elements(batches: Batches) -> Batches:
        vector = func(batches)
        indices = np.flatnonzero(vector)
        yield pa.record_batch(
            {"place": indices, "value": vector[indices].astype(np.float64)}
        )

    sums = (
        map_batches(rows, emit_nonzero_elements, "place long, value double")
        .groupBy("place")
        .sum("value")
        .toArrow()
    )
    return np.bincount(sums[0].to_numpy(), sums[1].to_numpy(), length)
