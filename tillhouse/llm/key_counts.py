"""Count 64-bit keys, such as word hashes, across a corpus."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.corpus import text_or_empty
from tillhouse.llm.tasks import (
    Batches,
    iter_batch_slices,
    map_batches,
    repartition_if_small,
)

_KEYS_PER_FLUSH = 8 << 20


def _tally(key_arrays: list[np.ndarray]) -> pa.RecordBatch:
    keys, counts = np.unique(
        np.concatenate(key_arrays).view(np.int64), return_counts=True
    )
    return pa.record_batch({"key": keys, "count": counts})


def count_keys(
    docs: DataFrame, extract_keys: Callable[[pa.Array], np.ndarray]
) -> DataFrame:
    """Return the `count` of each `key` that `extract_keys` finds in the texts, pre-aggregating before the shuffle."""

    def compute_partial_counts(batches: Batches) -> Batches:
        buffer, num_buffered_keys = [], 0
        for batch in iter_batch_slices(batches):
            buffer.append(extract_keys(batch["text"]))
            num_buffered_keys += len(buffer[-1])
            if num_buffered_keys >= _KEYS_PER_FLUSH:
                yield _tally(buffer)
                buffer, num_buffered_keys = [], 0
        if buffer:
            yield _tally(buffer)

    partial_counts = map_batches(
        repartition_if_small(docs.select(text_or_empty().alias("text"))),
        compute_partial_counts,
        "key long, count long",
    )
    return partial_counts.groupBy("key").agg(F.sum("count").alias("count"))
