"""Count how many of each document's hashed features also occur in another document.

Most features in a corpus occur only once, and one row per feature would be far larger than the text itself.
Features are instead shuffled as packed arrays, one per batch and shard, as are the counts sent back to the
documents. A feature that is duplicated within a batch is counted map-side and emitted only once, so a hot
feature adds just one entry per batch to its shard.
"""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tillhouse.llm.arrays import Lists, is_duplicated, mix64
from tillhouse.llm.tasks import Batches, iter_batch_slices, map_batches, map_groups
from tillhouse.operators.joins import get_shuffle_partitions

_FEATURES_PER_SHARD = 1 << 20
_BATCH_BYTES = 4 << 20
_COUNT_COLUMNS = ("doc_id", "size", "margin", "shared")
_SHARD_MESSAGE_SCHEMA = (
    "shard long, tallies binary, once binary, owners binary, repeatedly binary"
)


class FeatureBatch(NamedTuple):
    """A batch's feature `hashes` and their row indices, plus per-row `size` and `margin` to pass through."""

    hashes: np.ndarray
    rows: np.ndarray
    size: np.ndarray
    margin: np.ndarray


def _pack_by_shard(
    hashes: np.ndarray, num_shards: int, *columns: np.ndarray
) -> tuple[np.ndarray, list[pa.Array]]:
    """Partition by `hashes` and return the non-empty shard ids, with each of `columns` packed per shard."""
    shard = ((hashes >> np.uint64(32)) * np.uint64(num_shards) >> np.uint64(32)).astype(
        np.min_scalar_type(num_shards)
    )
    order = np.argsort(shard, kind="stable")
    shard = shard[order].astype(np.int64)
    starts = np.flatnonzero(np.diff(shard, prepend=-1))
    return shard[starts], [
        Lists(column[order], np.append(starts, len(order))).to_binary()
        for column in columns
    ]


def _pack_counts_by_shard(
    num_shards: int, doc_ids: np.ndarray, *counts: np.ndarray | int
) -> pa.Table:
    """Pack rows of `_COUNT_COLUMNS` into one binary value per shard, partitioned by document id."""
    rows = (
        np.column_stack(np.broadcast_arrays(doc_ids, *counts))
        .view(f"V{8 * len(_COUNT_COLUMNS)}")
        .ravel()
    )
    shard, (packed_counts,) = _pack_by_shard(mix64(doc_ids), num_shards, rows)
    return pa.table({"shard": shard, "tallies": packed_counts})


def _unpack_column(messages: pa.Table, name: str, dtype) -> np.ndarray:
    return Lists.from_binary(messages[name].drop_null().combine_chunks(), dtype).values


def _build_shard_messages(
    doc_ids: np.ndarray, features: FeatureBatch, num_shards: int
) -> pa.Table:
    """Build a batch's shuffle messages: its per-document counts and its features, packed per shard.

    The high 32 bits of a feature hash select the shard, and only the low 32 bits are shuffled.
    """
    is_duplicate = is_duplicated(features.hashes)
    shared_counts = np.bincount(features.rows[is_duplicate], minlength=len(doc_ids))
    count_messages = _pack_counts_by_shard(
        num_shards, doc_ids, features.size, features.margin, shared_counts
    )

    hashes = features.hashes[~is_duplicate]
    shard, (packed_hashes, packed_ids) = _pack_by_shard(
        hashes,
        num_shards,
        hashes.astype(np.uint32),
        doc_ids[features.rows[~is_duplicate]],
    )
    singleton_messages = pa.table(
        {"shard": shard, "once": packed_hashes, "owners": packed_ids}
    )
    hashes = np.unique_counts(features.hashes[is_duplicate]).values
    shard, (packed_duplicates,) = _pack_by_shard(
        hashes, num_shards, hashes.astype(np.uint32)
    )
    duplicate_messages = pa.table({"shard": shard, "repeatedly": packed_duplicates})
    return pa.concat_tables(
        [count_messages, singleton_messages, duplicate_messages],
        promote_options="default",
    )


def _find_shared_features(messages: pa.Table, num_shards: int) -> pa.Table:
    """Count this shard's shared features per document, and pack the counts for the documents' shards.

    Counts that were already sent to this shard are passed through.
    """
    feature_doc_ids = _unpack_column(messages, "owners", np.int64)
    is_shared = is_duplicated(
        np.concatenate(
            [
                _unpack_column(messages, name, np.uint32)
                for name in ("once", "repeatedly")
            ]
        )
    )
    doc_ids, shared_counts = np.unique_counts(
        feature_doc_ids[is_shared[: len(feature_doc_ids)]]
    )
    new_counts = _pack_counts_by_shard(num_shards, doc_ids, 0, 0, shared_counts)
    return pa.concat_tables(
        [
            new_counts,
            messages.select(new_counts.column_names)
            .drop_null()
            .cast(new_counts.schema),
        ]
    )


def _sum_counts(messages: pa.Table) -> pa.Table:
    rows = _unpack_column(messages, "tallies", np.int64).reshape(
        -1, len(_COUNT_COLUMNS)
    )
    doc_ids, inverse = np.unique_inverse(rows[:, 0])
    return pa.table(
        [
            doc_ids,
            *(np.bincount(inverse, counts).astype(np.int64) for counts in rows.T[1:]),
        ],
        names=_COUNT_COLUMNS,
    )


def count_shared_features(
    docs: DataFrame,
    column: str,
    extract_features: Callable[[pa.Array], FeatureBatch],
    expected_features: int,
) -> DataFrame:
    """Return each `doc_id` with its `size` and `margin` unchanged, and an upper bound on its `shared` feature count.

    `extract_features` computes the features from `column`, and `expected_features` estimates their total
    number. The bound is nearly tight: one feature in a few thousand is counted as shared because its
    truncated hash collides with another.
    """
    num_shards = max(
        get_shuffle_partitions(docs), expected_features // _FEATURES_PER_SHARD
    )

    def emit_messages(batches: Batches) -> Batches:
        for batch in iter_batch_slices(batches, column, _BATCH_BYTES):
            yield from _build_shard_messages(
                batch["doc_id"].to_numpy(), extract_features(batch[column]), num_shards
            ).to_batches()

    # A batch's messages depend on which rows it holds, so sort to ensure a retried task forms the same batches.
    sorted_docs = docs.select("doc_id", column).sortWithinPartitions("doc_id")
    messages = map_batches(sorted_docs, emit_messages, _SHARD_MESSAGE_SCHEMA)
    counts = map_groups(
        messages,
        ["shard"],
        lambda group: _find_shared_features(group, num_shards),
        "shard long, tallies binary",
    )
    return map_groups(
        counts,
        ["shard"],
        _sum_counts,
        ", ".join(f"{name} long" for name in _COUNT_COLUMNS),
    )
