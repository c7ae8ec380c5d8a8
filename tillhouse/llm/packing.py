"""Pack documents into training sequences, splitting only those that exceed the sequence capacity.

Document pieces are hash-partitioned into shards that are each representative of the corpus, and `bins`
runs bin packing on each shard. A shard holds thousands of sequences, and sharding costs about one extra
sequence per shard compared with a single global packing.
"""

from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    col,
    collect_list,
    concat,
    crc32,
    floor,
    lit,
    octet_length,
    spark_partition_id,
    struct,
)

from tillhouse.llm.arrays import Lists, concat_ranges
from tillhouse.llm.bins import place
from tillhouse.llm.corpus import text_or_empty, hash_to_uniform
from tillhouse.llm.subwords import broadcast_encoder
from tillhouse.llm.tasks import (
    Batches,
    iter_batch_slices,
    map_batches,
    map_groups,
    repartition_if_small,
)
from tillhouse.operators.joins import lookup_join
from tillhouse.sources.scratch import materialize

_PIECES_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"
_SEQUENCES_PER_SHARD = 1 << 32


def _with_phase_ranges(texts: DataFrame, capacity: int) -> tuple[DataFrame, float]:
    """Assign consecutive key ranges to the phases, and return the annotated rows and the total width.

    A phase's range starts at `before`. Its width, `wide`, is an upper bound on its number of pieces.
    """
    sizes = texts.groupBy("phase").agg(
        F.sum(1 + octet_length("text") / capacity).alias("wide")
    )
    phases = materialize(
        sizes.withColumn(
            "before", F.sum("wide").over(Window.orderBy("phase")) - col("wide")
        )
    )
    return (
        lookup_join(repartition_if_small(texts), phases, ["phase"], "inner").drop(
            "phase"
        ),
        phases.agg(F.sum("wide")).first()[0] or 1,
    )


def _split_into_pieces(
    texts: DataFrame, capacity: int, end_id: int, tokenizer_path: str | None
) -> DataFrame:
    encoder = broadcast_encoder(texts.sparkSession, tokenizer_path)

    def tokenize_and_split(batches: Batches) -> Batches:
        for batch in iter_batch_slices(batches):
            ids = encoder.value.encode(batch["text"]).ending_with(end_id)
            counts = -(-ids.sizes // capacity)
            row_idx = np.repeat(np.arange(len(batch)), counts)
            piece_idx = concat_ranges(np.zeros_like(counts), counts)
            pieces = Lists(
                ids.values.astype("<u4"),
                np.append(ids.bounds[row_idx] + piece_idx * capacity, len(ids.values)),
            )
            metadata = batch.drop_columns("text").take(row_idx)
            yield pa.record_batch(
                {
                    "doc_id": metadata["doc_id"],
                    "piece": piece_idx.astype(np.int32),
                    "start": piece_idx * capacity,
                    "length": pieces.sizes,
                    "ids": pieces.to_binary(),
                    "before": metadata["before"],
                    "wide": metadata["wide"],
                }
            )

    return map_batches(
        texts, tokenize_and_split, f"{_PIECES_SCHEMA}, before double, wide double"
    )


def pack_documents(
    docs: DataFrame,
    capacity: int = 2048,
    end_id: int = 0,
    tokenizer_path: str | None = None,
    phase: Column | None = None,
    carry: dict[str, Column] | None = None,
    shard_pieces: int = 1 << 14,
) -> DataFrame:
    """Tokenize each row's `text`, append `end_id` and pack it into sequences of at most `capacity` tokens.

    Only documents longer than `capacity` are split, into full-length pieces and a remainder. Returns one
    row per piece with `doc_id`, `piece`, `start` (position in the document), `length`, `ids` (little-endian
    uint32), `sequence_id` and `offset` (position in the sequence). `carry` maps output column names to
    per-piece expressions that are returned instead of `ids`.

    `phase` preserves curriculum order: sequence ids increase with it, at shard granularity. It should have
    low cardinality, such as one value per input file. If it is omitted, all documents are mixed together.

    Every row is packed, including duplicate documents and rows with a null id. Null or empty text gives
    a single piece containing only `end_id`. Pieces of equal length are placed in id order. Other columns
    are ignored, and empty input gives empty output.
    """
    phase = lit(0) if phase is None else phase
    texts = docs.select(
        col("doc_id").cast("long"), text_or_empty().alias("text"), phase.alias("phase")
    )
    texts, total_width = _with_phase_ranges(texts, capacity)
    pieces = _split_into_pieces(texts, capacity, end_id, tokenizer_path)
    # Salt with the partition id to avoid skew from duplicate rows. Unlike a random salt, it is stable on task retry.
    range_key = col("before") + col("wide") * hash_to_uniform(
        "doc_id", "piece", crc32("ids"), spark_partition_id()
    )
    payload_columns = [
        column.alias(name)
        for name, column in ({"ids": col("ids")} if carry is None else carry).items()
    ]
    shard_id = floor(range_key / total_width * ceil(total_width / shard_pieces))
    sharded = pieces.select(
        "doc_id", "piece", "start", "length", *payload_columns, shard_id.alias("_shard")
    )

    def pack_shard(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by([("doc_id", "descending"), ("piece", "descending")])
        sequence_ids, offsets = np.array(place(rows["length"].to_pylist(), capacity)).T
        sequence_ids += rows["_shard"][0].as_py() * _SEQUENCES_PER_SHARD
        return (
            rows.drop_columns("_shard")
            .append_column("sequence_id", [sequence_ids])
            .append_column("offset", [offsets])
        )

    schema = (
        sharded.drop("_shard")
        .schema.toNullable()
        .add("sequence_id", "long")
        .add("offset", "long")
    )
    return map_groups(sharded, ["_shard"], pack_shard, schema)


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Aggregate the output of `pack_documents` into one row per sequence.

    Each row has the concatenated `ids` and the `offsets` at which the attention mask must reset.
    """
    contents = array_sort(collect_list(struct("offset", "ids")))
    ids = aggregate(
        "contents.ids", lit(b""), lambda acc, piece_ids: concat(acc, piece_ids)
    )
    sequences = pieces.groupBy("sequence_id").agg(contents.alias("contents"))
    return sequences.select(
        "sequence_id", ids.alias("ids"), col("contents.offset").alias("offsets")
    )
