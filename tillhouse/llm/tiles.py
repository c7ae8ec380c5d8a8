"""Compare blocks of shingle sets within tasks, so candidate pairs are never materialized as rows."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    collect_list,
    explode,
    greatest,
    inline,
    least,
    pmod,
    struct,
    when,
    xxhash64,
)

from tillhouse.llm.arrays import Lists, sizes_to_offsets
from tillhouse.llm.partenum import SignatureScheme
from tillhouse.llm.tasks import map_groups
from tillhouse.operators.joins import broadcast_if_small, lookup_join
from tillhouse.sources.files import TemporaryFolder
from tillhouse.sources.scratch import materialize

SHINGLES_PER_BLOCK = 1 << 17
# Sentinel `party` value for the tile that compares a block with itself.
_ALONE = -1
_LINKS = pa.schema(
    {"doc_id": pa.int64(), "other_id": pa.int64(), "similarity": pa.float64()}
)


def _to_dense_ids(column: pa.ChunkedArray) -> Lists:
    """Replace the hashes in a list column with dense integer ids."""
    values, offsets = Lists.from_arrow(column.combine_chunks())
    return Lists(np.unique(values, return_inverse=True)[1], offsets)


def _find_edges_in_tile(
    tile: pa.Table, scheme: SignatureScheme, spanning: bool
) -> Iterator[tuple[int, int, float]]:
    """Verify each probe set against the sets in other blocks that share a signature but have a different `group`."""
    doc_ids, sizes, slack, groups, is_probe = (
        tile[name].to_numpy().copy()
        for name in ("doc_id", "size", "spare", "group", "probing")
    )
    shingles = _to_dense_ids(tile["shingles"])
    signatures = _to_dense_ids(tile["signatures"])
    inverted_index = Lists(
        signatures.owners[np.argsort(signatures.values)],
        sizes_to_offsets(np.bincount(signatures.values)),
    )
    shingle_mask = np.zeros(len(shingles.values), bool)
    is_target = np.ones_like(is_probe) if is_probe.all() else ~is_probe
    for probe in np.flatnonzero(is_probe):
        is_target[probe] = False
        candidates = np.flatnonzero(
            np.bincount(inverted_index.take(signatures.at(probe)).values)
        )
        candidates = candidates[
            is_target[candidates]
            & (groups[candidates] != groups[probe])
            & (slack[candidates] + slack[probe] >= 0)
        ]
        candidate_shingles = shingles.take(candidates)
        shingle_mask[shingles.at(probe)] = True
        overlaps = candidate_shingles.tally(shingle_mask[candidate_shingles.values])
        shingle_mask[shingles.at(probe)] = False
        is_similar = scheme.are_similar(overlaps, sizes[probe], sizes[candidates])
        for other, overlap in zip(candidates[is_similar], overlaps[is_similar]):
            if groups[other] != groups[probe]:
                yield *sorted([doc_ids[probe], doc_ids[other]]), overlap / (
                    sizes[probe] + sizes[other] - overlap
                )
                if spanning:
                    groups[groups == groups[other]] = groups[probe]


def _assign_blocks(postings: DataFrame, scratch: TemporaryFolder) -> DataFrame:
    """Hash sets with the same `anchor` into a few blocks, keeping probe sets separate from the rest."""
    sets_df = postings.groupBy("doc_id", "size", "group")
    sets_df = materialize(
        sets_df.agg(F.min("anchor").alias("anchor"), F.max("probes").alias("kind")),
        scratch,
    )
    block_counts = sets_df.groupBy("anchor", "kind").agg(
        ceil(F.sum("size") / SHINGLES_PER_BLOCK).alias("pieces")
    )
    block_id = xxhash64("anchor", "kind", pmod(xxhash64("doc_id"), col("pieces")))
    assignments = lookup_join(sets_df, block_counts, ["anchor", "kind"]).select(
        "doc_id", "size", "group", block_id.alias("block")
    )
    return materialize(assignments, scratch)


def _find_candidate_block_pairs(
    postings: DataFrame,
    blocks: DataFrame,
    scheme: SignatureScheme,
    scratch: TemporaryFolder,
) -> DataFrame:
    """Return the (`left`, `right`) block pairs that share a signature probed by either side and pass the size filter."""
    block_stats = postings.join(blocks.select("doc_id", "block"), "doc_id").groupBy(
        "signature", "block"
    )
    aggregations = (
        F.max("probes").alias("probes"),
        F.min("size").alias("least"),
        F.max("size").alias("most"),
    )
    block_stats = materialize(block_stats.agg(*aggregations), scratch)
    other_stats = block_stats.drop("probes").toDF(
        "signature", "other", "other_least", "other_most"
    )
    smaller_size = least("most", "other_most")
    larger_size = greatest("least", "other_least")
    pairs = (
        block_stats.where("probes")
        .join(other_stats, "signature")
        .where(scheme.are_similar(smaller_size, smaller_size, larger_size))
    )
    return pairs.select(
        least("block", "other").alias("left"), greatest("block", "other").alias("right")
    ).distinct()


def _build_tiles(
    pairs: DataFrame, blocks: DataFrame, scratch: TemporaryFolder
) -> DataFrame:
    """Group block pairs into tiles keyed by (`host`, `party`), returning one row per tile and `block`.

    The larger block of each pair is the `host`. The blocks paired with it are hashed into buckets (`party`) of
    about one full block each, so the host is replicated once per bucket instead of once per small block.
    """
    block_sizes = materialize(
        blocks.groupBy("block").agg(F.sum("size").alias("weight")), scratch
    )
    pairs = materialize(pairs, scratch)
    for side in ("left", "right"):
        ranked = block_sizes.select(
            col("block").alias(side), struct("weight", "block").alias(f"{side}_rank")
        )
        pairs = lookup_join(pairs, ranked, [side], "inner")
    larger = greatest("left_rank", "right_rank")
    smaller = least("left_rank", "right_rank")
    ordered_pairs = materialize(
        pairs.select(larger["block"].alias("host"), inline(array(smaller))), scratch
    )
    is_cross_block = col("block") != col("host")
    bucket_counts = (
        ordered_pairs.where(is_cross_block)
        .groupBy("host")
        .agg(ceil(F.sum("weight") / SHINGLES_PER_BLOCK).alias("parties"))
    )
    bucket = when(
        is_cross_block, pmod(xxhash64("host", "block"), col("parties"))
    ).otherwise(_ALONE)
    both_blocks = explode(array("host", "block")).alias("block")
    return materialize(
        lookup_join(ordered_pairs, bucket_counts, ["host"])
        .select("host", bucket.alias("party"), both_blocks)
        .distinct(),
        scratch,
    )


def links_by_tiles(
    postings: DataFrame,
    sets_df: DataFrame,
    scheme: SignatureScheme,
    scratch: TemporaryFolder,
    spanning: bool,
) -> DataFrame:
    """Find similar pairs of sets in different groups. Returns `doc_id` (the smaller id), `other_id` and `similarity`.

    `postings` has one row per (`signature`, `doc_id`), with the set's `size` and `group`, an `anchor` shared
    by all sets with that signature, and a `probes` flag. A pair is found if either set probes one of the
    other's signatures. Each tile holds one size-bounded block plus about the same amount of data from the
    blocks it has candidate pairs with. If `spanning` is true, each tile returns only the pairs needed to
    preserve connectivity between groups (a spanning forest).
    """
    blocks = _assign_blocks(postings, scratch)
    tiles = _build_tiles(
        _find_candidate_block_pairs(postings, blocks, scheme, scratch), blocks, scratch
    )
    shared_signatures = postings.groupBy("doc_id").agg(
        collect_list("signature").alias("signatures")
    )
    blocked_sets = (
        sets_df.drop("signatures")
        .join(broadcast_if_small(blocks.drop("size")), "doc_id")
        .join(shared_signatures, "doc_id")
    )
    tile_rows = blocked_sets.join(broadcast_if_small(tiles), "block").withColumn(
        "probing", col("block") == col("host")
    )

    def process_tile(tile: pa.Table) -> pa.Table:
        edges = [
            dict(zip(_LINKS.names, edge))
            for edge in _find_edges_in_tile(tile.sort_by("doc_id"), scheme, spanning)
        ]
        return pa.Table.from_pylist(edges, _LINKS)

    return map_groups(
        tile_rows,
        ["host", "party"],
        process_tile,
        "doc_id long, other_id long, similarity double",
    )
