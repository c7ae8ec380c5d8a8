"""Build shingle sets and signatures for the Jaccard join. Each step prunes sets that provably have no match."""

from dataclasses import dataclass
from hashlib import blake2b

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    explode,
    octet_length,
    struct,
)

from tillhouse.llm.arrays import Lists, sizes_to_offsets
from tillhouse.llm.corpus import filter_by_ids
from tillhouse.llm.partenum import SignatureScheme, build_shingle_sets
from tillhouse.llm.sharing import FeatureBatch, count_shared_features
from tillhouse.llm.tasks import (
    Batches,
    iter_batch_slices,
    map_batches,
    repartition_if_small,
    iter_text_slices,
)
from tillhouse.operators.joins import lookup_join
from tillhouse.sources.files import TemporaryFolder
from tillhouse.sources.scratch import materialize

# Signatures that occur in fewer sets than this are treated as rare. This only breaks ties when ordering signatures.
_COMMON_SIGNATURE_THRESHOLD = 8
_TEXT_BYTES_PER_SIGNATURE = 8
_SET_BATCH_BYTES = 1 << 20


def _as_sets(shingles: pa.Array) -> Lists:
    values, offsets = Lists.from_arrow(shingles)
    return Lists(values.view(np.uint64), offsets)


def _concat_arrays(arrays: list[np.ndarray], dtype) -> np.ndarray:
    return np.concatenate([np.empty(0, dtype), *arrays])


@dataclass(frozen=True)
class SignatureGenerator:
    scheme: SignatureScheme
    scratch: TemporaryFolder

    def census(self, docs: DataFrame) -> DataFrame:
        """Return each document's shingle set `size` and a `suspect` flag, true if it shares enough signatures."""
        scheme = self.scheme

        def extract_nonempty_signatures(texts: pa.Array) -> FeatureBatch:
            hashes, row_indices, offset = [], [], 0
            sizes = np.zeros(len(texts), np.int64)
            margins = np.full(len(texts), np.iinfo(np.int32).max, np.int64)
            for chunk in iter_text_slices(texts):
                shingle_sets = build_shingle_sets(chunk, scheme.width)
                sizes[offset : offset + len(chunk)] = shingle_sets.sizes
                for band in scheme.sign(shingle_sets):
                    band_rows = offset + band.sets
                    hashes.append(band.signatures[band.filled])
                    row_indices.append(
                        np.repeat(
                            band_rows.astype(np.int32), band.filled.sum(axis=(1, 2))
                        )
                    )
                    margins[band_rows] = np.minimum(margins[band_rows], band.margin())
                offset += len(chunk)
            return FeatureBatch(
                _concat_arrays(hashes, np.uint64),
                _concat_arrays(row_indices, np.int32),
                sizes,
                margins,
            )

        text_bytes = docs.agg(F.sum(octet_length("text"))).first()[0] or 0
        shared_counts = count_shared_features(
            repartition_if_small(docs),
            "text",
            extract_nonempty_signatures,
            text_bytes // _TEXT_BYTES_PER_SIGNATURE,
        )
        is_candidate = col("shared") >= col("margin")
        return materialize(
            shared_counts.select("doc_id", "size", is_candidate.alias("suspect")),
            self.scratch,
        )

    def sets(self, docs: DataFrame, ids: DataFrame) -> DataFrame:
        """Return the `shingles`, set `size` and set `digest` of each document in `ids`."""
        width = self.scheme.width

        def extract_shingles(batches: Batches) -> Batches:
            for batch in iter_batch_slices(batches):
                shingle_sets = build_shingle_sets(batch["text"], width)
                digests = [
                    blake2b(shingle_sets.at(row), digest_size=16).digest()
                    for row in range(len(batch))
                ]
                columns = [
                    batch["doc_id"],
                    shingle_sets.sizes,
                    digests,
                    shingle_sets.to_arrow(),
                ]
                yield pa.record_batch(
                    columns, names=["doc_id", "size", "digest", "shingles"]
                )

        schema = "doc_id long, size long, digest binary, shingles array<long>"
        return materialize(
            map_batches(filter_by_ids(docs, ids), extract_shingles, schema),
            self.scratch,
        )

    def spares(self, sets_df: DataFrame) -> DataFrame:
        """Compute `SignatureScheme.spare` for each distinct set that shares enough shingles with the other sets."""

        def to_feature_batch(batch: pa.Array) -> FeatureBatch:
            shingles = _as_sets(batch)
            return FeatureBatch(
                shingles.values,
                shingles.owners,
                shingles.sizes,
                np.zeros_like(shingles.sizes),
            )

        total_shingles = sets_df.agg(F.sum("size")).first()[0] or 0
        shared_counts = count_shared_features(
            sets_df, "shingles", to_feature_batch, total_shingles
        )
        size, shared = col("size"), col("shared")
        candidates = shared_counts.where(self.scheme.are_similar(shared, size, shared))
        slack = self.scheme.spare(size, private=size - shared)
        return materialize(
            candidates.select("doc_id", slack.alias("spare")), self.scratch
        )

    def signed(self, sets_df: DataFrame) -> DataFrame:
        """Filter distinct sets to match candidates and attach their rarest signatures.

        Returns `doc_id`, `size`, `spare`, `shingles` and `signatures`.
        """
        scheme = self.scheme
        sets_df = lookup_join(
            sets_df.drop("digest"), self.spares(sets_df), ["doc_id"], "inner"
        )

        def select_rarest_signatures(batches: Batches) -> Batches:
            for batch in iter_batch_slices(batches, "shingles", _SET_BATCH_BYTES):
                entries = batch["common"].flatten()
                common_hashes, first_indices = np.unique(
                    entries.field("signature").to_numpy(), return_index=True
                )
                index = pd.Index(common_hashes)
                counts = np.append(entries.field("sets").to_numpy()[first_indices], 0)
                hashes, row_indices = [], []
                for band in scheme.sign(_as_sets(batch["shingles"])):
                    frequencies = counts[
                        index.get_indexer(band.signatures.view(np.int64).ravel())
                    ]
                    is_selected = band.rarest(
                        frequencies.reshape(band.signatures.shape)
                    )
                    hashes.append(band.signatures[is_selected])
                    row_indices.append(
                        np.repeat(band.sets, is_selected.sum(axis=(1, 2)))
                    )
                row_indices = np.concatenate(row_indices)
                signatures = Lists(
                    np.concatenate(hashes)[np.argsort(row_indices, kind="stable")],
                    sizes_to_offsets(np.bincount(row_indices)),
                )
                yield batch.drop_columns("common").append_column(
                    "signatures", signatures.to_arrow()
                )

        with_common = sets_df.join(self._common_signatures(sets_df), "doc_id", "left")
        with_common = with_common.select(
            "doc_id", "size", "spare", "shingles", "common"
        )
        schema = "doc_id long, size long, spare long, shingles array<long>, signatures array<long>"
        return materialize(
            map_batches(with_common, select_rarest_signatures, schema), self.scratch
        )

    def _common_signatures(self, sets_df: DataFrame) -> DataFrame:
        """Return the `common` signatures per `doc_id`, each with the number of sets it occurs in."""
        scheme = self.scheme

        def generate_signatures(batches: Batches) -> Batches:
            for batch in iter_batch_slices(batches, "shingles", _SET_BATCH_BYTES):
                for band in scheme.sign(_as_sets(batch["shingles"])):
                    offsets = np.arange(len(band.sets) + 1) * band.signatures[0].size
                    signatures = Lists(band.signatures.ravel(), offsets).to_arrow()
                    yield pa.record_batch(
                        {
                            "doc_id": batch["doc_id"].take(band.sets),
                            "signatures": signatures,
                        }
                    )

        signatures_df = map_batches(
            sets_df.select("doc_id", "shingles"),
            generate_signatures,
            "doc_id long, signatures array<long>",
        )
        signatures_df = signatures_df.select(
            "doc_id", explode("signatures").alias("signature")
        )
        counts_df = signatures_df.groupBy("signature").agg(count("*").alias("sets"))
        common_df = materialize(
            counts_df.where(col("sets") >= _COMMON_SIGNATURE_THRESHOLD), self.scratch
        )
        matched_df = lookup_join(signatures_df, common_df, ["signature"], "inner")
        return matched_df.groupBy("doc_id").agg(
            collect_list(struct("signature", "sets")).alias("common")
        )
