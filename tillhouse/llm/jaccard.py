"""Near-duplicate grouping using an exact Jaccard self-join on word shingle sets.

1. Compute PartEnum signatures for every text (`partenum`). Most texts share too few with the corpus to have a match.
2. Build shingle sets for the rest, deduplicate identical sets, and keep each set's rarest signatures (`signing`).
3. Verify the sets that share a signature against one anchor set. This connects most of any large
   near-duplicate group with one comparison per member.
4. Compare exhaustively, tile by tile, only for signatures that still span multiple groups (`tiles`).

Signatures and candidates are never dropped for being frequent. Shingles are compared by their 64-bit hashes.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    bitwise_not,
    coalesce,
    col,
    count,
    explode,
    isnotnull,
    lit,
    size,
    struct,
)

from tillhouse.llm.corpus import deduplicate_by_id, text_or_empty, exclude_ids
from tillhouse.llm.partenum import SignatureScheme
from tillhouse.llm.signing import SignatureGenerator
from tillhouse.llm.tiles import links_by_tiles
from tillhouse.operators.identity import connected_components
from tillhouse.operators.joins import broadcast_if_small, lookup_join
from tillhouse.sources.files import TemporaryFolder
from tillhouse.sources.scratch import materialize, create_scratch_folder


class _SignedCorpus(NamedTuple):
    sizes: DataFrame
    copies: DataFrame
    signed: DataFrame

    def membership(self) -> DataFrame:
        """Return each document's `n_shingles` and `class_id`, the smallest ID with the same non-empty shingle set."""
        joined = self.sizes.join(broadcast_if_small(self.copies), "doc_id", "left")
        class_id = coalesce("class_id", "doc_id").alias("class_id")
        return joined.select("doc_id", col("size").alias("n_shingles"), class_id)


def _compute_corpus_signatures(
    docs: DataFrame, scheme: SignatureScheme, scratch: TemporaryFolder
) -> _SignedCorpus:
    texts = deduplicate_by_id(docs).select(
        col("doc_id").cast("long"), text_or_empty().alias("text")
    )
    generator = SignatureGenerator(scheme, scratch)
    sizes = generator.census(texts)
    shingle_sets = generator.sets(texts, sizes.where("suspect"))
    classes = shingle_sets.groupBy("digest").agg(
        F.min("doc_id").alias("class_id"), count("*").alias("sets")
    )
    classes = materialize(classes.where(col("sets") > 1).drop("sets"), scratch)
    duplicates = lookup_join(
        shingle_sets.select("doc_id", "digest"), classes, ["digest"], "inner"
    ).drop("digest")
    duplicates = materialize(
        duplicates.where(col("doc_id") != col("class_id")), scratch
    )
    return _SignedCorpus(
        sizes, duplicates, generator.signed(exclude_ids(shingle_sets, duplicates))
    )


def _find_signature_matches(
    doc_signatures: DataFrame, scratch: TemporaryFolder
) -> DataFrame:
    """Return one row per shared `signature` and set, with the signature's `anchor`: its set with the most slack.

    A set whose slack (`spare`) is too low to match the anchor cannot match any other set on that signature,
    so it is pruned.
    """
    exploded = doc_signatures.select(
        "doc_id", "size", "spare", explode("signatures").alias("signature")
    )
    best_anchor = F.max(struct("spare", bitwise_not("doc_id").alias("seniority")))
    anchors = (
        exploded.groupBy("signature")
        .agg(best_anchor.alias("best"), count("*").alias("sets"))
        .where(col("sets") > 1)
    )
    anchors = anchors.selectExpr(
        "signature", "~best.seniority AS anchor", "best.spare AS most"
    )
    matches = lookup_join(
        exploded, materialize(anchors, scratch), ["signature"], "inner"
    )
    return materialize(
        matches.where(col("spare") + col("most") >= 0).drop("spare", "most"), scratch
    )


def _find_anchor_edges(
    matches: DataFrame,
    doc_signatures: DataFrame,
    scheme: SignatureScheme,
    scratch: TemporaryFolder,
) -> DataFrame:
    pairs = (
        matches.select("doc_id", "anchor")
        .where(col("doc_id") != col("anchor"))
        .distinct()
    )
    pairs = materialize(pairs, scratch)
    shingle_sets = doc_signatures.select("doc_id", "shingles")
    set_pairs = lookup_join(
        pairs.join(shingle_sets, "doc_id"),
        shingle_sets.toDF("anchor", "others"),
        ["anchor"],
        "inner",
        skew_like=pairs,
    )
    overlap = size(array_intersect("shingles", "others")).cast("long")
    return set_pairs.where(
        scheme.are_similar(overlap, size("shingles"), size("others"))
    ).select(*pairs.columns)


def _assign_groups(edges: DataFrame) -> DataFrame:
    """Map each `doc_id` to its `group`, the smallest ID in its connected component. That ID itself gets no row."""
    return connected_components(edges).select(
        col("high").alias("doc_id"), col("low").alias("group")
    )


def _find_cross_group_matches(
    matches: DataFrame, groups: DataFrame, scratch: TemporaryFolder
) -> DataFrame:
    """Return matches for signatures that span multiple groups. `probes` flags sets outside their anchor's group."""
    pairs = matches.select("doc_id", "anchor").distinct().join(groups, "doc_id", "left")
    pairs = lookup_join(
        pairs, groups.toDF("anchor", "anchor_group"), ["anchor"], skew_like=matches
    )
    cross_group_pairs = pairs.where(
        coalesce("group", "doc_id") != coalesce("anchor_group", "anchor")
    )
    cross_group_pairs = broadcast_if_small(
        materialize(
            cross_group_pairs.select("doc_id", "anchor", lit(True).alias("probes")),
            scratch,
        )
    )
    signatures = (
        matches.join(cross_group_pairs, ["doc_id", "anchor"], "semi")
        .select("signature")
        .distinct()
    )
    candidates = lookup_join(
        matches, materialize(signatures, scratch), ["signature"], "semi"
    )
    candidates = candidates.join(cross_group_pairs, ["doc_id", "anchor"], "left").join(
        broadcast_if_small(groups), "doc_id", "left"
    )
    candidates = candidates.withColumns(
        {"group": coalesce("group", "doc_id"), "probes": isnotnull("probes")}
    )
    return materialize(candidates, scratch)


def find_near_duplicate_groups(
    docs: DataFrame, scheme: SignatureScheme = SignatureScheme()
) -> DataFrame:
    """Return each document's `doc_id`, `n_shingles` and `component_id` in the similarity graph.

    `component_id` is the smallest ID in the connected component. Texts are split on whitespace with A-Z
    lowercased, and the similarity threshold is inclusive. Null, empty and blank texts have no shingles and
    form singleton groups. IDs are handled by `corpus.deduplicate_by_id`, other columns are ignored, and
    empty input produces empty output.
    """
    with create_scratch_folder(docs.sparkSession) as scratch:
        corpus = _compute_corpus_signatures(docs, scheme, scratch)
        matches = _find_signature_matches(corpus.signed, scratch)
        groups = _assign_groups(
            _find_anchor_edges(matches, corpus.signed, scheme, scratch)
        )
        cross_group_matches = _find_cross_group_matches(matches, groups, scratch)
        if not cross_group_matches.isEmpty():
            cross_group_edges = links_by_tiles(
                cross_group_matches, corpus.signed, scheme, scratch, spanning=True
            )
            groups = _assign_groups(
                groups.union(cross_group_edges.select("doc_id", "other_id"))
            )
        doc_groups = lookup_join(
            corpus.membership(),
            groups.toDF("class_id", "group"),
            ["class_id"],
            skew_like=corpus.copies,
        )
        return materialize(
            doc_groups.select(
                "doc_id",
                "n_shingles",
                coalesce("group", "class_id").alias("component_id"),
            )
        )


def find_similar_pairs(
    docs: DataFrame, scheme: SignatureScheme = SignatureScheme()
) -> tuple[DataFrame, DataFrame]:
    """Return all similar pairs of distinct shingle sets, and each document's equivalence class of identical sets.

    Pairs have `doc_id`, `other_id` and `similarity`; both IDs are class IDs and `doc_id` is the smaller. Classes
    have `doc_id`, `n_shingles` and `class_id`. Edge cases are handled as in `find_near_duplicate_groups`.
    """
    with create_scratch_folder(docs.sparkSession) as scratch:
        corpus = _compute_corpus_signatures(docs, scheme, scratch)
        candidates = _find_signature_matches(corpus.signed, scratch).withColumns(
            {"group": col("doc_id"), "probes": lit(True)}
        )
        pairs = links_by_tiles(
            candidates, corpus.signed, scheme, scratch, spanning=False
        )
        return materialize(pairs), materialize(corpus.membership())


def drop_near_duplicates(
    docs: DataFrame, scheme: SignatureScheme = SignatureScheme()
) -> DataFrame:
    """Keep the row with the smallest ID in each group from `find_near_duplicate_groups`, preserving all columns."""
    groups = find_near_duplicate_groups(docs, scheme)
    return exclude_ids(
        deduplicate_by_id(docs), groups.where(col("doc_id") != col("component_id"))
    )
