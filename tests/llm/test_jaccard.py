import random
from itertools import combinations

import numpy as np
import pytest

from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    documents,
    lower_ascii,
    generate_text,
    run_sql,
    make_docs_with_invalid_ids,
    split_words,
)
from tests.support import assert_same_rows
from tillhouse.llm import jaccard, tiles
from tillhouse.llm.arrays import Lists, sizes_to_offsets
from tillhouse.llm.jaccard import (
    drop_near_duplicates,
    find_near_duplicate_groups,
    find_similar_pairs,
)
from tillhouse.llm.partenum import SignatureScheme
from tillhouse.llm.statements import NEAR_COPY_GROUPS_SQL
from tillhouse.sources.scratch import create_scratch_folder


def shingles(text: str | None, width: int) -> frozenset:
    words = split_words(lower_ascii(text))
    return frozenset(
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    )


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    """Generate variants above and below the similarity threshold, a transitive chain, boilerplate and edge cases."""
    rng = random.Random(4)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS[:5],
        "ONE two three",
        f"{LONG_TEXT} more",
    ]
    for base_seed, size in enumerate([6, 9, 12, 20, 36, 40, 68, 132, 300]):
        for _ in range(14):
            words = generate_text(base_seed, size).split()
            for _ in range(rng.choice([0, 0, 1, size // 40])):
                words[rng.randrange(size)] = rng.choice(["edit", "change"])
            texts.append(" ".join(words[rng.randrange(size // 4 + 1) :]))
    chain_words = generate_text("drift", 400).split()
    texts += [" ".join(chain_words[start : start + 94]) for start in range(0, 300, 10)]
    texts += [
        f"{generate_text('notice', 60)} {generate_text(seed, seed % 25)}"
        for seed in range(100, 160)
    ]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize("percent", [50, 80, 95, 100])
def test_sets_at_threshold_share_a_selected_signature_for_any_ordering(percent):
    rng = np.random.default_rng(percent)
    scheme = SignatureScheme(percent)
    for union_size in [*range(1, 140), 255, 256, 257, 320, 321, 1000] * 3:
        intersection_size = -(-union_size * percent // 100)
        values = rng.integers(1, 2**64, union_size, np.uint64)
        first_size = rng.integers(intersection_size, union_size + 1)
        pair = [values[:first_size], values[first_size - intersection_size :]]
        shares_signature = meets_margin = False
        for band in scheme.sign(
            Lists(np.concatenate(pair), sizes_to_offsets(list(map(len, pair))))
        ):
            if len(band.sets) == 2:
                matches = band.signatures[0] == band.signatures[1]
                shares_signature |= (
                    matches & band.rarest(band.signatures % np.uint64(3)).all(axis=0)
                ).any()
                meets_margin |= (
                    (matches & band.filled[0]).sum() >= band.margin()
                ).all()
        assert shares_signature and meets_margin


def test_groups_match_brute_force(spark, texts):
    docs = documents(spark, texts)
    assert_same_rows(
        find_near_duplicate_groups(docs), run_sql(NEAR_COPY_GROUPS_SQL, documents=docs)
    )


def test_groups_match_brute_force_with_small_tiles_and_no_broadcasts(
    spark, texts, no_broadcasts, monkeypatch
):
    monkeypatch.setattr(tiles, "SHINGLES_PER_BLOCK", 200)
    docs = documents(spark, texts)
    assert_same_rows(
        find_near_duplicate_groups(docs), run_sql(NEAR_COPY_GROUPS_SQL, documents=docs)
    )


@pytest.mark.parametrize(
    "scheme", [SignatureScheme(), SignatureScheme(percent=60, width=2)]
)
def test_similarity_join_returns_each_matching_pair_of_distinct_sets_once(
    spark, texts, scheme, monkeypatch
):
    monkeypatch.setattr(tiles, "SHINGLES_PER_BLOCK", 500)
    sets = [shingles(text, scheme.width) for text in texts]
    expected_membership = [
        (doc_id, len(shingle_set), sets.index(shingle_set) if shingle_set else doc_id)
        for doc_id, shingle_set in enumerate(sets)
    ]
    expected_pairs = [
        (a, b, len(sets[a] & sets[b]) / len(sets[a] | sets[b]))
        for a, b in combinations(
            sorted({class_id for _, size, class_id in expected_membership if size}), 2
        )
        if 100 * len(sets[a] & sets[b]) >= scheme.percent * len(sets[a] | sets[b])
    ]
    pairs, membership = find_similar_pairs(documents(spark, texts), scheme)
    assert any(
        similarity == scheme.percent / 100 for _, _, similarity in expected_pairs
    )
    assert_same_rows(pairs, expected_pairs)
    assert_same_rows(membership, expected_membership)


def test_large_near_duplicate_group_skips_pairwise_comparison(spark, monkeypatch):
    monkeypatch.delattr(jaccard, "links_by_tiles")
    docs = documents(
        spark, [f"{generate_text(0, 50)} page {i % 4000}" for i in range(6000)]
    )
    assert_same_rows(
        find_near_duplicate_groups(docs).groupBy("component_id").count(), [(0, 6000)]
    )


def test_handles_invalid_ids_and_empty_input(spark):
    docs = make_docs_with_invalid_ids(spark)
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert_same_rows(
        deduplicated.select("doc_id", "size"), [(1, "extra"), (2, "extra")]
    )
    assert find_near_duplicate_groups(documents(spark, [])).isEmpty()


def test_large_block_is_replicated_once_when_paired_with_many_small_blocks(
    spark, monkeypatch
):
    # Sets 0-49 form one block; sets 50-79 are singleton blocks. Only sets 0 and 50 have identical shingles.
    shingles_expr = (
        "sequence(if(id = 50, 0, id) * 10, if(id = 50, 0, id) * 10 + 9) AS shingles"
    )
    signatures = spark.range(80).selectExpr(
        "id AS doc_id",
        "10L AS size",
        "0L AS spare",
        shingles_expr,
        "array(7L) signatures",
    )
    anchor_expr = "if(doc_id < 50, 0, doc_id) AS anchor"
    members = signatures.selectExpr(
        "doc_id",
        "size",
        "doc_id AS group",
        "7L AS signature",
        anchor_expr,
        "doc_id < 50 AS probes",
    )
    shuffled_row_counts = []
    original_map_groups = tiles.map_groups
    monkeypatch.setattr(
        tiles,
        "map_groups",
        lambda df, *args: shuffled_row_counts.append(df.count())
        or original_map_groups(df, *args),
    )
    with create_scratch_folder(spark) as scratch:
        assert_same_rows(
            tiles.links_by_tiles(
                members, signatures, SignatureScheme(), scratch, spanning=False
            ),
            [(0, 50, 1.0)],
        )
    assert shuffled_row_counts == [50 + 80]
