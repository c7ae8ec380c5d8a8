import pytest
from pyspark.sql import functions as F

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    run_sql,
    make_docs_with_invalid_ids,
)
from tests.support import assert_same_rows
from tillhouse.llm import exact_dedup
from tillhouse.llm.exact_dedup import HashIndex, drop_exact_duplicates, find_duplicates
from tillhouse.llm.statements import EXACT_COPY_GROUPS_SQL


@pytest.fixture
def docs(spark):
    duplicates = [
        generate_text(i % 90, 5).replace(" ", " \t"[: i % 3]) for i in range(200)
    ]
    return documents(spark, [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, *duplicates])


def test_keeps_longest_raw_text_and_breaks_ties_by_lowest_id(spark):
    result = find_duplicates(documents(spark, ["ab", "a b", "a\nb", "a b", "AB"])).drop(
        "text_sha256"
    )
    assert_same_rows(
        result,
        [
            (0, 1, 3, False),
            (1, 1, 3, True),
            (2, 1, 3, False),
            (3, 3, 1, True),
            (4, 4, 1, True),
        ],
    )


def test_hash_collisions_are_chained_without_merging_distinct_texts(
    spark, docs, tmp_path
):
    index = HashIndex(spark, str(tmp_path), key_bits=4).build(docs, bucket_capacity=1)
    assert index.table("buckets").agg(F.max("link")).first()[0] > 5
    assert_same_rows(index.groups(), run_sql(EXACT_COPY_GROUPS_SQL, documents=docs))


def test_index_splits_only_overflowing_buckets_and_finds_duplicates_of_new_texts(
    spark, docs, tmp_path
):
    index = HashIndex(spark, str(tmp_path)).build(docs, bucket_capacity=4)
    directory = index.table("directory").collect()
    entries = index.table("buckets").collect()
    global_depth = max(row.bits for row in directory)
    keys = {row.key for row in entries}
    assert sorted(row.slot for row in directory) == list(range(2**global_depth))
    assert len({row.bits for row in directory}) > 1

    def count_keys_with_prefix(slot: int, bits: int) -> int:
        return sum(key >> (62 - bits) == slot >> (global_depth - bits) for key in keys)

    assert all(
        count_keys_with_prefix(row.slot, row.bits)
        <= 4
        < count_keys_with_prefix(row.slot, row.bits - 1)
        for row in directory
    )
    assert {(row.key >> (62 - global_depth), row.bucket) for row in entries} <= {
        (row.slot, row.bucket) for row in directory
    }
    assert_same_rows(
        index.find(documents(spark, ["o n e", "unknown"])), [(0, 3), (1, None)]
    )


def test_hot_key_duplicates_are_preaggregated_into_few_runs(
    spark, tmp_path, no_broadcasts, monkeypatch, settings
):
    monkeypatch.setattr(exact_dedup, "_COPIES_PER_RUN", 500)
    settings({"spark.sql.adaptive.coalescePartitions.enabled": False})
    docs = documents(spark, ["the same" if i % 3 else f"text {i}" for i in range(3000)])
    index = HashIndex(spark, str(tmp_path)).build(docs)
    assert 1 < index.table("buckets").where("group_size = 2000").count() <= 4
    assert_same_rows(index.groups(), run_sql(EXACT_COPY_GROUPS_SQL, documents=docs))


def test_handles_invalid_ids_and_empty_input(spark):
    docs = make_docs_with_invalid_ids(spark)
    deduplicated = drop_exact_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert_same_rows(deduplicated.select("doc_id", "key"), [(1, "extra"), (2, "extra")])
    assert find_duplicates(documents(spark, [])).isEmpty()
