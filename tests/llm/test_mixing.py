import numpy as np
import pytest
from pyspark.errors import PySparkException

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    make_docs_with_invalid_ids,
    split_words,
)
from tests.support import assert_same_rows, collect_sorted_rows
from tillhouse.llm.mixing import plan_mixture, assign_schedules_round_robin
from tillhouse.sources.literals import create_literal_df


def make_corpus(spark, **doc_counts_by_source: int):
    """Create the given number of ten-word documents for each source."""
    sources = [
        source for source, count in doc_counts_by_source.items() for _ in range(count)
    ]
    return documents(
        spark,
        [
            {"doc_id": i, "source": source, "text": generate_text(i, 10)}
            for i, source in enumerate(sources)
        ],
    )


def make_schedules(spark, **schedules_by_source):
    return create_literal_df(
        spark, schedules_by_source.items(), "source string, schedule array<double>"
    )


def test_assigns_schedules_round_robin_in_code_point_order_with_nulls_last(spark):
    docs = documents(
        spark, [{"source": source} for source in ["a", None, "🙂", "Z", "～", "", "a"]]
    )
    result = dict(assign_schedules_round_robin(docs, [[3], [1], [2]]).collect())
    assert result == {"": [3], "Z": [1], "a": [2], "～": [3], "🙂": [1], None: [2]}


def test_redistributes_shortfall_from_small_sources(spark):
    """With a 1,800-word budget, `a` would get 900 and then `b` 533, but they are capped at 2 x 100 and 2 x 200."""
    docs = make_corpus(spark, a=10, b=20, c=80, unlisted=5, unwanted=5)
    planned_docs = plan_mixture(
        docs,
        make_schedules(spark, a=[2, 4], b=[1], c=[1, 3, 1], unwanted=[0]),
        ratio=1.5,
    ).documents
    expected = [(100, 200.0, 200), (200, 400.0, 400), (800, 1200.0, 1200), (50, 0.0, 0)]
    assert_same_rows(
        planned_docs.groupBy("source_size", "target").sum("taken"), expected
    )
    assert {row.taken for row in planned_docs.where("source_size = 800").collect()} == {
        10,
        20,
    }


def test_training_order_follows_schedules_regardless_of_partitioning(spark):
    docs = make_corpus(spark, early=1000, late=1000)
    schedules = make_schedules(spark, early=[2, 0, 0], late=[0, 2, 2])
    mixture = plan_mixture(docs, schedules)
    ordered_docs = mixture.in_training_order(docs)
    is_early = np.array([row.source == "early" for row in ordered_docs.collect()])
    assert ordered_docs.columns == docs.columns
    assert is_early.reshape(10, 200).mean(axis=1) == pytest.approx(
        [0.9, 0.7, 0.5, 0.3, 0.1, 0, 0, 0, 0, 0], abs=0.006
    )
    assert collect_sorted_rows(mixture.documents) == collect_sorted_rows(
        plan_mixture(docs.repartition(5), schedules).documents
    )


def test_counts_words_in_edge_case_texts_and_skips_texts_without_words(
    spark, no_broadcasts
):
    docs = documents(spark, EDGE_CASE_TEXTS)
    planned_docs = plan_mixture(
        docs, assign_schedules_round_robin(docs, [[1]]), ratio=5
    ).documents
    word_counts = [len(split_words(text)) for text in EDGE_CASE_TEXTS]
    assert_same_rows(
        planned_docs.select("doc_id", "size", "taken"),
        [(i, size, 2 * size) for i, size in enumerate(word_counts)],
    )


def test_handles_invalid_ids_and_empty_input(spark):
    for docs, expected in [
        (make_docs_with_invalid_ids(spark), [(1,), (2,)]),
        (documents(spark, []), []),
    ]:
        mixture = plan_mixture(docs, assign_schedules_round_robin(docs, [[1]]))
        assert_same_rows(mixture.in_training_order(docs).select("doc_id"), expected)


def test_rejects_negative_weight(spark):
    with pytest.raises(PySparkException, match="negative"):
        plan_mixture(make_corpus(spark, a=1), make_schedules(spark, a=[1, -1]))
