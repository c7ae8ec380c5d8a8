"""Tests for the built-in queries and the pipeline on the sample corpus."""

from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from math import ceil
from pathlib import Path

import numpy as np
import pandas as pd
import pytest

import corpus_pipeline
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    run_sql,
    make_docs_with_invalid_ids,
)
from tests.support import assert_same_rows
from tillhouse.llm import queries, statements
from tillhouse.sources.scratch import materialize

QUERIES = [
    corpus_pipeline.run,
    queries.near_copy_groups,
    queries.language_model_scores,
    queries.packed_sequences,
    queries.quality_verdicts,
    queries.curriculum_mix,
    queries.archived_pages,
    queries.exact_copy_groups,
    queries.toxicity_scores,
    queries.license_findings,
    queries.language_predictions,
]


def run_all_queries(spark, data_dir: str):
    """Run all queries concurrently and return a function that looks up a query's result.

    Running these small jobs sequentially would leave most cores idle.
    """
    with ThreadPoolExecutor(3) as pool:
        futures = {
            query: pool.submit(
                lambda query_fn: query_fn(spark, data_dir).toArrow(), query
            )
            for query in QUERIES
        }
    return lambda query: futures[query].result()


@pytest.fixture(scope="module")
def result_of(spark, medium_shop):
    return run_all_queries(spark, medium_shop)


@pytest.fixture(scope="module")
def with_truth(result_of, medium_shop):
    """Return a function that joins a query's result to the documents and ground-truth labels."""
    docs, labels = (
        pd.read_parquet(f"{medium_shop}/{name}.parquet")
        for name in ("documents", "labels")
    )

    def join_ground_truth(query) -> pd.DataFrame:
        result = result_of(query).to_pandas()
        assert sorted(result.doc_id) == sorted(docs.doc_id)
        return result.merge(docs).merge(labels, how="left")

    return join_ground_truth


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.language_model_scores, statements.UNIGRAM_SCORES_SQL),
        (queries.near_copy_groups, statements.NEAR_COPY_GROUPS_SQL),
        (queries.archived_pages, statements.ARCHIVED_PAGES_SQL),
        (queries.exact_copy_groups, statements.EXACT_COPY_GROUPS_SQL),
    ],
    ids=["word frequencies", "near copies", "archives", "exact copies"],
)
def test_query_matches_reference_sql(result_of, medium_shop, query, statement):
    expected = run_sql(
        statement,
        **{
            name: Path(medium_shop, f"{name}.parquet")
            for name in ("documents", "pages")
        },
    )
    assert_same_rows(result_of(query).select(expected.column_names), expected)


def test_packing_is_within_one_percent_of_lower_bound(result_of):
    pieces = result_of(queries.packed_sequences).to_pandas()
    assert pieces.sequence_id.nunique() <= 1.01 * ceil(pieces.length.sum() / 2048)


def test_quality_cascade_keeps_high_quality_and_drops_low_quality_docs(with_truth):
    result = with_truth(queries.quality_verdicts)
    keep_rate = result[~result.base_failed].groupby("quality").kept.mean()
    assert (
        keep_rate[1] > 0.98
        and keep_rate[0] < 0.1
        and not result[result.base_failed].kept.any()
    )


def test_mixture_meets_source_targets_within_half_a_document(with_truth):
    result = with_truth(queries.curriculum_mix)
    source_stats = result.groupby("source").agg(
        {"target": "max", "taken": "sum", "size": "max"}
    )
    assert source_stats.target.sum() == pytest.approx(1.5 * result["size"].sum())
    assert (
        (source_stats.taken - source_stats.target).abs() <= source_stats["size"] / 2
    ).all()
    assert (
        result.taken <= 2 * result["size"]
    ).all() and result.first_position.dropna().is_monotonic_increasing


def test_toxicity_recall_and_false_positive_rate_on_held_out_docs(with_truth):
    result = with_truth(queries.toxicity_scores)
    positive_rate = result[result.held_out].groupby("toxic").predicted.mean()
    assert positive_rate[1] >= 0.6 and positive_rate[0] <= 0.03


def test_license_detection_has_no_false_positives_or_negatives(with_truth):
    result = with_truth(queries.license_findings)
    assert (
        (result.labels != "")
        == result.text.str.contains("License|rights reserved", case=False)
    ).all()


def test_language_accuracy_on_held_out_docs(with_truth):
    result = with_truth(queries.language_predictions)
    assert (result.lang_pred == result.lang)[result.held_out].mean() > 0.99


def test_pipeline_packs_deduplicated_non_toxic_docs_at_most_twice(
    result_of, with_truth
):
    pieces = result_of(corpus_pipeline.run).to_pandas()
    doc_counts = Counter(pieces.doc_id[pieces.piece == 0])
    toxicity_scores = with_truth(queries.toxicity_scores)
    groups = with_truth(queries.near_copy_groups)
    assert len(doc_counts) > 500 and set(doc_counts.values()) == {1, 2}
    assert not toxicity_scores[toxicity_scores.doc_id.isin(doc_counts)].predicted.any()
    assert groups[groups.doc_id.isin(doc_counts)].component_id.is_unique
    assert pieces.groupby("sequence_id").length.sum().max() <= 2048


def test_results_are_unchanged_after_shuffle_output_loss(
    spark, medium_shop, result_of, lost_shuffles
):
    get_rerun_result = run_all_queries(spark, medium_shop)
    for query in QUERIES:
        # The pipeline packs by range-partitioned files, and Spark resamples the partition bounds on every run.
        nondeterministic_columns = (
            ["sequence_id", "offset"] if query is corpus_pipeline.run else []
        )
        assert_same_rows(
            get_rerun_result(query).drop_columns(nondeterministic_columns),
            result_of(query).drop_columns(nondeterministic_columns),
        )


def collect_ids_by_stage(spark, docs, data_dir: str) -> list[list]:
    input_columns, ids_by_stage = docs.columns, []
    for _, stage in corpus_pipeline.STAGES:
        assert docs.columns == input_columns
        docs = materialize(stage(spark, docs, data_dir))
        ids_by_stage.append([row.doc_id for row in docs.select("doc_id").collect()])
    return ids_by_stage


def test_each_stage_handles_edge_case_rows(spark, medium_shop):
    # The toxic text is synthetic test data.
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(7, 90),
        generate_text(7, 90) + " ",
        generate_text(7, 91),
        "you stupid worthless idiot",
    ]
    docs = documents(
        spark, [{"doc_id": 10 + i, "text": text} for i, text in enumerate(texts)]
    )
    non_toxic_ids, exact_dedup_ids, near_dedup_ids, mixed_ids, packed_ids = (
        collect_ids_by_stage(
            spark, docs.union(make_docs_with_invalid_ids(spark)), medium_shop
        )
    )
    assert Counter(non_toxic_ids) == Counter([1, 1, 2, 2, None, None, *range(10, 23)])
    assert sorted(exact_dedup_ids) == [1, 2, *range(12, 20), 21, 22]
    assert sorted(near_dedup_ids) == [1, 2, *range(12, 20), 21]
    assert set(mixed_ids) == set(packed_ids) == set(near_dedup_ids) - {12}


def test_each_stage_handles_empty_input(spark, medium_shop):
    assert collect_ids_by_stage(spark, documents(spark, []), medium_shop) == [[]] * 5
