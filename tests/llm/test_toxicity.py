"""Test the toxicity classifier, using "zorg" and "blux" as placeholders for toxic words."""

import random

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    make_docs_with_invalid_ids,
)
from tests.support import assert_same_rows
from tillhouse.llm import toxicity
from tillhouse.llm.arrays import Lists, sizes_to_offsets
from tillhouse.llm.corpus import SCHEMAS
from tillhouse.sources.literals import create_literal_df

TOXIC_WORDS = ["Zorg!", "zorgish", "blux", "BLUXED,"]


def labels(spark, pairs):
    return create_literal_df(
        spark,
        [{"doc_id": doc_id, "toxic": toxic} for doc_id, toxic in pairs],
        SCHEMAS["labels"],
    )


@pytest.fixture(scope="module")
def model(spark):
    """Train a model on a corpus that is 20% toxic, with only a third of the toxic texts labelled."""
    docs_df = documents(
        spark,
        [
            f"{generate_text(n, 40)} {'' if n % 5 else TOXIC_WORDS[n // 5 % 4]}"
            for n in range(1500)
        ],
    )
    return toxicity.train(
        docs_df.where("doc_id % 15 = 0"), docs_df, prior=0.2, max_unlabelled=1200
    )


def test_drop_toxic_detects_unseen_toxicity_at_any_position_and_keeps_clean_texts(
    spark, model
):
    clean_texts = EDGE_CASE_TEXTS + [
        generate_text(-seed, 200) for seed in range(1, 100)
    ]
    docs_df = documents(
        spark,
        [
            *clean_texts,
            "zorg",
            f"{generate_text('new', 30)} bluxing",
            f"{LONG_TEXT} zorgish",
        ],
    )
    filtered_df = toxicity.drop_toxic(docs_df, model)
    assert filtered_df.columns == docs_df.columns
    assert sorted(row.doc_id for row in filtered_df.select("doc_id").collect()) == list(
        range(len(clean_texts))
    )


def test_near_duplicates_of_toxic_text_do_not_skew_model(spark):
    """The near-duplicates add a word or insert spaces within words, and would dominate the sample without deduplication."""
    toxic_text = f"{generate_text('flood', 2500)} zorg"
    texts = [
        f"{generate_text(n, 40)} {'' if n % 5 else TOXIC_WORDS[n // 5 % 4]}"
        for n in range(1500)
    ] + [toxic_text]
    suffix_variants = [f"{toxic_text} {n}" for n in range(300)]
    whitespace_variants = [
        " ".join(
            toxic_text[start : start + step]
            for start in range(0, len(toxic_text), step)
        )
        for step in range(20, 60)
    ]

    def train_model(texts):
        label_pairs = [(n, int(n % 5 == 0)) for n in range(0, 1500, 3)] + [
            (n, 1) for n in range(1500, len(texts))
        ]
        return toxicity.train_from_labels(
            documents(spark, texts), labels(spark, label_pairs), max_toxic=150
        )

    model_with_duplicates = train_model(texts + suffix_variants + whitespace_variants)
    holdout_df = documents(
        spark,
        [
            f"{generate_text(f'unseen {n}', 40)} {TOXIC_WORDS[n % 4] if n >= 100 else ''}"
            for n in range(200)
        ],
    )
    retained_ids = [
        row.doc_id
        for row in toxicity.drop_toxic(holdout_df, model_with_duplicates)
        .select("doc_id")
        .collect()
    ]
    assert (
        sum(n < 100 for n in retained_ids),
        sum(n >= 100 for n in retained_ids),
    ) == (100, 0)
    baseline_model = train_model(texts)
    assert np.array_equal(
        model_with_duplicates.cues, baseline_model.cues
    ) and model_with_duplicates.bias == pytest.approx(baseline_model.bias, abs=0.01)


def test_duplicate_group_counts_once_in_prior_and_prefers_labelled_positive(
    spark, monkeypatch
):
    monkeypatch.setattr(
        toxicity,
        "_fit",
        lambda toxic_df, unlabelled_df, prior: (
            toxic_df.collect(),
            unlabelled_df.collect(),
            prior,
        ),
    )
    text = generate_text(1, 200)
    other_text = generate_text(2, 200)
    docs_df = documents(
        spark,
        [
            text,
            f"{text} zorg",
            f"{text} blux",
            other_text,
            other_text.replace(" ", ""),
            "a",
            "b",
            "c",
        ],
    )
    toxic_rows, unlabelled_rows, prior = toxicity.train_from_labels(
        docs_df, labels(spark, enumerate([0, 1, 1, 0, 0, 0, 0]))
    )
    assert [row.doc_id for row in toxic_rows] == [1] and prior == 0.25
    assert sorted(row.doc_id for row in unlabelled_rows) == [1, 3, 5, 6, 7]


def test_feature_selection_keeps_all_predictive_words_in_large_vocabulary(spark):
    """Each of the 5,000 synthetic toxic words appears in 20 distinct toxic texts."""
    toxic_vocabulary = [f"{n:04}zorg" for n in range(5000)]
    rng = random.Random(0)
    permutations = [
        rng.sample(toxic_vocabulary, len(toxic_vocabulary)) for _ in range(20)
    ]
    toxic_texts = [
        " ".join(words[offset::10]) for words in permutations for offset in range(10)
    ]
    docs_df = documents(spark, toxic_texts + [generate_text(n, 40) for n in range(800)])
    trained_model = toxicity.train(docs_df.where("doc_id < 200"), docs_df, prior=0.2)
    assert np.count_nonzero(
        toxicity._match_cues(pa.array(toxic_vocabulary), trained_model.cues).sizes
    ) == len(toxic_vocabulary)


def test_non_negative_risk_correction_prevents_overfitting():
    """Each positive has a unique feature absent from the unlabelled texts, so the uncorrected risk would go negative."""
    toxic_features = Lists(np.arange(50), np.arange(51))
    unlabelled_features = Lists(np.empty(0, int), sizes_to_offsets([0] * 500))
    weights, bias = toxicity.fit_non_negative(
        toxic_features, unlabelled_features, 50, prior=0.3
    )
    unlabelled_score = 1 / (1 + np.exp(-bias))
    toxic_scores = 1 / (1 + np.exp(-bias - weights))
    assert unlabelled_score - 0.3 * toxic_scores.mean() > -0.01


def test_scores_every_row_and_handles_empty_input(spark, model):
    docs_df = make_docs_with_invalid_ids(spark)
    assert_same_rows(
        toxicity.score(docs_df, model).where("score BETWEEN 0 AND 0.5").drop("score"),
        docs_df.select("doc_id"),
    )
    assert toxicity.score(documents(spark, []), model).isEmpty()


@pytest.mark.parametrize(
    ("pairs", "low", "high"),
    [
        ([], 0, 0.01),
        ([(1, 1), (1, 0), (2, None)], 0.99, 1),
        ([(1, 1), (2, 0), (None, 1), (9, 1)], 0.01, 0.99),
    ],
)
def test_missing_or_invalid_labels_produce_scores_near_prior(spark, pairs, low, high):
    docs_df = make_docs_with_invalid_ids(spark)
    trained_model = toxicity.train_from_labels(docs_df, labels(spark, pairs))
    scores = {row.score for row in toxicity.score(docs_df, trained_model).collect()}
    assert len(scores) == 1 and low <= scores.pop() <= high
