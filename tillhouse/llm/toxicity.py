"""Toxicity classifier trained with positive-unlabelled (PU) learning, so no clean examples are needed.

A known fraction of the unlabelled text (the class prior) is toxic, so the loss on clean text can be estimated
as the loss on unlabelled text minus the prior times the loss on toxic text. The estimate turns negative when
the model overfits, which the non-negative correction prevents (Kiryo et al., "Positive-Unlabeled
Learning with Non-Negative Risk Estimator", 2017).
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, isnotnull, log, when

from tillhouse.llm.arrays import GOLDEN_GAMMA, Lists
from tillhouse.llm.corpus import deduplicate_by_id, sample, text_or_empty, filter_by_ids
from tillhouse.llm.exact_dedup import compute_digests
from tillhouse.llm.jaccard import find_near_duplicate_groups
from tillhouse.llm.key_counts import count_keys
from tillhouse.llm.tasks import repartition_if_small, apply_text_udf
from tillhouse.llm.words import ALPHANUMERIC, Words
from tillhouse.operators.identity import connected_components
from tillhouse.operators.joins import lookup_join
from tillhouse.sources.files import TemporaryFolder
from tillhouse.sources.scratch import materialize, create_scratch_folder

_STEM_BYTES = (4, 5, 6, 7, 8)
_SIEVE_BITS = 18
_MAX_TOXIC, _MAX_UNLABELLED = 10_000, 50_000
# Minimum posterior probability of toxicity and minimum log-likelihood ratio for a feature to be selected as a cue.
_MIN_POSTERIOR, _MIN_EVIDENCE = 0.4, 5.0
# L2 penalties: weights shrink towards 0 (in units of one example's loss), and the bias towards the prior's log odds.
_WEIGHT_DECAY, _BIAS_DECAY = 0.001, 0.05


def _extract_features(texts: pa.Array) -> Lists:
    """Hash each word and its short byte prefixes, which act as stems shared by its inflected forms."""
    words = Words.of(texts, ALPHANUMERIC, lower=True)
    stems = [
        words.hash_spans(words.starts, np.minimum(words.ends, words.starts + size))
        for size in _STEM_BYTES
    ]
    features = Lists(
        np.column_stack([words.hashes.values * GOLDEN_GAMMA, *stems]).ravel(),
        words.bounds * (1 + len(stems)),
    )
    return features.where(
        np.greater_equal.outer(words.ends - words.starts, [0, *_STEM_BYTES]).ravel()
    )


def _encode_occurrence_counts(features: Lists) -> Lists:
    """Deduplicate each text's features, encoding second and third occurrences as separate features."""
    sorted_features, is_first = features.sorted()
    positions = np.arange(len(is_first), dtype=np.uint64)
    occurrence_indices = positions - np.maximum.accumulate(positions * is_first)
    return Lists(
        sorted_features.values ^ occurrence_indices, sorted_features.bounds
    ).where(occurrence_indices < 3)


def _match_cues(texts: pa.Array, cues: np.ndarray) -> Lists:
    """Return each text's matches as indices into the sorted feature hashes `cues`, without length normalisation."""
    prefilter = np.zeros(1 << _SIEVE_BITS, bool)
    shift = np.uint64(64 - _SIEVE_BITS)
    prefilter[cues >> shift] = True
    features = _extract_features(texts)
    candidates = _encode_occurrence_counts(
        features.where(prefilter[(features.values >> shift).view(np.int64)])
    )
    cue_indices = np.searchsorted(cues, candidates.values)
    is_match = np.searchsorted(cues, candidates.values, "right") > cue_indices
    return Lists(cue_indices.astype(np.int32), candidates.bounds).where(is_match)


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


def _log_odds(probability: float) -> float:
    return float(np.log((probability + 1e-9) / (1 - probability + 1e-9)))


def _predict_scores(cue_indices: Lists, weights: np.ndarray, bias: float) -> np.ndarray:
    return _sigmoid(
        bias
        + np.bincount(
            cue_indices.owners, weights[cue_indices.values], len(cue_indices.sizes)
        )
    )


@dataclass(frozen=True)
class ToxicityModel:
    """Logistic model with one binary feature for each of the selected feature hashes in `cues`."""

    cues: np.ndarray
    weights: np.ndarray
    bias: float

    def column(self, spark: SparkSession) -> Column:
        """Return a column scoring `text` from 0 to 1. Text with no cues, including null or empty text, scores lowest."""
        cues = self.cues
        weights = self.weights
        bias = self.bias
        return apply_text_udf(
            spark,
            lambda texts: pa.array(
                _predict_scores(_match_cues(texts, cues), weights, bias)
            ),
            "double",
        )


def fit_non_negative(
    toxic: Lists,
    unlabelled: Lists,
    num_cues: int,
    prior: float,
    num_steps: int = 400,
    learning_rate: float = 0.1,
) -> tuple[np.ndarray, float]:
    """Fit weights and a bias with Adam, minimising the non-negative risk under the sigmoid loss.

    While the estimated risk on clean text is negative, each step ascends that term instead of descending the
    total risk. Weights are clipped at zero, so padding a toxic text cannot make it look clean.
    """
    features = Lists.concatenate([toxic, unlabelled]).ending_with(num_cues)
    row_indices = features.owners
    sample_sizes = [len(toxic.sizes), len(unlabelled.sizes)]
    toxic_coefs = np.repeat([prior / sample_sizes[0], 0], sample_sizes)
    clean_coefs = np.repeat(
        [-prior / sample_sizes[0], 1 / sample_sizes[1]], sample_sizes
    )
    initial_weights = np.append(np.zeros(num_cues), _log_odds(prior))
    decay = np.append(np.full(num_cues, _WEIGHT_DECAY * toxic_coefs[0]), _BIAS_DECAY)
    weights = initial_weights.copy()
    first_moment = np.zeros_like(initial_weights)
    second_moment = np.zeros_like(initial_weights)
    for step in range(1, num_steps + 1):
        scores = _sigmoid(np.bincount(row_indices, weights[features.values]))
        logit_grads = (
            (clean_coefs - toxic_coefs if clean_coefs @ scores >= 0 else -clean_coefs)
            * scores
            * (1 - scores)
        )
        gradient = np.bincount(features.values, logit_grads[row_indices]) + decay * (
            weights - initial_weights
        )
        first_moment += max(1 / step, 0.1) * (gradient - first_moment)
        second_moment += max(1 / step, 0.01) * (gradient**2 - second_moment)
        weights -= (
            learning_rate
            * (1 - step / num_steps)
            * first_moment
            / (np.sqrt(second_moment) + 1e-12)
        )
        weights[:-1] = np.maximum(weights[:-1], 0)
    return weights[:-1], float(weights[-1])


def _select_cues(toxic: DataFrame, unlabelled: DataFrame, prior: float) -> np.ndarray:
    """Select all features that are significantly overrepresented in toxic texts, using a likelihood-ratio test."""

    def count_doc_frequencies(texts: DataFrame, count_col: str) -> DataFrame:
        return count_keys(
            texts,
            lambda chunk: _encode_occurrence_counts(_extract_features(chunk)).values,
        ).withColumnRenamed("count", count_col)

    counts = (
        count_doc_frequencies(toxic, "toxic")
        .join(count_doc_frequencies(unlabelled, "unlabelled"), "key", "left")
        .fillna(0)
    )
    expected = (col("unlabelled") + 1) * toxic.count() / unlabelled.count()
    lift = col("toxic") / expected
    log_likelihood_ratio = col("toxic") * log(lift) - col("toxic") + expected
    selected = counts.where(
        (lift * prior >= _MIN_POSTERIOR)
        & (lift > 1)
        & (log_likelihood_ratio >= _MIN_EVIDENCE)
    )
    return np.sort(selected.select("key").toArrow()["key"].to_numpy().view(np.uint64))


def _find_duplicate_groups(docs: DataFrame, scratch: TemporaryFolder) -> DataFrame:
    """Map each `doc_id` to a `group`: the smallest id connected to it through near duplicates or whitespace variants."""
    near_duplicates = find_near_duplicate_groups(docs).select("doc_id", "component_id")
    # Whitespace inside words changes the shingles, so one digest can connect several near-duplicate groups.
    digest_components = materialize(
        compute_digests(docs)
        .join(near_duplicates, "doc_id")
        .select("digest", "component_id")
        .distinct(),
        scratch,
    )
    digest_stats = digest_components.groupBy("digest").agg(
        F.min("component_id").alias("least"), count("*").alias("groups")
    )
    edges = lookup_join(
        digest_components, digest_stats.where(col("groups") > 1), ["digest"], "inner"
    ).select("component_id", "least")
    doc_groups = lookup_join(
        near_duplicates,
        connected_components(edges).toDF("component_id", "group"),
        ["component_id"],
    )
    return doc_groups.select("doc_id", coalesce("group", "component_id").alias("group"))


def _deduplicate_docs(docs: DataFrame, scratch: TemporaryFolder) -> DataFrame:
    docs = deduplicate_by_id(docs.select("doc_id", "text"))
    representative_ids = (
        _find_duplicate_groups(docs, scratch)
        .groupBy("group")
        .agg(F.min("doc_id").alias("doc_id"))
    )
    return filter_by_ids(docs, materialize(representative_ids, scratch))


def _fit(
    toxic: DataFrame,
    unlabelled: DataFrame,
    prior: float,
    max_toxic: int = _MAX_TOXIC,
    max_unlabelled: int = _MAX_UNLABELLED,
) -> ToxicityModel:
    """Fit the model on documents already deduplicated by id and content. See `train`."""
    spark = toxic.sparkSession
    with create_scratch_folder(spark) as scratch:
        samples = [
            materialize(
                sample(docs, max_docs).select(text_or_empty().alias("text")), scratch
            )
            for docs, max_docs in ((toxic, max_toxic), (unlabelled, max_unlabelled))
        ]
        if not 0 < prior < 1 or any(sample_df.isEmpty() for sample_df in samples):
            return ToxicityModel(np.empty(0, np.uint64), np.empty(0), _log_odds(prior))
        cues = _select_cues(*samples, prior)
        cue_indices = apply_text_udf(
            spark, lambda texts: _match_cues(texts, cues).to_arrow(), "array<int>"
        )
        features = [
            Lists.from_arrow(
                sample_df.select(cue_indices).toArrow()[0].combine_chunks()
            )
            for sample_df in samples
        ]
    return ToxicityModel(cues, *fit_non_negative(*features, len(cues), prior))


def train(
    toxic: DataFrame,
    unlabelled: DataFrame,
    prior: float,
    max_toxic: int = _MAX_TOXIC,
    max_unlabelled: int = _MAX_UNLABELLED,
) -> ToxicityModel:
    """Train on the full text of at most `max_toxic` toxic and `max_unlabelled` unlabelled documents, sampled by id.

    Whitespace variants and near duplicates are deduplicated before sampling, keeping the smallest id, so they
    neither dominate the sample nor make their ordinary words look toxic. `prior` is the fraction of duplicate
    groups in `unlabelled` that are toxic, and ids are handled by `corpus.deduplicate_by_id`. Every significant
    feature becomes a cue, and only each text's matched cues are collected to the driver. If either input is
    empty, or the prior is 0 or 1, every text scores approximately the prior.
    """
    with create_scratch_folder(toxic.sparkSession) as scratch:
        toxic, unlabelled = (
            _deduplicate_docs(docs, scratch) for docs in (toxic, unlabelled)
        )
        return _fit(toxic, unlabelled, prior, max_toxic, max_unlabelled)


def train_from_labels(
    docs: DataFrame, labels: DataFrame, **limits: int
) -> ToxicityModel:
    """Train with documents whose `toxic` label is 1 as positives and all of `docs` as unlabelled. See `train`.

    Labels of 0 are used only to estimate the prior, which also counts each duplicate group once. Null labels
    are ignored, and a group with several labels takes the maximum. A toxic group is represented by a document
    labelled toxic, because its near duplicates may lack the words that make it toxic.
    """
    docs = deduplicate_by_id(docs.select("doc_id", "text"))
    doc_labels = (
        labels.where(isnotnull("toxic"))
        .groupBy("doc_id")
        .agg(F.max(col("toxic") == 1).alias("toxic"))
    )
    representative_id = coalesce(
        F.min(when(col("toxic"), col("doc_id"))), F.min("doc_id")
    )
    with create_scratch_folder(docs.sparkSession) as scratch:
        doc_groups = _find_duplicate_groups(docs, scratch).join(
            doc_labels, "doc_id", "left"
        )
        groups = doc_groups.groupBy("group").agg(
            representative_id.alias("doc_id"), F.max("toxic").alias("toxic")
        )
        groups = materialize(groups, scratch)
        prior = groups.agg(avg(col("toxic").cast("int"))).first()[0] or 0.0
        return _fit(
            filter_by_ids(docs, groups.where("toxic")),
            filter_by_ids(docs, groups),
            prior,
            **limits,
        )


def score(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return `doc_id` and the toxicity `score` of the full text for each row.

    Rows are scored independently, so null and duplicate ids pass through. Other columns are ignored, and
    empty input produces empty output.
    """
    return repartition_if_small(docs.select("doc_id", "text")).select(
        "doc_id", model.column(docs.sparkSession).alias("score")
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Keep the rows that score below `threshold`, preserving all columns. Does not shuffle."""
    return docs.where(model.column(docs.sparkSession) < threshold)
