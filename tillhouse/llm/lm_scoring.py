"""Score documents with a causal self-attention language model trained on the corpus itself.

The model uses a class-based softmax: a token's probability is P(class | context) * P(token | class),
with the second factor estimated from training counts (Goodman, "Classes for Fast Maximum Entropy
Training", 2001). This gives a normalized distribution over the whole vocabulary at a fraction of the
cost of a full softmax, making it feasible to train on and score every token of the corpus on CPUs.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tillhouse.llm.arrays import Lists
from tillhouse.llm.attention import (
    IGNORE_INDEX,
    Architecture,
    ForwardPass,
    RmsProp,
    split_into_windows,
)
from tillhouse.llm.corpus import text_or_empty, hash_to_uniform
from tillhouse.llm.subwords import broadcast_encoder
from tillhouse.llm.tasks import (
    Batches,
    iter_batch_slices,
    map_batches,
    repartition_if_small,
    sum_over_partitions,
)
from tillhouse.sources.scratch import materialize

_SMOOTHING = 0.1
# Smaller batches give training more steps at the same cost; scoring is faster with larger ones.
_TRAINING_WINDOWS, _SCORING_WINDOWS = 110, 250


@dataclass(frozen=True)
class Subwords:
    """A tokenized corpus, where `rows` holds `doc_id` and the packed token `ids`.

    Each document is terminated by `end_id`, the first id after the vocabulary.
    """

    rows: DataFrame
    end_id: int

    def where(self, condition) -> "Subwords":
        return Subwords(self.rows.where(condition), self.end_id)


def _unpack_token_ids(batch: pa.RecordBatch, end_id: int) -> Lists:
    return Lists.from_binary(batch["ids"], np.min_scalar_type(end_id))


def encode_subwords(docs: DataFrame, tokenizer_path: str | None = None) -> Subwords:
    """Tokenize each row's full `text` once, for both training and scoring. Null text is treated as empty."""
    encoder = broadcast_encoder(docs.sparkSession, tokenizer_path)
    end_id = encoder.value.vocabulary_size

    def encode_batches(batches: Batches) -> Batches:
        for batch in iter_batch_slices(batches):
            token_ids, bounds = encoder.value.encode(batch["text"]).ending_with(end_id)
            packed_ids = Lists(
                token_ids.astype(np.min_scalar_type(end_id)), bounds
            ).to_binary()
            yield pa.record_batch({"doc_id": batch["doc_id"], "ids": packed_ids})

    texts = repartition_if_small(
        docs.select(col("doc_id").cast("long"), text_or_empty().alias("text"))
    )
    return Subwords(
        materialize(map_batches(texts, encode_batches, "doc_id long, ids binary")),
        end_id,
    )


@dataclass(frozen=True)
class LanguageModel:
    """Network weights, plus the embedding row, class and log10 within-class probability of each token id."""

    architecture: Architecture
    weights: np.ndarray
    rows: np.ndarray
    classes: np.ndarray
    log10_shares: np.ndarray

    @classmethod
    def from_counts(
        cls, counts: np.ndarray, architecture: Architecture, seed: int = 0
    ) -> "LanguageModel":
        """Initialize an untrained model that predicts the smoothed token frequencies.

        Tokens are sorted by frequency and split into contiguous classes, each taking an equal share of
        the remaining probability mass.
        """
        if architecture.embedded is None:
            architecture = replace(architecture, embedded=int(np.count_nonzero(counts)))
        order = np.argsort(-counts, kind="stable")
        smoothed = counts + _SMOOTHING
        ranks = np.argsort(order)
        cumulative = np.concatenate([[0], smoothed[order].cumsum()])
        class_starts = [0]
        for remaining_classes in range(architecture.classes, 1, -1):
            cutoff = (
                cumulative[class_starts[-1]]
                + (cumulative[-1] - cumulative[class_starts[-1]]) / remaining_classes
            )
            class_starts.append(min(np.searchsorted(cumulative, cutoff), len(counts)))
        classes = np.searchsorted(class_starts, ranks, "right") - 1
        class_totals = np.bincount(classes, smoothed, architecture.classes)
        weights = architecture.initial_weights(class_totals / class_totals.sum(), seed)
        rows = np.minimum(ranks, architecture.embedded).astype(np.int32)
        return cls(
            architecture,
            weights,
            rows,
            classes.astype(np.int16),
            np.log10(smoothed / class_totals[classes]),
        )

    def _windows(
        self, token_ids: Lists, overlap: int, shuffle: bool
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the document index, inputs and targets of each context window."""
        window = self.architecture.window
        splits = np.array(split_into_windows(token_ids, window, overlap))
        doc_indices, starts, already_scored = (
            np.random.default_rng(0).permutation(splits, axis=1) if shuffle else splits
        )
        inputs = np.pad(self.rows[token_ids.values], (1, window))
        inputs[token_ids.bounds] = self.architecture.start_row
        targets = sliding_window_view(
            np.pad(self.classes[token_ids.values], (0, window)), window
        )[starts]
        targets[already_scored > 0, :overlap] = IGNORE_INDEX
        remaining = token_ids.bounds[doc_indices + 1] - starts
        partial = np.flatnonzero(remaining < window)
        targets[partial] = np.where(
            np.arange(window) < remaining[partial, None], targets[partial], IGNORE_INDEX
        )
        return doc_indices, sliding_window_view(inputs, window)[starts], targets

    def passes(
        self, token_ids: Lists, overlap: int, training: bool = False
    ) -> Iterator[tuple[np.ndarray, ForwardPass]]:
        """Yield the document indices and the forward pass for each mini-batch of windows."""
        doc_indices, inputs, targets = self._windows(
            token_ids, overlap, shuffle=training
        )
        weights = self.architecture.named(self.weights)
        batch_size = _TRAINING_WINDOWS if training else _SCORING_WINDOWS
        for start in range(0, len(doc_indices), batch_size):
            batch = slice(start, start + batch_size)
            yield doc_indices[batch], ForwardPass(
                self.architecture, weights, inputs[batch], targets[batch]
            )

    def log10_probabilities(self, token_ids: Lists, overlap: int) -> np.ndarray:
        scores = np.array(
            [
                self.log10_shares[token_ids.at(index)].sum()
                for index in range(len(token_ids.sizes))
            ]
        )
        for doc_indices, forward in self.passes(token_ids, overlap):
            np.add.at(
                scores,
                doc_indices,
                forward.log10_probabilities().sum(axis=1, dtype=np.float64),
            )
        return scores


def _train_round(
    model: LanguageModel, corpus: Subwords, learning_rate: float
) -> LanguageModel:
    """Train a model replica on each partition, then average the replicas weighted by token count."""
    end_id = corpus.end_id

    def train_partition(batches: Batches) -> np.ndarray:
        replica = replace(model, weights=model.weights.copy())
        num_tokens = 0
        optimizer = RmsProp(replica.weights, learning_rate)
        for batch in batches:
            token_ids = _unpack_token_ids(batch, end_id)
            num_tokens += len(token_ids.values)
            for _, forward in replica.passes(token_ids, overlap=0, training=True):
                optimizer.step(*forward.sparse_gradient())
        # Return weight deltas: they are zero for embeddings this partition never saw, and zeros are not shuffled.
        return (
            np.append(replica.weights.astype(np.float64) - model.weights, 1)
            * num_tokens
        )

    total = sum_over_partitions(
        corpus.rows.select("ids"), train_partition, len(model.weights) + 1
    )
    return (
        replace(
            model, weights=(model.weights + total[:-1] / total[-1]).astype(np.float32)
        )
        if total[-1]
        else model
    )


def train(
    corpus: Subwords,
    architecture: Architecture = Architecture(),
    sync_at: Sequence[float] = (0.1,),
    epochs: int = 1,
    learning_rate: float = 0.02,
) -> LanguageModel:
    """Train on every token of the corpus for `epochs` epochs. An empty corpus gives a uniform distribution.

    The per-partition replicas are averaged at the end of each epoch, and after each fraction of the
    documents listed in `sync_at`. An early sync keeps the replicas close enough for later averaging to work.
    """
    end_id = corpus.end_id

    def count_tokens(batches: Batches) -> np.ndarray:
        counts = np.zeros(end_id + 1, np.int64)
        for batch in batches:
            np.add.at(counts, _unpack_token_ids(batch, end_id).values, 1)
        return counts

    counts = sum_over_partitions(corpus.rows.select("ids"), count_tokens, end_id + 1)
    model = LanguageModel.from_counts(counts, architecture)
    uniform_hash = hash_to_uniform("doc_id")
    for low, high in list(zip([0, *sync_at], [*sync_at, 1])) * epochs:
        model = _train_round(
            model,
            corpus.where((uniform_hash >= low) & (uniform_hash < high)),
            learning_rate,
        )
    return model


def score(corpus: Subwords, model: LanguageModel, overlap: int = 4) -> DataFrame:
    """Return `doc_id`, `n_subwords` and `score`, the log10 probability of each full text and its end token.

    Consecutive windows share `overlap` tokens, which the later window uses as context only. Rows are
    scored independently, so null and duplicate ids are preserved. For empty text, only the end token is scored.
    """
    if not 0 <= overlap < model.architecture.window:
        raise ValueError("the overlap must be shorter than the model's window")
    end_id = corpus.end_id

    def score_batches(batches: Batches) -> Batches:
        for batch in batches:
            token_ids = _unpack_token_ids(batch, end_id)
            scores = model.log10_probabilities(token_ids, overlap)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_subwords": token_ids.sizes,
                    "score": scores,
                }
            )

    return map_batches(
        corpus.rows, score_batches, "doc_id long, n_subwords long, score double"
    )
