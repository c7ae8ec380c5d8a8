"""A small causal self-attention model in NumPy, run by each task on its token windows.

One attention head with a learned relative position bias feeds one hidden layer, which predicts the class
of the next token. With a single head, the key and value projections are absorbed into the adjacent matrices.
Logits are in base 2, as powers of two are the cheapest to compute.
"""

from dataclasses import dataclass
from functools import cached_property
from math import log, prod
from types import SimpleNamespace

import numpy as np

from tillhouse.llm.arrays import Lists, concat_ranges

IGNORE_INDEX = -1
# Logits are clipped to this value, which prevents overflow without the usual softmax max-subtraction pass.
_LOGIT_LIMIT = 60.0
_EPSILON = 1e-30


@dataclass(frozen=True)
class Architecture:
    """Model dimensions. Tokens outside the `embedded` most frequent share an out-of-vocabulary (OOV) embedding.

    If None, `embedded` is set to the number of distinct tokens in the training texts, so that only
    unseen tokens are OOV. The other defaults are small enough to train on and score a whole corpus.
    """

    window: int = 16
    width: int = 8
    hidden: int = 16
    classes: int = 32
    embedded: int | None = None

    @property
    def start_row(self) -> int:
        """The embedding row of the beginning-of-sequence (BOS) token. The OOV row directly precedes it."""
        return self.embedded + 1

    @property
    def shapes(self) -> dict[str, tuple[int, ...]]:
        return {
            "embedding": (self.start_row + 1, self.width),
            "query": (self.width, self.width),
            "distance_bias": (self.window,),
            "hidden": (self.hidden, 2 * self.width),
            "output": (self.classes, self.hidden + 1),
        }

    @cached_property
    def distances(self) -> np.ndarray:
        """The matrix of relative positions (query minus key) in a window; negative for future positions."""
        return np.subtract.outer(np.arange(self.window), np.arange(self.window))

    def named(self, weights: np.ndarray) -> SimpleNamespace:
        """Split a flat weight vector into named views according to `shapes`."""
        parts = np.split(
            weights, np.cumsum([prod(shape) for shape in self.shapes.values()])[:-1]
        )
        return SimpleNamespace(
            **{
                name: part.reshape(shape)
                for (name, shape), part in zip(self.shapes.items(), parts)
            }
        )

    def initial_weights(self, class_priors: np.ndarray, seed: int) -> np.ndarray:
        """Return weights that predict `class_priors` regardless of context, with attention biased to recent tokens."""
        size = sum(map(prod, self.shapes.values()))
        weights = (
            np.random.default_rng(seed)
            .normal(0, self.width**-0.5, size)
            .astype(np.float32)
        )
        params = self.named(weights)
        # The OOV embedding may never be updated in training, so initialize it to zero rather than random noise.
        params.embedding[self.embedded] = 0
        params.distance_bias[:] = -np.log2(1 + np.arange(self.window))
        params.output[:] = 0
        params.output[:, -1] = np.log2(class_priors + _EPSILON)
        return weights


def split_into_windows(
    texts: Lists, window_size: int, overlap: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each sliding window's text index, start offset, and count of tokens scored by the previous window.

    Windows never span two texts. Consecutive windows share `overlap` tokens, so every token is scored
    in exactly one window, with at least `overlap` tokens of context where available.
    """
    stride = window_size - overlap
    counts = np.maximum(1, -(-(texts.sizes - overlap) // stride))
    text_idx = np.repeat(np.arange(len(counts)), counts)
    window_idx = concat_ranges(np.zeros_like(counts), counts)
    return (
        text_idx,
        texts.bounds[text_idx] + window_idx * stride,
        np.where(window_idx > 0, overlap, 0),
    )


def _exponentiate(logits: np.ndarray) -> np.ndarray:
    return np.exp2(
        np.minimum(logits, _LOGIT_LIMIT) if logits.max() > _LOGIT_LIMIT else logits,
        out=logits,
    )


def _row_sums(matrix: np.ndarray) -> np.ndarray:
    """Sum rows with a matrix-vector product, which is several times faster than `sum` along a short axis."""
    return matrix.reshape(-1, matrix.shape[-1]) @ np.ones(
        matrix.shape[-1], matrix.dtype
    )


class ForwardPass:
    """A forward pass over `inputs`, a batch of windows of embedding indices.

    Position `i` attends to the inputs up to and including `i`, and predicts the class `targets[:, i]`. From the
    hidden layer on, arrays have one column per position, because NumPy is slow along short rows.
    """

    def __init__(
        self,
        architecture: Architecture,
        weights: SimpleNamespace,
        inputs: np.ndarray,
        targets: np.ndarray,
    ):
        self.architecture = architecture
        self.weights = weights
        self.inputs = inputs.astype(np.intp)
        self.targets = targets.astype(np.intp)
        self.tokens = weights.embedding.take(self.inputs, axis=0)
        width = architecture.width
        distances = architecture.distances
        flat = self.tokens.reshape(inputs.size, -1)
        # Each column concatenates a position's token embedding and its context vector.
        self.state = np.empty((2 * width, inputs.size), flat.dtype)
        self.state[:width] = flat.T
        self.keys = self._by_window(self.state[:width])
        self.queries = (flat @ weights.query).reshape(self.tokens.shape)
        self.attention = _exponentiate(self.queries @ self.keys)
        self.attention *= _exponentiate(weights.distance_bias[distances]) * (
            distances >= 0
        )
        # Normalizing the context vector is cheaper than normalizing the attention weights.
        self.scale = 1 / (_row_sums(self.attention) + _EPSILON)
        self.state[width:] = (self.attention @ self.tokens).reshape(flat.shape).T
        self.state[width:] *= self.scale

        # The extra unit is always 1, so the last column of the output weights acts as the bias.
        self.hidden = np.empty((architecture.hidden + 1, inputs.size), flat.dtype)
        np.tanh(
            np.matmul(weights.hidden, self.state, out=self.hidden[:-1]),
            out=self.hidden[:-1],
        )
        self.hidden[-1] = 1
        self.odds = _exponentiate(weights.output @ self.hidden)
        self.totals = self.odds.sum(axis=0)
        self.chosen = np.maximum(self.targets.ravel(), 0) * inputs.size + np.arange(
            inputs.size
        )

    def _by_window(self, activations: np.ndarray) -> np.ndarray:
        return activations.reshape(-1, *self.inputs.shape).swapaxes(0, 1)

    def log10_probabilities(self) -> np.ndarray:
        """Return the log10 probability of each target, or 0 where the target is `IGNORE_INDEX`."""
        log_probs = np.log10(
            self.odds.take(self.chosen) / self.totals + _EPSILON
        ).reshape(self.targets.shape)
        return log_probs * (self.targets != IGNORE_INDEX)

    def sparse_gradient(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the flat indices of the weights this batch depends on, and the `gradient` at those indices."""
        embedding = self.weights.embedding
        width = self.architecture.width
        is_used = np.zeros(len(embedding), bool)
        is_used[self.inputs] = True
        rows = np.flatnonzero(is_used)
        gradient = self.gradient(rows)
        embedding_idx = np.add.outer(rows * width, np.arange(width))
        return (
            np.append(
                embedding_idx,
                embedding.size + np.arange(len(gradient) - embedding_idx.size),
            ),
            gradient,
        )

    def gradient(self, rows: np.ndarray | None = None) -> np.ndarray:
        """Return the gradient of the mean cross-entropy (in bits) over non-ignored targets, flattened like the weights.

        Overwrites the cached activations, so the forward pass cannot be reused. If `rows` is given, it must
        include all inputs, and the gradient contains only those rows of the embedding.
        """
        weights = self.weights
        width = self.architecture.width
        distances = self.architecture.distances
        loss_mask = self.targets.ravel() != IGNORE_INDEX
        loss_weights = loss_mask.astype(self.odds.dtype) / int(
            np.count_nonzero(loss_mask)
        )
        d_logits = np.multiply(self.odds, loss_weights / self.totals, out=self.odds)
        d_logits.ravel()[self.chosen] -= loss_weights
        grads = {"output": d_logits @ self.hidden.T}
        d_hidden = weights.output[:, :-1].T @ d_logits
        d_hidden *= np.subtract(
            1, np.square(self.hidden, out=self.hidden), out=self.hidden
        )[:-1]
        grads["hidden"] = d_hidden @ self.state.T

        d_state = weights.hidden.T @ d_hidden
        d_state[width:] *= self.scale
        d_context = self._by_window(d_state[width:]).mT
        d_scores = d_context @ self.keys
        d_scores -= (
            (d_state[width:] * self.state[width:])
            .sum(axis=0)
            .reshape(*self.inputs.shape, 1)
        )
        d_scores *= self.attention
        d_scores *= log(2)
        d_queries = (d_scores @ self.tokens).reshape(-1, width)
        d_tokens = (self.attention.mT @ d_context + d_scores.mT @ self.queries).reshape(
            -1, width
        )
        d_tokens += d_queries @ weights.query.T
        d_tokens = d_state[:width] + d_tokens.T

        rows = np.arange(len(weights.embedding)) if rows is None else rows
        row_to_index = np.empty(len(weights.embedding), np.intp)
        row_to_index[rows] = np.arange(len(rows))
        input_idx = row_to_index[self.inputs.ravel()]
        causal_mask = distances >= 0
        grads["embedding"] = np.array(
            [np.bincount(input_idx, d_feature, len(rows)) for d_feature in d_tokens]
        ).T
        grads["query"] = self.state[:width] @ d_queries
        grads["distance_bias"] = np.bincount(
            distances[causal_mask], d_scores.sum(axis=0)[causal_mask]
        )
        return np.concatenate(
            [grads[name].ravel() for name in self.architecture.shapes],
            dtype=d_tokens.dtype,
        )


class RmsProp:
    """Sparse RMSProp optimizer. Updates `weights` in place, dividing each gradient by its running RMS.

    A step updates only the weights that have a gradient, so a large vocabulary does not slow it down. The
    squared-gradient averages of the other weights are decayed lazily on their next update.
    """

    def __init__(
        self, weights: np.ndarray, learning_rate: float, decay_rate: float = 0.99
    ):
        self.weights = weights
        self.rate = learning_rate
        self.memory = decay_rate
        self.squares = np.zeros_like(weights)
        self.steps = 0
        # The cumulative log decay, and how much of it has been applied to each squared-gradient average.
        self.fading = 0.0
        self.faded = np.zeros(len(weights))

    def step(self, indices: np.ndarray, gradient: np.ndarray) -> None:
        self.steps += 1
        ema_weight = max(1 / self.steps, 1 - self.memory)
        self.fading += log(max(1 - ema_weight, _EPSILON))
        # Clamp the decay so that rarely updated averages do not become subnormal floats, which are slow.
        decay = np.exp(
            np.maximum(self.fading - self.faded[indices], -40).astype(gradient.dtype)
        )
        square_avg = decay * self.squares[indices] + ema_weight * gradient * gradient
        self.squares[indices], self.faded[indices] = square_avg, self.fading
        self.weights[indices] -= (
            self.rate
            / (1 + self.steps / 100) ** 0.5
            * gradient
            / np.sqrt(square_avg + 1e-10)
        )
