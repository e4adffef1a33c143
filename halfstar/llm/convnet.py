"""A convolutional text classifier (Kim, 2014) on hashed word embeddings, in NumPy."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from halfstar.llm.words import ALPHANUMERIC_TABLE, TokenizedTexts

# A word vector concatenates four embedding rows: two for the word and two for its stem, so inflected forms share
# parameters. A hash collision with a highly predictive word therefore affects only a quarter of the vector.
STEM_BYTES = 5
HASH_FACTORS = np.array(
    [0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93],
    np.uint64,
)

# Index of the padding row, which separates texts and is always zero.
BLANK = 0

# Maximum number of words whose activations are in memory at once. Matrices this small also keep BLAS single-threaded.
SLICE_WORDS = 1024

# Number of standard deviations subtracted from a count to get its lower confidence bound.
CAUTION = 1.5

# An embedding row used by this many texts trains at half the learning rate. Rare rows would otherwise overfit.
HALF_RATE_TEXTS = 20


@dataclass(frozen=True)
class ConvNetConfig:
    """Architecture and training hyperparameters."""

    table_bits: int = 20
    row_size: int = 2
    widths: tuple[int, ...] = (1, 2, 3)
    filters_per_width: int = 8
    batch_texts: int = 32
    epochs: int = 2
    min_steps: int = 200
    learning_rate: float = 0.005


@dataclass(frozen=True)
class ConvNet:
    """Text CNN with embeddings, ReLU convolutions of several widths, global max pooling and a linear output layer."""

    shape: ConvNetConfig
    table: np.ndarray
    filters: tuple[np.ndarray, ...]
    biases: np.ndarray
    output: np.ndarray

    @classmethod
    def train(
        cls,
        texts: Sequence[np.ndarray],
        labels: np.ndarray,
        shape: ConvNetConfig = ConvNetConfig(),
        seed: int = 0,
    ) -> ConvNet:
        """Train on encoded texts by minimizing log loss with Adam, using class-balanced batches."""
        rng = np.random.default_rng(seed)
        counts = np.zeros((2, 1 << shape.table_bits), np.float32)
        for text, label in zip(texts, labels):
            counts[label, _hash_embedding_indices(text, shape.table_bits)] += 1
        lr_scales = (1 - HALF_RATE_TEXTS / (counts.sum(axis=0) + HALF_RATE_TEXTS))[
            :, None
        ]
        net = cls._initial(shape, _smoothed_log_ratios(counts), rng)
        class_indices = [
            indices
            for label in (0, 1)
            if len(indices := np.flatnonzero(labels == label))
        ]
        optimizers = [
            _AdamOptimizer(weights, shape.learning_rate)
            for weights in (*net.filters, net.biases, net.output)
        ]
        embedding_optimizer = _AdamOptimizer(net.table, shape.learning_rate)
        n_steps = (
            max(shape.min_steps, shape.epochs * len(texts) // shape.batch_texts)
            if class_indices
            else 0
        )
        for _ in range(n_steps):
            batch = np.concatenate(
                [
                    rng.choice(indices, shape.batch_texts // 2)
                    for indices in class_indices
                ]
            )
            dense_grads, rows, row_grads = net.gradients(
                [texts[i] for i in batch], labels[batch]
            )
            for optimizer, grad in zip(optimizers, dense_grads):
                optimizer.step(grad)
            embedding_optimizer.step(row_grads, rows, lr_scales[rows])
        return net

    @classmethod
    def _initial(
        cls, shape: ConvNetConfig, log_ratios: np.ndarray, rng: np.random.Generator
    ) -> ConvNet:
        """Initialize the weights, setting the first embedding dimension to each row's log ratio.

        This warm start is needed because max pooling only propagates gradients to the words at the argmax.
        """
        table = np.zeros((len(log_ratios), shape.row_size), np.float32)
        table[:, 0] = log_ratios
        filters = []
        for width in shape.widths:
            n_rows = width * len(HASH_FACTORS)
            weights = rng.normal(
                0, 0.5 / n_rows, (shape.filters_per_width, n_rows, shape.row_size)
            )
            weights[:, :, 0] += 1 / n_rows
            filters.append(
                weights.reshape(shape.filters_per_width, -1).astype(np.float32)
            )
        n_filters = len(shape.widths) * shape.filters_per_width
        return cls(
            shape,
            table,
            tuple(filters),
            np.full(n_filters, 0.01),
            np.full(n_filters + 1, 1 / n_filters),
        )

    def logits(self, texts: Sequence[np.ndarray]) -> np.ndarray:
        """Return the log odds of label 1 for encoded texts. A text with no words is treated as one padding token."""
        pooled, _ = self._pool(*self._lay_out(texts))
        return np.maximum(pooled + self.biases, 0) @ self.output[:-1] + self.output[-1]

    def gradients(
        self, texts: Sequence[np.ndarray], labels: np.ndarray
    ) -> tuple[list, np.ndarray, np.ndarray]:
        """Compute the gradients of the mean log loss.

        Returns the dense gradients (filters, biases and output), the affected embedding rows, and their gradients.
        """
        rows, starts = self._lay_out(texts)
        pooled, positions = self._pool(rows, starts)
        features = np.maximum(pooled + self.biases, 0)
        logit_grads = (
            sigmoid(features @ self.output[:-1] + self.output[-1]) - labels
        ) / len(labels)
        pooled_grads = logit_grads[:, None] * self.output[:-1] * (features > 0)

        filter_grads = []
        active_rows = []
        active_grads = []
        by_width = (
            np.hsplit(array, len(self.filters)) for array in (positions, pooled_grads)
        )
        for width, weights, width_positions, width_grads in zip(
            self.shape.widths, self.filters, *by_width
        ):
            argmax_rows = rows[width_positions[..., None] + np.arange(width)]
            inputs = self.table[argmax_rows].reshape(*width_positions.shape, -1)
            filter_grads.append(np.einsum("tf,tfi->fi", width_grads, inputs))
            active_rows.append(argmax_rows.ravel())
            active_grads.append(
                (width_grads[..., None] * weights).reshape(-1, self.shape.row_size)
            )
        unique_rows, inverse = np.unique(
            np.concatenate(active_rows), return_inverse=True
        )
        row_grads = np.column_stack(
            [np.bincount(inverse, column) for column in np.concatenate(active_grads).T]
        )
        dense_grads = [
            *filter_grads,
            pooled_grads.sum(axis=0),
            np.append(logit_grads @ features, logit_grads.sum()),
        ]
        return (
            dense_grads,
            unique_rows[unique_rows != BLANK],
            row_grads[unique_rows != BLANK],
        )

    def _lay_out(self, texts: Sequence[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """Return all words' embedding indices, padded so every filter covers every word, and each text's offset."""
        padding = np.zeros((max(self.shape.widths), 2), np.uint64)
        words = np.concatenate(
            [
                *(part for text in texts for part in (padding[1:], text, padding)),
                padding[1:],
            ]
        )
        starts = np.cumsum([0, *(len(text) + 2 * len(padding) - 1 for text in texts)])
        return _hash_embedding_indices(words, self.shape.table_bits), starts

    def _pool(
        self, rows: np.ndarray, starts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the maximum activation and its position for each text and filter."""
        pooled = np.full((len(starts) - 1, len(self.biases)), -np.inf)
        positions = np.zeros(pooled.shape, np.int64)
        filter_indices = np.arange(len(self.biases))
        for low in range(0, starts[-1], SLICE_WORDS):
            high = min(low + SLICE_WORDS, starts[-1])
            activations = self._convolve(
                rows[low : high + max(self.shape.widths) - 1], high - low
            )
            for i in range(
                np.searchsorted(starts, low, side="right") - 1,
                np.searchsorted(starts, high),
            ):
                offset = max(starts[i] - low, 0)
                slice_argmax = (
                    activations[:, offset : starts[i + 1] - low].argmax(axis=1) + offset
                )
                slice_max = activations[filter_indices, slice_argmax]
                positions[i] = np.where(
                    slice_max > pooled[i], slice_argmax + low, positions[i]
                )
                pooled[i] = np.maximum(slice_max, pooled[i])
        return pooled, positions

    def _convolve(self, rows: np.ndarray, n_positions: int) -> np.ndarray:
        vectors = self.table.take(rows, axis=0).reshape(len(rows), -1)
        windows = np.hstack(
            [
                vectors[shift : shift + n_positions]
                for shift in range(max(self.shape.widths))
            ]
        )
        return np.concatenate(
            [weights @ windows[:, : weights.shape[1]].T for weights in self.filters]
        )


def encode(texts: Sequence[bytes]) -> list[np.ndarray]:
    """Encode each UTF-8 text as one row per word, holding the hashes of the lowercased word and its stem."""
    lowercased = [text.decode().lower().encode() for text in texts]
    words = TokenizedTexts.of(lowercased, ALPHANUMERIC_TABLE)
    stems = TokenizedTexts.of(lowercased, ALPHANUMERIC_TABLE, STEM_BYTES)
    return list(map(np.column_stack, zip(words.by_text(), stems.by_text())))


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


class _AdamOptimizer:
    """Adam optimizer that updates an array in place, either densely or for selected rows."""

    def __init__(self, weights: np.ndarray, learning_rate: float) -> None:
        self._weights = weights
        self._rate = learning_rate
        self._n_steps = 0
        self._mean = np.zeros_like(weights)
        self._square = np.zeros_like(weights)

    def step(
        self,
        grad: np.ndarray,
        rows: np.ndarray | slice = slice(None),
        lr_scale: np.ndarray | float = 1,
    ) -> None:
        self._n_steps += 1
        self._mean[rows] = first_moment = 0.9 * self._mean[rows] + 0.1 * grad
        self._square[rows] = second_moment = (
            0.999 * self._square[rows] + 0.001 * grad**2
        )
        denominator = np.sqrt(second_moment / (1 - 0.999**self._n_steps)) + 1e-4
        self._weights[rows] -= (
            lr_scale
            * self._rate
            * first_moment
            / (1 - 0.9**self._n_steps)
            / denominator
        )


def _hash_embedding_indices(words: np.ndarray, table_bits: int) -> np.ndarray:
    return (
        words.repeat(2, axis=1) * HASH_FACTORS >> np.uint64(64 - table_bits)
    ).astype(np.int32)


def _smoothed_log_ratios(counts: np.ndarray) -> np.ndarray:
    """Return each embedding row's conservative log ratio of observed to expected positive texts, floored at zero."""
    expected = (counts[0] + 1) * (counts[1].sum() + 1) / (counts[0].sum() + 1)
    log_ratios = np.log(
        np.maximum((counts[1] - CAUTION * np.sqrt(counts[1])) / expected, 1)
    )
    log_ratios[BLANK] = 0
    return log_ratios
