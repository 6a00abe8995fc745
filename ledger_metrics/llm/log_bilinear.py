"""A log-bilinear language model over symbols, trained by noise-contrastive estimation (Mnih and Teh, 2012).

Each of the two context positions has its own embedding table. The sum of the context embeddings predicts the next
symbol's embedding. A symbol's score is its dot product with that prediction, plus a bias and its log-frequency.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from ledger_metrics.llm.arrays import sigmoid

_CONTEXTS_PER_BATCH = 256


@dataclass(frozen=True)
class Examples:
    """The target symbol of each token, with the context symbols one (``near``) and two (``far``) positions back."""

    targets: np.ndarray
    near: np.ndarray
    far: np.ndarray


@dataclass(frozen=True)
class LogBilinear:
    """Model parameters. ``weights`` stacks the target, near and far embeddings, with biases in the last column."""

    log_frequencies: np.ndarray
    n_near: int
    weights: np.ndarray

    @classmethod
    def untrained(
        cls, frequencies: np.ndarray, n_near: int, n_far: int, dimensions: int
    ) -> LogBilinear:
        """Initialise a model that predicts the unigram distribution regardless of context."""
        weights = np.zeros(
            (len(frequencies) + n_near + n_far, dimensions + 1), np.float32
        )
        weights[: len(frequencies), :-1] = np.random.default_rng(0).normal(
            0, 0.05, (len(frequencies), dimensions)
        )
        return cls(np.log(frequencies / frequencies.sum()), n_near, weights)

    def rows(self, examples: Examples) -> np.ndarray:
        n_targets = len(self.log_frequencies)
        return np.stack(
            [
                examples.targets,
                n_targets + examples.near,
                n_targets + self.n_near + examples.far,
            ]
        )

    def predict(self, near_rows: np.ndarray, far_rows: np.ndarray) -> np.ndarray:
        """Return the predicted embeddings, with the last column set to 1 so dot products include the target's bias."""
        predicted = self.weights.take(near_rows, axis=0) + self.weights.take(
            far_rows, axis=0
        )
        predicted[:, -1] = 1
        return predicted

    def log_normalisers(self) -> np.ndarray:
        """Compute the exact log of the softmax denominator for every pair of near and far contexts.

        An exponentiated score factorises by context position, so the sums over targets are matrix products.
        """
        n_targets = len(self.log_frequencies)
        targets, near, far = np.split(
            self.weights.astype(np.float64), [n_targets, n_targets + self.n_near]
        )
        far_factors = np.exp(
            targets[:, :-1] @ far[:, :-1].T
            + (targets[:, -1] + self.log_frequencies)[:, None]
        )
        batches = np.array_split(near[:, :-1], -(-len(near) // _CONTEXTS_PER_BATCH))
        sums = [np.exp(batch @ targets[:, :-1].T) @ far_factors for batch in batches]
        return np.log(np.concatenate(sums)).astype(np.float32)

    def log_probabilities(
        self, examples: Examples, log_normalisers: np.ndarray
    ) -> np.ndarray:
        targets, near, far = self.rows(examples)
        scores = np.einsum(
            "ij,ij->i", self.predict(near, far), self.weights.take(targets, axis=0)
        )
        return (
            scores
            + self.log_frequencies[targets]
            - log_normalisers[examples.near, examples.far]
        )


class Trainer:
    """Trains a copy of a model with AdaGrad to distinguish target symbols from unigram noise samples.

    The noise distribution cancels the log-frequency term in the score. Each group of examples shares its noise
    samples, so scoring them takes a single matrix product.
    """

    BATCH = 2048
    GROUP = 16
    NOISE = 8
    RATE = 0.2

    # Initial AdaGrad accumulator value. Prevents large updates from the few examples of a rare symbol.
    DAMPING = 0.1

    def __init__(
        self, model: LogBilinear, squares: np.ndarray, seed: list[int]
    ) -> None:
        self.model = LogBilinear(
            model.log_frequencies, model.n_near, model.weights.copy()
        )
        self.squares = squares.copy()
        self.uses = np.zeros(len(squares))
        self._random = np.random.default_rng(seed)
        self._noise_bounds = np.cumsum(np.exp(model.log_frequencies))[:-1]

    def learn(self, examples: Examples) -> None:
        order = self._random.permutation(len(examples.targets))
        rows = self.model.rows(examples)[
            :, np.resize(order, -(-len(order) // self.GROUP) * self.GROUP)
        ]
        for start in range(0, rows.shape[1], self.BATCH):
            self._step(*rows[:, start : start + self.BATCH])

    def _step(self, targets: np.ndarray, near: np.ndarray, far: np.ndarray) -> None:
        weights = self.model.weights
        width = self.model.weights.shape[1]
        log_noise_ratio = np.float32(np.log(self.NOISE))
        noise_rows = np.searchsorted(
            self._noise_bounds,
            self._random.random((len(targets) // self.GROUP, self.NOISE)),
        )
        predicted = self.model.predict(near, far)
        target_vectors = weights.take(targets, axis=0)
        noise_vectors = weights[noise_rows]
        grouped = predicted.reshape(-1, self.GROUP, width)
        target_errors = sigmoid(
            log_noise_ratio - np.einsum("ij,ij->i", predicted, target_vectors)
        )[:, None]
        noise_errors = -sigmoid(
            grouped @ noise_vectors.transpose(0, 2, 1) - log_noise_ratio
        )

        context_grads = target_errors * target_vectors + (
            noise_errors @ noise_vectors
        ).reshape(-1, width)
        context_grads[:, -1] = 0
        noise_grads = (noise_errors.transpose(0, 2, 1) @ grouped).reshape(-1, width)
        gradients = np.concatenate(
            [target_errors * predicted, context_grads, context_grads, noise_grads]
        )
        rows = np.concatenate([targets, near, far, noise_rows.ravel()])

        row_counts = np.bincount(rows, minlength=len(weights))
        unique_rows = np.flatnonzero(row_counts)
        inverse_indices = (np.cumsum(row_counts > 0) - 1)[rows]
        row_grads = np.stack(
            [np.bincount(inverse_indices, column) for column in gradients.T]
        )
        self.squares[unique_rows] += (row_grads * row_grads).mean(axis=0)
        weights[unique_rows] += (
            row_grads * (self.RATE / np.sqrt(self.squares[unique_rows] + self.DAMPING))
        ).T
        self.uses += row_counts
