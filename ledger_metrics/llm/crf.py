"""A linear-chain conditional random field with two states, 0 and 1 (Lafferty, McCallum and Pereira, 2001)."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class LinearChainCRF:
    """Binary CRF that scores ``features @ weights + bias`` per label 1 and ``transitions[a, b]`` per transition."""

    weights: np.ndarray
    bias: float
    transitions: np.ndarray

    def decode(self, features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the most likely labels for each sequence using Viterbi decoding. Ties resolve to 1."""
        emissions = (features @ self.weights + self.bias).tolist()
        labels = []
        (t00, t01), (t10, t11) = self.transitions.tolist()
        for start, end in zip(offsets.tolist(), offsets[1:].tolist()):
            if start == end:
                continue
            score0 = 0.0
            score1 = emissions[start]
            backpointers = []
            for emission in emissions[start + 1 : end]:
                backpointers.append(
                    (score1 + t10 >= score0 + t00, score1 + t11 >= score0 + t01)
                )
                score0, score1 = (
                    max(score0 + t00, score1 + t10),
                    max(score0 + t01, score1 + t11) + emission,
                )
            path = [score1 >= score0]
            for backpointer in reversed(backpointers):
                path.append(backpointer[path[-1]])
            labels += reversed(path)
        return np.array(labels, bool)


def compute_marginals(
    emissions: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run forward-backward on equal-length sequences. Return per-position P(1) and expected transition counts."""
    unary = np.exp(np.clip(emissions.T, -60, 60)[..., None] * [-0.5, 0.5])
    pairwise = np.exp(transitions)
    forward = unary.copy()
    backward = np.ones_like(unary)
    for t in range(1, len(unary)):
        forward[t] *= (
            forward[t - 1] @ pairwise / forward[t - 1].sum(axis=1, keepdims=True)
        )
        suffix = backward[-t] * unary[-t]
        backward[-t - 1] = suffix @ pairwise.T / suffix.sum(axis=1, keepdims=True)
    marginals = forward * backward
    suffix = (backward * unary)[1:].reshape(-1, 2)
    prefix = forward[:-1].reshape(-1, 2)
    expected = pairwise * (
        (prefix / ((prefix @ pairwise) * suffix).sum(axis=1, keepdims=True)).T @ suffix
    )
    return (marginals[..., 1] / marginals.sum(axis=2)).T, expected


def fit_crf(
    features: np.ndarray, labels: np.ndarray, ridge: float = 1e-3, steps: int = 150
) -> LinearChainCRF:
    """Maximise the conditional likelihood with Adam. ``features`` has shape (sequences, positions, features)."""
    mean = features.mean(axis=(0, 1))
    std = np.maximum(features.std(axis=(0, 1)), 0.05)
    scaled = ((features - mean) / std).reshape(labels.size, -1)
    observed = np.bincount((2 * labels[:, :-1] + labels[:, 1:]).ravel(), minlength=4)
    parameters, momentum, variance = np.zeros((3, scaled.shape[1] + 5))
    weights = parameters[:-5]
    bias = parameters[-5:-4]
    transitions = parameters[-4:].reshape(2, 2)
    for step in range(1, steps + 1):
        marginals, expected = compute_marginals(
            (scaled @ weights + bias).reshape(labels.shape), transitions
        )
        errors = (labels - marginals).ravel()
        gradient = (
            np.concatenate(
                [errors @ scaled, [errors.sum()], observed - expected.ravel()]
            )
            / labels.size
        )
        gradient -= ridge * parameters
        momentum = 0.9 * momentum + 0.1 * gradient
        variance = 0.99 * variance + 0.01 * gradient**2
        parameters += (
            0.1
            * momentum
            / (1 - 0.9**step)
            / (np.sqrt(variance / (1 - 0.99**step)) + 1e-8)
        )
    return LinearChainCRF(
        weights / std, float(bias[0] - weights @ (mean / std)), transitions
    )
