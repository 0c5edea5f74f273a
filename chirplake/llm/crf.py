"""A binary linear-chain conditional random field (CRF), vectorised over batches of sequences.

A labelling's score is the sum of its positive tokens' feature weights, plus a coupling for each adjacent positive pair.
With two labels, this can express any transition matrix. Sequences are concatenated, with no coupling across boundaries.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import batched

import numpy as np

# Clip scores so that odds and their products do not overflow or underflow.
_MAX_SCORE = 25.0


@dataclass
class LinearChainCRF:
    """A CRF with per-feature `weights`, a `bias` for positive tokens and a `coupling` for adjacent positive pairs."""

    weights: np.ndarray
    bias: float
    coupling: float = 0.0

    def marginals(
        self, features: np.ndarray, has_prev: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Compute P(token is positive) and P(token and its predecessor are positive) using forward-backward.

        `features` has one row of feature indices per token; `has_prev` is false for the first token of a sequence.
        """
        if not len(features):
            return np.zeros(0), np.zeros(0)
        scores = self.weights[features].sum(axis=1, dtype=np.float64) + self.bias
        odds = np.exp(np.clip(scores, -_MAX_SCORE, _MAX_SCORE))
        transitions = np.where(has_prev, np.exp(self.coupling), 1.0)
        forward = _forward_odds(odds, transitions)
        backward = _forward_odds(odds[::-1], np.roll(transitions[::-1], 1))[::-1]
        token_odds = forward * backward / odds
        prev_forward = np.roll(forward, 1)
        pair_weight = prev_forward * backward * transitions
        return token_odds / (1 + token_odds), has_prev * pair_weight / (
            1 + prev_forward + backward + pair_weight
        )


def fit(
    sequences: Sequence[tuple[np.ndarray, np.ndarray]],
    num_features: int,
    epochs: int = 5,
    lr: float = 1.0,
    batch_size: int = 64,
) -> LinearChainCRF:
    """Maximise the likelihood of (features, labels) sequences with AdaGrad, initialising the bias from the base rate."""
    num_positive = sum(labels.sum() for _, labels in sequences)
    num_tokens = sum(len(labels) for _, labels in sequences)
    model = LinearChainCRF(
        np.zeros(num_features, np.float32),
        float(np.log((num_positive + 0.01) / (num_tokens - num_positive + 1))),
    )
    # Initialise the squared-gradient accumulators to 1 so that features with tiny gradients do not take full steps.
    grad_sq_sum = np.ones(num_features)
    shared_grad_sq_sum = np.ones(2)
    rng = np.random.default_rng(0)
    for _ in range(epochs):
        for batch_indices in batched(rng.permutation(len(sequences)), batch_size):
            features, labels = map(
                np.concatenate,
                zip(*(sequences[index] for index in batch_indices), strict=True),
            )
            has_prev = np.concatenate(
                [np.arange(len(sequences[index][1])) > 0 for index in batch_indices]
            )
            token_probs, pair_probs = model.marginals(features, has_prev)

            active_features, inverse = np.unique(features.ravel(), return_inverse=True)
            grad = np.bincount(
                inverse, np.repeat(labels - token_probs, features.shape[1])
            )
            grad_sq_sum[active_features] += grad**2
            model.weights[active_features] += (
                lr * grad / np.sqrt(grad_sq_sum[active_features])
            )

            shared_grad = np.array(
                [
                    (labels - token_probs).sum(),
                    (labels & np.roll(labels, 1) & has_prev).sum() - pair_probs.sum(),
                ]
            )
            shared_grad_sq_sum += shared_grad**2
            model.bias, model.coupling = (
                model.bias,
                model.coupling,
            ) + lr * shared_grad / np.sqrt(shared_grad_sq_sum)
    return model


def _forward_odds(odds: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """Compute the odds that each token is positive, given the tokens up to and including it."""
    ones = np.ones(len(odds))
    negative, positive = _prefix_products(
        np.array([[ones, odds], [ones, odds * transitions]])
    )
    return positive / negative


def _prefix_products(matrices: np.ndarray) -> np.ndarray:
    """Return the first row of each prefix product of 2 x 2 matrices, up to a scale factor.

    Uses a prefix scan that multiplies adjacent pairs and recurses on the result, avoiding a loop over the tokens.
    """
    states = np.empty(matrices.shape[1:])
    states[:, 0] = matrices[0, :, 0]
    if matrices.shape[-1] > 1:
        left = matrices[..., :-1:2]
        right = matrices[..., 1::2]
        pairs = left[:, :1] * right[0] + left[:, 1:] * right[1]
        states[:, 1::2] = _prefix_products(pairs / pairs[0, 0])
        states[:, 2::2] = (
            states[0, 1:-1:2] * matrices[0, :, 2::2]
            + states[1, 1:-1:2] * matrices[1, :, 2::2]
        )
    return states
