"""Batched forward-backward inference for a linear-chain conditional random field (CRF) with binary labels.

The score of a label sequence is the sum of ``scores`` over its positive tokens, plus ``transition_weight`` for each
pair of adjacent positive tokens. With two labels, a forward or backward message is a scalar: the odds of the positive
label. Each token updates it with a Moebius transformation x -> (ax + b) / (cx + 1). These are closed under
composition, so one prefix scan of logarithmic depth computes all messages for any number of texts of any length.
"""

from __future__ import annotations

import numpy as np

# Clip scores so that products of odds stay well within the range of a double.
MAX_SCORE = 50.0


def _prefix_scan(a: np.ndarray, b: np.ndarray, c: np.ndarray) -> np.ndarray:
    """Apply the transformations in sequence, starting from zero, and return the value after each one."""
    if len(b) < 2:
        return b
    even = slice(0, len(b) - 1, 2)
    odd = slice(1, None, 2)
    scale = c[odd] * b[even] + 1
    values = np.empty(len(b))
    values[odd] = _prefix_scan(
        (a[odd] * a[even] + b[odd] * c[even]) / scale,
        (a[odd] * b[even] + b[odd]) / scale,
        (c[odd] * a[even] + c[even]) / scale,
    )
    prev_values = np.concatenate(([0.0], values[1:-1:2]))
    values[::2] = (a[::2] * prev_values + b[::2]) / (c[::2] * prev_values + 1)
    return values


def compute_marginals(
    scores: np.ndarray, transition_weight: float, is_continuation: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the marginal probabilities that each token is positive, and that both it and its predecessor are.

    ``is_continuation`` is false for the first token of each text.
    """
    odds = np.exp(np.clip(scores, -MAX_SCORE, MAX_SCORE))
    transition_factor = np.exp(transition_weight)
    has_previous = is_continuation.astype(float)
    has_next = np.roll(has_previous, -1)
    forward = _prefix_scan(odds * transition_factor * has_previous, odds, has_previous)
    backward = _prefix_scan(
        (odds * transition_factor * has_next)[::-1], odds[::-1], has_next[::-1]
    )[::-1]

    marginal_odds = forward * backward / odds
    prev_forward = np.roll(forward, 1) * has_previous
    pair_weight = prev_forward * transition_factor * backward
    return marginal_odds / (1 + marginal_odds), pair_weight / (
        1 + prev_forward + backward + pair_weight
    )
