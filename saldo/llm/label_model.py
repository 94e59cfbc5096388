"""Estimating how reliable overlapping yes/no labellers are, without true labels.

Expectation-maximisation over vote patterns: given how often each labeller is
right, every pattern has a probability of being good; given those
probabilities, the labellers' reliabilities follow.  Only the table of
distinct patterns and their counts is needed, whose size is bounded by the
number of labellers, however many items there are.
"""

from __future__ import annotations

import numpy as np

#: What a labeller can say.
NO, YES, SILENT = 0, 1, 2


def posterior(patterns: np.ndarray, counts: np.ndarray, iterations: int = 100, smoothing: float = 1.0) -> tuple[np.ndarray, np.ndarray]:
    """Probability that the items of each vote pattern are good, and how often
    each labeller is right when it speaks.

    ``patterns`` has one row per distinct pattern and one column per labeller,
    ``counts`` the number of items of each.  Silence tells nothing, so patterns
    where nobody speaks get one half.  It starts from the majority of the votes.
    Labellers are taken to be better than chance; otherwise one that only ever
    says no could be explained away as always wrong.
    """
    yes, no = (patterns == YES).astype(float), (patterns == NO).astype(float)
    good = (yes.sum(1) + 0.5) / (yes.sum(1) + no.sum(1) + 1.0)
    right = np.full(patterns.shape[1], 0.5)
    for _ in range(iterations):
        agreed = (counts * good) @ yes + (counts * (1 - good)) @ no
        right = (agreed + 2 * smoothing) / (counts @ (yes + no) + 3 * smoothing)
        right = right.clip(0.6, 0.99)
        odds = (yes - no) @ np.log(right / (1 - right))
        now = 1 / (1 + np.exp(-np.clip(odds, -500, 500)))
        if np.abs(now - good).max(initial=0) < 1e-6:
            return now, right
        good = now
    return good, right


def fit_logistic(x: np.ndarray, p: np.ndarray, weight: np.ndarray | None = None, penalty: float = 1e-4, steps: int = 300) -> tuple[np.ndarray, float]:
    """Weights and bias of a logistic regression on soft labels ``p``, by
    accelerated gradient descent."""
    weight = np.ones(len(p)) if weight is None else weight
    weight = (weight / max(weight.sum(), 1e-12)).astype(x.dtype)
    rate = 1 / (0.25 * float((weight * (np.square(x).sum(1) + 1)).sum()) + penalty)
    w, b, old_w, old_b = np.zeros(x.shape[1], x.dtype), 0.0, np.zeros(x.shape[1], x.dtype), 0.0
    for k in range(steps):
        ahead, ahead_b = w + k / (k + 3) * (w - old_w), b + k / (k + 3) * (b - old_b)
        error = weight * (1 / (1 + np.exp(-np.clip(x @ ahead + ahead_b, -30, 30))) - p)
        old_w, old_b = w, b
        w, b = ahead - rate * (error @ x + penalty * ahead), ahead_b - rate * float(error.sum())
    return w, float(b)
