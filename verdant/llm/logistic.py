"""Logistic regression on a few features of a bounded sample, by Newton's method with step halving."""

from __future__ import annotations

import numpy as np


def fit_logistic(features: np.ndarray, labels: np.ndarray, penalty: float = 1.0, rounds: int = 25) -> np.ndarray:
    """The intercept, then a weight per feature, as they apply to the features as given."""
    mean, spread = features.mean(axis=0), features.std(axis=0)
    spread[spread < 1e-9] = 1.0
    x = np.column_stack([np.ones(len(features)), (features - mean) / spread])
    w, shrink = np.zeros(x.shape[1]), np.diag([1e-3, *[penalty] * features.shape[1]])
    loss = lambda w: np.logaddexp(0, x @ w).sum() - labels @ (x @ w) + w @ shrink @ w / 2
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve(x.T @ (x * (p * (1 - p))[:, None]) + shrink, x.T @ (p - labels) + shrink @ w)
        while loss(w - step) > loss(w) and np.abs(step).max() > 1e-9:  # full steps overshoot where the classes separate
            step /= 2
        w -= step
    plain = w[1:] / spread
    return np.concatenate([[w[0] - plain @ mean], plain])
