"""Logistic regression on a bounded number of rows."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np


class Logistic(NamedTuple):
    """Probability of label 1: the logistic function of ``intercept + weights . features``."""

    intercept: float
    weights: list[float]


def fit_logistic(features: np.ndarray, labels: np.ndarray, ridge: float = 1.0, rounds: int = 50) -> Logistic:
    """Newton's method with a ridge penalty on standardised features; without rows or with one
    label only, the probability is that label's smoothed share for every row."""
    rows, columns = features.shape
    if rows == 0 or len(np.unique(labels)) < 2:
        share = (labels.sum() + 0.5) / (rows + 1)
        return Logistic(float(np.log(share / (1 - share))), [0.0] * columns)
    mean, spread = features.mean(0), features.std(0)
    spread[spread == 0] = 1
    x = np.column_stack([np.ones(rows), (features - mean) / spread])
    penalty = np.diag([1e-6] + [ridge] * columns)
    beta = np.zeros(columns + 1)
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + penalty, x.T @ (labels - p) - penalty @ beta)
        beta += step * min(1.0, 5 / max(np.abs(step).max(), 1e-12))
        if np.abs(step).max() < 1e-8:
            break
    weights = beta[1:] / spread
    return Logistic(float(beta[0] - weights @ mean), weights.tolist())
