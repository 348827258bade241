"""Logistic regression on sparse features, for models fitted on a bounded sample."""

from __future__ import annotations

from itertools import cycle, islice

import numpy as np


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -500, 500)))


def fit_logistic(
    rows: list[np.ndarray], dense: np.ndarray, labels: np.ndarray, width: int, l1: float = 1e-4, updates: int = 150, rate: float = 0.3, batch: int = 256
) -> np.ndarray:
    """Weights of ``width`` hashed features, of the ``dense`` columns, and a bias.

    ``rows`` holds the distinct feature numbers of each example. Each
    update takes the next ``batch`` of them, round and round. It moves along the
    gradient with AdaGrad step sizes and then shrinks towards zero, so features
    that carry no signal get no weight."""
    parts = []
    for at in range(0, len(rows), batch):
        part = rows[at : at + batch]
        parts.append((slice(at, at + batch), np.concatenate(part), np.repeat(np.arange(len(part)), [len(r) for r in part])))
    weights, seen = np.zeros(width + dense.shape[1] + 1), np.full(width + dense.shape[1] + 1, 1e-8)
    for examples, features, owner in islice(cycle(parts), updates):
        x, y = dense[examples], labels[examples]
        margin = np.bincount(owner, weights=weights[features], minlength=len(y)) + x @ weights[width:-1] + weights[-1]
        error = (sigmoid(margin) - y) / len(y)
        gradient = np.concatenate([np.bincount(features, weights=error[owner], minlength=width), error @ x, [error.sum()]])
        seen += gradient**2
        step = rate / np.sqrt(seen)
        weights -= step * gradient
        weights[:width] = np.sign(weights[:width]) * np.maximum(np.abs(weights[:width]) - step[:width] * l1, 0)
    return weights
