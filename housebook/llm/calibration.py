"""Calibrate raw classifier scores into probabilities using a bounded set of labelled examples."""

from collections.abc import Callable, Sequence

import numpy as np

_INTERCEPT_RIDGE = 0.01
_SLOPE_RIDGE = 1.0
_NEWTON_STEPS = 25


def log_softmax(logits: np.ndarray) -> np.ndarray:
    shifted = logits - logits.max(axis=-1, keepdims=True)
    return shifted - np.log(np.exp(shifted).sum(axis=-1, keepdims=True))


def sigmoid(logit):
    return np.exp(-np.logaddexp(0, -logit))


def _minimise_unimodal(
    loss: Callable[[float], float], low: float, high: float
) -> float:
    """Return the argmin of a unimodal function on ``[low, high]`` using ternary search."""
    while high - low > 1e-4:
        left = low + (high - low) / 3
        right = high - (high - low) / 3
        low, high = (low, right) if loss(left) <= loss(right) else (left, high)
    return (low + high) / 2


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Fit the softmax temperature by maximum likelihood. Return 1 if there are no examples.

    Labels are smoothed as if one additional example were misclassified. Otherwise an error-free set
    would drive the temperature to zero and every predicted class's probability to 1.
    """
    if not len(labels) or logits.shape[1] < 2:
        return 1.0
    smoothing = 1 / (len(labels) + 2)
    targets = np.full(logits.shape, smoothing / (logits.shape[1] - 1))
    targets[np.arange(len(labels)), labels] = 1 - smoothing

    def loss(log_temperature: float) -> float:
        return -(targets * log_softmax(logits / np.exp(log_temperature))).sum()

    return float(np.exp(_minimise_unimodal(loss, -4, 4)))


def fit_sigmoid(
    scores: np.ndarray, labels: np.ndarray, prior_slopes: Sequence[float] | None = None
) -> np.ndarray:
    """Fit a logistic regression to 0/1 labels. Return the intercept, then a slope per score column.

    Labels are smoothed as in Platt, "Probabilistic outputs for support vector machines", 1999.
    A ridge penalty keeps each slope near its prior (default 0) when the labels are uninformative.
    """
    n_positive = labels.sum()
    n_negative = len(labels) - labels.sum()
    targets = np.where(
        labels == 1, (n_positive + 1) / (n_positive + 2), 1 / (n_negative + 2)
    )
    features = np.column_stack([np.ones(len(labels)), scores])
    ridge = np.diag([_INTERCEPT_RIDGE, *[_SLOPE_RIDGE] * scores.shape[1]])
    prior = np.append(0, prior_slopes or np.zeros(scores.shape[1]))

    def loss(weights: np.ndarray) -> float:
        logits = features @ weights
        delta = weights - prior
        return (
            np.logaddexp(0, logits) - targets * logits
        ).sum() + delta @ ridge @ delta / 2

    weights = np.zeros(features.shape[1])
    for _ in range(_NEWTON_STEPS):
        probs = sigmoid(features @ weights)
        hessian = features.T * (probs * (1 - probs)) @ features + ridge
        neg_gradient = features.T @ (targets - probs) - ridge @ (weights - prior)
        step = np.linalg.solve(hessian, neg_gradient)
        weights = min(
            (weights + step / 2**n_halvings for n_halvings in range(8)), key=loss
        )
    return weights
