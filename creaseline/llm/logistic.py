"""Logistic regression for the small, bounded training sets that Spark prepares."""

import numpy as np

from creaseline.errors import ConvergenceError

MAX_ITERATIONS = 100


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities without overflow."""
    return np.exp(-np.logaddexp(0, -logits))


def fit_logistic(
    features: np.ndarray, targets: np.ndarray, counts: np.ndarray, ridge: float = 1.0
) -> tuple[np.ndarray, float]:
    """Fit the weights and intercept with Newton's method. Row i has sample weight ``counts[i]``.

    Targets may be probabilities. The ridge penalty keeps the weights finite on separable data.
    """
    design_matrix = np.column_stack([features, np.ones(len(features))])
    weights = np.zeros(design_matrix.shape[1])

    def loss(candidate: np.ndarray) -> float:
        logits = design_matrix @ candidate
        penalty = ridge * (candidate @ candidate) / 2
        return counts @ (np.logaddexp(0, logits) - targets * logits) + penalty

    for _ in range(MAX_ITERATIONS):
        probs = sigmoid(design_matrix @ weights)
        gradient = design_matrix.T @ (counts * (probs - targets)) + ridge * weights
        hessian = design_matrix.T * (counts * probs * (1 - probs)) @ design_matrix
        step = np.linalg.solve(hessian + ridge * np.eye(len(weights)), gradient)
        while loss(weights - step) > loss(weights):
            step /= 2
        weights -= step
        if np.abs(step).max() < 1e-7:
            return weights[:-1], float(weights[-1])
    raise ConvergenceError(
        f"Logistic regression did not settle in {MAX_ITERATIONS} steps."
    )
