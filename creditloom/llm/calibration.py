"""Calibrate a classifier's raw scores as probabilities on a bounded set of labelled examples."""

import numpy as np

_INVERSE_TEMPERATURE_GRID = np.geomspace(0.1, 100, 121)
_NEWTON_STEPS = 50


def log_softmax(logits: np.ndarray) -> np.ndarray:
    shifted = logits - logits.max(axis=1, keepdims=True)
    return shifted - np.log(np.exp(shifted).sum(axis=1, keepdims=True))


def fit_inverse_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Find the `logits` multiplier that maximises the likelihood of `labels` (temperature scaling).

    Label smoothing with one pseudo-example keeps it finite when every prediction is correct.
    """
    if not len(labels):
        return 1.0
    smoothing = 1 / (len(labels) + 1)

    def loss(inverse_temperature: float) -> float:
        log_probs = log_softmax(inverse_temperature * logits)
        return (
            -(1 - smoothing) * log_probs[np.arange(len(labels)), labels].mean()
            - smoothing * log_probs.mean()
        )

    return float(min(_INVERSE_TEMPERATURE_GRID, key=loss))


def sigmoid(margins: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -margins))


def fit_logistic(
    features: np.ndarray,
    labels: np.ndarray,
    weights: np.ndarray,
    prior: np.ndarray,
    l2: float,
) -> np.ndarray:
    """Fit a logistic regression on a few features, with L2 regularisation towards `prior`."""

    def loss(coefs: np.ndarray) -> float:
        margins = features @ coefs
        log_loss = weights @ (np.logaddexp(0, margins) - labels * margins)
        return log_loss + l2 / 2 * ((coefs - prior) ** 2).sum()

    coefs = prior
    for _ in range(_NEWTON_STEPS):
        probs = sigmoid(features @ coefs)
        gradient = features.T @ (weights * (probs - labels)) + l2 * (coefs - prior)
        hessian = (features.T * (weights * probs * (1 - probs))) @ features
        step = np.linalg.solve(hessian + l2 * np.eye(len(prior)), gradient)
        coefs = min(
            (coefs - step / 4**n_backtracks for n_backtracks in range(5)), key=loss
        )
        if np.abs(step).max() < 1e-9:
            break
    return coefs
