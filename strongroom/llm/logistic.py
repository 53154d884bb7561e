"""Logistic regression solvers for the classifiers' bounded training samples."""

from dataclasses import dataclass

import numpy as np

from strongroom.llm.ragged import prefix_sums

_MAX_ITERATIONS = 100
_CONVERGENCE_TOLERANCE = 1e-3
_INTERCEPT_PENALTY = 0.01


@dataclass(frozen=True)
class LinearModel:
    weights: np.ndarray
    intercept: float = 0.0

    def __call__(self, features: np.ndarray) -> np.ndarray:
        """Return each row's logit, bitwise identical regardless of the other rows in the batch."""
        return (features * self.weights).sum(axis=1) + self.intercept


def probability(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def fit_ridge(
    features: np.ndarray,
    targets: np.ndarray,
    penalty: float,
    *,
    prior: float = 0.0,
    intercept_penalty: float = _INTERCEPT_PENALTY,
) -> LinearModel:
    """Fit by Newton's method with L2 shrinkage towards ``prior``. Targets may be soft labels."""
    design = np.column_stack([features, np.ones(len(features))])
    penalties = np.append(np.full(features.shape[1], penalty), intercept_penalty)
    prior_mean = np.append(np.full(features.shape[1], prior), 0.0)

    def loss(weights: np.ndarray) -> float:
        logits = design @ weights
        log_loss = np.logaddexp(0, logits).sum() - targets @ logits
        return log_loss + penalties @ (weights - prior_mean) ** 2 / 2

    weights = prior_mean
    for _ in range(_MAX_ITERATIONS):
        probs = probability(design @ weights)
        gradient = design.T @ (probs - targets) + penalties * (weights - prior_mean)
        weighted_design = design * np.sqrt(probs * (1 - probs))[:, None]
        step = np.linalg.solve(
            weighted_design.T @ weighted_design + np.diag(penalties), gradient
        )
        current_loss = loss(weights)
        while (
            gradient @ step > _CONVERGENCE_TOLERANCE
            and loss(weights - step) > current_loss
        ):
            step /= 2
        weights = weights - step
        if gradient @ step <= _CONVERGENCE_TOLERANCE:
            break
    return LinearModel(weights[:-1], float(weights[-1]))


def fit_nonnegative_lasso(
    entries: tuple[np.ndarray, np.ndarray, np.ndarray],
    num_features: int,
    targets: np.ndarray,
    penalty: float,
) -> LinearModel:
    """Fit sparse, non-negative weights to a matrix in COO format (rows, columns, values).

    Uses coordinate descent with an L1 penalty. Non-negative weights ensure that padding a document
    with benign text cannot mask its content.
    """
    order = np.argsort(entries[1], kind="stable")
    column_ends = prefix_sums(np.bincount(entries[1], minlength=num_features))[1:]
    rows_by_column = np.split(entries[0][order], column_ends)
    values_by_column = np.split(entries[2][order], column_ends)
    weights = np.zeros(num_features)
    intercept = np.log((targets.sum() + 1) / ((1 - targets).sum() + 2))
    logits = np.full(len(targets), intercept)
    for iteration in range(_MAX_ITERATIONS):
        for column in (
            range(num_features) if iteration % 10 == 0 else np.flatnonzero(weights)
        ):
            rows = rows_by_column[column]
            values = values_by_column[column]
            step = max(
                -weights[column],
                _coordinate_step(logits[rows], targets[rows], values, penalty),
            )
            weights[column] += step
            logits[rows] += step * values
        step = _coordinate_step(
            logits, targets, np.ones(len(logits)), _INTERCEPT_PENALTY * intercept
        )
        intercept = intercept + step
        logits = logits + step
    return LinearModel(weights, float(intercept))


def _coordinate_step(
    logits: np.ndarray, targets: np.ndarray, values: np.ndarray, penalty_gradient: float
) -> float:
    """Return a damped Newton step for one coordinate, clipped to [-1, 1]."""
    probs = probability(logits)
    curvature = (probs * (1 - probs)) @ values**2 + _INTERCEPT_PENALTY
    return min(
        1.0, max(-1.0, ((targets - probs) @ values - penalty_gradient) / curvature)
    )
