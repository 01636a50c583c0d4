"""Fit multiple linear models with a margin loss in shared passes over the data.

Each model minimizes ``|w|^2 / 2 + cost * sum of per-row losses``. A job's folds, classes, resamples and costs
differ only in their sample weights and targets, so one matrix product per block covers all of them.
"""

from __future__ import annotations

import logging
from collections import deque
from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np

from modelyard.models.examples import BlockDataset
from modelyard.operators.matrices import BlockTransform

log = logging.getLogger(__name__)

_ROWS_PER_BATCH = 2048
_LBFGS_HISTORY_SIZE = 20


class Loss(NamedTuple):
    """A loss function.

    ``evaluate(outputs, targets)`` returns the losses and their gradients. ``curvature`` is a typical second derivative.
    """

    evaluate: Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]
    curvature: float


def hinge_loss(smoothing: float = 0.5) -> Loss:
    """Return the hinge loss for targets of -1 and 1, smoothed within ``smoothing`` of the margin."""

    def evaluate(
        outputs: np.ndarray, targets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        violation = 1 + smoothing - targets * outputs
        grad = np.clip(violation / (2 * smoothing), 0, 1)
        return grad * (violation - smoothing * grad), -targets * grad

    return Loss(evaluate, 0.25 / smoothing)


def absolute_loss(smoothing: float, scale: float) -> Loss:
    """Return the absolute error loss, Huber-smoothed within ``smoothing`` of zero. ``scale`` is a typical error."""

    def evaluate(
        outputs: np.ndarray, targets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        error = outputs - targets
        grad = np.clip(error / smoothing, -1, 1)
        return grad * (error - smoothing * grad / 2), grad

    return Loss(evaluate, 1 / scale)


def fit_linear_models(
    dataset: BlockDataset,
    feature_map: BlockTransform,
    loss: Loss,
    costs: Sequence[float],
    tolerance: float = 1e-4,
    max_passes: int = 500,
) -> np.ndarray:
    """Fit all models and return weights of shape (features + 1, costs, subsets, targets), intercept last.

    ``dataset`` holds the inputs to ``feature_map``, one column per target, and one sample weight column per subset.
    A model has converged when the predicted relative improvement of its objective is below ``tolerance``.
    Raises ``ArithmeticError`` if any model has not converged after ``max_passes``.
    """
    n_inputs, n_targets, n_subsets = dataset.widths
    n_features = feature_map(np.zeros((1, n_inputs), np.float32)).shape[1] + 1

    def iter_batches(*matrices: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
        for start in range(0, len(matrices[0]), _ROWS_PER_BATCH):
            inputs, targets, sample_weights = (
                matrix[start : start + _ROWS_PER_BATCH] for matrix in matrices
            )
            yield np.hstack(
                [feature_map(inputs), np.ones((len(inputs), 1), np.float32)]
            ), targets, sample_weights

    def compute_moments(
        inputs: np.ndarray, targets: np.ndarray, sample_weights: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        batch_grams = (
            (x.T @ x).astype(np.float64)
            for x, _, _ in iter_batches(inputs, targets, sample_weights)
        )
        return sum(batch_grams), sample_weights.sum(axis=0, dtype=np.float64)

    gram, subset_sizes = dataset.total(compute_moments, n_features**2)
    shape = (len(gram), len(costs), n_subsets, n_targets)
    cost_grid = np.broadcast_to(np.reshape(costs, (-1, 1, 1)), shape[1:])

    def objective(
        weights: np.ndarray, model_indices: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        weights_f32, (_, subset_idx, target_idx) = weights.astype(
            np.float32
        ), np.unravel_index(model_indices, shape[1:])

        def compute_partial_sums(
            *matrices: np.ndarray,
        ) -> tuple[np.ndarray, np.ndarray]:
            loss_sum = np.zeros(len(model_indices))
            grad = np.zeros(weights_f32.shape)
            for features, targets, sample_weights in iter_batches(*matrices):
                losses, output_grads = loss.evaluate(
                    features @ weights_f32, targets.take(target_idx, axis=1)
                )
                model_sample_weights = sample_weights.take(subset_idx, axis=1)
                loss_sum += (losses * model_sample_weights).sum(
                    axis=0, dtype=np.float64
                )
                grad += features.T @ (output_grads * model_sample_weights)
            return loss_sum, grad

        (loss_sum, grad), cost = (
            dataset.total(compute_partial_sums, weights.size),
            cost_grid.ravel()[model_indices],
        )
        penalized = np.vstack([weights[:-1], np.zeros_like(weights[-1])])
        return (
            cost * loss_sum + _columnwise_dot(penalized, penalized) / 2,
            cost * grad + penalized,
        )

    # All subsets are drawn from the same rows, so one eigendecomposition approximates every model's Hessian.
    eigenvalues, eigenvectors = np.linalg.eigh(gram)
    hessian_scales = (
        cost_grid * loss.curvature * subset_sizes[:, None] / dataset.rows
    ).ravel()
    damping = 1 / (1 + np.outer(np.maximum(eigenvalues, 0), hessian_scales))

    def precondition(grad: np.ndarray) -> np.ndarray:
        return eigenvectors @ (damping * (eigenvectors.T @ grad))

    return _minimize(
        objective, precondition, damping.shape, tolerance, max_passes
    ).reshape(shape)


def _minimize(
    objective: Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]],
    precondition: BlockTransform,
    shape: tuple[int, int],
    tolerance: float,
    max_passes: int,
) -> np.ndarray:
    """Minimize one convex problem per column using L-BFGS with backtracking, at one data pass per step.

    ``objective`` receives only the updated columns and their indices.
    """
    weights = np.zeros(shape)
    step_size = np.ones(shape[1])
    value, grad = objective(weights, np.arange(shape[1]))
    # A model trained on a single class has an optimum of 0, where a purely relative tolerance would never be met.
    value_floor = tolerance * value
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=_LBFGS_HISTORY_SIZE)
    for iteration in range(max_passes):
        direction = _lbfgs_direction(grad, history, precondition)
        active = -_columnwise_dot(grad, direction) > 2 * tolerance * np.maximum(
            value, value_floor
        )
        if not active.any():
            log.debug(
                "%d margin models converged after %d passes", shape[1], iteration + 1
            )
            return weights
        step = direction * step_size * active
        active_idx = np.flatnonzero(active)
        new_value, new_grad = value.copy(), grad.copy()
        new_value[active_idx], new_grad[:, active_idx] = objective(
            (weights + step).take(active_idx, axis=1), active_idx
        )
        history.append((step, new_grad - grad))
        accepted = new_value <= value
        weights = weights + step * accepted
        step_size = np.where(accepted, 1.0, step_size / 2)
        value = np.where(accepted, new_value, value)
        grad = np.where(accepted, new_grad, grad)
    raise ArithmeticError(
        f"the margin models had not converged after {max_passes} passes"
    )


def _lbfgs_direction(
    grad: np.ndarray,
    history: Sequence[tuple[np.ndarray, np.ndarray]],
    precondition: BlockTransform,
) -> np.ndarray:
    residual, alphas = -grad, []
    for step, grad_diff in reversed(history):
        alphas.append(
            _safe_divide(
                _columnwise_dot(step, residual), _columnwise_dot(step, grad_diff), 0
            )
        )
        residual = residual - alphas[-1] * grad_diff
    direction = precondition(residual)
    if history:
        step, grad_diff = history[-1]
        scale = _safe_divide(
            _columnwise_dot(step, grad_diff),
            _columnwise_dot(grad_diff, precondition(grad_diff)),
            1,
        )
        direction *= np.where(scale > 0, scale, 1)
    for (step, grad_diff), alpha in zip(history, reversed(alphas)):
        direction += (
            alpha
            - _safe_divide(
                _columnwise_dot(grad_diff, direction),
                _columnwise_dot(step, grad_diff),
                0,
            )
        ) * step
    return direction


def _columnwise_dot(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->j", left, right)


def _safe_divide(
    numerator: np.ndarray, denominator: np.ndarray, default: float
) -> np.ndarray:
    return np.divide(
        numerator,
        denominator,
        out=np.full_like(numerator, default),
        where=denominator > 1e-12,
    )
