"""The proportional-odds model: P(grade >= k) = sigmoid(features . weights - threshold[k])."""

from collections import deque
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

import numpy as np

MAX_STEPS = 150
LBFGS_HISTORY_SIZE = 8
RELATIVE_TOLERANCE = 1e-5
INITIAL_ROOT = 0.03
# Outcome variance of a well-fitted row. Only used to precondition the optimizer.
TYPICAL_VARIANCE = 0.01

# Maps a parameter vector to (loss, gradient).
Objective = Callable[[np.ndarray], tuple[float, np.ndarray]]


@dataclass(frozen=True)
class SparseRows:
    """A CSR-style matrix whose row `r` spans the next `lengths[r]` `slots` and `values`."""

    lengths: np.ndarray
    slots: np.ndarray
    values: np.ndarray

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Return the dot product of each row with `weights`."""
        products = np.zeros(len(self.lengths))
        nonempty = self.lengths > 0
        row_offsets = (np.cumsum(self.lengths) - self.lengths)[nonempty]
        products[nonempty] = np.add.reduceat(
            weights.take(self.slots) * self.values, row_offsets
        )
        return products

    def add_to(self, total: np.ndarray, row_weights: np.ndarray) -> None:
        """Add the weighted sum of the rows to `total` in place."""
        np.add.at(total, self.slots, np.repeat(row_weights, self.lengths) * self.values)


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)


def fit_cumulative_link(
    features: Sequence[SparseRows],
    num_features: int,
    labels: np.ndarray,
    sample_weights: np.ndarray,
    reg_param: float,
    nonnegative: bool,
) -> tuple[np.ndarray, np.ndarray]:
    """Fit `num_features` weights and increasing thresholds by penalized maximum likelihood.

    `features` holds consecutive chunks of rows, and `labels` their grades as consecutive integers
    from 0. Thresholds are parameterized as the first threshold and the log of each gap, which keeps
    them ordered. Regularization is L2. With `nonnegative`, the fitted parameters are the square
    roots of the weights, which makes the penalty a non-negative lasso on the weights.
    """
    num_thresholds = int(labels.max(initial=0))
    if not num_thresholds:
        return np.zeros(num_features), np.zeros(0)
    chunk_ends = np.cumsum([len(chunk.lengths) for chunk in features])

    def unpack_params(params: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        weights = params[:num_features] ** 2 if nonnegative else params[:num_features]
        return weights, np.cumsum(
            [params[num_features], *np.exp(params[num_features + 1 :])]
        )

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        raw_weights, (weights, thresholds) = params[:num_features], unpack_params(
            params
        )
        scores = np.concatenate([chunk.times(weights) for chunk in features])
        loss, score_grad, threshold_grad = log_loss(
            scores, thresholds, labels, sample_weights
        )
        weight_grad = np.zeros(num_features)
        for chunk, row_weights in zip(features, np.split(score_grad, chunk_ends)):
            chunk.add_to(weight_grad, row_weights)
        raw_grad = (
            2 * raw_weights * weight_grad if nonnegative else weight_grad
        ) + 2 * reg_param * raw_weights
        gap_grad = np.cumsum(threshold_grad[::-1])[::-1] * [1, *np.diff(thresholds)]
        return loss + reg_param * raw_weights @ raw_weights, np.concatenate(
            [raw_grad, gap_grad]
        )

    initial_params = np.zeros(num_features + num_thresholds)
    initial_params[:num_features] = INITIAL_ROOT if nonnegative else 0
    # Frequent features have much higher curvature than rare ones, so they need smaller steps.
    curvature = np.concatenate(
        [np.zeros(num_features), np.full(num_thresholds, sample_weights.sum())]
    )
    for chunk, row_weights in zip(features, np.split(sample_weights, chunk_ends)):
        replace(chunk, values=chunk.values**2).add_to(curvature, row_weights)
    return unpack_params(
        _minimise_lbfgs(
            objective,
            initial_params,
            1 / (TYPICAL_VARIANCE * curvature + 2 * reg_param),
        )
    )


def log_loss(
    scores: np.ndarray,
    thresholds: np.ndarray,
    labels: np.ndarray,
    sample_weights: np.ndarray,
) -> tuple[float, np.ndarray, np.ndarray]:
    """Return the weighted negative log-likelihood and its score and threshold gradients."""
    edges = np.concatenate([[-np.inf], thresholds, [np.inf]])
    lower, upper = edges[labels], edges[labels + 1]
    gap_factor = -np.expm1(lower - upper)
    losses = (
        np.logaddexp(0, lower - scores)
        + np.logaddexp(0, scores - upper)
        - np.log(gap_factor)
    )
    p_below = sigmoid(lower - scores)
    p_above = sigmoid(scores - upper)
    gap_term = 1 / gap_factor - 1
    edge_grad = np.bincount(labels, sample_weights * (p_below + gap_term), len(edges))
    edge_grad -= np.bincount(
        labels + 1, sample_weights * (p_above + gap_term), len(edges)
    )
    return (
        sample_weights @ losses,
        sample_weights * (p_above - p_below),
        edge_grad[1:-1],
    )


def _minimise_lbfgs(
    objective: Objective, params: np.ndarray, preconditioner: np.ndarray
) -> np.ndarray:
    """Minimize `objective` using L-BFGS with a backtracking line search."""
    loss, gradient = objective(params)
    history = deque(maxlen=LBFGS_HISTORY_SIZE)
    for _ in range(MAX_STEPS):
        step = -_compute_lbfgs_direction(gradient, history, preconditioner)
        while True:
            with np.errstate(all="ignore"):
                next_loss, next_gradient = objective(params + step)
            if next_loss <= loss + 1e-4 * gradient @ step:
                break
            step /= 2
        grad_diff = next_gradient - gradient
        if step @ grad_diff > 0:
            history.append((step, grad_diff))
        converged = loss - next_loss <= RELATIVE_TOLERANCE * loss
        params = params + step
        loss = next_loss
        gradient = next_gradient
        if converged:
            break
    return params


def _compute_lbfgs_direction(
    gradient: np.ndarray, history: deque, preconditioner: np.ndarray
) -> np.ndarray:
    if not history:
        return (
            preconditioner
            * gradient
            / max(np.linalg.norm(preconditioner * gradient), 1)
        )
    direction, alphas = gradient.copy(), []
    for step, grad_diff in reversed(history):
        alphas.append(step @ direction / (step @ grad_diff))
        direction -= alphas[-1] * grad_diff
    step, grad_diff = history[-1]
    direction *= (
        preconditioner * (step @ grad_diff) / (grad_diff @ (preconditioner * grad_diff))
    )
    for step, grad_diff in history:
        direction += (alphas.pop() - grad_diff @ direction / (step @ grad_diff)) * step
    return direction
