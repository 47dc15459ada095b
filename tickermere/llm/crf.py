"""A two-state linear-chain conditional random field (Lafferty et al., 2001), vectorized over many sequences."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

MAX_LOG_ODDS = 200.0


@dataclass(frozen=True)
class LinearChainCRF:
    """A binary CRF. ``weights`` map features to log odds of state 1; ``transitions[i, j]`` scores state i to j."""

    weights: np.ndarray
    transitions: np.ndarray

    def marginals(self, log_odds: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the marginal probability of state 1 at each position, given its sequence's ``features @ weights``."""
        factors, _ = self._factors(log_odds, offsets)
        return _forward_backward(factors, offsets)[0][:, 1].sum(axis=0)

    def loss(
        self, features: np.ndarray, offsets: np.ndarray, labels: np.ndarray
    ) -> tuple[float, np.ndarray]:
        """Return the negative log-likelihood of ``labels`` and its gradient (weights first, then transitions)."""
        factors, has_previous = self._factors(features @ self.weights, offsets)
        residuals, log_partition = _forward_backward(factors, offsets)
        observed = np.roll(labels, 1), labels, np.arange(len(labels))
        residuals[observed] -= 1
        gradient = np.append(
            residuals[:, 1].sum(axis=0) @ features, residuals @ has_previous
        )
        return log_partition - np.log(factors[observed]).sum(), gradient

    def _factors(
        self, log_odds: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return factors by (previous state, state, position) and a transition mask that is 0 at sequence starts."""
        has_previous = np.ones(len(log_odds) + 1)
        has_previous[offsets] = 0
        unary = log_odds.clip(-MAX_LOG_ODDS, MAX_LOG_ODDS) / 2
        return (
            np.exp(
                self.transitions[:, :, None] * has_previous[:-1]
                + np.stack([-unary, unary])
            ),
            has_previous[:-1],
        )


def _propagate_messages(factors: np.ndarray, max_length: int) -> np.ndarray:
    """Compute each position's incoming message with a prefix scan that doubles the product length at each step."""
    products = factors / factors.sum(axis=(0, 1))
    step = 1
    while step < max_length:
        combined = np.einsum(
            "ijn,jkn->ikn", products[:, :, :-step], products[:, :, step:]
        )
        products[:, :, step:] = combined / combined.sum(axis=(0, 1))
        step *= 2
    return np.hstack([np.full((2, 1), 0.5), products.sum(axis=0)])[:, :-1]


def _forward_backward(
    factors: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, float]:
    """Return pairwise marginals indexed by (previous state, state, position), and the log partition function."""
    max_length = np.diff(offsets).max(initial=0)
    forward = _propagate_messages(factors, max_length)[:, None] * factors
    backward = _propagate_messages(
        np.ascontiguousarray(factors.transpose(1, 0, 2)[:, :, ::-1]), max_length
    )[:, ::-1]
    joint = forward * backward
    return joint / joint.sum(axis=(0, 1)), np.log(forward.sum(axis=(0, 1))).sum()


def fit_crf(
    features: np.ndarray, offsets: np.ndarray, labels: np.ndarray, penalty: float
) -> LinearChainCRF:
    """Fit a CRF by minimizing the negative log-likelihood plus the L2 term ``penalty * ||params||^2 / 2``."""

    def build_model(params: np.ndarray) -> LinearChainCRF:
        return LinearChainCRF(params[:-4], params[-4:].reshape(2, 2))

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        loss, gradient = build_model(params).loss(features, offsets, labels)
        n_positions = max(len(labels), 1)
        return (loss + penalty * params @ params / 2) / n_positions, (
            gradient + penalty * params
        ) / n_positions

    return build_model(_minimize_bfgs(objective, np.zeros(features.shape[1] + 4)))


def _minimize_bfgs(
    objective: Callable,
    params: np.ndarray,
    max_iter: int = 200,
    tolerance: float = 1e-6,
) -> np.ndarray:
    """Minimize a strictly convex function using BFGS with a backtracking line search."""
    identity = inverse_hessian = np.eye(len(params))
    value, gradient = objective(params)
    for _ in range(max_iter):
        step = -inverse_hessian @ gradient
        while -gradient @ step > tolerance:
            next_value, next_gradient = objective(params + step)
            if next_value <= value + 1e-4 * gradient @ step:
                break
            step /= 2
        else:
            break
        gradient_delta = next_gradient - gradient
        correction = identity - np.outer(step, gradient_delta) / (step @ gradient_delta)
        inverse_hessian = correction @ inverse_hessian @ correction.T + np.outer(
            step, step
        ) / (step @ gradient_delta)
        params = params + step
        value = next_value
        gradient = next_gradient
    return params
