"""Optimizers for a head's objective: Newton's method for narrow heads, preconditioned L-BFGS for wide ones.

Backbone features are strongly correlated, so the Hessian is ill-conditioned and plain L-BFGS converges slowly.
Each pass therefore also multiplies the Hessian by probe vectors. This gives a Nyström approximation of its largest
eigenvalues (Frangella, Tropp and Udell, 2023), which preconditions L-BFGS and whose basis is the next pass's probes.
Task result size and driver memory both grow linearly with the feature width.
"""

import math
from collections import deque
from collections.abc import Callable
from functools import partial

import numpy as np

from gradeflow.training.blocks import Sums
from gradeflow.training.losses import LossTerms, newton_sums, solve_newton_systems

N_PROBES = 64
LBFGS_HISTORY_SIZE = 50
# Reset the L-BFGS history when any log-eigenvalue changes by more than this, as its curvature pairs are then stale.
_MAX_DRIFT = 0.5

# Computes a block's partial sums from its inputs, loss terms and row weights. The result includes `gradient`.
SumsFunction = Callable[[np.ndarray, LossTerms, np.ndarray], Sums]


class NewtonOptimizer:
    """Newton's method with the full Hessian. Each pass aggregates square matrices of size `side`."""

    def __init__(self, width: int, weight_decay: float):
        self.side = width
        self._ridge = weight_decay * np.eye(width + 1)

    def measure(self) -> SumsFunction:
        """Return the function that computes partial sums for the next pass."""
        return newton_sums

    def plan(
        self,
        coefficients: np.ndarray,
        gradient: np.ndarray,
        means: Sums,
        accepted: np.ndarray,
    ) -> np.ndarray:
        """Return the Newton step for each logit, given the means over all rows evaluated at `coefficients`."""
        return -solve_newton_systems(means["hessian"] + self._ridge, gradient)


def _compute_probe_sums(
    probes: np.ndarray, inputs: np.ndarray, terms: LossTerms, weights: np.ndarray
) -> Sums:
    curvatures = terms.curvature.T * weights
    products = [
        (logit_probes @ inputs.T * curvature) @ inputs
        for logit_probes, curvature in zip(probes, curvatures)
    ]
    return {
        "gradient": (terms.slope.T * weights) @ inputs,
        "products": np.stack(products),
    }


class _LogitState:
    """L-BFGS state for one logit: orthonormal `probes` and a history of (step, gradient difference) pairs."""

    def __init__(self, probes: np.ndarray, weight_decay: float):
        self.probes = probes
        self._weight_decay = weight_decay
        self._steps = deque(maxlen=LBFGS_HISTORY_SIZE)
        self._last = None

    def plan(
        self, coefficients: np.ndarray, gradient: np.ndarray, products: np.ndarray
    ) -> np.ndarray:
        """Compute the step from a newly accepted iterate using the two-loop recursion."""
        eigenvalues = self._turn_probes(products)
        if self._last is not None:
            step = coefficients - self._last[0]
            grad_diff = gradient - self._last[1]
            if np.abs(np.log(eigenvalues / self._last[2])).max() > _MAX_DRIFT:
                self._steps.clear()
            elif step @ grad_diff > 0:
                self._steps.append((step, grad_diff))
        self._last = coefficients, gradient, eigenvalues

        residual, alphas = gradient, []
        for step, grad_diff in reversed(self._steps):
            alphas.append(step @ residual / (step @ grad_diff))
            residual = residual - alphas[-1] * grad_diff
        direction = (self.probes @ residual / eigenvalues) @ self.probes
        direction += self._outside(residual) / min(
            eigenvalues[-1], self._curvature_outside()
        )
        for (step, grad_diff), alpha in zip(self._steps, reversed(alphas)):
            direction += (alpha - grad_diff @ direction / (step @ grad_diff)) * step
        return -direction

    def _outside(self, vector: np.ndarray) -> np.ndarray:
        return vector - self.probes @ vector @ self.probes

    def _curvature_outside(self) -> float:
        """Estimate the curvature orthogonal to the probes from the last step, or return infinity if unknown."""
        if not self._steps:
            return math.inf
        step, grad_diff = map(self._outside, self._steps[-1])
        return (
            max(grad_diff @ grad_diff / (step @ grad_diff), self._weight_decay)
            if step @ grad_diff > 0
            else math.inf
        )

    def _turn_probes(self, products: np.ndarray) -> np.ndarray:
        """Replace the probes with the approximate eigenvectors and return their eigenvalues in descending order."""
        products = products + self._weight_decay * self.probes
        eigenvalues, eigenvectors = np.linalg.eigh(products @ self.probes.T)
        eigenvalue_floor = max(
            self._weight_decay, np.finfo(float).eps * eigenvalues[-1]
        )
        factor = (
            eigenvectors / np.sqrt(np.maximum(eigenvalues, eigenvalue_floor))
        ).T @ products
        _, singular_values, self.probes = np.linalg.svd(factor, full_matrices=False)
        return np.maximum(singular_values**2, eigenvalue_floor)


class LbfgsOptimizer:
    """Preconditioned L-BFGS. Each pass aggregates about `side` x `side` values per logit."""

    def __init__(self, n_logits: int, width: int, weight_decay: float):
        probes = np.linalg.qr(
            np.random.default_rng(0).normal(size=(width + 1, N_PROBES))
        ).Q.T
        self.side = math.isqrt(probes.size)
        self._logits = [_LogitState(probes, weight_decay) for _ in range(n_logits)]

    def measure(self) -> SumsFunction:
        """Return the function that computes partial sums for the next pass."""
        return partial(
            _compute_probe_sums, np.stack([state.probes for state in self._logits])
        )

    def plan(
        self,
        coefficients: np.ndarray,
        gradient: np.ndarray,
        means: Sums,
        accepted: np.ndarray,
    ) -> np.ndarray:
        """Return a step for each logit whose coefficients were `accepted` as its best so far, and zero otherwise."""
        steps = np.zeros_like(coefficients)
        for index in np.flatnonzero(accepted):
            steps[index] = self._logits[index].plan(
                coefficients[index], gradient[index], means["products"][index]
            )
        return steps
