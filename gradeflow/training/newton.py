"""Damped Newton optimizer for a linear head, with communication cost linear in the feature width.

A full Hessian for 2,048 features takes 34 MB per logit and task, so curvature is only computed in a subspace of
bounded dimension. For a narrow head this is the full parameter space. For a wide head it is spanned by the
preconditioned gradients of previous passes, shared across logits, forming a block Krylov subspace as in Newton-CG
(Vinyals and Povey, 2012). In both cases a step takes one pass over the data and is exact within the subspace, so no
line search is needed.
"""

import math
from dataclasses import dataclass

import numpy as np

from gradeflow.training.blocks import Sums
from gradeflow.training.losses import LossTerms, solve_newton_systems

MAX_DIRECTIONS = 72

# Marquardt damping, as a multiple of each feature's curvature. It slows the fit along directions that
# are weakly supported by the data, which prevents overfitting on small training sets.
DAMPING = 3.0
_MIN_CURVATURE = 1e-9
# A gradient extends the basis only if its orthogonal residual exceeds this fraction of its norm.
_MIN_NOVELTY = 1e-6


def compute_curvature_sums(
    inputs: np.ndarray, terms: LossTerms, weights: np.ndarray, directions: np.ndarray
) -> Sums:
    """Compute each logit's `gradient`, subspace `hessian`, and the `diagonal` and `bias_row` of its full Hessian."""
    slopes = terms.slope.T * weights
    curvatures = terms.curvature.T * weights
    projected = inputs @ directions.T
    return {
        "gradient": slopes @ inputs,
        "hessian": np.stack(
            [(projected.T * curvature) @ projected for curvature in curvatures]
        ),
        "diagonal": curvatures @ np.square(inputs),
        "bias_row": curvatures @ inputs,
    }


def _extend_basis(directions: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Extend the orthonormal basis using Gram-Schmidt. When it is full, evict the oldest directions except the first."""
    for candidate in candidates:
        residual = candidate
        # Orthogonalize twice, since a single pass is inaccurate when most of the candidate cancels out.
        for _ in range(2):
            residual = residual - directions @ residual @ directions
        if np.linalg.norm(residual) > _MIN_NOVELTY * np.linalg.norm(candidate):
            directions = np.vstack([directions, residual / np.linalg.norm(residual)])
    return np.vstack([directions[:1], directions[1:][1 - MAX_DIRECTIONS :]])


@dataclass(frozen=True)
class Optimizer:
    """Optimizer state: the next pass's `directions`, the pending `step` and `step_size`, and the last training `loss`.

    The step size starts at 1 and is halved whenever the loss increases, which also dampens the noise from mixup.
    """

    directions: np.ndarray
    step: np.ndarray
    step_size: float = 1.0
    loss: float = math.inf

    @classmethod
    def start(cls, n_logits: int, width: int) -> "Optimizer":
        """Create the initial state. For a wide head, the basis starts with only the bias direction."""
        directions = (
            np.eye(width + 1) if width < MAX_DIRECTIONS else np.eye(1, width + 1, width)
        )
        return cls(directions, np.zeros((n_logits, width + 1)))

    @classmethod
    def from_record(cls, record: dict) -> "Optimizer":
        """Restore the state serialized by `to_record`."""
        return cls(
            np.array(record["directions"]),
            np.array(record["step"]),
            record["step_size"],
            record["loss"],
        )

    def to_record(self) -> dict:
        """Return the state as a JSON-serializable dict."""
        return vars(self) | {
            "directions": self.directions.tolist(),
            "step": self.step.tolist(),
        }

    @property
    def spans_everything(self) -> bool:
        """Whether the basis spans the full parameter space. If not, a warm-up pass is needed before the first step."""
        return len(self.directions) == self.directions.shape[1]

    def moved(self, coefficients: np.ndarray) -> np.ndarray:
        """Return the coefficients after applying the pending step."""
        return coefficients + self.step_size * self.step

    def planned(
        self, coefficients: np.ndarray, sums: Sums, weight_decay: float
    ) -> "Optimizer":
        """Return the next state, given the training loss and `compute_curvature_sums` totals at `coefficients`."""
        if "gradient" not in sums:
            return Optimizer(
                self.directions, np.zeros_like(coefficients), self.step_size, self.loss
            )
        names = ("train_loss", "gradient", "hessian", "diagonal", "bias_row")
        loss, gradient, hessian, diagonal, bias_row = (
            sums[name] / sums["train_weight"] for name in names
        )
        gradient = gradient + weight_decay * coefficients
        means = bias_row / (bias_row[:, -1:] + _MIN_CURVATURE)
        # Curvature of each mean-centered feature (the bias absorbs the mean); 0 for the bias itself.
        centered_curvature = np.maximum(diagonal - bias_row * means, 0)
        damping_diagonal = DAMPING * centered_curvature + weight_decay + _MIN_CURVATURE
        damped_hessian = (
            hessian + (self.directions * damping_diagonal[:, None]) @ self.directions.T
        )
        step = (
            -solve_newton_systems(damped_hessian, gradient @ self.directions.T)
            @ self.directions
        )
        scaled_gradient = (gradient - means * gradient[:, -1:]) / damping_diagonal
        scaled_gradient[:, -1] = 0
        loss_increased = loss > self.loss and not math.isclose(loss, self.loss)
        step_size = self.step_size / (2 if loss_increased else 1)
        return Optimizer(
            _extend_basis(self.directions, scaled_gradient),
            step,
            step_size,
            float(loss),
        )
