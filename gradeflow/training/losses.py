"""Ordinal and softmax losses on a matrix of logits, with their derivatives."""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from gradeflow.constants import GRADES, THRESHOLDS
from gradeflow.training.blocks import Sums

_ROUNDING_ERROR = 1e-13


class LossTerms(NamedTuple):
    """Loss contribution per row and logit, and the loss's first and second derivatives with respect to that logit."""

    cost: np.ndarray
    slope: np.ndarray
    curvature: np.ndarray


@dataclass(frozen=True)
class OrdinalLoss:
    """Binary cross-entropy averaged over the thresholds, with a positive-class weight per threshold."""

    positive_weights: np.ndarray | float = 1.0
    width = len(THRESHOLDS)

    def targets(self, grades: np.ndarray) -> np.ndarray:
        """Encode grades as one binary target per threshold."""
        return np.greater_equal.outer(grades, THRESHOLDS).astype(np.float64)

    def predict(self, logits: np.ndarray) -> np.ndarray:
        """Predict the grade as the number of thresholds with a positive logit."""
        return (logits > 0).sum(axis=-1)

    def terms(self, logits: np.ndarray, targets: np.ndarray) -> LossTerms:
        """Compute the loss terms for hard or soft targets."""
        pos_weight = self.positive_weights * targets / self.width
        total_weight = pos_weight + (1 - targets) / self.width
        exp_neg_abs = np.exp(-np.abs(logits))
        probability = np.where(logits > 0, 1, exp_neg_abs) / (1 + exp_neg_abs)
        return LossTerms(
            total_weight * np.log1p(exp_neg_abs)
            + np.where(logits > 0, total_weight - pos_weight, -pos_weight) * logits,
            total_weight * probability - pos_weight,
            total_weight * exp_neg_abs / (1 + exp_neg_abs) ** 2,
        )


@dataclass(frozen=True)
class SoftmaxLoss:
    """Softmax cross-entropy over the five grades."""

    width = len(GRADES)

    def targets(self, grades: np.ndarray) -> np.ndarray:
        """One-hot encode the grades."""
        return np.eye(self.width)[grades]

    def predict(self, logits: np.ndarray) -> np.ndarray:
        """Predict the grade with the largest logit, choosing the lowest grade on ties."""
        return logits.argmax(axis=-1)

    def terms(self, logits: np.ndarray, targets: np.ndarray) -> LossTerms:
        """Compute the loss terms for hard or soft targets, upper-bounding the Hessian by twice its diagonal."""
        shifted = logits - logits.max(axis=-1, keepdims=True)
        log_probability = shifted - np.log(np.exp(shifted).sum(axis=-1, keepdims=True))
        probability = np.exp(log_probability)
        return LossTerms(
            -targets * log_probability,
            probability - targets,
            2 * probability * (1 - probability),
        )


def newton_sums(inputs: np.ndarray, terms: LossTerms, weights: np.ndarray) -> Sums:
    """Compute the `gradient` and `hessian` of the weighted loss for each logit of a linear head."""
    weighted_inputs = inputs * weights[:, None]
    hessians = [
        (weighted_inputs * curvature[:, None]).T @ inputs
        for curvature in terms.curvature.T
    ]
    return {"gradient": terms.slope.T @ weighted_inputs, "hessian": np.stack(hessians)}


def solve_newton_systems(hessians: np.ndarray, gradients: np.ndarray) -> np.ndarray:
    """Solve one Newton system per logit.

    A single very large feature vector can cause all other curvature to be lost to rounding error. Adding a
    ridge term on the scale of that error keeps the step a descent direction.
    """
    ridge = _ROUNDING_ERROR * hessians * np.eye(hessians.shape[-1])
    return np.linalg.solve(hessians + ridge, gradients[..., None])[..., 0]
