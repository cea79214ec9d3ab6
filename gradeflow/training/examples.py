"""In-memory batches of training examples and their loss computation."""

from dataclasses import dataclass

import numpy as np

from gradeflow.operators.confusion import build_confusion_matrix
from gradeflow.training.blocks import Sums
from gradeflow.training.losses import OrdinalLoss, SoftmaxLoss, LossTerms


@dataclass(frozen=True)
class Examples:
    """Model inputs, targets, ground-truth grades and sample weights for one batch, with one row per example."""

    inputs: np.ndarray
    targets: np.ndarray
    grades: np.ndarray
    weights: np.ndarray

    def assess(
        self, loss: OrdinalLoss | SoftmaxLoss, logits: np.ndarray, split: str
    ) -> tuple[Sums, LossTerms]:
        """Return this batch's partial sums for the split's loss and confusion matrix, along with its loss terms."""
        terms = loss.terms(logits, self.targets)
        sums = {
            f"{split}_loss": self.weights @ terms.cost.sum(axis=1),
            f"{split}_weight": self.weights.sum(),
            f"{split}_confusion": build_confusion_matrix(
                self.grades, loss.predict(logits)
            ),
            f"{split}_n": len(self.grades),
        }
        return sums, terms
