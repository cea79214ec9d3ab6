"""A frozen hidden layer between the stored feature vectors and the trainable head."""

import hashlib
from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class ReluLayer:
    """ReLU layer computing max(0, vector @ `weights`), where `weights` has shape (n_features, n_units).

    The layer is applied to each block on every pass. Its activations can be many times larger than the input
    vectors, so recomputing them is faster than shuffling, persisting and reading them back.
    """

    weights: np.ndarray

    @property
    def width(self) -> int:
        """The number of units."""
        return self.weights.shape[1]

    @property
    def digest(self) -> str:
        """The SHA-256 hash of the weights, which identifies this layer in checkpoints."""
        return hashlib.sha256(self.weights.astype("<f8").tobytes()).hexdigest()

    def head_inputs(self, vectors: np.ndarray) -> np.ndarray:
        """Return the activations for each vector, with a trailing column of ones for the head's bias."""
        inputs = np.empty((len(vectors), self.width + 1))
        np.matmul(vectors, self.weights, out=inputs[:, :-1])
        inputs[:, -1] = 1
        return inputs.clip(0, np.inf, out=inputs)
