"""Shared classifier training utilities: bounded deterministic sampling and an optimiser."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sample_by_id(df: DataFrame, limit: int, seed: int) -> DataFrame:
    """Sample up to ``limit`` rows, taking those with the lowest seeded hash of ``doc_id``.

    Pre-filtering on the hash leaves only slightly more than ``limit`` rows for the final sort.
    """
    sample_key = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id"), 11) / 2.0**53
    candidates_df = df.filter(sample_key < (1.1 * limit + 100) / max(df.count(), 1))
    return candidates_df.orderBy(sample_key, "doc_id").limit(limit)


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return (1 + np.tanh(logits / 2)) / 2


class Adam:
    """Adam optimiser (Kingma and Ba, 2015) that updates parameter arrays in place."""

    def __init__(self, parameters: Sequence[np.ndarray]) -> None:
        self._parameters = parameters
        self._means = [np.zeros_like(param) for param in parameters]
        self._squares = [np.zeros_like(param) for param in parameters]
        self._steps = 0

    def step(self, gradients: Sequence[np.ndarray], learning_rate: float) -> None:
        """Apply one Adam update to every parameter."""
        self._steps += 1
        for param, gradient, first_moment, second_moment in zip(
            self._parameters, gradients, self._means, self._squares
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.02 * (gradient**2 - second_moment)
            denominator = np.sqrt(second_moment / (1 - 0.98**self._steps)) + 1e-8
            param -= learning_rate * first_moment / (1 - 0.9**self._steps) / denominator
