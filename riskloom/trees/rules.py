"""Tree growth constraints and regularization, with split scores and leaf values from gradient and hessian sums."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

# Gains below this are treated as floating-point error.
_MIN_GAIN = 1e-9
# A nearly pure leaf has a near-zero hessian; clipping its Newton step keeps the log-odds finite.
_MAX_DELTA_STEP = 10.0
# Quantize leaf values to this unit so that they sum exactly and rounding error in the totals cannot break ties.
_VALUE_UNIT = 2.0**-36


@dataclass(frozen=True)
class TreeParams:
    """Hyperparameters shared by all tree learners. ``None`` means no limit."""

    boosted: bool
    trees: int
    learning_rate: float = 1.0
    max_depth: int | None = None
    max_leaves: int | None = None
    min_leaf_rows: int = 1
    min_split_rows: int = 2
    min_leaf_hessian: float = 1e-3
    min_gain: float = 0.0
    l1: float = 0.0
    l2: float = 0.0
    row_share: float = 1.0
    column_share: float = 1.0
    split_columns: str | None = None
    bootstrap: bool = False
    balanced: bool = False
    seed: int = 42

    def class_weights(self, counts: Sequence[int]) -> list[float]:
        """Return the sample weight for each class: 1, or if ``balanced``, weights that equalize the class totals."""
        return [
            sum(counts) / (2 * count) if self.balanced and count else 1.0
            for count in counts
        ]

    def split_scores(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Sum both children's scores given their gradient, hessian and row totals; 0 if either child is too small."""
        min_totals = np.minimum(left[1:], right[1:])
        scores = self.leaf_scores(left[0], left[1]) + self.leaf_scores(
            right[0], right[1]
        )
        scores[
            (min_totals[0] < self.min_leaf_hessian)
            | (min_totals[1] < self.min_leaf_rows)
        ] = 0
        return scores

    def worth_splitting(self, gains: np.ndarray) -> np.ndarray:
        return gains > max(self.min_gain, _MIN_GAIN)

    def leaf_values(self, gradient: np.ndarray, hessian: np.ndarray) -> np.ndarray:
        """Compute each leaf's contribution to the margin from its gradient and hessian sums."""
        step = -np.copysign(self._shrunk(gradient), gradient) / np.maximum(
            hessian + self.l2, 1e-12
        )
        values = step.clip(-_MAX_DELTA_STEP, _MAX_DELTA_STEP) * (
            self.learning_rate if self.boosted else 1 / self.trees
        )
        return np.rint(values / _VALUE_UNIT) * _VALUE_UNIT

    def leaf_scores(self, gradient: np.ndarray, hessian: np.ndarray) -> np.ndarray:
        """Return twice the loss reduction for leaves with these gradient and hessian sums."""
        return self._shrunk(gradient) ** 2 / np.maximum(hessian + self.l2, 1e-12)

    def columns_per_split(self, n_cols: int) -> int:
        return max(
            1,
            int(
                {"sqrt": math.sqrt(n_cols), "log2": math.log2(n_cols), None: n_cols}[
                    self.split_columns
                ]
            ),
        )

    def _shrunk(self, gradient: np.ndarray) -> np.ndarray:
        """Apply L1 soft-thresholding to the gradient. The sign is not necessarily preserved."""
        return np.maximum(abs(gradient) - self.l1, 0) if self.l1 else gradient
