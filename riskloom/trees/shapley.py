"""Compute exact path-dependent Shapley values of a tree ensemble for a batch of rows.

Given a subset of known inputs, a tree is evaluated by following the row at splits on known inputs and taking the
cover-weighted mean at all other splits (Lundberg et al., 2018). A leaf with value ``v`` then contributes
``v * prod(o[k] if k is known else z[k])`` over the inputs ``k`` on its path, where ``o[k]`` indicates whether the row
meets the path's conditions on ``k`` and ``z[k]`` is the fraction of the cover that does. Input ``j`` of this product
has the Shapley value ``v * (o[j] - z[j])`` times the integral over ``t`` from 0 to 1 of
``prod(t * o[k] + (1 - t) * z[k] for k != j)``, a polynomial that Gauss-Legendre quadrature integrates exactly.
"""

from __future__ import annotations

import math
from functools import cache, cached_property

import numpy as np

from riskloom.trees.ensemble import LEAF, Ensemble, thresholds_by_input

# A tree's thresholds partition the input space into a grid, with constant attributions within each cell.
# Small grids are precomputed as lookup tables, subject to a memory budget for the whole ensemble.
_MOST_CELLS_PER_TREE = 1 << 12
_MAX_CELLS = 1 << 21
_VALUES_PER_SLICE = 1 << 17


class Explainer:
    """Compute feature attributions for an ensemble's summed leaf values. Lookup tables are built lazily."""

    def __init__(self, trees: Ensemble):
        self.trees = trees

    @property
    def expected_total(self) -> float:
        """The ensemble's expected value when no input is known."""
        nodes = self.trees.nodes
        leaves = self.trees.nodes[self.trees.leaf_nodes]
        root_covers = np.repeat(
            nodes["cover"][self.trees.starts[:-1]], np.diff(self.trees.leaf_starts)
        )
        return float((leaves["leaf_value"] * leaves["cover"] / root_covers).sum())

    def attributions(self, matrix: np.ndarray) -> np.ndarray:
        """Return one Shapley value per row and column of ``matrix``."""
        columns = np.ascontiguousarray(matrix.T)
        intervals = {
            idx: np.searchsorted(ends, columns[idx])
            for idx, ends in self._interval_ends.items()
        }
        result = np.zeros(columns.shape)
        for paths, grid in zip(self._paths, self._grids):
            if grid is None:
                contributions = paths.attributions(columns[paths.inputs])
            else:
                offsets, table = grid
                contributions = table.take(
                    sum(offset.take(intervals[idx]) for idx, offset in offsets.items()),
                    axis=1,
                )
            for idx, contribution in zip(paths.inputs, contributions):
                result[idx] += contribution
        return result.T

    @cached_property
    def _interval_ends(self) -> dict[int, np.ndarray]:
        return _interval_ends(self.trees.nodes)

    @cached_property
    def _paths(self) -> list[_LeafPaths]:
        return [_LeafPaths(tree) for tree in self.trees if len(tree) > 1]

    @cached_property
    def _grids(self) -> list[tuple[dict[int, np.ndarray], np.ndarray] | None]:
        return [self._grid(paths) for paths in self._paths]

    def _grid(
        self, paths: _LeafPaths
    ) -> tuple[dict[int, np.ndarray], np.ndarray] | None:
        """Return a tree's cell offsets per ensemble interval and attributions per cell, or ``None`` if over budget."""
        stride = math.prod(map(len, paths.interval_ends.values()))
        if stride > min(_MOST_CELLS_PER_TREE, _MAX_CELLS // len(self._paths)):
            return None
        offsets = {}
        for idx, ends in paths.interval_ends.items():
            stride //= len(ends)
            offsets[idx] = stride * np.searchsorted(ends, self._interval_ends[idx])
        corners = np.array(
            [
                axis.ravel()
                for axis in np.meshgrid(*paths.interval_ends.values(), indexing="ij")
            ]
        )
        return offsets, paths.attributions(corners)


class _LeafPaths:
    """A tree's root-to-leaf paths, stored as an interval and cover fraction for each input on each path."""

    def __init__(self, tree: np.ndarray):
        self.interval_ends = _interval_ends(tree)
        self.inputs = list(self.interval_ends)
        nodes = tree.tolist()
        unbounded = (-np.inf, np.inf, 1.0)
        leaf_values, paths, stack = [], [], [(0, {})]
        while stack:
            node_idx, path = stack.pop()
            input_no, threshold, left, right, value, cover = nodes[node_idx]
            if input_no == LEAF:
                leaf_values.append(value)
                paths.append(
                    [
                        (self.inputs.index(idx), *condition)
                        for idx, condition in path.items()
                    ]
                )
                continue
            low, high, fraction = path.get(input_no, unbounded)
            for child, interval in (
                (left, (low, min(high, threshold))),
                (right, (max(low, threshold), high)),
            ):
                stack.append(
                    (
                        child,
                        path
                        | {input_no: (*interval, fraction * nodes[child][-1] / cover)},
                    )
                )

        # Pad shorter paths with always-true conditions, which do not affect the Shapley values.
        max_length = max(map(len, paths))
        padded = np.array(
            [path + [(0, *unbounded)] * (max_length - len(path)) for path in paths]
        )
        self._input = padded[..., 0].astype(np.intp)
        self._low, self._high, self._share = (
            padded[..., [field]] for field in (1, 2, 3)
        )
        self._value = np.array(leaf_values)[:, None, None]

    def attributions(self, columns: np.ndarray) -> np.ndarray:
        """Return Shapley values with the same shape as ``columns``, which has one row per entry of ``inputs``."""
        chunks = np.array_split(
            columns,
            1 + columns.shape[1] * self._input.size // _VALUES_PER_SLICE,
            axis=1,
        )
        return np.hstack([self._integrate(chunk) for chunk in chunks])

    def _integrate(self, columns: np.ndarray) -> np.ndarray:
        values = columns[self._input]
        delta = ((values > self._low) & (values <= self._high)) - self._share
        integral = np.zeros(delta.shape)
        for point, weight in _quadrature(self._input.shape[1]):
            factors = self._share + point * delta
            integral += (
                weight * self._value * factors.prod(axis=1, keepdims=True) / factors
            )
        contributions = delta * integral
        return np.array(
            [
                contributions[self._input == idx].sum(axis=0)
                for idx in range(len(columns))
            ]
        )


def _interval_ends(nodes: np.ndarray) -> dict[int, np.ndarray]:
    """Return the upper bounds of the intervals between thresholds for each input used in a split."""
    return {
        idx: np.append(thresholds, np.inf)
        for idx, thresholds in thresholds_by_input(nodes).items()
    }


@cache
def _quadrature(factors: int) -> list[tuple[float, float]]:
    """Return quadrature points and weights on [0, 1], exact for products of fewer than ``factors`` linear terms."""
    points, weights = np.polynomial.legendre.leggauss((factors + 1) // 2)
    return list(zip((points + 1) / 2, weights / 2))
