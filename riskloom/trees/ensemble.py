"""Decision trees stored as flat arrays, with vectorised traversal for batches of rows."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import numpy as np

LEAF = -1
NODE_DTYPE = np.dtype(
    [
        ("input_no", np.int32),
        ("threshold", np.float64),
        ("left_node", np.int32),
        ("right_node", np.int32),
        ("leaf_value", np.float64),
        ("cover", np.int64),
    ]
)

# Rows are processed in slices that fit the CPU cache, limited by row count and by the total size of the split bitsets.
_ROWS_PER_SLICE = 1 << 14
_BITS_PER_SLICE = 1 << 26

# Bitset lookups are faster than node-by-node traversal for a tree's upper levels, up to this many splits in total.
_MOST_LOOKUPS = 160
# The upper levels of several trees are evaluated in one batch, up to roughly this many exit nodes.
_EXITS_PER_BATCH = 256


class _UpperLevels(NamedTuple):
    """The upper levels of a batch of trees, as operations on ``size`` row bitsets: the empty set, the roots, etc.

    Each level holds the indices of its parent bitsets and split conditions, and appends all left, then all right
    children. ``exits`` lists the nodes where each tree's upper levels end, and ``exit_sets`` holds their bitset
    indices, padded with that of the empty set.
    """

    size: int
    levels: list[tuple[np.ndarray, np.ndarray]]
    exits: list[np.ndarray]
    exit_sets: np.ndarray

    def exit_numbers(self, split_masks: np.ndarray, rows: int) -> np.ndarray:
        """Return each row's exit index, with shape (trees, rows). Bitsets let one operation route many rows."""
        bitsets = np.empty((self.size, split_masks.shape[1]), np.uint8)
        end = 1 + len(self.exits)
        bitsets[0], bitsets[1:end] = 0, 255
        for parent_ids, mask_ids in self.levels:
            parents = bitsets.take(parent_ids, axis=0)
            middle = end + len(mask_ids)
            left = np.bitwise_and(
                parents, split_masks.take(mask_ids, axis=0), out=bitsets[end:middle]
            )
            end = middle + len(mask_ids)
            np.bitwise_xor(parents, left, out=bitsets[middle:end])

        # The top index bit is set for rows in the upper half of the exits. OR that half into the lower and repeat.
        bitsets = bitsets.take(self.exit_sets, axis=0)
        max_index = len(self.exit_sets) - 1
        exit_indices = np.zeros((len(self.exits), rows), np.min_scalar_type(max_index))
        for bit in reversed(range(max_index.bit_length())):
            bitsets, upper = bitsets[: 1 << bit], bitsets[1 << bit :]
            bitsets[: len(upper)] |= upper
            exit_indices += exit_indices
            exit_indices += np.unpackbits(
                np.bitwise_or.reduce(upper), axis=1, count=rows
            )
        return exit_indices


@dataclass(frozen=True, eq=False)
class Ensemble:
    """Trees concatenated into one array: tree ``i`` is ``nodes[starts[i]:starts[i + 1]]``, with its root first.

    Child indices are relative to their tree. A row goes left when its feature value is at most the threshold.
    Input is a matrix of floats, or of unsigned bin indices if the thresholds are also bin indices.
    """

    nodes: np.ndarray
    starts: np.ndarray

    @classmethod
    def of(cls, trees: Sequence[np.ndarray]) -> Ensemble:
        nodes = np.frombuffer(b"".join(tree.tobytes() for tree in trees), NODE_DTYPE)
        return cls(nodes, np.cumsum([0, *map(len, trees)]))

    def __len__(self) -> int:
        return len(self.starts) - 1

    def __iter__(self) -> Iterator[np.ndarray]:
        return (
            self.nodes[start:end] for start, end in zip(self.starts, self.starts[1:])
        )

    def __reduce__(self):
        """Exclude the cached lookup tables when the ensemble is pickled for a task."""
        return Ensemble, (self.nodes, self.starts)

    @cached_property
    def leaf_nodes(self) -> np.ndarray:
        """Node index of every leaf. A leaf's position in this array is its leaf index."""
        return np.flatnonzero(self.nodes["input_no"] == LEAF)

    @cached_property
    def leaf_starts(self) -> np.ndarray:
        """Leaf index of each tree's first leaf, followed by the total leaf count."""
        return np.searchsorted(self.leaf_nodes, self.starts)

    @cached_property
    def children(self) -> np.ndarray:
        """Left and right child of every node as indices into ``nodes``; leaves point to themselves."""
        children = np.column_stack([self.nodes["left_node"], self.nodes["right_node"]])
        children = children + self.starts[self._tree_of_node, None]
        children[self.leaf_nodes] = self.leaf_nodes[:, None]
        return children

    def splits_by_depth(self) -> Iterator[np.ndarray]:
        """Yield the indices of the internal nodes, level by level."""
        is_inner = self.nodes["input_no"] != LEAF
        level = self.starts[:-1]
        while len(level := level[is_inner[level]]):
            yield level
            level = self.children[level].ravel()

    def sum_towards_roots(self, leaf_values: np.ndarray) -> np.ndarray:
        """Return the sum of ``leaf_values`` over each node's subtree."""
        sums = np.zeros((len(self.nodes), *leaf_values.shape[1:]), leaf_values.dtype)
        sums[self.leaf_nodes] = leaf_values
        for level in reversed(list(self.splits_by_depth())):
            sums[level] = sums[self.children[level, 0]] + sums[self.children[level, 1]]
        return sums

    def leaves(self, matrix: np.ndarray) -> np.ndarray:
        """Return the leaf index of each row in each tree, with shape (rows, trees)."""
        return np.hstack(
            [
                list(self._route(chunk, self._leaf_numbers))
                for chunk in self._slices(matrix)
            ]
        ).T

    def count_leaves(self, matrix: np.ndarray, counts: np.ndarray) -> None:
        """Add each leaf's row count to ``counts`` in place, without materializing a (rows, trees) array."""
        for chunk in self._slices(matrix):
            for leaf_indices in self._route(chunk, self._leaf_numbers):
                np.add.at(counts, leaf_indices, 1)

    def totals(self, matrix: np.ndarray, tree_counts: Sequence[int]) -> np.ndarray:
        """Sum each row's leaf values over the first ``n`` trees, with one column per ``n`` in ``tree_counts``."""
        results = []
        for chunk in self._slices(matrix):
            total, partial_sums = np.zeros(len(chunk)), {}
            for count, values in enumerate(self._route(chunk, self._leaf_values)):
                if count in tree_counts:
                    partial_sums[count] = total.copy()
                total += values
            results.append(
                np.column_stack(
                    [partial_sums.get(count, total) for count in tree_counts]
                )
            )
        return np.concatenate(results)

    def _slices(self, matrix: np.ndarray) -> list[np.ndarray]:
        num_bits = len(matrix) * sum(map(len, self._thresholds.values()))
        return np.array_split(
            matrix, 1 + max(len(matrix) // _ROWS_PER_SLICE, num_bits // _BITS_PER_SLICE)
        )

    def _route(
        self, matrix: np.ndarray, node_values: np.ndarray
    ) -> Iterator[np.ndarray]:
        """For each tree, yield the ``node_values`` entry of the leaf that each row reaches."""
        split_masks = [np.empty((0, (len(matrix) + 7) // 8), np.uint8)]
        for feature, thresholds in self._thresholds.items():
            cutoffs = (
                thresholds.astype(matrix.dtype)
                if matrix.dtype.kind == "u"
                else thresholds
            )
            split_masks.append(
                np.packbits(
                    np.ascontiguousarray(matrix[:, feature]) <= cutoffs[:, None], axis=1
                )
            )
        split_masks = np.concatenate(split_masks)
        matrix = np.ascontiguousarray(matrix)
        for upper_levels in self._tops:
            for exits, exit_indices in zip(
                upper_levels.exits, upper_levels.exit_numbers(split_masks, len(matrix))
            ):
                if self._is_inner.take(exits).any():
                    yield node_values.take(
                        self._descend(matrix, exits.take(exit_indices))
                    )
                else:
                    yield node_values.take(exits).take(exit_indices)

    def _descend(self, matrix: np.ndarray, node_ids: np.ndarray) -> np.ndarray:
        """Traverse level by level from each row's node in ``node_ids``, skipping rows once they reach a leaf."""
        features, thresholds, reversed_children = self._walk
        values = matrix.ravel()
        final_nodes = node_ids
        row_ids = np.arange(len(matrix))
        while len(active := np.flatnonzero(self._is_inner.take(node_ids))):
            node_ids = node_ids.take(active)
            row_ids = row_ids.take(active)
            row_offsets = row_ids * matrix.shape[1]
            for _ in range(4):
                goes_left = values.take(
                    row_offsets + features.take(node_ids)
                ) <= thresholds.take(node_ids)
                node_ids = reversed_children.take(node_ids + node_ids + goes_left)
            final_nodes[row_ids] = node_ids
        return final_nodes

    @cached_property
    def _tree_of_node(self) -> np.ndarray:
        return np.repeat(np.arange(len(self)), np.diff(self.starts))

    @cached_property
    def _is_inner(self) -> np.ndarray:
        return self.nodes["input_no"] != LEAF

    @cached_property
    def _leaf_numbers(self) -> np.ndarray:
        return np.cumsum(~self._is_inner, dtype=np.int32) - 1

    @cached_property
    def _leaf_values(self) -> np.ndarray:
        return self.nodes["leaf_value"].copy()

    @cached_property
    def _walk(self) -> tuple[np.ndarray, ...]:
        features = np.maximum(self.nodes["input_no"], 0).astype(np.intp)
        return features, self.nodes["threshold"].copy(), self.children[:, ::-1].ravel()

    @cached_property
    def _top_splits(self) -> list[np.ndarray]:
        """Split nodes evaluated by bitset lookup, grouped by level and ordered by tree."""
        levels = []
        split_counts = np.zeros(len(self), np.intp)
        for level in self.splits_by_depth():
            split_counts += np.bincount(
                tree_ids := self._tree_of_node[level], minlength=len(self)
            )
            if not len(level := level[split_counts[tree_ids] <= _MOST_LOOKUPS]):
                break
            levels.append(level)
        return levels

    @cached_property
    def _looked_up(self) -> np.ndarray:
        return np.concatenate([np.empty(0, np.intp), *self._top_splits])

    @cached_property
    def _thresholds(self) -> dict[int, np.ndarray]:
        return thresholds_by_input(self.nodes[self._looked_up])

    @cached_property
    def _tops(self) -> list[_UpperLevels]:
        mask_ids = np.zeros(len(self.nodes), np.int32)
        offset = 0
        for feature, thresholds in self._thresholds.items():
            splits = self._looked_up[self.nodes["input_no"][self._looked_up] == feature]
            mask_ids[splits] = offset + thresholds.searchsorted(
                self.nodes["threshold"][splits]
            )
            offset += len(thresholds)
        trees_by_level = [self._tree_of_node[level] for level in self._top_splits]
        exit_counts = sum(
            (np.bincount(tree_ids, minlength=len(self)) for tree_ids in trees_by_level),
            np.ones(len(self), np.intp),
        )
        batch_size = max(1, _EXITS_PER_BATCH // exit_counts.max(initial=1))
        batches = []
        for first_tree in range(0, len(self), batch_size):
            bounds = (
                tree_ids.searchsorted([first_tree, first_tree + batch_size])
                for tree_ids in trees_by_level
            )
            levels = [
                level[start:end]
                for level, (start, end) in zip(self._top_splits, bounds)
                if start < end
            ]
            batches.append(
                self._tops_of(
                    self.starts[:-1][first_tree : first_tree + batch_size],
                    levels,
                    mask_ids,
                )
            )
        return batches

    def _tops_of(
        self, roots: np.ndarray, levels: Sequence[np.ndarray], mask_ids: np.ndarray
    ) -> _UpperLevels:
        nodes = np.concatenate(
            [roots, *(self.children[level].T.ravel() for level in levels)]
        )
        order = nodes.argsort()
        is_exit = np.ones(len(nodes), bool)
        steps = []
        for level in levels:
            indices = order[nodes.searchsorted(level, sorter=order)]
            is_exit[indices] = False
            steps.append((1 + indices, mask_ids[level]))
        indices = order[is_exit[order]]
        exits_by_tree = np.split(indices, nodes[indices].searchsorted(roots[1:]))
        exit_sets = np.zeros((max(map(len, exits_by_tree)), len(roots)), np.intp)
        for tree_idx, indices in enumerate(exits_by_tree):
            exit_sets[: len(indices), tree_idx] = 1 + indices
        return _UpperLevels(
            1 + len(nodes),
            steps,
            [nodes[indices] for indices in exits_by_tree],
            exit_sets,
        )


def thresholds_by_input(nodes: np.ndarray) -> dict[int, np.ndarray]:
    """Return the sorted distinct thresholds of each input feature used in a split."""
    features = nodes["input_no"].copy()
    thresholds = nodes["threshold"]
    return {
        feature: np.unique(thresholds[features == feature])
        for feature in np.unique(features[features != LEAF]).tolist()
    }
