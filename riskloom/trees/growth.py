"""Exact greedy tree growth on binned rows: each split is the best one over all rows sampled for the tree.

*Totals* are arrays with three rows: gradient sums, hessian sums and sample counts.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator

import numpy as np

from riskloom.trees.ensemble import LEAF, NODE_DTYPE
from riskloom.trees.matrices import BinnedRows
from riskloom.trees.rules import TreeParams

# Histograms are built in slices of roughly this many values, to fit the CPU cache.
_VALUES_PER_SLICE = 1 << 15


def sigmoid(margins: np.ndarray) -> np.ndarray:
    with np.errstate(over="ignore"):
        return 1 / (1 + np.exp(-margins))


def base_margin(rows: BinnedRows, params: TreeParams) -> float:
    """Return the initial margin: the log-odds of the weighted default rate for boosting, or 0 for a forest."""
    negatives, positives = np.maximum(
        np.bincount(rows.labels, _sample_weights(rows, params), 2), 1e-6
    )
    return math.log(positives / negatives) if params.boosted else 0.0


def grow_trees(
    rows: BinnedRows, params: TreeParams, tree_indices: range
) -> Iterator[np.ndarray]:
    """Yield each tree's nodes, with cover unset. A forest can be grown in parts; boosting must start at tree 0."""
    (num_rows, num_features), weights = rows.bins.shape, _sample_weights(rows, params)
    margins = np.full(num_rows, base_margin(rows, params))
    bins_by_feature = np.ascontiguousarray(rows.bins.T)
    for tree_idx in tree_indices:
        rng = np.random.default_rng([params.seed, tree_idx])
        features = np.sort(
            rng.permutation(num_features)[
                : max(1, round(params.column_share * num_features))
            ]
        )
        if params.bootstrap:
            sample_counts = np.bincount(
                rng.integers(num_rows, size=num_rows), minlength=num_rows
            )
        else:
            sample_counts = rng.random(num_rows) < params.row_share
        if params.boosted:
            probability = sigmoid(margins)
            gradient = weights * (probability - rows.labels)
            hessian = weights * probability * (1 - probability)
            yield _grow_best_first(
                rows,
                bins_by_feature,
                features,
                sample_counts > 0,
                gradient,
                hessian,
                params,
                margins,
            )
        else:
            # Squared error selects the same split as Gini impurity, and each leaf value is its default rate.
            yield _grow_level_wise(
                rows,
                -weights * sample_counts * rows.labels,
                weights * sample_counts,
                params,
                rng,
            )


def _sample_weights(rows: BinnedRows, params: TreeParams) -> np.ndarray:
    return np.take(
        params.class_weights(np.bincount(rows.labels, minlength=2)), rows.labels
    )


def _grow_best_first(
    rows: BinnedRows,
    bins_by_feature: np.ndarray,
    features: np.ndarray,
    drawn: np.ndarray,
    gradient: np.ndarray,
    hessian: np.ndarray,
    params: TreeParams,
    margins: np.ndarray,
) -> np.ndarray:
    """Grow a small tree leaf-wise, highest gain first, and add its leaf values to ``margins`` in place.

    Uses histogram subtraction: only the smaller child is scanned, and its sibling is derived from the parent.
    """
    num_bins = rows.sizes[features]
    offsets = num_bins.cumsum() - num_bins
    cell_to_feature = np.repeat(np.arange(len(features)), num_bins)
    features_before = cell_to_feature.astype(float)
    tiled_offsets = np.tile(offsets, _VALUES_PER_SLICE // len(features) + 1)
    bins_by_row = (
        rows.bins
        if len(features) == len(bins_by_feature)
        else _columns(bins_by_feature, features)
    )
    categorical_cells = np.flatnonzero(rows.is_category[features][cell_to_feature])
    nodes = []
    leaves = {}
    split_heap = []
    min_rows = max(2 * params.min_leaf_rows, params.min_split_rows)
    # Pack each row's gradient and hessian into one complex number to gather and sum both in a single pass.
    grad_hess = np.empty(len(gradient), complex)
    grad_hess.real, grad_hess.imag = gradient, hessian

    def compute_left_totals(row_ids: np.ndarray) -> np.ndarray:
        """Return the left-child totals of ``row_ids`` for the candidate split at each histogram cell."""
        sums, counts = _build_histogram(
            bins_by_row, tiled_offsets, grad_hess, row_ids, len(cell_to_feature)
        )
        cumulative = sums.cumsum()
        left_totals = np.array([cumulative.real, cumulative.imag, counts.cumsum()])
        node_totals = left_totals[:, num_bins[0] - 1, None].copy()
        left_totals -= node_totals * features_before
        if len(categorical_cells):
            left_totals[:, categorical_cells] = node_totals - [
                sums.real[categorical_cells],
                sums.imag[categorical_cells],
                counts[categorical_cells],
            ]
        return left_totals

    def add_leaf(row_ids: np.ndarray, totals: np.ndarray, depth: int) -> bool:
        """Add a leaf and return whether the depth, hessian and row count limits allow splitting it."""
        leaves[len(nodes)] = row_ids, totals
        nodes.append((LEAF, 0.0, LEAF, LEAF, 0.0, 0))
        return (
            depth != params.max_depth
            and totals[1] >= 2 * params.min_leaf_hessian
            and totals[2] >= min_rows
        )

    def enqueue_best_split(node: int, left_totals: np.ndarray, depth: int) -> None:
        totals = leaves[node][1]
        scores = params.split_scores(left_totals, totals[:, None] - left_totals)
        cell = scores.argmax()
        if params.worth_splitting(
            gain := scores[cell] - params.leaf_scores(totals[0], totals[1])
        ):
            heapq.heappush(split_heap, (-gain, node, cell, depth, left_totals))

    # Out-of-bag rows are placed after the sampled rows and routed too, so their margins are also updated.
    totals = np.array([(gradient * drawn).sum(), (hessian * drawn).sum(), drawn.sum()])
    if add_leaf(
        np.concatenate([np.flatnonzero(drawn), np.flatnonzero(~drawn)]), totals, 0
    ):
        enqueue_best_split(0, compute_left_totals(np.flatnonzero(drawn)), 0)
    while split_heap and len(leaves) != params.max_leaves:
        _, node, cell, depth, parent_left_totals = heapq.heappop(split_heap)
        feature_idx, (row_ids, node_totals) = cell_to_feature[cell], leaves.pop(node)
        feature = features[feature_idx]
        split_bin = int(cell - offsets[feature_idx])
        values = bins_by_feature[feature].take(row_ids)
        goes_right = (
            values == split_bin if rows.is_category[feature] else values > split_bin
        )
        child_rows = row_ids.compress(~goes_right), row_ids.compress(goes_right)
        totals = (
            parent_left_totals[:, cell].copy(),
            node_totals - parent_left_totals[:, cell],
        )
        split = rows.firsts[feature] + split_bin
        left_child = len(nodes)
        nodes[node] = (
            rows.input_no[split],
            rows.threshold[split],
            left_child,
            left_child + 1,
            0.0,
            0,
        )
        splittable_sides = [
            side
            for side in (0, 1)
            if add_leaf(child_rows[side], totals[side], depth + 1)
        ]
        if splittable_sides and len(leaves) != params.max_leaves:
            smaller = int(totals[1][2] < totals[0][2])
            left_totals = compute_left_totals(
                child_rows[smaller][: int(totals[smaller][2])]
            )
            for side in splittable_sides:
                enqueue_best_split(
                    left_child + side,
                    (
                        left_totals
                        if side == smaller
                        else parent_left_totals - left_totals
                    ),
                    depth + 1,
                )

    tree, (leaf_rows, totals) = np.array(nodes, NODE_DTYPE), zip(*leaves.values())
    tree["leaf_value"][list(leaves)] = values = params.leaf_values(
        *np.transpose(totals)[:2]
    )
    for row_ids, value in zip(leaf_rows, values):
        np.add.at(margins, row_ids, value)
    return tree


def _columns(bins_by_feature: np.ndarray, features: np.ndarray) -> np.ndarray:
    """Return the bins of the selected features in row-major order."""
    bins_by_row = np.empty(
        (bins_by_feature.shape[1], len(features)), bins_by_feature.dtype
    )
    for start in range(0, len(bins_by_row), _VALUES_PER_SLICE):
        chunk = slice(start, start + _VALUES_PER_SLICE)
        for feature_idx, feature in enumerate(features):
            bins_by_row[chunk, feature_idx] = bins_by_feature[feature, chunk]
    return bins_by_row


def _build_histogram(
    bins_by_row: np.ndarray,
    tiled_offsets: np.ndarray,
    grad_hess: np.ndarray,
    row_ids: np.ndarray,
    size: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Sum ``grad_hess`` and count ``row_ids`` per cell. ``tiled_offsets`` repeats the feature offsets for a slice."""
    sums = np.zeros(size, complex)
    counts = np.zeros(size, np.intp)
    num_features = bins_by_row.shape[1]
    chunk_size = len(tiled_offsets) // num_features
    for start in range(0, len(row_ids), chunk_size):
        chunk = row_ids[start : start + chunk_size]
        cells = bins_by_row.take(chunk, axis=0).ravel().astype(np.intp)
        cells += tiled_offsets[: len(cells)]
        np.add.at(sums, cells, grad_hess.take(chunk).repeat(num_features))
        counts += np.bincount(cells, minlength=size)
    return sums, counts


def _grow_level_wise(
    rows: BinnedRows,
    gradient: np.ndarray,
    hessian: np.ndarray,
    params: TreeParams,
    rng: np.random.Generator,
) -> np.ndarray:
    """Grow a large tree level-wise, splitting all nodes at each depth at once."""
    row_ids = np.flatnonzero(hessian)
    node_ids = np.zeros(
        len(row_ids), np.intp
    )  # Each row's node index within the current level.
    levels, level_size, num_nodes = [], 1, 0
    while level_size:
        totals = _sum_by_group(
            node_ids, gradient.take(row_ids), hessian.take(row_ids), level_size
        )
        level, num_nodes = np.zeros(level_size, NODE_DTYPE), num_nodes + level_size
        level["input_no"] = level["left_node"] = level["right_node"] = LEAF
        level["leaf_value"] = params.leaf_values(*totals[:2])
        levels.append(level)
        can_split = (
            (totals[0] != 0)
            & (totals[0] != -totals[1])
            & (totals[2] >= params.min_split_rows)
        )
        if len(levels) - 1 == params.max_depth or not can_split.any():
            break
        row_ids, node_ids = _select_node_rows(can_split, row_ids, node_ids)
        gain, feature, split_bin = _find_best_splits(
            rows,
            row_ids,
            gradient,
            hessian,
            node_ids,
            totals[:, can_split],
            params,
            rng,
        )
        should_split = params.worth_splitting(gain)
        (row_ids, node_ids), feature, split_bin = (
            _select_node_rows(should_split, row_ids, node_ids),
            feature[should_split],
            split_bin[should_split],
        )

        split_nodes = np.flatnonzero(can_split)[should_split]
        split = rows.firsts[feature] + split_bin
        level["input_no"][split_nodes], level["threshold"][split_nodes] = (
            rows.input_no[split],
            rows.threshold[split],
        )
        level["left_node"][split_nodes] = num_nodes + 2 * np.arange(len(split_nodes))
        level["right_node"][split_nodes] = level["left_node"][split_nodes] + 1
        bin_diff = rows.bins[row_ids, feature.take(node_ids)] - split_bin.take(node_ids)
        node_ids = 2 * node_ids + np.where(
            rows.is_category[feature].take(node_ids), bin_diff == 0, bin_diff > 0
        )
        level_size = 2 * len(split_nodes)
    return np.frombuffer(b"".join(level.tobytes() for level in levels), NODE_DTYPE)


def _select_node_rows(
    node_mask: np.ndarray, row_ids: np.ndarray, node_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the rows of the nodes in ``node_mask``, with their node indices renumbered within that selection."""
    selected = np.flatnonzero(node_mask.take(node_ids))
    return row_ids.take(selected), (node_mask.cumsum() - 1).take(
        node_ids.take(selected)
    )


def _find_best_splits(
    rows: BinnedRows,
    row_ids: np.ndarray,
    gradient: np.ndarray,
    hessian: np.ndarray,
    node_ids: np.ndarray,
    totals: np.ndarray,
    params: TreeParams,
    rng: np.random.Generator,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the gain, feature and bin of each node's best split among its sampled features."""
    num_nodes = totals.shape[1]
    num_features = rows.bins.shape[1]
    max_features = params.columns_per_split(num_features)
    features = np.tile(np.arange(num_features), (num_nodes, 1))
    if max_features < num_features:
        features = rng.permuted(features, axis=1)[:, :max_features]
    bins = rows.bins.take(
        features.take(node_ids, axis=0) + num_features * row_ids[:, None]
    )
    features = features.ravel()

    # The histogram has one cell per (node, feature, bin). It is sparse at deep levels, so store only non-empty cells.
    offsets = rows.sizes[features].cumsum() - rows.sizes[features]
    cells, cell_indices = _unique_with_inverse(
        (offsets.reshape(num_nodes, max_features).take(node_ids, axis=0) + bins).ravel()
    )
    repeated = (
        values.take(row_ids).repeat(max_features) for values in (gradient, hessian)
    )
    histogram = _sum_by_group(cell_indices, *repeated, len(cells))

    # One side of a split is either a single category or the cumulative totals within its (node, feature) segment.
    cumulative = histogram.cumsum(axis=1)
    starts = np.searchsorted(cells, offsets)
    segment_ids = np.repeat(np.arange(len(starts)), np.diff(starts, append=len(cells)))
    side_totals = cumulative - (cumulative[:, starts] - histogram[:, starts]).take(
        segment_ids, axis=1
    )
    categorical_cells = np.flatnonzero(rows.is_category[features].take(segment_ids))
    cell_to_node = segment_ids // max_features
    side_totals[:, categorical_cells] = histogram[:, categorical_cells]
    scores = params.split_scores(
        side_totals, totals.take(cell_to_node, axis=1) - side_totals
    )

    best_scores = np.maximum.reduceat(scores, starts[::max_features])
    best_cells = np.flatnonzero(scores == best_scores.take(cell_to_node))
    best_cells = best_cells[np.searchsorted(best_cells, starts[::max_features])]
    return (
        best_scores - params.leaf_scores(*totals[:2]),
        features[segment_ids[best_cells]],
        cells[best_cells] - offsets[segment_ids[best_cells]],
    )


def _sum_by_group(
    group_ids: np.ndarray, gradient: np.ndarray, hessian: np.ndarray, groups: int
) -> np.ndarray:
    return np.array(
        [
            np.bincount(group_ids, weights, groups)
            for weights in (gradient, hessian, None)
        ],
        float,
    )


def _unique_with_inverse(cell_indices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Like ``np.unique(..., return_inverse=True)``, but skip sorting if the cell range is small for the input size."""
    num_cells = cell_indices.max() + 1
    if num_cells > 32 * len(cell_indices):
        return np.unique(cell_indices, return_inverse=True)
    is_occupied = np.zeros(num_cells, bool)
    is_occupied[cell_indices] = True
    cells = np.flatnonzero(is_occupied)
    dense_indices = np.empty(num_cells, np.intp)
    dense_indices[cells] = np.arange(len(cells))
    return cells, dense_indices.take(cell_indices)
