"""Tests that boosted tree training processes rows in slices to bound memory use."""

import tracemalloc

import numpy as np

from riskloom.trees import growth
from riskloom.trees.matrices import BinnedRows, to_list_array
from riskloom.trees.rules import TreeParams

TREE_RULES = TreeParams(True, 2, 0.1, max_depth=4, row_share=0.8, column_share=0.8)


def make_wide_binned_rows(num_rows: int) -> BinnedRows:
    rng = np.random.default_rng(0)
    codes = rng.integers(0, 6, (num_rows, 40)).astype(float)
    return BinnedRows.of(
        to_list_array(codes),
        [None, 6] * 20,
        rng.random(num_rows) < 0.1 + codes[:, 0] / 8,
    )


def test_grow_trees_peak_memory_is_under_eight_bytes_per_value():
    rows = make_wide_binned_rows(100_000)
    tracemalloc.start()
    try:
        list(growth.grow_trees(rows, TREE_RULES, range(2)))
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < 8 * rows.bins.size


def test_trees_are_independent_of_slice_size(monkeypatch):
    rows = make_wide_binned_rows(700)
    single_slice_trees = [
        tree.tobytes() for tree in growth.grow_trees(rows, TREE_RULES, range(2))
    ]
    monkeypatch.setattr(growth, "_VALUES_PER_SLICE", 100)
    assert [
        tree.tobytes() for tree in growth.grow_trees(rows, TREE_RULES, range(2))
    ] == single_slice_trees
