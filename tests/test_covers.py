"""Tests that node covers (row counts) are computed one tree at a time to bound memory use."""

import random
import tracemalloc
from types import SimpleNamespace

import numpy as np
import pyarrow as pa

from riskloom.operators import training
from riskloom.trees.matrices import to_list_array
from tests import brute_force, odd_tables


def test_covers_are_computed_without_allocating_row_by_tree_matrix():
    trees = brute_force.to_ensemble(
        [odd_tables.generate_random_tree(random.Random(0), 3, inputs=4, stop=0)] * 300
    )
    matrix = np.random.default_rng(0).normal(size=(20_000, 4))
    batch = pa.record_batch({"codes": to_list_array(matrix)})
    tracemalloc.start()
    try:
        (leaf_counts,) = training._leaf_count_batches(
            SimpleNamespace(value=trees), [None] * 4, [batch]
        )
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert (
        leaf_counts["rows"].to_pylist()
        == np.bincount(trees.leaves(matrix).ravel()).tolist()
    )
    assert peak_bytes < 2 * len(matrix) * len(trees)
