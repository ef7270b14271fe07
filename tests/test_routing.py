"""Tests for tree routing: upper levels are evaluated in batches, and only the remaining levels are traversed."""

import random

import numpy as np

from riskloom.trees.ensemble import Ensemble
from tests import brute_force, odd_tables
from tests.helpers import stop


def make_full_tree_case(*depths: int) -> tuple[Ensemble, np.ndarray, list[float]]:
    trees = [
        odd_tables.generate_random_tree(random.Random(seed), depth, inputs=200, stop=0)
        for seed, depth in enumerate(depths)
    ]
    rows = np.random.default_rng(0).normal(size=(301, 200))
    expected = [
        sum(brute_force.tree_value(tree, row, range(200)) for tree in trees)
        for row in rows
    ]
    return brute_force.to_ensemble(trees), rows, expected


def test_trees_up_to_128_leaves_skip_traversal_regardless_of_feature_count(monkeypatch):
    ensemble, rows, expected = make_full_tree_case(7, 0, 3, 7, 7)
    monkeypatch.setattr(Ensemble, "_descend", stop)
    np.testing.assert_allclose(ensemble.totals(rows, [5])[:, 0], expected, atol=1e-12)


def test_totals_are_independent_of_batching():
    ensemble, rows, expected = make_full_tree_case(12, 2, 9)
    totals = ensemble.totals(rows, [3])
    np.testing.assert_allclose(totals[:, 0], expected, atol=1e-12)
    assert np.array_equal(
        np.concatenate(
            [ensemble.totals(batch, [3]) for batch in np.split(rows, [0, 1, 9])]
        ),
        totals,
    )
