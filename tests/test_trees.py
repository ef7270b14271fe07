"""Tests comparing the executor-side tree helpers with brute-force implementations on random trees and rows."""

import pickle
import random
from dataclasses import replace

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from riskloom.trees import ensemble, shapley
from riskloom.trees.ensemble import LEAF, Ensemble
from riskloom.trees.growth import base_margin, grow_trees, sigmoid
from riskloom.trees.matrices import BinnedRows, to_list_array, to_matrix
from riskloom.trees.rules import TreeParams
from tests import brute_force, odd_tables

seeds = st.integers(0, 10_000)
hypothesis_settings = settings(
    max_examples=25, deadline=None, database=None, derandomize=True
)


def generate_random_trees_and_rows(seed: int, depth: int, num_features: int = 5):
    """Generate random trees, including a single-leaf tree, and rows whose values often equal a split threshold."""
    rng = random.Random(seed)
    trees = [
        odd_tables.generate_random_tree(rng, max_depth, num_features - 1)
        for max_depth in (depth, 0, 1, depth)
    ]
    rows = np.array(
        [
            [rng.choice([0.0, 0.25, rng.gauss(0, 1)]) for _ in range(num_features)]
            for _ in range(6)
        ]
    )
    return {"base_margin": 0.0, "trees": trees}, rows


def generate_random_binned_rows(
    seed: int, num_rows: int = 150
) -> tuple[BinnedRows, np.ndarray]:
    """Return binned rows and the encoded matrix for one categorical and two numeric features, each with six values."""
    rng = np.random.default_rng(seed)
    cardinalities = [None, 6, None]
    codes = rng.integers(0, 6, (num_rows, 3)).astype(float)
    labels = rng.random(num_rows) < 0.1 + codes[:, 0] / 8
    return BinnedRows.of(to_list_array(codes), cardinalities, labels), to_matrix(
        to_list_array(codes), cardinalities
    )


@hypothesis_settings
@given(seeds, st.integers(0, 9), st.sampled_from([-1, 100]))
def test_ensemble_matches_tree_traversal_with_and_without_lookup_tables(
    seed, depth, max_lookups
):
    model, rows = generate_random_trees_and_rows(seed, depth)
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(ensemble, "_MOST_LOOKUPS", max_lookups)
        totals = pickle.loads(
            pickle.dumps(brute_force.to_ensemble(model["trees"]))
        ).totals(rows, [1, 4])
    first_tree_model = model | {"trees": model["trees"][:1]}
    expected = [
        [brute_force.margin(first_tree_model, row), brute_force.margin(model, row)]
        for row in rows
    ]
    np.testing.assert_allclose(totals, expected, atol=1e-12)


@pytest.mark.parametrize("depth", [3, 4, 5, 6, 7, 8])
def test_ensemble_scores_full_trees_that_use_every_mask_bit(depth):
    tree = odd_tables.generate_random_tree(
        random.Random(depth), depth, inputs=40, stop=0
    )
    rows = np.random.default_rng(0).normal(size=(2000, 40))
    expected = [brute_force.tree_value(tree, row, range(40)) for row in rows]
    assert brute_force.to_ensemble([tree]).totals(rows, [1])[:, 0].tolist() == expected


@hypothesis_settings
@given(seeds, st.integers(0, 7), st.sampled_from([0, 1 << 12]))
def test_attributions_match_shapley_values_with_and_without_lookup_tables(
    seed, depth, max_cells
):
    model, rows = generate_random_trees_and_rows(seed, depth)
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(shapley, "_MOST_CELLS_PER_TREE", max_cells)
        explainer = shapley.Explainer(brute_force.to_ensemble(model["trees"]))
        actual = explainer.attributions(rows)
    np.testing.assert_allclose(
        actual, [brute_force.shapley_values(model, row) for row in rows], atol=1e-12
    )
    assert explainer.expected_total == pytest.approx(
        brute_force.margin(model, rows[0], known=())
    )
    assert not actual[:, -1].any()


def grow_leaves_by_exhaustive_search(
    matrix, gradient, hessian, params: TreeParams
) -> set[frozenset]:
    """Grow a tree best-first by evaluating every split of every leaf, and return each leaf's row indices."""

    def score_leaf(rows):
        return max(abs(gradient[rows].sum()) - params.l1, 0) ** 2 / (
            hessian[rows].sum() + params.l2
        )

    def iter_splits(rows):
        for column in matrix[rows].T:
            for threshold in set(column):
                children = rows[column <= threshold], rows[column > threshold]
                if all(
                    len(c) >= params.min_leaf_rows
                    and hessian[c].sum() >= params.min_leaf_hessian
                    for c in children
                ):
                    yield sum(map(score_leaf, children)) - score_leaf(rows), children

    leaves = [(np.arange(len(gradient)), 0)]
    while len(leaves) != params.max_leaves:
        candidates = [
            (gain, leaf_index, children)
            for leaf_index, (rows, depth) in enumerate(leaves)
            if depth != params.max_depth and len(rows) >= params.min_split_rows
            for gain, children in iter_splits(rows)
            if gain > max(params.min_gain, 1e-9)
        ]
        if not candidates:
            break
        _, leaf_index, children = max(candidates, key=lambda candidate: candidate[0])
        depth = leaves.pop(leaf_index)[1]
        leaves += [(child, depth + 1) for child in children]
    return {frozenset(rows) for rows, _ in leaves}


@pytest.mark.parametrize("seed", range(4))
@pytest.mark.parametrize(
    "rules",
    [
        TreeParams(True, 1, max_leaves=7, min_leaf_rows=5, l1=0.5, l2=1),
        TreeParams(True, 1, max_leaves=12, max_depth=4),
        TreeParams(True, 1, max_depth=5, min_leaf_hessian=2, min_gain=0.4, l2=1),
        TreeParams(False, 1, min_split_rows=20, min_leaf_rows=2),
    ],
)
def test_grown_tree_matches_exhaustive_search(seed, rules):
    (binned, matrix), rules = generate_random_binned_rows(seed), replace(
        rules, learning_rate=0.3
    )
    *previous_trees, tree = grow_trees(binned, rules, range(4))
    gradient = -1.0 * binned.labels
    hessian = np.ones(len(matrix))
    if rules.boosted:
        probability = sigmoid(
            base_margin(binned, rules)
            + Ensemble.of(previous_trees).totals(matrix, [3])[:, 0]
        )
        gradient = probability - binned.labels
        hessian = probability * (1 - probability)
    leaf_ids = Ensemble.of([tree]).leaves(matrix)[:, 0]
    leaves = {
        frozenset(np.flatnonzero(leaf_ids == leaf_id)) for leaf_id in set(leaf_ids)
    }
    assert leaves == grow_leaves_by_exhaustive_search(matrix, gradient, hessian, rules)


def test_column_subsampling_limits_features_and_varies_between_trees():
    trees = grow_trees(
        generate_random_binned_rows(0)[0],
        TreeParams(True, 12, 0.1, column_share=0.6),
        range(12),
    )
    input_to_feature = np.repeat(range(3), [1, 6, 1])
    feature_sets = {
        frozenset(input_to_feature[tree["input_no"][tree["input_no"] != LEAF]])
        for tree in trees
    }
    assert len(feature_sets) == 3 and all(
        len(features) == 2 for features in feature_sets
    )


@pytest.mark.parametrize(
    "change", [{"bootstrap": True}, {"split_columns": "sqrt"}, {"row_share": 0.5}]
)
def test_random_sampling_differs_between_trees_and_is_reproducible(change):
    (binned, _), params = generate_random_binned_rows(0), replace(
        TreeParams(False, 2), **change
    )
    first, second = grow_trees(binned, params, range(2))
    assert first.tobytes() != second.tobytes()
    assert second.tobytes() == next(grow_trees(binned, params, range(1, 2))).tobytes()


@pytest.mark.parametrize("distinct", [1, 256, 257, 5000])
def test_bins_are_balanced_and_consistent_with_thresholds(distinct):
    values = np.arange(5000.0)[:, None] % distinct
    binned = BinnedRows.of(to_list_array(values), [None], np.zeros(5000))
    assert len(binned.threshold) <= 256 and np.bincount(
        binned.bins[:, 0]
    ).max() <= 2.1 * 5000 / min(distinct, 256)
    assert (
        (values <= binned.threshold)
        == (binned.bins <= np.arange(len(binned.threshold)))
    ).all()
