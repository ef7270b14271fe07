"""Tests that block scoring on the executors gives the same metrics as row-by-row scoring."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, expr

from riskloom.config import FeatureGroups, Learner
from riskloom.functions.metrics import CONFUSION_COLUMNS
from riskloom.operators import block_scoring, training
from riskloom.operators.training import TrainingSpec, fit_classifier
from riskloom.operators.validation import assess
from riskloom.session import materialize
from riskloom.trees import packs
from riskloom.trees.ensemble import Ensemble
from riskloom.trees.growth import grow_trees
from riskloom.trees.matrices import BinnedRows, to_list_array
from riskloom.trees.rules import TreeParams
from tests import brute_force
from tests.helpers import stop


@pytest.mark.parametrize("algorithm", ["random_forest", "depthwise_boosting"])
def test_metrics_are_exact_across_blocks_and_ranges_without_collecting_trees(
    spark, monkeypatch, algorithm
):
    """Cover tied scores and holdout rows with unseen categories or out-of-range numeric values."""
    columns = (
        "round(randn(1), 1) * if(id > 1190, 9, 1) AS x",
        "string(id % if(id > 1100, 5, 3)) AS kind",
    )
    df = spark.range(0, 1200, numPartitions=4).selectExpr("id AS sk_id_curr", *columns)
    df = materialize(
        df.withColumn("target", expr("int(x + if(kind = '2', 1, 0) + randn(2) > 1)"))
    )
    learner = Learner(algorithm, {"n_estimators": 5, "max_depth": 4})
    is_holdout = col("sk_id_curr") >= 900
    model = fit_classifier(
        df.filter(~is_holdout), FeatureGroups(["x"], ["kind"]), learner
    )
    scored_rows = df.select(is_holdout, "target", model.probability()).collect()

    monkeypatch.setattr(Ensemble, "of", stop)
    monkeypatch.setattr(training, "FOREST_TREES_PER_TASK", 2)
    monkeypatch.setattr(block_scoring, "ROWS_PER_BLOCK", 300)
    monkeypatch.setattr(block_scoring, "ROWS_PER_RANGE", 100)
    ((_, (result,)),) = assess(
        df, [TrainingSpec(model.preprocessing, is_holdout)], [learner]
    )
    for dataset, metrics in result.figures.items():
        pairs = [
            (label, score)
            for is_test, label, score in scored_rows
            if is_test == (dataset == "test")
        ]
        counts = Counter((label, score >= 0.5) for label, score in pairs)
        assert [metrics[name] for name in CONFUSION_COLUMNS] == [
            counts[1, 1],
            counts[0, 1],
            counts[1, 0],
            counts[0, 0],
        ]
        assert metrics["roc_auc"] == pytest.approx(
            brute_force.roc_auc(*zip(*pairs)), abs=1e-12
        )


def test_tree_packs_are_bounded_and_match_ensemble_totals(monkeypatch):
    rng = np.random.default_rng(0)
    matrix = rng.normal(size=(300, 3))
    binned = BinnedRows.of(to_list_array(matrix), [None] * 3, rng.random(300) < 0.3)
    trees = list(grow_trees(binned, TreeParams(False, 9, bootstrap=True), range(9)))
    monkeypatch.setattr(packs, "NODES_PER_PACK", 200)
    parts = [
        packs.unpack_ensemble(packs.packed(part))
        for part in packs.iter_tree_packs(trees)
    ]
    assert len(parts) > 1 and all(part.starts[-2] < 200 for part in parts)
    assert np.array_equal(
        sum(part.totals(matrix, [9]) for part in parts),
        Ensemble.of(trees).totals(matrix, [9]),
    )
