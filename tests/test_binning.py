"""Tests that training rows are binned on the executors."""

import pickle

import numpy as np
from pyspark.sql.functions import lit

from riskloom.config import TrainingConfig
from riskloom.operators import training
from riskloom.operators.preprocessing import Preprocessing, Scaling
from riskloom.operators.training import TrainingSpec, TrainingSet
from riskloom.trees.matrices import BinnedRows, to_list_array


def test_driver_collects_under_two_bytes_per_value(spark, monkeypatch):
    feature_exprs = [f"randn({seed}) AS {name}" for seed, name in enumerate("abc")]
    train_df = spark.range(20_000).selectExpr(
        "id AS sk_id_curr", "int(id % 9 = 0) AS target", *feature_exprs
    )
    collected = []

    def spy_on(action):
        def wrapper(df):
            collected.append(result := action(df))
            return result

        return wrapper

    for name in ("collect", "toArrow"):
        monkeypatch.setattr(type(train_df), name, spy_on(getattr(type(train_df), name)))
    monkeypatch.setattr(training, "stratified_sample", lambda df, size, seed: df)
    TrainingSet(
        train_df,
        [
            TrainingSpec(
                Preprocessing(dict.fromkeys("abc", Scaling(0.0, 0.0, 1.0))), lit(False)
            )
        ],
        TrainingConfig(),
    )
    assert 20_000 < len(pickle.dumps(collected)) < 2 * 3 * 20_000


def test_per_feature_binning_matches_joint_binning():
    rng = np.random.default_rng(0)
    cardinalities = [None, 6, None, 6]
    features = rng.integers(0, 6, (200, 4)).astype(float)
    labels = rng.random(200) < 0.3
    binned_columns = [
        BinnedRows.of(to_list_array(features[:, [i]]), [cardinality], labels)
        for i, cardinality in enumerate(cardinalities)
    ]
    np.testing.assert_equal(
        vars(BinnedRows.joined(binned_columns)),
        vars(BinnedRows.of(to_list_array(features), cardinalities, labels)),
    )
