"""Test that feature set comparison reuses one sample and one encoding of the rows."""

from unittest.mock import Mock

import pytest

from riskloom.config import Config, FeatureGroups, Learner
from riskloom.operators import training
from riskloom.plans import selection
from riskloom.plans.training import materialize_split, filter_train_rows
from riskloom.workspace import Workspace
from tests import brute_force


def test_feature_sets_are_sampled_once_and_match_standalone_training(
    spark, odd_data, tmp_path, monkeypatch
):
    base = FeatureGroups(["amt_credit"])
    flag = FeatureGroups(flag=["flag_own_car"])
    learner = Learner("leafwise_boosting", {"n_estimators": 5, "min_child_samples": 2})
    config = Config(
        odd_data,
        str(tmp_path),
        features=base,
        all_features=FeatureGroups(["mob"]) + flag,
        model=learner,
    )
    monkeypatch.setattr(
        training,
        "stratified_sample",
        sample_spy := Mock(wraps=training.stratified_sample),
    )
    results = {
        row["feature_set"]: row
        for row in selection.compare_feature_sets(spark, config).collect()
    }
    assert sample_spy.call_count == 1

    train_df = filter_train_rows(
        materialize_split(Workspace(spark, config), base + flag)
    )
    scored = train_df.select(
        "target", training.fit_classifier(train_df, base + flag, learner).probability()
    ).collect()
    assert results["profile"]["train_auc"] == pytest.approx(
        brute_force.roc_auc(*zip(*scored)), abs=1e-12
    )
