"""Test that runs reproduced together share one feature build."""

from unittest.mock import Mock

import pytest

from riskloom.config import Config, FeatureGroups
from riskloom.plans import tracking, training
from riskloom.workspace import Workspace
from tests.helpers import assert_same_rows, rows_of, write_table


def test_reproducing_lead_runs_splits_and_builds_features_once(
    spark, odd_data, tmp_path, monkeypatch
):
    records = []
    for run_id, feature in enumerate(["amt_credit", "mob", "unheard_of"]):
        params = {"n_estimators": "2", "numeric_features": feature}
        entries = [
            {"kind": "param", "entry_name": name, "text_value": value}
            for name, value in params.items()
        ]
        entries.append(
            {"kind": "metric", "entry_name": "test_auc", "metric_value": 0.7}
        )
        records += [
            entry | {"experiment": feature, "run_id": run_id, "logged_at": 1}
            for entry in entries
        ]
    write_table(tmp_path, "run_records", records)
    config = Config(
        odd_data,
        str(tmp_path / "out"),
        {"run_records": str(tmp_path / "run_records.parquet")},
    )
    monkeypatch.setattr(
        training,
        "split_applications",
        split_spy := Mock(wraps=training.split_applications),
    )
    reproduced = tracking.reproduce_lead_runs(spark, config).collect()
    assert [row["status"] for row in reproduced] == [
        "finished",
        "finished",
        "failed",
    ] and split_spy.call_count == 1


def test_shared_split_matches_per_run_split(spark, odd_data):
    shared_split = training.SharedSplit(["amt_credit", "mob", "unheard_of"])
    workspace = Workspace(spark, odd_data)
    for features in FeatureGroups(["amt_credit"]), FeatureGroups(["mob", "amt_credit"]):
        run = workspace.with_config(features=features)
        assert_same_rows(
            rows_of(shared_split.rows_of(run)),
            rows_of(training.materialize_split(run, features)),
        )
    with pytest.raises(ValueError, match="unheard_of"):
        shared_split.rows_of(
            workspace.with_config(features=FeatureGroups(["unheard_of"]))
        )
