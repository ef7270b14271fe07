"""Tests for tracking each run's parameters, status, reports and model."""

from dataclasses import replace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from riskloom.config import Config, FeatureGroups, Learner, TrainingRunConfig
from riskloom.plans import (
    evaluation,
    experiments,
    inference,
    reports,
    tracking,
    training,
)
from riskloom.sources.models import load_model
from riskloom.workspace import Workspace
from tests import brute_force
from tests.helpers import (
    assert_same_rows,
    read_logged_runs,
    read_rows,
    rows_of,
    stop,
    write_table,
)

FAST_LEARNER = Learner("leafwise_boosting", {"n_estimators": 5, "min_child_samples": 2})
MIXED_FEATURE_GROUPS = FeatureGroups(
    ["amt_credit"], ["occupation_type"], ["cnt_children"], ["flag_own_car"]
)


def test_failed_runs_are_logged_and_latest_finished_run_is_served(
    spark, odd_data, tmp_path
):
    runs = (
        TrainingRunConfig(),
        TrainingRunConfig(model=FAST_LEARNER.with_settings(subsample=7)),
        TrainingRunConfig(MIXED_FEATURE_GROUPS),
    )
    config = Config(
        odd_data,
        str(tmp_path),
        model=FAST_LEARNER,
        runs=(*runs, TrainingRunConfig({"numeric": ["mob", "unheard_of"]})),
    )
    first, bad_setting, served, bad_feature = tracking.track_training_runs(
        spark, config
    ).collect()
    assert (first[:4], first[6:]) == ((1, "finished", None, 7), (96, 7, False))
    assert (served[:4], served[6:]) == ((3, "finished", None, 4), (96, 4, True))
    assert [run["curve_auc"] for run in (first, served)] == pytest.approx(
        [first["test_auc"], served["test_auc"]]
    )
    assert "subsample" in bad_setting["error"] and "unheard_of" in bad_feature["error"]
    assert (bad_feature["status"], *bad_feature[3:]) == (
        "failed",
        2,
        None,
        None,
        0,
        0,
        False,
    )

    workspace = Workspace(spark, config, "track_training_runs")
    inputs_df = inference.served_model_inputs(
        spark, replace(config, model_dir=workspace.output_path("model"))
    )
    assert [row["feature_type"] for row in inputs_df.collect()] == [
        "numeric",
        "categorical",
        "ordinal",
        "flag",
    ]
    tracking.track_training_runs(spark, replace(config, runs=runs[:1]))
    assert len(read_logged_runs(workspace)) == 5


def test_lead_runs_are_reproduced_idempotently_from_run_log(
    spark, odd_data, tmp_path, monkeypatch
):
    def make_run_records(experiment, run_id, auc, **params) -> list[dict]:
        entries = [
            {"kind": "param", "entry_name": name, "text_value": value}
            for name, value in params.items()
        ]
        entries.append(
            {"kind": "metric", "entry_name": "test_auc", "metric_value": auc}
        )
        return [
            entry | {"experiment": experiment, "run_id": run_id, "logged_at": 1}
            for entry in entries
        ]

    feature_params = {
        "numeric_features": "MOB, AMT_CREDIT,,mob",
        "flag_features": "FLAG_OWN_CAR",
    }
    records = make_run_records("good", 1, 0.6, n_estimators="9") + make_run_records(
        "good", 2, 0.8, n_estimators="3", note="x", **feature_params
    )
    records += (
        make_run_records("leak", 3, 1.0, numeric_features="TARGET")
        + make_run_records("none", 4, 0.5)
        + make_run_records("unscored", 5, None)
    )
    records += make_run_records(
        "setting", 6, 0.7, learning_rate="fast", **feature_params
    )
    write_table(tmp_path, "run_records", records)
    config = Config(
        odd_data,
        str(tmp_path / "out"),
        {"run_records": str(tmp_path / "run_records.parquet")},
    )
    finished, *failed = results = tracking.reproduce_lead_runs(spark, config).collect()
    assert finished[:5] == (
        "good",
        2,
        ["amt_credit", "flag_own_car", "mob"],
        0.8,
        "finished",
    )
    assert [(row["lead_run_id"], *row[4:]) for row in failed] == [
        (lead_id, "failed", None, None) for lead_id in (3, 4, 6)
    ]

    workspace = Workspace(spark, config)
    run_id = (
        workspace.run_log()
        .read()
        .filter("entry_name = 'source_run_id' AND text_value = '2'")
        .first()["run_id"]
    )
    model = load_model(workspace.of_run(run_id).snapshot("model"))
    log_count = workspace.run_log().read().count()
    test_df = training.materialize_split(
        workspace, model.preprocessing.features
    ).filter("dataset = 'test'")
    auc = brute_force.roc_auc(
        *zip(*test_df.select("target", model.probability()).collect())
    )
    assert len(model.trees) == 3 and finished["test_auc"] == pytest.approx(auc)
    monkeypatch.setattr(training, "fit_classifier", stop)
    assert tracking.reproduce_lead_runs(spark, config).collect() == results
    assert workspace.run_log().read().count() == log_count


def test_published_reports_match_standalone_jobs_and_refresh_on_input_change(
    spark, odd_data, tmp_path, monkeypatch
):
    write_table(tmp_path, "model_scores", read_rows(odd_data, "model_scores"), part=0)
    config = Config(
        odd_data,
        str(tmp_path / "out"),
        {"model_scores": str(tmp_path / "model_scores.parquet")},
    )
    manifest = rows_of(reports.publish_run_reports(spark, config))
    roc_df = evaluation.roc_curve(spark, config)
    pr_df = evaluation.precision_recall_table(spark, config)
    auc_df = evaluation.roc_auc(spark, config).drop("positives", "negatives")
    for report, dataset, points, summary_df in [
        ("train_roc", "train", roc_df, auc_df),
        ("test_roc", "test", roc_df, auc_df),
        (
            "precision_recall",
            "test",
            pr_df,
            evaluation.average_precision(spark, config),
        ),
        (
            "thresholds",
            "test",
            pr_df.filter("threshold IS NOT NULL"),
            evaluation.best_threshold(spark, config),
        ),
    ]:
        points = [row for row in rows_of(points) if row["dataset"] == dataset]
        published = {
            row["run_id"]: (row["row_count"], row["headline"])
            for row in manifest
            if row["report"] == report
        }
        assert published == {
            row[0]: (
                sum(point["run_id"] == row[0] for point in points),
                pytest.approx(row[2]),
            )
            for row in summary_df.collect()
            if row[1] == dataset
        }
        expected = [point for point in points if point["run_id"] == min(published)]
        assert_same_rows(
            rows_of(reports.read_report(spark, config, min(published), report)),
            expected,
        )
    searches = (
        experiments.trial_results(spark, config)
        .groupBy("search_id")
        .agg(count("*"), F.max("mean_test_score"))
    )
    published = {
        (row["run_id"], row["row_count"], row["headline"])
        for row in manifest
        if row["run_type"] == "search"
    }
    assert published == set(map(tuple, searches.collect()))

    with monkeypatch.context() as patch:
        patch.setattr(reports, "_file_trials", stop)
        assert_same_rows(rows_of(reports.publish_run_reports(spark, config)), manifest)
        write_table(
            tmp_path,
            "model_scores",
            [{"run_id": 999, "dataset": "train", "label": 1, "score": 0.5}],
            part=1,
        )
        with pytest.raises(RuntimeError, match="stopped"):
            reports.publish_run_reports(spark, config)
    assert reports.read_report(spark, config, 999, "train_roc").count() == 0
    new_entry = {
        "run_type": "training",
        "run_id": 999,
        "report": "train_roc",
        "row_count": 2,
    }
    expected = [*manifest, new_entry | {"experiment": None, "headline": None}]
    assert_same_rows(rows_of(reports.publish_run_reports(spark, config)), expected)
