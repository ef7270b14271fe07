"""Tests for hyperparameter search and feature selection."""

import statistics
from itertools import islice

import pytest

from riskloom.config import ENGINEERED_NUMERIC, Config, Learner, Tuning
from riskloom.operators.learners import SEARCH_SPACES
from riskloom.operators.splitting import with_folds
from riskloom.operators.training import fit_classifier
from riskloom.plans import experiments, selection, tuning
from riskloom.plans.training import materialize_split, filter_train_rows
from riskloom.sources.models import load_model
from riskloom.workspace import Workspace
from tests import brute_force
from tests.helpers import (
    assert_same_rows,
    read_csv_rows,
    read_logged_runs,
    rows_of,
    stop,
)


@pytest.mark.parametrize(
    ("job", "algorithm"),
    [
        (tuning.tune_boosted_trees, "leafwise_boosting"),
        (tuning.tune_depthwise_boosting, "depthwise_boosting"),
        (tuning.tune_random_forest, "random_forest"),
    ],
)
def test_hyperparameter_search_end_to_end(spark, medium_data, tmp_path, job, algorithm):
    workspace = Workspace(spark, Config(medium_data, str(tmp_path)), job.__name__)
    grid = SEARCH_SPACES[algorithm]
    trials = rows_of(job(spark, workspace.config).orderBy("trial_no"))
    assert [trial["trial_no"] for trial in trials] == list(range(20))
    assert len({tuple(trial[name] for name in grid) for trial in trials}) == 20
    for trial in trials:
        scores = trial["test_scores"]
        assert all(trial[name] in values for name, values in grid.items())
        assert len(scores) == len(trial["train_scores"]) == 5
        assert trial["mean_test_score"] == pytest.approx(
            statistics.mean(scores), abs=1e-12
        )
        assert trial["std_test_score"] == pytest.approx(
            statistics.pstdev(scores), abs=1e-12
        )
        better_trials = [
            other
            for other in trials
            if other["mean_test_score"] > trial["mean_test_score"]
        ]
        assert trial["rank_test_score"] == 1 + len(better_trials)

    best, (run,) = min(
        trials, key=lambda trial: trial["rank_test_score"]
    ), read_logged_runs(workspace)
    assert run["best_cv_auc"] == best["mean_test_score"] > 0.75
    assert (
        int(run["best_n_estimators"])
        == best["n_estimators"]
        == len(load_model(workspace.snapshot("model")).trees)
    )
    csv_rows = read_csv_rows(
        workspace.of_run(workspace.served_run_id()).snapshot("trials_csv").latest().path
    )
    assert [int(row["rank_test_score"]) for row in csv_rows] == sorted(
        trial["rank_test_score"] for trial in trials
    )
    assert all(
        float(row["mean_fit_time"]) > 0 and float(row["mean_score_time"]) > 0
        for row in csv_rows
    )

    # A fold's reported score must match a model fitted from scratch on the other folds of the training set.
    folds_df = with_folds(
        filter_train_rows(materialize_split(workspace, workspace.config.features)),
        5,
        101,
    )
    learner = Learner(algorithm, {name: best[name] for name in grid})
    model = fit_classifier(
        folds_df.filter("fold != 3"), workspace.config.features, learner
    )
    held_out = (
        folds_df.filter("fold = 3").select("target", model.probability()).collect()
    )
    assert best["test_scores"][3] == pytest.approx(brute_force.roc_auc(*zip(*held_out)))


def test_interrupted_search_resumes_with_same_trials_and_is_logged_once(
    spark, odd_data, tmp_path, monkeypatch
):
    tuning_config = Tuning("random_forest", n_iter=3, cv_folds=2, scoring="f1")
    expected = rows_of(
        tuning.tune_boosted_trees(spark, Config(odd_data, tuning=tuning_config))
    )
    workspace = Workspace(
        spark,
        Config(odd_data, str(tmp_path), tuning=tuning_config),
        "tune_boosted_trees",
    )
    original_cross_validate = tuning.cross_validate
    requested_trial_counts = []

    def fail_after_two_trials(df, features, learners, train):
        requested_trial_counts.append(len(learners))
        yield from islice(original_cross_validate(df, features, learners, train), 2)
        stop()

    monkeypatch.setattr(tuning, "cross_validate", fail_after_two_trials)
    for _ in range(2):
        with pytest.raises(RuntimeError, match="stopped"):
            tuning.tune_boosted_trees(spark, workspace.config)
    assert requested_trial_counts == [3, 1]
    monkeypatch.setattr(tuning, "cross_validate", stop)
    for _ in range(2):
        assert_same_rows(
            rows_of(tuning.tune_boosted_trees(spark, workspace.config)), expected
        )
    (run,) = read_logged_runs(workspace)
    history_config = Config(
        "", tables={"search_trials": workspace.output_path("search_trials")}
    )
    best_params_df = experiments.best_parameters(spark, history_config)
    assert best_params_df.first()["best_score"] == pytest.approx(run["best_cv_f1"])


def test_full_feature_set_outperforms_base_and_each_set_is_logged_once(
    spark, large_data, tmp_path
):
    config = Config(large_data, str(tmp_path))
    for _ in range(2):
        results = {
            row["feature_set"]: row
            for row in selection.compare_feature_sets(spark, config).collect()
        }
    assert [
        results[name]["feature_count"] for name in ("base", "card", "profile", "all")
    ] == [7, 15, 27, 35]
    assert results["all"]["test_auc"] > results["base"]["test_auc"] > 0.78
    assert [
        row["auc_rank"]
        for row in sorted(results.values(), key=lambda row: -row["test_auc"])
    ] == [1, 2, 3, 4]
    assert sorted(
        run["feature_set"] for run in read_logged_runs(Workspace(spark, config))
    ) == sorted(results)


def test_forward_selection_is_greedy_and_resumes_after_failure(
    spark, medium_data, tmp_path, monkeypatch
):
    config = Config(medium_data, str(tmp_path))
    original_assess = selection.assess
    candidate_counts = []

    def fail_on_second_call(df, candidates, *args):
        candidate_counts.append(len(candidates))
        return (
            stop()
            if len(candidate_counts) == 2
            else original_assess(df, candidates, *args)
        )

    monkeypatch.setattr(selection, "assess", fail_on_second_call)
    with pytest.raises(RuntimeError, match="stopped"):
        selection.forward_feature_selection(spark, config)
    baseline, *rows = (
        selection.forward_feature_selection(spark, config)
        .orderBy("round_no", "candidate")
        .collect()
    )
    assert candidate_counts[:3] == [7, 5, 5] and len(
        read_logged_runs(Workspace(spark, config))
    ) == 1 + len(rows)

    assert (baseline["round_no"], baseline["candidate"], baseline["chosen"]) == (
        0,
        "base",
        True,
    )
    remaining = set(ENGINEERED_NUMERIC)
    previous_auc = baseline["test_auc"]
    for round_no in range(1, rows[-1]["round_no"] + 1):
        round_rows = [row for row in rows if row["round_no"] == round_no]
        best = max(round_rows, key=lambda row: row["test_auc"])
        assert {row["candidate"] for row in round_rows} == remaining
        assert [row for row in round_rows if row["chosen"]] == (
            [best] if best["test_auc"] > previous_auc else []
        )
        remaining = remaining - {best["candidate"]} if best["chosen"] else set()
        previous_auc = best["test_auc"]
    assert not remaining
