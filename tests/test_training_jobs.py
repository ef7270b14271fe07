"""Tests for the training jobs with full settings: holdout performance, model round trips and output artifacts."""

import statistics
from collections import defaultdict
from dataclasses import replace

import pytest

from riskloom.config import ALL_FEATURES, Config, FeatureGroups, Learner
from riskloom.plans import experiments, inference, requests, training, tuning
from riskloom.plans.preprocessing import stratified_split
from riskloom.sources.models import load_model
from riskloom.sources.schemas import MODEL_INPUTS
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


def compute_dataset_auc(predictions: list[dict], dataset: str) -> float:
    return brute_force.roc_auc(
        *zip(
            *[
                (r["target"], r["probability"])
                for r in predictions
                if r["dataset"] == dataset
            ]
        )
    )


def depth(tree: list[dict], node_index: int = 0) -> int:
    node = tree[node_index]
    return (
        0
        if node["left_node"] is None
        else 1 + max(depth(tree, node["left_node"]), depth(tree, node["right_node"]))
    )


@pytest.fixture(scope="module")
def trained(spark, medium_data, tmp_path_factory) -> tuple[Workspace, list[dict]]:
    config = Config(medium_data, str(tmp_path_factory.mktemp("trained")))
    return Workspace(spark, config, "train_model"), rows_of(
        training.train_model(spark, config)
    )


def test_training_uses_stratified_split_and_generalises(spark, medium_data, trained):
    _, predictions = trained
    split = rows_of(stratified_split(spark, medium_data))
    assert_same_rows(
        [{name: row[name] for name in split[0]} for row in predictions], split
    )
    assert (
        compute_dataset_auc(predictions, "train")
        > compute_dataset_auc(predictions, "test")
        > 0.7
    )


def test_training_writes_curves_threshold_and_attributions(trained):
    ws, predictions = trained
    labels, scores = zip(
        *[
            (row["target"], row["probability"])
            for row in predictions
            if row["dataset"] == "test"
        ]
    )
    best_threshold = max(
        sorted(scores), key=lambda threshold: brute_force.f1(labels, scores, threshold)
    )
    assert load_model(ws.snapshot("model")).threshold == best_threshold
    ws = ws.of_run(ws.served_run_id())
    assert (
        ws.snapshot("metrics")
        .read()
        .where("dataset = 'test'")
        .first()["best_threshold"]
        == best_threshold
    )
    assert (
        ws.snapshot("precision_recall").read().where("dataset = 'test'").count()
        == len(set(scores)) + 1
    )
    assert ws.snapshot("roc_points").read().where("fpr = 1 AND tpr = 1").count() == 2
    explained_ids = {
        row["sk_id_curr"] for row in ws.snapshot("attributions").read().collect()
    }
    assert len(explained_ids) == 1000
    assert explained_ids < {
        row["sk_id_curr"] for row in predictions if row["dataset"] == "train"
    }
    assert (
        ws.snapshot("importance")
        .read()
        .where("position = 1")
        .first()["feature"]
        .startswith("ext_source")
    )


def test_leaderboard_reads_training_run_log(spark, trained):
    ws, predictions = trained
    (run,) = experiments.run_leaderboard(
        spark, Config("", tables={"run_records": ws.run_log().path})
    ).collect()
    assert run["test_auc"] == pytest.approx(compute_dataset_auc(predictions, "test"))


@pytest.mark.parametrize(
    ("job", "least_area"),
    [
        (training.train_model, 0.78),
        (training.train_all_features, 0.8),
        (training.train_random_forest, 0.78),
        (training.train_balanced_forest, 0.78),
        (training.retrain_with_best_trial, 0.75),
    ],
)
def test_model_exceeds_min_auc_is_logged_and_round_trips(
    spark, large_data, tmp_path, job, least_area
):
    ws = Workspace(spark, Config(large_data, str(tmp_path)), job.__name__)
    predictions = rows_of(job(spark, ws.config))
    assert all(
        row["prediction"] == (row["probability"] >= 0.5)
        and 0 <= row["probability"] <= 1
        for row in predictions
    )
    model = load_model(ws.snapshot("model"))
    reloaded_scores = dict(
        ws.labelled_features().select("sk_id_curr", model.probability()).collect()
    )
    assert reloaded_scores == pytest.approx(
        {row["sk_id_curr"]: row["probability"] for row in predictions}, abs=1e-12
    )

    (run,) = read_logged_runs(ws)
    assert (
        run["test_auc"] == pytest.approx(compute_dataset_auc(predictions, "test"))
        and run["test_auc"] > least_area
    )
    assert run["n_estimators"] == str(len(model.trees)) and run[
        "numeric_features"
    ].startswith("AMT_ANNUITY,")
    assert ("flag_features" in run) == (job is training.train_all_features)
    test_rows = [row for row in predictions if row["dataset"] == "test"]
    means = {
        name: statistics.mean(row[name] for row in test_rows)
        for name in ("target", "probability", "prediction")
    }
    if job is training.train_balanced_forest:
        assert run["test_recall"] > 0.5 and means["prediction"] < 0.35
    else:
        assert means["probability"] == pytest.approx(means["target"], abs=0.015)


def test_exported_model_matches_trained_model_and_can_be_served(
    spark, medium_data, trained
):
    ws, predictions = trained
    for _ in range(2):
        (model,) = rows_of(training.export_trained_model(spark, ws.config))
    applicants_by_id = {
        row["sk_id_curr"]: row for row in read_rows(medium_data, "applications")
    }
    train_rows = [
        applicants_by_id[row["sk_id_curr"]]
        for row in predictions
        if row["dataset"] == "train"
    ]
    assert model["model_id"] == 4
    assert model["inputs"] == [
        pytest.approx(brute_force.fit_input_scaling(train_rows, name))
        for name in MODEL_INPUTS
    ]
    assert len(model["trees"]) == 300
    for tree in model["trees"]:
        assert (
            tree[0]["cover"] == 2400
            and depth(tree) <= 9
            and len(tree) <= 29
            and min(n["cover"] for n in tree) >= 5
        )
        split_nodes = [node for node in tree if node["leaf_value"] is None]
        assert all(
            n["cover"] == tree[n["left_node"]]["cover"] + tree[n["right_node"]]["cover"]
            for n in split_nodes
        )
    for row in predictions:
        exported_score = brute_force.probability(
            model, applicants_by_id[row["sk_id_curr"]]
        )
        assert exported_score == pytest.approx(row["probability"], abs=1e-9)

    registry = Workspace(spark, ws.config, "export_trained_model").ledger(
        "saved_models"
    )
    assert_same_rows(
        rows_of(registry.read().where("model_id != 4")),
        read_rows(medium_data, "saved_models"),
    )
    scored_df = inference.rescore_after_model_change(
        spark, Config(medium_data, tables={"saved_models": registry.path})
    )
    expected = {row["sk_id_curr"]: row["probability"] for row in predictions}
    assert dict(
        scored_df.select("sk_id_curr", "probability").collect()
    ) == pytest.approx(expected)


def test_training_with_cv_adds_cv_metrics_without_changing_final_metrics(
    spark, medium_data, trained
):
    metrics = dict(training.train_model_with_cv(spark, medium_data).collect())
    (baseline,) = read_logged_runs(trained[0])
    final = {
        name: value for name, value in metrics.items() if not name.startswith("cv_")
    }
    assert (len(metrics), len(final)) == (22, 10) and final == pytest.approx(
        {name: baseline[name] for name in final}
    )
    assert (
        metrics["cv_train_roc_auc_mean"] > metrics["cv_roc_auc_mean"] > 0.7
        and 0 < metrics["cv_roc_auc_std"] < 0.1
    )


def test_every_fold_counts_every_applicant_once(spark, medium_data):
    folds = training.cross_validate_model(spark, medium_data).toPandas()
    folds = folds.assign(
        rows=folds.eval("tp + fp + fn + tn"), defaults=folds.eval("tp + fn")
    )
    expected_totals = [
        3000,
        sum(row["target"] for row in read_rows(medium_data, "applications")),
    ]
    assert (
        folds.groupby("fold")[["rows", "defaults"]].sum().to_numpy().tolist()
        == [expected_totals] * 5
    )
    assert (
        folds.query("dataset == 'test'")[["rows", "defaults"]].sum().tolist()
        == expected_totals
    )
    mean_auc = folds.groupby("dataset")["roc_auc"].mean()
    assert mean_auc["train"] > mean_auc["test"] > 0.7


def test_release_resumes_after_scoring_failure_without_retraining(
    spark, medium_data, trained, tmp_path, monkeypatch
):
    config = Config(medium_data, str(tmp_path))
    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="stopped"):
        patch.setattr(training, "publish_predictions", stop)
        training.train_and_score_new(spark, config)
    monkeypatch.setattr(training, "fit_classifier", stop)
    predictions_df = training.train_and_score_new(spark, config)

    snapshot = trained[0].snapshot("model")
    threshold = load_model(snapshot).threshold
    inference_df = inference.batch_inference(
        spark, Config(medium_data, model_dir=snapshot.path, threshold=threshold)
    )
    expected = rows_of(inference_df.select("sk_id_curr", "probability", "prediction"))
    assert_same_rows(
        rows_of(predictions_df), [row | {"threshold": threshold} for row in expected]
    )
    (run,) = read_logged_runs(Workspace(spark, config))
    assert float(run["optimal_threshold"]) == pytest.approx(threshold)


def test_failed_run_is_logged_and_leaves_served_model_unchanged(
    spark, odd_data, tmp_path, monkeypatch
):
    ws = Workspace(
        spark, Config(odd_data, str(tmp_path), model=FAST_LEARNER), "train_model"
    )
    training.train_model(spark, ws.config)
    run_id = ws.served_run_id()
    roc_version = ws.of_run(run_id).snapshot("roc_points").latest()
    monkeypatch.setattr(training, "uniform_sample", stop)
    with pytest.raises(RuntimeError, match="stopped"):
        training.train_model(
            spark, replace(ws.config, model=FAST_LEARNER.with_settings(n_estimators=9))
        )
    assert len(load_model(ws.snapshot("model")).trees) == 5
    assert (
        ws.served_run_id() == run_id
        and ws.of_run(run_id).snapshot("roc_points").latest() == roc_version
    )
    outcomes = {
        run["n_estimators"]: (run["status"], run.get("error"))
        for run in read_logged_runs(ws)
    }
    assert outcomes == {
        "5": ("finished", None),
        "9": ("failed", "RuntimeError: stopped"),
    }


@pytest.mark.parametrize(
    "job",
    [
        training.train_model,
        training.train_model_with_cv,
        training.train_and_score_new,
        tuning.tune_boosted_trees,
    ],
)
def test_missing_card_table_raises_error_with_table_name(
    spark, odd_data, tmp_path, job
):
    with pytest.raises(FileNotFoundError, match="no table card_balances"):
        job(
            spark,
            Config(odd_data, tables={"card_balances": str(tmp_path / "mistyped")}),
        )


def test_retraining_uses_best_complete_trial_or_falls_back_to_config(
    spark, odd_data, tmp_path
):
    def make_trial(trial_id, model_type, *scores):
        params = [{"name": "classifier__n_estimators", "setting": str(trial_id)}]
        folds = [{"test_score": score} for score in scores]
        return {
            "trial_id": trial_id,
            "model_type": model_type,
            "params": params,
            "folds": folds,
        }

    unusable = [
        make_trial(1, "random_forest", 0.9),
        make_trial(2, "leafwise_boosting", 0.9, None),
    ]
    usable = [
        make_trial(i, "leafwise_boosting", *scores)
        for i, scores in {7: [0.7], 6: [0.8, 0.6], 3: [0.6]}.items()
    ]
    tables = {"search_trials": str(tmp_path / "search_trials.parquet")}
    config = Config(odd_data, str(tmp_path / "out"), tables, model=FAST_LEARNER)
    for part, (trials, best_trial_id, num_trees) in enumerate(
        [(unusable, None, 5), (usable, 6, 6)]
    ):
        write_table(tmp_path, "search_trials", trials, part)
        assert {
            row["trial_id"]
            for row in training.retrain_with_best_trial(spark, config).collect()
        } == {best_trial_id}
        assert (
            len(
                load_model(
                    Workspace(spark, config, "retrain_with_best_trial").snapshot(
                        "model"
                    )
                ).trees
            )
            == num_trees
        )


@pytest.mark.parametrize(
    ("data", "applicants"), [("medium_data", 1000), ("odd_data", 96)]
)
def test_attributions_by_source_feature_sum_to_log_odds(
    spark, request, data, applicants
):
    attributions_by_applicant = defaultdict(dict)
    attributions_df = training.explain_all_features(
        spark, request.getfixturevalue(data)
    )
    for (
        applicant_id,
        feature,
        attribution,
        base_value,
        probability,
    ) in attributions_df.collect():
        attributions_by_applicant[
            applicant_id, brute_force.log_odds(probability) - base_value
        ][feature] = attribution
    assert len(attributions_by_applicant) == applicants
    for (_, expected_sum), by_feature in attributions_by_applicant.items():
        assert by_feature.keys() == set(ALL_FEATURES.names) and sum(
            by_feature.values()
        ) == pytest.approx(expected_sum)
        assert (
            by_feature["flag_mobil" if data == "medium_data" else "ext_source_1"] == 0
        )


def test_model_with_categorical_features_scores_requests(spark, odd_data, tmp_path):
    features = FeatureGroups(
        ["amt_goods_price"], ["occupation_type"], ["cnt_children"], ["flag_own_car"]
    )
    training.train_model(
        spark, Config(odd_data, str(tmp_path), features=features, model=FAST_LEARNER)
    )
    # Synthetic request bodies.
    body = '{"AMT_GOODS_PRICE": 2, "OCCUPATION_TYPE": "a,\\"b\\"", "CNT_CHILDREN": "1", "FLAG_OWN_CAR": null}'
    bodies = {1: body, 2: body.replace("null", "[]")}
    write_table(
        tmp_path,
        "score_requests",
        [{"request_id": i, "body": payload} for i, payload in bodies.items()],
    )
    config = Config(str(tmp_path), model_dir=str(tmp_path / "train_model" / "model"))
    success_row, error_row = (
        requests.request_responses_json(spark, config).orderBy("request_id").collect()
    )
    assert (
        '"OCCUPATION_TYPE":{"value":"a,\\"b\\"","type":"categorical"}'
        in success_row["response"]
    )
    assert (
        error_row["response"]
        == '{"error":"Inference failed: cannot read FLAG_OWN_CAR"}'
    )
