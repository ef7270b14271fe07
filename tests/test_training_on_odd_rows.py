"""Tests for the training jobs on synthetic edge cases: nulls, NaN, empty and constant features, unexpected categories.

Each job is checked against a row-by-row traversal of its saved trees or against independently fitted models.
"""

from dataclasses import replace

import pytest

from riskloom.config import ALL_FEATURES, BASE_FEATURES, Config, FeatureGroups, Learner
from riskloom.operators.splitting import with_folds
from riskloom.operators.training import fit_classifier
from riskloom.plans import selection, training
from riskloom.sources.models import load_model
from riskloom.workspace import Workspace
from tests import brute_force
from tests.helpers import (
    assert_columns_match,
    assert_same_rows,
    read_rows,
    rows_of,
    stop,
    write_table,
)

FAST_LEARNER = Learner("leafwise_boosting", {"n_estimators": 5, "min_child_samples": 2})


@pytest.fixture
def config(odd_data, tmp_path) -> Config:
    return Config(odd_data, str(tmp_path), model=FAST_LEARNER)


def score_by_tree_traversal(model, features_df) -> list[dict]:
    """Return the feature rows with a probability computed by traversing each tree."""
    model_dict = {
        "base_margin": model.base_margin,
        "trees": brute_force.to_node_dicts(model.trees),
    }
    rows = rows_of(features_df.withColumn("vector", model.preprocessing.vector()))
    inverse_link = brute_force.logistic if model.boosted else float
    return [
        row
        | {"probability": inverse_link(brute_force.margin(model_dict, row["vector"]))}
        for row in rows
    ]


def compute_holdout_auc(df, holdout_filter: str, features: FeatureGroups) -> float:
    scored = score_by_tree_traversal(
        fit_classifier(df.filter(f"NOT {holdout_filter}"), features, FAST_LEARNER),
        df.filter(holdout_filter),
    )
    return brute_force.roc_auc(
        [row["target"] for row in scored], [row["probability"] for row in scored]
    )


@pytest.mark.parametrize(
    "job",
    [
        training.train_model,
        training.train_all_features,
        training.train_random_forest,
        training.train_balanced_forest,
    ],
)
def test_predictions_match_saved_trees(spark, config, job):
    predictions_df = job(spark, config)
    ws = Workspace(spark, config, job.__name__)
    expected = score_by_tree_traversal(
        load_model(ws.snapshot("model")), ws.labelled_features()
    )
    assert_columns_match(
        predictions_df.select("sk_id_curr", "target", "probability"), expected
    )


def test_release_scores_all_new_applications_including_duplicates(spark, config):
    predictions_df = training.train_and_score_new(spark, config)
    ws = Workspace(spark, config, "train_and_score_new")
    model = load_model(ws.snapshot("model"))
    expected = [
        row
        | {
            "threshold": model.threshold,
            "prediction": int(row["probability"] >= model.threshold),
        }
        for row in score_by_tree_traversal(model, ws.waiting_features())
    ]
    assert_columns_match(predictions_df, expected)


def test_exported_model_lists_all_inputs_including_empty_features(
    spark, config, odd_data
):
    (model,) = rows_of(training.export_trained_model(spark, config))
    assert (
        model["model_id"] == 10
        and tuple(spec["name"] for spec in model["inputs"]) == BASE_FEATURES.numeric
    )
    applicants = read_rows(odd_data, "applications")
    expected = [
        row | {"probability": brute_force.probability(model, row)} for row in applicants
    ]
    assert_columns_match(
        training.train_model(spark, config).select("sk_id_curr", "probability"),
        expected,
    )


def test_export_assigns_next_model_id_for_empty_and_populated_registry(
    spark, config, odd_data, tmp_path
):
    config = replace(
        config, tables={"saved_models": str(tmp_path / "saved_models.parquet")}
    )
    for part, (models, next_id) in enumerate(
        [([], 1), (read_rows(odd_data, "saved_models"), 10)]
    ):
        write_table(tmp_path, "saved_models", models, part)
        assert (
            training.export_trained_model(spark, config).first()["model_id"] == next_id
        )
    output_registry = Workspace(spark, config, "export_trained_model").ledger(
        "saved_models"
    )
    assert_same_rows(
        rows_of(output_registry.read().filter("model_id NOT IN (1, 10)")), models
    )

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(training, "fit_classifier", stop)
        assert training.export_trained_model(spark, config).first()["model_id"] == 10
    write_table(
        tmp_path,
        "saved_models",
        rows_of(output_registry.read().filter("model_id = 10")),
        part=2,
    )
    assert training.export_trained_model(spark, config).first()["model_id"] == 11
    write_table(tmp_path, "saved_models", [models[0] | {"model_id": 11}], part=3)
    with pytest.raises(ValueError, match="Model 11 of the registry"):
        training.export_trained_model(spark, config)
    assert output_registry.read().count() == len(models) + 3


def test_fold_is_scored_by_model_fitted_on_remaining_folds(spark, config):
    fold_metrics = (
        training.cross_validate_model(spark, config)
        .filter("fold = 2 AND dataset = 'test'")
        .first()
    )
    folds_df = with_folds(
        Workspace(spark, config).labelled_features(BASE_FEATURES.names), 5, 101
    )
    assert fold_metrics["roc_auc"] == pytest.approx(
        compute_holdout_auc(folds_df, "fold = 2", BASE_FEATURES)
    )


def test_feature_experiment_auc_matches_independently_fitted_models(spark, config):
    split_df = training.materialize_split(Workspace(spark, config), ALL_FEATURES)
    features_with_mob = BASE_FEATURES + FeatureGroups(["mob"])
    mob_result = (
        selection.forward_feature_selection(spark, config)
        .filter("round_no = 1 AND candidate = 'mob'")
        .first()
    )
    assert mob_result["test_auc"] == pytest.approx(
        compute_holdout_auc(split_df, "dataset = 'test'", features_with_mob)
    )
    comparison = (
        selection.compare_feature_sets(spark, config)
        .filter("feature_set = 'all'")
        .first()
    )
    assert comparison["test_auc"] == pytest.approx(
        compute_holdout_auc(split_df, "dataset = 'test'", ALL_FEATURES)
    )
