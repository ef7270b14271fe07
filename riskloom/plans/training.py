"""Training jobs that fit, evaluate, save and log a credit default classifier."""

from __future__ import annotations

import logging
import statistics
import threading
from collections.abc import Collection, Mapping, Sequence
from dataclasses import asdict, dataclass, replace
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit

from riskloom.config import Config, FeatureGroups
from riskloom.functions.metrics import CONFUSION_COLUMNS, DEFAULT_THRESHOLD, METRICS
from riskloom.operators import evaluation, trials
from riskloom.operators.attribution import explode_attributions, importance
from riskloom.operators.cards import CARD_FEATURES
from riskloom.operators.classifier import Classifier
from riskloom.operators.splitting import TEST, TRAIN, uniform_sample
from riskloom.operators.training import fit_classifier
from riskloom.operators.validation import EvaluationResult, cross_validate
from riskloom.plans.inference import publish_predictions
from riskloom.plans.preprocessing import split_applications
from riskloom.session import run_concurrently, materialize, create_local_df
from riskloom.sources.models import load_model, build_registry_row, save_model
from riskloom.sources.run_log import dataset_metrics, feature_params, log_runs, tracked
from riskloom.sources.schemas import KEY, TARGET
from riskloom.workspace import Workspace

logger = logging.getLogger(__name__)

TRAINING_TABLES = ["applications", "card_balances"]
LOGGED_CV_METRICS = ("roc_auc", "f1", "precision", "recall")


@dataclass(frozen=True)
class TrainingRun:
    """Result of a completed run: the model, its train and test predictions, and its final run log records."""

    model: Classifier
    predictions: DataFrame
    records: DataFrame


class SharedSplit:
    """Cached equivalent of :func:`materialize_split` for runs that share the same tables and train/test split.

    ``names`` must include the features of every run. The split is materialized lazily, once per applications schema.
    """

    def __init__(self, names: Collection[str]):
        self._names = {KEY, TARGET, "dataset", *names}
        self._stored = {}
        self._lock = threading.Lock()

    def rows_of(self, workspace: Workspace) -> DataFrame:
        features = workspace.config.features
        schema_key = frozenset(workspace.table("applications").dtypes)
        workspace.labelled_features(
            features.names
        )  # Raises an error listing any unknown features.
        with self._lock:
            if schema_key not in self._stored:
                split_df = _split_features(workspace, features)
                self._stored[schema_key] = materialize(
                    split_df.select(
                        [name for name in split_df.columns if name in self._names]
                    )
                )
        return self._stored[schema_key].select(KEY, TARGET, "dataset", *features.names)


def train_model(spark: SparkSession, config: Config | str) -> DataFrame:
    """Train the configured classifier, write its curves and attributions, save it and log the run."""
    return run_training(
        Workspace(spark, config, "train_model").requiring(*TRAINING_TABLES),
        reports=True,
    ).predictions


def train_model_with_cv(spark: SparkSession, config: Config | str) -> DataFrame:
    """Cross-validate on the training set, train the classifier and return the logged metrics."""
    workspace = Workspace(spark, config, "train_model_with_cv").requiring(
        *TRAINING_TABLES
    )
    run = run_training(
        workspace.with_config(train=replace(workspace.config.train, use_cv=True)),
        reports=True,
    )
    return run.records.filter("kind = 'metric'").selectExpr(
        "entry_name AS metric", "metric_value"
    )


def train_all_features(spark: SparkSession, config: Config | str) -> DataFrame:
    """Train the configured classifier on every candidate feature from all four feature groups."""
    workspace = Workspace(spark, config, "train_all_features")
    return run_training(
        workspace.with_config(features=workspace.config.all_features)
    ).predictions


def train_random_forest(spark: SparkSession, config: Config | str) -> DataFrame:
    """Train a random forest to predict credit default."""
    workspace = Workspace(spark, config, "train_random_forest")
    return run_training(
        workspace.with_config(model=workspace.config.forest)
    ).predictions


def train_balanced_forest(spark: SparkSession, config: Config | str) -> DataFrame:
    """Train a random forest with balanced class weights, so rare defaults are detected at a threshold of 0.5."""
    workspace = Workspace(spark, config, "train_balanced_forest")
    return run_training(
        workspace.with_config(
            model=workspace.config.forest.with_settings(class_weight="balanced")
        )
    ).predictions


def retrain_with_best_trial(spark: SparkSession, config: Config | str) -> DataFrame:
    """Train with the learner's best hyperparameters from previous searches, falling back to the configured ones."""
    workspace = Workspace(spark, config, "retrain_with_best_trial")
    trials_df = workspace.table("search_trials").filter(
        col("model_type") == workspace.config.model.algorithm
    )
    scored_df = trials.with_fold_statistics(trials_df).filter(
        "mean_test_score IS NOT NULL"
    )
    best_trial = (
        scored_df.orderBy(desc("mean_test_score"), "trial_id")
        .select("trial_id", trials.settings())
        .first()
    )
    trial_id, settings = best_trial or (None, [])
    workspace = workspace.with_config(
        model=workspace.config.model.with_settings(**dict(settings))
    )
    predictions = run_training(workspace, params={"trial_id": trial_id}).predictions
    return predictions.select(
        KEY, lit(trial_id).cast("bigint").alias("trial_id"), *predictions.columns[1:]
    )


def train_and_score_new(spark: SparkSession, config: Config | str) -> DataFrame:
    """Train a model, save it with its optimal threshold, reload it and score new applications.

    On restart, training is skipped if this run's model is already being served.
    """
    workspace = Workspace(spark, config, "train_and_score_new").requiring(
        *TRAINING_TABLES, "new_applications"
    )
    if workspace.served_run_id() != training_run_id(workspace):
        run_training(workspace)
    model = load_model(workspace.snapshot("model"))
    scored_df = model.predict(
        workspace.waiting_features(model.feature_names), model.threshold
    )
    threshold = lit(model.threshold).alias("threshold")
    return publish_predictions(
        workspace, scored_df.select(KEY, "probability", threshold, "prediction")
    )


def export_trained_model(spark: SparkSession, config: Config | str) -> DataFrame:
    """Train the classifier and append it to the job's copy of the model registry with the next model ID.

    To serve it, point the scoring jobs' ``saved_models`` table at that copy. New models in the source registry are
    copied first, and the job fails if one of their IDs conflicts with a different model in the copy. The job is
    idempotent: a rerun with the same applicants, settings and registry skips both training and the append.
    """
    workspace = Workspace(spark, config, "export_trained_model")
    registry_copy = workspace.ledger("saved_models")
    features = workspace.config.features
    tag = f"run-{training_run_id(workspace)}"
    has_source = workspace.has_table("saved_models") and not workspace.reads_from(
        "saved_models", registry_copy
    )
    tag = f"{tag}-{workspace.run_id(['saved_models'])}" if has_source else tag
    if not registry_copy.latest(tag):
        if has_source and registry_copy.latest():
            _check_model_id_conflicts(
                workspace.table("saved_models"), registry_copy.read()
            )
        train_df = filter_train_rows(materialize_split(workspace, features))
        model = fit_classifier(
            train_df, features, workspace.config.model, workspace.config.train
        )
        if has_source:
            workspace.copy_new_rows("saved_models", registry_copy)
        max_model_id = (
            registry_copy.read().agg(F.max("model_id")).first()[0]
            if registry_copy.latest()
            else None
        )
        registry_copy.append(
            build_registry_row(spark, model, features.numeric, (max_model_id or 0) + 1),
            tag,
        )
    return registry_copy.read(tag).drop("saved_at")


def cross_validate_model(spark: SparkSession, config: Config | str) -> DataFrame:
    """Cross-validate the configured model on all applicants; return train/test confusion counts and metrics per fold."""
    workspace = Workspace(spark, config)
    features = workspace.config.features
    train_config = workspace.config.train
    labelled_df = materialize(
        workspace.labelled_features(features.names).select(KEY, TARGET, *features.names)
    )
    ((_, folds),) = cross_validate(
        labelled_df, features, [workspace.config.model], train_config
    )
    for dataset in (TRAIN, TEST):
        for metric in METRICS:
            mean, std = _fold_mean_and_std(folds, dataset, metric)
            logger.info(
                "%s %s over the folds: mean %s, deviation %s",
                dataset,
                metric,
                mean,
                std,
            )
    metric_rows = [
        (fold_index, dataset, *(metrics[name] for name in CONFUSION_COLUMNS + METRICS))
        for fold_index, fold in enumerate(folds)
        for dataset, metrics in fold.figures.items()
    ]
    columns = [
        "fold int",
        "dataset string",
        *(f"{n} bigint" for n in CONFUSION_COLUMNS),
        *(f"{n} double" for n in METRICS),
    ]
    return create_local_df(spark, metric_rows, ", ".join(columns))


def explain_all_features(spark: SparkSession, config: Config | str) -> DataFrame:
    """Train on all candidate features and explain a training sample per source feature rather than per encoded input."""
    workspace = Workspace(spark, config, "explain_all_features")
    workspace = workspace.with_config(features=workspace.config.all_features)
    train_df = filter_train_rows(
        materialize_split(workspace, workspace.config.features)
    )
    model = fit_classifier(
        train_df,
        workspace.config.features,
        workspace.config.model,
        workspace.config.train,
    )
    return _write_attributions(workspace, model, train_df).select(
        KEY, "feature", "attribution", "base_value", "probability"
    )


def run_training(
    workspace: Workspace, reports: bool = False, params: Mapping[str, Any] | None = None
) -> TrainingRun:
    """Train the configured learner on the configured features as a tracked run, and serve its model.

    Params are logged first and the model is served last, so a failed run is recorded with its error and leaves
    the previous model and its reports in place.
    """
    run_id = training_run_id(workspace)
    with tracked(
        workspace.run_log(),
        workspace.config.experiment,
        run_id,
        {**run_params(workspace.config), **(params or {})},
    ):
        run = complete_run(workspace, run_id, reports)
    workspace.serve(run.model, run_id)
    return run


def complete_run(
    workspace: Workspace,
    run_id: int,
    reports: bool = False,
    split: SharedSplit | None = None,
) -> TrainingRun:
    """Fit and evaluate the model, write all outputs under the run ID, and log the run as finished.

    The model is saved with the optimal threshold for the test set.
    """
    config = workspace.config
    run_workspace = workspace.of_run(run_id)
    split_df = (
        split.rows_of(workspace)
        if split
        else materialize_split(workspace, config.features)
    )
    train_df = filter_train_rows(split_df)
    model, metrics = run_concurrently(
        workspace.spark,
        lambda: fit_classifier(train_df, config.features, config.model, config.train),
        lambda: _cv_metrics(train_df, config) if config.train.use_cv else {},
    )

    predictions = model.predict(split_df, DEFAULT_THRESHOLD).select(
        KEY, "dataset", TARGET, "probability", "prediction"
    )
    actions = [lambda: _evaluate(run_workspace, predictions, reports)]
    if reports:
        actions.append(lambda: _write_attributions(run_workspace, model, train_df))
    predictions, eval_metrics = run_concurrently(workspace.spark, *actions)[0]

    model, metrics = (
        replace(model, threshold=eval_metrics[TEST]["best_threshold"]),
        dataset_metrics(eval_metrics) | metrics,
    )
    save_model(run_workspace.snapshot("model"), model)
    records = log_runs(
        workspace.run_log(),
        config.experiment,
        {run_id: ({"optimal_threshold": model.threshold}, metrics)},
    )
    logger.info(
        "run %d: ROC area %s on train, %s on test",
        run_id,
        eval_metrics[TRAIN]["roc_auc"],
        eval_metrics[TEST]["roc_auc"],
    )
    return TrainingRun(model, predictions, records)


def training_run_id(workspace: Workspace) -> int:
    return workspace.run_id(
        TRAINING_TABLES,
        workspace.config.experiment,
        sorted(run_params(workspace.config).items()),
    )


def run_params(config: Config) -> dict[str, Any]:
    """Return the learner settings, training settings and feature lists, keyed by their run log names."""
    learner_params = {
        "algorithm": config.model.algorithm,
        "trainer": config.model.trainer,
        **config.model.settings,
    }
    train_params = {
        f"train_{name}": value for name, value in asdict(config.train).items()
    }
    return {**learner_params, **train_params, **feature_params(config.features)}


def materialize_split(workspace: Workspace, features: FeatureGroups) -> DataFrame:
    """Materialize the key, target, dataset and ``features`` of every labelled applicant for reuse across passes.

    The columns are selected from the full feature table. If no card features are selected, Catalyst eliminates the
    join, so the card history is validated but not scanned.
    """
    return materialize(
        _split_features(workspace, features).select(
            KEY, TARGET, "dataset", *features.names
        )
    )


def filter_train_rows(rows: DataFrame) -> DataFrame:
    return rows.filter(col("dataset") == TRAIN)


def _split_features(workspace: Workspace, features: FeatureGroups) -> DataFrame:
    card_features = CARD_FEATURES if workspace.has_table("card_balances") else ()
    return workspace.labelled_features(
        features.names + card_features, split_applications(workspace)
    )


def _check_model_id_conflicts(registry: DataFrame, copy: DataFrame) -> None:
    if (
        conflict := registry.exceptAll(copy)
        .select("model_id")
        .intersect(copy.select("model_id"))
        .first()
    ):
        raise ValueError(
            f"Model {conflict[0]} of the registry differs from that of the copy; export to a new output_dir"
        )


def _evaluate(
    workspace: Workspace, predictions: DataFrame, reports: bool
) -> tuple[DataFrame, dict[str, dict]]:
    """Write and return the predictions and per-dataset metrics. If ``reports`` is set, also write ROC and PR curves."""
    predictions = workspace.snapshot("predictions").replace(predictions)
    keys = ["dataset"]
    scores = predictions.selectExpr(
        "dataset", f"{TARGET} AS label", "probability AS score"
    )
    ordering = evaluation.score_ordering(scores)
    steps = evaluation.compute_score_steps(scores, keys, ordering)
    tables = {}
    if reports:
        steps = materialize(steps)
        tables["roc_points"] = evaluation.roc_points(steps, keys, ordering)
        tables["precision_recall"] = evaluation.precision_recall_points(steps, keys)
    tables["metrics"] = evaluation.summarize_steps(steps, keys).selectExpr(
        *keys,
        *METRICS,
        "average_precision",
        "best.threshold AS best_threshold",
        "best.f1 AS best_f1",
    )
    return predictions, {
        row["dataset"]: row.asDict()
        for row in workspace.replace_all(tables)["metrics"].collect()
    }


def _write_attributions(
    workspace: Workspace, model: Classifier, train: DataFrame
) -> DataFrame:
    """Write feature attributions and feature importance for a sample of the training set."""
    sample_df = uniform_sample(
        train, workspace.config.sample.size, workspace.config.sample.random_state
    )
    explained_df = materialize(model.explain(sample_df))
    columns = (
        KEY,
        "feature",
        "standardized_value",
        "attribution",
        "base_value",
        "probability",
    )
    attributions = explode_attributions(
        explained_df, model, workspace.config.features.names
    ).select(*columns)
    return workspace.replace_all(
        {"attributions": attributions, "importance": importance(explained_df, model)}
    )["attributions"]


def _cv_metrics(train: DataFrame, config: Config) -> dict[str, float | None]:
    ((_, folds),) = cross_validate(train, config.features, [config.model], config.train)
    metrics = {}
    for metric in LOGGED_CV_METRICS:
        metrics[f"cv_{metric}_mean"], metrics[f"cv_{metric}_std"] = _fold_mean_and_std(
            folds, TEST, metric
        )
        metrics[f"cv_train_{metric}_mean"], _ = _fold_mean_and_std(folds, TRAIN, metric)
    return metrics


def _fold_mean_and_std(
    folds: Sequence[EvaluationResult], dataset: str, metric: str
) -> tuple[float | None, float | None]:
    """Return the mean and population standard deviation across the folds where the metric is defined."""
    values = [
        value for fold in folds if (value := fold.figures[dataset][metric]) is not None
    ]
    return (
        (statistics.fmean(values), statistics.pstdev(values))
        if values
        else (None, None)
    )
