"""Randomised hyperparameter searches, scored by cross-validation on the training set."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import asdict, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, map_from_entries

from riskloom.config import Config, Learner
from riskloom.operators import trials
from riskloom.operators.learners import SEARCH_SPACES, sample_trials
from riskloom.operators.splitting import TEST, TRAIN
from riskloom.operators.training import fit_classifier
from riskloom.operators.validation import EvaluationResult, cross_validate
from riskloom.plans.training import (
    TRAINING_TABLES,
    materialize_split,
    filter_train_rows,
)
from riskloom.session import run_concurrently, create_local_df
from riskloom.sources.models import save_model
from riskloom.sources.run_log import LOGGED_METRICS, feature_params, log_runs, tracked
from riskloom.sources.schemas import TABLE_SCHEMAS, to_ddl
from riskloom.workspace import Workspace

logger = logging.getLogger(__name__)

_SQL_TYPES = {int: "int", float: "double", bool: "boolean", str: "string"}


def tune_boosted_trees(spark: SparkSession, config: Config | str) -> DataFrame:
    """Tune the learner specified in the ``tuning`` config section (leaf-wise boosted trees by default)."""
    return run_search(
        Workspace(spark, config, "tune_boosted_trees").requiring(*TRAINING_TABLES)
    )


def tune_depthwise_boosting(spark: SparkSession, config: Config | str) -> DataFrame:
    """Tune depth-wise boosted trees, which require a minimum gain to split."""
    return _search_for_algorithm(
        Workspace(spark, config, "tune_depthwise_boosting"), "depthwise_boosting"
    )


def tune_random_forest(spark: SparkSession, config: Config | str) -> DataFrame:
    """Tune the random forest hyperparameters."""
    return _search_for_algorithm(
        Workspace(spark, config, "tune_random_forest"), "random_forest"
    )


def run_search(workspace: Workspace) -> DataFrame:
    """Cross-validate the sampled trials in a tracked run, write the results, then refit and serve the best model."""
    config = workspace.config
    tuning = workspace.config.tuning
    if tuning.scoring not in LOGGED_METRICS:
        raise ValueError(
            f"Unknown scoring {tuning.scoring!r}; choose from {', '.join(LOGGED_METRICS)}"
        )
    candidates = sample_trials(tuning.model_type, tuning.n_iter, tuning.random_state)
    learners = [replace(learner, trainer=tuning.trainer) for learner in candidates]
    run_id = workspace.run_id(
        TRAINING_TABLES, config.tuning_experiment, config.features, config.train, tuning
    )
    params = (
        asdict(tuning)
        | feature_params(config.features)
        | {"train_max_fit_rows": config.train.max_fit_rows}
    )
    with tracked(workspace.run_log(), config.tuning_experiment, run_id, params):
        train_df = filter_train_rows(materialize_split(workspace, config.features))
        run_workspace = workspace.of_run(run_id)
        trials_df = _run_and_store_trials(workspace, run_id, train_df, learners)
        ranked_df = trials.with_search_rank(
            trials.with_fold_statistics(trials_df, decimals=None)
        )
        top_trials = ranked_df.orderBy("rank_test_score", "trial_id").withColumn(
            "block", trials.model_config_json()
        )
        top_trials = [trial.asDict() for trial in top_trials.take(trials.TOP_TRIALS)]
        for trial in top_trials:
            logger.info(
                "rank %(rank_test_score)d: %(mean_test_score)s ± %(std_test_score)s with %(block)s",
                trial,
            )
        best_learner = learners[top_trials[0]["trial_id"]]
        model, _ = run_concurrently(
            workspace.spark,
            lambda: fit_classifier(
                train_df, config.features, best_learner, config.train
            ),
            lambda: run_workspace.snapshot("trials_csv", "csv").replace(
                trials.format_trials_for_csv(ranked_df)
            ),
        )
        save_model(run_workspace.snapshot("model"), model)
        best_params = {
            f"best_{name}": value for name, value in best_learner.settings.items()
        }
        metrics = {
            f"best_cv_{LOGGED_METRICS[tuning.scoring]}": top_trials[0][
                "mean_test_score"
            ]
        }
        log_runs(
            workspace.run_log(),
            config.tuning_experiment,
            {run_id: (best_params, metrics)},
        )
    workspace.serve(model, run_id)
    return _with_param_columns(ranked_df, tuning.model_type)


def _run_and_store_trials(
    workspace: Workspace, run_id: int, train: DataFrame, learners: Sequence[Learner]
) -> DataFrame:
    """Cross-validate the trials and save each as it finishes, so a restart skips completed trials.

    The results use the ``search_trials`` schema, so jobs that work on previous searches can read them.
    """
    config = workspace.config
    trials_table = workspace.ledger("search_trials")
    tag = f"run-{run_id}"
    completed_tags = {version.tag for version in trials_table.versions(f"{tag}-*")}
    if pending_ids := [
        trial_id
        for trial_id in range(len(learners))
        if f"{tag}-{trial_id}" not in completed_tags
    ]:
        cv_config = replace(config.train, cv_folds=config.tuning.cv_folds)
        for index, results in cross_validate(
            train,
            config.features,
            [learners[trial_id] for trial_id in pending_ids],
            cv_config,
        ):
            trial = (
                pending_ids[index],
                run_id,
                *_build_trial_record(
                    learners[pending_ids[index]], results, config.tuning.scoring
                ),
            )
            trials_table.append(
                create_local_df(
                    workspace.spark, [trial], to_ddl(TABLE_SCHEMAS["search_trials"])
                ),
                f"{tag}-{pending_ids[index]}",
            )
    return trials_table.read(f"{tag}-*")


def _search_for_algorithm(workspace: Workspace, algorithm: str) -> DataFrame:
    return run_search(
        workspace.with_config(
            tuning=replace(workspace.config.tuning, model_type=algorithm)
        )
    )


def _build_trial_record(
    learner: Learner, folds: Sequence[EvaluationResult], scoring: str
) -> tuple:
    """Return the ``model_type``, ``params`` and ``folds`` values for a trial."""
    param_strings = {
        name: None if value is None else str(value)
        for name, value in learner.settings.items()
    }
    params = [
        (trials.PARAM_PREFIX + name, value) for name, value in param_strings.items()
    ]
    results = [
        (
            f.fit_seconds,
            f.score_seconds,
            f.figures[TRAIN][scoring],
            f.figures[TEST][scoring],
        )
        for f in folds
    ]
    return learner.algorithm, params, results


def _with_param_columns(ranked_df: DataFrame, algorithm: str) -> DataFrame:
    param_columns = [
        map_from_entries("params")[trials.PARAM_PREFIX + name]
        .cast(_SQL_TYPES[type(values[0])])
        .alias(name)
        for name, values in SEARCH_SPACES[algorithm].items()
    ]
    return ranked_df.select(
        col("trial_id").cast("int").alias("trial_no"),
        *param_columns,
        col("folds.test_score").alias("test_scores"),
        col("folds.train_score").alias("train_scores"),
        "mean_test_score",
        "std_test_score",
        "rank_test_score",
    )
