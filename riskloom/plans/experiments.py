"""Experiment tracking jobs over the run log and past hyperparameter search trials."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, concat, inline, lit, struct, when

from riskloom.config import Config
from riskloom.operators import runs, trials
from riskloom.operators.evaluation import evaluate
from riskloom.operators.ordered import with_rank
from riskloom.operators.splitting import TEST, TRAIN
from riskloom.session import materialize
from riskloom.sources.run_log import LOGGED_METRICS, utc_now
from riskloom.workspace import Workspace

LEADERBOARD_METRICS = (
    "test_f1",
    "test_precision",
    "test_recall",
    "test_accuracy",
    "cv_roc_auc_mean",
)


def log_run_metrics(spark: SparkSession, config: Config | str) -> DataFrame:
    """Evaluate the runs that have stored scores and append their metrics to the run log.

    Any run records missing from the log in the output directory are copied into it first. Metrics that this job has
    already logged with the same value are skipped.
    """
    workspace = Workspace(spark, config, "log_run_metrics")
    records = workspace.table("run_records")
    run_log = workspace.run_log()
    workspace.copy_new_rows("run_records", run_log)

    evaluation_df = evaluate(
        workspace.table("model_scores").filter(col("dataset").isin(TRAIN, TEST)),
        ["run_id", "dataset"],
    )
    metric_specs = [
        (concat("dataset", lit(f"_{name}")), metric)
        for metric, name in LOGGED_METRICS.items()
    ]
    metric_specs.append(
        (when(col("dataset") == TEST, "optimal_threshold"), "best.threshold")
    )
    entries = array(
        [
            struct(name.alias("entry_name"), col(value_col).alias("metric_value"))
            for name, value_col in metric_specs
        ]
    )
    metrics = evaluation_df.select("run_id", inline(entries)).filter(
        "entry_name IS NOT NULL"
    )
    if run_log.versions("evaluated-*"):
        existing_metrics = run_log.read("evaluated-*")
        join_condition = [
            metrics[name].eqNullSafe(existing_metrics[name]) for name in metrics.columns
        ]
        metrics = metrics.join(existing_metrics, join_condition, "left_anti")

    experiments = records.groupBy("run_id").agg(F.min("experiment").alias("experiment"))
    metadata_cols = {
        "kind": lit("metric"),
        "text_value": lit(None).cast("string"),
        "logged_at": utc_now(),
    }
    new_records = (
        metrics.join(experiments, "run_id", "left")
        .withColumns(metadata_cols)
        .select(records.columns)
    )
    new_records = run_log.append(
        new_records, f"evaluated-{workspace.run_id(['model_scores'])}"
    )
    return new_records.select("run_id", "experiment", "entry_name", "metric_value")


def run_leaderboard(spark: SparkSession, config: Config | str) -> DataFrame:
    """Rank each experiment's runs by test ROC AUC, including their other metrics and the train-test AUC gap."""
    records = Workspace(spark, config).table("run_records")
    metrics = runs.get_latest_metrics(
        records, ["test_auc", "train_auc", *LEADERBOARD_METRICS]
    )
    auc_gap = (col("train_auc") - col("test_auc")).alias("auc_gap")
    leaderboard = metrics.select(
        *runs.RUN_KEYS, "test_auc", "train_auc", auc_gap, *LEADERBOARD_METRICS
    )
    return with_rank(materialize(leaderboard), ["experiment"], "test_auc", "auc_rank")


def compare_runs_with_lead(spark: SparkSession, config: Config | str) -> DataFrame:
    """Return the parameters that differ between each run and the best run in its experiment."""
    records = Workspace(spark, config).table("run_records")
    return runs.diff_params_against_best_run(
        materialize(runs.get_latest_metrics(records, ["test_auc"])),
        runs.get_latest_params(records),
    )


def feature_effect_across_runs(spark: SparkSession, config: Config | str) -> DataFrame:
    """Compare test ROC AUC between runs with and without each feature, per experiment."""
    return runs.compute_feature_effects(Workspace(spark, config).table("run_records"))


def trial_results(spark: SparkSession, config: Config | str) -> DataFrame:
    """Return each trial's fold statistics, timings and rank, and write them as CSV. Failed trials rank last."""
    workspace = Workspace(spark, config, "trial_results")
    ranked_trials = trials.with_search_rank(
        trials.with_fold_statistics(workspace.table("search_trials"))
    )
    workspace.snapshot("trials_csv", "csv").replace(
        trials.format_trials_for_csv(ranked_trials)
    )
    return ranked_trials.select(
        "trial_id", "search_id", *trials.FOLD_STATISTICS, "rank_test_score"
    )


def top_trials(spark: SparkSession, config: Config | str) -> DataFrame:
    """Return the top ten trials for each search."""
    best_trials = trials.select_top_trials(
        Workspace(spark, config).table("search_trials"), trials.TOP_TRIALS
    )
    return best_trials.select(
        "search_id",
        "position",
        "trial_id",
        "rank_test_score",
        "mean_test_score",
        "std_test_score",
    )


def best_parameters(spark: SparkSession, config: Config | str) -> DataFrame:
    """Return the hyperparameters of each search's best trial and write them as ``model`` config sections."""
    workspace = Workspace(spark, config, "best_parameters")
    best_trials = trials.select_top_trials(
        workspace.table("search_trials"), 1
    ).withColumnRenamed("mean_test_score", "best_score")
    trial_cols = "trial_id", "model_type", "best_score"
    param_cols = trials.settings().alias("settings"), trials.model_config_json().alias(
        "block"
    )
    recommendations = best_trials.select("search_id", *trial_cols, *param_cols)
    return (
        workspace.snapshot("recommendations")
        .replace(recommendations)
        .select("search_id", inline("settings"), *trial_cols)
    )


def parameter_effects(spark: SparkSession, config: Config | str) -> DataFrame:
    """Aggregate scores, failures and fit time per hyperparameter value across searches, to narrow the next search."""
    return trials.compute_param_effects(Workspace(spark, config).table("search_trials"))
