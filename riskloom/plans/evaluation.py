"""Jobs that evaluate stored scores from previous runs and backtest saved models."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    desc,
    inline,
    lit,
    rank,
    struct,
    try_divide,
    when,
)

from riskloom.config import Config
from riskloom.functions.metrics import (
    DEFAULT_THRESHOLD,
    confusion_counts,
    decision_metrics,
)
from riskloom.operators import evaluation
from riskloom.operators.approximate_evaluation import evaluate_approximately
from riskloom.operators.evaluation import evaluate, labelled
from riskloom.operators.features import with_application_features
from riskloom.operators.learners import SEARCH_SPACES
from riskloom.operators.lookup import salted_join
from riskloom.operators.profiling import explode_segments
from riskloom.operators.splitting import TEST, TRAIN
from riskloom.session import materialize
from riskloom.sources.models import iter_model_batches
from riskloom.sources.schemas import KEY, TARGET
from riskloom.workspace import Workspace

GROUP = ["run_id", "dataset"]
CV_DATASETS = ("cv_train", "cv_test")
SEGMENT_FEATURES = ("name_education_type", "employment_bkt")

# Maximum number of saved models applied in a single scan of the applicants.
MODELS_PER_SCAN = 8


def classification_metrics(spark: SparkSession, config: Config | str) -> DataFrame:
    """Compute confusion counts, accuracy, precision, recall and F1 per run, at 0.5 and the configured threshold."""
    workspace = Workspace(spark, config)
    return evaluation.confusion_table(
        workspace.table("model_scores"),
        GROUP,
        [DEFAULT_THRESHOLD, workspace.config.threshold],
    )


def roc_auc(spark: SparkSession, config: Config | str) -> DataFrame:
    """Compute the exact ROC AUC per run and dataset. Tied scores get half credit."""
    return evaluate(_read_scores(spark, config), GROUP).select(
        *GROUP, "positives", "negatives", "roc_auc"
    )


def roc_curve(spark: SparkSession, config: Config | str) -> DataFrame:
    """Compute the ROC curve points per run and dataset."""
    scores = _read_scores(spark, config)
    ordering = evaluation.score_ordering(scores)
    return evaluation.roc_points(
        evaluation.compute_score_steps(scores, GROUP, ordering), GROUP, ordering
    )


def precision_recall_table(spark: SparkSession, config: Config | str) -> DataFrame:
    """Compute precision, recall and F1 at every possible threshold, per run and dataset."""
    return evaluation.precision_recall_points(
        evaluation.compute_score_steps(_read_scores(spark, config), GROUP), GROUP
    )


def average_precision(spark: SparkSession, config: Config | str) -> DataFrame:
    """Compute average precision per run and dataset, with the default rate as the random-classifier baseline."""
    default_rate = try_divide("positives", "records").alias("default_rate")
    return evaluate(_read_scores(spark, config), GROUP).select(
        *GROUP, "average_precision", default_rate
    )


def best_threshold(spark: SparkSession, config: Config | str) -> DataFrame:
    """Find the threshold that maximises F1 for each run and dataset."""
    metrics = evaluate(_read_scores(spark, config), GROUP)
    return metrics.select(
        *GROUP, "best.threshold", "best.f1", "best.precision", "best.recall"
    )


def evaluate_scores_approx(spark: SparkSession, config: Config | str) -> DataFrame:
    """Estimate ROC AUC to within 0.002 and find a threshold with F1 within 0.005 of the best, without sorting."""
    return evaluate_approximately(_read_scores(spark, config), GROUP)


def cv_fold_summary(spark: SparkSession, config: Config | str) -> DataFrame:
    """Compute the mean and standard deviation of each run's five metrics across folds, for CV train and test sets."""
    scores = _read_scores(spark, config).filter(
        col("dataset").isin(*CV_DATASETS) & col("fold").isNotNull()
    )
    return evaluation.summarize_folds(evaluate(scores, [*GROUP, "fold"]), GROUP)


def compare_threshold_rules(spark: SparkSession, config: Config | str) -> DataFrame:
    """Compare each run's test metrics at the default (0.5), configured, train-optimal and test-optimal thresholds."""
    workspace = Workspace(spark, config)
    scores = labelled(workspace.table("model_scores")).filter(
        col("dataset").isin(TRAIN, TEST)
    )
    threshold_aggs = [
        F.max(when(col("dataset") == name, col("best.threshold"))).alias(name)
        for name in (TRAIN, TEST)
    ]
    best_thresholds = (
        evaluate(scores, GROUP).groupBy("run_id").agg(*threshold_aggs).dropna()
    )
    rules = {
        "default": lit(DEFAULT_THRESHOLD),
        "configured": lit(workspace.config.threshold),
        "train_best": col(TRAIN),
        "test_best": col(TEST),
    }
    rule_structs = [
        struct(
            lit(rule).alias("rule"),
            threshold.alias("threshold"),
            *confusion_counts(threshold),
        )
        for rule, threshold in rules.items()
    ]
    test_scores = salted_join(
        scores.filter(col("dataset") == TEST), best_thresholds, ["run_id"], "inner"
    )
    counts_df = test_scores.groupBy("run_id", TRAIN, TEST).agg(
        array(rule_structs).alias("rules")
    )
    rule_metrics = counts_df.select("run_id", inline("rules")).withColumns(
        decision_metrics()
    )
    predicted_positive = (col("tp") + col("fp")).alias("predicted_positive")
    return rule_metrics.select(
        "run_id", "rule", "threshold", predicted_positive, "precision", "recall", "f1"
    )


def metrics_by_segment(spark: SparkSession, config: Config | str) -> DataFrame:
    """Compute each run's test ROC AUC, precision and recall per education and employment segment."""
    workspace = Workspace(spark, config)
    group_keys = ["run_id", "feature", "category"]
    scores = labelled(workspace.table("model_scores")).filter(col("dataset") == TEST)
    applicants = with_application_features(workspace.table("applications")).select(
        KEY, *SEGMENT_FEATURES
    )
    joined_df = salted_join(scores, applicants, [KEY], "inner")
    segment_scores = joined_df.select(
        "run_id", "label", "score", explode_segments(SEGMENT_FEATURES)
    )
    steps = evaluation.compute_score_steps(
        segment_scores, group_keys, evaluation.score_ordering(scores)
    )
    metrics = evaluation.summarize_steps(steps, group_keys, workspace.config.threshold)
    return metrics.select(
        *group_keys, "records", "positives", "roc_auc", "precision", "recall"
    )


def evaluate_saved_models(spark: SparkSession, config: Config | str) -> DataFrame:
    """Score the labelled applicants with every saved model and rank the models by ROC AUC."""
    workspace = Workspace(spark, config)
    metrics = evaluate(
        _backtest_models(workspace, lambda num_trees: [num_trees]),
        ["model_id"],
        workspace.config.threshold,
    ).selectExpr(
        "model_id",
        "records",
        "roc_auc",
        "average_precision",
        "best.threshold AS best_threshold",
        "best.f1 AS best_f1",
        "predicted_positive",
        "precision",
        "recall",
        "mean_score AS mean_probability",
    )
    # An unpartitioned window is safe here because there is only one row per model.
    return metrics.withColumn("auc_rank", rank().over(Window.orderBy(desc("roc_auc"))))


def tree_count_sweep(spark: SparkSession, config: Config | str) -> DataFrame:
    """Evaluate every saved model at each tree count in the search grid, to check whether it has too many trees."""
    workspace = Workspace(spark, config)
    grid = SEARCH_SPACES["leafwise_boosting"]["n_estimators"]
    scores = _backtest_models(
        workspace,
        lambda num_trees: [count for count in grid if count < num_trees] + [num_trees],
    )
    metrics = evaluate(scores, ["model_id", "tree_count"], workspace.config.threshold)
    return metrics.select(
        "model_id", "tree_count", "roc_auc", "predicted_positive", "f1"
    )


def _read_scores(spark: SparkSession, config: Config | str) -> DataFrame:
    return Workspace(spark, config).table("model_scores")


def _backtest_models(
    workspace: Workspace, get_tree_counts: Callable[[int], Sequence[int]]
) -> DataFrame:
    """Materialize all applicants' scores for every saved model, truncated to each count from ``get_tree_counts``."""
    batch_dfs = []
    for models in iter_model_batches(workspace.registry(), MODELS_PER_SCAN):
        score_structs = []
        for model in models:
            tree_counts = get_tree_counts(len(model.trees))
            model_id = lit(model.model_id).cast("bigint").alias("model_id")
            for count, score in zip(
                tree_counts, model.probabilities_after(tree_counts)
            ):
                score_structs.append(
                    struct(
                        model_id, lit(count).alias("tree_count"), score.alias("score")
                    )
                )
        features = workspace.labelled_features(
            {name for model in models for name in model.feature_names}
        )
        batch_dfs.append(
            materialize(
                features.select(
                    col(TARGET).alias("label"), inline(array(score_structs))
                )
            )
        )
    return reduce(DataFrame.unionByName, batch_dfs)
