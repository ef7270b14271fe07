"""Publish evaluation curves and trial tables for all stored runs and searches, keyed by run ID."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from riskloom.config import Config
from riskloom.operators import evaluation, trials
from riskloom.operators.splitting import TEST, TRAIN
from riskloom.session import run_concurrently, materialize
from riskloom.workspace import Workspace

# Historical searches have no experiment name, so they are all assigned to this one.
SEARCH_EXPERIMENT = "hyperparameter_tuning_v1"

# Maps each training report to its dataset and headline metric.
TRAINING_REPORTS = {
    "train_roc": (TRAIN, "roc_auc"),
    "test_roc": (TEST, "roc_auc"),
    "precision_recall": (TEST, "average_precision"),
    "thresholds": (TEST, "best.threshold"),
}

_JOB_NAME = "publish_run_reports"
_GROUP_KEYS = ["run_id", "dataset"]


def publish_run_reports(spark: SparkSession, config: Config | str) -> DataFrame:
    """Publish the curves of every stored run and the trials of every search, and return a manifest of the reports.

    The manifest is written last and records the report version, so an interrupted job leaves the previous one intact.
    """
    space = Workspace(spark, config, _JOB_NAME)
    manifest = space.snapshot("reports")
    edition = f"of-{space.run_id(['model_scores', 'search_trials', 'run_records'])}"
    if (published := manifest.latest()) and published.tag == edition:
        return manifest.read()
    summary_dfs = run_concurrently(
        spark,
        partial(_publish_curves, space, edition),
        partial(_file_trials, space, edition),
    )
    columns = "run_type", "run_id", "report", "experiment", "row_count", "headline"
    return manifest.replace(
        reduce(DataFrame.unionByName, summary_dfs).select(*columns), edition
    )


def read_report(
    spark: SparkSession, config: Config, run_id: int, report: str
) -> DataFrame:
    """Read a published report. ``run_id`` is a search ID for 'trials' and a training run ID otherwise."""
    space = Workspace(spark, config, _JOB_NAME)
    if not (published := space.snapshot("reports").latest()):
        raise FileNotFoundError(
            f"No reports have been published in {space.config.output_dir}"
        )
    return space.snapshot(report).read(published.tag).filter(col("run_id") == run_id)


def _publish_curves(space: Workspace, edition: str) -> DataFrame:
    scores = space.table("model_scores").filter(col("dataset").isin(TRAIN, TEST))
    ordering = evaluation.score_ordering(scores)
    steps = materialize(evaluation.compute_score_steps(scores, _GROUP_KEYS, ordering))
    roc_df = evaluation.roc_points(steps, _GROUP_KEYS, ordering)
    pr_df = evaluation.precision_recall_points(steps, _GROUP_KEYS)
    curves = {
        "train_roc": roc_df,
        "test_roc": roc_df,
        "precision_recall": pr_df,
        "thresholds": pr_df.filter("point_no > 0"),
    }
    metrics_df = materialize(evaluation.summarize_steps(steps, _GROUP_KEYS))

    def publish_report(report: str, dataset: str, metric_col: str) -> DataFrame:
        report_df = space.snapshot(report).replace(
            curves[report].filter(col("dataset") == dataset), edition
        )
        stats_df = (
            report_df.groupBy(_GROUP_KEYS)
            .agg(count("*").alias("row_count"))
            .join(metrics_df, _GROUP_KEYS)
        )
        return stats_df.select(
            "run_id",
            lit(report).alias("report"),
            "row_count",
            col(metric_col).alias("headline"),
        )

    report_summaries = run_concurrently(
        space.spark,
        *[
            partial(publish_report, report, *spec)
            for report, spec in TRAINING_REPORTS.items()
        ],
    )
    experiments = (
        space.table("run_records")
        .groupBy("run_id")
        .agg(F.min("experiment").alias("experiment"))
    )
    summary_df = reduce(DataFrame.unionByName, report_summaries).join(
        experiments, "run_id", "left"
    )
    return summary_df.withColumn("run_type", lit("training"))


def _file_trials(space: Workspace, edition: str) -> DataFrame:
    ranked_df = trials.with_search_rank(
        trials.with_fold_statistics(space.table("search_trials"))
    )
    report_df = space.snapshot("trials").replace(
        ranked_df.withColumn("run_id", col("search_id")), edition
    )
    summary_df = report_df.groupBy("run_id").agg(
        count("*").alias("row_count"), F.max("mean_test_score").alias("headline")
    )
    metadata = {
        "run_type": "search",
        "report": "trials",
        "experiment": SEARCH_EXPERIMENT,
    }
    return summary_df.withColumns(
        {name: lit(value) for name, value in metadata.items()}
    )
