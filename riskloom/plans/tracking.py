"""Jobs that execute multiple tracked training runs. A failed run is logged and does not stop the others."""

from __future__ import annotations

import logging
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import col, collect_list, count_distinct, struct

from riskloom.config import Config, FeatureGroups
from riskloom.operators import runs
from riskloom.operators.learners import SEARCH_SPACES
from riskloom.operators.splitting import TEST
from riskloom.plans.training import (
    TRAINING_TABLES,
    SharedSplit,
    complete_run,
    run_params,
    run_training,
    training_run_id,
)
from riskloom.session import run_as_completed, materialize, create_local_df
from riskloom.sources.run_log import (
    FEATURE_LIST_PARAMS,
    FINISHED,
    get_latest_entries,
    parse_logged_features,
    tracked,
)
from riskloom.sources.schemas import KEY
from riskloom.workspace import Workspace

logger = logging.getLogger(__name__)

# A boosted model is fitted in a single task, so several experiments are reproduced concurrently.
MAX_CONCURRENT_RUNS = 8


def track_training_runs(spark: SparkSession, config: Config | str) -> DataFrame:
    """Train each of the configured ``runs`` under a new run ID and summarize its stored results.

    The job serves the model from the last successful run.
    """
    space = Workspace(spark, config, "track_training_runs")
    run_ids = []
    for run_spec in space.config.runs:
        log_version = space.run_log().latest()
        run_name = (
            f"{space.config.run_name} after {log_version.number if log_version else 0}"
        )
        run_space = space.with_config(
            run_name=run_name, **run_spec.sections(space.config)
        )
        run_ids.append(training_run_id(run_space))
        try:
            run_training(run_space, reports=True)
        except Exception as error:
            logger.error("run %d failed: %s", run_ids[-1], error)
    rows = [
        (run_no, *_summarize_stored_run(space, run_id))
        for run_no, run_id in enumerate(run_ids, 1)
    ]
    outcome_schema = "run_no int, status string, error string, feature_count int, test_auc double, curve_auc double"
    attribution_schema = "explained_applicants bigint, explained_features int"
    return create_local_df(
        spark, rows, f"{outcome_schema}, {attribution_schema}, serving boolean"
    )


def reproduce_lead_runs(spark: SparkSession, config: Config | str) -> DataFrame:
    """Retrain each experiment's lead model from its logged hyperparameters and features, and compare the ROC AUCs.

    New runs are appended to a copy of the run records. On restart, only unfinished runs are trained.
    """
    space = Workspace(spark, config, "reproduce_lead_runs")
    records = space.table("run_records")
    space.copy_new_rows("run_records", space.run_log())
    lead_runs = runs.lead_runs(runs.get_latest_metrics(records, ["test_auc"])).filter(
        "lead_run_id IS NOT NULL"
    )
    lead_runs = materialize(
        lead_runs.select(
            "experiment", col("lead_run_id").alias("run_id"), "lead_test_auc"
        )
    )
    is_supported_param = col("entry_name").isin(
        *FEATURE_LIST_PARAMS.values(), *SEARCH_SPACES["leafwise_boosting"]
    )
    params = runs.get_latest_params(
        records.filter(is_supported_param).join(lead_runs, runs.RUN_KEYS, "left_semi")
    )
    params = params.groupBy(runs.RUN_KEYS).agg(
        collect_list(struct("param_name", "run_value")).alias("params")
    )
    lead_runs = lead_runs.join(params, runs.RUN_KEYS, "left").collect()
    split = SharedSplit({name for lead in lead_runs for name in _feature_names(lead)})
    tasks = [partial(_reproduce_run, space, lead, split) for lead in lead_runs]
    rows = sorted(run_as_completed(spark, tasks, MAX_CONCURRENT_RUNS))
    source_schema = "experiment string, lead_run_id bigint, features array<string>, logged_auc double"
    return create_local_df(
        spark,
        rows,
        f"{source_schema}, status string, train_auc double, test_auc double",
    )


def _summarize_stored_run(space: Workspace, run_id: int) -> tuple:
    entries = get_latest_entries(space.run_log(), run_id)
    run_space = space.of_run(run_id)
    outcome = (
        entries["status"],
        entries.get("error"),
        sum(map(len, parse_logged_features(entries).values())),
    )
    if entries["status"] != FINISHED:
        return *outcome, None, None, 0, 0, False
    points = run_space.snapshot("roc_points").read().filter(col("dataset") == TEST)
    prev_points = points.selectExpr(
        "point_no + 1 AS point_no", "fpr AS fpr_before", "tpr AS tpr_before"
    )
    (curve_auc,) = (
        points.join(prev_points, "point_no")
        .selectExpr("sum((fpr - fpr_before) * (tpr + tpr_before) / 2)")
        .first()
    )
    attribution_counts = (
        run_space.snapshot("attributions")
        .read()
        .agg(count_distinct(KEY), count_distinct("feature"))
        .first()
    )
    return (
        *outcome,
        entries["test_auc"],
        curve_auc,
        *attribution_counts,
        space.served_run_id() == run_id,
    )


def _feature_names(lead: Row) -> list[str]:
    return sorted(
        {
            name
            for names in parse_logged_features(
                dict(sorted(lead["params"] or ()))
            ).values()
            for name in names
        }
    )


def _reproduce_run(space: Workspace, lead: Row, split: SharedSplit) -> tuple:
    params = dict(sorted(lead["params"] or ()))
    config = space.config
    run_log = space.run_log()
    feature_lists = parse_logged_features(params)
    model_config = config.model.with_settings(
        **{
            name: params[name]
            for name in params
            if name not in FEATURE_LIST_PARAMS.values()
        }
    )
    run_id = space.run_id(
        TRAINING_TABLES,
        lead["experiment"],
        lead["run_id"],
        feature_lists,
        model_config,
        config.train,
    )
    if get_latest_entries(run_log, run_id).get("status") != FINISHED:
        base_params = run_params(
            replace(config, model=model_config, features=FeatureGroups())
        )
        try:
            with tracked(
                run_log,
                lead["experiment"],
                run_id,
                {**base_params, **params, "source_run_id": lead["run_id"]},
            ):
                run_space = space.with_config(
                    experiment=lead["experiment"],
                    model=model_config,
                    features=FeatureGroups(**feature_lists),
                )
                complete_run(run_space, run_id, split=split)
        except Exception as error:
            logger.error(
                "run %d of %s cannot be rebuilt: %s",
                lead["run_id"],
                lead["experiment"],
                error,
            )
    entries = get_latest_entries(run_log, run_id)
    source_fields = (
        lead["experiment"],
        lead["run_id"],
        _feature_names(lead),
        lead["lead_test_auc"],
    )
    return (
        *source_fields,
        entries["status"],
        entries.get("train_auc"),
        entries.get("test_auc"),
    )
