"""Batch scoring with a saved model."""

from __future__ import annotations

import logging
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, lit, when

from riskloom.config import Config
from riskloom.functions.metrics import prediction_aggregates
from riskloom.operators.cards import CARD_FEATURES
from riskloom.operators.classifier import Classifier
from riskloom.operators.deliveries import (
    APPLICATION_FILE_SPEC,
    CARD_FILE_SPEC,
    accepted,
    read_lines,
    get_rejected_lines,
)
from riskloom.operators.features import build_feature_table
from riskloom.operators.preprocessing import MISSING_ORDINAL
from riskloom.session import run_concurrently, materialize, create_local_df
from riskloom.sources.schemas import KEY, TARGET
from riskloom.workspace import Workspace

logger = logging.getLogger(__name__)


def batch_inference(spark: SparkSession, config: Config | str) -> DataFrame:
    """Write the features, probability of default and prediction for every pending applicant."""
    workspace = Workspace(spark, config, "batch_inference")
    predictions = workspace.model().predict(
        workspace.waiting_features(), workspace.config.threshold
    )
    return publish_predictions(workspace, predictions)


def prediction_summary(spark: SparkSession, config: Config | str) -> DataFrame:
    """Return the high-risk count and mean probability for pending applicants, without writing any output."""
    workspace = Workspace(spark, config)
    model = workspace.model()
    return model.predict(
        workspace.waiting_features(model.feature_names), workspace.config.threshold
    ).agg(*prediction_aggregates())


def served_model_inputs(spark: SparkSession, config: Config | str) -> DataFrame:
    """Return the served model's input schema (ordered features, types and fill values) and the threshold.

    ``model_id`` is null for a model served from a directory, and ``fill_value`` is null for string features.
    """
    workspace = Workspace(spark, config)
    model = workspace.model()
    threshold = workspace.config.threshold
    fill_values = {
        name: scaling.median for name, scaling in model.preprocessing.numeric.items()
    }
    fill_values |= dict.fromkeys(model.preprocessing.ordinal, MISSING_ORDINAL)
    rows = [
        (
            model.model_id,
            input_no,
            name.upper(),
            feature_type,
            fill_values.get(name),
            threshold,
        )
        for input_no, (name, feature_type) in enumerate(
            model.preprocessing.features.types.items()
        )
    ]
    schema = "model_id bigint, input_no int, feature string, feature_type string, fill_value double, threshold double"
    return create_local_df(spark, rows, schema)


def batch_inference_from_csv(spark: SparkSession, config: Config | str) -> DataFrame:
    """Score the valid lines of the incoming application CSV files, with card features from the incoming card files."""
    workspace = Workspace(spark, config, "batch_inference_from_csv")
    model = workspace.model()
    files = workspace.table("csv_files")
    parse_tasks = [
        partial(materialize, read_lines(files, spec))
        for spec in (APPLICATION_FILE_SPEC, CARD_FILE_SPEC)
    ]
    applications, statements = run_concurrently(spark, *parse_tasks)
    scored_df = model.predict(
        build_feature_table(accepted(applications), accepted(statements)),
        workspace.config.threshold,
    )
    quarantine = workspace.snapshot("quarantine")
    predictions, _ = run_concurrently(
        spark,
        lambda: publish_predictions(workspace, scored_df),
        lambda: quarantine.replace(
            get_rejected_lines(applications).unionByName(get_rejected_lines(statements))
        ),
    )
    return predictions.select(
        "file_id", "line_no", KEY, *CARD_FEATURES, "prediction", "probability", "actual"
    )


def rescore_after_model_change(spark: SparkSession, config: Config | str) -> DataFrame:
    """Rescore all applicants with the latest saved model, upsert their predictions and flag changed decisions."""
    workspace = Workspace(spark, config, "rescore_after_model_change")
    current_model, *previous_models = models = workspace.newest_models(2)
    features = workspace.labelled_features(
        {name for model in models for name in model.feature_names}
    )
    table = workspace.keyed_table("predictions", [KEY])
    if previous_models and not table.latest():
        table.upsert(
            _find_decision_changes(
                features, previous_models[0], None, workspace.config.threshold
            ),
            f"model-{previous_models[0].model_id}",
        )
    changes = _find_decision_changes(
        features,
        current_model,
        next(iter(previous_models), None),
        workspace.config.threshold,
    )
    tag = f"model-{current_model.model_id}-{workspace.run_id(['applications', 'saved_models'], workspace.config.threshold)}"
    table.upsert(changes, tag)
    return table.changed_by(tag)


def publish_predictions(workspace: Workspace, predictions: DataFrame) -> DataFrame:
    """Overwrite the job's Parquet and CSV predictions and log a summary. Any target column is renamed ``actual``."""
    if TARGET in predictions.columns:
        predictions = predictions.withColumn("actual", col(TARGET)).drop(TARGET)
    stored_df = workspace.snapshot("predictions").replace(predictions)
    observation = Observation()
    workspace.snapshot("predictions_csv", "csv").replace(
        stored_df.observe(observation, *prediction_aggregates())
    )
    logger.info("predictions: %s", observation.get)
    return stored_df


def _find_decision_changes(
    df: DataFrame,
    model: Classifier,
    previous_model: Classifier | None,
    threshold: float,
) -> DataFrame:
    """Compare both models' decisions in a single scan, which is cheaper than joining to the stored predictions."""
    previous_probability = (
        previous_model.probability() if previous_model else lit(None).cast("double")
    )
    was_high_risk = col("previous_probability") >= threshold
    is_high_risk = col("prediction") == 1
    decision_change = (
        when(was_high_risk.isNull(), "new")
        .when(was_high_risk == is_high_risk, "same")
        .when(is_high_risk, "now_high")
    )
    return model.predict(
        df.withColumn("previous_probability", previous_probability), threshold
    ).select(
        KEY,
        lit(model.model_id).cast("bigint").alias("model_id"),
        "previous_probability",
        "probability",
        "prediction",
        col(TARGET).alias("actual"),
        decision_change.otherwise("now_low").alias("decision_change"),
    )
