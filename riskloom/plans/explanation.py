"""Jobs that explain the served model with exact Shapley values."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskloom.config import Config
from riskloom.operators.attribution import explode_attributions, importance, reasons
from riskloom.operators.classifier import Classifier
from riskloom.operators.splitting import uniform_sample
from riskloom.sources.schemas import KEY
from riskloom.workspace import Workspace


def explain_applicants(spark: SparkSession, config: Config | str) -> DataFrame:
    """Write each feature's contribution to each applicant's log-odds of default, relative to the base value."""
    workspace = Workspace(spark, config, "explain_applicants")
    model = workspace.model()
    attributions = explode_attributions(
        model.explain(workspace.labelled_features(model.feature_names)), model
    )
    columns = KEY, "feature", "attribution", "base_value", "margin"
    return workspace.snapshot("attributions").replace(attributions.select(*columns))


def global_importance(spark: SparkSession, config: Config | str) -> DataFrame:
    """Rank the model's features by mean absolute attribution over all applicants."""
    workspace = Workspace(spark, config)
    model = workspace.model()
    return importance(
        model.explain(workspace.labelled_features(model.feature_names)), model
    )


def global_importance_sampled(spark: SparkSession, config: Config | str) -> DataFrame:
    """Estimate global feature importance from a uniform sample of applicants."""
    workspace = Workspace(spark, config)
    model = workspace.model()
    return importance(
        model.explain(_sample_applicants(workspace, model)), model
    ).withColumnRenamed("applicants", "sample_size")


def attribution_summary_points(spark: SparkSession, config: Config | str) -> DataFrame:
    """Return SHAP summary plot points: each feature's standardised value and attribution for sampled applicants."""
    workspace = Workspace(spark, config)
    model = workspace.model()
    points = explode_attributions(
        model.explain(_sample_applicants(workspace, model)), model
    )
    return points.select(KEY, "feature", "standardized_value", "attribution")


def high_risk_reasons(spark: SparkSession, config: Config | str) -> DataFrame:
    """Return the risk-increasing features for each high-risk pending applicant. Only these rows are explained."""
    workspace = Workspace(spark, config)
    model = workspace.model()
    high_risk_df = workspace.waiting_features(model.feature_names).filter(
        model.probability() >= workspace.config.threshold
    )
    explanations = model.explain(high_risk_df).withColumn("pushing", reasons(model))
    return explanations.selectExpr(
        KEY,
        "probability",
        "pushing.feature AS reasons",
        "pushing.attribution AS attributions",
    )


def _sample_applicants(workspace: Workspace, model: Classifier) -> DataFrame:
    sample_config = workspace.config.sample
    return uniform_sample(
        workspace.labelled_features(model.feature_names),
        sample_config.size,
        sample_config.random_state,
    )
