"""Streaming inference for JSON requests, applications and delivered files. The model is loaded at startup."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, every, when

from riskloom.config import Config
from riskloom.functions.metrics import prediction_aggregates
from riskloom.operators.cards import CARD_FEATURES, card_features
from riskloom.operators.deliveries import (
    APPLICATION_FILE_SPEC,
    read_lines,
    get_rejected_lines,
)
from riskloom.operators.features import with_all_features, with_application_features
from riskloom.operators.lookup import filter_by_keys
from riskloom.operators.requests import (
    OK,
    deduplicate_requests,
    response_json_line,
    with_responses,
)
from riskloom.sources.schemas import KEY
from riskloom.streaming.runner import append_stream
from riskloom.workspace import Workspace

_DECISION_COLUMNS = (
    "status",
    "missing_features",
    "prediction",
    "probability",
    "threshold",
    "verdict",
    "shap_breakdown",
)


def score_request_stream(spark: SparkSession, config: Config | str) -> DataFrame:
    """Deduplicate, validate, score and explain JSON requests, writing each response or error as a JSON line."""
    workspace = Workspace(spark, config, "score_request_stream")
    responses_df = with_responses(
        deduplicate_requests(workspace.stream("score_requests")),
        workspace.model(),
        workspace.config.threshold,
    )
    is_scored = col("status") == OK
    decisions_table = workspace.ledger("decisions")

    def write_responses(batch_df: DataFrame, tag: str) -> None:
        rejected_df = batch_df.filter(~is_scored).select(
            "request_id", "http_status", "error", "missing_features", "body"
        )
        workspace.ledger("responses", "text").append(
            batch_df.filter(is_scored).select(response_json_line()), tag
        )
        workspace.ledger("refusals", "json").append(rejected_df, tag)

    rejected_body = when(~is_scored, col("body")).alias("body")
    responses_df = responses_df.select(
        "request_id",
        *_DECISION_COLUMNS,
        "http_status",
        "response",
        "error",
        rejected_body,
    )
    append_stream(workspace, responses_df, decisions_table, follow_up=write_responses)
    return decisions_table.read().select("request_id", *_DECISION_COLUMNS)


def stream_new_applications(spark: SparkSession, config: Config | str) -> DataFrame:
    """Score applications as they arrive, using a snapshot of the card features as of stream startup."""
    workspace = Workspace(spark, config, "stream_new_applications")
    model = workspace.model()
    predictions_table = workspace.ledger("predictions")
    card_features_df = _materialize_card_features(workspace)

    def score_batch(batch_df: DataFrame) -> DataFrame:
        scored_df = model.predict(
            with_all_features(
                batch_df, filter_by_keys(card_features_df, batch_df, KEY)
            ),
            workspace.config.threshold,
        )
        return scored_df.select(KEY, *CARD_FEATURES, "prediction", "probability")

    append_stream(
        workspace,
        workspace.stream("new_applications"),
        predictions_table,
        prepare=score_batch,
    )
    return predictions_table.read()


def stream_csv_inference(spark: SparkSession, config: Config | str) -> DataFrame:
    """Score application files as they arrive, quarantine malformed input, and summarise each file."""
    workspace = Workspace(spark, config, "stream_csv_inference")
    lines_df = with_application_features(
        read_lines(workspace.stream("csv_files"), APPLICATION_FILE_SPEC)
    )
    is_line = col("line_no").isNotNull()
    scored_df = workspace.model().predict(
        lines_df, workspace.config.threshold, where=is_line & col("refusal").isNull()
    )
    prediction_columns = "file_id", "line_no", KEY, "prediction", "probability"

    def write_outputs(batch_df: DataFrame, tag: str) -> None:
        is_accepted = every(is_line | col("refusal").isNull()).alias("accepted")
        outputs = {
            "predictions": batch_df.filter("prediction IS NOT NULL").select(
                *prediction_columns
            ),
            "quarantine": get_rejected_lines(batch_df),
            "files": batch_df.groupBy("file_id").agg(
                is_accepted, *prediction_aggregates()
            ),
        }
        workspace.append_all(outputs, tag)

    append_stream(
        workspace,
        scored_df.select(*prediction_columns, "refusal", "refused_text"),
        workspace.ledger("lines"),
        follow_up=write_outputs,
    )
    return workspace.ledger("files").read()


def _materialize_card_features(workspace: Workspace) -> DataFrame:
    """Materialize card features sorted by ID, so each micro-batch reads only the Parquet pages for its applicants.

    A restart with unchanged statements reuses the snapshot instead of recomputing it.
    """
    snapshot = workspace.snapshot("card_features")
    tag = f"statements-{workspace.run_id(['card_balances'])}"
    if snapshot.latest(tag):
        return snapshot.read(tag)
    card_features_df = card_features(workspace.table("card_balances"))
    return snapshot.replace(
        card_features_df.repartitionByRange(KEY).sortWithinPartitions(KEY), tag
    )
