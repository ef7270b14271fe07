"""Batch jobs that process the log of JSON scoring requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from riskloom.config import Config
from riskloom.operators.requests import (
    OK,
    deduplicate_requests,
    count_key_usage,
    response_json_line,
    validate,
    build_waterfall,
    with_responses,
)
from riskloom.session import materialize
from riskloom.workspace import Workspace


def validate_requests(spark: SparkSession, config: Config | str) -> DataFrame:
    """Classify each request as valid or as one of three error types, and write rejected requests with their bodies."""
    space = Workspace(spark, config, "validate_requests")
    validated_df = validate(_read_requests(space), space.config.features)
    rejected_body = when(col("status") != OK, col("body")).alias("body")
    validated_df = materialize(
        validated_df.select(
            "request_id", "status", "missing_features", "error", rejected_body
        )
    )
    space.snapshot("refused_requests").replace(validated_df.filter(col("status") != OK))
    return validated_df.select("request_id", "status", "missing_features")


def request_responses_json(spark: SparkSession, config: Config | str) -> DataFrame:
    """Replay all requests and write the responses as JSON Lines, with errors in a separate partition."""
    space = Workspace(spark, config, "request_responses_json")
    scored_df = with_responses(
        _read_requests(space), space.model(), space.config.threshold
    )
    responses = materialize(
        scored_df.select("request_id", "http_status", "response", "status")
    )
    outcome = when(col("status") == OK, "answer").otherwise("error").alias("outcome")
    space.snapshot("responses", "text").replace(
        responses.select(response_json_line(), outcome), partition_by=["outcome"]
    )
    return responses.drop("status")


def request_key_usage(spark: SparkSession, config: Config | str) -> DataFrame:
    """Count how often each request key is sent, null or absent, and report its configured feature type."""
    space = Workspace(spark, config)
    return count_key_usage(_read_requests(space), space.config.features)


def request_waterfall(spark: SparkSession, config: Config | str) -> DataFrame:
    """Return each scored request's decision and ordered feature contributions for the underwriter's waterfall chart."""
    space = Workspace(spark, config)
    model = space.model()
    return build_waterfall(
        with_responses(_read_requests(space), model, space.config.threshold),
        model.preprocessing.features,
    )


def _read_requests(space: Workspace) -> DataFrame:
    return deduplicate_requests(
        space.table("score_requests").select("request_id", "body")
    )
