"""Monitoring tables that are updated incrementally as rows arrive.

Each is a streaming aggregation with constant state per grouping key. None uses a watermark, because late data
must always be included.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if

from riskloom.config import Config
from riskloom.functions.metrics import (
    confusion_counts,
    decision_metrics,
    prediction_aggregates,
)
from riskloom.functions.values import null_if_nan
from riskloom.operators import cards
from riskloom.operators.lookup import filter_by_keys
from riskloom.operators.requests import (
    ERROR_MESSAGES,
    deduplicate_requests,
    with_decisions,
)
from riskloom.operators.runs import RUN_KEYS, lead_runs, get_latest_metrics
from riskloom.sources.schemas import KEY
from riskloom.streaming.runner import upsert_stream
from riskloom.workspace import Workspace


def stream_card_delinquency(spark: SparkSession, config: Config | str) -> DataFrame:
    """Update each cardholder's utilisation and past-due flags as statements arrive."""
    workspace = Workspace(spark, config, "stream_card_delinquency")
    features_df = cards.with_derived_card_features(
        cards.aggregate_by_cardholder(workspace.stream("card_balances"))
    )
    return _upsert_aggregates(
        workspace,
        features_df.select(KEY, "statements", "utilization", *cards.PAST_DUE_FEATURES),
        "holders",
        [KEY],
    )


def stream_request_summary(spark: SparkSession, config: Config | str) -> DataFrame:
    """Maintain a daily scoring service summary: request and error counts, high-risk rate and mean probability."""
    workspace = Workspace(spark, config, "stream_request_summary")
    decisions_df = with_decisions(
        deduplicate_requests(workspace.stream("score_requests")),
        workspace.model(),
        workspace.config.threshold,
    )
    scored_count, *prediction_stats = prediction_aggregates()
    error_counts = [
        count_if(col("status") == status).alias(status) for status in ERROR_MESSAGES
    ]
    by_day = decisions_df.groupBy(col("received_at").cast("date").alias("received_day"))
    daily_df = by_day.agg(
        count("*").alias("requests"),
        scored_count.alias("scored"),
        *error_counts,
        *prediction_stats,
    )
    return _upsert_aggregates(workspace, daily_df, "days", ["received_day"])


def stream_classification_metrics(
    spark: SparkSession, config: Config | str
) -> DataFrame:
    """Update each run's confusion counts and metrics at the configured threshold as scores arrive."""
    workspace = Workspace(spark, config, "stream_classification_metrics")
    keys = ["run_id", "dataset"]
    counts = confusion_counts(workspace.config.threshold)
    skipped_count = count_if(
        col("label").isNull() | null_if_nan("score").isNull()
    ).alias("skipped")
    counts_df = (
        workspace.stream("model_scores").groupBy(keys).agg(skipped_count, *counts)
    )
    return _upsert_aggregates(
        workspace, counts_df.withColumns(decision_metrics()), "metrics", keys
    )


def stream_lead_runs(spark: SparkSession, config: Config | str) -> DataFrame:
    """Update each experiment's best run as run records arrive.

    A metric correction can demote the best run, so a running maximum is not enough: the stream tracks the latest
    value for every run and recomputes the best run of each experiment affected by a micro-batch.
    """
    workspace = Workspace(spark, config, "stream_lead_runs")
    runs_table = workspace.keyed_table("runs", RUN_KEYS)
    lead_runs_table = workspace.keyed_table("lead_runs", ["experiment"])

    def upsert_lead_runs(changed_df: DataFrame, tag: str) -> None:
        lead_runs_table.upsert(
            lead_runs(filter_by_keys(runs_table.read(), changed_df, "experiment")), tag
        )

    upsert_stream(
        workspace,
        get_latest_metrics(workspace.stream("run_records"), ["test_auc"]),
        runs_table,
        upsert_lead_runs,
    )
    return lead_runs_table.read()


def _upsert_aggregates(
    workspace: Workspace, aggregates_df: DataFrame, table_name: str, keys: list[str]
) -> DataFrame:
    table = workspace.keyed_table(table_name, keys)
    upsert_stream(workspace, aggregates_df, table)
    return table.read()
