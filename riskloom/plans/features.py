"""Feature engineering jobs: the full build, individual feature groups, and the incremental card feature table."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from riskloom.config import Config
from riskloom.operators import cards
from riskloom.operators.features import (
    DERIVED_FEATURES,
    build_feature_table,
    with_application_features,
)
from riskloom.session import run_concurrently, materialize
from riskloom.sources.schemas import KEY
from riskloom.sources.tables import require_columns
from riskloom.workspace import Workspace

logger = logging.getLogger(__name__)


def build_features(spark: SparkSession, config: Config | str) -> DataFrame:
    """Write one feature row per labelled applicant, built from the application and card history."""
    workspace = Workspace(spark, config, "build_features")
    applications = workspace.table("applications")
    statements = workspace.table("card_balances")
    features, *_ = run_concurrently(
        spark,
        lambda: workspace.snapshot("features").replace(
            build_feature_table(applications, statements, distinct_ids=True)
        ),
        lambda: _log_shape("applications", applications),
        lambda: _log_shape("card_balances", statements),
    )
    _log_shape("features", features)
    return features


def applicant_features(spark: SparkSession, config: Config | str) -> DataFrame:
    """Return each applicant's cleaned occupation and goods price, employment length and bucketed features."""
    features = with_application_features(Workspace(spark, config).table("applications"))
    return features.select(KEY, "occupation_type", "amt_goods_price", *DERIVED_FEATURES)


def card_utilization(spark: SparkSession, config: Config | str) -> DataFrame:
    """Compute each cardholder's overall and peak credit utilization."""
    return _build_card_features(spark, config).select(KEY, *cards.UTILIZATION_FEATURES)


def card_months_on_book(spark: SparkSession, config: Config | str) -> DataFrame:
    """Compute the months since each cardholder's first statement and their maximum instalment count."""
    return _build_card_features(spark, config).select(KEY, *cards.TENURE_FEATURES)


def card_dpd_flags(spark: SparkSession, config: Config | str) -> DataFrame:
    """Flag whether each cardholder was past due at any time, in the last six months and in the last month."""
    return _build_card_features(spark, config).select(KEY, *cards.PAST_DUE_FEATURES)


def card_payment_behaviour(spark: SparkSession, config: Config | str) -> DataFrame:
    """Flag cardholders who ever paid just the minimum or at most the balance, and compute the mean principal ratio."""
    return _build_card_features(spark, config).select(KEY, *cards.PAYMENT_FEATURES)


def card_statement_indicators(spark: SparkSession, config: Config | str) -> DataFrame:
    """Return statement-level ratios and indicators, for tracing a card feature back to its monthly statements."""
    statements = cards.with_indicators(Workspace(spark, config).table("card_balances"))
    indicator_cols = (
        "utilization",
        "principal_ratio",
        "min_pay_ind",
        "min_pay_2p5_ind",
        "past_due_ind",
    )
    return statements.select("sk_id_prev", KEY, "months_balance", *indicator_cols)


def upsert_card_features(spark: SparkSession, config: Config | str) -> DataFrame:
    """Incrementally update the stored card features, recomputing and upserting only cardholders with new statements.

    The first run bootstraps the table from statements loaded before ``first_delivery``. Statements are append-only, so
    each run detects changed cardholders by statement count, regardless of ``loaded_at``. This ensures no statement is
    missed or double-counted. ``merge_action`` records how the latest merge affected each cardholder.
    """
    workspace = Workspace(spark, config, "upsert_card_features")
    statements = workspace.table("card_balances")
    table = workspace.keyed_table("card_features", [KEY])
    require_columns(
        statements.columns, ["loaded_at"], workspace.path_of("card_balances")
    )
    statements = statements.filter(col(KEY).isNotNull())
    if not table.latest():
        history = statements.filter(
            col("loaded_at")
            < lit(str(workspace.config.first_delivery)).cast("timestamp_ntz")
        )
        features = cards.with_derived_card_features(
            cards.aggregate_by_cardholder(history)
        )
        table.upsert(features.withColumn("merge_action", lit("kept")), "history")

    counts_df = (
        statements.groupBy(KEY)
        .count()
        .join(table.read().select(KEY, "statements"), KEY, "left")
    )
    changed_keys = counts_df.filter("count IS DISTINCT FROM statements").selectExpr(
        KEY, "statements IS NULL AS is_new"
    )
    changed_keys = materialize(changed_keys)
    if not changed_keys.isEmpty():
        action = (
            when(F.max("is_new"), "inserted").otherwise("updated").alias("merge_action")
        )
        aggregates = cards.aggregate_by_cardholder(
            statements.join(changed_keys, KEY), action
        )
        table.upsert(
            cards.with_derived_card_features(aggregates),
            f"after-{table.latest().number}",
        )
    action = when(
        col("version") == table.latest().number, col("merge_action")
    ).otherwise("kept")
    return table.read_with_versions().select(
        KEY, "statements", *cards.CARD_FEATURES, action.alias("merge_action")
    )


def _build_card_features(spark: SparkSession, config: Config | str) -> DataFrame:
    return cards.card_features(Workspace(spark, config).table("card_balances"))


def _log_shape(name: str, df: DataFrame) -> None:
    logger.info("%s: %d rows, %d columns", name, df.count(), len(df.columns))
