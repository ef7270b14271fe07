"""Queries over the append-only run log: latest values, best runs and comparisons between runs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, explode, split, struct, trim, when

from riskloom.functions.values import null_if_nan
from riskloom.operators.lookup import salted_join
from riskloom.sources.run_log import FEATURE_LIST_PARAMS

RUN_KEYS = ["experiment", "run_id"]


def get_latest_metrics(records: DataFrame, metric_names: Sequence[str]) -> DataFrame:
    """Return each run's latest non-missing value for each given metric, breaking ties by the greater value.

    The result does not depend on record order, so it also works on a stream with late-arriving rows.
    """
    value = null_if_nan("metric_value")
    metric_entry = when(
        (col("kind") == "metric") & value.isNotNull(),
        struct("logged_at", value.alias("value")),
    )
    latest_values = [
        F.max(when(col("entry_name") == name, metric_entry))["value"].alias(name)
        for name in metric_names
    ]
    return records.groupBy(RUN_KEYS).agg(*latest_values)


def get_latest_params(records: DataFrame) -> DataFrame:
    """Return the latest non-null text value of each param for each run."""
    params_df = records.filter("kind = 'param' AND text_value IS NOT NULL")
    latest_value = F.max(struct("logged_at", "text_value"))["text_value"]
    return params_df.groupBy(*RUN_KEYS, col("entry_name").alias("param_name")).agg(
        latest_value.alias("run_value")
    )


def lead_runs(runs: DataFrame) -> DataFrame:
    """Return each experiment's run counts and its best run by test_auc, breaking ties by the lowest run ID."""
    sort_key = when(
        col("test_auc").isNotNull(), struct(-col("test_auc"), "run_id", "test_auc")
    )
    return runs.groupBy("experiment").agg(
        count("*").alias("runs"),
        count("test_auc").alias("evaluated_runs"),
        F.min(sort_key)["run_id"].alias("lead_run_id"),
        F.min(sort_key)["test_auc"].alias("lead_test_auc"),
    )


def diff_params_against_best_run(runs: DataFrame, params: DataFrame) -> DataFrame:
    """Return the params that differ between each run and its experiment's best run, including those set in only one.

    Each run is compared only with the best run, and salted joins spread a large experiment over several tasks.
    ``runs`` is read several times and should be materialized.
    """
    best_runs_df = (
        lead_runs(runs)
        .filter("lead_run_id IS NOT NULL")
        .select("experiment", "lead_run_id", "lead_test_auc")
    )
    renamed_params_df = params.withColumnsRenamed(
        {"run_id": "lead_run_id", "run_value": "lead_value"}
    )
    best_params_df = renamed_params_df.join(
        best_runs_df, ["experiment", "lead_run_id"], "left_semi"
    ).drop("lead_run_id")
    baseline_df = salted_join(
        runs.select(RUN_KEYS), best_params_df, ["experiment"], "inner"
    )

    diff_df = params.join(baseline_df, [*RUN_KEYS, "param_name"], "full").filter(
        "run_value IS DISTINCT FROM lead_value"
    )
    runs_with_best_df = salted_join(runs, best_runs_df, ["experiment"], "inner")
    return diff_df.join(
        runs_with_best_df.selectExpr(
            *RUN_KEYS, "lead_run_id", "lead_test_auc - test_auc AS auc_behind"
        ),
        RUN_KEYS,
    )


def compute_feature_effects(records: DataFrame) -> DataFrame:
    """Compare the test_auc of evaluated runs with and without each feature used in an experiment."""
    runs_df = get_latest_metrics(
        records.filter("kind = 'metric' AND entry_name = 'test_auc'"), ["test_auc"]
    )
    runs_df = runs_df.filter("test_auc IS NOT NULL")
    feature_lists_df = records.filter(
        (col("kind") == "param") & col("entry_name").isin(*FEATURE_LIST_PARAMS.values())
    )
    exploded_df = feature_lists_df.select(
        *RUN_KEYS, explode(split("text_value", ",")).alias("piece")
    )
    run_features_df = (
        exploded_df.select(*RUN_KEYS, trim("piece").alias("feature"))
        .filter("feature != ''")
        .distinct()
    )

    # Sum as exact decimals so that subtracting a feature's sum from the experiment total loses no precision.
    auc_sum = F.sum(col("test_auc").try_cast("decimal(28,18)"))
    feature_stats_df = (
        run_features_df.join(runs_df, RUN_KEYS)
        .groupBy("experiment", "feature")
        .agg(
            count("*").alias("runs_with"),
            avg("test_auc").alias("mean_auc_with"),
            F.max("test_auc").alias("best_auc_with"),
            auc_sum.alias("sum_with"),
        )
    )
    totals_df = runs_df.groupBy("experiment").agg(
        count("*").alias("runs"), auc_sum.alias("sum_all")
    )
    return feature_stats_df.join(totals_df, "experiment").selectExpr(
        "experiment",
        "feature",
        "runs_with",
        "mean_auc_with",
        "best_auc_with",
        "runs - runs_with AS runs_without",
        "try_divide(double(sum_all - sum_with), runs - runs_with) AS mean_auc_without",
    )
