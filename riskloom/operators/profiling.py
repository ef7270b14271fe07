"""Data profiling: missing values and how well each feature separates defaults from non-defaults."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    create_map,
    explode,
    lit,
    try_divide,
)

from riskloom.functions.values import category, replace_nan_with_null
from riskloom.operators.evaluation import (
    accumulate_steps,
    label_counts,
    labelled,
    summarize_steps,
)
from riskloom.operators.ordered import Ordering
from riskloom.operators.preprocessing import MISSING_CATEGORY
from riskloom.session import materialize, create_local_df
from riskloom.sources.schemas import TARGET

# Floating-point sums vary slightly with summation order, so values equal to this many decimals count as ties.
COMPARISON_DECIMALS = 9


def profile_missing_values(df: DataFrame) -> DataFrame:
    """Compute the row count and each column's count and fraction of missing values in a single aggregation."""
    missing_counts_sql = ", ".join(
        f"'{name}', count(*) - count(`{name}`)" for name in df.columns
    )
    counts_df = replace_nan_with_null(df).selectExpr(
        "count(*) AS row_count", f"map({missing_counts_sql}) AS gaps"
    )
    return counts_df.select(
        "row_count", explode("gaps").alias("column_name", "missing_count")
    ).select(
        "column_name",
        "row_count",
        "missing_count",
        try_divide("missing_count", "row_count").alias("missing_share"),
    )


def explode_segments(features: Sequence[str]) -> Column:
    """Explode each input row into one (feature, category) row per column in ``features``."""
    pairs = [
        expr
        for name in features
        for expr in (lit(name), category(name, MISSING_CATEGORY))
    ]
    return explode(create_map(pairs)).alias("feature", "category")


def compute_default_rates(df: DataFrame, features: Sequence[str]) -> DataFrame:
    agg_exprs = count("*").alias("applicants"), count_if(col(TARGET) == 1).alias(
        "defaults"
    )
    segment_counts_df = (
        df.select(TARGET, explode_segments(features))
        .groupBy("feature", "category")
        .agg(*agg_exprs)
    )
    return segment_counts_df.withColumn(
        "default_rate", col("defaults") / col("applicants")
    )


def compute_univariate_auc(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Compute the ROC AUC of each numeric feature used as a standalone score, ignoring missing values."""
    values_df = df.select(
        col(TARGET).alias("label"), *[col(name).cast("double") for name in features]
    )
    values_df = labelled(values_df.unpivot("label", list(features), "feature", "score"))
    rounded_score = F.round("score", COMPARISON_DECIMALS).alias("score")
    score_counts_df = materialize(
        values_df.groupBy("feature", rounded_score).agg(*label_counts())
    )
    steps_df = accumulate_steps(
        score_counts_df,
        ["feature"],
        Ordering.over(score_counts_df, "score", descending=True),
    )
    auc_df = summarize_steps(steps_df, ["feature"]).select(
        "feature", "positives", "negatives", "roc_auc"
    )
    feature_names_df = create_local_df(
        df.sparkSession, [(name,) for name in features], "feature string"
    )
    return feature_names_df.join(auc_df, "feature", "left").fillna(
        0, ["positives", "negatives"]
    )
