"""Approximate ROC AUC and a near-optimal threshold from a score histogram, with guaranteed error bounds.

Counting scores in fixed bins allows map-side aggregation, so a group of any size shuffles a bounded number of rows
per task. Binning loses the order within each bin, but the histogram itself bounds the resulting error. The rare
groups whose error could exceed the tolerance fall back to exact evaluation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, floor, greatest, least, lit

from riskloom.operators.evaluation import (
    accumulate_steps,
    evaluate,
    label_counts,
    labelled,
    summarize_steps,
)
from riskloom.operators.ordered import Ordering
from riskloom.session import materialize

AUC_TOLERANCE = 0.002
F1_TOLERANCE = 0.005
NUM_BINS = 1 << 14


def evaluate_approximately(scores_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return exact class counts, an approximate roc_auc and a near-optimal threshold for each group.

    The roc_auc is within ``AUC_TOLERANCE`` of the exact value, and the f1 is within ``F1_TOLERANCE`` of the best.
    """
    score_bin = floor(greatest(lit(0.0), least("score", lit(1.0))) * NUM_BINS)
    bin_stats = F.min("score").alias("score"), (F.min("score") < F.max("score")).alias(
        "mixed"
    )
    histogram_df = (
        labelled(scores_df)
        .groupBy(*keys, score_bin.alias("bin"))
        .agg(*label_counts(), *bin_stats)
    )

    # In the worst case, a bin's positives all rank above, or all below, its negatives.
    error_bounds = [
        F.sum(expr("if(mixed, new_tp / 2 * new_fp, 0)")).alias("pairs_in_doubt"),
        F.max(
            expr("if(mixed AND new_tp > 0, 2 * tp / (tp + fp - new_fp + positives), 0)")
        ).alias("f1_bound"),
    ]
    summary_df = summarize_steps(
        accumulate_steps(histogram_df, keys, Ordering("score", descending=True)),
        keys,
        more=error_bounds,
    )
    within_tolerance = (
        col("pairs_in_doubt") <= AUC_TOLERANCE * col("positives") * col("negatives")
    ) & (col("f1_bound") - col("best.f1") <= F1_TOLERANCE)
    columns = [*keys, "positives", "negatives", "roc_auc", "best.threshold", "best.f1"]
    summary_df = materialize(
        summary_df.select(*columns, within_tolerance.alias("certain"))
    )

    approximate_df = summary_df.filter("certain").drop("certain")
    fallback_keys_df = summary_df.filter("NOT certain").select(*keys)
    if fallback_keys_df.isEmpty():
        return approximate_df
    # Materialize the fallback keys so that Spark knows their size when choosing a join strategy.
    fallback_scores_df = scores_df.select(*keys, "label", "score").join(
        materialize(fallback_keys_df), list(keys), "left_semi"
    )
    return approximate_df.unionByName(
        evaluate(materialize(fallback_scores_df), keys).select(columns)
    )
