"""Exact evaluation metrics for labelled scores, computed for many groups at once.

Input DataFrames have a ``label`` (0 or 1), a ``score`` and any grouping keys. All rank-based metrics build on
:func:`compute_score_steps`, which avoids sorting a large group in a single task or comparing rows pairwise.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    expr,
    inline,
    isnan,
    lit,
    stddev_pop,
    struct,
    try_divide,
    when,
)

from riskloom.functions.metrics import (
    CONFUSION_COLUMNS,
    DEFAULT_THRESHOLD,
    METRICS,
    confusion_counts,
    decision_metrics,
)
from riskloom.functions.values import safe_divide
from riskloom.operators.ordered import Ordering
from riskloom.session import materialize

# Up to this group size, double precision is enough to distinguish any two distinct F1 values.
_MAX_EXACT_DOUBLE_ROWS = 1 << 25


def labelled(scores_df: DataFrame) -> DataFrame:
    """Filter to rows with a non-null label and a non-null, non-NaN score."""
    return scores_df.filter(
        col("label").isNotNull() & col("score").isNotNull() & ~isnan("score")
    )


def confusion_table(
    scores_df: DataFrame, keys: Sequence[str], thresholds: Sequence[float]
) -> DataFrame:
    """Compute confusion counts and derived metrics per group and threshold in a single aggregation."""
    threshold_structs = [
        struct(lit(float(cutoff)).alias("threshold"), *confusion_counts(cutoff))
        for cutoff in dict.fromkeys(thresholds)
    ]
    counts_df = (
        labelled(scores_df).groupBy(*keys).agg(array(threshold_structs).alias("counts"))
    )
    return counts_df.select(*keys, inline("counts")).withColumns(decision_metrics())


def score_ordering(scores_df: DataFrame) -> Ordering:
    return Ordering.over(scores_df, "score", descending=True)


def compute_score_steps(
    scores_df: DataFrame, keys: Sequence[str], ordering: Ordering | None = None
) -> DataFrame:
    """Compute cumulative label counts by descending score, with one row (step) per group and distinct score.

    ``new_tp`` and ``new_fp`` count the positives and negatives at that score, ``tp`` and ``fp`` count those at or
    above it, and ``positives`` and ``negatives`` are the group totals. ``point_no`` is the 1-based step index.
    """
    score_counts_df = labelled(scores_df).groupBy(*keys, "score").agg(*label_counts())
    return accumulate_steps(
        score_counts_df, keys, ordering or score_ordering(scores_df)
    )


def label_counts() -> list[Column]:
    return [
        count_if(col("label") == 1).alias("new_tp"),
        count_if(col("label") == 0).alias("new_fp"),
    ]


def accumulate_steps(
    score_counts_df: DataFrame, keys: Sequence[str], ordering: Ordering
) -> DataFrame:
    """Like :func:`compute_score_steps`, but for label counts that are already aggregated by group and score."""
    count_cols = ["new_tp", "new_fp"]
    steps_df = ordering.running_totals(
        score_counts_df.withColumn("points", lit(1)),
        keys,
        [*count_cols, "points"],
        count_cols,
    )
    return steps_df.drop("points", "points_total").withColumnsRenamed(
        {
            "new_tp_so_far": "tp",
            "new_fp_so_far": "fp",
            "new_tp_total": "positives",
            "new_fp_total": "negatives",
            "points_so_far": "point_no",
        }
    )


def summarize_steps(
    steps_df: DataFrame,
    keys: Sequence[str],
    threshold: float = DEFAULT_THRESHOLD,
    more: Sequence[Column] = (),
) -> DataFrame:
    """Compute all metrics for each group. Select the ones you need; Catalyst prunes the rest.

    The output includes positives, negatives, records, roc_auc, average_precision, mean_score, the confusion counts
    and derived metrics at ``threshold``, and ``best``: a struct holding the threshold that maximizes F1
    (the lowest threshold on a tie) and its f1, precision and recall.
    """
    new_tp, new_fp, tp, fp = map(col, ("new_tp", "new_fp", "tp", "fp"))
    positives = col("positives")
    negatives = col("negatives")
    totals_df = steps_df.groupBy(*keys).agg(
        F.sum(new_tp).alias("positives"),
        F.sum(new_fp).alias("negatives"),
        F.sum(new_fp * (tp - new_tp / 2)).alias("pairs_in_order"),
        F.sum(new_tp * (tp / (tp + fp))).alias("precision_sum"),
        F.sum((new_tp + new_fp) * col("score")).alias("score_sum"),
        *counts_at_threshold(lit(threshold)),
        F.max(_threshold_candidate()).alias("best"),
        *more,
    )
    return totals_df.withColumns(
        {
            "records": positives + negatives,
            "roc_auc": try_divide(
                "pairs_in_order", positives.cast("double") * negatives
            ),
            "average_precision": safe_divide("precision_sum", positives),
            "mean_score": try_divide("score_sum", positives + negatives),
            "predicted_positive": tp + fp,
            "fn": positives - tp,
            "tn": negatives - fp,
        }
    ).withColumns(decision_metrics())


def evaluate(
    scores_df: DataFrame, keys: Sequence[str], threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Compute the :func:`summarize_steps` metrics from raw scores. Materialize the input; it is scanned repeatedly."""
    return summarize_steps(compute_score_steps(scores_df, keys), keys, threshold)


def counts_at_threshold(threshold: Column) -> list[Column]:
    """Build tp and fp aggregates over steps, treating scores at or above ``threshold`` as positive predictions."""
    meets_threshold = col("score") >= threshold
    return [
        F.sum(when(meets_threshold, col(f"new_{name}")).otherwise(0)).alias(name)
        for name in CONFUSION_COLUMNS[:2]
    ]


def roc_points(
    steps_df: DataFrame, keys: Sequence[str], ordering: Ordering
) -> DataFrame:
    """Compute the ROC curve from the origin, dropping intermediate points whose increments match the next step's."""
    is_redundant = col("new_tp").eqNullSafe(col("next_new_tp")) & col(
        "new_fp"
    ).eqNullSafe(col("next_new_fp"))
    filtered_df = steps_df.filter((col("point_no") == 1) | ~is_redundant)
    filtered_df = filtered_df.select(
        *keys, "score", "fp", "tp", "positives", "negatives", lit(1).alias("kept")
    )
    numbered_df = ordering.running_totals(
        materialize(filtered_df) if ordering.cuts else filtered_df, keys, ["kept"]
    )
    numbered_df = numbered_df.withColumnRenamed("kept_so_far", "point_no")
    points_df = _with_start_point(
        numbered_df, [*keys, "positives", "negatives"], {"fp": 0, "tp": 0}
    )
    rates = {"fpr": try_divide("fp", "negatives"), "tpr": try_divide("tp", "positives")}
    return points_df.withColumns(rates).drop("positives", "negatives")


def precision_recall_points(steps_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute precision, recall and F1 at each distinct score, preceded by the endpoint (precision 1, recall 0)."""
    return _with_start_point(
        steps_df.withColumns(_step_metrics()),
        keys,
        {"precision": 1.0, "recall": 0.0, "f1": 0.0},
    )


def summarize_folds(folds_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute each metric's mean and population standard deviation across folds, ignoring nulls."""
    by_metric = folds_df.unpivot(list(keys), list(METRICS), "metric", "value").groupBy(
        *keys, "metric"
    )
    return by_metric.agg(
        count("value").cast("int").alias("folds"),
        avg("value").alias("mean_score"),
        F.round(stddev_pop("value"), 9).alias("std_score"),
    )


def _step_metrics() -> dict[str, Column]:
    """Build per-step precision, recall and F1. With no positives there are no false negatives, so recall is 1."""
    tp = col("tp")
    fp = col("fp")
    positives = col("positives")
    return {
        "precision": tp / (tp + fp),
        "recall": safe_divide(tp, positives, 1.0),
        "f1": 2 * tp / (tp + fp + positives),
    }


def _threshold_candidate() -> Column:
    """Build a struct that orders steps by F1, compared as an exact fraction, then by descending threshold."""
    metrics = _step_metrics()
    fraction = col("tp").cast("decimal(38,25)") / expr("tp + fp + positives").cast(
        "decimal(13,0)"
    )
    return struct(
        metrics["f1"].alias("f1"),
        when(expr("positives + negatives") > _MAX_EXACT_DOUBLE_ROWS, fraction).alias(
            "fraction"
        ),
        (-col("score")).alias("lowness"),
        col("score").alias("threshold"),
        metrics["precision"].alias("precision"),
        metrics["recall"].alias("recall"),
    )


def _with_start_point(
    points_df: DataFrame, passthrough_cols: Sequence[str], start: dict[str, float]
) -> DataFrame:
    """Prepend point 0 to each group's curve, with a null threshold and the values in ``start``."""
    point = struct("point_no", col("score").alias("threshold"), *start)
    origin = struct(
        [
            lit(value).alias(name)
            for name, value in {"point_no": 0, "threshold": None, **start}.items()
        ]
    )
    point_array = when(col("point_no") == 1, array(origin, point)).otherwise(
        array(point)
    )
    return points_df.select(*passthrough_cols, inline(point_array))
