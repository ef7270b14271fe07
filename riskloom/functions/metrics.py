"""Column expressions for predicted labels and confusion matrix metrics."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import avg, col, count, count_if, when

from riskloom.functions.values import null_if_nan, safe_divide

# Decision threshold for training metrics; scoring uses the configured threshold.
DEFAULT_THRESHOLD = 0.5

CONFUSION_COLUMNS = ("tp", "fp", "fn", "tn")
CLASSIFICATION_METRICS = ("accuracy", "precision", "recall", "f1")
METRICS = (*CLASSIFICATION_METRICS, "roc_auc")


def predict_label(probability: Column, threshold: Column | float) -> Column:
    """Return 1 if the probability is at or above the threshold, 0 if it is below, and null if it is null."""
    return (probability >= threshold).cast("int")


def verdict(prediction: Column) -> Column:
    return when(prediction == 1, "HIGH RISK").when(prediction == 0, "LOW RISK")


def prediction_aggregates() -> list[Column]:
    """Return summary aggregates for scored rows. Null predictions are not counted."""
    return [
        count("prediction").alias("records"),
        count_if(col("prediction") == 1).alias("predicted_positive"),
        avg("prediction").alias("positive_rate"),
        avg("probability").alias("mean_probability"),
    ]


def confusion_counts(threshold: Column | float) -> list[Column]:
    """Return the tp, fp, fn and tn aggregates. Rows with a missing ``label`` or ``score`` are excluded."""
    label = col("label")
    prediction = predict_label(null_if_nan("score"), threshold)
    cells = ((1, 1), (0, 1), (1, 0), (0, 0))
    return [
        count_if((label == actual) & (prediction == predicted)).alias(name)
        for name, (actual, predicted) in zip(CONFUSION_COLUMNS, cells)
    ]


def decision_metrics() -> dict[str, Column]:
    """Compute accuracy, precision, recall and F1 from the tp, fp, fn and tn columns. Division by zero yields 0."""
    tp, fp, fn, tn = map(col, CONFUSION_COLUMNS)
    return {
        "accuracy": safe_divide(tp + tn, tp + fp + fn + tn),
        "precision": safe_divide(tp, tp + fp),
        "recall": safe_divide(tp, tp + fn),
        "f1": safe_divide(2 * tp, 2 * tp + fp + fn),
    }
