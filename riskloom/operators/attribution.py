"""Derive per-feature rows, feature importance and decision reasons from a model's attributions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    inline,
    lit,
    posexplode,
    sort_array,
    struct,
)

from riskloom.operators.classifier import Classifier


def explode_attributions(
    explained_df: DataFrame, model: Classifier, expected_features: Sequence[str] = ()
) -> DataFrame:
    """Return one row per input row and feature, with its ``attribution`` and, if numeric, ``standardized_value``.

    Any of ``expected_features`` that the model dropped for having no values in training gets an attribution of 0.
    """
    attributions = dict.fromkeys(expected_features, lit(0.0)) | _attribution_columns(
        model
    )
    features = [
        struct(
            lit(name).alias("feature"),
            model.preprocessing.standardized(name).alias("standardized_value"),
            attribution.alias("attribution"),
        )
        for name, attribution in attributions.items()
    ]
    return explained_df.select(
        "*", lit(model.base_value).alias("base_value"), inline(array(features))
    )


def importance(explained_df: DataFrame, model: Classifier) -> DataFrame:
    """Compute each feature's mean absolute attribution and rank the features by it."""
    means = [
        struct((-avg(F.abs(attribution))).alias("negated"), lit(name).alias("feature"))
        for name, attribution in _attribution_columns(model).items()
    ]
    ranked_df = explained_df.agg(
        count("*").alias("applicants"), sort_array(array(means)).alias("ranking")
    )
    return ranked_df.select("applicants", posexplode("ranking")).select(
        "col.feature",
        "applicants",
        F.abs("col.negated").alias("importance"),
        (col("pos") + 1).alias("position"),
    )


def reasons(model: Classifier) -> Column:
    """Return the features that increase default risk, strongest first, as structs with feature and attribution."""
    attributions = _attribution_columns(model).items()
    entries = [
        struct(
            -attribution, lit(name).alias("feature"), attribution.alias("attribution")
        )
        for name, attribution in attributions
    ]
    return sort_array(F.filter(array(entries), lambda entry: entry["attribution"] > 0))


def _attribution_columns(model: Classifier) -> dict[str, Column]:
    return {name: col("attributions")[i] for i, name in enumerate(model.feature_names)}
