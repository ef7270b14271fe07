"""Helpers for null handling, ratios, bucketing, literals and categorical encoding."""

from __future__ import annotations

import json
import math
from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    explode,
    flatten,
    from_json,
    lit,
    nanvl,
    size,
    try_divide,
    when,
    zip_with,
)

UNKNOWN = "Unknown"


def null_if_nan(value: Column | str) -> Column:
    return nanvl(value, lit(None))


def replace_nan_with_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null in double columns. Spark sorts NaN above every number and propagates it through sums."""
    return df.selectExpr(
        [
            f"nanvl(`{name}`, NULL) AS `{name}`" if dtype == "double" else f"`{name}`"
            for name, dtype in df.dtypes
        ]
    )


def indicator(condition: Column) -> Column:
    """Return 1 if the condition is true, and 0 if it is false or null."""
    return when(condition, 1).otherwise(0)


def safe_divide(
    numerator: Column | str, denominator: Column | str, default: float = 0.0
) -> Column:
    """Divide two columns, returning ``default`` if the denominator is 0 or either operand is null."""
    return coalesce(try_divide(numerator, denominator), lit(default))


def bucket(value: Column, labels: Mapping[float, str]) -> Column:
    """Label ``value`` by inclusive lower bound. Missing, infinite and below-range values map to 'Unknown'."""
    result = when(value >= math.inf, UNKNOWN)
    for lower_bound in sorted(labels, reverse=True):
        result = result.when(value >= lower_bound, labels[lower_bound])
    return result.otherwise(UNKNOWN)


def category(value: Column | str, null_label: str) -> Column:
    """Cast a value to a category string, replacing null with ``null_label``."""
    return coalesce(
        (col(value) if isinstance(value, str) else value).cast("string"),
        lit(null_label),
    )


def collection_literal(value: Any, data_type: str) -> Column:
    """Build a single literal from a list or mapping of any size. Catalyst parses it once, at planning time."""
    return from_json(lit(json.dumps(value)), data_type)


def position_in(values: Column | str, value: Column) -> Column:
    """Return the zero-based index of the first occurrence of ``value`` in an array, or -1 if it is absent."""
    return array_position(values, value).cast("int") - 1


def category_codes(
    texts: Sequence[Column], categories: Sequence[Sequence[str]]
) -> Column:
    """Encode each column's value as its index in the corresponding category list."""
    return zip_with(
        collection_literal(categories, "array<array<string>>"),
        array(*texts),
        position_in,
    )


def one_hot(texts: Sequence[Column], categories: Sequence[Sequence[str]]) -> Column:
    """One-hot encode the columns into a single flat array. Unknown categories encode as all zeros."""
    max_cardinality = max(map(len, categories))
    padded_one = collection_literal(
        [0] * (max_cardinality - 1) + [1] + [0] * max_cardinality, "array<double>"
    )

    # Use a slice instead of an inner lambda: Spark cannot pass the result of nested lambdas to a Python UDF.
    def encode(text: Column, vocabulary: Column) -> Column:
        return F.slice(
            padded_one,
            max_cardinality - position_in(vocabulary, text),
            size(vocabulary),
        )

    return flatten(
        zip_with(
            array(*texts),
            collection_literal(categories, "array<array<string>>"),
            encode,
        )
    )


def prevent_filter_pushdown(value: Column) -> Column:
    """Return ``value`` unchanged but block filter pushdown, which would copy an expensive expression into the filter."""
    return explode(array(value))
