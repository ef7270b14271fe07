"""Exact order statistics, for medians and split points, without sorting or collecting a full column.

Spark's exact ``median`` holds all of a group's distinct values in one task. This module instead brackets the target
rank with a bounded-size quantile sketch. Each further pass narrows the bracket roughly a hundredfold, until it
contains few enough values to collect to the driver.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    expr,
    get,
    inline,
    percentile_approx,
    when,
)

from riskloom.functions.values import collection_literal

# Maximum number of values collected to the driver per target rank.
FETCH_LIMIT = 5_000
_QUANTILE_STEPS = 1_000
_PERCENTILE_ACCURACY = 2_000
# A single task merges all of a group's sketches, so their number must stay bounded as the table grows.
_MAX_SKETCHES = 1 << 14


@dataclass(frozen=True)
class _Bracket:
    """Inclusive bounds ``low`` and ``high`` on a target value, with at most ``inside`` values strictly between them."""

    low: float
    high: float
    inside: int


def summarize_groups(values_df: DataFrame, *more: Column) -> dict[int, Row]:
    """Collect each group's count (present), min (low), max (high), quantile sketch and any aggregates in ``more``.

    Expects columns (group int, value) and a few known groups, such as features or classes. Nulls are ignored.
    """
    summary_df = (
        values_df.coalesce(_MAX_SKETCHES)
        .groupBy("group")
        .agg(*_summary_aggregates(col("value")), *more)
    )
    return {row["group"]: row for row in summary_df.collect()}


def find_values_at_ranks(
    values_df: DataFrame,
    summaries: Mapping[int, Row],
    target_ranks: Iterable[tuple[int, int]],
) -> dict[tuple[int, int], float]:
    """Return the exact value for each (group, rank). Rank 1 is the group minimum; duplicates count separately."""
    brackets = {
        (group, rank): _find_bracket(summaries[group], rank)
        for group, rank in target_ranks
    }
    while wide_brackets := {
        target: bracket
        for target, bracket in brackets.items()
        if bracket.inside > FETCH_LIMIT
    }:
        brackets |= _narrow_brackets(values_df, wide_brackets)
    if not brackets:
        return {}

    # Values below the bracket only need counting, so collapse them into a null group that sorts first.
    bracketed_value = when(col("position") >= col("low"), col("value")).alias("value")
    counts = (
        _join_to_brackets(values_df, brackets)
        .groupBy("target", bracketed_value)
        .count()
        .toArrow()
    )
    counts = counts.sort_by(
        [("target", "ascending"), ("value", "ascending")], null_placement="at_start"
    )
    targets = list(brackets)
    cumulative_counts = [0] * len(brackets)
    values_by_target = {}
    for idx, value, count in zip(*counts.to_pydict().values()):
        cumulative_counts[idx] += count
        if cumulative_counts[idx] >= targets[idx][1]:
            values_by_target.setdefault(targets[idx], value)
    return values_by_target


def _summary_aggregates(value: Column) -> list[Column]:
    double_value = value.cast("double")
    probabilities = expr(
        f"array({', '.join(f'{step / _QUANTILE_STEPS}D' for step in range(_QUANTILE_STEPS + 1))})"
    )
    return [
        F.count(double_value).alias("present"),
        F.min(double_value).alias("low"),
        F.max(double_value).alias("high"),
        percentile_approx(double_value, probabilities, _PERCENTILE_ACCURACY).alias(
            "sketch"
        ),
    ]


def _find_bracket(summary: Row, rank: int) -> _Bracket:
    """Bracket ``rank`` between two sketch quantiles, with a margin of twice the sketch's rank error."""
    size = summary["present"]
    margin = 2 * size / _PERCENTILE_ACCURACY + 2
    low_idx = math.floor((rank - margin) / size * _QUANTILE_STEPS)
    high_idx = math.ceil((rank + margin) / size * _QUANTILE_STEPS)
    low = summary["sketch"][low_idx] if low_idx > 0 else summary["low"]
    high = (
        summary["sketch"][high_idx] if high_idx < _QUANTILE_STEPS else summary["high"]
    )
    return _Bracket(
        low,
        high,
        (
            0
            if low == high
            else math.ceil((high_idx - low_idx) * size / _QUANTILE_STEPS + 2 * margin)
        ),
    )


def _narrow_brackets(
    values_df: DataFrame, brackets: Mapping[tuple[int, int], _Bracket]
) -> dict[tuple[int, int], _Bracket]:
    """Narrow each bracket by sketching the values inside it. Bounds are excluded so ties cannot stall the search."""
    double_value = col("position")
    interior_value = when(
        (double_value > col("low")) & (double_value < col("high")), double_value
    )
    rank_offset = count_if(double_value <= col("low")).alias("before")
    targets, narrowed = list(brackets), {}
    by_target = (
        _join_to_brackets(values_df, brackets).coalesce(_MAX_SKETCHES).groupBy("target")
    )
    for row in by_target.agg(
        rank_offset, *_summary_aggregates(interior_value)
    ).collect():
        target = targets[row["target"]]
        rank = target[1] - row["before"]
        bracket = brackets[target]
        if 1 <= rank <= row["present"]:
            narrowed[target] = _find_bracket(row, rank)
        else:
            bound = bracket.low if rank < 1 else bracket.high
            narrowed[target] = _Bracket(bound, bound, 0)
    return narrowed


def _join_to_brackets(
    values_df: DataFrame, brackets: Mapping[tuple[int, int], _Bracket]
) -> DataFrame:
    """Pair each value with its group's brackets, indexed by ``target``, keeping pairs where value <= ``high``."""
    by_group = [[] for _ in range(max(group for group, _ in brackets) + 1)]
    for idx, ((group, _), bracket) in enumerate(brackets.items()):
        by_group[group].append(
            {"target": idx, "low": bracket.low, "high": bracket.high}
        )
    group_brackets = get(
        collection_literal(
            by_group, "array<array<struct<target:int,low:double,high:double>>>"
        ),
        col("group"),
    )
    paired_df = values_df.select(
        "value", col("value").cast("double").alias("position"), inline(group_brackets)
    )
    return paired_df.filter(col("position") <= col("high"))
