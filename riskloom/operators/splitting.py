"""Stratified splits, folds and samples with exact sizes.

Rows are ordered randomly by a seeded hash of their key, and each class is split at exact ranks in that order.
Finding the cutoffs reads two columns; applying them is a projection, so the table is never sorted or shuffled, and
the result depends on neither row order nor partitioning. Keys must be unique for the sizes to be exact.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from fractions import Fraction
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, when, xxhash64

from riskloom.operators.order_statistics import summarize_groups, find_values_at_ranks
from riskloom.sources.schemas import KEY, TARGET

TRAIN, TEST = "train", "test"

_SAMPLE_ROWS_PER_TASK = 10_000


def with_split(rows: DataFrame, test_size: float, seed: int) -> DataFrame:
    """Add ``dataset``: 'test' for ``ceil(test_size * n)`` rows and 'train' for the rest, stratified by class."""
    if not 0 < test_size < 1:
        raise ValueError(f"The test size must lie between 0 and 1, not {test_size}")

    def compute_sizes(class_counts: dict[int, int]) -> dict[int, list[int]]:
        total = sum(class_counts.values())
        return _allocate_by_class(
            total - math.ceil(Fraction(str(test_size)) * total), class_counts
        )

    return rows.withColumn(
        "dataset",
        when(
            _assign_stratified_splits(rows, "split", seed, compute_sizes) == 0, TRAIN
        ).otherwise(TEST),
    )


def with_folds(rows: DataFrame, num_folds: int, seed: int) -> DataFrame:
    """Add a zero-based ``fold`` column. Fold sizes differ by at most one, within each class and overall."""
    if num_folds < 2:
        raise ValueError(f"Cross-validation needs at least 2 folds, not {num_folds}")

    def compute_sizes(class_counts: dict[int, int]) -> dict[int, list[int]]:
        offsets = accumulate(class_counts.values(), initial=0)
        return {
            label: [
                count // num_folds + ((fold - offset) % num_folds < count % num_folds)
                for fold in range(num_folds - 1)
            ]
            for (label, count), offset in zip(class_counts.items(), offsets)
        }

    return rows.withColumn(
        "fold", _assign_stratified_splits(rows, "folds", seed, compute_sizes)
    )


def stratified_sample(rows: DataFrame, size: int, seed: int) -> DataFrame:
    """Sample ``size`` rows without replacement, preserving class proportions. Return all rows if there are fewer."""
    if size < 1:
        raise ValueError(f"A sample needs at least 1 row, not {size}")

    def compute_sizes(class_counts: dict[int, int]) -> dict[int, list[int]]:
        return (
            _allocate_by_class(size, class_counts)
            if sum(class_counts.values()) > size
            else {}
        )

    return rows.filter(
        _assign_stratified_splits(rows, "stratified", seed, compute_sizes) == 0
    )


def uniform_sample(rows: DataFrame, size: int, seed: int) -> DataFrame:
    """Sample ``size`` rows without replacement, or all rows if there are fewer, and repartition to suit ``size``."""
    sort_key = random_sort_key("sample", seed)
    sort_keys_df = rows.select(lit(0).alias("group"), sort_key.alias("value"))
    summaries = summarize_groups(sort_keys_df)
    if summaries and summaries[0]["present"] > size:
        rows = rows.filter(
            sort_key
            <= find_values_at_ranks(sort_keys_df, summaries, [(0, size)])[0, size]
        )
    return rows.repartition(math.ceil(size / _SAMPLE_ROWS_PER_TASK), KEY)


def random_sort_key(salt: str, seed: int) -> Column:
    """Return a seeded hash that maps distinct keys to distinct values. Different salts give independent orderings."""
    return xxhash64(lit(f"{salt}:{seed}"), col(KEY))


def _allocate_by_class(
    num_rows: int, class_counts: dict[int, int]
) -> dict[int, list[int]]:
    """Allocate ``num_rows`` proportionally across classes using the largest remainder method."""
    quotas = {
        label: divmod(count * num_rows, sum(class_counts.values()))
        for label, count in class_counts.items()
    }
    unallocated = num_rows - sum(base_count for base_count, _ in quotas.values())
    rounded_up_labels = sorted(quotas, key=lambda label: -quotas[label][1])[
        :unallocated
    ]
    return {
        label: [base_count + (label in rounded_up_labels)]
        for label, (base_count, _) in quotas.items()
    }


def _assign_stratified_splits(
    rows: DataFrame,
    salt: str,
    seed: int,
    compute_sizes: Callable[[dict[int, int]], dict[int, list[int]]],
) -> Column:
    """Return each row's split index. ``compute_sizes`` maps class counts to the sizes of all splits but the last."""
    sort_key = random_sort_key(salt, seed)
    sort_keys_df = rows.select(
        when(col(TARGET).isin(0, 1), col(TARGET)).alias("group"),
        sort_key.alias("value"),
    )
    summaries = summarize_groups(sort_keys_df)
    if None in summaries:
        raise ValueError(
            f"{summaries[None]['present']} rows have a {TARGET} that is neither 0 nor 1"
        )
    class_counts = {label: summaries[label]["present"] for label in sorted(summaries)}
    end_ranks = [
        (label, rank)
        for label, split_sizes in compute_sizes(class_counts).items()
        for rank in accumulate(split_sizes)
    ]
    cutoffs = find_values_at_ranks(
        sort_keys_df, summaries, [(label, rank) for label, rank in end_ranks if rank]
    )
    above_cutoffs = [
        (col(TARGET) == label)
        & (sort_key > cutoffs[label, rank] if rank else lit(True))
        for label, rank in end_ranks
    ]
    return sum((is_above.cast("int") for is_above in above_cutoffs), lit(0))
