"""Table lookups: salted joins for skewed keys and predicate pushdown for small key sets."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    get,
    lit,
    sequence,
    spark_partition_id,
    xxhash64,
)

from riskloom.functions.values import collection_literal, position_in

# By default, a key is hot if its row count exceeds both this value and 1 / MAX_SALT_BUCKETS of all rows.
ROWS_PER_PIECE = 50_000
MAX_SALT_BUCKETS = 4_096
_SAMPLES_PER_SALT = 50

# Maximum number of keys to collect to the driver and push down as a scan filter.
MAX_PUSHED_KEYS = 1_000
# Parquet checks pages against each value of an IN list up to this size, but only the min and max of a longer list.
_MAX_IN_LIST_SIZE = 10


def salted_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    rows_per_piece: int | None = None,
) -> DataFrame:
    """Join ``rows`` to ``lookup_df``, which has few rows per key, salting hot keys to spread them across tasks.

    The salt is derived from the input partition ID, so it is stable across task retries. Only the hot keys' rows
    in ``lookup_df`` are replicated. Adaptive query execution is not enough here: it cannot split a skewed join
    whose other side comes directly from an aggregation. ``rows`` should be cheap to scan.
    """
    if rows.select(*keys).dtypes != lookup_df.select(*keys).dtypes:
        raise ValueError(
            f"The keys {list(keys)} must have the same types on both sides, to have the same hashes"
        )
    hot_keys = _find_hot_keys(rows, keys, rows_per_piece or ROWS_PER_PIECE)
    if not hot_keys:
        return rows.join(lookup_df, list(keys), how)
    key_index = position_in(
        collection_literal(list(hot_keys), "array<bigint>"), xxhash64(*keys)
    )
    num_buckets = coalesce(
        get(collection_literal(list(hot_keys.values()), "array<int>"), key_index),
        lit(1),
    )
    salted_df = rows.withColumn("piece", spark_partition_id() % num_buckets)
    replicated_df = lookup_df.withColumn(
        "piece", explode(sequence(lit(0), num_buckets - 1))
    )
    return salted_df.join(replicated_df, [*keys, "piece"], how).drop("piece")


def filter_by_keys(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Filter the stored table ``df`` to rows whose ``key`` appears in ``keys_df``. Null keys never match.

    Small key sets are pushed down to the scan, so files sorted by the key can skip non-matching pages.
    Larger key sets fall back to an equivalent left semi join.
    """
    distinct_keys_df = keys_df.select(key).dropna().distinct()
    key_values = [value for (value,) in distinct_keys_df.take(MAX_PUSHED_KEYS + 1)]
    if len(key_values) > MAX_PUSHED_KEYS:
        return df.join(distinct_keys_df, key, "left_semi").select(df.columns)
    # The full IN list filters each row with one hash lookup; the chunked lists enable page skipping.
    return df.filter(col(key).isin(key_values) & _chunked_isin(col(key), key_values))


def _chunked_isin(key: Column, values: list) -> Column:
    if len(values) <= _MAX_IN_LIST_SIZE:
        return key.isin(values)
    mid = len(values) // 2
    return _chunked_isin(key, values[:mid]) | _chunked_isin(key, values[mid:])


def _find_hot_keys(
    rows: DataFrame, keys: Sequence[str], rows_per_piece: int
) -> dict[int, int]:
    """Map each hot key's hash to its salt bucket count. Returns at most roughly ``MAX_SALT_BUCKETS`` keys."""
    row_count = rows.count()
    bucket_size = max(rows_per_piece, row_count / MAX_SALT_BUCKETS)
    if row_count <= bucket_size:
        return {}
    fraction = min(1.0, _SAMPLES_PER_SALT / bucket_size)
    sample_counts_df = (
        rows.select(xxhash64(*keys).alias("key"))
        .sample(fraction, seed=0)
        .groupBy("key")
        .count()
    )
    hot_keys_df = sample_counts_df.filter(col("count") > fraction * bucket_size)
    return {
        key: math.ceil(sample_count / fraction / bucket_size)
        for key, sample_count in hot_keys_df.collect()
    }
