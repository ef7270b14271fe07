"""Helpers for reading corpus tables and for keying, sampling and filtering documents."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    crc32,
    lit,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from riskloom.session import materialize

# Composite key of id and text hash, so different documents with colliding ids stay distinct.
DOCUMENT_KEY = ["doc_id", "text_key"]

# Duplicate groups larger than this are salted across tasks in joins.
DUPLICATES_PER_SALT = 500

_ROWS_PER_FILE = 2_000_000


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{table}.parquet")


def text_or_empty(column: str = "text") -> Column:
    return coalesce(col(column).cast("string"), lit(""))


def select_keyed_texts(docs: DataFrame, *extra_columns: Column) -> DataFrame:
    """Select ``doc_id``, ``text_key`` and ``text``, treating null text as empty. Rows with a null id are dropped."""
    key_columns = [
        col("doc_id").cast("bigint").alias("doc_id"),
        xxhash64(text_or_empty()).alias("text_key"),
    ]
    return docs.select(
        *key_columns, text_or_empty().alias("text"), *extra_columns
    ).filter(col("doc_id").isNotNull())


def filter_by_document_keys(docs: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return one row of ``docs``, with all its columns, for each document whose key is in ``keys_df``."""
    keyed_docs = select_keyed_texts(docs, struct("*").alias("row")).drop("text")
    return (
        keyed_docs.join(keys_df, DOCUMENT_KEY, "left_semi")
        .dropDuplicates(DOCUMENT_KEY)
        .select("row.*")
    )


def in_fold(fold: int, num_folds: int) -> Column:
    """Check whether the CRC-32 of the ``doc_id`` string modulo ``num_folds`` is ``fold``. Null ids are in no fold."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % num_folds).eqNullSafe(
        fold
    )


def sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, max_rows: int, seed: int, stratum_size: Column
) -> DataFrame:
    """Sample up to ``max_rows`` documents in ``labels``, returning ``doc_id``, ``label`` and ``text``, one row per id.

    ``stratum_size`` is the number of labels in each row's stratum. The sample is split evenly across strata.
    """
    # Approximate rank within the stratum. Prefiltering on it keeps every task from sending a full sample to the limit.
    approx_rank = hash_to_uniform(seed, "doc_id") * stratum_size
    sampled_labels = (
        labels.filter(approx_rank < 2 * max_rows + 50)
        .orderBy(approx_rank, "doc_id", "label")
        .limit(max_rows)
    )
    labelled_docs = select_keyed_texts(docs).join(
        broadcast(sampled_labels.select("doc_id", "label")), "doc_id"
    )
    return (
        labelled_docs.groupBy("doc_id")
        .agg(F.min(struct("label", "text")).alias("row"))
        .select("doc_id", "row.*")
    )


def hash_to_uniform(seed: int, *columns: Column | str) -> Column:
    """Hash the seed and columns to a deterministic uniform value in the open interval (0, 1)."""
    return (shiftrightunsigned(xxhash64(lit(seed), *columns), 12) + 0.5) / float(
        1 << 52
    )


def materialize_compact(df: DataFrame, expected_rows: int) -> DataFrame:
    """Materialize a narrow DataFrame, coalescing by expected row count to avoid small-file overhead in short iterations."""
    num_partitions = max(
        df.sparkSession.sparkContext.defaultParallelism,
        math.ceil(expected_rows / _ROWS_PER_FILE),
    )
    return materialize(df.coalesce(num_partitions))
