"""Exact deduplication by deterministic block naming (Karp, Miller and Rosenberg 1972), using only the DataFrame API.

Texts are split into fixed-size blocks, which are sorted to assign equal blocks the same integer id (the ``name``
column). Adjacent ids are then repeatedly paired and assigned new ids until each text is reduced to a single id.
Hashes only determine partitioning; ids come from comparing content, so different texts can never collide.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    dense_rank,
    desc,
    greatest,
    length,
    lit,
    posexplode_outer,
    replace,
    sequence,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from riskloom.llm.corpus import (
    DUPLICATES_PER_SALT,
    DOCUMENT_KEY,
    select_keyed_texts,
    materialize_compact,
)
from riskloom.llm.words import WHITESPACE
from riskloom.operators.lookup import salted_join
from riskloom.session import materialize

# Maximum number of hot keys (frequent blocks or pairs) that get their ids through a broadcast join to avoid skew.
MAX_FREQUENT = 2_048
SAMPLE_SHARE = 0.02

_DOCUMENT_COLUMNS = [*DOCUMENT_KEY, "code_points"]
_IDENTITY_COLUMNS = ["level", "name"]


def remove_whitespace(text: Column) -> Column:
    return reduce(lambda acc, char: replace(acc, lit(char)), WHITESPACE, text)


def find_exact_duplicates(docs: DataFrame, block_bytes: int = 1024) -> DataFrame:
    """Return ``doc_id``, ``text_key``, ``keep_id``, ``group_size`` and ``kept`` for each document.

    Texts are duplicates if they match after removing ASCII whitespace; null is treated as empty. Each group keeps the
    text with the most code points, breaking ties by smallest id. Duplicate rows collapse to one row, an id with
    multiple texts produces one row per text, and rows with a null id are dropped.
    """
    identities = assign_text_identities(docs, block_bytes)
    identities = materialize_compact(identities.distinct(), identities.count())
    sort_key = struct((-col("code_points")).alias("shortness"), *DOCUMENT_KEY)
    groups = identities.groupBy(*_IDENTITY_COLUMNS).agg(
        F.min(sort_key).alias("best"), count("*").alias("group_size")
    )
    return salted_join(
        identities, groups, _IDENTITY_COLUMNS, rows_per_piece=DUPLICATES_PER_SALT
    ).select(
        *DOCUMENT_KEY,
        col("best.doc_id").alias("keep_id"),
        "group_size",
        (col("best") == sort_key).alias("kept"),
    )


def assign_text_identities(docs: DataFrame, block_bytes: int = 1024) -> DataFrame:
    """Reduce each text to a single id (``name``) at some ``level``. Both match if and only if the texts are duplicates."""
    texts = select_keyed_texts(docs)
    num_docs = texts.count()
    sampled_texts = texts.sample(SAMPLE_SHARE, seed=0)
    levels = [
        materialize(
            _assign_content_ids(
                _split_into_blocks(texts, block_bytes),
                _split_into_blocks(sampled_texts, block_bytes),
                num_docs,
            )
        )
    ]
    num_blocks, max_width = levels[0].agg(count("*"), F.max("width")).first()
    for iteration in range(1, ((max_width or 1) - 1).bit_length() + 1):
        pairs = _pair_adjacent_ids(levels[-1].filter("width > 1"))
        levels.append(
            materialize_compact(
                _assign_content_ids(
                    pairs, pairs.sample(SAMPLE_SHARE, seed=0), num_docs
                ),
                num_blocks >> iteration,
            )
        )
    identities_by_level = [
        level.filter("width = 1").withColumn("level", lit(index))
        for index, level in enumerate(levels)
    ]
    return reduce(DataFrame.unionByName, identities_by_level).select(
        *_DOCUMENT_COLUMNS, *_IDENTITY_COLUMNS
    )


def _split_into_blocks(texts: DataFrame, block_bytes: int) -> DataFrame:
    """Explode each text into ``width`` rows, one per block. An empty text produces one empty block."""
    stripped = remove_whitespace(col("text")).cast("binary").alias("stripped")
    texts = texts.select(*DOCUMENT_KEY, length("text").alias("code_points"), stripped)
    num_blocks = greatest(ceil(length("stripped") / block_bytes), lit(1)).cast("int")
    block_indices = sequence(lit(0), num_blocks - 1)
    blocks = transform(
        block_indices,
        lambda index: substring("stripped", index * block_bytes + 1, lit(block_bytes)),
    )
    texts = texts.select(
        *_DOCUMENT_COLUMNS, num_blocks.alias("width"), blocks.alias("blocks")
    )
    return texts.select(
        *_DOCUMENT_COLUMNS,
        "width",
        posexplode_outer("blocks").alias("place", "content"),
    )


def _pair_adjacent_ids(ids_df: DataFrame) -> DataFrame:
    """Pair the ids at positions 2i and 2i + 1 as the content of position i. A trailing unpaired id is padded with 0."""
    parent_columns = ((col("width") + 1) / 2).cast("int").alias("width"), shiftright(
        "place", 1
    ).alias("place")
    left, right = (
        F.max(when(col("place") % 2 == parity, col("name"))) for parity in (0, 1)
    )
    pair = struct(left.alias("left"), coalesce(right, lit(0)).alias("right"))
    return ids_df.groupBy(*_DOCUMENT_COLUMNS, *parent_columns).agg(
        pair.alias("content")
    )


def _assign_content_ids(df: DataFrame, drawn: DataFrame, rows: int) -> DataFrame:
    """Replace ``content`` with an id (``name``): negative for hot keys in the sample ``drawn``, otherwise positive.

    The sample only mitigates skew. For any sample, two rows get the same id if and only if their content is equal.
    """
    min_count = max(2.0, rows * SAMPLE_SHARE / MAX_FREQUENT)
    hot_keys = drawn.groupBy("content").count().filter(col("count") >= min_count)
    hot_keys = hot_keys.orderBy(desc("count"), "content").limit(MAX_FREQUENT)
    hot_keys = _rank_by_content(hot_keys, xxhash64("content")).select(
        "content", (-col("rank")).alias("known")
    )
    joined_df = df.join(broadcast(hot_keys), "content", "left")
    is_unmatched = col("known").isNull()
    joined_df = joined_df.withColumn("content", when(is_unmatched, col("content")))
    partition_hash = when(is_unmatched, xxhash64("content")).otherwise(
        xxhash64("doc_id", "place")
    )
    return _rank_by_content(joined_df, partition_hash).select(
        *_DOCUMENT_COLUMNS, "width", "place", coalesce("known", "rank").alias("name")
    )


def _rank_by_content(df: DataFrame, partition_hash: Column) -> DataFrame:
    """Partition by the top 31 bits of ``partition_hash``. ``rank`` is those bits followed by the content's dense rank."""
    content_rank = dense_rank().over(Window.partitionBy("shelf").orderBy("content"))
    bucketed_df = df.withColumn("shelf", shiftrightunsigned(partition_hash, 33))
    return bucketed_df.withColumn("rank", shiftleft("shelf", 32) + content_rank)
