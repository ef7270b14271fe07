"""Pack document chunks into sequences using shortest-pack-first histogram packing (Krell et al. 2021).

The plan is built from the length histogram, whose size depends on the sequence length rather than the corpus size. It
gives the number of sequences per length pattern. Each chunk is assigned a slot by its rank among chunks of equal length.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    broadcast,
    col,
    collect_list,
    concat,
    lit,
    pmod,
    row_number,
    struct,
    transform,
    xxhash64,
)

from riskloom.session import materialize, create_local_df

# Rank equal-length chunks in shards of about this size to avoid skew from sorting a common length in one task.
CHUNKS_PER_SHARD = 1_000_000
MIN_SHARDS = 64
MAX_BROADCAST_SLOTS = 1_000_000

_SLOT_SCHEMA = "length bigint, first_rank bigint, stop_rank bigint, repeats bigint, first_sequence bigint, offset bigint"


class PackingPattern(NamedTuple):
    """A layout shared by ``packs`` sequences: ``runs`` of (length, repeats), totalling ``used`` tokens per sequence."""

    used: int
    runs: tuple[tuple[int, int], ...]
    packs: int

    def extended(self, length: int, repeats: int, num_packs: int) -> PackingPattern:
        runs = dict(self.runs)
        runs[length] = runs.get(length, 0) + repeats
        return PackingPattern(
            self.used + length * repeats, tuple(runs.items()), num_packs
        )


def shortest_pack_first(
    histogram: Mapping[int, int], max_length: int
) -> list[PackingPattern]:
    """Assign chunks, longest first, to the current shortest pack, opening a new pack when they do not fit."""
    if any(not 0 < length <= max_length for length in histogram):
        raise ValueError(f"Every piece must have from 1 to {max_length} tokens")
    empty_pattern = PackingPattern(0, (), 0)
    patterns = []
    for length, unassigned in sorted(histogram.items(), reverse=True):
        while unassigned and patterns and patterns[0].used + length <= max_length:
            shortest = heapq.heappop(patterns)
            assigned = min(unassigned, shortest.packs)
            heapq.heappush(patterns, shortest.extended(length, 1, assigned))
            if assigned < shortest.packs:
                heapq.heappush(
                    patterns, shortest._replace(packs=shortest.packs - assigned)
                )
            unassigned -= assigned
        # No existing pack has room for this length, so fill each new pack before opening the next.
        full_packs, remainder = divmod(unassigned, max_length // length)
        if full_packs:
            heapq.heappush(
                patterns,
                empty_pattern.extended(length, max_length // length, full_packs),
            )
        if remainder:
            heapq.heappush(patterns, empty_pattern.extended(length, remainder, 1))
    return sorted(patterns, reverse=True)


def pack(chunks_df: DataFrame, max_length: int) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to chunks with ``doc_id``, ``start`` and ``length`` columns.

    Sequences are numbered from 0, filled without gaps and at most ``max_length`` long. Every chunk, including
    duplicates, gets its own slot, and the assignment is deterministic. Other columns pass through.
    """
    chunks_df = materialize(chunks_df.drop("sequence_id", "offset"))
    histogram = dict(chunks_df.groupBy("length").count().collect())
    slot_rows = list(_generate_slots(shortest_pack_first(histogram, max_length)))
    slots_df = create_local_df(chunks_df.sparkSession, slot_rows, _SLOT_SCHEMA)
    ranked_df = _rank_within_length(
        chunks_df,
        max(
            MIN_SHARDS, math.ceil(max(histogram.values(), default=0) / CHUNKS_PER_SHARD)
        ),
    )
    joined_df = ranked_df.join(
        broadcast(slots_df) if len(slot_rows) <= MAX_BROADCAST_SLOTS else slots_df,
        "length",
    )
    return joined_df.filter("first_rank <= rank AND rank < stop_rank").selectExpr(
        "piece.*",
        "first_sequence + (rank - first_rank) DIV repeats AS sequence_id",
        "`offset` + (rank - first_rank) % repeats * length AS `offset`",
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return one row per sequence, with its chunks' ``ids`` concatenated in offset order and their metadata."""
    sorted_chunks = array_sort(
        collect_list(struct("offset", "length", "doc_id", "start", "ids"))
    )
    sequences_df = packed_df.groupBy("sequence_id").agg(
        sorted_chunks.alias("pieces"), F.sum("length").alias("length")
    )
    ids = aggregate(
        "pieces", lit(b""), lambda acc, chunk: concat(acc, chunk["ids"])
    ).alias("ids")
    chunk_metadata = transform("pieces", lambda chunk: chunk.dropFields("ids")).alias(
        "pieces"
    )
    return sequences_df.select("sequence_id", "length", ids, chunk_metadata)


def _generate_slots(patterns: Sequence[PackingPattern]) -> Iterator[tuple[int, ...]]:
    """Yield one slot row per pattern run, assigning it the next range of ranks for its length."""
    next_rank: dict[int, int] = {}
    first_sequence = 0
    for pattern in patterns:
        offset = 0
        for length, repeats in pattern.runs:
            first_rank = next_rank.get(length, 0)
            next_rank[length] = first_rank + repeats * pattern.packs
            yield length, first_rank, next_rank[length], repeats, first_sequence, offset
            offset += length * repeats
        first_sequence += pattern.packs


def _rank_within_length(chunks_df: DataFrame, num_shards: int) -> DataFrame:
    """Return each chunk as a ``piece`` struct with its zero-based ``rank`` among chunks of the same ``length``."""
    shard = pmod(xxhash64("doc_id", "start"), lit(num_shards)).alias("shard")
    sharded_df = chunks_df.select("length", shard, struct("*").alias("piece"))
    shard_offset = F.sum("count").over(
        Window.partitionBy("length").orderBy("shard")
    ) - col("count")
    offsets_df = (
        sharded_df.groupBy("length", "shard")
        .count()
        .select("length", "shard", shard_offset.alias("before"))
    )
    shard_window = Window.partitionBy("length", "shard").orderBy(
        "piece.doc_id", "piece.start"
    )
    numbered_df = sharded_df.withColumn("number", row_number().over(shard_window) - 1)
    return numbered_df.join(offsets_df, ["length", "shard"]).selectExpr(
        "length", "piece", "before + number AS rank"
    )
