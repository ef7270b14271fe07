"""Near-duplicate detection using SimHash (Charikar 2002) and meet-in-the-middle Hamming ball hashing.

Two fingerprints are within a given distance if some variant is within half that distance of both. Each distinct
fingerprint emits its variants, which are shuffled so that fingerprints sharing one can be verified and linked.
Fingerprints are deduplicated first, so regardless of skew, each variant's group is bounded by one Hamming ball.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import cache, partial
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce

from riskloom.llm.components import find_connected_components
from riskloom.llm.corpus import (
    DUPLICATES_PER_SALT,
    DOCUMENT_KEY,
    select_keyed_texts,
    materialize_compact,
)
from riskloom.llm.words import (
    Words,
    split_batches,
    lengths_to_offsets,
    concat_ranges,
    mix64,
    segment_sums,
)
from riskloom.operators.lookup import salted_join
from riskloom.session import materialize, ship_task_code

HASH_SEED = 42
# Keep buckets small so that each task gets many and the load stays balanced.
VARIANTS_PER_BUCKET = 1 << 17
_VARIANTS_PER_BATCH = 1 << 21

# A variant is serialized as its source fingerprint and the index of the bit-flip mask that produces it.
_VARIANT_DTYPE = np.dtype([("fingerprint", "<u8"), ("mask_no", "<u2")])
_MAX_HAMMING_DISTANCE = 6


def find_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return ``doc_id``, ``text_key``, the 64-bit ``fingerprint`` and ``component_id`` for each document.

    Documents are linked if their fingerprints differ in at most ``max_distance`` bits, and ``component_id`` is the
    smallest id in the connected component. Null or empty text has fingerprint 0 and is linked like any other. Duplicate
    rows are deduplicated, an id with several texts produces one row per text, and rows with a null id are dropped.
    """
    doc_hashes = materialize(fingerprints(docs, shingle_words))
    nodes = materialize_compact(
        doc_hashes.groupBy("fingerprint").agg(F.min("doc_id").alias("node")),
        doc_hashes.count(),
    )
    edges = link_similar_fingerprints(nodes.select("fingerprint"), max_distance)
    for endpoint in ("hub", "spoke"):
        edges = edges.join(nodes.toDF(endpoint, f"{endpoint}_node"), endpoint)
    roots = find_connected_components(edges.select("hub_node", "spoke_node"))
    component_id = coalesce("root", "node").alias("component_id")
    components = nodes.join(roots, "node", "left").select("fingerprint", component_id)
    clustered = salted_join(
        doc_hashes, components, ["fingerprint"], rows_per_piece=DUPLICATES_PER_SALT
    )
    return clustered.select(*doc_hashes.columns, "component_id").distinct()


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Compute each row's SimHash ``fingerprint``: the bits set in more than half of its shingles' XXH64 hashes.

    ASCII letters are lowercased, repeated shingles all count, and a text shorter than a shingle is treated as one.
    """
    ship_task_code(docs.sparkSession)
    compute_fingerprints = partial(_fingerprint_batches, shingle_words=shingle_words)
    return select_keyed_texts(docs).mapInArrow(
        compute_fingerprints, "doc_id bigint, text_key bigint, fingerprint bigint"
    )


def link_similar_fingerprints(
    distinct_fingerprints: DataFrame, max_distance: int
) -> DataFrame:
    """Return verified (``hub``, ``spoke``) edges that give the same components as all pairs within ``max_distance``."""
    if not 0 <= max_distance <= _MAX_HAMMING_DISTANCE:
        raise ValueError(
            f"max_distance must be from 0 to {_MAX_HAMMING_DISTANCE}; wider balls are too large to emit"
        )
    ship_task_code(distinct_fingerprints.sparkSession)
    inner_masks, outer_masks = _build_flip_masks(max_distance)
    variants_per_fingerprint = len(inner_masks) + len(outer_masks) / 2 ** (
        max_distance // 2 + 1
    )
    shuffle_partitions = int(
        distinct_fingerprints.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    buckets = max(
        1,
        math.ceil(
            distinct_fingerprints.count()
            * variants_per_fingerprint
            / VARIANTS_PER_BUCKET
        ),
    )
    generate_variants = partial(
        _generate_variant_batches, max_distance=max_distance, buckets=buckets
    )
    variants = distinct_fingerprints.repartition(
        min(shuffle_partitions, buckets)
    ).mapInArrow(generate_variants, "bucket bigint, variants binary")
    edges = variants.groupBy("bucket").applyInArrow(
        lambda table: _link_bucket_fingerprints(table, max_distance),
        "hub bigint, spoke bigint",
    )
    return edges.distinct()


def _fingerprint_batches(
    batches: Iterator[pa.RecordBatch], shingle_words: int
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        words = Words.of(pc.ascii_lower(batch["text"]))
        widths = np.minimum(words.counts, shingle_words)
        counts = np.where(widths > 0, words.counts - widths + 1, 0)
        starts = concat_ranges(words.bounds[:-1], counts)
        offsets = lengths_to_offsets(counts)
        shingles = words.passages(starts, starts + np.repeat(widths, counts))
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)),
            np.uint64,
            len(starts),
        )
        simhashes = np.zeros(len(batch), np.int64)
        for bit in range(64):
            votes = segment_sums(hashes.view(np.int64) >> bit & 1, offsets)
            simhashes |= (2 * votes > counts).astype(np.int64) << bit
        yield batch.select(DOCUMENT_KEY).append_column(
            "fingerprint", pa.array(simhashes)
        )


@cache
def _build_flip_masks(max_distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Build masks for the Hamming ball of radius ``max_distance // 2`` and, for odd distances, the shell just outside it."""

    def build_masks(*bit_counts: int) -> np.ndarray:
        bit_sets = (
            bits
            for bit_count in bit_counts
            for bits in combinations(range(64), bit_count)
        )
        return np.array([sum(1 << bit for bit in bits) for bits in bit_sets], np.uint64)

    radius = max_distance // 2
    return build_masks(*range(radius + 1)), (
        build_masks(radius + 1) if max_distance % 2 else build_masks()
    )


def _generate_variant_batches(
    batches: Iterator[pa.RecordBatch], max_distance: int, buckets: int
) -> Iterator[pa.RecordBatch]:
    """Generate each fingerprint's variants, packed by hash bucket.

    When two fingerprints differ in an odd number of bits, one has most of those bits set and can reach the other's ball
    by only clearing bits. The outer shell therefore needs only the bit-clearing variants, a quarter of them at distance 3.
    """
    inner_masks, outer_masks = _build_flip_masks(max_distance)
    masks = np.concatenate([inner_masks, outer_masks])
    chunk_size = max(1, _VARIANTS_PER_BATCH // len(masks))
    for batch in batches:
        for start in range(0, len(batch), chunk_size):
            simhashes = (
                batch["fingerprint"][start : start + chunk_size]
                .to_numpy()
                .view(np.uint64)
            )
            should_emit = np.hstack(
                [
                    np.ones((len(simhashes), len(inner_masks)), bool),
                    simhashes[:, None] & outer_masks == outer_masks,
                ]
            )
            simhash_idx, mask_idx = np.nonzero(should_emit)
            bucket_ids = (
                mix64(simhashes[simhash_idx] ^ masks[mask_idx]) % np.uint64(buckets)
            ).astype(np.int64)
            order = np.argsort(bucket_ids)
            variants = np.empty(len(order), _VARIANT_DTYPE)
            variants["fingerprint"], variants["mask_no"] = (
                simhashes[simhash_idx[order]],
                mask_idx[order],
            )
            unique_buckets, counts = np.unique(bucket_ids[order], return_counts=True)
            offsets = (lengths_to_offsets(counts) * _VARIANT_DTYPE.itemsize).astype(
                np.int32
            )
            buffers = [None, pa.py_buffer(offsets), pa.py_buffer(variants.tobytes())]
            packed = pa.Array.from_buffers(pa.binary(), len(unique_buckets), buffers)
            yield pa.record_batch({"bucket": unique_buckets, "variants": packed})


def _link_bucket_fingerprints(bucket: pa.Table, max_distance: int) -> pa.Table:
    """Link fingerprints sharing a variant to the one nearest that variant (the hub), if within ``max_distance`` of it.

    A hub inside the ball is close enough to the whole group, so this star graph has the same connectivity as all pairs.
    """
    variants = np.frombuffer(b"".join(bucket["variants"].to_pylist()), _VARIANT_DTYPE)
    simhashes = variants["fingerprint"]
    masks = np.concatenate(_build_flip_masks(max_distance))[variants["mask_no"]]
    order = np.argsort(simhashes ^ masks)
    same_variant = np.diff((simhashes ^ masks)[order]) == 0
    candidate_idx = order[
        np.append(same_variant, False) | np.append(False, same_variant)
    ]
    simhashes = simhashes[candidate_idx]
    masks = masks[candidate_idx]
    order = np.lexsort([simhashes, np.bitwise_count(masks), simhashes ^ masks])
    _, group_starts, group_sizes = np.unique(
        (simhashes ^ masks)[order], return_index=True, return_counts=True
    )
    spokes = simhashes[order]
    hubs = np.repeat(spokes[group_starts], group_sizes)
    is_match = (hubs != spokes) & (np.bitwise_count(hubs ^ spokes) <= max_distance)
    return pa.table(
        {"hub": hubs[is_match].view(np.int64), "spoke": spokes[is_match].view(np.int64)}
    )
