"""Serialize newly trained trees into size-bounded packs, at a few bytes per node, for transfer between tasks."""

from __future__ import annotations

import pickle
import zlib
from collections.abc import Iterable, Iterator

import numpy as np

from riskloom.trees.ensemble import LEAF, NODE_DTYPE, Ensemble

# Flush a pack once it reaches this many nodes (38 MB when deserialized).
NODES_PER_PACK = 1 << 20


def iter_tree_packs(trees: Iterable[np.ndarray]) -> Iterator[Ensemble]:
    """Group consecutive trees into packs, buffering only one pack at a time."""
    buffer, node_count = [], 0
    for tree in trees:
        buffer.append(tree)
        if (node_count := node_count + len(tree)) >= NODES_PER_PACK:
            yield Ensemble.of(buffer)
            buffer, node_count = [], 0
    if buffer:
        yield Ensemble.of(buffer)


def packed(trees: Ensemble) -> bytes:
    """Serialize and compress the internal node splits and leaf values. Node covers are omitted."""
    nodes = trees.nodes
    is_split = trees.nodes["input_no"] != LEAF
    deltas = [
        np.diff(nodes[side][is_split], prepend=np.int32(0))
        for side in ("left_node", "right_node")
    ]
    arrays = (
        trees.starts,
        nodes["input_no"].copy(),
        nodes["threshold"][is_split],
        *deltas,
        nodes["leaf_value"][~is_split],
    )
    return zlib.compress(pickle.dumps(arrays), 1)


def unpack_ensemble(pack: bytes) -> Ensemble:
    starts, inputs, thresholds, left_deltas, right_deltas, leaf_values = pickle.loads(
        zlib.decompress(pack)
    )
    nodes = np.zeros(len(inputs), NODE_DTYPE)
    split_idx = np.flatnonzero(inputs != LEAF)
    (
        nodes["input_no"],
        nodes["threshold"][split_idx],
        nodes["leaf_value"][inputs == LEAF],
    ) = (inputs, thresholds, leaf_values)
    nodes["left_node"][split_idx], nodes["right_node"][split_idx] = (
        left_deltas.cumsum(),
        right_deltas.cumsum(),
    )
    return Ensemble(nodes, starts)
