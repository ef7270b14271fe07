"""Recompression of a word sequence (Jeż 2015), used to select an anchor symbol for each window.

Each round replaces maximal runs of a symbol with a new symbol, then partitions the symbols into left and right sets and
replaces each adjacent left-right pair with a new symbol. Symbol names and the partition are derived from content
hashes, so all tasks in a job agree on them without sharing a dictionary.

Identical passages compress identically except near their boundaries. To bound this effect, each symbol tracks its
*context*: the words it depends on. A symbol whose context lies inside a window appears in every occurrence of that window.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from riskloom.llm.words import combine_hashes, mix64

# An anchor depends only on its window, so very long texts can be processed in overlapping chunks.
_WINDOWS_PER_CHUNK = 1 << 17
_INDEX_BITS = 32
_TIEBREAK_BITS = 20


class Symbols(NamedTuple):
    """Parallel arrays of symbols, each spanning words ``first`` to ``last`` with context ``low`` to ``high``, inclusive."""

    name: np.ndarray
    first: np.ndarray
    last: np.ndarray
    low: np.ndarray
    high: np.ndarray

    def at(self, indices: np.ndarray) -> Symbols:
        return Symbols(*(column[indices] for column in self))


def find_window_anchors(
    word_hashes: np.ndarray, window: int, rounds: int
) -> tuple[np.ndarray, np.ndarray]:
    """Find the anchor of each window: the longest symbol whose context lies inside it.

    Returns an anchor index per position and a key per index. Identical windows get the same key regardless of position,
    but never the same index. Trailing positions that cannot start a full window hold arbitrary indices.
    """
    indices, keys = [], []
    for start in range(0, max(len(word_hashes), 1), _WINDOWS_PER_CHUNK):
        chunk_indices, chunk_keys = _find_chunk_anchors(
            word_hashes[start : start + _WINDOWS_PER_CHUNK + window - 1], window, rounds
        )
        indices.append(
            chunk_indices[:_WINDOWS_PER_CHUNK].astype(np.int64) + sum(map(len, keys))
        )
        keys.append(chunk_keys)
    return np.concatenate(indices), np.concatenate(keys)


def _find_chunk_anchors(
    word_hashes: np.ndarray, window: int, rounds: int
) -> tuple[np.ndarray, np.ndarray]:
    size = len(word_hashes)
    padded = np.pad(word_hashes, 1)
    positions = np.arange(size + 2, dtype=np.int32)
    level = Symbols(padded, positions, positions, positions, positions)
    candidates = []
    for round_idx in range(rounds):
        level, runs = _compress_runs(level, padded)
        level, pairs = _compress_pairs(level, round_idx)
        for new in (runs, pairs):
            candidates.append(
                new.at(
                    np.flatnonzero(
                        (new.high - new.low < window)
                        & (new.low > 0)
                        & (new.high <= size)
                    )
                )
            )
    symbols = Symbols(*map(np.concatenate, zip(*candidates)))

    # The words adjacent to a symbol are part of its context, and including them reduces accidental key matches.
    keys = combine_hashes(
        combine_hashes(padded[symbols.first - 1], symbols.name),
        padded[symbols.last + 1],
    )
    # Fall back to single words for windows that contain no symbol, such as those inside a long run.
    keys = np.concatenate([word_hashes, keys])
    lengths = np.concatenate(
        [np.zeros(size, np.int32), symbols.last - symbols.first]
    ).astype(np.uint64)
    min_starts = np.maximum(np.concatenate([positions[1:-1], symbols.high]) - window, 0)
    max_starts = np.concatenate([positions[1:-1], symbols.low]) - 1
    priority = (
        lengths << _TIEBREAK_BITS | keys >> (64 - _TIEBREAK_BITS)
    ) << _INDEX_BITS | np.arange(len(keys), dtype=np.uint64)
    return (
        _max_over_covering_intervals(min_starts, max_starts, priority, size).astype(
            np.uint32
        ),
        keys,
    )


def _compress_runs(level: Symbols, word_hashes: np.ndarray) -> tuple[Symbols, Symbols]:
    """Replace each run with a new symbol. Return the compressed sequence and the new symbols."""
    first_words = word_hashes[level.first]
    last_words = word_hashes[level.last]
    same_first = first_words[1:] == first_words[:-1]
    same_last = last_words[1:] == last_words[:-1]
    # One word is usually enough to show that the neighbour differs. Otherwise its entire context is needed.
    low, high = level.low.copy(), level.high.copy()
    np.minimum(
        low[1:], np.where(same_last, level.low[:-1], level.last[:-1]), out=low[1:]
    )
    np.maximum(
        high[:-1], np.where(same_first, level.high[1:], level.first[1:]), out=high[:-1]
    )
    merge_mask = same_first & same_last & (level.name[1:] == level.name[:-1])
    merged, new_idx, first_idx, last_idx = _merge_adjacent_symbols(
        level._replace(low=low, high=high), merge_mask
    )
    merged.name[new_idx] = combine_hashes(
        level.name[first_idx], (last_idx - first_idx).astype(np.uint64)
    )
    return merged, merged.at(new_idx)


def _compress_pairs(level: Symbols, round_idx: int) -> tuple[Symbols, Symbols]:
    """Replace each left-right pair with a new symbol. Return the compressed sequence and the new symbols."""
    is_left = mix64(level.name + np.uint64(round_idx)).view(np.int64) < 0
    # Whether a symbol is merged depends only on the neighbour it could pair with.
    low, high = level.low.copy(), level.high.copy()
    np.minimum(low[1:], np.where(is_left[1:], low[1:], level.low[:-1]), out=low[1:])
    np.maximum(
        high[:-1], np.where(is_left[:-1], level.high[1:], high[:-1]), out=high[:-1]
    )
    np.maximum(high[1:], np.where(is_left[1:], high[1:], level.high[:-1]), out=high[1:])
    np.minimum(low[:-1], np.where(is_left[:-1], level.low[1:], low[:-1]), out=low[:-1])
    merged, new_idx, first_idx, last_idx = _merge_adjacent_symbols(
        level._replace(low=low, high=high), is_left[:-1] & ~is_left[1:]
    )
    merged.name[new_idx] = combine_hashes(level.name[first_idx], level.name[last_idx])
    return merged, merged.at(new_idx)


def _merge_adjacent_symbols(
    level: Symbols, merge_mask: np.ndarray
) -> tuple[Symbols, np.ndarray, np.ndarray, np.ndarray]:
    """Merge neighbours flagged in ``merge_mask``. Also return indices of the new symbols and their first and last children."""
    first_idx = np.flatnonzero(np.concatenate([[True], ~merge_mask]))
    last_idx = np.append(first_idx[1:], len(level.name)) - 1
    low = np.minimum.reduceat(level.low, first_idx)
    high = np.maximum.reduceat(level.high, first_idx)
    new_idx = np.flatnonzero(last_idx > first_idx)
    return (
        Symbols(
            level.name[first_idx],
            level.first[first_idx],
            level.last[last_idx],
            low,
            high,
        ),
        new_idx,
        first_idx[new_idx],
        last_idx[new_idx],
    )


def _max_over_covering_intervals(
    starts: np.ndarray, ends: np.ndarray, values: np.ndarray, size: int
) -> np.ndarray:
    """Return the maximum value among the closed intervals covering each position.

    Uses a reverse sparse table: each interval is split into two overlapping power-of-two blocks, and each block
    propagates its value to its two halves.
    """
    powers = np.frexp(ends - starts + 1)[1].astype(np.int64) - 1
    table = np.zeros((powers.max(initial=0) + 1, size), np.uint64)
    np.maximum.at(table.ravel(), powers * size + starts, values)
    np.maximum.at(table.ravel(), powers * size + ends + 1 - (1 << powers), values)
    for power in range(len(table) - 1, 0, -1):
        parents = table[power]
        children = table[power - 1]
        half = 1 << (power - 1)
        np.maximum(children, parents, out=children)
        np.maximum(children[half:], parents[:-half], out=children[half:])
    return table[0]
