"""Vectorized word tokenization of text batches, avoiding per-word Python loops in tasks.

A word is a run of characters other than ASCII whitespace. A null text has no words.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

WHITESPACE = " \t\n\v\f\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Approximate amount of text a task processes at a time. A single longer text is processed whole.
BYTES_PER_BATCH = 1 << 20

_SPACE = ord(" ")
_BLANK, _LETTER, _DIGIT, _SIGN = range(4)
_BYTE_CLASSES = np.full(256, _SIGN, np.uint8)
_BYTE_CLASSES[list(WHITESPACE.encode())] = _BLANK
_BYTE_CLASSES[[byte for byte in range(256) if byte > 127 or chr(byte).isalpha()]] = (
    _LETTER
)
_BYTE_CLASSES[list(b"0123456789")] = _DIGIT


def steps(texts: pa.Array, size: int = BYTES_PER_BATCH) -> Iterator[slice]:
    """Return row slices that split a text column into batches of about ``size`` bytes each."""
    batch_ids = np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy()) // size
    boundaries = np.flatnonzero(np.diff(batch_ids, prepend=-1, append=-1))
    return (slice(start, stop) for start, stop in pairwise(boundaries.tolist()))


def split_batches(
    batches: Iterable[pa.RecordBatch], size: int = BYTES_PER_BATCH
) -> Iterator[pa.RecordBatch]:
    """Split record batches so that each holds about ``size`` bytes in its ``text`` column."""
    return (
        batch[row_slice]
        for batch in batches
        for row_slice in steps(batch["text"], size)
    )


@dataclass(frozen=True)
class Words:
    """A tokenized batch of texts. ``joined`` holds all words, each followed by one space.

    Word ``i`` begins at byte ``starts[i]``, and text ``t`` has the words from ``bounds[t]`` up to ``bounds[t + 1]``.
    """

    joined: bytes
    starts: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, signs_apart: bool = False) -> Words:
        """Tokenize ``texts``. With ``signs_apart``, runs of ASCII digits or punctuation become separate words."""
        space = pa.scalar(b" ", pa.large_binary())
        empty = pa.scalar(b"", pa.large_binary())
        padded = pc.binary_join_element_wise(
            texts.cast(pa.large_binary()).fill_null(empty), empty, space
        )
        text_offsets = lengths_to_offsets(pc.binary_length(padded).to_numpy())
        content = np.frombuffer(padded.buffers()[2] or b"", np.uint8, text_offsets[-1])
        if signs_apart:
            classes = _BYTE_CLASSES[content]
            split_points = (
                np.flatnonzero(
                    (classes[1:] != classes[:-1])
                    & (classes[1:] != _BLANK)
                    & (classes[:-1] != _BLANK)
                )
                + 1
            )
            content = np.insert(content, split_points, _SPACE)
            text_offsets = text_offsets + np.searchsorted(split_points, text_offsets)
        is_whitespace = (content == _SPACE) | (
            (content >= ord("\t")) & (content <= ord("\r"))
        )
        is_word_end = np.zeros_like(is_whitespace)
        is_word_end[1:] = is_whitespace[1:] & ~is_whitespace[:-1]
        word_ends = np.flatnonzero(is_word_end)
        content = content.copy()
        content[word_ends] = _SPACE
        joined = content[is_word_end | ~is_whitespace]
        starts = np.concatenate([[0], np.flatnonzero(joined == _SPACE) + 1])
        return cls(joined.tobytes(), starts, np.searchsorted(word_ends, text_offsets))

    def __len__(self) -> int:
        return len(self.starts) - 1

    @property
    def counts(self) -> np.ndarray:
        """The word count of each text."""
        return np.diff(self.bounds)

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts)

    def passages(self, start: np.ndarray, stop: np.ndarray) -> Iterator[bytes]:
        """Return the words in each span ``[start, stop)``, joined by single spaces. Spans must be non-empty."""
        return map(
            self.joined.__getitem__,
            map(slice, self.starts[start].tolist(), (self.starts[stop] - 1).tolist()),
        )

    def vocabulary(self) -> tuple[list[bytes], np.ndarray]:
        """Return the distinct words, each with its trailing space, and the vocabulary index of every word."""
        buffers = [None, pa.py_buffer(self.starts), pa.py_buffer(self.joined)]
        encoded = pa.Array.from_buffers(
            pa.large_binary(), len(self), buffers
        ).dictionary_encode()
        return encoded.dictionary.to_numpy(
            zero_copy_only=False
        ).tolist(), encoded.indices.to_numpy().astype(np.intp)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of every word."""
        vocab, indices = self.vocabulary()
        return np.fromiter(map(xxhash.xxh3_64_intdigest, vocab), np.uint64, len(vocab))[
            indices
        ]


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert the lengths of contiguous segments to their start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(starts[i], starts[i] + lengths[i])`` for every ``i``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each segment of ``values``; empty segments sum to 0."""
    sums = np.zeros(len(offsets) - 1, values.dtype)
    non_empty = offsets[1:] > offsets[:-1]
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty])
    return sums


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def combine_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each ordered pair of unsigned 64-bit integers."""
    return mix64(left * np.uint64(0x9E3779B97F4A7C15) + right)
