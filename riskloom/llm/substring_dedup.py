"""Deduplicate substrings across a corpus, using recompression symbols to find repeated passages.

1. Each window of words has an anchor, its longest symbol, which is shared by all occurrences of that window. Adjacent
   windows usually have the same anchor and form a *span*, so only one row per span is shuffled.
2. Spans are grouped by anchor. A span that is alone in its group is new. A span with the same content hash (``name``) as
   an earlier one is a full duplicate, which resolves the interior of long repeats.
3. Distinct spans that share an anchor, at the boundaries of repeats or by chance, are compared window by window.

Spans and windows are identified by 128 bits of hash. Each batch emits one row per anchor, and windows are combined
map-side, so even a passage found in a third of all documents does not cause task skew.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    first,
    lag,
    last,
    size,
    struct,
    when,
)

from riskloom.llm.corpus import DOCUMENT_KEY, select_keyed_texts
from riskloom.llm.recompression import find_window_anchors
from riskloom.llm.words import (
    Words,
    combine_hashes,
    split_batches,
    lengths_to_offsets,
    concat_ranges,
    segment_sums,
)
from riskloom.session import materialize, ship_task_code

_NEW, _UNSURE, _REPEAT = range(3)
_POSITION_COLUMNS = [*DOCUMENT_KEY, "start"]
_SPAN_SCHEMA = "doc_id bigint, text_key bigint, start int, windows int, anchor bigint, name bigint, state tinyint"
_WINDOW_SCHEMA = "doc_id bigint, text_key bigint, start int, high bigint, low bigint"
_RESULT_SCHEMA = "doc_id bigint, text string, n_words bigint, n_removed bigint, removed array<struct<start:int,stop:int>>"


def remove_duplicate_substrings(
    docs: DataFrame, window: int = 20, rounds: int = 4
) -> DataFrame:
    """Remove every word covered by a sequence of ``window`` words that also occurs earlier in the corpus.

    Occurrences are ordered by ``doc_id``, then by start position, and windows are compared on the original input.
    The number of recompression ``rounds`` affects the cost, not the result. For each row, returns ``doc_id``, the
    remaining words joined by single spaces as ``text``, ``n_words``, ``n_removed`` and the ``removed`` word index ranges.

    Null text is treated as empty. Duplicate rows do not count as earlier than each other and get the same result,
    texts that share an id are ordered by hash, and rows with a null id are dropped.
    """
    if window < 1 or rounds < 1:
        raise ValueError("window and rounds must be at least 1")
    ship_task_code(docs.sparkSession)
    texts = select_keyed_texts(docs)
    # A row's output depends on the rest of its batch, so a retried task must produce the same batches.
    sorted_texts = texts.sortWithinPartitions(DOCUMENT_KEY)
    spans = sorted_texts.mapInArrow(
        partial(_extract_span_batches, window=window, rounds=rounds), _SPAN_SCHEMA
    )
    candidates = materialize(_find_candidate_spans(spans))

    # Both consumers of this join reuse the same shuffle of the texts.
    annotated = texts.join(candidates, DOCUMENT_KEY, "left")
    unresolved = annotated.filter(size("unsure") > 0).drop("repeats")
    windows = unresolved.mapInArrow(
        partial(_hash_window_batches, window=window), _WINDOW_SCHEMA
    )
    first_occurrences = (
        windows.groupBy("high", "low")
        .agg(F.min(struct(*_POSITION_COLUMNS)).alias("at"))
        .select("at.*")
    )
    originals = first_occurrences.groupBy(*DOCUMENT_KEY).agg(
        collect_list("start").alias("originals")
    )
    return annotated.join(originals, DOCUMENT_KEY, "left").mapInArrow(
        partial(_deduplicate_text_batches, window=window), _RESULT_SCHEMA
    )


def _find_candidate_spans(spans: DataFrame) -> DataFrame:
    """Collect the duplicate (``repeats``) and unresolved (``unsure``) spans of each document that has any."""
    anchor_window = Window.partitionBy("anchor").orderBy("name", *_POSITION_COLUMNS)
    unbounded_window = anchor_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    same_as_prev = {
        column: lag(column).over(anchor_window) == col(column)
        for column in ("name", *_POSITION_COLUMNS)
    }
    is_duplicate = same_as_prev["name"] & ~(
        same_as_prev["doc_id"] & same_as_prev["text_key"] & same_as_prev["start"]
    )
    is_ambiguous = first("name").over(unbounded_window) != last("name").over(
        unbounded_window
    )
    is_ambiguous |= F.max(col("state") == _UNSURE).over(unbounded_window)
    final_state = (
        when((col("state") == _REPEAT) | is_duplicate, _REPEAT)
        .when(is_ambiguous, _UNSURE)
        .alias("verdict")
    )
    classified = spans.select(
        *DOCUMENT_KEY, struct("start", "windows").alias("stretch"), final_state
    )
    state_by_column = {"repeats": _REPEAT, "unsure": _UNSURE}
    return (
        classified.filter(col("verdict").isNotNull())
        .repartition(*DOCUMENT_KEY)
        .groupBy(*DOCUMENT_KEY)
        .agg(
            *[
                collect_list(
                    when(col("verdict") == state_by_column[name], col("stretch"))
                ).alias(name)
                for name in state_by_column
            ]
        )
    )


def _extract_span_batches(
    batches: Iterator[pa.RecordBatch], window: int, rounds: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        parts = [
            _extract_spans(sub_batch, window, rounds)
            for sub_batch in split_batches([batch])
        ]
        if any(len(part["start"]) for part in parts):
            columns = {
                name: np.concatenate([part.pop(name) for part in parts])
                for name in list(parts[0])
            }
            yield pa.record_batch(_deduplicate_within_batch(columns))


def _extract_spans(
    batch: pa.RecordBatch, window: int, rounds: int
) -> dict[str, np.ndarray]:
    words = Words.of(batch["text"])
    anchor_indices, anchor_keys = find_window_anchors(words.hashes(), window, rounds)
    starts = concat_ranges(words.bounds[:-1], np.maximum(words.counts - window + 1, 0))
    window_anchors = anchor_indices[starts]
    run_starts = np.flatnonzero(np.diff(window_anchors, prepend=-1))
    span_starts = starts[run_starts]
    window_counts = np.diff(run_starts, append=len(starts))
    span_hashes = map(
        xxhash.xxh3_64_intdigest,
        words.passages(span_starts, span_starts + window_counts + window - 1),
    )
    return _locate_words(batch, words, span_starts) | {
        "windows": window_counts.astype(np.int32),
        "anchor": anchor_keys[window_anchors[run_starts]].view(np.int64),
        "name": np.fromiter(span_hashes, np.uint64, len(span_starts)).view(np.int64),
    }


def _deduplicate_within_batch(spans: dict[str, np.ndarray]) -> dict[str, np.ndarray]:
    """Add each span's ``state`` as determined within the batch, and keep each anchor on one representative span."""
    order = np.lexsort(
        [spans[column] for column in reversed(["anchor", "name", *_POSITION_COLUMNS])]
    )
    same_as_prev = {
        name: np.append(False, np.diff(spans[name][order]) == 0)
        for name in ("anchor", "name", *_POSITION_COLUMNS)
    }
    is_duplicate = (
        same_as_prev["anchor"]
        & same_as_prev["name"]
        & ~(same_as_prev["doc_id"] & same_as_prev["text_key"] & same_as_prev["start"])
    )
    group_ids = np.cumsum(~same_as_prev["anchor"]) - 1
    is_ambiguous = (
        np.bincount(group_ids, same_as_prev["anchor"] & ~is_duplicate)[group_ids] > 0
    )
    state = np.empty(len(order), np.int8)
    is_passthrough = np.empty(len(order), bool)
    state[order], is_passthrough[order] = (
        np.select([is_duplicate, is_ambiguous], [_REPEAT, _UNSURE], _NEW),
        same_as_prev["anchor"],
    )

    # Other spans only pass through the shuffle: rekey them by position to avoid skew and merge same-state neighbours.
    position_keys = combine_hashes(
        spans["doc_id"].view(np.uint64), spans["start"].astype(np.uint64)
    ).view(np.int64)
    spans |= {
        "anchor": np.where(is_passthrough, position_keys, spans["anchor"]),
        "state": state,
    }
    merge_mask = (
        is_passthrough[1:]
        & is_passthrough[:-1]
        & (state[1:] == state[:-1])
        & (spans["start"][1:] > 0)
    )
    run_starts = np.flatnonzero(np.append(True, ~merge_mask))
    window_counts = np.add.reduceat(spans["windows"], run_starts, dtype=np.int32)
    return {name: column[run_starts] for name, column in spans.items()} | {
        "windows": window_counts
    }


def _hash_window_batches(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        words = Words.of(batch["text"])
        starts = _window_starts(batch["unsure"], words)
        hashes = np.frombuffer(
            b"".join(
                map(xxhash.xxh3_128_digest, words.passages(starts, starts + window))
            ),
            "<i8",
        )
        yield pa.record_batch(
            _locate_words(batch, words, starts)
            | {"high": hashes[0::2], "low": hashes[1::2]}
        )


def _deduplicate_text_batches(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        words = Words.of(batch["text"])
        originals = batch["originals"]
        is_duplicate_start = np.zeros(len(words), bool)
        is_duplicate_start[_window_starts(batch["unsure"], words)] = True
        is_duplicate_start[
            _first_word_offsets(originals, words) + originals.flatten().to_numpy()
        ] = False
        is_duplicate_start[_window_starts(batch["repeats"], words)] = True
        cumulative_starts = np.cumsum(np.pad(is_duplicate_start, (window, 0)))
        is_removed = cumulative_starts[window:] > cumulative_starts[:-window]
        columns = {
            "doc_id": batch["doc_id"],
            "text": _join_kept_words(words, ~is_removed),
            "n_words": words.counts,
        }
        columns["n_removed"] = segment_sums(is_removed.astype(np.int64), words.bounds)
        yield pa.record_batch(
            columns | {"removed": _find_marked_ranges(words, is_removed)}
        )


def _locate_words(
    batch: pa.RecordBatch, words: Words, word_indices: np.ndarray
) -> dict[str, np.ndarray]:
    """Map batch-level word indices to document keys and positions within each document."""
    doc_indices = words.owners[word_indices]
    keys = {column: batch[column].to_numpy()[doc_indices] for column in DOCUMENT_KEY}
    return keys | {"start": (word_indices - words.bounds[doc_indices]).astype(np.int32)}


def _first_word_offsets(list_column: pa.ListArray, words: Words) -> np.ndarray:
    """For each list element, return the batch-level index of its document's first word."""
    return np.repeat(
        words.bounds[:-1], pc.list_value_length(list_column).fill_null(0).to_numpy()
    )


def _window_starts(spans: pa.ListArray, words: Words) -> np.ndarray:
    starts, window_counts = (column.to_numpy() for column in spans.flatten().flatten())
    return concat_ranges(_first_word_offsets(spans, words) + starts, window_counts)


def _join_kept_words(words: Words, keep_mask: np.ndarray) -> pa.Array:
    byte_lengths = np.diff(words.starts)
    content = np.frombuffer(words.joined, np.uint8)[
        np.repeat(keep_mask, byte_lengths)
    ].tobytes()
    offsets = lengths_to_offsets(byte_lengths * keep_mask)[words.bounds].tolist()
    return pa.array(
        [content[start:stop][:-1] for start, stop in zip(offsets, offsets[1:])],
        pa.binary(),
    ).view(pa.string())


def _find_marked_ranges(words: Words, mask: np.ndarray) -> pa.Array:
    """Return each text's maximal contiguous ranges of words flagged in ``mask``."""
    word_indices = np.flatnonzero(mask)
    doc_indices = words.owners[mask]
    run_starts = np.flatnonzero(np.diff(word_indices + doc_indices, prepend=-2) > 1)
    starts = (word_indices[run_starts] - words.bounds[doc_indices[run_starts]]).astype(
        np.int32
    )
    stops = starts + np.diff(run_starts, append=len(word_indices)).astype(np.int32)
    offsets = np.searchsorted(word_indices[run_starts], words.bounds).astype(np.int32)
    return pa.ListArray.from_arrays(
        offsets, pa.StructArray.from_arrays([starts, stops], ["start", "stop"])
    )
